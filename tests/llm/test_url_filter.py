"""The hash-prefix lookup matches each URL to the same rule as a brute-force scan of all rules."""

from itertools import product

import pytest

from tests.llm import brute_force
from tests.llm.brute_force import assert_rows
from tests.llm.made_up import table
from touchledger.llm import frames
from touchledger.llm.url_filter import classify_urls

PAGES = "page_id long, url string"
RULE_COLUMNS = "host string, path string, verdict string"
# All URLs are synthetic test data.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("a.example.org", "/e", "allow"),
    ("com", "/fr/", "allow"),
    ("com", "/fr/", "block"),
    ("example.net", "", "block"),
    *((f"site{i}.test", "/", "block") for i in range(300)),
]
HOSTS = (
    "example.org",
    "A.Example.ORG",
    "badexample.org",
    "org",
    "x.com",
    "x.com:80",
    "É.example.net",
    "site7.test",
    "",
)
PATHS = (
    "",
    "/",
    "/es",
    "/es/x",
    "/ES/",
    "/en/123?q=/es/",
    "/fr/é#top",
    "?next=http://b.org/",
    "/" + "deep/" * 2000,
)
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)] + [
    None,
    "",
    "example.org/es/",
    "a\n://org/",
]


@pytest.mark.parametrize(
    ("prefix_bytes", "broadcast_bytes", "default"),
    [(4, 1 << 20, "allow"), (1, 0, "block")],
)
def test_verdicts_match_brute_force(
    spark, monkeypatch, prefix_bytes, broadcast_bytes, default
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    pages = [*enumerate(URLS), (3, URLS[3]), (3, URLS[4]), (None, URLS[5])]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/es/x/longer", None),
        ("org", "/deep/deep/", "maybe"),
    ]
    rules = table(
        spark,
        [*RULES, *invalid_rules, RULES[1], ("EXAMPLE.net", None, "block")],
        RULE_COLUMNS,
    )
    classified = classify_urls(
        table(spark, pages, PAGES), rules, default=default, prefix_bytes=prefix_bytes
    )
    assert_rows(
        classified,
        [
            (page_id, url, *brute_force.expected_url_verdict(url, RULES, default))
            for page_id, url in pages
        ],
    )


def test_empty_tables(spark):
    assert_rows(
        classify_urls(table(spark, [], PAGES), table(spark, RULES, RULE_COLUMNS)), []
    )
    classified = classify_urls(
        table(spark, [(1, "http://a.org/b")], PAGES), table(spark, [], RULE_COLUMNS)
    )
    assert_rows(classified, [(1, "http://a.org/b", "a.org", "/b", None, "allow")])
