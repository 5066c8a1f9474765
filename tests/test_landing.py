"""Tests for reading feeds in their source system formats. All documents are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from touchledger.operators.channels import (
    ARRIVAL_CONDITIONS,
    VISIT_CONDITIONS,
    ChannelRules,
)
from touchledger.operators.listings import flatten_ads
from touchledger.queries.base import load_landed_tables
from touchledger.sources.landing import Landing
from touchledger.sources.scratch import create_literal_df


def write(path: Path, *lines: str | dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(
            line if isinstance(line, str) else json.dumps(line) for line in lines
        ),
        encoding="utf-8",
    )


def test_user_documents_accept_plain_and_extended_json_ids_and_dates(spark, tmp_path):
    write(
        tmp_path / "user_docs" / "users.json",
        {
            "_id": {"$oid": "a1"},
            "created_at": {"$date": "2025-09-01T22:30:00.5Z"},
            "affiliate_settings": {"ref_code": " X "},
        },
        {
            "_id": "b2",
            "created_at": "last week",
            "platform": "web",
            "referrer": {"$oid": "a1"},
        },
    )
    tables = load_landed_tables(spark, str(tmp_path))
    assert sorted(map(tuple, tables.registrations.drop("created_utc").collect())) == [
        ("a1", datetime(2025, 9, 2, 1, 30, 0, 500_000), ""),
        ("b2", None, "web"),
    ]
    assert dict(tables.referrers.collect()) == {"a1": "X", "X": "X"}


def test_payments_use_only_latest_dump(spark, tmp_path):
    write(tmp_path / "payment_docs" / "dump_day=2025-11-24" / "0.json", {"_id": "gone"})
    latest_docs = [{"_id": "p", "user": "a1", "amount": 5}, {"_id": "q"}]
    write(tmp_path / "payment_docs" / "dump_day=2025-12-01" / "0.json", *latest_docs)
    payments = load_landed_tables(spark, str(tmp_path)).payments.select(
        "payment_id", "account_id", "amount", "status"
    )
    assert sorted(map(tuple, payments.collect())) == [
        ("p", "a1", 5.0, ""),
        ("q", "", 0.0, ""),
    ]


def test_ad_responses_are_flattened_and_failed_days_skipped(spark, tmp_path, caplog):
    ads = [
        {
            "Id": 1,
            "State": "ON",
            "Type": "TEXT_AD",
            "TextAd": {"Title": "Shoes", "Title2": "", "Text": "Buy"},
        },
        {
            "Id": 2,
            "Type": "DYNAMIC_TEXT_AD",
            "TextAd": {"Title": "ignored"},
            "DynamicTextAd": {"Text": "Any"},
        },
    ]
    page = json.dumps({"result": {"Ads": ads}}, indent=2)
    pages_by_day = {
        "09-01": [page],
        "09-02": [page, {"error": {"error_code": 52}}],
        "09-03": [page, page[:40]],
    }
    for day, bodies in pages_by_day.items():
        for page_no, body in enumerate(bodies):
            write(
                tmp_path
                / "ad_pages"
                / f"snapshot_day=2025-{day}"
                / f"page-{page_no}.json",
                body,
            )

    flattened_df = flatten_ads(Landing(spark, str(tmp_path)).read("ad_pages"))
    actual_df = flattened_df.select(
        "snapshot_day", "ad_id", "ad_state", "title", "title2", "body"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (date(2025, 9, 1), 1, "ON", "Shoes", None, "Buy"),
        (date(2025, 9, 1), 2, None, None, None, "Any"),
    ]
    assert "2025-09-02" in caplog.text and "2025-09-03" in caplog.text


def test_image_deduplication_keeps_lowest_page_number(spark, tmp_path):
    for page_no in (10, 9):
        body = {
            "result": {"AdImages": [{"AdImageHash": "h", "Name": f"page {page_no}"}]}
        }
        write(
            tmp_path
            / "image_pages"
            / "snapshot_day=2025-09-01"
            / f"page-{page_no}.json",
            body,
        )
    assert (
        load_landed_tables(spark, str(tmp_path)).images.first().image_name == "page 9"
    )


def test_log_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    for name in ("a.log", "b.log"):
        write(
            tmp_path / "loader_logs" / name,
            *(f"{name} {line_no}" for line_no in range(1, 501)),
        )
    lines = Landing(spark, str(tmp_path)).read("loader_logs").collect()
    assert len(lines) == 1000 and all(
        line.line_text == f"{line.log_id} {line.line_no}" for line in lines
    )


def classify(spark, rules, **fields: str) -> str | None:
    columns = [
        *(f"last_{name}" for name in (*ARRIVAL_CONDITIONS, "ref_label")),
        *VISIT_CONDITIONS,
    ]
    visit = {f"last_{name}": value for name, value in fields.items()}
    visits = create_literal_df(
        spark, [visit], ", ".join(f"{name} string" for name in columns)
    )
    return ChannelRules(rules).classify(visits, "last").first().last_source


@pytest.mark.parametrize(
    ("fields", "channel"),
    [
        ({"ref_label": "CODE1", "platform_type": "Search"}, "ad_platform_search"),
        ({"ref_label": "CODE1", "traffic_type": "direct"}, "invitation"),
        ({"utm_medium": "email", "traffic_type": "direct"}, "email"),
        ({"traffic_type": "direct"}, "direct"),
        ({"utm_medium": "EMAIL"}, None),
    ],
)
def test_starter_rules_apply_when_rule_table_is_missing(
    spark, tmp_path, caplog, fields, channel
):
    assert (
        classify(spark, Landing(spark, str(tmp_path)).channel_rules(), **fields)
        == channel
    )
    assert "the starter rules apply" in caplog.text


def test_reads_channel_rules_from_csv(spark, tmp_path):
    header = ",".join(
        [
            "priority",
            "channel",
            "needs_referrer",
            *ARRIVAL_CONDITIONS,
            *VISIT_CONDITIONS,
        ]
    )
    lines = ["2,anything,false,,,,,,,,", "1,newsletter,false,,mail,,,,,,"]
    write(tmp_path / "channel_rules" / "rules.csv", "# Our own rules", header, *lines)
    rules = Landing(spark, str(tmp_path)).channel_rules()
    assert [
        classify(spark, rules, utm_medium=medium) for medium in ("mail", "cpc")
    ] == ["newsletter", "anything"]
