"""Test that winnowing finds exactly the same benchmark n-gram matches as a brute-force search."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.brute_force import assert_rows
from tests.llm.made_up import CORPORA, generate_text, table
from touchledger.llm import decontamination, frames
from touchledger.llm.decontamination import find_contamination

ITEMS_SCHEMA = "item_id long, text string"


def make_benchmark_items(docs: list[tuple]) -> list[tuple]:
    """Build benchmark items from capitalized document excerpts of 1-14, 25 and 40 words, plus edge cases."""
    rng = random.Random(5)
    word_lists = [
        brute_force.words(text) for _, text in docs if len(brute_force.words(text)) > 50
    ] or [["none"] * 50]
    excerpts = [
        rng.choice(word_lists)[7 : 7 + length] for length in (*range(1, 15), 25, 40)
    ]
    items = [
        (95 + i, ", ".join(words).replace("w", "W")) for i, words in enumerate(excerpts)
    ]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "again " * 12),
        (5, "straße ÀÉÎ"),
        (6, "àéî"),
        (7, "k"),
    ]
    return [
        *items,
        *edge_cases,
        items[-1],
        (8, items[-1][1]),
        (None, items[-2][1]),
        (None, "two words"),
    ]


@pytest.mark.parametrize("name", CORPORA)
def test_contamination_matches_brute_force(spark, name):
    docs = CORPORA[name]
    items = make_benchmark_items(CORPORA[name])
    result_df = find_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA)
    )
    assert_rows(result_df, brute_force.expected_contamination(docs, items, 10))


def test_handles_benchmark_above_broadcast_threshold_and_long_text(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = make_benchmark_items(CORPORA["sound"])[9:]
    docs = [
        *CORPORA["sound"],
        (9000, f"{generate_text(random.Random(1), 60_000)} {items[3][1]}"),
    ]
    result_df = find_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), window=8, gram=3
    )
    assert_rows(result_df, brute_force.expected_contamination(docs, items, 8))
    assert "Broadcast" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        table(spark, [(1, "a b c")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert_rows(result_df, [(1, "a b c", 3, 0, [], [], False)])


def test_repeated_ngrams_shared_by_all_items_are_joined_once(spark, monkeypatch):
    instruction = "answer the following question with one of the four given letters"
    items = [(i, f"{instruction} question{i}") for i in range(2_000)]
    captured_dfs = []
    original_findings = decontamination._findings
    monkeypatch.setattr(
        decontamination,
        "_findings",
        lambda *args: captured_dfs.append(args[0]) or original_findings(*args),
    )
    result_df = find_contamination(
        table(spark, [(1, f"{instruction} x " * 2_000)]),
        table(spark, items, ITEMS_SCHEMA),
    )
    expected_spans = [{"start": 12 * i, "stop": 12 * i + 11} for i in range(2_000)]
    assert_rows(
        result_df.drop("text"),
        [(1, 24_000, 22_000, expected_spans, list(range(2_000)), True)],
    )
    assert captured_dfs[0].count() == 2
