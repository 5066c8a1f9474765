"""Test hash-based passage deduplication against a brute-force comparison of word windows."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.brute_force import assert_rows
from tests.llm.made_up import CORPORA, generate_text, table
from touchledger.llm import blocks, packets
from touchledger.llm.substring_dedup import remove_duplicate_passages


@pytest.mark.parametrize("name", CORPORA)
def test_removed_spans_match_brute_force(spark, name):
    docs = CORPORA[name]
    assert_rows(
        remove_duplicate_passages(table(spark, docs)),
        brute_force.repeated_passages(docs, 35),
    )


def test_merges_adjacent_windows_and_preserves_whitespace(spark):
    docs = [(1, "keep a b\nc d end"), (2, "a b"), (3, "c  d e")]
    expected = [
        (1, "keep  end", 6, 4, [{"start": 1, "stop": 5}]),
        (2, "", 2, 2, [{"start": 0, "stop": 2}]),
        (3, " e", 3, 2, [{"start": 0, "stop": 2}]),
    ]
    assert_rows(remove_duplicate_passages(table(spark, docs), window=2), expected)


def test_handles_small_blocks_two_stage_shuffle_and_long_text(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(packets, "MOST_DIRECT_ADDRESSES", 1)
    long_text = generate_text(random.Random(1), 100_000)
    docs = [*CORPORA["sound"], (9000, long_text), (9001, long_text[-500:])]
    assert_rows(
        remove_duplicate_passages(table(spark, docs), window=5),
        brute_force.repeated_passages(docs, 5),
    )
