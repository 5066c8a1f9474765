"""Test suffix sorting against a plain string sort, and substring deduplication against a brute-force lookup."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.brute_force import assert_rows
from tests.llm.made_up import CORPORA, generate_text, table
from touchledger.llm import blocks, packets, suffix_dedup
from touchledger.llm.suffix_dedup import remove_duplicate_substrings
from touchledger.llm.suffix_sort import sort_suffixes

PHRASES = [
    b"\x00",
    b"\xff",
    b"\x80a",
    b"ab" * 15,
    b"a phrase longer than the shallow depth",
    b"\x00" * 70,
]


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.sampled_from(PHRASES), max_size=60),
    st.integers(8, 70),
    st.integers(1, 3),
)
def test_sorts_suffixes_and_flags_duplicates(phrases, depth, group_count):
    data = b"".join(phrases) + b"z" * depth
    starts = np.arange(len(data) - depth + 1)
    order, differs = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % group_count, depth
    )
    sort_keys = [(start % group_count, data[start : start + depth]) for start in order]
    assert sorted(order) == starts.tolist()
    assert sort_keys == sorted(sort_keys)
    assert differs.tolist() == [
        key != previous for key, previous in zip(sort_keys, [None, *sort_keys])
    ]


@pytest.mark.parametrize("name", CORPORA)
def test_removed_spans_match_brute_force(spark, name):
    docs = CORPORA[name]
    assert_rows(
        remove_duplicate_substrings(table(spark, docs)).drop("text"),
        brute_force.expected_byte_dedup(docs, 50),
    )


def test_handles_hot_anchors_many_blocks_and_long_text(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "HOT_ANCHOR", 6)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(packets, "MOST_DIRECT_ADDRESSES", 1)
    long_text = generate_text(random.Random(1), 30_000)
    docs = [*CORPORA["sound"], (9001, long_text), (9000, long_text[55_000:75_000])]
    assert_rows(
        remove_duplicate_substrings(table(spark, docs), length=21).drop("text"),
        brute_force.expected_byte_dedup(docs, 21),
    )


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    deduplicated = remove_duplicate_substrings(
        table(spark, [(1, "12345678é"), (2, "a12345678è!"), (3, None)]), length=8
    )
    expected = [("12345678é", "12345678é".encode()), ("a�!", b"a\xa8!"), (None, b"")]
    assert_rows(deduplicated.select("text", "kept_bytes"), expected)
