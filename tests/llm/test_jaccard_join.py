"""Test the prefix-filtered Jaccard join's pairs and groups against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.brute_force import assert_rows
from tests.llm.made_up import (
    CORPORA,
    apply_random_edits,
    sort_by_id_and_hash,
    generate_text,
    table,
)
from touchledger.llm.jaccard_join import JaccardJoin, _choose_prefix_levels
from touchledger.operators import joins


@pytest.mark.parametrize("name", CORPORA)
def test_groups_match_brute_force(spark, name):
    docs = table(spark, CORPORA[name])
    groups = JaccardJoin(docs, shingle_words=4, threshold=0.85).groups()
    assert_rows(groups, brute_force.shingle_groups(sort_by_id_and_hash(docs), 4, 85))


def test_finds_all_pairs_with_large_posting_lists_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 25)
    rng = random.Random(4)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randrange(1, 17)))
        for _ in range(300)
    ]
    long_text = generate_text(rng, 30_000)
    docs = list(enumerate([*texts, long_text, apply_random_edits(rng, long_text, 30)]))
    join = JaccardJoin(table(spark, docs), shingle_words=1, threshold=0.7)
    assert_rows(join.groups(), brute_force.shingle_groups(docs, 1, 70))

    first_ids = {
        frozenset(brute_force.get_shingles(text, 1)): doc_id
        for doc_id, text in reversed(docs)
    }
    pairs = [
        pair
        for pair in combinations(first_ids, 2)
        if brute_force.is_jaccard_similar(*pair, 70)
    ]
    assert_rows(
        join.pairs(),
        [
            (*sorted((first_ids[a], first_ids[b])), len(a & b) / len(a | b))
            for a, b in pairs
        ],
    )


def test_prefixes_extend_only_while_cheaper_than_verification():
    all_rare = [50] * 200
    frequent_after_extension = [50] * 43 + [100_000] * 157
    frequent_after_base_prefix = [2] * 41 + [100_000] * 159
    counts = np.array(all_rare + frequent_after_extension + frequent_after_base_prefix)
    assert _choose_prefix_levels(
        counts, np.array([200] * 3), np.array([41] * 3)
    ).tolist() == [8, 3, 1]
