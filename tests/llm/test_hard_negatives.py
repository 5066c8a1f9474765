"""Tests for Strassen multiplication, top-k heap merging and hard negative mining against brute-force references."""

import math
from fractions import Fraction
from operator import mul

import numpy as np
import pytest

from tests.llm.brute_force import assert_rows
from tests.llm.made_up import table
from touchledger.llm import hard_negatives, strassen
from touchledger.llm.hard_negatives import TopKHeaps, mine_hard_negatives

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label string"


def expected_hard_negatives(
    rows: list[tuple], is_anchor, top_k: int = 5, window: tuple = ("0.8", "1")
) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in sorted(
            rows, key=lambda row: (row[0] is None, row[0])
        )
        if label is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    (low, high), mined = map(Fraction, window), []
    for anchor in (row for row in valid_rows if is_anchor(row[0])):
        scored = [
            (sum(map(mul, anchor[1], row[1])), row[0], row[2])
            for row in valid_rows
            if row is not anchor
        ]
        scored.sort(key=lambda entry: -entry[0])
        for pos_score, positive, _ in [
            entry for entry in scored if entry[2] == anchor[2]
        ][:top_k]:
            in_window = [
                entry
                for entry in scored
                if entry[2] != anchor[2]
                and low * pos_score <= entry[0] <= high * pos_score
            ]
            ranked = enumerate(in_window[:top_k], start=1)
            mined += [
                (anchor[0], positive, rank, negative, pos_score, score)
                for rank, (score, negative, _) in ranked
            ]
    return mined


def generate_vectors(count: int, dim: int) -> list[tuple]:
    """Generate quantized vectors with many ties, a third of them duplicates with one label, plus edge-case rows."""
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-2, 3, (count, dim)) / 7).tolist()
    rows = [
        (vec_id, vector, "abc"[rng.integers(3)])
        for vec_id, vector in enumerate(vectors, start=-20)
    ]
    rows += [(1_000 + i, vectors[0], "a") for i in range(count // 2)]
    edge_cases = [
        None,
        [],
        [0.5],
        [1.0, None],
        [math.nan],
        [-math.inf, 1.0],
        [0.0] * dim,
        [0.1] * (dim + 3),
    ]
    rows += [
        (2_000 + 5 * i, vector, "ab"[i % 2]) for i, vector in enumerate(edge_cases)
    ]
    return [*rows, (3_000, vectors[1], None), (3_005, vectors[1], "alone")]


@pytest.mark.parametrize(
    "shape",
    [(1, 1, 1), (5, 0, 3), (32, 32, 32), (67, 131, 70), (200, 64, 333), (40, 3, 90)],
)
def test_strassen_matches_standard_matmul(shape):
    rng, (rows, inner, columns) = np.random.default_rng(0), shape
    left, right = (
        rng.integers(-(2**27), 2**27, size)
        for size in ((rows, inner), (inner, columns))
    )
    assert (
        strassen.multiply(left, right).tolist()
        == (left.astype(object) @ right.astype(object)).tolist()
    )


def test_strassen_uses_seven_products_per_level_and_tolerates_intermediate_overflow(
    monkeypatch,
):
    leaf_shapes, einsum = [], np.einsum
    monkeypatch.setattr(
        np, "einsum", lambda *args: leaf_shapes.append(args[1].shape) or einsum(*args)
    )
    max_int_matrix = np.full((64, 64), 2**63 - 1)
    assert np.array_equal(
        strassen.multiply(max_int_matrix, np.eye(64, dtype=np.int64)), max_int_matrix
    )
    assert leaf_shapes == [(16, 16)] * 49


def test_merged_heaps_match_single_pass_top_k():
    rng = np.random.default_rng(0)
    scores = rng.integers(-3, 3, (9, 40))
    mask = rng.random((9, 40)) < 0.2
    items = np.arange(40)
    single_pass, left, right = (TopKHeaps(9, 4) for _ in range(3))
    for heaps, part in (
        (single_pass, slice(None)),
        (left, slice(15)),
        (right, slice(15, None)),
    ):
        heaps.offer_matrix(np.arange(9), items[part], scores[:, part], mask[:, part])
    right.offer(*left.entries())
    top_k = [
        sorted((-scores[heap, item], item) for item in items[mask[heap]])[:4]
        for heap in range(9)
    ]
    expected = [
        (heap, item, -score) for heap in range(9) for score, item in top_k[heap]
    ]
    assert list(zip(*single_pass.entries())) == list(zip(*right.entries())) == expected


def test_mining_matches_brute_force(spark):
    rows = generate_vectors(300, 70)
    expected = expected_hard_negatives(rows, lambda vec_id: vec_id % 5 == 0)
    assert_rows(
        mine_hard_negatives(table(spark, rows, VECTORS_SCHEMA), "vec_id % 5 = 0"),
        expected,
    )
    assert len(expected) > 500


def test_handles_small_tiles_and_null_or_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 25)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    monkeypatch.setattr(hard_negatives, "CANDIDATES_AT_ONCE", 9)
    monkeypatch.setattr(strassen, "LEAF", 2)
    rows = generate_vectors(80, 5)
    rows += [rows[3], rows[3], (None, *rows[4][1:]), (None, *rows[4][1:])]
    mined = mine_hard_negatives(
        table(spark, rows, VECTORS_SCHEMA),
        "true",
        positives=3,
        negatives=3,
        window=(0.5, 1.25),
    )
    assert_rows(
        mined, expected_hard_negatives(rows, lambda vec_id: True, 3, ("0.5", "1.25"))
    )


def test_window_bounds_are_inclusive_with_long_vectors_and_column_name_collisions(
    spark,
):
    values = {
        1: (1, "a"),
        2: (100, "a"),
        3: (101, "b"),
        4: (100, "b"),
        5: (80, "b"),
        6: (79, "b"),
        7: (80, "c"),
    }
    rows = [
        (vec_id, [0.0] * 20_000 + [float(x)], label, "own", 0, 0)
        for vec_id, (x, label) in values.items()
    ]
    vectors = table(
        spark,
        rows,
        "`my.id` int, embedding array<double>, kind string, label string, key int, rank int",
    )
    mined = mine_hard_negatives(
        vectors, "`my.id` = 1", scale=1, id_col="my.id", label_col="kind"
    )
    assert_rows(
        mined, [(1, 2, 1, 4, 100, 100), (1, 2, 2, 5, 100, 80), (1, 2, 3, 7, 100, 80)]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0], "a"), (3, [1.0], "a")], [(2, [1.0], "a"), (4, None, "a")]],
    ids=str,
)
def test_returns_empty_without_rows_anchors_or_positives(spark, rows):
    assert_rows(
        mine_hard_negatives(table(spark, rows, VECTORS_SCHEMA), "vec_id % 2 = 0"), []
    )


def test_rejects_scores_that_overflow_int64(spark):
    with pytest.raises(Exception, match="smaller scale"):
        mine_hard_negatives(
            table(spark, [(1, [1e9], "a"), (2, [1e9], "a")], VECTORS_SCHEMA), "true"
        ).collect()
