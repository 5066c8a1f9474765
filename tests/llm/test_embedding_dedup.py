"""Test the accuracy of quantized cosine estimates, and compare vector grouping with a brute-force all-pairs search."""

import math

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.brute_force import assert_rows
from tests.llm.made_up import sort_by_id_and_hash, table, with_duplicate_and_null_ids
from touchledger.llm import embedding_dedup, vector_cells
from touchledger.llm.embedding_dedup import Quantiser, group_similar_vectors
from touchledger.llm.vector_cells import Cells

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def generate_vectors() -> list[tuple]:
    """Generate duplicated invalid vectors, extreme and low-dimensional vectors, and clusters with cosines around 0.95."""
    rng = np.random.default_rng(1)
    clusters = np.repeat(rng.normal(size=(30, 24)), 6, axis=0) + rng.normal(
        0, 0.24, (180, 24)
    )
    vectors = [
        *INVALID_VECTORS * 2,
        [1e300, 1e299],
        [1e-300, 1e-301],
        [1.0, 0.0],
        [1.0, -0.0],
        [2.0],
        *clusters.tolist(),
    ]
    return list(zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True))


@pytest.mark.parametrize(
    "rows",
    [
        with_duplicate_and_null_ids(generate_vectors()),
        list(enumerate(INVALID_VECTORS)),
        [],
    ],
    ids=len,
)
def test_vector_groups_match_brute_force(spark, rows):
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    assert_rows(
        group_similar_vectors(vectors_df).drop("embedding"),
        brute_force.vector_groups(sort_by_id_and_hash(vectors_df), 0.95),
    )


def test_skewed_cell_is_chunked_without_double_counting_edges(spark, monkeypatch):
    monkeypatch.setattr(vector_cells, "CELL_VECTORS", 32)
    monkeypatch.setattr(embedding_dedup, "CHUNK_VECTORS", 40)
    dense_cluster = 1 + np.random.default_rng(2).normal(0, 0.2, (120, 24))
    rows = sorted([*generate_vectors(), *enumerate(dense_cluster.tolist(), 1000)])
    groups_df = group_similar_vectors(table(spark, rows, VECTORS_SCHEMA))
    assert_rows(groups_df.drop("embedding"), brute_force.vector_groups(rows, 0.95))


def test_cosine_estimates_are_unbiased_with_expected_std_dev():
    unit_vectors = np.zeros((2, 16))
    unit_vectors[0, 0], unit_vectors[1, :2] = 1, (0.95, math.sqrt(1 - 0.95**2))
    z_scores = []
    for seed in range(400):
        quantiser = Quantiser(16, seed)
        bits, factors = quantiser.encode(unit_vectors)
        estimate = (
            quantiser.estimates(bits, factors, 0)[0]
            @ quantiser.estimates(bits, factors, 1)[1]
        )
        z_scores.append(
            (estimate - 0.95) / quantiser.deviation(factors[0, 0], factors[1, 1], 0.95)
        )
    assert abs(np.mean(z_scores)) < 0.15
    assert 0.85 < np.std(z_scores) < 1.15


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_correlated_vectors(count: int, mean_cosine: float) -> np.ndarray:
    noise = np.random.default_rng(3).normal(size=(count, 64)) / 8
    return l2_normalize(
        math.sqrt(mean_cosine) * np.eye(64)[0] + math.sqrt(1 - mean_cosine) * noise
    )


def generate_neighbors_at_cosine(cosine: float, unit_vectors: np.ndarray) -> np.ndarray:
    noise = np.random.default_rng(4).normal(size=unit_vectors.shape)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1)[:, None] * unit_vectors
    )


@pytest.mark.parametrize(
    ("count", "mean_cosine"),
    [(50_000, 0), (50_000, 0.5), (50_000, 0.7), (10**7, 0.7), (10**9, 0)],
)
def test_cells_prune_candidate_pairs_with_high_recall_at_threshold(count, mean_cosine):
    train_vectors, test_vectors = np.split(
        generate_correlated_vectors(4_000, mean_cosine), 2
    )
    cells = Cells.fitted(train_vectors, count, threshold=0.95, recall=0.9999, seed=0)
    assert cells.pair_share(test_vectors) < 0.15
    near_mean_vectors = generate_neighbors_at_cosine(
        0.99, np.tile(np.eye(64)[0], (500, 1))
    )
    for query_vectors in (test_vectors, near_mean_vectors):
        query_cells = cells.of(query_vectors)
        neighbor_cells = cells.of(generate_neighbors_at_cosine(0.95, query_vectors))
        assert ((query_cells == neighbor_cells) & (query_cells >= 0)).any(
            axis=1
        ).mean() >= 0.99


def test_finds_all_edges_among_correlated_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_cells, "CELL_VECTORS", 3)
    unit_vectors = np.vstack([generate_correlated_vectors(200, 0.7), np.eye(64)[:1]])
    rows = list(
        enumerate(
            [
                *unit_vectors.tolist(),
                *generate_neighbors_at_cosine(0.951, unit_vectors).tolist(),
                [1.0, 2.0],
                [1.0, 2.1],
            ]
        )
    )
    groups_df = group_similar_vectors(table(spark, rows, VECTORS_SCHEMA))
    assert_rows(groups_df.drop("embedding"), brute_force.vector_groups(rows, 0.95))
    assert Cells.fitted(
        unit_vectors, len(rows), threshold=0.95, recall=0.9999, seed=0
    ).centred


def test_threshold_is_inclusive_for_high_dimensional_vectors(spark):
    suffixes = [1.0, 0.0], [3.0, 4.0], [3.0, -4.001]
    vectors_df = table(
        spark,
        [(vec_id, [0.0] * 1_000 + suffix) for vec_id, suffix in enumerate(suffixes)],
        VECTORS_SCHEMA,
    )
    groups_df = group_similar_vectors(vectors_df, threshold=0.6).drop("embedding")
    assert_rows(groups_df, [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)])
