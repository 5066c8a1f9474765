"""Group vectors by cosine similarity, pruning pairs with randomly rotated binary codes (RaBitQ; Gao and Long, 2024).

A unit vector is randomly rotated and quantised to its signs. Dividing the code by a stored correction factor (the
cosine between code and vector) gives an unbiased estimate of the vector with a known error. Each vector has two codes
from independent rotations, so one vector's first code and another's second give an unbiased estimate of their cosine.

Only the codes are shuffled to the cells where pairs are compared. A full vector is sent only to cells where the upper
confidence bound of one of its pairs reaches the threshold, and only those candidate pairs are verified exactly.
"""

from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, xxhash64

from touchledger.llm.arrays import list_array
from touchledger.llm.frames import (
    KeyedFrame,
    broadcast_if_small,
    stage,
    with_arrow_columns,
)
from touchledger.llm.vector_cells import Cells
from touchledger.operators.graphs import connected_components
from touchledger.operators.joins import lookup

# Cells with more vectors than this are split into chunks, and each pair of chunks is compared in its own task.
CHUNK_VECTORS = 384

_MIN_CODE_BITS = 256
_COMPONENTS_PER_BATCH = 1 << 20
_ENCODED_SCHEMA = "code binary, factors array<float>, cells array<long>"
_TILE_KEY = ["dimension", "band", "cell", "low_chunk", "high_chunk"]
_VALID_VECTOR_SQL = "exists(vector, x -> x != 0) AND forall(vector, x -> (abs(x) < double('infinity')) IS TRUE)"


def group_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.9999,
    deviations: float = 5.0,
    sample_size: int = 2_000,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``, with no false positives.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors
    of different dimensions. Any dimension is supported, and exact duplicates, found by a 128-bit digest, always link.
    Each input row produces one output row and is treated as a separate vector, even if its id is null or duplicated.
    Ids must be integers, and null ids sort last.

    Args:
        recall: The probability that a pair exactly at the threshold shares a cell. It is higher for closer pairs.
        deviations: The width of the confidence bound in standard deviations; 5 misses 3 pairs in 10 million.
        sample_size: The number of vectors sampled to the driver to centre the cells. Affects cost, not recall.

    Returns:
        The input columns plus the following, which replace input columns of the same name: ``n_links``,
        ``component_id`` (the minimum id in the connected component) and ``kept`` (true for each component's first row).
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold and the recall must lie strictly between 0 and 1"
        )
    keyed = KeyedFrame(vectors, id=id_col, vector=vector_col)
    hashed = keyed.rows.withColumn(
        "digest",
        expr(
            f"IF({_VALID_VECTOR_SQL}, array(xxhash64(vector), xxhash64(1, vector)), NULL)"
        ),
    )
    by_digest = hashed.filter("digest IS NOT NULL").groupBy("digest")
    first_keys = stage(
        by_digest.agg(F.min("key").alias("key"), count("*").alias("copies"))
    )
    distinct = keyed.rows.select("key", "vector").join(
        broadcast_if_small(first_keys.drop("digest")), "key"
    )
    cells = Cells.fitted(
        _sample_unit_vectors(distinct, sample_size, seed),
        first_keys.count(),
        threshold,
        recall,
        seed,
    )
    search = _SimilaritySearch(threshold, deviations, seed, cells)
    encoded = stage(
        with_arrow_columns(distinct, _ENCODED_SCHEMA, lambda: search.encode)
    )

    tiles = _assign_tiles(encoded)
    candidates = tiles.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: search.shortlist(tile), tiles.schema
    )
    candidate_tiles = lookup(
        candidates, encoded.select("key", "vector", "copies"), ["key"]
    ).groupBy(*_TILE_KEY)
    linked = stage(
        candidate_tiles.applyInArrow(
            lambda tile: search.link(tile), "key long, links long, least long"
        )
    )

    roots = connected_components(
        linked.filter("least < key")
        .selectExpr("key AS high", "least AS low")
        .distinct()
    )
    link_counts = lookup(
        first_keys, linked.groupBy("key").agg(F.sum("links").alias("links")), ["key"]
    )
    summary = lookup(link_counts, roots, {"node": "key"}).selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, key) AS root",
    )
    joined = lookup(hashed, summary, ["digest"], spread_by="key").withColumn(
        "component", coalesce("root", "key")
    )
    with_ids = keyed.keys_to_ids(
        joined.withColumn("kept", expr("key = component")), "component"
    )
    return keyed.restore(
        with_ids,
        {
            "n_links": "coalesce(n_links, 0L)",
            "component_id": "component",
            "kept": "kept",
        },
    )


def _sample_unit_vectors(df: DataFrame, size: int, seed: int) -> np.ndarray:
    """Sample up to ``size`` vectors by hash and return those of the most common dimension as unit vectors."""
    sample = (
        df.orderBy(xxhash64(lit(seed), "key"))
        .limit(size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    if not len(dimensions := sample.value_lengths().to_numpy()):
        return np.empty((0, 0))
    vectors, norms = _scale_vectors(
        sample.filter(dimensions == np.bincount(dimensions).argmax())
    )
    return vectors / norms[:, None]


def _assign_tiles(encoded: DataFrame) -> DataFrame:
    """Replicate each code once per band and, in oversized cells, once per chunk it must be compared with."""
    banded = encoded.selectExpr(
        "*", "size(vector) AS dimension", "posexplode(cells) AS (band, cell)"
    ).filter("cell >= 0")
    members = banded.selectExpr(
        "key",
        "code",
        "factors",
        *_TILE_KEY[:3],
        "slice(cells, 1, band) AS earlier_cells",
    )
    cell_key = _TILE_KEY[:3]
    num_chunks = members.groupBy(*cell_key).agg(
        expr(f"ceil(count(*) / {CHUNK_VECTORS}) AS chunks")
    )
    joined = lookup(
        members, broadcast_if_small(stage(num_chunks.filter("chunks > 1"))), cell_key
    ).fillna({"chunks": 1})
    exploded = joined.selectExpr(
        "*",
        "pmod(xxhash64(key), chunks) AS chunk",
        "explode(sequence(0, chunks - 1)) AS other",
    )
    return exploded.selectExpr(
        *members.columns,
        "chunk",
        "least(chunk, other) AS low_chunk",
        "greatest(chunk, other) AS high_chunk",
    )


class Quantiser:
    """Binary quantiser with two random rotations for vectors of one dimension, zero-padded to the code length."""

    def __init__(self, dimension: int, seed: int):
        self.dimension = dimension
        self.bits = max(_MIN_CODE_BITS, 64 * ceil(dimension / 64))
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(2, self.bits, dimension))
        )
        self._rotations = (
            q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
        ).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode unit vectors as sign bits (vectors, 2, bits) and correction factors (vectors, 2)."""
        rotated = (unit_vectors.astype(np.float32) @ self._rotations.mT).transpose(
            1, 0, 2
        )
        return rotated > 0, np.abs(rotated).sum(axis=2) / self.bits**0.5

    def estimates(self, bits: np.ndarray, factors: np.ndarray, side: int) -> np.ndarray:
        """Return an unbiased estimate of each unit vector from its code at index ``side``."""
        signs = 2 * bits[:, side].astype(np.float32) - 1
        return signs @ self._rotations[side] / (self.bits**0.5 * factors[:, side, None])

    def deviation(
        self, left_factors: np.ndarray, right_factors: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return the standard deviation of the cosine estimate, given the true value ``cosine``.

        A vector estimate's error has squared norm 1 / factor^2 - 1 and a random direction orthogonal to the vector.
        """
        left_var, right_var = (
            (1 / factors**2 - 1) / (self.bits - 1)
            for factors in (left_factors, right_factors)
        )
        return np.sqrt(
            (left_var + right_var) * (1 - cosine**2)
            + left_var * right_var * (self.dimension - 1)
        )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side encoding, candidate selection and exact verification."""

    threshold: float
    deviations: float
    seed: int
    cells: Cells
    _quantisers: dict[int, Quantiser] = field(default_factory=dict)

    def encode(self, batch: pa.RecordBatch) -> tuple:
        """Compute the binary code, correction factors and cell assignments of each vector."""
        dimensions = batch["vector"].value_lengths().to_numpy()
        num_rows = len(batch)
        codes = np.empty(num_rows, object)
        factors = np.empty((num_rows, 2), np.float32)
        cells = np.empty((num_rows, self.cells.bands), np.int64)
        for dimension in np.unique(dimensions).tolist():
            indices = np.flatnonzero(dimensions == dimension)
            vectors, norms = _scale_vectors(batch["vector"].take(indices))
            bits, factors[indices] = self._quantiser(dimension).encode(
                vectors / norms[:, None]
            )
            codes[indices] = np.fromiter(
                (code.tobytes() for code in np.packbits(bits, axis=2)), object
            )
            cells[indices] = self.cells.of(vectors / norms[:, None])
        list_arrays = (
            list_array(matrix.ravel(), np.full(num_rows, matrix.shape[1]))
            for matrix in (factors, cells)
        )
        return pa.array(codes, pa.binary()), *list_arrays

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Return the rows of a tile that belong to a candidate pair needing exact verification."""
        return tile.take(
            np.flatnonzero(np.bincount(np.concatenate(self._undecided_pairs(tile))))
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs and return each linked row's link count and minimum reachable key in the tile."""
        left, right = self._undecided_pairs(tile)
        vectors, norms = _scale_vectors(tile["vector"].combine_chunks())
        dot_products = np.empty(len(left))
        batch_size = max(1, _COMPONENTS_PER_BATCH // vectors.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ):
            dot_products[batch] = np.einsum(
                "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
            )
        is_match = dot_products / (norms[left] * norms[right]) >= self.threshold
        src = np.concatenate([left[is_match], right[is_match]])
        dst = np.concatenate([right[is_match], left[is_match]])
        keys = tile["key"].to_numpy()
        n_links = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
            np.int64
        )
        return pa.table(
            {
                "key": keys,
                "links": n_links,
                "least": _find_component_roots(keys, src, dst),
            }
        ).filter(n_links > 0)

    def _undecided_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs whose upper bound reaches the threshold and that share no cell in an earlier band."""
        dimension, band, _, low_chunk, high_chunk = (
            tile[name][0].as_py() for name in _TILE_KEY
        )
        quantiser = self._quantiser(dimension)
        keys = tile["key"].to_numpy()
        chunks = tile["chunk"].to_numpy()
        codes = np.frombuffer(b"".join(tile["code"].to_numpy()), np.uint8)
        bits = np.unpackbits(codes).reshape(len(tile), 2, -1)
        factors = tile["factors"].combine_chunks().flatten().to_numpy().reshape(-1, 2)

        left = np.flatnonzero(chunks == low_chunk)
        right = np.flatnonzero(chunks == high_chunk)
        cosines = (
            quantiser.estimates(bits, factors, 0)[left]
            @ quantiser.estimates(bits, factors, 1)[right].T
        )
        margins = self.deviations * quantiser.deviation(
            factors[left, :1], factors[right, 1], self.threshold
        )
        mask = (cosines + margins >= self.threshold) & (
            (low_chunk != high_chunk) | (keys[left, None] < keys[right])
        )
        if mask.any():
            for prev_cells in (
                tile["earlier_cells"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(tile), band)
                .T
            ):
                mask &= (prev_cells[left, None] != prev_cells[right]) | (
                    prev_cells[right] < 0
                )
        left_idx, right_idx = np.nonzero(mask)
        return left[left_idx], right[right_idx]

    def _quantiser(self, dimension: int) -> Quantiser:
        if dimension not in self._quantisers:
            self._quantisers[dimension] = Quantiser(dimension, self.seed)
        return self._quantisers[dimension]


def _scale_vectors(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as scaled doubles, with norms. Power-of-two scaling is exact and avoids overflow."""
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _find_component_roots(
    keys: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum key in each row's connected component. Every edge must be given in both directions."""
    sorted_keys, ranks = np.unique(keys, return_inverse=True)
    roots = np.arange(len(keys))
    src = ranks[src]
    dst = ranks[dst]
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return sorted_keys[roots[ranks]]
