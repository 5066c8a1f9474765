"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Vectors are quantised to integers, so scores are exact and ranks do not depend on the machine or the summation order.
Anchors and candidates are hash-partitioned into blocks, and each *tile* multiplies one anchor block by one candidate
block. A tile keeps only its top-k candidates, which Spark then merges. There are two passes over the tiles: the first
finds each anchor's positives, whose scores define the score windows, and the second finds the top negatives per window.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from touchledger.functions.expressions import as_column
from touchledger.llm import strassen
from touchledger.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from touchledger.llm.frames import KeyedFrame, stage
from touchledger.operators.maintenance import union_all

# Target block size in vector components and in rows; the smaller limit applies. A tile holds two blocks.
BLOCK_COMPONENTS, BLOCK_ROWS = 1 << 21, 1 << 15
# Batch sizes for a single matrix multiplication within a tile.
ANCHORS_AT_ONCE, CANDIDATES_AT_ONCE = 128, 1_024

_VALID_ROW_SQL = "label IS NOT NULL AND forall(vector, x -> (abs(double(x)) < double('infinity')) IS TRUE)"
_MATCH_SCHEMA = "anchor long, slot long, key long, id long, score long"
_LEAST = np.iinfo(np.int64).min
_GREATEST = np.iinfo(np.int64).max


def mine_hard_negatives(
    vectors_df: DataFrame,
    is_anchor: Column | str,
    *,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[float, float] = (0.8, 1.0),
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Find each anchor's top positives and, for each positive, the top negatives within its score window.

    Each component x is quantised to floor(``scale`` * x), and a row's score is its inner product with the anchor. Rows
    are ranked by descending score, then ascending id. Every anchor is scored against every row, so the result is exact.

    Rows with a null label, a null vector, or a null or non-finite component are excluded. Vectors may have any
    length; shorter ones, including empty ones, are zero-padded. Ids must be integers. Rows with null or duplicate
    ids are treated as distinct, and null ids sort last. All other columns are dropped, regardless of their names.
    The result is empty if there are no anchors. The job fails if a score could overflow 64 bits.

    Args:
        is_anchor: Predicate on the input columns that selects the anchors. Null is treated as false.
        positives: Maximum number of positives (other rows with the same label) per anchor.
        negatives: Maximum number of negatives (rows with a different label) per positive.
        window: Inclusive lower and upper bounds on a negative's score, as multiples of the positive's score.

    Returns:
        ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``, ``positive_score`` and
        ``negative_score``.
    """
    low, high = (Fraction(bound).limit_denominator(10_000) for bound in window)
    if min(positives, negatives) < 1 or low > high:
        raise ValueError(
            "positives and negatives must be at least 1, and the window must not end before it starts"
        )
    input_cols = (
        col(f"`{name.replace('`', '``')}`") for name in (id_col, vector_col, label_col)
    )
    input_df = vectors_df.select(
        *input_cols, as_column(is_anchor).eqNullSafe(True)
    ).toDF("id", "vector", "label", "is_anchor")
    quantise_sql = (
        f"transform(vector, x -> floor({float(scale)!r}D * double(x))) AS vector"
    )
    valid_df = KeyedFrame(
        input_df, **{name: name for name in input_df.columns}
    ).rows.filter(_VALID_ROW_SQL)
    quantised_df = stage(
        valid_df.selectExpr(
            "key", "bigint(id) AS id", "label", "is_anchor", quantise_sql
        )
    )
    partitioner = _BlockPartitioner(quantised_df)
    anchors_df = quantised_df.filter("is_anchor")

    matches_df = partitioner.best(
        anchors_df, positives, lambda tile: _Tile(tile).positives(positives)
    )
    positives_df = stage(
        matches_df.selectExpr(
            "anchor",
            "rank - 1L AS slot",
            "id AS positive_id",
            "score AS positive_score",
        )
    )
    scores_df = positives_df.groupBy("anchor").agg(
        expr("sort_array(collect_list(positive_score), false) AS positive_scores")
    )
    scored_anchors_df = anchors_df.join(
        scores_df.withColumnRenamed("anchor", "key"), "key"
    )
    negatives_df = partitioner.best(
        scored_anchors_df,
        negatives,
        lambda tile: _Tile(tile).negatives(negatives, low, high),
    )

    pairs_df = positives_df.join(
        anchors_df.selectExpr("key AS anchor", "id AS anchor_id"), "anchor"
    )
    return negatives_df.join(pairs_df, ["anchor", "slot"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _BlockPartitioner:
    """Hash-partitions rows into blocks by key, so frequent labels and duplicates do not skew the tiles."""

    def __init__(self, df: DataFrame):
        count, num_anchors, max_dim = df.selectExpr(
            "count(*)", "count_if(is_anchor)", "max(size(vector))"
        ).first()
        block_rows = max(1, min(BLOCK_ROWS, BLOCK_COMPONENTS // (max_dim or 1)))
        self._rows = df
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        self._anchor_blocks = max(1, ceil(num_anchors / block_rows))
        self._candidate_blocks = ceil(
            max(count / block_rows, 2 * parallelism / self._anchor_blocks)
        )
        # AQE would size tasks by input size, but a tile's cost is the product of its two block sizes.
        self._tasks = min(
            self._anchor_blocks * self._candidate_blocks, 64 * parallelism
        )

    def best(
        self,
        anchors_df: DataFrame,
        count: int,
        search_fn: Callable[[pa.Table], pa.Table],
    ) -> DataFrame:
        """Search every tile and return the top ``count`` matches per ``anchor`` and ``slot``, with their ``rank``."""
        block_counts = {
            "anchor_block": self._anchor_blocks,
            "candidate_block": self._candidate_blocks,
        }

        def assign_tiles(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
            return df.selectExpr(
                "* EXCEPT (is_anchor)",
                f"{hash_col == 'anchor_block'} AS is_anchor",
                f"int(pmod(xxhash64(key), {block_counts[hash_col]})) AS {hash_col}",
                f"explode(sequence(0, {block_counts[replica_col] - 1})) AS {replica_col}",
            )

        tiled_dfs = assign_tiles(anchors_df, *block_counts), assign_tiles(
            self._rows, *reversed(block_counts)
        )
        tiles = (
            union_all(tiled_dfs)
            .repartition(self._tasks, *block_counts)
            .groupBy(*block_counts)
        )
        # Spark also applies the rank limit before the shuffle, so each task first merges the heaps of its own tiles.
        rank_window = Window.partitionBy("anchor", "slot").orderBy(desc("score"), "key")
        ranked_df = tiles.applyInArrow(search_fn, _MATCH_SCHEMA).withColumn(
            "rank", row_number().over(rank_window)
        )
        return ranked_df.filter(col("rank") <= count)


class TopKHeaps:
    """A batch of bounded heaps, each keeping its top ``size`` entries by descending score, then ascending item.

    Each heap is stored fully sorted, with its root (the worst entry) last. Its contents do not depend on insertion
    order, so heaps built from different candidates can be merged by inserting the entries of one into the other.
    """

    def __init__(self, count: int, size: int):
        self._scores = np.full((count, size), _LEAST)
        self._items = np.full((count, size), _GREATEST)

    def offer_matrix(
        self,
        heap_ids: np.ndarray,
        items: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Insert each row of ``scores`` into its heap where ``mask`` is true, skipping scores below the heap's root."""
        size = self._scores.shape[1]
        mask = mask & (scores >= self._scores[heap_ids, -1:])
        if len(overflow_rows := np.flatnonzero(np.count_nonzero(mask, axis=1) > size)):
            masked_scores = np.where(mask[overflow_rows], scores[overflow_rows], _LEAST)
            mask[overflow_rows] &= (
                masked_scores
                >= np.partition(masked_scores, -size, axis=1)[:, -size, None]
            )
        rows, columns = np.nonzero(mask)
        self.offer(heap_ids[rows], items[columns], scores[rows, columns])

    def offer(
        self, heap_ids: np.ndarray, items: np.ndarray, scores: np.ndarray
    ) -> None:
        """Insert each entry into the heap given by ``heap_ids``, keeping only the top entries of each heap."""
        affected_heaps = np.unique(heap_ids)
        size = self._scores.shape[1]
        heap_ids = np.concatenate([np.repeat(affected_heaps, size), heap_ids])
        items = np.append(self._items[affected_heaps], items)
        scores = np.append(self._scores[affected_heaps], scores)
        order = np.lexsort((items, ~scores, heap_ids))
        top_indices = order[
            find_runs(mark_run_starts(heap_ids[order]))[0][:, None] + np.arange(size)
        ]
        self._items[affected_heaps], self._scores[affected_heaps] = (
            items[top_indices],
            scores[top_indices],
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap id, item and score of every stored entry, best first within each heap."""
        occupied = self._items != _GREATEST
        return np.nonzero(occupied)[0], self._items[occupied], self._scores[occupied]


class _Tile:
    """One anchor block and one candidate block within a task. Rows are referenced by their index in key order."""

    def __init__(self, table: pa.Table):
        self._rows = table.sort_by("key").combine_chunks()
        self._keys = self._rows["key"].to_numpy()
        self._labels = (
            self._rows["label"].chunk(0).dictionary_encode().indices.to_numpy()
        )
        is_anchor = self._rows["is_anchor"].to_numpy()
        label_order = np.argsort(self._labels, kind="stable")
        self._anchors = label_order[is_anchor[label_order]]
        self._candidates = label_order[~is_anchor[label_order]]

        vectors = self._rows["vector"].chunk(0)
        lengths = vectors.value_lengths().to_numpy()
        self._matrix = np.zeros((len(table), lengths.max()), np.int64)
        self._matrix[np.arange(lengths.max()) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        norms = np.linalg.norm(self._matrix, axis=1)
        if (
            norms[self._anchors].max(initial=0) * norms[self._candidates].max(initial=0)
            >= 0.999 * 2**63
        ):
            raise OverflowError(
                "scores of these vectors may exceed 64 bits; choose a smaller scale"
            )

    def positives(self, count: int) -> pa.Table:
        """Return each anchor's top ``count`` candidates with the same label, excluding the anchor itself."""
        heaps = TopKHeaps(len(self._anchors), count)
        for batch_indices, candidates in self._portions():
            anchors = self._anchors[batch_indices]
            same_label = self._labels[anchors, None] == self._labels[candidates]
            # Both sides are sorted by label, so most batches have no label in common.
            if same_label.any():
                not_self = self._keys[anchors, None] != self._keys[candidates]
                heaps.offer_matrix(
                    batch_indices,
                    candidates,
                    self._scores(anchors, candidates),
                    same_label & not_self,
                )
        return self._found(heaps, self._anchors, np.zeros(len(self._anchors), np.int64))

    def negatives(self, count: int, low: Fraction, high: Fraction) -> pa.Table:
        """Return the top ``count`` negatives within the score window of each slot in ``positive_scores``."""
        score_lists = self._rows["positive_scores"].chunk(0).take(self._anchors)
        slot_counts = score_lists.value_lengths().to_numpy()
        pos_scores = score_lists.flatten().to_numpy().astype(object)
        bounds = (
            -(-pos_scores * low.numerator // low.denominator),
            pos_scores * high.numerator // high.denominator,
        )
        lower, upper = (
            bound.clip(int(_LEAST), int(_GREATEST)).astype(np.int64)[:, None]
            for bound in bounds
        )
        heaps = TopKHeaps(len(pos_scores), count)
        heap_offsets = lengths_to_offsets(slot_counts)
        for batch_indices, candidates in self._portions():
            anchors = self._anchors[batch_indices]
            scores = self._scores(anchors, candidates)
            is_negative = self._labels[anchors, None] != self._labels[candidates]
            for slot in range(slot_counts[batch_indices].max()):
                slot_rows = np.flatnonzero(slot_counts[batch_indices] > slot)
                heap_ids = heap_offsets[batch_indices[slot_rows]] + slot
                slot_scores = scores[slot_rows]
                mask = (
                    is_negative[slot_rows]
                    & (slot_scores >= lower[heap_ids])
                    & (slot_scores <= upper[heap_ids])
                )
                heaps.offer_matrix(heap_ids, candidates, slot_scores, mask)
        return self._found(
            heaps,
            self._anchors[parent_indices(slot_counts)],
            concat_ranges(0, slot_counts),
        )

    def _portions(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (indices into ``_anchors``, candidate row indices) that cover every pair exactly once."""
        for anchor_start in range(0, len(self._anchors), ANCHORS_AT_ONCE):
            batch_indices = np.arange(
                anchor_start, min(anchor_start + ANCHORS_AT_ONCE, len(self._anchors))
            )
            for candidate_start in range(0, len(self._candidates), CANDIDATES_AT_ONCE):
                yield batch_indices, self._candidates[
                    candidate_start : candidate_start + CANDIDATES_AT_ONCE
                ]

    def _scores(self, anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return strassen.multiply(
            self._matrix[anchors], np.ascontiguousarray(self._matrix[candidates].T)
        )

    def _found(
        self, heaps: TopKHeaps, anchor_by_heap: np.ndarray, slot_by_heap: np.ndarray
    ) -> pa.Table:
        heap_ids, candidates, scores = heaps.entries()
        group_columns = {
            "anchor": self._keys[anchor_by_heap[heap_ids]],
            "slot": slot_by_heap[heap_ids],
        }
        ids = self._rows["id"].take(candidates)
        return pa.table(
            group_columns | {"key": self._keys[candidates], "id": ids, "score": scores}
        )
