"""Compute exact corpus-wide counts of words, shingles or windows and join them back to their documents.

Documents are partitioned into blocks of bounded size, and features into the same number of buckets. Each block
pre-aggregates its counts before the shuffle, so even a very frequent feature produces only one record per block.
Nothing is broadcast, and since a row's block depends only on its key, a retried task emits the same packets.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from touchledger.llm.arrays import mark_run_starts, parent_indices, find_runs
from touchledger.llm.packets import (
    PACKET_SCHEMA,
    Post,
    get_destination,
    make_records,
    unpack,
)

# Target text size per block. A task needs about twenty times this much memory to process a block.
BLOCK_BYTES = 8 << 20

_PARTIAL_COUNT_DTYPE = np.dtype([("feature", "u8"), ("count", "u4"), ("block", "u4")])
_TOTAL_COUNT_DTYPE = np.dtype([("feature", "u8"), ("count", "i8")])


class Features(NamedTuple):
    """The 64-bit hash of every feature occurrence in a block.

    If ``routes`` provides a second hash for bucketing, two features collide only if both hashes match.
    The collision probability stays constant as the corpus, and with it the number of buckets, grows.
    """

    hashes: np.ndarray
    routes: np.ndarray | None = None


class FeatureCounts:
    """Corpus-wide occurrence counts for the features in one block."""

    def __init__(self, packets: pa.Table):
        totals = unpack(packets, _TOTAL_COUNT_DTYPE)
        self._repeated = totals["feature"].copy()
        self._counts = totals["count"].copy()

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count for each feature hash."""
        return np.append(self._counts, 1)[_find_indices(hashes, self._repeated)]

    def rarest_first(
        self, hashes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate each of the concatenated feature lists and sort by count, then hash, consistently across blocks.

        Returns:
            The flattened members of the resulting sets, their counts, and the size of each set.
        """
        order = np.argsort(self._repeated)
        order = order[np.argsort(self._counts[order], kind="stable")]
        ranks = _find_indices(hashes, self._repeated[order]).astype(np.int64)
        # A feature that occurs once appears in no other set, so singletons can come first in any order.
        singletons = np.flatnonzero(ranks < 0)
        ranks += len(singletons)
        ranks[singletons] = np.arange(len(singletons))
        sort_keys = np.sort(parent_indices(lengths) << 32 | ranks)
        sort_keys = sort_keys[mark_run_starts(sort_keys)]
        ranks = sort_keys & 0xFFFFFFFF
        members = np.concatenate([hashes[singletons], self._repeated[order]])[ranks]
        counts = np.concatenate(
            [np.ones(len(singletons), np.int64), self._counts[order]]
        )[ranks]
        return (
            members,
            counts,
            np.diff(np.searchsorted(sort_keys, np.arange(len(lengths) + 1) << 32)),
        )


class TextBlocks:
    """Rows with a unique ``key`` and a ``text``, hash-partitioned into blocks.

    The constructor runs a Spark job to compute the total text size. The texts are shuffled only once per Spark
    query, regardless of how many times that query processes the blocks.

    Attributes:
        post: Routes packets to the blocks and to the same number of buckets.
    """

    def __init__(self, df: DataFrame):
        total_bytes = (
            df.selectExpr("sum(64L + coalesce(octet_length(text), 0))").first()[0] or 0
        )
        num_blocks = max(
            ceil(total_bytes / BLOCK_BYTES),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        self._block = pmod(xxhash64("key"), lit(num_blocks)).cast("int")
        self._rows = df.withColumn("block", self._block)
        self.post = Post.serving(num_blocks)

    def alongside(self, df: DataFrame) -> GroupedData:
        """Group another DataFrame by the block of each row's ``key``, for cogrouping in ``with_packets``."""
        return df.withColumn("block", self._block).groupBy("block")

    def with_packets(
        self,
        packets: GroupedData,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``func`` with each block's ID, its rows sorted by key, and the packets sent to it."""

        def process_block(
            block: tuple, rows: pa.Table, block_packets: pa.Table
        ) -> pa.Table:
            return func(
                block[0].as_py(),
                rows.drop_columns("block").sort_by("key"),
                block_packets,
            )

        return (
            self._rows.groupBy("block")
            .cogroup(packets)
            .applyInArrow(process_block, schema)
        )

    def with_counts(
        self,
        extract_features: Callable[[pa.Table], Features],
        func: Callable[[int, pa.Table, FeatureCounts], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Count features across all blocks, then call ``func`` with each block's ID, rows and feature counts."""
        post = self.post

        def count_block_features(block: tuple, rows: pa.Table) -> pa.Table:
            return _emit_partial_counts(block[0].as_py(), extract_features(rows), post)

        partial_counts_df = self._rows.groupBy("block").applyInArrow(
            count_block_features, PACKET_SCHEMA
        )
        totals_df = post.deliver(partial_counts_df, _PARTIAL_COUNT_DTYPE).applyInArrow(
            lambda packets: _total(packets, post), PACKET_SCHEMA
        )
        totals_by_block = post.deliver(totals_df, _TOTAL_COUNT_DTYPE)
        return self.with_packets(
            totals_by_block,
            lambda block, rows, packets: func(block, rows, FeatureCounts(packets)),
            schema,
        )


def _emit_partial_counts(block: int, features: Features, post: Post) -> pa.Table:
    """Count each feature within a block and send the partial count to the feature's bucket."""
    if features.routes is None:
        hashes = routes = np.sort(features.hashes)
    else:
        order = np.argsort(features.hashes)
        hashes = features.hashes[order]
        routes = features.routes[order]
    run_starts, counts = find_runs(mark_run_starts(hashes))
    partial_counts = make_records(
        _PARTIAL_COUNT_DTYPE,
        len(run_starts),
        feature=hashes[run_starts],
        count=counts,
        block=block,
    )
    return post.pack(block, post.address_of(routes[run_starts]), partial_counts)


def _total(packets: pa.Table, post: Post) -> pa.Table:
    """Sum a bucket's partial counts and send each block the totals for its features that repeat in the corpus."""
    partial_counts = unpack(packets, _PARTIAL_COUNT_DTYPE)
    partial_counts = partial_counts.take(np.argsort(partial_counts["feature"].copy()))
    run_starts, run_lengths = find_runs(mark_run_starts(partial_counts["feature"]))
    counts = np.repeat(
        np.add.reduceat(partial_counts["count"], run_starts, dtype=np.int64),
        run_lengths,
    )
    repeated = np.flatnonzero(counts > 1)
    totals = make_records(
        _TOTAL_COUNT_DTYPE,
        len(repeated),
        feature=partial_counts["feature"][repeated],
        count=counts[repeated],
    )
    return post.pack(
        get_destination(packets), partial_counts["block"][repeated], totals
    )


def _find_indices(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``among``, or -1 if it is not found."""
    return pc.index_in(values, pa.array(among)).fill_null(-1).to_numpy()
