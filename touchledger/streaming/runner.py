"""Streaming runner that passes micro-batches of newly landed files to a warehouse update function.

Corrections can arrive arbitrarily late, so there are no watermarks and late data is never dropped; state
lives in the warehouse tables. Spark's checkpoint tracks processed files. Every update is atomic and
idempotent, so replaying a batch after a restart is safe.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchledger.sources.landing import Landing
from touchledger.sources.scratch import stage, staging_scope
from touchledger.sources.warehouse import Warehouse
from touchledger.streaming.state import KeyedTable

# A streaming DataFrame and its micro-batch handler.
Source = tuple[DataFrame, Callable[[DataFrame], object]]


@dataclass(frozen=True)
class Stream:
    """A streaming job that maintains ``target`` by calling ``update`` on each micro-batch of ``feed``."""

    feed: str
    target: str | KeyedTable
    update: Callable[[Warehouse, DataFrame], object]
    progress_folder: ClassVar[str] = "_streams"

    @property
    def table(self) -> str:
        """The name of the target table."""
        return self.target if isinstance(self.target, str) else self.target.name

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the current snapshot of the target table."""
        return (
            warehouse.read(self.target)
            if isinstance(self.target, str)
            else self.target.read(warehouse)
        )

    def start(
        self,
        landing: Landing,
        warehouse: Warehouse,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If omitted, process all available files and stop."""
        source, process_batch = self._source(landing, warehouse, files_per_batch)

        def run_batch(batch: DataFrame, _batch_id: int) -> None:
            with staging_scope(warehouse.spark):
                process_batch(batch)

        checkpoint_path = f"{warehouse.root}/{self.progress_folder}/{self.table}"
        writer = source.writeStream.foreachBatch(run_batch).option(
            "checkpointLocation", checkpoint_path
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def drain(
        self, landing: Landing, warehouse: Warehouse, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all available files and return the target table."""
        self.start(
            landing, warehouse, files_per_batch=files_per_batch
        ).awaitTermination()
        if not warehouse.has(self.table):
            self.update(warehouse, landing.empty(self.feed))
        return self.read(warehouse)

    def _source(
        self, landing: Landing, warehouse: Warehouse, files_per_batch: int | None
    ) -> Source:
        stream_df, prepare_batch = landing.stream(self.feed, files_per_batch)
        # Stage the batch: updates scan it several times, and Spark cannot prune the columns of a micro-batch.
        return stream_df, lambda batch: self.update(
            warehouse, stage(prepare_batch(batch))
        )
