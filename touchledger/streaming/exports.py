"""Streams that maintain the visit, cost and daily campaign spend tables from the daily exports.

They apply the same rules as the batch load and share its delivery tracking state. A malformed cost report is
quarantined until it is repaired, while a malformed visit export stops its stream until then.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from touchledger.functions.dates import collect_distinct_days, on_days
from touchledger.jobs.exports import load_landed, load_lines
from touchledger.jobs.loose_files import readable_lines
from touchledger.operators.exports import AD_COSTS, COST_MEASURES, VISITS, DailyFeed
from touchledger.sources.landing import Landing
from touchledger.sources.warehouse import Warehouse
from touchledger.streaming.runner import Source, Stream

_SPEND_TABLE = "campaign_spend"
_AGGREGATED_FOLDERS_KEY = f"{_SPEND_TABLE}.folders"


@dataclass(frozen=True)
class ExportStream(Stream):
    """A stream used only for file discovery. The job reads the files itself so it can quarantine malformed ones.

    Spark reports each path only once, but a repair may overwrite a file in place. Every trigger therefore produces
    a micro-batch, even without new files, and the job also rechecks previously seen files.

    Attributes:
        refresh: Callback run after loading complete deliveries. Loose files go through ``update`` instead.
    """

    daily: DailyFeed
    refresh: Callable[[Warehouse], None]
    progress_folder: ClassVar[str] = "_export_streams"

    def _source(
        self, landing: Landing, warehouse: Warehouse, files_per_batch: int | None
    ) -> Source:
        def process_batch(new_files: DataFrame) -> None:
            if landing.is_divided(self.feed):
                load_landed(
                    warehouse,
                    landing,
                    self.daily,
                    collect_distinct_days(new_files, "day") - {None},
                )
                self.refresh(warehouse)
                return
            with readable_lines(
                warehouse,
                self.daily,
                {row.path for row in new_files.collect()} - {None},
            ) as lines:
                if lines is not None:
                    self.update(warehouse, lines)

        heartbeats = warehouse.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return (
            landing.arrivals(self.feed, files_per_batch).union(
                heartbeats.selectExpr("string(NULL)", "date(NULL)")
            ),
            process_batch,
        )


def build_table_stream(feed: DailyFeed) -> Stream:
    """Build a stream that merges a feed's lines into its table, restating any redelivered days."""
    return _build_export_stream(feed, feed.table, lambda warehouse: None)


def build_visits_stream() -> Stream:
    """Build the stream that maintains ``visits``."""
    return build_table_stream(VISITS)


def build_spend_stream() -> Stream:
    """Build the stream that merges report lines into ``ad_costs`` and aggregates them into ``campaign_spend``."""
    return _build_export_stream(AD_COSTS, _SPEND_TABLE, _refresh_spend)


def _build_export_stream(
    feed: DailyFeed, target: str, refresh: Callable[[Warehouse], None]
) -> Stream:
    def load_and_refresh(warehouse: Warehouse, lines: DataFrame) -> None:
        load_lines(warehouse, feed, lines)
        refresh(warehouse)

    return ExportStream(feed.source, target, load_and_refresh, feed, refresh)


def _refresh_spend(warehouse: Warehouse) -> None:
    """Re-aggregate the monthly cost partitions that any job has rewritten since the last refresh."""
    if not warehouse.has(AD_COSTS.table):
        return
    folders = {
        month.isoformat(): folder
        for month, folder in warehouse.dated_folders(AD_COSTS.table).items()
    }
    aggregated_folders = warehouse.state(_AGGREGATED_FOLDERS_KEY) or {}
    changed_months = {
        date.fromisoformat(month)
        for month, _ in folders.items() ^ aggregated_folders.items()
    }
    if warehouse.has(_SPEND_TABLE) and not changed_months:
        return
    costs = warehouse.read(AD_COSTS.table).filter(
        on_days(AD_COSTS.partition, changed_months)
    )
    aggs = count("*").alias("line_count"), *(
        F.sum(measure).alias(measure) for measure in COST_MEASURES
    )
    totals = costs.groupBy(AD_COSTS.partition, "cost_day", "campaign_id").agg(*aggs)
    with warehouse.change() as change:
        change.remember(_AGGREGATED_FOLDERS_KEY, folders)
        change.replace_partitions(
            _SPEND_TABLE, totals, AD_COSTS.partition, changed_months
        )
