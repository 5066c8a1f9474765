"""Daily export feeds: visits, hits, and ad spend by ad and by keyword.

An export's last day is incomplete, so the next export includes that day again. The later export
overwrites the entire day, so rows missing from it are dropped.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.dates import build_date_spine, period_start, sql_literal
from touchledger.functions.parsing import coerce_types, parse_column
from touchledger.operators.maintenance import (
    deduplicate_keep_first,
    get_latest_exports,
    get_first_per_group,
    union_all,
)
from touchledger.settings import Settings

# Target types for non-string columns.
VISIT_TYPES = {
    "date_time": "timestamp_ntz",
    "page_views": "int",
    "duration": "int",
    "is_new_client": "smallint",
    "bounce": "smallint",
    "device": "smallint",
    "time_zone": "smallint",
    "cookies_on": "smallint",
    "scripts_on": "smallint",
}
HIT_TYPES = {
    "date_time": "timestamp_ntz",
    "is_page_view": "smallint",
    "not_bounce": "smallint",
}
COST_TYPES = {
    "report_date": "date",
    "campaign_id": "bigint",
    "impressions": "int",
    "click_count": "int",
    "cost_micros": "bigint",
}
COST_MEASURES = ("impressions", "click_count", "cost_micros")


def clean_visits(lines: DataFrame) -> DataFrame:
    """Cast raw visits to their target types and add ``visit_day``. Visit ids overflow bigint, so they stay strings."""
    return _clean_tracker_lines(lines, "visit", VISIT_TYPES)


def clean_hits(lines: DataFrame) -> DataFrame:
    """Cast raw hits to their target types and add ``hit_day``."""
    return _clean_tracker_lines(lines, "hit", HIT_TYPES)


def clean_costs(lines: DataFrame) -> DataFrame:
    """Cast either spend report to its target types and add a decimal ``cost``. Unparseable measures default to 0."""
    typed_df = coerce_types(
        lines, _get_string_fields(lines) | COST_TYPES
    ).withColumnRenamed("report_date", "cost_day")
    filled_df = typed_df.fillna(0, COST_MEASURES)
    return filled_df.selectExpr(
        "*", "CAST(cost_micros * 0.000001 AS DECIMAL(19, 6)) AS cost"
    )


def _clean_tracker_lines(
    lines: DataFrame, entity: str, column_types: Mapping[str, str]
) -> DataFrame:
    dated_df = lines.withColumn(
        f"{entity}_day", parse_column("date_time", "timestamp_ntz").cast("date")
    )
    typed_df = coerce_types(
        dated_df, {**_get_string_fields(lines, but=f"{entity}_id"), **column_types}
    )
    return typed_df.withColumnRenamed("date_time", f"{entity}_ts")


def _get_string_fields(lines: DataFrame, but: str | None = None) -> dict[str, str]:
    return {
        name: dtype for name, dtype in lines.dtypes if dtype == "string" and name != but
    }


@dataclass(frozen=True)
class DailyFeed:
    """Configuration for loading the raw feed ``source`` into ``table``.

    The table is partitioned by ``grain``: by day for traffic, by month for the much smaller spend data.
    The initial request looks back ``reach`` days, or to the start of history if unset. With
    ``skips_unreadable``, a corrupt export is skipped and retried later instead of failing the load.
    """

    table: str
    source: str
    day: str
    grain: str
    key: tuple[str, ...]
    clean: Callable[[DataFrame], DataFrame]
    reach: int | None = None
    skips_unreadable: bool = False

    @property
    def keyed_by_id(self) -> bool:
        """Whether rows are keyed by their own id, which is never null and can appear on multiple days."""
        return self.day not in self.key

    @property
    def partition(self) -> str:
        """The partition column of the stored table."""
        return self.day.replace("day", self.grain)

    def partition_of(self, day: date | None) -> date | None:
        """Return the partition value for ``day``."""
        return day.replace(day=1) if day and self.grain == "month" else day

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the ``partition`` column to cleaned rows."""
        return df.withColumn(self.partition, period_start(self.day, self.grain))

    def as_stored(self, lines: DataFrame) -> DataFrame:
        """Convert raw rows to the stored table's schema."""
        return self.with_partition(self.clean(lines))

    def without_repeats(self, df: DataFrame) -> DataFrame:
        """Deduplicate cleaned rows by key, keeping the first one loaded."""
        return (
            get_first_per_group(df, self.key, ["load_seq"])
            if self.keyed_by_id
            else deduplicate_keep_first(df, self.key)
        )

    def current_lines(self, lines: DataFrame) -> DataFrame:
        """Return the cleaned rows from the latest export of each day, including duplicates."""
        return get_latest_exports(self.clean(lines), self.day)

    def current_rows(self, lines: DataFrame) -> DataFrame:
        """Return the deduplicated table that results from loading all of ``lines``, in any order."""
        return self.without_repeats(self.current_lines(lines))


VISITS = DailyFeed(
    "visits",
    "tracker_visits",
    "visit_day",
    "day",
    ("visit_id",),
    clean_visits,
    reach=360,
)
HITS = DailyFeed(
    "hits", "tracker_hits", "hit_day", "day", ("hit_id",), clean_hits, reach=360
)
AD_COSTS = DailyFeed(
    "ad_costs",
    "ad_cost_reports",
    "cost_day",
    "month",
    ("cost_day", "ad_id"),
    clean_costs,
    skips_unreadable=True,
)
KEYWORD_COSTS = DailyFeed(
    "keyword_costs",
    "keyword_cost_reports",
    "cost_day",
    "month",
    ("cost_day", "campaign_name", "ad_group_name", "criterion"),
    clean_costs,
    skips_unreadable=True,
)
COST_FEEDS = (AD_COSTS, KEYWORD_COSTS)
# Feeds loaded by the daily run. Hits are excluded because the mart does not depend on them.
DAILY_FEEDS = (VISITS, *COST_FEEDS)


def get_pending_ranges(
    feed: DailyFeed, df: DataFrame, settings: Settings, since: date | None = None
) -> DataFrame:
    """Return the date range still to be requested for a feed, given its stored or cleaned rows.

    The range starts at the latest available day, which may be incomplete, and ends the day before the run.
    With ``since``, return one row per run from that day onward, based on the exports available to that run.
    """
    first_run = since or settings.run_day
    available = df.filter(f"export_day <= {sql_literal(settings.run_day)}")
    exported_days = available.selectExpr(
        f"greatest(export_day, {sql_literal(first_run)}) AS run_day", feed.day
    )
    runs = union_all(
        [
            exported_days,
            build_date_spine(df.sparkSession, "run_day", first_run, settings.run_day),
        ]
    )
    initial_start = (
        f"date_sub(run_day, {feed.reach})"
        if feed.reach
        else sql_literal(settings.history_start)
    )
    return (
        runs.groupBy("run_day")
        .agg(F.max(feed.day).alias("day"))
        .selectExpr(
            f"'{feed.table}' AS feed",
            "run_day",
            "max(day) OVER (ORDER BY run_day) AS latest_day",
        )
        .selectExpr(
            "*",
            f"coalesce(latest_day, {initial_start}) AS range_start",
            "date_sub(run_day, 1) AS range_end",
        )
        .selectExpr("*", "range_start < range_end AS is_pending")
    )
