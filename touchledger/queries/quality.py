"""Queries for data-quality checks and reconciliations."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.jobs import quality
from touchledger.operators.exports import DAILY_FEEDS, HITS, VISITS
from touchledger.operators.maintenance import union_all
from touchledger.quality import checks, logs, reconcile
from touchledger.queries.base import RUN_SETTINGS, load_feeds, load_landed_tables
from touchledger.sources.scratch import stage, staging_scope
from touchledger.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the data-quality report with the result of every check."""
    tables = load_landed_tables(spark, folder)
    with staging_scope(spark):
        tables = tables.with_mart(stage(tables.mart(*quality.MART_INPUTS)))
        return quality.publish_report(Warehouse.scratch(spark), tables, tables.landing)


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys in the raw tracker feeds, the loaded tables and the mart."""
    tables = load_landed_tables(spark, folder)
    groups = {
        f"raw_{feed.table}": [(tables.landing.read(feed.source), *feed.key)]
        for feed in (VISITS, HITS)
    }
    groups |= {
        group: get_keyed_tables(tables)
        for group, get_keyed_tables in quality.TABLE_GROUPS.items()
    }
    return union_all(
        checks.check_duplicates(*keyed_tables).selectExpr(
            f"'duplicates_{group}' AS check_name", "*"
        )
        for group, keyed_tables in groups.items()
    )


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the main tables' row counts have not dropped below those stored by the previous run."""
    warehouse = Warehouse.scratch(spark)
    tables = load_landed_tables(spark, folder)
    quality.track_row_counts(warehouse, tables.previous_run())
    return quality.track_row_counts(warehouse, tables)


def check_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Check the fill rate of the mart's monitored columns as of each day, flagging sudden drops as errors."""
    return checks.check_fill_rate(
        load_landed_tables(spark, folder).mart(
            "visit_day", *checks.WATCHED_COLUMNS.values()
        )
    )


def check_identity_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Count identity pairs on each day and warn when growth falls below its usual rate."""
    return checks.check_growth(
        checks.pair_counts(
            load_landed_tables(spark, folder).sightings, RUN_SETTINGS.run_day
        )
    )


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check the age of the latest visit in the mart, overall and per channel."""
    return checks.check_freshness(
        load_landed_tables(spark, folder).mart("last_source", "visit_ts"),
        RUN_SETTINGS.run_at,
    )


def check_date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three longest date ranges with no visits in the mart."""
    return checks.date_gaps(
        load_landed_tables(spark, folder).mart("visit_day"), "visit_day"
    )


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys that are duplicated within a single visit or cost export."""
    landing = load_feeds(spark, folder)
    return union_all(
        checks.key_violations(feed, landing.read(feed.source)) for feed in DAILY_FEEDS
    )


def run_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the error and warning counts for each run in the loader logs."""
    return logs.run_summaries(load_feeds(spark, folder).read("loader_logs"))


def run_error_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run in the loader logs with the line at which it exhausted its error budget, if any."""
    return logs.error_budget(load_feeds(spark, folder).read("loader_logs"))


def reconcile_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the ad platform's reported spend with the cost allocated to visits, overall and per month."""
    tables = load_landed_tables(spark, folder)
    return reconcile.reconcile_spend(
        tables.ad_costs, tables.mart("visit_day", "ad_cost")
    )


def reconcile_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the ad platform's billed clicks with the tracker's paid visits, per ad and day."""
    tables = load_landed_tables(spark, folder)
    clicks = tables.mart("visit_day", "last_ad_id")
    return reconcile.reconcile_clicks(
        tables.ad_costs, clicks, *RUN_SETTINGS.report_days
    )


def reconcile_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each day's booked payments and registrations with those attributable to a visit."""
    return reconcile.reconcile_revenue(
        *load_landed_tables(spark, folder).attribution_inputs()
    )


def reconcile_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many of the hits referenced by visits exist in the hits table, per day."""
    tables = load_landed_tables(spark, folder)
    return reconcile.reconcile_hits(tables.visits, tables.hits)
