"""Queries for the ad platform's dimension tables and costs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.dates import on_days
from touchledger.jobs import advertising, marts
from touchledger.operators import creatives
from touchledger.operators.campaigns import get_campaigns_to_fetch
from touchledger.operators.listings import IMAGE_SCHEMA, flatten_ads
from touchledger.operators.maintenance import union_all
from touchledger.quality.checks import dimension_sizes
from touchledger.queries.base import RUN_SETTINGS, load_feeds, load_landed_tables
from touchledger.sources.scratch import staging_scope
from touchledger.sources.warehouse import Warehouse


def sync_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the campaign dimension after the previous and current runs. A renamed campaign keeps a single row."""
    warehouse = Warehouse.scratch(spark)
    tables = load_landed_tables(spark, folder)
    for run_tables in (tables.previous_run(), tables):
        advertising.sync_campaigns(warehouse, run_tables)
    return warehouse.read("campaigns")


def sync_creatives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versioned history of ad creatives. An ad is closed only once its deletion is confirmed."""
    warehouse = Warehouse.scratch(spark)
    advertising.load_creatives(
        warehouse, load_feeds(spark, folder), RUN_SETTINGS.history_start
    )
    return warehouse.read("creatives")


def restate_creatives(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the stored creative versions before and after backfilling a late snapshot from three weeks ago."""
    warehouse = Warehouse.scratch(spark)
    landing = load_feeds(spark, folder)
    histories = []
    is_late = on_days("snapshot_day", [RUN_SETTINGS.run_day - timedelta(weeks=3)])
    for batch_filter in (~is_late, is_late):
        pages, lookups = (
            landing.read(feed).filter(batch_filter)
            for feed in ("ad_pages", "ad_lookups")
        )
        with staging_scope(spark):
            advertising.sync_creatives(
                warehouse, pages, lookups, RUN_SETTINGS.history_start
            )
        histories.append(warehouse.read("creatives"))
    return creatives.diff_versions(*histories)


def campaign_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the lookup table that maps every id, label, current name, former name and link tag to its campaign."""
    with staging_scope(spark):
        return marts.publish_aliases(
            Warehouse.scratch(spark), load_landed_tables(spark, folder)
        )


def sync_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for every ad image ever listed."""
    warehouse = Warehouse.scratch(spark)
    advertising.load_images(warehouse, load_feeds(spark, folder))
    return warehouse.read("images", IMAGE_SCHEMA).drop("listed_on")


def flatten_ad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the nested ad listings to one row per snapshot and ad."""
    return flatten_ads(load_feeds(spark, folder).read("ad_pages"))


def creative_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot's new or reappearing ads, and the open ads missing from it."""
    return load_landed_tables(spark, folder).creative_merge.differences()


def campaign_fetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the campaigns whose ads must be fetched, with their ad counts in the latest snapshot."""
    tables = load_landed_tables(spark, folder)
    return get_campaigns_to_fetch(
        tables.campaigns, tables.ad_costs, flatten_ad_pages(spark, folder)
    )


def dimension_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sizes of the creative history and the referrer lookup table in one row."""
    tables = load_landed_tables(spark, folder)
    return dimension_sizes(tables.creatives, tables.referrers)


def ad_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build one label per ad listing all its titles and when the former ones were active."""
    return creatives.build_title_history(load_landed_tables(spark, folder).creatives)


def creative_at_click(spark: SparkSession, folder: str) -> DataFrame:
    """Join each paid visit to the creative version in effect on the day of the click."""
    tables = load_landed_tables(spark, folder)
    return creatives.join_creative_at_click(
        tables.mart("visit_id", "visit_day", "last_ad_id"), tables.creatives
    )


def daily_cpc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily cost per click of every keyword and every ad."""
    tables = load_landed_tables(spark, folder)
    cpc_by_basis = {"keyword": tables.keyword_cpc, "ad": tables.ad_cpc}
    return union_all(
        table.selectExpr(f"'{basis}' AS basis", "*")
        for basis, table in cpc_by_basis.items()
    )


def allocate_visit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return each paid visit with its keyword's cost per click, falling back to its ad's."""
    visits = load_landed_tables(spark, folder).mart(
        "visit_id", "visit_day", "ad_cost", "cost_basis", "is_paid"
    )
    return visits.filter("is_paid").drop("is_paid")
