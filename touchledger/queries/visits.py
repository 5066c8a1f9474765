"""Queries for the full visit mart and its intermediate steps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.dates import sql_literal
from touchledger.jobs import daily, exports, marts, retention
from touchledger.operators.channels import ChannelRules, label_referrals
from touchledger.operators.exports import VISITS
from touchledger.plans import mart
from touchledger.plans.tables import StoredTables
from touchledger.queries.base import RUN_SETTINGS, load_landed_tables
from touchledger.session import run_concurrently
from touchledger.sources.landing import load_default_rules
from touchledger.sources.schemas import ATTRIBUTION_SIDES
from touchledger.sources.scratch import staging_scope
from touchledger.sources.warehouse import Warehouse


def visit_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit with its resolved user ID and per-user sequence number."""
    return _derive_all_visits(
        spark, folder, "visit_ts", "uid", "uid_source", "visit_no"
    )


def visit_referrals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit with its referral partner and that of the user's first visit."""
    return _derive_all_visits(
        spark, folder, "first_from", "last_ref_label", "first_ref_label"
    )


def classify_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit with its last-touch and first-touch marketing channels."""
    return _derive_all_visits(
        spark, folder, "last_source", "first_source", "is_significant", "is_paid"
    )


def channel_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each channel rule matches and is applied, to detect unused and shadowed rules."""
    tables = load_landed_tables(spark, folder)
    return tables.rules.audit(
        label_referrals(tables.visits.filter("visit_day IS NOT NULL"), tables.referrers)
    )


def compare_rule_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits for each pair of channels assigned by the site's rules and the default rules."""
    tables = load_landed_tables(spark, folder)
    visits = label_referrals(
        tables.visits.filter("visit_day IS NOT NULL"), tables.referrers
    )
    return tables.rules.compare(ChannelRules(load_default_rules(spark)), visits)


def resolve_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit with its campaigns, resolving paid campaigns to their current names."""
    return _derive_all_visits(spark, folder, "last_campaign", "first_campaign")


def resolve_ad_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit with its last-touch and first-touch content, phrase, ad ID and ad title."""
    levels = ("content", "phrase", "ad_id", "ad_title")
    return _derive_all_visits(
        spark,
        folder,
        *(f"{side}_{level}" for side in ATTRIBUTION_SIDES for level in levels),
    )


def carry_significant(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit with the user's last significant touch, forward-filled over direct and internal visits."""
    return _derive_all_visits(
        spark, folder, "run_no", *(f"last_significant_{level}" for level in mart.LEVELS)
    )


def report_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the visits in the reporting window, flagging each user's first visit."""
    return load_landed_tables(spark, folder).mart(
        "visit_id",
        "visit_ts",
        "visit_day",
        "uid",
        "last_source",
        "is_significant",
        "is_paid",
        "is_new_user",
    )


def build_visit_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the mart: each visit in the window with its user, dimensions, cost and 25 credit measures."""
    tables = load_landed_tables(spark, folder)
    with staging_scope(spark):
        return marts.publish_mart(
            Warehouse.scratch(spark), mart.build_visit_mart(tables), is_arranged=True
        )


def build_bucketed_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the same mart from bucketed visits, as a large warehouse would, to avoid reshuffling visit columns."""
    warehouse = Warehouse.scratch(spark)
    tables = load_landed_tables(spark, folder)
    with staging_scope(spark):
        exports.load_landed(
            warehouse,
            tables.landing,
            VISITS,
            buckets=spark.sparkContext.defaultParallelism,
        )
        daily.load_feeds(warehouse, tables)
        return marts.rebuild_mart(warehouse, StoredTables(warehouse, RUN_SETTINGS))


def restate_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the visits added, removed or changed by late-arriving data since the previous run's mart."""
    warehouse = Warehouse.scratch(spark)
    tables = load_landed_tables(spark, folder)
    with staging_scope(spark):
        mart_dfs = run_concurrently(
            spark,
            [
                partial(mart.build_visit_mart, run)
                for run in (tables.previous_run(), tables)
            ],
        )
        previous_mart, restated_mart = (
            marts.publish_mart(warehouse, df, is_arranged=True) for df in mart_dfs
        )
    return marts.mart_changes(
        previous_mart,
        restated_mart.filter(
            f"visit_day < {sql_literal(RUN_SETTINGS.previous_run_day)}"
        ),
    )


def list_superseded_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the mart, ledger and identity table copies after two rebuilds, flagging those eligible for cleanup."""
    warehouse = Warehouse.scratch(spark)
    tables = load_landed_tables(spark, folder)
    for run in (tables.previous_run(), tables):
        with staging_scope(spark):
            marts.publish_ledger(
                warehouse, run.with_mart(marts.rebuild_mart(warehouse, run))
            )
    return retention.list_stored_copies(warehouse).drop("copy_state")


def _derive_all_visits(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return mart.derive_columns(
        load_landed_tables(spark, folder), ["visit_id", *columns], whole_history=True
    )
