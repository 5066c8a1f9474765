"""Queries that attribute payments and registrations to visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from touchledger.attribution import (
    conversions,
    journeys,
    markov,
    models,
    pairwise,
    paths,
)
from touchledger.attribution.conversions import CONVERSION_KEY
from touchledger.attribution.credits import Attribution
from touchledger.jobs import marts, propensity
from touchledger.operators import accounts
from touchledger.queries.base import RUN_SETTINGS, load_landed_tables
from touchledger.sources.scratch import stage_all, staging_scope
from touchledger.sources.warehouse import Warehouse

_CHOICE = (
    *CONVERSION_KEY,
    "conversion_ts",
    "outcome",
    "amount",
    "visit_id",
    "visit_ts",
    "last_source AS source",
)


def flag_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each payment as approved, failed, or successfully retried within an hour."""
    flagged = accounts.flag_payments(
        load_landed_tables(spark, folder).payments, RUN_SETTINGS.retry_window
    )
    reported = flagged.filter(
        conversions.before_day("created_local", RUN_SETTINGS.run_day)
    )
    return reported.select(
        "payment_id", "account_id", "amount", "created_local", "outcome"
    )


def link_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Count each conversion's unified users and the earlier visits eligible for credit."""
    return journeys.count_candidates(
        *load_landed_tables(spark, folder).attribution_inputs("is_significant")
    )


def unattributed_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payments and registrations that no model can attribute, with the reason."""
    return conversions.find_unattributed_conversions(
        *load_landed_tables(spark, folder).attribution_inputs(),
        RUN_SETTINGS.report_start
    )


def attribute_last_click(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each conversion to the latest preceding visit."""
    return _select_attributed_visits(spark, folder, models.LAST_CLICK)


def attribute_first_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each conversion to its account's earliest visit in the reporting window."""
    first_touches = conversions.with_first_touch(
        *load_landed_tables(spark, folder).attribution_inputs("last_source")
    )
    return (
        first_touches.filter("touch IS NOT NULL")
        .selectExpr("*", "touch.*")
        .selectExpr(*_CHOICE)
    )


def attribute_last_significant(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each conversion to the latest preceding significant visit, falling back to last click."""
    return _select_attributed_visits(
        spark, folder, models.LAST_SIGNIFICANT, "is_significant"
    )


def attribute_custom_order(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a custom single-touch model that prefers paid visits, then the longest duration."""
    longest_paid = models.SingleTouch("longest_paid", prefer=("is_paid", "duration"))
    return _select_attributed_visits(spark, folder, longest_paid, "is_paid", "duration")


def attribute_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Compute credit per visit, splitting each conversion equally across its eligible visits."""
    return _compute_credits(spark, folder, models.LINEAR).drop("model")


def attribute_time_decay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute credit per visit under a time-decay model with a one-week half-life."""
    return _compute_credits(
        spark, folder, models.make_time_decay_model(RUN_SETTINGS)
    ).drop("model")


def attribute_custom_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a custom multi-touch model that weights each visit by page views, discounted by age."""
    inputs = stage_all(
        *load_landed_tables(spark, folder).attribution_inputs(
            "is_significant", "page_views"
        )
    )
    return pairwise.credit_by_weight(
        *inputs, weight="greatest(page_views, 1) / (1 + age_days)"
    )


def visit_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five measures per credited visit under each of the five standard models."""
    return _compute_credits(
        spark,
        folder,
        *(models.get_standard_model(name, RUN_SETTINGS) for name in models.MODEL_NAMES)
    )


def credit_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ledger of each conversion's credit shares under the five standard models."""
    with staging_scope(spark):
        return marts.publish_ledger(
            Warehouse.scratch(spark), load_landed_tables(spark, folder)
        )


def conversion_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the channel sequences that lead to payments, with the revenue of each."""
    return paths.aggregate_conversion_paths(
        *load_landed_tables(spark, folder).attribution_inputs(
            "is_significant", "last_source"
        )
    )


def attribute_markov(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each channel's removal effect on the conversion rate from a Markov model of all journeys."""
    inputs = load_landed_tables(spark, folder).attribution_inputs(
        "is_significant", "last_source"
    )
    return markov.compute_removal_effects(*inputs, RUN_SETTINGS.report_start)


def payment_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each registration's probability of paying within two weeks, holding out the last four labelled weeks."""
    return propensity.train(
        Warehouse.scratch(spark),
        load_landed_tables(spark, folder),
        test_from=RUN_SETTINGS.run_day - timedelta(weeks=6),
    )


def _select_attributed_visits(
    spark: SparkSession, folder: str, model: models.SingleTouch, *columns: str
) -> DataFrame:
    inputs = stage_all(
        *load_landed_tables(spark, folder).attribution_inputs("last_source", *columns)
    )
    return (
        Attribution(*inputs, [model], carry=["last_source"])
        .choices()
        .selectExpr(*_CHOICE)
    )


def _compute_credits(
    spark: SparkSession, folder: str, *selected_models: models.Model
) -> DataFrame:
    inputs = stage_all(
        *load_landed_tables(spark, folder).attribution_inputs("is_significant")
    )
    return Attribution(*inputs, selected_models).by_model_and_visit()
