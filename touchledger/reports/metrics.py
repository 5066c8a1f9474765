"""Metric and dimension definitions shared by all reports.

Metrics are aggregates over mart rows. Every ratio is a ratio of sums and is null if its denominator is 0.
Spend and all metrics derived from it are null rather than 0 for a slice without cost data.
"""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from touchledger.attribution.models import MEASURES, MODEL_NAMES
from touchledger.functions.expressions import stack
from touchledger.operators.aliases import CampaignSelection
from touchledger.plans.mart import LEVELS
from touchledger.plans.tables import Tables

# Maps each dimension that reports can group or filter by to its mart column.
DIMENSIONS = {
    **{level: f"last_{level}" for level in LEVELS},
    **{
        field: field
        for field in ("browser", "country", "city", "device", "browser_language")
    },
}

_TOTALS = {
    "visits": "count(visit_ts)",
    "users": "count(DISTINCT user_key)",
    "new_users": "count_if(is_new_user)",
    "mean_duration": "avg(duration)",
    "pages_per_visit": "avg(page_views)",
    "bounce_rate": "avg(bounce)",
    **{measure: f"sum({measure})" for measure in MEASURES},
    "payments": "sum(approved_count)",
    "failed_payments": "sum(failed_count)",
    "revenue": "sum(approved_sum)",
    "attempts": "sum(approved_count) + sum(failed_count)",
    "costed_visits": "count(ad_cost)",
    "spend": "double(sum(ad_cost))",
    "profit": "sum(approved_sum) - double(sum(ad_cost))",
}
_RATIOS = {
    "mean_payment": ("revenue", "payments"),
    "failure_rate": ("failed_payments", "attempts"),
    "user_to_registration": ("registrations", "users"),
    "registration_to_payment": ("payments", "registrations"),
    "user_to_payment": ("payments", "users"),
    "roas": ("revenue", "spend"),
    "drr": ("spend", "revenue"),
    "efficiency": ("profit", "spend"),
    "cost_per_visit": ("spend", "visits"),
    "cost_per_user": ("spend", "users"),
    "cost_per_new_user": ("spend", "new_users"),
    "cost_per_registration": ("spend", "registrations"),
    "cost_per_payment": ("spend", "payments"),
}
METRICS = _TOTALS | {
    name: f"try_divide({_TOTALS[numerator]}, {_TOTALS[denominator]})"
    for name, (numerator, denominator) in _RATIOS.items()
}
COST_METRICS = tuple(name for name, sql in METRICS.items() if "ad_cost" in sql)

# Mart columns that metrics read, excluding the attribution credit columns.
VISIT_INPUTS = (
    "visit_ts",
    "user_key",
    "is_new_user",
    "duration",
    "page_views",
    "bounce",
    "ad_cost",
)

Filters = Mapping[str, Collection[str | int] | CampaignSelection]


def select_facts(
    tables: Tables, metrics: Sequence[str], *columns: str, model: str = "last_click"
) -> DataFrame:
    """Select the given mart columns and those required by ``metrics``, removing the model suffix from credit columns."""
    _validate_name(model, MODEL_NAMES, "model")
    tokens = {
        token
        for metric in metrics
        for token in re.findall(
            r"\w+", METRICS[_validate_name(metric, METRICS, "metric")]
        )
    }
    credit_columns = {
        f"{measure}_{model}": measure for measure in MEASURES if measure in tokens
    }
    input_columns = [name for name in VISIT_INPUTS if name in tokens]
    return tables.mart(*columns, *input_columns, *credit_columns).withColumnsRenamed(
        credit_columns
    )


def metric_aggregates(metrics: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the given metrics, to apply to the grouped output of ``select_facts``."""
    return [expr(f"{METRICS[metric]} AS {metric}") for metric in metrics]


def dimension_column(dimension: str) -> str:
    """Return the mart column name for a dimension."""
    return DIMENSIONS[_validate_name(dimension, DIMENSIONS, "dimension")]


def resolve_filters(tables: Tables, filters: Filters) -> Filters:
    """Return the filters with any campaign values resolved to a ``CampaignSelection``."""
    if "campaign" not in filters or isinstance(filters["campaign"], CampaignSelection):
        return filters
    selection = CampaignSelection(
        tables.spark, filters["campaign"], lambda: tables.campaign_aliases
    )
    return {**filters, "campaign": selection}


def apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    """Return the rows that match every filter, each a collection of allowed values or a ``CampaignSelection``."""
    for dimension, values in filters.items():
        if isinstance(values, CampaignSelection):
            df = values.named(df, dimension_column(dimension))
        else:
            df = df.filter(col(dimension_column(dimension)).isin(list(values)))
    return df


def unpivot_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot each row into one row per ``dimension`` with a string ``dim_value``, so one aggregation covers all."""
    values = {
        dimension: [f"string({dimension_column(dimension)})"]
        for dimension in dimensions
    }
    return df.select("*", stack(values, "dimension", "dim_value"))


def _validate_name(name: str, valid_names: Collection[str], kind: str) -> str:
    if name not in valid_names:
        raise ValueError(
            f"unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
        )
    return name
