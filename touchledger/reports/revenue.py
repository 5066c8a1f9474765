"""Reports on registrations, payments and revenue."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from touchledger.attribution.conversions import with_first_touch
from touchledger.attribution.credits import (
    Attribution,
    get_credit_columns,
    unpivot_model_credits,
)
from touchledger.attribution.models import (
    MODEL_NAMES,
    SINGLE_TOUCH_NAMES,
    credit_aggregates,
    get_standard_model,
)
from touchledger.functions.dates import period_start, sql_literal, in_date_range
from touchledger.operators.maintenance import union_all
from touchledger.plans.tables import Tables
from touchledger.reports.metrics import (
    COST_METRICS,
    Filters,
    metric_aggregates,
    dimension_column,
    select_facts,
    apply_filters,
    resolve_filters,
)
from touchledger.sources.scratch import stage, stage_all

# Credit is reported on the attributed visit's date ('touch') or the conversion date ('event'). Fractional credit
# is only meaningful on the visit date, so multi-touch models have no event-date view.
MODELS_BY_TIME_MODE = {"touch": MODEL_NAMES, "event": SINGLE_TOUCH_NAMES}
VIEWS = tuple(
    (mode, model) for mode, models in MODELS_BY_TIME_MODE.items() for model in models
)

FUNNEL_METRICS = (
    "visits",
    "users",
    "registrations",
    "payments",
    "user_to_registration",
    "registration_to_payment",
    "user_to_payment",
)
HEADLINE_METRICS = (
    "visits",
    "users",
    "new_users",
    "registrations",
    "payments",
    "failed_payments",
    "revenue",
    "spend",
    "roas",
)


def validate_view(time_mode: str, model: str) -> None:
    """Raise ``ValueError`` for an unsupported combination of time mode and model."""
    if (time_mode, model) not in VIEWS:
        raise ValueError(
            f"there is no view of the model {model!r} by {time_mode!r} date"
        )


def compare_models(
    tables: Tables, dimension: str = "source", models: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Compare revenue and return on ad spend across attribution models for each value of a dimension."""
    column = dimension_column(dimension)
    metrics = ("visits", "spend")
    facts = select_facts(
        tables, metrics, column, *(f"approved_sum_{model}" for model in models)
    )
    revenue_exprs = (
        expr(f"sum(approved_sum_{model}) AS revenue_{model}") for model in models
    )
    totals = facts.groupBy(col(column).alias(dimension)).agg(
        *metric_aggregates(metrics), *revenue_exprs
    )
    return totals.selectExpr(
        "*",
        *(f"try_divide(revenue_{model}, spend) AS roas_{model}" for model in models),
    )


def build_attribution_views(
    tables: Tables, views: Sequence[tuple[str, str]] = VIEWS
) -> DataFrame:
    """Aggregate the five credit measures by day and channel for each requested (time mode, model) pair."""
    for view in views:
        validate_view(*view)
    models = [
        get_standard_model(name, tables.settings)
        for name in dict.fromkeys(model for _, model in views)
    ]
    visits, conversions, members = stage_all(
        *tables.attribution_inputs("is_significant", "last_source")
    )
    visits = visits.withColumnRenamed("last_source", "source")
    attribution = Attribution(visits, conversions, members, models, carry=["source"])

    view_dfs = []
    if touch_models := [model for mode, model in views if mode == "touch"]:
        attributed_visits = attribution.by_visit().join(visits, "visit_id")
        daily_totals = _aggregate_by_model(
            attributed_visits,
            [expr("date(visit_ts) AS report_day"), "source"],
            touch_models,
        )
        view_dfs.append(daily_totals.selectExpr("'touch' AS time_mode", "*"))
    if event_models := [model for mode, model in views if mode == "event"]:
        selected_touches = (
            attribution.choices()
            .filter(col("model").isin(event_models))
            .selectExpr("*", "1D AS share")
        )
        daily_totals = selected_touches.groupBy(
            "model", expr("date(conversion_ts) AS report_day"), "source"
        ).agg(*credit_aggregates())
        view_dfs.append(daily_totals.selectExpr("'event' AS time_mode", "*"))
    return union_all(view_dfs)


def revenue_metrics(tables: Tables) -> DataFrame:
    """Compute payments, revenue, mean payment and failure rate by model, month and channel."""
    facts = tables.mart(
        "visit_day",
        "last_source",
        *(name for model in MODEL_NAMES for name in get_credit_columns(model)),
    )
    group_keys = [
        period_start("visit_day", "month").alias("month_start"),
        col("last_source").alias("source"),
    ]
    return _aggregate_by_model(facts, group_keys, MODEL_NAMES).selectExpr(
        "*",
        "try_divide(approved_sum, approved_count) AS mean_payment",
        "try_divide(failed_count, approved_count + failed_count) AS failure_rate",
    )


def _aggregate_by_model(
    df: DataFrame, group_keys: Sequence[Column | str], models: Sequence[str]
) -> DataFrame:
    sum_exprs = (
        expr(f"sum({name}) AS {name}")
        for model in models
        for name in get_credit_columns(model)
    )
    return unpivot_model_credits(df.groupBy(*group_keys).agg(*sum_exprs), models)


def build_utm_drilldown(tables: Tables, model: str = "lsig_touch") -> DataFrame:
    """Compute subtotals from the grand total (``depth`` 0) through source, campaign and content to phrase (4).

    Levels below source are ad dimensions and include only paid visits.
    """
    levels = ("source", "campaign", "content", "phrase")
    metrics = ("visits", "users", "registrations", "payments", "revenue")
    facts = select_facts(
        tables, metrics, "is_paid", *map(dimension_column, levels), model=model
    )
    exploded = facts.selectExpr(
        "*", f"explode(sequence(0, IF(is_paid, {len(levels)}, 1))) AS depth"
    )
    group_keys = (
        expr(f"IF(depth > {index}, last_{level}, NULL) AS {level}")
        for index, level in enumerate(levels)
    )
    return exploded.groupBy("depth", *group_keys).agg(*metric_aggregates(metrics))


def build_conversion_funnel(
    tables: Tables, model: str = "last_click", dimension: str = "source"
) -> DataFrame:
    """Build the visit-to-registration-to-payment funnel for each value of a dimension, plus a grand total."""
    column = dimension_column(dimension)
    grouped = select_facts(tables, FUNNEL_METRICS, column, model=model).rollup(column)
    totals = grouped.agg(
        expr("grouping_id() = 1 AS is_total"), *metric_aggregates(FUNNEL_METRICS)
    )
    return totals.selectExpr("is_total", f"{column} AS {dimension}", *FUNNEL_METRICS)


def compare_periods(
    tables: Tables, first_day: date, last_day: date, model: str = "last_click"
) -> DataFrame:
    """Compare each headline metric with the preceding period of equal length, with absolute and relative change."""
    in_either_period = in_date_range(
        "visit_day", first_day - (last_day - first_day) - timedelta(days=1), last_day
    )
    facts = select_facts(tables, HEADLINE_METRICS, "visit_day", model=model).filter(
        in_either_period
    )
    by_period = facts.groupBy(
        expr(f"visit_day >= {sql_literal(first_day)} AS is_current")
    )

    def build_value_expr(metric: str, period_predicate: str) -> str:
        value_expr = f"double(max(IF({period_predicate}, {metric}, NULL)))"
        return value_expr if metric in COST_METRICS else f"coalesce({value_expr}, 0D)"

    metric_structs = ", ".join(
        f"struct('{metric}' AS metric, {build_value_expr(metric, 'is_current')} AS current_value, "
        f"{build_value_expr(metric, 'NOT is_current')} AS previous_value)"
        for metric in HEADLINE_METRICS
    )
    return (
        by_period.agg(*metric_aggregates(HEADLINE_METRICS))
        .selectExpr(f"inline(array({metric_structs}))")
        .selectExpr("*", "current_value - previous_value AS abs_change")
        .selectExpr("*", "try_divide(abs_change, previous_value) AS rel_change")
    )


def build_metric_series(
    tables: Tables,
    metric: str,
    dimension: str,
    grain: str,
    model: str = "last_click",
    filters: Filters | None = None,
) -> DataFrame:
    """Aggregate one metric by period and dimension. Attribution is computed over all visits before filtering."""
    column = dimension_column(dimension)
    filters = resolve_filters(tables, filters or {})
    facts = select_facts(
        tables,
        ["visits", metric],
        "visit_day",
        column,
        *map(dimension_column, filters),
        model=model,
    )
    grouped = apply_filters(facts, filters).groupBy(
        period_start("visit_day", grain), col(column).cast("string")
    )
    totals = grouped.agg(*metric_aggregates(["visits", metric])).toDF(
        "period_start", "dim_value", "visits", "metric_value"
    )
    return totals.withColumn("metric_value", expr("double(metric_value)"))


def summarize_referral_partners(
    tables: Tables, model: str = "first_touch"
) -> DataFrame:
    """Aggregate visits, users, registrations and revenue by referral partner."""
    metrics = ("visits", "users", "new_users", "registrations", "payments", "revenue")
    referral_visits = select_facts(
        tables, metrics, "last_ref_label", model=model
    ).filter("last_ref_label IS NOT NULL")
    return referral_visits.groupBy(col("last_ref_label").alias("ref_label")).agg(
        *metric_aggregates(metrics)
    )


def compute_cohort_payback(tables: Tables) -> DataFrame:
    """Compute cumulative weekly revenue per channel and first-touch week, relative to that week's ad spend."""
    visits, conversions, members = tables.attribution_inputs(
        "visit_day", "last_source", "ad_cost"
    )
    visits = stage(visits.withColumn("cohort_week", period_start("visit_day", "week")))
    payments = with_first_touch(
        visits, conversions.filter("outcome = 'approved'"), members
    ).filter("touch IS NOT NULL")
    cohort_revenue = payments.selectExpr(
        "touch.last_source AS source",
        "touch.cohort_week",
        "int(datediff(date(conversion_ts), touch.cohort_week) div 7) AS week_no",
        "amount",
    )
    # Spend is aggregated into a row with a null week_no; the window propagates it to the cohort's other rows.
    cohort_spend = visits.filter("ad_cost IS NOT NULL").selectExpr(
        "last_source AS source", "cohort_week", "ad_cost"
    )
    cohort_window = "PARTITION BY source, cohort_week ORDER BY week_no NULLS FIRST"
    return (
        union_all([cohort_revenue, cohort_spend])
        .groupBy("source", "cohort_week", "week_no")
        .agg(
            expr("count(amount) AS payments"),
            expr("sum(amount) AS revenue"),
            expr("sum(ad_cost) AS spend"),
        )
        .selectExpr(
            "* EXCEPT (spend)",
            f"sum(revenue) OVER ({cohort_window}) AS cumulative_revenue",
            f"double(max(spend) OVER ({cohort_window})) AS cohort_spend",
        )
        .filter("week_no IS NOT NULL")
        .selectExpr("*", "try_divide(cumulative_revenue, cohort_spend) AS payback")
    )


def compute_conversion_lag(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Summarize seconds from first touch to payment or registration by channel.

    Percentiles are approximate, with a relative rank error of at most 1 / ``accuracy``.
    """
    visits, conversions, members = tables.attribution_inputs("last_source")
    attributed = with_first_touch(
        visits, conversions.filter("outcome != 'failed'"), members
    ).filter("touch IS NOT NULL")
    lags = attributed.selectExpr(
        "outcome",
        "touch.last_source AS source",
        "bigint(conversion_ts - touch.visit_ts) AS lag",
    )
    quantiles = f"percentile_approx(lag, array(0.5, 0.9, 0.99), {accuracy})"
    return lags.groupBy("outcome", "source").agg(
        expr("count(*) AS conversions"),
        expr("max(lag) AS max_lag"),
        *(
            expr(f"{quantiles}[{index}] AS lag_p{percentile}")
            for index, percentile in enumerate((50, 90, 99))
        ),
    )
