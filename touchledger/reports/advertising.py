"""Reports on ad spend and performance."""

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, expr, isnotnull, lit

from touchledger.functions.dates import period_start, sql_literal, in_date_range
from touchledger.operators.creatives import is_valid_on
from touchledger.operators.joins import lookup
from touchledger.operators.maintenance import union_all
from touchledger.plans.tables import Tables
from touchledger.reports.ad_slices import AdSlice
from touchledger.reports.metrics import (
    Filters,
    metric_aggregates,
    dimension_column,
    select_facts,
    unpivot_dimensions,
)

ECONOMICS_METRICS = (
    "visits",
    "users",
    "new_users",
    "registrations",
    "payments",
    "revenue",
    "spend",
    "roas",
    "drr",
    "efficiency",
    "cost_per_visit",
    "cost_per_user",
    "cost_per_new_user",
    "cost_per_registration",
    "cost_per_payment",
)
MIN_ROAS, IDLE_DAYS = 1.0, 14
GALLERY_MODES = {
    "all": "true",
    "optimise": "to_optimise",
    "reactivate": "to_reactivate",
}


def ad_economics(
    tables: Tables,
    model: str = "linear",
    dimensions: Sequence[str] = ("campaign", "content", "phrase", "ad_id"),
) -> DataFrame:
    """Compute return on ad spend and unit costs of paid visits for each value of each dimension."""
    facts = select_facts(
        tables,
        ECONOMICS_METRICS,
        "is_paid",
        *map(dimension_column, dimensions),
        model=model,
    )
    grouped = unpivot_dimensions(facts.filter("is_paid"), dimensions).groupBy(
        "dimension", "dim_value"
    )
    return grouped.agg(*metric_aggregates(ECONOMICS_METRICS))


def delivery_aggregates() -> list[Column]:
    """Return aggregate expressions for impressions, clicks, spend and their ratios over a cost table."""
    impressions = "sum(impressions)"
    clicks = "sum(click_count)"
    spend = "double(sum(cost))"
    metric_exprs = {
        "impressions": impressions,
        "click_count": clicks,
        "spend": spend,
        "ctr": f"try_divide({clicks}, {impressions})",
        "cpc": f"try_divide({spend}, {clicks})",
        "cpm": f"try_divide(1000 * {spend}, {impressions})",
    }
    return [expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()]


def ad_delivery(ad_costs: DataFrame, campaigns: DataFrame, grain: str) -> DataFrame:
    """Aggregate platform-reported metrics by campaign and period, and add the current campaign name."""
    period_column = f"{grain}_start"
    totals = ad_costs.groupBy(
        "campaign_id", period_start("cost_day", grain).alias(period_column)
    ).agg(*delivery_aggregates())
    enriched = totals.join(campaigns, "campaign_id", "left")
    return enriched.select(
        "campaign_id", period_column, "campaign_name", *totals.columns[2:]
    )


def weekly_delivery(tables: Tables) -> DataFrame:
    """Compute ``ad_delivery`` by week over the reporting window."""
    report_costs = tables.ad_costs.filter(
        in_date_range("cost_day", *tables.settings.report_days)
    )
    return ad_delivery(report_costs, tables.campaigns, "week")


def masked_cost_metrics(tables: Tables, model: str = "last_click") -> DataFrame:
    """Aggregate by channel, paid campaign and device. Cost metrics are null for groups without spend data."""
    monetary_metrics = ("revenue", "spend", "roas", "cost_per_visit")
    metrics = ("visits", "costed_visits", *monetary_metrics)
    return (
        select_facts(
            tables,
            metrics,
            "last_source",
            "last_campaign",
            "is_paid",
            "device",
            model=model,
        )
        .groupBy(
            expr("last_source AS source"),
            expr("IF(is_paid, last_campaign, NULL) AS campaign"),
            "device",
        )
        .agg(*metric_aggregates(metrics))
        .selectExpr(
            "source",
            "campaign",
            "device",
            "visits",
            "costed_visits",
            "costed_visits > 0 AS has_cost",
            *monetary_metrics,
        )
    )


def creative_versions(
    tables: Tables, first_day: date, last_day: date, model: str = "last_click"
) -> DataFrame:
    """Return each ad version valid in the period, with delivery and revenue for the days it was in effect.

    Comparing the versions of an ad shows whether an edit improved performance.
    """
    costs = tables.ad_costs.selectExpr(
        "ad_id AS ad", "cost_day AS day", "impressions", "click_count", "cost"
    )
    visits = select_facts(
        tables, ["revenue"], "last_ad_id", "visit_day", model=model
    ).selectExpr(
        "last_ad_id AS ad", "visit_day AS day", "1 AS visits", "approved_sum AS revenue"
    )
    metrics = ["impressions", "click_count", "cost", "visits", "revenue"]
    sum_exprs = [F.sum(metric).alias(metric) for metric in metrics]
    period_facts = union_all([costs, visits]).filter(
        isnotnull("ad") & in_date_range("day", first_day, last_day)
    )
    daily_totals = period_facts.groupBy("ad", "day").agg(*sum_exprs)

    version_columns = ["ad_id", "valid_from", "valid_to", "title", "body", "image_hash"]
    versions = tables.creatives.select(version_columns).filter(
        f"valid_from <= {sql_literal(last_day)} AND (valid_to IS NULL OR valid_to > {sql_literal(first_day)})"
    )
    daily_by_version = lookup(
        versions, daily_totals, {"ad": "string(ad_id)"}, where=is_valid_on("day")
    )
    totals = (
        daily_by_version.groupBy(version_columns).agg(*sum_exprs).fillna(0, metrics)
    )
    return totals.selectExpr(
        "* EXCEPT (cost)",
        "double(cost) AS spend",
        "try_divide(click_count, impressions) AS ctr",
        "try_divide(revenue, double(cost)) AS roas",
    )


def creative_gallery(
    tables: Tables,
    first_day: date,
    last_day: date,
    mode: str = "all",
    *,
    model: str = "last_click",
    filters: Filters | None = None,
    min_roas: float = MIN_ROAS,
    idle_days: int = IDLE_DAYS,
    link_template: str | None = None,
) -> DataFrame:
    """Return one row per current ad with its text, image and history, plus spend and revenue for the period.

    Args:
        mode: 'all', 'optimise' for ads with ROAS below ``min_roas``, or 'reactivate' for ads that
            were last served at least ``idle_days`` before the run.
        filters: Dashboard filters, applied as described in ``AdSlice``.
        link_template: URL template for an ad on the platform, with ``{ad_id}``, ``{ad_group_id}`` or ``{campaign_id}``
            placeholders. Adds a ``platform_link`` column, which is null if the ad is missing a required ID.
    """
    if mode not in GALLERY_MODES:
        raise ValueError(
            f"unknown gallery mode {mode!r}; choose from {', '.join(GALLERY_MODES)}"
        )
    ads = _evaluate_ads(
        tables,
        AdSlice(tables, first_day, last_day, model, filters),
        min_roas,
        idle_days,
    )
    gallery = lookup(
        ads.join(tables.titles, "ad_id", "left"),
        tables.images,
        ["image_hash"],
        spread_by="ad_id",
    )
    if link_template:
        gallery = gallery.withColumn(
            "platform_link", _build_platform_link(link_template)
        )
    return gallery.filter(GALLERY_MODES[mode]).selectExpr(
        *(
            "ad_id",
            "ad_state",
            "title",
            "body",
            "href",
            "preview_url",
            "title_history",
            "version_count",
        ),
        *(
            "spend",
            "revenue",
            "roas",
            "IF(spend > 0, (revenue - spend) / spend, NULL) AS efficiency",
        ),
        *("last_active_day", "to_optimise", "to_reactivate"),
        *(["platform_link"] if link_template else []),
    )


def _build_platform_link(template: str) -> Column:
    parts = re.split(r"\{(ad_id|ad_group_id|campaign_id)\}", template)
    return concat(
        *(
            col(part).cast("string") if index % 2 else lit(part)
            for index, part in enumerate(parts)
        )
    )


def compare_selections(
    tables: Tables,
    first_day: date,
    last_day: date,
    selections: Mapping[str, Filters],
    model: str = "last_click",
) -> DataFrame:
    """For each named filter set, return metrics and flags per current ad, plus a total row with a null ``ad_id``."""
    output_columns = (
        "impressions",
        "click_count",
        "spend",
        "revenue",
        "roas",
        "to_optimise",
        "to_reactivate",
    )

    def evaluate_selection(name: str) -> DataFrame:
        ad_slice = AdSlice(tables, first_day, last_day, model, selections[name])
        df = union_all(
            [_evaluate_ads(tables, ad_slice, MIN_ROAS, IDLE_DAYS), ad_slice.total()]
        )
        return df.select(lit(name).alias("selection"), "ad_id", *output_columns)

    return union_all(map(evaluate_selection, selections))


def get_top_campaigns_by_spend(
    ad_costs: DataFrame, first_day: date, last_day: date, count: int
) -> list[int]:
    """Return the IDs of the top ``count`` campaigns by spend in the period, breaking ties by lowest ID."""
    period_costs = ad_costs.filter(
        in_date_range("cost_day", first_day, last_day) & isnotnull("campaign_id")
    )
    ranked = (
        period_costs.groupBy("campaign_id")
        .agg(F.sum("cost").alias("spend"))
        .orderBy(desc("spend"), "campaign_id")
    )
    return [campaign.campaign_id for campaign in ranked.take(count)]


def _evaluate_ads(
    tables: Tables, ad_slice: AdSlice, min_roas: float, idle_days: int
) -> DataFrame:
    """Return the current version of each selected ad with its metrics and flags. Idle status ignores the filters."""
    run_day = sql_literal(tables.settings.run_day)
    served = tables.ad_costs.filter(f"impressions > 0 AND cost_day < {run_day}")
    last_active = served.groupBy("ad_id").agg(
        F.max("cost_day").alias("last_active_day")
    )
    versions = tables.creatives.selectExpr(
        "*", "count(*) OVER (PARTITION BY ad_id) AS version_count"
    )
    current_ads = ad_slice.with_figures(
        ad_slice.of_selected_ads(versions.filter("valid_to IS NULL"))
    )
    return lookup(current_ads, last_active, {"ad_id": "string(ad_id)"}).selectExpr(
        "*",
        f"coalesce(roas < {min_roas}, false) AS to_optimise",
        f"coalesce(datediff({run_day}, last_active_day) >= {idle_days}, false) AS to_reactivate",
    )
