"""Dashboard totals for every campaign filter value, computed in a single pass over visits and costs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from touchledger.functions.dates import in_date_range
from touchledger.operators.creatives import get_latest_versions
from touchledger.operators.joins import lookup
from touchledger.operators.maintenance import union_all
from touchledger.plans.tables import Tables
from touchledger.reports.metrics import select_facts
from touchledger.sources.scratch import stage

_BILLING_COLUMNS = ("cards", "impressions", "click_count", "cost")


def campaign_filter_totals(
    tables: Tables, first_day: date, last_day: date, model: str = "last_click"
) -> DataFrame:
    """Return one row of filtered totals for each alias and each campaign value in the period's visits.

    Matching follows ``CampaignSelection``. Users, revenue and allocated spend come from visits tagged with any alias
    of the value's campaigns. Current ad counts (``cards``) and billed metrics come from the ads in those campaigns.
    ``allocated_spend`` is null if no visit has a cost; other metrics are 0 when nothing matches.
    """
    facts = select_facts(
        tables, ["users", "revenue", "spend"], "visit_day", "last_campaign", model=model
    )
    campaign_visits = facts.filter(
        in_date_range("visit_day", first_day, last_day) & isnotnull("last_campaign")
    )
    agg_exprs = (
        expr("count(*) AS visits"),
        expr("sum(approved_sum) AS revenue"),
        expr("sum(ad_cost) AS ad_cost"),
    )
    traffic = stage(
        campaign_visits.groupBy(col("last_campaign").alias("name"), "user_key").agg(
            *agg_exprs
        )
    )
    observed_names = traffic.select("name").distinct()
    aliases = tables.campaign_aliases

    # Aliases that resolve to the same single campaign share a selection key, so it is aggregated only once.
    keyed_aliases = aliases.selectExpr(
        "*",
        "IF(campaign_count = 1, 'campaign ' || campaign_id, 'value ' || alias) selection",
    )
    selection_campaigns = keyed_aliases.select("selection", "campaign_id").distinct()
    unmatched_names = observed_names.join(
        aliases, expr("name = alias"), "left_anti"
    ).selectExpr("*", "'value ' || name selection")
    filter_values = union_all(
        [
            keyed_aliases.selectExpr(
                "alias AS filter_value", "campaign_count", "selection"
            ).distinct(),
            unmatched_names.selectExpr(
                "name AS filter_value", "0L AS campaign_count", "selection"
            ),
        ]
    )

    observed_aliases = lookup(
        aliases.selectExpr("campaign_id", "alias AS name"),
        observed_names,
        ["name"],
        how="semi",
    )
    selection_names = (
        lookup(selection_campaigns, observed_aliases, ["campaign_id"], how="inner")
        .select(unmatched_names.columns)
        .distinct()
        .union(unmatched_names)
    )
    grouped_traffic = lookup(traffic, selection_names, ["name"], how="inner").groupBy(
        "selection"
    )
    traffic_totals = grouped_traffic.agg(
        expr("sum(visits) AS visits"),
        expr("count(DISTINCT user_key) AS users"),
        expr("sum(revenue) AS revenue"),
        expr("double(sum(ad_cost)) AS allocated_spend"),
    )
    campaign_billing = _aggregate_billing_by_campaign(tables, first_day, last_day)
    billing_totals = (
        lookup(selection_campaigns, campaign_billing, ["campaign_id"])
        .groupBy("selection")
        .agg(*_sum_aggregates(_BILLING_COLUMNS))
    )
    totals = lookup(
        lookup(filter_values, traffic_totals, ["selection"]),
        billing_totals,
        ["selection"],
    )
    report = totals.selectExpr(
        "* EXCEPT (selection, cost)", "double(cost) AS billed_spend"
    )
    return report.fillna(0, report.drop("filter_value", "allocated_spend").columns)


def _aggregate_billing_by_campaign(
    tables: Tables, first_day: date, last_day: date
) -> DataFrame:
    """Count current ads and sum billed metrics of all ads, grouped by the campaign of each ad's latest version."""
    costs = (
        tables.ad_costs.filter(in_date_range("cost_day", first_day, last_day))
        .groupBy("ad_id")
        .agg(*_sum_aggregates(_BILLING_COLUMNS[1:]))
    )
    ads = get_latest_versions(tables.creatives).selectExpr(
        "ad_id", "campaign_id", "int(valid_to IS NULL) AS cards"
    )
    return (
        lookup(ads, costs, {"ad_id": "string(ad_id)"})
        .groupBy("campaign_id")
        .agg(*_sum_aggregates(_BILLING_COLUMNS))
    )


def _sum_aggregates(columns: tuple[str, ...]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
