"""Queries for the marketing reports and the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchledger.jobs import marts
from touchledger.operators.aliases import TAG_INPUTS
from touchledger.operators.maintenance import union_all
from touchledger.plans.mart import build_visit_mart, derive_columns
from touchledger.queries.base import RUN_SETTINGS, load_landed_tables
from touchledger.reports import advertising, dashboard, goals, revenue, traffic
from touchledger.reports.campaign_page import campaign_filter_totals
from touchledger.reports.restatement import compute_revenue_changes
from touchledger.sources.scratch import stage, stage_all, staging_scope
from touchledger.sources.warehouse import Warehouse


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's revenue and return on ad spend across all five attribution models."""
    return revenue.compare_models(load_landed_tables(spark, folder))


def attribution_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return conversions per day and channel in all eight views: five models by touch date, three by event date."""
    return revenue.build_attribution_views(load_landed_tables(spark, folder))


def revenue_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return registrations, payments, revenue and mean payment per model, month and channel."""
    return revenue.revenue_metrics(load_landed_tables(spark, folder))


def utm_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return subtotals from channel down to campaign, content and phrase, by last significant touch."""
    return revenue.build_utm_drilldown(load_landed_tables(spark, folder))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last-click funnel from visit to registration to payment, per channel and overall."""
    return revenue.build_conversion_funnel(load_landed_tables(spark, folder))


def compare_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Compare last month's KPIs with the preceding period of the same length."""
    return revenue.compare_periods(
        load_landed_tables(spark, folder), *RUN_SETTINGS.month_to_date
    )


def metric_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build an example custom time series: weekly time-decay revenue per city for a filtered audience."""
    filters = {
        "device": [1, 2],
        "browser_language": ["ru", "en"],
        "source": ["ad_platform_search", "ad_platform_network", "organic_search"],
    }
    return revenue.build_metric_series(
        load_landed_tables(spark, folder),
        "approved_sum",
        "city",
        "week",
        "timedecay",
        filters,
    )


def referral_partner_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return visits, registrations and first-touch revenue per referral partner."""
    return revenue.summarize_referral_partners(load_landed_tables(spark, folder))


def cohort_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each weekly first-touch cohort's cumulative revenue with that week's ad cost, per channel."""
    return revenue.compute_cohort_payback(load_landed_tables(spark, folder))


def explain_revenue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Break down revenue changes since last week's rebuild by cause, per channel and model."""
    tables = load_landed_tables(spark, folder)
    return compute_revenue_changes(tables.previous_run(), tables)


def approx_conversion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of the time from first touch to payment or registration, per channel."""
    return revenue.compute_conversion_lag(load_landed_tables(spark, folder))


def traffic_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return visits, users and engagement by channel, location, browser, device and language."""
    return traffic.traffic_metrics(load_landed_tables(spark, folder))


def kpi_sparklines(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact unique user counts per day, week and month, plus the total for the whole window."""
    return traffic.kpi_sparklines(load_landed_tables(spark, folder))


def rolling_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact unique user counts over the trailing 1, 7 and 28 days for every day."""
    return traffic.rolling_users(load_landed_tables(spark, folder))


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a channel's traffic spikes or drops relative to its recent baseline."""
    return traffic.traffic_anomalies(load_landed_tables(spark, folder))


def goal_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often and how quickly each channel's visitors complete each goal."""
    return goals.goal_completions(load_landed_tables(spark, folder))


def approx_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate unique users per period and channel from stored daily sketches."""
    sketches = marts.publish_user_sketches(
        Warehouse.scratch(spark), load_landed_tables(spark, folder)
    )
    return traffic.estimate_users(sketches, RUN_SETTINGS.report_start)


def ad_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute return on ad spend and unit costs per campaign, content, phrase and ad, under the linear model."""
    return advertising.ad_economics(load_landed_tables(spark, folder))


def ad_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return impressions, clicks, click-through rate and unit costs per campaign and week."""
    return advertising.weekly_delivery(load_landed_tables(spark, folder))


def mask_cost_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return traffic slices with cost metrics masked, rather than zero, where there is no spend data."""
    return advertising.masked_cost_metrics(load_landed_tables(spark, folder))


def creative_gallery(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gallery card for every live ad, flagging those to optimize or reactivate."""
    return advertising.creative_gallery(
        load_landed_tables(spark, folder), *RUN_SETTINGS.report_days
    )


def guard_ad_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Return last month's ad cards and totals for four selections, applying the same filters to revenue and spend."""
    tables = load_landed_tables(spark, folder)
    columns = (
        "visit_day",
        "is_paid",
        "last_source",
        "last_ad_id",
        "device",
        "ad_cost",
        "approved_sum_last_click",
    )
    tables.ad_costs, tables.creatives = stage_all(tables.ad_costs, tables.creatives)
    selections = {
        "all_paid": {"source": tables.rules.paid_channels},
        "campaign": {
            "campaign": advertising.get_top_campaigns_by_spend(
                tables.ad_costs, *RUN_SETTINGS.month_to_date, count=1
            )
        },
        "device": {"device": [1]},
        "direct": {"source": ["direct"]},
    }
    tables = tables.with_mart(stage(tables.mart(*columns)))
    return advertising.compare_selections(
        tables, *RUN_SETTINGS.month_to_date, selections
    )


def campaign_filter_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return last month's last-click dashboard totals for every value of the campaign filter."""
    tables = load_landed_tables(spark, folder)
    columns = (
        "visit_day",
        "user_key",
        "ad_cost",
        "approved_sum_last_click",
        *TAG_INPUTS,
    )
    return campaign_filter_totals(
        tables.with_mart(stage(tables.mart(*columns))), *RUN_SETTINGS.month_to_date
    )


def creative_version_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return clicks, spend and revenue per ad version, to measure the impact of creative edits."""
    return advertising.creative_versions(
        load_landed_tables(spark, folder), *RUN_SETTINGS.report_days
    )


def dashboard_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily aggregates for each of the dashboard's eleven dimensions."""
    with staging_scope(spark):
        return marts.publish_aggregates(
            Warehouse.scratch(spark), load_landed_tables(spark, folder)
        )


def refresh_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored dashboard tables' daily totals after last week's mart rebuild and after today's."""
    warehouse = Warehouse.scratch(spark)
    tables = load_landed_tables(spark, folder)
    run_totals = []
    for run_tables in (tables.previous_run(), tables):
        with staging_scope(spark):
            mart = marts.publish_mart(
                warehouse, build_visit_mart(run_tables), is_arranged=True
            )
            marts.refresh_dashboard_tables(warehouse, run_tables.with_mart(mart))
        run_totals.append(
            marts.stored_daily_totals(warehouse).select(
                lit(run_tables.settings.run_day).alias("run_day"), "*"
            )
        )
    return union_all(run_totals)


def chart_from_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly visits, spend and linear revenue per campaign from the published aggregates, not the mart."""
    view = dashboard.View(
        *RUN_SETTINGS.report_days, model="linear", grain="week", dimension="campaign"
    )
    return dashboard.chart_from_aggregates(dashboard_aggregates(spark, folder), view)


def dashboard_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells of all 23 datasets for the default view: last month by week, last click by touch date."""
    return _dashboard_cells(
        spark, folder, dashboard.View(*RUN_SETTINGS.month_to_date, grain="week")
    )


def dashboard_by_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return dashboard cells for desktop and phone visits by campaign, with first-touch credit by conversion date."""
    view = dashboard.View(
        *RUN_SETTINGS.month_to_date,
        "first_touch",
        "event",
        dimension="campaign",
        filters={"device": [1, 2]}
    )
    return _dashboard_cells(spark, folder, view)


def _dashboard_cells(
    spark: SparkSession, folder: str, view: dashboard.View
) -> DataFrame:
    tables = load_landed_tables(spark, folder).with_staged("ad_costs", "creatives")
    # Skip the date filter in event-date mode: a conversion in the period can be attributed to any earlier visit.
    days = view.days_read if view.time_mode == "touch" else None
    tables = tables.with_mart(
        stage(derive_columns(tables, dashboard.mart_columns(view), days=days))
    )
    return dashboard.as_cells(dashboard.datasets(tables, view))
