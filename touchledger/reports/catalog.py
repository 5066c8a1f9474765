"""Registry of reports that require only a run's tables, keyed by CLI name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from touchledger.attribution.conversions import find_unattributed_conversions
from touchledger.attribution.journeys import count_candidates
from touchledger.attribution.markov import compute_removal_effects
from touchledger.attribution.paths import aggregate_conversion_paths
from touchledger.operators.creatives import join_creative_at_click
from touchledger.operators.identity import find_identity_components
from touchledger.plans.tables import Tables
from touchledger.quality import reconcile
from touchledger.reports import advertising, goals, revenue, traffic
from touchledger.reports.campaign_page import campaign_filter_totals

_CHANNEL_COLUMNS = ("is_significant", "last_source")

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    # Traffic
    "traffic_metrics": traffic.traffic_metrics,
    "kpi_sparklines": traffic.kpi_sparklines,
    "rolling_users": traffic.rolling_users,
    "traffic_anomalies": traffic.traffic_anomalies,
    "goal_completions": goals.goal_completions,
    "identity_components": lambda tables: find_identity_components(
        tables.identity_pairs
    ),
    # Revenue
    "compare_models": revenue.compare_models,
    "attribution_views": revenue.build_attribution_views,
    "revenue_metrics": revenue.revenue_metrics,
    "utm_drilldown": revenue.build_utm_drilldown,
    "conversion_funnel": revenue.build_conversion_funnel,
    "compare_periods": lambda tables: revenue.compare_periods(
        tables, *tables.settings.month_to_date
    ),
    "referral_partner_report": revenue.summarize_referral_partners,
    "cohort_payback": revenue.compute_cohort_payback,
    # Journeys
    "approx_conversion_lag": revenue.compute_conversion_lag,
    "conversion_paths": lambda tables: aggregate_conversion_paths(
        *tables.attribution_inputs(*_CHANNEL_COLUMNS)
    ),
    "link_conversions": lambda tables: count_candidates(
        *tables.attribution_inputs("is_significant")
    ),
    "unattributed_conversions": lambda tables: find_unattributed_conversions(
        *tables.attribution_inputs(), tables.settings.report_start
    ),
    "attribute_markov": lambda tables: compute_removal_effects(
        *tables.attribution_inputs(*_CHANNEL_COLUMNS), tables.settings.report_start
    ),
    # Advertising
    "ad_economics": advertising.ad_economics,
    "ad_delivery": advertising.weekly_delivery,
    "mask_cost_metrics": advertising.masked_cost_metrics,
    "creative_gallery": lambda tables: advertising.creative_gallery(
        tables, *tables.settings.report_days
    ),
    "creative_version_report": lambda tables: advertising.creative_versions(
        tables, *tables.settings.report_days
    ),
    "campaign_aliases": lambda tables: tables.campaign_aliases,
    "campaign_filter_page": lambda tables: campaign_filter_totals(
        tables, *tables.settings.month_to_date
    ),
    "creative_at_click": lambda tables: join_creative_at_click(
        tables.mart("visit_id", "visit_day", "last_ad_id"), tables.creatives
    ),
    # Reconciliations
    "reconcile_spend": lambda tables: reconcile.reconcile_spend(
        tables.ad_costs, tables.mart("visit_day", "ad_cost")
    ),
    "reconcile_revenue": lambda tables: reconcile.reconcile_revenue(
        *tables.attribution_inputs()
    ),
    "reconcile_clicks": lambda tables: reconcile.reconcile_clicks(
        tables.ad_costs,
        tables.mart("visit_day", "last_ad_id"),
        *tables.settings.report_days
    ),
    "reconcile_hits": lambda tables: reconcile.reconcile_hits(
        tables.visits, tables.hits
    ),
}
