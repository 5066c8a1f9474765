"""The campaign dimension and the attribution levels below a channel: campaign, content, phrase and ad."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from touchledger.functions.dates import sql_literal
from touchledger.operators.channels import is_paid
from touchledger.operators.joins import lookup
from touchledger.operators.maintenance import union_all

CAMPAIGN_SCHEMA = "campaign_id bigint, campaign_name string, updated_on date"
# SQL expression for a campaign's display label in reports.
CAMPAIGN_LABEL = "concat(campaign_name, ' (', campaign_id, ')')"

# Tracker platform types that identify a click on one of the ad platform's ads.
AD_CLICK_PLATFORMS = ("Search", "Context")
# UTM campaign tags generated by the ad platform end with the campaign id.
_UTM_CAMPAIGN_ID_PATTERN = r"_([0-9]+)\z"


def get_latest_campaign_names(*cost_tables: DataFrame) -> DataFrame:
    """Return each campaign's latest name across the cost tables, so a renamed campaign is not split in reports."""
    campaign_names = union_all(
        costs.select("campaign_id", "cost_day", "campaign_name")
        for costs in cost_tables
    )
    latest_name = expr(
        "max(struct(cost_day, campaign_name)).campaign_name AS campaign_name"
    )
    return (
        campaign_names.filter("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(latest_name)
    )


def merge_campaigns(
    directory: DataFrame, latest_names: DataFrame, run_day: date
) -> DataFrame:
    """Upsert campaign names into the directory. ``updated_on`` changes only for new or renamed campaigns."""
    updates = latest_names.selectExpr(
        "campaign_id", "campaign_name AS new_name", "true AS is_listed"
    )
    is_changed = "is_listed AND (updated_on IS NULL OR NOT new_name <=> campaign_name)"
    return directory.join(updates, "campaign_id", "full").selectExpr(
        "campaign_id",
        f"IF({is_changed}, new_name, campaign_name) AS campaign_name",
        f"IF({is_changed}, {sql_literal(run_day)}, updated_on) AS updated_on",
    )


def get_campaigns_to_fetch(
    directory: DataFrame, ad_costs: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the campaigns to fetch ads for, with their ad counts in the latest snapshot.

    Campaign ids come from the directory, falling back to the cost table if the directory is empty.
    """
    origin, source_df = (
        ("ad_costs", ad_costs) if directory.isEmpty() else ("campaigns", directory)
    )
    campaigns = (
        source_df.select("campaign_id").filter("campaign_id IS NOT NULL").distinct()
    )
    ad_counts = snapshots.groupBy("snapshot_day", "campaign_id").count()
    latest_counts = ad_counts.filter(
        col("snapshot_day") == snapshots.agg(F.max("snapshot_day")).scalar()
    )
    return campaigns.join(latest_counts, "campaign_id", "left").selectExpr(
        "campaign_id", f"'{origin}' AS origin", "coalesce(count, 0) AS listed_ads"
    )


def resolve_paid_campaign(
    clicks: DataFrame, directory: DataFrame, side: str
) -> DataFrame:
    """Add ``<side>_paid_campaign`` to paid clicks: the current label, else the UTM tag, else the name at click time."""
    utm_col = f"{side}_utm_campaign"
    id_exprs = {
        "_by_click": f"{side}_click_campaign_id",
        "_by_tag": f"nullif(regexp_extract({utm_col}, r'{_UTM_CAMPAIGN_ID_PATTERN}'), '')",
    }
    for label_col, id_expr in id_exprs.items():
        labels = directory.selectExpr(
            "CAST(campaign_id AS STRING) AS id", f"{CAMPAIGN_LABEL} AS {label_col}"
        )
        clicks = lookup(clicks, labels, {"id": id_expr})
    campaign_expr = (
        f"coalesce(_by_click, _by_tag, {utm_col}, {side}_click_campaign_name)"
    )
    return clicks.withColumn(f"{side}_paid_campaign", expr(campaign_expr)).drop(
        *id_exprs
    )


def resolve_campaign(visits: DataFrame, side: str) -> DataFrame:
    """Add ``<side>_campaign``: the first non-null of referral partner, paid campaign and UTM tag."""
    candidate_cols = (
        f"{side}_{name}" for name in ("ref_label", "paid_campaign", "utm_campaign")
    )
    return visits.withColumn(f"{side}_campaign", coalesce(*candidate_cols))


def resolve_content_and_phrase(visits: DataFrame, side: str) -> DataFrame:
    """Add ``<side>_content`` and ``<side>_phrase`` from UTM tags, or from the ad's fields for untagged ad clicks."""
    is_ad_click = f"{side}_platform_type IN {AD_CLICK_PLATFORMS}"
    return visits.selectExpr(
        "*",
        f"coalesce({side}_utm_content, IF({is_ad_click}, {side}_banner_name, NULL)) AS {side}_content",
        f"coalesce({side}_utm_term, IF({is_ad_click}, {side}_targeting, NULL)) AS {side}_phrase",
    )


def resolve_ad_id(visits: DataFrame, side: str) -> DataFrame:
    """Add ``<side>_ad_id`` for paid traffic only, since the tracker leaves stale ids on later visits."""
    ad_id_expr = f"IF({is_paid(f'{side}_source')}, nullif({side}_banner_id, '0'), NULL)"
    return visits.selectExpr("*", f"{ad_id_expr} AS {side}_ad_id")
