"""Allocate the ad platform's daily spend to paid visits."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from touchledger.functions.dates import sql_literal
from touchledger.operators.joins import lookup

# The tracker's and the ad platform's labels for automatic targeting, and a keyword suffix only the tracker appends.
TRACKER_AUTOTARGETING = "Autotargeting"
PLATFORM_AUTOTARGETING = "---autotargeting"
TRACKER_KEYWORD_NOTE = " (ad display criteria)"


def compute_daily_cpc(costs: DataFrame, key: str, cutoff_day: date) -> DataFrame:
    """Compute daily cost per click (CPC) by ``key`` across campaigns, for days before ``cutoff_day``.

    CPC is null when there are no clicks. It is rounded to four decimal places, half away from zero, using
    integer arithmetic. Decimal division would round the quotient first, so a value just below the midpoint
    could be rounded the wrong way.
    """
    totals = (
        costs.filter(f"cost_day < {sql_literal(cutoff_day)} AND {key} IS NOT NULL")
        .groupBy("cost_day", col(key).alias("cost_key"))
        .agg(
            expr("sum(click_count) AS click_count"),
            expr("sum(CAST(cost_micros AS DECIMAL(19))) AS micros"),
        )
    )
    scaled_cpc = (
        "(micros + IF(micros < 0, -50, 50) * click_count) div (100 * click_count)"
    )
    return totals.selectExpr(
        "cost_day",
        "cost_key",
        "click_count",
        "try_cast(micros AS BIGINT) AS cost_micros",
        f"IF(click_count > 0, CAST(({scaled_cpc}) * 0.0001 AS DECIMAL(18, 4)), NULL) AS cpc",
    )


def allocate_cost(
    clicks: DataFrame, keyword_cpc: DataFrame, ad_cpc: DataFrame
) -> DataFrame:
    """Add ``ad_cost`` and ``cost_basis`` to paid clicks using the day's keyword CPC, falling back to the ad CPC."""
    keyword = f"""IF(
        last_targeting = '{TRACKER_AUTOTARGETING}',
        '{PLATFORM_AUTOTARGETING}',
        replace(last_targeting, '{TRACKER_KEYWORD_NOTE}')
    )"""
    for cpc_col, cpc_df, join_key in (
        ("_keyword_cpc", keyword_cpc, keyword),
        ("_ad_cpc", ad_cpc, "last_banner_id"),
    ):
        cpc_lookup = cpc_df.filter("cpc IS NOT NULL").selectExpr(
            "cost_day", "cost_key", f"cpc AS {cpc_col}"
        )
        clicks = lookup(
            clicks, cpc_lookup, {"cost_day": "visit_day", "cost_key": join_key}
        )
    clicks_with_cost = clicks.selectExpr(
        "*",
        "coalesce(_keyword_cpc, _ad_cpc) AS ad_cost",
        "CASE WHEN _keyword_cpc IS NOT NULL THEN 'keyword' WHEN _ad_cpc IS NOT NULL THEN 'ad' END AS cost_basis",
    )
    return clicks_with_cost.drop("_keyword_cpc", "_ad_cpc")
