"""Combine payments and registrations into one conversions table and determine which are attributable to a visit."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from touchledger.functions.dates import sql_literal, in_date_range
from touchledger.operators.joins import lookup
from touchledger.sources.scratch import stage

CONVERSION_KEY = ("kind", "conversion_id")


def before_day(timestamp_col: str, day: date) -> str:
    """Return a SQL predicate that checks whether a local timestamp column is before the start of ``day``."""
    return f"{timestamp_col} < {sql_literal(datetime.combine(day, time.min))}"


def conversions(
    flagged_payments: DataFrame, registrations: DataFrame, run_day: date
) -> DataFrame:
    """Union approved payments, definitively failed payments and registrations through the last complete day."""
    payment_conversions = flagged_payments.filter(
        "outcome IN ('approved', 'failed')"
    ).selectExpr(
        "'payment' AS kind",
        "payment_id AS conversion_id",
        "account_id",
        "created_local AS conversion_ts",
        "outcome",
        "amount",
    )
    registration_conversions = registrations.selectExpr(
        "'registration' AS kind",
        "account_id AS conversion_id",
        "account_id",
        "created_local AS conversion_ts",
        "'registered' AS outcome",
        "0D AS amount",
    )
    return payment_conversions.unionByName(registration_conversions).filter(
        before_day("conversion_ts", run_day)
    )


def filter_conversions_by_date(
    conversions_df: DataFrame, members: DataFrame, start: date, end: date
) -> tuple[DataFrame, DataFrame]:
    """Stage and return the conversions from ``start`` to ``end`` (inclusive) and the members of their accounts.

    Each conversion is attributed independently, so the journeys of other users are not needed.
    """
    filtered_df = stage(
        conversions_df.filter(in_date_range("date(conversion_ts)", start, end))
    )
    return filtered_df, stage(
        lookup(
            members,
            filtered_df.select("account_id").distinct(),
            ["account_id"],
            how="semi",
        )
    )


def with_first_touch(
    visits: DataFrame, conversions_df: DataFrame, members: DataFrame
) -> DataFrame:
    """Add ``touch``, a struct of the conversion's earliest candidate visit, or null if there is none.

    All conversions of an account share the same earliest visit, so two aggregations are enough to find it.
    """
    detail_columns = [
        name
        for name in visits.columns
        if name not in ("visit_ts", "visit_id", "user_key")
    ]
    per_user = visits.groupBy("user_key").agg(
        F.min(struct("visit_ts", "visit_id", *detail_columns)).alias("touch")
    )
    member_touches = lookup(members, per_user, ["user_key"], how="inner")
    per_account = member_touches.groupBy("account_id").agg(expr("min(touch) AS touch"))
    return lookup(
        conversions_df,
        per_account,
        ["account_id"],
        where="touch.visit_ts <= conversion_ts",
    )


def with_uid_count(conversions_df: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``uid_count``, the number of unified users that the conversion's account belongs to."""
    uid_counts = members.groupBy("account_id").agg(expr("count(*) AS uid_count"))
    return lookup(conversions_df, uid_counts, ["account_id"]).fillna(0, ["uid_count"])


def find_unattributed_conversions(
    visits: DataFrame, conversions_df: DataFrame, members: DataFrame, report_start: date
) -> DataFrame:
    """Return the conversions that no model can attribute, with a ``reason`` column."""
    reason_expr = f"""CASE
        WHEN {before_day("conversion_ts", report_start)} THEN 'before_window'
        WHEN uid_count = 0 THEN 'no_identity'
        ELSE 'no_earlier_visit'
    END AS reason"""
    unattributed_df = with_first_touch(visits, conversions_df, members).filter(
        "touch IS NULL"
    )
    return with_uid_count(unattributed_df, members).selectExpr(
        *conversions_df.columns, reason_expr
    )
