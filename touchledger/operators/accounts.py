"""Flatten the app database's documents into payment, registration and referral partner tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from touchledger.functions.dates import sql_literal
from touchledger.functions.parsing import trim_to_null
from touchledger.operators.graphs import find_roots
from touchledger.operators.joins import lookup

ACCOUNT_ID_LENGTH = 24
# Sentinel value that the app stores for an account with no referrer.
NO_REFERRER = "0" * ACCOUNT_ID_LENGTH


def get_latest_dump(documents: DataFrame) -> DataFrame:
    """Return the documents from the latest full dump, which supersedes all earlier ones."""
    return documents.filter(
        col("dump_day") == documents.agg(F.max("dump_day")).scalar()
    )


def flatten_payments(
    documents: DataFrame, utc_offset_hours: int, *extra_cols: str
) -> DataFrame:
    """Return one row per payment document, with defaults for missing fields and both UTC and local timestamps."""
    return documents.selectExpr(
        "payment_id",
        "coalesce(account_id, '') AS account_id",
        "IF(abs(amount) < double('Infinity'), amount, 0D) AS amount",
        "coalesce(status, '') AS status",
        "coalesce(provider, '') AS provider",
        *_utc_and_local_timestamp_exprs(utc_offset_hours),
        *extra_cols,
    )


def flatten_users(documents: DataFrame, utc_offset_hours: int) -> DataFrame:
    """Return one registration row per account."""
    return documents.selectExpr(
        "account_id",
        *_utc_and_local_timestamp_exprs(utc_offset_hours),
        "coalesce(platform, '') AS platform",
    )


def _utc_and_local_timestamp_exprs(utc_offset_hours: int) -> list[str]:
    offset = sql_literal(timedelta(hours=utc_offset_hours))
    return ["created_at AS created_utc", f"created_at + {offset} AS created_local"]


def build_referrer_lookup(documents: DataFrame) -> DataFrame:
    """Map every identifier that can appear in a referral link to its ``ref_label`` for reporting.

    A link contains either the id of an account that has invited someone or an account's referral code. Both are
    labelled with the code, so each partner appears as one row in reports. Each document is unpivoted into up to
    three identifiers with role flags, which lets a single aggregation replace a self-join.
    """
    unpivoted_df = documents.withColumn(
        "code", trim_to_null("affiliate_settings.ref_code")
    ).selectExpr(
        f"""stack(3,
            nullif(referrer, '{NO_REFERRER}'), true, false, NULL,
            code, false, true, NULL,
            IF(code IS NOT NULL, account_id, NULL), false, false, code
        ) AS (identifier, has_invited, is_code, own_code)"""
    )
    by_identifier = unpivoted_df.filter("identifier IS NOT NULL").groupBy("identifier")
    labelled_df = by_identifier.agg(
        expr(
            "coalesce(IF(bool_or(has_invited), max(own_code), NULL), identifier) AS ref_label"
        ),
        expr("bool_or(has_invited OR is_code) AS is_listed"),
    )
    return labelled_df.filter("is_listed").drop("is_listed")


def flag_payments(payments: DataFrame, retry_window: timedelta) -> DataFrame:
    """Assign each timestamped payment an ``outcome``: 'approved', 'retried' or 'failed'.

    An attempt is 'retried' if its account has a strictly later approval within ``retry_window``.
    With timestamps bucketed into slots of that length, only two approvals matter: the last in the
    attempt's slot and the first in the next. This avoids a range join between attempts and approvals.
    """
    retry_interval = sql_literal(retry_window)
    bucketed_df = payments.filter("created_local IS NOT NULL").selectExpr(
        "*",
        f"(created_local - {sql_literal(datetime.min)}) div {retry_interval} AS slot",
    )
    stack_expr = "stack(2, slot, created_local, NULL, slot - 1, NULL, created_local) AS (slot, own, next)"
    approvals_df = (
        bucketed_df.filter("status = 'approved'")
        .selectExpr("account_id", stack_expr)
        .groupBy("account_id", "slot")
        .agg(expr("max(own) AS last_in_slot"), expr("min(next) AS first_in_next"))
    )
    outcome_expr = f"""CASE
        WHEN status = 'approved' THEN 'approved'
        WHEN last_in_slot > created_local OR first_in_next <= created_local + {retry_interval} THEN 'retried'
        WHEN status IS NOT NULL THEN 'failed'
    END AS outcome"""
    return lookup(bucketed_df, approvals_df, ["account_id", "slot"]).selectExpr(
        *payments.columns, outcome_expr
    )


def resolve_referral_chains(documents: DataFrame) -> DataFrame:
    """Resolve each account to the ``root_id`` of its referral chain, and count its direct invites."""
    accounts_df = documents.selectExpr(
        "account_id AS node", f"nullif(referrer, '{NO_REFERRER}') AS referrer"
    )
    invite_counts_df = (
        accounts_df.filter("referrer IS NOT NULL")
        .groupBy(col("referrer").alias("node"))
        .count()
    )
    referrers_df = invite_counts_df.join(accounts_df, "node", "left_semi").selectExpr(
        "node AS referrer", "node AS parent"
    )
    parents_df = lookup(
        accounts_df, referrers_df, ["referrer"], spread_by="node"
    ).select("node", "parent")
    chains_df = find_roots(parents_df).join(invite_counts_df, "node", "left")
    return chains_df.selectExpr(
        "node AS account_id",
        "root AS root_id",
        "depth",
        "root IS NULL AS in_loop",
        "coalesce(count, 0) AS direct_invites",
    )
