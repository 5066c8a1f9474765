"""Conversion paths: the channel sequences that lead to payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchledger.operators.joins import lookup


def aggregate_conversion_paths(
    visits: DataFrame, conversions: DataFrame, members: DataFrame
) -> DataFrame:
    """Aggregate approved payments by ``channel_path``, their significant channels in first-touch order.

    Visits are reduced to each account's first touch per channel, an array bounded by the size of the rule
    table. A payment's path is the prefix of that array up to the payment time. Non-significant visits collapse into
    one null-channel entry, which distinguishes a payment with an empty path from one with no visits.
    """
    first_touches = visits.groupBy(
        "user_key", expr("IF(is_significant, last_source, NULL) AS channel")
    ).agg(expr("min(struct(visit_ts, visit_id)) AS visit"))
    account_touches = (
        lookup(members, first_touches, ["user_key"], how="inner")
        .groupBy("account_id", "channel")
        .agg(expr("min(visit) AS visit"))
        .groupBy("account_id")
        .agg(expr("sort_array(collect_list(struct(visit, channel))) AS contacts"))
    )
    payments = lookup(
        conversions.filter("outcome = 'approved'"),
        account_touches,
        ["account_id"],
        how="inner",
        where="contacts[0].visit.visit_ts <= conversion_ts",
    )
    path_sql = "array_join(filter(contacts, contact -> contact.visit.visit_ts <= conversion_ts).channel, ' > ')"
    return payments.groupBy(expr(f"{path_sql} AS channel_path")).agg(
        expr("count(*) AS payments"),
        expr("count(DISTINCT account_id) AS accounts"),
        expr("sum(amount) AS revenue"),
    )
