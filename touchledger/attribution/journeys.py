"""Union visits and conversions into shared timelines to avoid joining each conversion to all its visits.

A *journey* is a timeline on which every visit is a candidate for every later conversion. By default it
holds one user's visits, and a conversion is replicated to the journey of each user in its account. If that
would create more copies of an account's conversions than its users have visits, the visits are replicated to
an account-level journey instead. Either way, each candidate is counted exactly once per conversion.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from touchledger.attribution.conversions import CONVERSION_KEY, with_uid_count
from touchledger.functions.dates import sql_literal
from touchledger.functions.expressions import as_column
from touchledger.operators.joins import lookup, range_join
from touchledger.operators.maintenance import union_all
from touchledger.operators.running import Expressions, Timeline
from touchledger.sources.scratch import stage, stage_all

# Accounts with at most this many users or conversions have low fan-out and never get an account-level journey.
MAX_FAN_OUT = 16


class Journeys:
    """The events of all journeys, staged for running aggregates. The inputs are read more than once.

    Args:
        visits: ``visit_id``, ``visit_ts``, ``user_key`` and any columns the aggregates reference.
        conversions: One row per conversion.
        members: The distinct (``user_key``, ``account_id``) pairs.
        eligibility: Whether to also compute when each visit is eligible for multi-touch credit. Requires
            ``is_significant`` in ``visits``.

    Attributes:
        events: Rows with a ``sign``, which is 1 for a visit and null for a conversion. With ``eligibility``,
            a visit's ``pool`` is 'significant', 'fallback' if it precedes its user's first significant
            visit, or null otherwise. Fallback visits expire at that first significant visit: its timestamp is
            their ``eligible_until``, at which each of them gets a reversal event with ``sign`` -1.
    """

    def __init__(
        self,
        visits: DataFrame,
        conversions: DataFrame,
        members: DataFrame,
        *,
        eligibility: bool = False,
    ):
        self.conversion_columns = conversions.columns
        self._visit_columns = [name for name in visits.columns if name != "user_key"]
        user_journeys, account_journeys = _build_journey_mappings(
            visits, conversions, members
        )
        visit_events = (
            _build_eligibility_events(visits, user_journeys)
            if eligibility
            else _build_visit_events(visits, user_journeys)
        )
        conversion_events = lookup(
            conversions, account_journeys, ["account_id"], how="inner"
        )
        # Visits sort before conversions with the same timestamp. The hash lets tied events be split across slices.
        self.events = stage(
            union_all(
                [
                    visit_events.selectExpr(
                        "* EXCEPT (user_key)",
                        "-1 - pmod(hash(visit_id), 1000000) AS turn",
                    ),
                    conversion_events.selectExpr(
                        "*",
                        "conversion_ts AS at",
                        "pmod(hash(conversion_id), 1000000) AS turn",
                    ),
                ]
            )
        )
        self.timeline = Timeline(self.events, "journey", ["at", "turn"])

    def so_far(
        self,
        sums: Expressions | None = None,
        maxima: Expressions | None = None,
        minima: Expressions | None = None,
    ) -> DataFrame:
        """Return one row per conversion and journey, with the named expressions aggregated over preceding events."""
        running_totals = self.timeline.running(
            self.events, sums=sums, maxima=maxima, minima=minima
        )
        agg_cols = [*(sums or {}), *(maxima or {}), *(minima or {})]
        return running_totals.filter("sign IS NULL").select(
            "journey", "at", "turn", *self.conversion_columns, *agg_cols
        )

    def candidate_sums(self, **sums: str) -> DataFrame:
        """Return ``candidate_count`` and the named sums over candidate visits for each conversion that has any."""
        sums = {"candidate_count": "1", **sums}
        per_journey = self.so_far(
            {
                name: when(F.expr("sign = 1"), as_column(expr))
                for name, expr in sums.items()
            }
        )
        grouped = per_journey.filter("candidate_count > 0").groupBy(
            *self.conversion_columns
        )
        return grouped.agg(*(F.expr(f"sum({name}) AS {name}") for name in sums))

    def eligible_pairs(self, conversion_events: DataFrame) -> DataFrame:
        """Join conversion events (one per conversion and journey) to their eligible visits and add ``age_days``.

        Cost grows with the number of pairs, so use this only when every pair is needed.
        """
        visit_events = self.events.filter("sign = 1 AND pool IS NOT NULL").selectExpr(
            "journey",
            "eligible_until",
            *self._visit_columns,
            f"{_epoch_micros_sql('visit_ts')} AS _visited",
        )
        conversions = conversion_events.selectExpr(
            "*", f"{_epoch_micros_sql('conversion_ts')} AS _converted"
        )
        is_eligible = F.expr(
            "_visited <= _converted AND (eligible_until IS NULL OR conversion_ts < eligible_until)"
        )
        pairs = range_join(visit_events, conversions, "journey", is_eligible)
        return pairs.selectExpr(
            "* EXCEPT (_visited, _converted)",
            "(_converted - _visited) / 864e8 AS age_days",
        )

    def goals(self) -> DataFrame:
        """Return the conversion events, one row per conversion and journey."""
        return self.events.filter("sign IS NULL").select(
            "journey", *self.conversion_columns
        )


def count_candidates(
    visits: DataFrame, conversions: DataFrame, members: DataFrame
) -> DataFrame:
    """Add ``uid_count``, ``candidate_count`` and ``significant_count`` (significant candidates) to every conversion."""
    visits, conversions, members = stage_all(visits, conversions, members)
    counts = Journeys(visits, conversions, members).candidate_sums(
        significant_count="int(is_significant)"
    )
    join_keys = list(CONVERSION_KEY)
    count_cols = ["candidate_count", "significant_count"]
    return (
        with_uid_count(conversions, members)
        .join(counts.select(*join_keys, *count_cols), join_keys, "left")
        .fillna(0, count_cols)
    )


def _build_journey_mappings(
    visits: DataFrame, conversions: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the user-to-journey and account-to-journey mappings. Visits are counted only for high-fan-out accounts."""
    account_rows = [
        members.selectExpr("account_id", "1 AS users"),
        conversions.selectExpr("account_id", "1 AS goals"),
    ]
    account_sizes = (
        union_all(account_rows)
        .groupBy("account_id")
        .agg(*(count(name).alias(name) for name in ("users", "goals")))
    )
    large_accounts = account_sizes.filter(f"least(users, goals) > {MAX_FAN_OUT}")
    user_journey_sql = "concat('u', user_key)"
    if large_accounts.count() == 0:
        mappings = members.selectExpr(
            "user_key", "account_id", f"{user_journey_sql} AS journey"
        )
        return mappings.drop("account_id").distinct(), mappings.drop("user_key")

    large_account_members = stage(
        lookup(members, large_accounts, ["account_id"], how="inner")
    )
    visit_counts = (
        lookup(
            visits,
            large_account_members.select("user_key").distinct(),
            ["user_key"],
            how="semi",
        )
        .groupBy("user_key")
        .count()
    )
    by_account = lookup(
        large_account_members, visit_counts, ["user_key"], how="inner"
    ).groupBy("account_id")
    strategies = by_account.agg(
        F.expr("sum(count) < sum(goals) - max(goals) AS copies_visits")
    )
    journey_sql = (
        f"IF(copies_visits, concat('a', account_id), {user_journey_sql}) AS journey"
    )
    mappings = stage(
        lookup(members, strategies, ["account_id"]).selectExpr(
            "user_key", "account_id", journey_sql
        )
    )
    return mappings.drop("account_id").distinct(), mappings.drop("user_key").distinct()


def _build_visit_events(visits: DataFrame, user_journeys: DataFrame) -> DataFrame:
    return lookup(visits, user_journeys, ["user_key"], how="inner").selectExpr(
        "*", "1 AS sign", "visit_ts AS at"
    )


def _build_eligibility_events(visits: DataFrame, user_journeys: DataFrame) -> DataFrame:
    first_significant = (
        visits.filter("is_significant")
        .groupBy("user_key")
        .agg(F.expr("min(visit_ts) AS _turning_point"))
    )
    journey_visits = lookup(
        visits,
        lookup(user_journeys, first_significant, ["user_key"]),
        ["user_key"],
        how="inner",
    )
    pooled_visits = journey_visits.selectExpr(
        "* EXCEPT (_turning_point)",
        """CASE
            WHEN is_significant THEN 'significant'
            WHEN _turning_point IS NULL OR visit_ts < _turning_point THEN 'fallback'
        END AS pool""",
        "IF(visit_ts < _turning_point, _turning_point, NULL) AS eligible_until",
    )
    signed_events = pooled_visits.selectExpr(
        "*", "explode(IF(eligible_until IS NULL, array(1), array(1, -1))) AS sign"
    )
    return signed_events.selectExpr("*", "IF(sign = 1, visit_ts, eligible_until) AS at")


def _epoch_micros_sql(timestamp: str) -> str:
    return f"({timestamp} - {sql_literal(datetime(1970, 1, 1))}) div INTERVAL '0.000001' SECOND"
