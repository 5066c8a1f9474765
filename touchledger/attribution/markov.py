"""Removal effects in a Markov chain of channels: a data-driven check on the rule-based models.

See Anderl et al., "Mapping the customer journey" (2016). Spark aggregates all journeys into channel transition
counts. The matrix dimension is bounded by the size of the rule table, so it is solved on the driver with NumPy.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from touchledger.attribution.conversions import before_day
from touchledger.operators.joins import lookup
from touchledger.operators.running import Timeline
from touchledger.sources.scratch import create_literal_df, stage

_EFFECTS_SCHEMA = "source string, journeys bigint, base_rate double, rate_without double, removal_effect double"


def compute_removal_effects(
    visits: DataFrame, conversions: DataFrame, members: DataFrame, report_start: date
) -> DataFrame:
    """Compute, for each channel, the fraction of the conversion rate lost if entering it ended the journey.

    A user's journey is their significant visits up to their first approved payment, or all of them if they never pay.
    """
    payments = conversions.filter(
        f"outcome = 'approved' AND NOT {before_day('conversion_ts', report_start)}"
    )
    first_payments = payments.groupBy("account_id").agg(
        expr("min(conversion_ts) AS converted_at")
    )
    payers = lookup(members, first_payments, ["account_id"], how="inner")
    converted_users = payers.groupBy("user_key").agg(
        expr("min(converted_at) AS converted_at")
    )
    touchpoints = stage(
        lookup(
            visits.filter("is_significant AND user_key IS NOT NULL"),
            converted_users,
            ["user_key"],
        )
        .filter("converted_at IS NULL OR visit_ts <= converted_at")
        .selectExpr(
            "user_key",
            "visit_ts",
            "visit_id",
            "last_source AS source",
            "converted_at IS NOT NULL AS converts",
        )
    )

    channels = sorted(
        touchpoints.groupBy("source")
        .agg(expr("count(DISTINCT user_key) AS journeys"))
        .collect()
    )
    base_rate, losses = _solve_conversion_probabilities(
        *_count_transitions(touchpoints, [channel.source for channel in channels])
    )
    effects = [
        {
            **channel.asDict(),
            "base_rate": base_rate,
            "rate_without": base_rate - loss,
            "removal_effect": loss / base_rate if loss else 0.0,
        }
        for channel, loss in zip(channels, losses.tolist(), strict=True)
    ]
    return create_literal_df(visits.sparkSession, effects, _EFFECTS_SCHEMA)


def _count_transitions(
    touchpoints: DataFrame, channels: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count journey starts per channel, transitions per channel pair, and conversions per channel."""
    timeline = Timeline(touchpoints, "user_key", ["visit_ts", "visit_id"])
    with_previous = timeline.running(
        touchpoints,
        maxima={"before": "struct(visit_ts, visit_id, source)"},
        include_own=False,
    )
    counts = with_previous.groupBy(col("before.source").alias("origin"), "source").agg(
        expr("count(*) AS steps"), expr("count_if(converts) AS converting")
    )

    index = {channel: i for i, channel in enumerate(channels)}
    starts = np.zeros(len(index))
    transitions = np.zeros((len(index), len(index)))
    conversions = np.zeros(len(index))
    for row in counts.collect():
        # A channel's conversions are its inbound minus its outbound transitions on converting journeys.
        conversions[index[row.source]] += row.converting
        if row.origin is None:
            starts[index[row.source]] = row.steps
        else:
            transitions[index[row.origin], index[row.source]] = row.steps
            conversions[index[row.origin]] -= row.converting
    return starts, transitions, conversions


def _solve_conversion_probabilities(
    starts: np.ndarray, transitions: np.ndarray, conversions: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the overall conversion probability and the probability of converting via each channel."""
    if not conversions.any():
        return 0.0, np.zeros_like(conversions)
    visit_counts = starts + transitions.sum(axis=0)
    expected_visits = _compute_fundamental_matrix(transitions / visit_counts[:, None])
    conversion_probs = np.where(
        _can_reach(transitions, conversions > 0),
        expected_visits @ (conversions / visit_counts),
        0.0,
    )
    start_probs = starts / starts.sum()
    hitting_probs = start_probs @ expected_visits / expected_visits.diagonal()
    base_rate = float(start_probs @ conversion_probs)
    losses = hitting_probs * conversion_probs
    return base_rate, np.where(
        np.isclose(losses, base_rate, rtol=1e-12, atol=0), base_rate, losses
    )


def _compute_fundamental_matrix(transition_probs: np.ndarray) -> np.ndarray:
    """Sum all powers of ``transition_probs`` by repeated squaring. The series converges because every journey ends.

    This avoids NumPy's multithreaded matrix inverse, which can hang after a fork, such as the one that starts Spark.
    """
    total = np.eye(len(transition_probs))
    while transition_probs.max() > 1e-24:
        total = total + total @ transition_probs
        transition_probs = transition_probs @ transition_probs
    return total


def _can_reach(transitions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    while ((expanded := targets | (transitions @ targets > 0)) != targets).any():
        targets = expanded
    return targets
