"""Attribution models whose expression depends on both the visit and the conversion.

These models cannot be pre-aggregated, so they are evaluated on every eligible pair. The pairs are generated
one range-join tile at a time and pipelined into partial aggregates; they are never materialized or shuffled.
Prefer ``SingleTouch`` and ``MultiTouch`` when the expression can be written using only visit columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from touchledger.attribution.conversions import CONVERSION_KEY
from touchledger.attribution.journeys import Journeys
from touchledger.attribution.models import credit_aggregates
from touchledger.functions.expressions import as_column
from touchledger.operators.maintenance import get_first_per_group
from touchledger.sources.scratch import stage


def credit_by_weight(
    visits: DataFrame, conversions: DataFrame, members: DataFrame, weight: Column | str
) -> DataFrame:
    """Compute the five measures per eligible visit, splitting each conversion in proportion to ``weight``.

    ``weight`` can reference visit columns, conversion columns and ``age_days``, the time from visit to conversion.
    Conversions whose weights sum to zero are left unattributed.
    """
    journeys = Journeys(visits, conversions, members, eligibility=True)
    weight = as_column(weight).cast("double")
    totals = (
        journeys.eligible_pairs(journeys.goals())
        .groupBy(*CONVERSION_KEY)
        .agg(F.sum(weight).alias("_total"))
    )
    conversion_events = stage(
        journeys.goals().join(totals.filter("_total != 0"), list(CONVERSION_KEY))
    )
    shares = journeys.eligible_pairs(conversion_events).withColumn(
        "share", weight / col("_total")
    )
    return shares.groupBy("visit_id").agg(*credit_aggregates())


def choose_by_order(
    visits: DataFrame,
    conversions: DataFrame,
    members: DataFrame,
    order: Sequence[Column | str],
) -> DataFrame:
    """Return each credited conversion with its first candidate when sorted by ``order``.

    ``order`` can reference the same columns as ``weight`` in ``credit_by_weight``.
    """
    # Mark every visit as significant so that all candidates are eligible.
    candidates = visits.select(
        struct("*").alias("visit"), "visit_id", "visit_ts", "user_key"
    )
    journeys = Journeys(
        candidates.selectExpr("*", "true AS is_significant"),
        conversions,
        members,
        eligibility=True,
    )
    pairs = journeys.eligible_pairs(journeys.goals()).select(
        *conversions.columns, "visit.*", "age_days"
    )
    return get_first_per_group(
        pairs, CONVERSION_KEY, [*order, desc("visit_ts"), desc("visit_id")]
    )
