"""Derive columns from each user's earlier visits in a single pass over their history."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from touchledger.functions.dates import sql_literal
from touchledger.operators.maintenance import get_first_per_group
from touchledger.operators.running import Timeline

FORWARD_FILLED_LEVELS = ("source", "campaign", "content", "phrase", "ad_id")

_VISIT_ORDER_COLUMNS = ("user_key", "visit_ts", "visit_id")
# Maps each history column to the input columns it depends on.
HISTORY_INPUTS = {
    "visit_no": _VISIT_ORDER_COLUMNS,
    "is_new_user": (*_VISIT_ORDER_COLUMNS, "visit_day"),
    "first_from": (*_VISIT_ORDER_COLUMNS, "ref_from"),
    "first_ref_label": (*_VISIT_ORDER_COLUMNS, "last_ref_label"),
    "run_no": (*_VISIT_ORDER_COLUMNS, "is_significant"),
    **{
        f"last_significant_{level}": (
            *_VISIT_ORDER_COLUMNS,
            "is_significant",
            f"last_{level}",
        )
        for level in FORWARD_FILLED_LEVELS
    },
}


def get_first_visits(visits: DataFrame) -> DataFrame:
    """Return each user's first visit by timestamp, then ID. A visit with no identifier counts as a separate user."""
    # A leading numeric hash lets the sort skip most full key comparisons.
    user_keys = ["user_key", F.expr("IF(user_key IS NULL, visit_id, NULL)")]
    return get_first_per_group(
        visits, [xxhash64(*user_keys), *user_keys], ["visit_ts", "visit_id"]
    )


def with_history(
    visits: DataFrame, columns: Collection[str], report_start: date
) -> DataFrame:
    """Add the requested history ``columns`` to stored or staged visits.

    * ``visit_no`` numbers the user's visits by timestamp, then ID.
    * ``is_new_user`` flags the user's first visit on or after ``report_start``.
    * ``first_from`` and ``first_ref_label`` hold the referral of the user's first visit, even if it is null.
    * ``run_no`` is the running count of the user's significant visits.
    * ``last_significant_<level>`` forward-fills ``last_<level>`` from the latest significant visit, falling back to
      the current visit. All levels come from the same visit, so an older value never replaces a null.

    A visit with no identifier counts as a separate user.
    """
    in_report = f"visit_day >= {sql_literal(report_start)}"
    counters = {
        "visit_no": "1",
        "run_no": "CAST(is_significant AS INT)",
        "is_new_user": f"CAST({in_report} AS INT)",
    }
    sums = {name: counter for name, counter in counters.items() if name in columns}
    minima, maxima, output_exprs = {}, {}, {}
    if "is_new_user" in columns:
        output_exprs["is_new_user"] = f"is_new_user = 1 AND {in_report}"
    for target, source in (
        ("first_from", "ref_from"),
        ("first_ref_label", "last_ref_label"),
    ):
        if target in columns:
            minima[target], output_exprs[target] = (
                f"struct(visit_ts, visit_id, {source})",
                f"{target}.{source}",
            )
    if levels := [
        level
        for level in FORWARD_FILLED_LEVELS
        if f"last_significant_{level}" in columns
    ]:
        level_cols = ", ".join(f"last_{level}" for level in levels)
        maxima["_donor"] = (
            f"IF(is_significant, struct(visit_ts, visit_id, {level_cols}), NULL)"
        )
        for level in levels:
            output_exprs[f"last_significant_{level}"] = (
                f"IF(_donor IS NULL, last_{level}, _donor.last_{level})"
            )

    visits = visits.selectExpr(
        "*", "coalesce(concat('u', user_key), concat('v', visit_id)) AS _person"
    )
    timeline = Timeline(visits, "_person", ["visit_ts", "visit_id"])
    aggregated = timeline.running(visits, sums=sums, minima=minima, maxima=maxima)
    return aggregated.withColumns(
        {name: F.expr(expr) for name, expr in output_exprs.items()}
    ).drop("_person", "_donor")
