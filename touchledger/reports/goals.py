"""Goal completion rates and time to completion by channel, based on the goals the tracker records per visit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    expr,
    inline,
    regexp_extract,
    try_divide,
)

from touchledger.functions.parsing import parse_column
from touchledger.operators.joins import lookup
from touchledger.plans.tables import Tables


def goal_completions(tables: Tables) -> DataFrame:
    """Compute completions, visits, users, completion rate and mean seconds from visit start per channel and goal.

    A goal listed twice in a visit counts as two completions. Goals are matched to timestamps by position;
    a completion with a missing or unparseable timestamp is excluded only from the mean.
    """
    visits = tables.mart(
        "visit_id", "visit_ts", "user_key", "last_source", "goal_ids", "goal_times"
    )
    parsed_visits = visits.withColumns(
        {"goal_id": _items("goal_ids"), "time": _items("goal_times")}
    )
    completions = (
        parsed_visits.select(
            "visit_id",
            "visit_ts",
            "user_key",
            "last_source",
            inline(arrays_zip("goal_id", "time")),
        )
        .filter("goal_id != ''")
        .withColumn("time", regexp_extract("time", r"\A'(.*)'\z", 1))
        .withColumn(
            "seconds",
            (parse_column("time", "timestamp_ntz") - col("visit_ts"))
            .cast("bigint")
            .cast("double"),
        )
    )
    per_visit = completions.groupBy(
        "last_source", "goal_id", "visit_id", "user_key"
    ).agg(
        count("*").alias("completions"),
        count("seconds").alias("timed"),
        F.sum("seconds").alias("seconds"),
    )
    per_goal = per_visit.groupBy(col("last_source").alias("source"), "goal_id").agg(
        F.sum("completions").alias("completions"),
        count("*").alias("goal_visits"),
        count_distinct("user_key").alias("users"),
        try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_seconds"),
    )
    # Wrap the join key in a struct for a null-safe join, so visits without a channel still match.
    traffic = (
        tables.mart("last_source")
        .groupBy(expr("struct(last_source AS source) AS channel"))
        .count()
    )
    return lookup(per_goal, traffic, {"channel": "struct(source)"}).selectExpr(
        "source",
        "goal_id",
        "completions",
        "goal_visits",
        "users",
        "goal_visits / count AS goal_rate",
        "mean_seconds",
    )


def _items(name: str) -> Column:
    """Parse a ``[a,b]`` string column into an array of untrimmed items. Any other format yields an empty array."""
    is_list = f"startswith({name}, '[') AND endswith({name}, ']')"
    return expr(
        f"IF({is_list}, split(substring({name}, 2, length({name}) - 2), ','), array())"
    )
