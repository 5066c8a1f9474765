"""Join helpers that handle skewed keys."""

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Target number of rows per side in one tile of a range join.
TILE_ROWS = 2_000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    *,
    how: str = "left",
    where: str | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join facts to a dimension, adding the dimension's non-key columns.

    No broadcast hint is used: Spark broadcasts the dimension itself if it is small enough. Otherwise
    adaptive query execution (AQE) splits skewed partitions, but only when both sides come directly from a
    shuffle, which is not the case for a side just aggregated or joined on the same key. Also joining on
    a hash of the key, seeded differently for each dimension, forces that shuffle on both sides.

    Args:
        on: Join key columns shared by both sides, or a mapping from each dimension key column to the
            SQL expression over the facts that it must equal.
        how: 'left' or 'inner', or 'semi' or 'anti' to filter the facts only.
        where: An additional SQL join condition over both sides.
        spread_by: An evenly distributed fact column used to salt null keys. Rows with a null key match
            nothing, and would otherwise all land in one partition.
    """
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    key_aliases = {name: f"_key_{name}" for name in join_keys}
    seed = zlib.crc32(" ".join(dimension.columns).encode())
    key_hash = f"xxhash64({seed}, {', '.join(join_keys.values())})"
    if spread_by:
        has_null_key = " OR ".join(
            f"{key_expr} IS NULL" for key_expr in join_keys.values()
        )
        key_hash = f"{key_hash} ^ IF({has_null_key}, xxhash64({spread_by}), 0)"
    conditions = [f"({key_hash}) = xxhash64({seed}, {', '.join(key_aliases.values())})"]
    conditions += [
        f"{key_expr} = {key_aliases[name]}" for name, key_expr in join_keys.items()
    ]
    conditions += [f"({where})"] if where else []
    aliased_dim = dimension.withColumnsRenamed(key_aliases)
    join_condition = expr(" AND ".join(conditions))
    if how != "inner":
        return facts.join(aliased_dim, join_condition, how).drop(*key_aliases.values())
    # An inner join may broadcast the facts, leaving one task to emit all rows of a hot key. A left join cannot, and
    # filtering out its unmatched rows with null-safe equality stops Catalyst from rewriting it as an inner join.
    name, key_expr = next(iter(join_keys.items()))
    joined = facts.filter(f"{key_expr} IS NOT NULL").join(
        aliased_dim, join_condition, "left"
    )
    return joined.filter(f"{key_expr} <=> {key_aliases[name]}").drop(
        *key_aliases.values()
    )


def range_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column, fineness: int = 1
) -> DataFrame:
    """Inner join on ``key`` and a range condition, for cases that need every matching pair of rows.

    Hot keys are salted into a grid: left rows are hashed to a grid row and replicated across columns,
    right rows the reverse, and each tile is joined independently. Every match falls in exactly one tile,
    and no tile does much more than ``TILE_ROWS`` squared comparisons. Both sides are scanned twice.

    Args:
        fineness: Divisor of ``TILE_ROWS``. Increase it when matches are expensive to process.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").unionByName(
        right.selectExpr(key, "false AS is_left")
    )
    grid_sizes = tagged_keys.groupBy(key).agg(
        expr(
            f"CAST(ceil({fineness} * count_if(is_left) / {TILE_ROWS}) AS INT) AS _rows"
        ),
        expr(
            f"CAST(ceil({fineness} * count_if(NOT is_left) / {TILE_ROWS}) AS INT) AS _columns"
        ),
    )
    grid_sizes = grid_sizes.filter("greatest(_rows, _columns) > 1")
    # Use a fixed partition count, since AQE would size tasks by their input rather than their join output.
    spark = left.sparkSession
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        all_cols = ", ".join(f"`{name}`" for name in df.columns)
        # Drop hot keys that are missing from the other side, since their grid has no tiles.
        candidates = lookup(df, grid_sizes, [key]).filter(f"NOT {replica_col}s <=> 0")
        salted = candidates.selectExpr(
            "*",
            f"pmod(hash({all_cols}), coalesce({salt_col}s, 1)) AS {salt_col}",
            f"explode(sequence(0, coalesce({replica_col}s, 1) - 1)) AS {replica_col}",
        )
        return salted.drop("_rows", "_columns").repartition(
            num_partitions, key, "_row", "_column"
        )

    left_tiles = assign_tiles(left, "_row", "_column")
    right_tiles = assign_tiles(right, "_column", "_row")
    return (
        left_tiles.join(right_tiles.hint("merge"), [key, "_row", "_column"])
        .filter(condition)
        .drop("_row", "_column")
    )
