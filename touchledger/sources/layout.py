"""Storage layout for large tables keyed by ID, optimized for both point lookups and full-table joins.

Every Parquet row group has a Bloom filter on the ID column. Sufficiently large tables are also bucketed
by ID to avoid a shuffle when joining on it.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, isnotnull, struct

from touchledger.operators.maintenance import get_first_per_group, union_all
from touchledger.sources.files import HadoopFileSystem
from touchledger.sources.scratch import (
    COMPRESSION_OPTIONS,
    create_literal_df,
    register_staging_cleanup,
)

# Minimum rows per bucket per day, to avoid small files.
ROWS_PER_BUCKET_AND_DAY = 500_000
# Target rows per salt value in unbucketed tables, so that multiple tasks can write a large day.
ROWS_PER_SLICE = 500_000
# Target rows per load task if the session has too few shuffle partitions, so large days rarely share a task and spill.
ROWS_PER_TASK = 100_000
# Target rows per assembly task. Assembled rows are much wider than input rows and should still sort in memory.
ROWS_PER_ASSEMBLY = 50_000
# Maximum number of IDs to probe individually against the Bloom filters.
MOST_PROBED_IDS = 2_000

# The false positive rate is low enough that row groups are still skipped when probing the maximum number of IDs.
_BLOOM_FILTER_COLUMN_OPTIONS = {
    "enabled": "true",
    "fpp": "1e-6",
    "candidates.number": "11",
}
_BLOOM_FILTER_SIZE_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(4 << 20),
}


@dataclass(frozen=True)
class IdLayout:
    """Layout of a partitioned table: its ID ``column`` and number of ``buckets`` (0 disables bucketing)."""

    column: str
    buckets: int = 0

    def arrange(
        self, df: DataFrame, day: str, order: str, row_counts: Mapping[date | None, int]
    ) -> DataFrame:
        """Deduplicate by ID and day, keeping the first row by ``order``, and repartition for writing in one shuffle.

        All rows for an ID and day go to the same task, so reduce heavily skewed IDs beforehand.

        Args:
            row_counts: Estimated row count per day. Only affects parallelism, never the result.
        """
        if self.buckets:
            return get_first_per_group(
                df.repartition(self.buckets, self.column), [day, self.column], [order]
            )
        salt_counts = {
            partition_day: ceil(count / ROWS_PER_SLICE)
            for partition_day, count in row_counts.items()
            if count > ROWS_PER_SLICE
        }
        partition_cols = [day]
        if salt_counts:
            df = self._sliced(df, day, salt_counts)
            partition_cols = [day, "_slice"]
        num_partitions = ceil(sum(row_counts.values()) / ROWS_PER_TASK)
        use_default_partitions = num_partitions <= int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned_df = (
            df.repartition(*partition_cols)
            if use_default_partitions
            else df.repartition(num_partitions, *partition_cols)
        )
        return get_first_per_group(
            repartitioned_df, [*partition_cols, self.column], [order]
        ).drop("_slice")

    def assemble(
        self,
        source_df: DataFrame,
        target_df: DataFrame,
        enrichment_dfs: Sequence[DataFrame],
        day: str,
        order: str,
        row_counts: Mapping[date | None, int],
    ) -> DataFrame:
        """Join ``target_df`` to the first ``source_df`` row per ID and day, then left join ``enrichment_dfs``.

        Inputs are co-located in the tasks that write the output, so none is shuffled twice. An enrichment with
        the ``order`` column applies to individual source rows. A bucketed source is not shuffled and must have
        unique IDs.

        Args:
            row_counts: Estimated row count per day. Only affects parallelism, never the result.
        """
        if self.buckets:
            for input_df, how in (
                (target_df, "inner"),
                *((df, "left") for df in enrichment_dfs),
            ):
                source_df = source_df.join(
                    input_df.drop(day, order).repartition(self.buckets, self.column),
                    self.column,
                    how,
                )
            return source_df

        # Use union and groupBy: a join would shuffle by all join keys, while groupBy can reuse a shuffle by a subset.
        inputs = {"_line": source_df, "_wanted": target_df} | {
            f"_extra_{i}": df for i, df in enumerate(enrichment_dfs)
        }
        struct_dfs, agg_exprs, select_exprs = [], [], []
        for name, input_df in inputs.items():
            fields = [
                f"`{field}`"
                for field in input_df.columns
                if field not in (day, self.column)
            ]
            struct_dfs.append(
                input_df.select(day, self.column, struct(*fields).alias(name))
            )
            agg_sql = f"first({name}, true)"
            if order in input_df.columns:
                agg_sql = f"min_by({name}, IF({name} IS NULL, NULL, coalesce({name}.{order}, {-(2**63)}L)))"
            agg_exprs.append(expr(f"{agg_sql} AS {name}"))
            if order in input_df.columns and input_df is not source_df:
                matches_source_row = f"{name}.{order} <=> _line.{order}"
                select_exprs += [
                    f"IF({matches_source_row}, {name}.{field}, NULL) AS {field}"
                    for field in fields
                    if field != f"`{order}`"
                ]
            else:
                select_exprs.append(f"{name}.*")
        salt_counts = {
            partition_day: ceil(count / ROWS_PER_ASSEMBLY)
            for partition_day, count in row_counts.items()
            if count > ROWS_PER_ASSEMBLY
        }
        union_df = union_all(struct_dfs).filter(isnotnull(self.column))
        partition_cols = [day]
        if salt_counts:
            union_df = self._sliced(union_df, day, salt_counts)
            partition_cols = [day, "_slice"]
        num_partitions = max(
            source_df.sparkSession.sparkContext.defaultParallelism,
            ceil(sum(row_counts.values()) / ROWS_PER_ASSEMBLY),
        )
        merged_df = (
            union_df.repartition(num_partitions, *partition_cols)
            .groupBy(*partition_cols, self.column)
            .agg(*agg_exprs)
        )
        return merged_df.filter("_line IS NOT NULL AND _wanted IS NOT NULL").selectExpr(
            day, self.column, *select_exprs
        )

    def _sliced(
        self, df: DataFrame, day: str, salt_counts: Mapping[date | None, int]
    ) -> DataFrame:
        """Add a ``_slice`` salt column: the ID's hash modulo the day's salt count, which defaults to 1."""
        rows = [
            {"_day": partition_day, "_slices": count}
            for partition_day, count in salt_counts.items()
        ]
        # Safe to broadcast: at most one row per calendar day.
        salt_counts_df = broadcast(
            create_literal_df(df.sparkSession, rows, "_day date, _slices int")
        )
        return df.join(salt_counts_df, expr(f"{day} <=> _day"), "left").selectExpr(
            "* EXCEPT (_day, _slices)",
            f"pmod(xxhash64({self.column}), coalesce(_slices, 1)) AS _slice",
        )

    def write(
        self, df: DataFrame, path: str, partition_by: str, is_arranged: bool = False
    ) -> None:
        """Write ``df`` to a new directory. Output of ``arrange`` and already bucketed data are not reshuffled."""
        options = _BLOOM_FILTER_SIZE_OPTIONS | {
            f"parquet.bloom.filter.{key}#{self.column}": value
            for key, value in _BLOOM_FILTER_COLUMN_OPTIONS.items()
        }
        options |= COMPRESSION_OPTIONS
        if not self.buckets:
            output_df = df if is_arranged else df.hint("rebalance", partition_by)
            output_df.write.options(**options).parquet(path, partitionBy=partition_by)
            return
        # Bucketed writes require a catalog table. The table is external, so dropping it keeps the files.
        table_name = _generate_table_name()
        writer = df.repartition(self.buckets, self.column).write.partitionBy(
            partition_by
        )
        options["path"] = HadoopFileSystem(df.sparkSession, path).qualified(path)
        writer.bucketBy(self.buckets, self.column).saveAsTable(
            table_name, "parquet", **options
        )
        df.sparkSession.sql(f"DROP TABLE {table_name}")

    def read(
        self,
        template_df: DataFrame,
        base_path: str,
        day: str,
        folders: Mapping[date, str],
    ) -> DataFrame:
        """Read the given day partitions under ``base_path`` as a bucketed table with the schema of ``template_df``.

        Registers an external table in the session catalog, which is dropped when ``staging_scope`` exits.
        """
        spark = template_df.sparkSession
        table_name = _generate_table_name()
        qualify_path = HadoopFileSystem(spark, base_path).qualified
        spark.sql(
            f"""CREATE TABLE {table_name} ({template_df.schema.toDDL()}) USING parquet PARTITIONED BY ({day})
            CLUSTERED BY ({self.column}) INTO {self.buckets} BUCKETS LOCATION {_to_sql_literal(qualify_path(base_path))}"""
        )
        register_staging_cleanup(lambda: spark.sql(f"DROP TABLE {table_name}"))
        clauses = (
            f"PARTITION ({day} = '{partition_day}') LOCATION {_to_sql_literal(qualify_path(path))}"
            for partition_day, path in folders.items()
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(clauses)}")
        return spark.table(table_name).select(template_df.columns)


def compute_bucket_count(spark: SparkSession, rows_per_day: float) -> int:
    """Return a power-of-two bucket count, or 0 if it is below the core count, since joins run one task per bucket."""
    num_buckets = 2 ** int(rows_per_day // ROWS_PER_BUCKET_AND_DAY).bit_length() // 2
    return num_buckets if num_buckets >= spark.sparkContext.defaultParallelism else 0


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter a stored table to the given string ``ids``, using predicate pushdown to skip row groups.

    The smallest IDs are pushed down as an IN list for the Bloom filters, and the rest as a lower bound for
    min/max statistics. If IDs increase over time, this skips older data even when a few old IDs are included.
    A large set of random IDs hits every row group regardless of layout, so the ID column is scanned in full.
    """
    (column,) = ids.columns
    smallest_ids = [
        row[0] for row in ids.dropna().orderBy(column).take(MOST_PROBED_IDS)
    ]
    probed_df = df.filter(
        f"{column} IN ({', '.join(map(_to_sql_literal, smallest_ids))})"
        if smallest_ids
        else "false"
    )
    if len(smallest_ids) < MOST_PROBED_IDS:
        return probed_df
    return probed_df.unionByName(
        df.filter(col(column) > smallest_ids[-1]).join(ids, column, "left_semi")
    )


def _generate_table_name() -> str:
    return f"touchledger_{uuid.uuid4().hex}"


def _to_sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, also escaping ``$`` to prevent Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
