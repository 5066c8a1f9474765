"""DataFrame utilities shared by the operators: row keys, staging of intermediate results, size-checked broadcasts."""

import string
from collections.abc import Callable, Iterator, Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    inline,
    monotonically_increasing_id,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.types import IntegralType, NullType, StructType

from touchledger.functions.expressions import as_column
from touchledger.llm.arrays import rebatch
from touchledger.operators.joins import lookup
from touchledger.sources import scratch

# Broadcast threshold: a join side whose measured size exceeds this is shuffled.
BROADCAST_BYTES = 32 << 20
# Size of the batches that a Python task processes.
BATCH_BYTES = 4 << 20
# A run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class AliasedFrame:
    """An input DataFrame with its columns aliased to avoid name collisions with an operator's own columns.

    Attributes:
        rows: The DataFrame with the columns in ``aliases`` renamed to their keywords and the rest to ``extra_<n>``.
    """

    def __init__(self, frame: DataFrame, **aliases: str):
        if missing := set(aliases.values()) - set(frame.columns):
            raise ValueError(f"the table lacks the columns {sorted(missing)}")
        alias_by_index = {
            frame.columns.index(name): alias for alias, name in aliases.items()
        }
        self._names = {
            alias_by_index.get(index, f"extra_{index}"): name
            for index, name in enumerate(frame.columns)
        }
        self.rows = frame.toDF(*self._names)

    def restore(
        self, frame: DataFrame, results: Mapping[str, Column | str] | None = None
    ) -> DataFrame:
        """Restore the original column names and append ``results``, which replace input columns of the same name."""
        results = results or {}
        result_names = {name.lower() for name in results}
        inputs = [
            col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in result_names
        ]
        return frame.select(
            *inputs,
            *(as_column(result).alias(name) for name, result in results.items()),
        )


class KeyedFrame(AliasedFrame):
    """An ``AliasedFrame`` with a unique ``key`` column that preserves the order of the integer ``id``.

    Unique, non-null ids are used as keys directly. Otherwise, surrogate keys are assigned in a staged copy,
    ordered by id with nulls last and ties broken by content hash. Non-integer ids are rejected.
    """

    def __init__(self, frame: DataFrame, **aliases: str):
        super().__init__(frame, **aliases)
        require_integer_ids(self.rows, "id")
        self._ids_are_keys = (
            self.rows.groupBy("id").count().filter("id IS NULL OR count > 1").count()
            == 0
        )
        if self._ids_are_keys:
            self.rows = self.rows.withColumn("key", col("id").cast("long"))
        else:
            # The last sort key avoids skew by letting a heavily duplicated row span several partitions.
            sort_keys = asc_nulls_last("id"), xxhash64(*aliases), "key"
            numbered = stage(self.rows.withColumn("key", monotonically_increasing_id()))
            self.rows = stage(
                numbered.orderBy(*sort_keys).withColumn(
                    "key", monotonically_increasing_id()
                )
            )

    def keys_to_ids(self, frame: DataFrame, column: str) -> DataFrame:
        """Map the row keys in ``column`` back to their original ids."""
        if self._ids_are_keys:
            return frame
        ids = self.rows.selectExpr("key", "bigint(id) AS id_of_key")
        return (
            lookup(frame, ids, {"key": column})
            .withColumn(column, col("id_of_key"))
            .drop("id_of_key")
        )


def require_integer_ids(frame: DataFrame, column: str) -> None:
    """Fail fast on a non-integer id column, rather than failing later inside a task."""
    if not isinstance(
        data_type := frame.schema[column].dataType, IntegralType | NullType
    ):
        raise TypeError(
            f"ids must be integers, not {data_type.simpleString()}; number the rows, or hash their ids"
        )


def stage(frame: DataFrame) -> DataFrame:
    """Materialize an intermediate result in the shared checkpoint directory and clean up its shuffle files."""
    conf = frame.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.stage(frame)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(frame: DataFrame, variable_bytes: str = "0") -> DataFrame:
    """Measure a staged join side and add a broadcast hint if it is small; otherwise leave it to be shuffled.

    Args:
        variable_bytes: A SQL expression for the size in bytes of a row's strings and arrays.
    """
    size = frame.selectExpr(
        f"sum({16 + 8 * len(frame.columns)}L + coalesce({variable_bytes}, 0))"
    ).first()[0]
    return broadcast(frame) if (size or 0) <= BROADCAST_BYTES else frame


def with_optimizer_barrier(frame: DataFrame, *columns: str) -> DataFrame:
    """Pass expensive columns through a generator so Catalyst cannot inline their expressions into a later filter."""
    return frame.select(
        *(name for name in frame.columns if name not in columns),
        inline(array(struct(*columns))),
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def as_ratio(threshold: float) -> Fraction:
    """Convert a threshold to a ratio of small integers, so pairs exactly at the threshold are not lost to rounding."""
    if not 0.01 <= threshold <= 1:
        raise ValueError("a similarity threshold must lie between 0.01 and 1")
    return Fraction(threshold).limit_denominator(10_000)


def with_arrow_columns(
    frame: DataFrame,
    columns: str,
    start: Callable[[], Callable[[pa.RecordBatch], tuple]],
    batch_bytes: int = 0,
) -> DataFrame:
    """Append ``columns`` (a DDL string), computed in Python over Arrow batches of bounded size.

    Each task calls ``start`` once to get a function that maps each batch to one array per new column.
    Also sets the session's Arrow batch byte limit if unset, as ten thousand documents are too many for one batch.

    Args:
        batch_bytes: Overrides ``BATCH_BYTES``, for results that are many times larger than their input.
    """
    if frame.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        frame.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    schema, batch_bytes = (
        StructType([*frame.schema, *StructType.fromDDL(columns)]),
        batch_bytes or BATCH_BYTES,
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in rebatch(batches, batch_bytes):
            compute = compute or start()
            yield pa.record_batch([*batch.columns, *compute(batch)], schema.names)

    return frame.mapInArrow(append_columns, schema)
