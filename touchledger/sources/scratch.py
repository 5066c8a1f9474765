"""Staging for intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from touchledger.session import run_concurrently
from touchledger.sources.files import HadoopFileSystem

# Write options for large tables. IDs are mostly digits, which the default codec compresses poorly.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# Temporary directory and cleanup callbacks of the innermost ``staging_scope``.
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_ups", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return f"{_get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(frame: DataFrame, *, compact: bool = False) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage. Use this for results that are scanned multiple times.

    Writes Parquet instead of checkpointing so that Spark can prune columns and use the actual size when
    planning broadcast joins.

    Args:
        compact: Use stronger compression. Intended for large tables that are never the broadcast side of a join.
    """
    spark = frame.sparkSession
    path = f"{_temporary_folder.get() or _get_checkpoint_folder(spark)}/stage-{uuid.uuid4().hex}"
    # Disabling dictionary encoding speeds up the write and makes file size a better estimate of in-memory size.
    options = COMPRESSION_OPTIONS if compact else {"parquet.enable.dictionary": "false"}
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, [partial(stage, df) for df in dfs])


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within this context on exit. DataFrames that depend on it cannot be read afterwards."""
    checkpoint_dir = _get_checkpoint_folder(spark)
    with HadoopFileSystem(spark, checkpoint_dir).temporary_folder(
        checkpoint_dir
    ) as temp_dir, ExitStack() as stack:
        stack.callback(_temporary_folder.reset, _temporary_folder.set(temp_dir))
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def register_staging_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the innermost ``staging_scope`` exits. No-op outside a scope."""
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(callback)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan, so reading it needs no Python worker."""
    rows_json = lit(json.dumps(rows, default=str))
    df = spark.range(0, 1, numPartitions=1).select(
        inline(from_json(rows_json, ArrayType(StructType.fromDDL(schema))))
    )
    return df if rows else df.filter("false")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may fall back on a temporary one."""
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchledger-"))
    return sc.getCheckpointDir()
