"""List the table copies left by rebuilds and identify those that are no longer referenced.

Every rebuild writes new copies of its tables and the warehouse never deletes files, so storage must be reclaimed
separately. This module is read-only: it inspects manifests and folders without modifying them.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_extract

from touchledger.jobs.marts import MART_RUN_DAY
from touchledger.operators.maintenance import union_all
from touchledger.sources.files import HadoopFileSystem
from touchledger.sources.scratch import create_literal_df
from touchledger.sources.warehouse import Warehouse

REBUILT_TABLES = ("visit_mart", "credit_ledger", "client_identity", "identity_members")

_COPY_KEY = ["table_name", "folder"]
_MANIFEST_SCHEMA = f"""
    version bigint,
    tables map<string, struct<written: string, folders: array<string>>>,
    state struct<`{MART_RUN_DAY}`: date>"""


def list_stored_copies(
    warehouse: Warehouse, tables: Sequence[str] = REBUILT_TABLES
) -> DataFrame:
    """Return one row per write folder of the given tables, with its ``row_count`` and ``location``.

    ``copy_state`` is 'current' if the table references any of its files, 'superseded' if it no longer does, and
    'unpublished' if no manifest lists it. Only copies flagged ``is_superseded`` are eligible for deletion: an
    unpublished copy may belong to either an aborted rebuild or one that is still running. ``run_day`` is the run day
    of the mart that was current when the copy was published.
    """
    spark = warehouse.spark
    fs = HadoopFileSystem(warehouse.spark, warehouse.root)
    version = warehouse.version
    table_paths = {
        table: f"{warehouse.root}/{table}"
        for table in tables
        if fs.exists(f"{warehouse.root}/{table}")
    }
    copy_rows = [
        {"table_name": table, "folder": folder, "location": f"{path}/{folder}"}
        for table, path in table_paths.items()
        for folder in fs.subfolders(path)
    ]
    copies = create_literal_df(
        spark, copy_rows, "table_name string, folder string, location string"
    )
    empty_df = create_literal_df(
        spark, [], "table_name string, folder string, row_count bigint"
    )
    row_counts = union_all(
        [
            empty_df,
            *(
                _count_rows(warehouse, table, path)
                for table, path in table_paths.items()
            ),
        ]
    )
    state_expr = f"CASE WHEN last_version = {version} THEN 'current' WHEN last_version > 0 THEN 'superseded' END"
    joined = copies.join(
        _read_published_copies(warehouse, version), _COPY_KEY, "left"
    ).join(row_counts, _COPY_KEY, "left")
    return joined.selectExpr(
        "table_name",
        "run_day",
        "coalesce(row_count, 0) AS row_count",
        f"{state_expr} <=> 'superseded' AS is_superseded",
        "location",
        f"coalesce({state_expr}, 'unpublished') AS copy_state",
    )


def as_of_run(warehouse: Warehouse, run_day: date) -> Warehouse:
    """Return the warehouse as of the last mart published for ``run_day``. That version's files must still exist."""
    marts = _read_published_copies(warehouse, warehouse.version).filter(
        "table_name = 'visit_mart'"
    )
    if (
        version := marts.filter(col("run_day") == run_day)
        .agg(F.max("first_version"))
        .first()[0]
    ) is None:
        raise LookupError(
            f"the warehouse at {warehouse.root} has no mart of the run of {run_day}"
        )
    return Warehouse(warehouse.spark, warehouse.root, version)


def _read_published_copies(warehouse: Warehouse, version: int) -> DataFrame:
    """Return each copy listed in manifests up to ``version``, with its first and last manifest version and run day."""
    spark = warehouse.spark
    if version:
        manifests = spark.read.json(
            warehouse.manifests, _MANIFEST_SCHEMA, mode="FAILFAST"
        ).filter(f"version <= {version}")
    else:
        manifests = create_literal_df(spark, [], _MANIFEST_SCHEMA)
    entries = manifests.selectExpr(
        "version",
        f"state.`{MART_RUN_DAY}` run_day",
        "explode(tables) (table_name, entry)",
    )
    folders_expr = "array_union(array(entry.written), transform(entry.folders, path -> substring_index(path, '/', 1)))"
    folder_refs = entries.selectExpr(
        "version", "run_day", "table_name", f"explode({folders_expr}) AS folder"
    )
    return folder_refs.groupBy(_COPY_KEY).agg(
        expr("min(version) AS first_version"),
        expr("max(version) AS last_version"),
        expr("min_by(run_day, version) AS run_day"),
    )


def _count_rows(warehouse: Warehouse, table: str, table_path: str) -> DataFrame:
    """Count rows per write folder. No data columns are selected, so only the Parquet footers are read."""
    df = warehouse.spark.read.schema("_none int").parquet(
        table_path, recursiveFileLookup=True
    )
    rows_per_file = df.groupBy(col("_metadata.file_path").alias("path")).count()
    folder = regexp_extract("path", r".*/(write=\w+)/", 1).alias("folder")
    return rows_per_file.groupBy(lit(table).alias("table_name"), folder).agg(
        F.sum("count").alias("row_count")
    )
