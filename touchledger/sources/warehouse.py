"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failed job would leave readers with no data.
Instead, every write goes to a new folder, and a small JSON manifest then lists the folders that make
up each table. Readers therefore see all of a commit or none of it, across tables and job state.
Files are never deleted; ``live_folders`` lists the folders that a retention job must keep.
"""

import json
import logging
import threading
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators.maintenance import require_unique
from touchledger.sources.files import HadoopFileSystem
from touchledger.sources.layout import IdLayout
from touchledger.sources.scratch import (
    COMPRESSION_OPTIONS,
    create_literal_df,
    new_scratch_path,
)

log = logging.getLogger(__name__)

# The folder name that Spark uses for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """Versioned tables and job state stored under one root folder.

    Supports any number of readers and one writer per table at a time. Concurrent writes to different tables
    require a file system with atomic, non-overwriting renames, such as HDFS.

    Args:
        version: Open a read-only snapshot as of this commit version (time travel).
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, root)
        self._committing = threading.Lock()
        self._is_pinned = version is not None
        latest_manifest = self._files.last_name(self.manifests) or "0"
        self._version_seen = (
            version if self._is_pinned else int(latest_manifest.removesuffix(".json"))
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared checkpoint folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def manifests(self) -> str:
        """The glob pattern that matches all manifest versions."""
        return f"{self.root}/_manifests/*.json"

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest()["version"]

    def has(self, table: str) -> bool:
        """Return whether ``table`` exists in the committed manifest."""
        return table in self._manifest()["tables"]

    def state(self, key: str) -> object:
        """Return the committed job state for ``key``, or None if it is not set."""
        return self._manifest()["state"].get(key)

    def live_folders(self, table: str) -> list[str]:
        """Return the folders that hold the current rows of ``table``."""
        return [
            f"{self.root}/{table}/{folder}"
            for folder in self._manifest()["tables"][table]["folders"]
        ]

    def dated_folders(self, table: str) -> dict[date, str]:
        """Map each date of a date-partitioned table to its folder, excluding the null partition."""
        partitions = {
            folder.rpartition("=")[2]: folder for folder in self.live_folders(table)
        }
        return {
            date.fromisoformat(value): folder
            for value, folder in partitions.items()
            if value != _NULL_PARTITION
        }

    def layout(self, table: str) -> IdLayout | None:
        """Return the table's id-based file layout, or None if it has none."""
        layout = self._manifest()["tables"].get(table, {}).get("layout")
        return layout and IdLayout(**layout)

    def read(self, table: str, empty_schema: str | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the returned DataFrame.

        If the table does not exist, return an empty DataFrame with ``empty_schema``, or raise if none is given.
        """
        entry = self._manifest()["tables"].get(
            table, {"schema": empty_schema, "folders": []}
        )
        if entry["schema"] is None:
            raise LookupError(f"the warehouse at {self.root} has no table {table}")
        return _read_folders(self, table, entry)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction whose writes are committed atomically unless the block raises."""
        if self._is_pinned:
            raise PermissionError(
                "an earlier version of the warehouse cannot be changed"
            )
        change = Change(self)
        yield change
        with self._committing:
            while not self._commit(change):
                log.info(
                    "Another writer has published first; committing on top of its change"
                )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        layout: IdLayout | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the stored result."""
        with self.change() as change:
            change.replace(table, df, partition_by, layout=layout)
        return self.read(table)

    def remember(self, key: str, value: object) -> None:
        """Commit a single job state entry."""
        with self.change() as change:
            change.remember(key, value)

    def _commit(self, change: "Change") -> bool:
        """Try to write the next manifest. Return False if another writer committed that version first."""
        manifest = self._manifest()
        change.apply_to(manifest)
        manifest["version"] += 1
        temp_path = f"{self.root}/_manifests/{uuid.uuid4().hex}.draft"
        try:
            self._files.create_text(
                self._manifest_path(manifest["version"]),
                json.dumps(manifest),
                temp_path,
            )
        except FileExistsError:
            return False
        return True

    def _manifest(self) -> dict:
        version = self._version_seen
        while not self._is_pinned and self._files.exists(
            self._manifest_path(version + 1)
        ):
            version += 1
        self._version_seen = version
        if version == 0:
            return {"version": 0, "tables": {}, "state": {}}
        return json.loads(self._files.read_text(self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012d}.json"


class Change:
    """A transaction whose writes are on disk but not yet committed. Each table may be written at most once."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._written: dict[str, dict] = {}
        self._superseded: dict[str, set[str]] = {}
        self._state: dict[str, object] = {}

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        unique: Sequence[str] = (),
        layout: IdLayout | None = None,
        is_arranged: bool = False,
    ) -> None:
        """Overwrite the whole table with ``df``.

        Args:
            partition_by: The partition column, which must hold dates, integers or simple identifiers.
            unique: Key columns that must be unique together across the written rows.
            layout: The id-based file layout within each partition.
            is_arranged: Whether ``df`` comes from a layout's ``arrange`` or ``assemble``.
        """
        folder = f"write=w{uuid.uuid4().hex}"
        path = f"{self._warehouse.root}/{table}/{folder}"
        if partition_by is None:
            df.write.options(**COMPRESSION_OPTIONS).parquet(path)
        elif layout is None:
            # Rebalancing splits large partitions across tasks and writes a single file for each small one.
            arranged = df if is_arranged else df.hint("rebalance", partition_by)
            arranged.write.options(**COMPRESSION_OPTIONS).partitionBy(
                partition_by
            ).parquet(path)
        else:
            layout.write(df, path, partition_by, is_arranged)
        partitions = (
            HadoopFileSystem(df.sparkSession, path).subfolders(path)
            if partition_by
            else None
        )
        self._written[table] = {
            "schema": df.schema.toNullable().toDDL(),
            "columns": df.columns,
            "written": folder,
            "folders": (
                [folder]
                if partitions is None
                else [f"{folder}/{name}" for name in partitions]
            ),
            "layout": layout and asdict(layout),
        }
        if unique:
            require_unique(self.written(table), unique, table)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        partition_values: Collection[object],
        unique: Sequence[str] = (),
        layout: IdLayout | None = None,
        is_arranged: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``df``. Other partitions are not rewritten, so keep their bucketing."""
        self.replace(table, df, partition_by, unique, layout, is_arranged)
        self._superseded[table] = {
            f"{partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partition_values
        }

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to an unpartitioned table."""
        self.replace(table, df)
        self._superseded[table] = set()

    def written(self, table: str) -> DataFrame:
        """Read back the rows that this transaction has written to ``table``."""
        return _read_folders(self._warehouse, table, self._written[table])

    def remember(self, key: str, value: object) -> None:
        """Store a small JSON-serializable job state value, such as the last processed day."""
        self._state[key] = value

    def apply_to(self, manifest: dict) -> None:
        """Apply the pending writes and job state to ``manifest`` in place."""
        manifest["state"].update(self._state)
        for table, entry in self._written.items():
            retained_folders = []
            if table in self._superseded and table in manifest["tables"]:
                existing_folders = manifest["tables"][table]["folders"]
                retained_folders = [
                    folder
                    for folder in existing_folders
                    if folder.split("/")[-1] not in self._superseded[table]
                ]
            manifest["tables"][table] = entry | {
                "folders": retained_folders + entry["folders"]
            }


def _read_folders(warehouse: Warehouse, table: str, entry: dict) -> DataFrame:
    if not entry["folders"]:
        return create_literal_df(warehouse.spark, [], entry["schema"])
    base_path = f"{warehouse.root}/{table}"
    reader = warehouse.spark.read.schema(entry["schema"]).option("basePath", base_path)
    return reader.parquet(
        *(f"{base_path}/{folder}" for folder in entry["folders"])
    ).select(entry["columns"])
