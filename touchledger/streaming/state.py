"""Merge-on-read keyed tables in which each batch writes only the rows for its own keys.

A batch appends its rows to a changelog under a new version, superseding earlier rows for those keys. The table is
compacted once the changelog is large relative to it, which keeps amortized write amplification low.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from touchledger.operators.joins import lookup
from touchledger.operators.maintenance import union_all
from touchledger.sources.warehouse import Change, Warehouse

# Compact a table when its changelog reaches this fraction of the row count at the last compaction.
COMPACTION_THRESHOLD = 0.5
# Between compactions, merge the changelog's small files at this interval, in batches.
MERGE_INTERVAL = 32

# Number of hash buckets (slots). Compacted rows are sorted by slot so that reading a few keys skips most of the table.
_NUM_SLOTS = 4096


@dataclass(frozen=True)
class KeyedTable:
    """A table that replaces all rows for a ``key`` together, stored as ``name`` plus a ``<name>_changes`` changelog.

    If ``parts`` is set, rows are still looked up by ``key`` but are replaced by the composite key ``(key, *parts)``.
    """

    name: str
    key: str
    schema: str
    parts: tuple[str, ...] = ()

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return all current rows."""
        return self._current(warehouse, lit(True))

    def rows_of(self, warehouse: Warehouse, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys``."""
        keys = keys.select(self.key).distinct()
        slots = (
            [row.slot for row in keys.select(self._slot).distinct().collect()]
            if warehouse.has(self.name)
            else []
        )
        return lookup(
            self._current(warehouse, col("slot").isin(slots)),
            keys,
            [self.key],
            how="semi",
        )

    def replace(
        self, warehouse: Warehouse, change: Change, keys: DataFrame, df: DataFrame
    ) -> None:
        """Replace all rows matching ``keys`` with ``df``. Every key in ``df`` must also appear in ``keys``."""
        changelog = self._changes(warehouse)
        version = (warehouse.state(self._changes_name) or 0) + 1
        df = df.select(self._columns)
        keys = keys.select(self._unit).distinct()
        change.remember(self._changes_name, version)
        if (
            not warehouse.has(self.name)
            or changelog.count()
            >= COMPACTION_THRESHOLD * warehouse.read(self.name).count()
        ):
            merged = lookup(
                self.read(warehouse), keys, self._unit, how="anti"
            ).unionByName(df)
            with_slots = merged.select("*", self._slot)
            change.replace(
                self.name,
                with_slots.hint("rebalance", "slot").sortWithinPartitions("slot"),
            )
            if warehouse.has(self._changes_name):
                change.replace(self._changes_name, changelog.filter("false"))
            return
        # Write a tombstone marker for every key so its old rows are deleted even if it has no new rows.
        with_markers = union_all(
            [
                df.withColumn("is_marker", lit(False)),
                keys.withColumn("is_marker", lit(True)),
            ]
        )
        batch = with_markers.select(
            "*", self._slot, lit(version).cast("bigint").alias("version")
        )
        if version % MERGE_INTERVAL:
            change.append(self._changes_name, batch)
        else:
            change.replace(
                self._changes_name,
                changelog.unionByName(batch).hint("rebalance", "slot"),
            )

    @property
    def _unit(self) -> list[str]:
        return [self.key, *self.parts]

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _changes_name(self) -> str:
        return f"{self.name}_changes"

    @property
    def _slot(self) -> Column:
        return expr(f"pmod(hash({self.key}), {_NUM_SLOTS}) AS slot")

    def _changes(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(
            self._changes_name,
            f"{self.schema}, is_marker boolean, slot int, version bigint",
        )

    def _current(self, warehouse: Warehouse, slot_filter: Column) -> DataFrame:
        compacted = (
            warehouse.read(self.name, f"{self.schema}, slot int")
            .filter(slot_filter)
            .select(self._columns)
        )
        if not warehouse.has(self._changes_name):
            return compacted
        changelog = self._changes(warehouse).filter(slot_filter)
        latest_versions = (
            changelog.filter("is_marker")
            .groupBy(self._unit)
            .agg(F.max("version").alias("version"))
        )
        updated = lookup(
            changelog.filter("NOT is_marker"),
            latest_versions,
            [*self._unit, "version"],
            how="semi",
        )
        return lookup(compacted, latest_versions, self._unit, how="anti").unionByName(
            updated.select(self._columns)
        )
