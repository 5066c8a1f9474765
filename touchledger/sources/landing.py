"""Access to raw feeds in the landing zone."""

import csv
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from touchledger.functions.dates import on_days, sql_literal
from touchledger.settings import Settings
from touchledger.sources.files import HadoopFileSystem
from touchledger.sources.formats import (
    FILE_SCHEMA,
    NATIVE_FORMATS,
    FeedFormat,
    PlainFormat,
    TsvExportFormat,
)
from touchledger.sources.schemas import DELIVERY_DAY_COLUMNS, FEED_SCHEMAS
from touchledger.sources.scratch import create_literal_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Landing:
    """Reads feeds from ``<folder>/<feed>.parquet``, falling back to their native format in ``<folder>/<feed>/``."""

    spark: SparkSession
    folder: str
    known_to: Settings | None = None

    def as_known_to(self, settings: Settings) -> "Landing":
        """Return a point-in-time view that excludes data delivered after the given run."""
        return replace(self, known_to=settings)

    def has(self, feed: str) -> bool:
        """Return whether the feed exists in either Parquet or its native format."""
        return HadoopFileSystem(self.spark, self.folder).exists(self._locate(feed)[1])

    def is_divided(self, feed: str) -> bool:
        """Return whether the feed is partitioned by delivery day."""
        return isinstance(
            self._locate(feed)[0], TsvExportFormat
        ) or None not in self.versions(feed)

    def versions(self, feed: str) -> dict[date | None, str]:
        """Return a fingerprint for each delivery day partition that changes whenever one of its files changes.

        An unpartitioned feed has a single fingerprint for all its files, keyed by None. Empty partitions, which
        can occur during a refetch, are skipped.
        """
        path = self._locate(feed)[1]
        prefix = f"{DELIVERY_DAY_COLUMNS[feed]}="
        fs = HadoopFileSystem(self.spark, path)
        cutoff_day = self.known_to.run_day if self.known_to else date.max
        partition_names = [
            name for name in fs.subfolders(path) if name.startswith(prefix)
        ]
        if not partition_names:
            return {None: f"{fs.version(path)} through {cutoff_day}"}
        partitions = {
            date.fromisoformat(name.removeprefix(prefix)): name
            for name in partition_names
        }
        versions = {
            day: fs.version(f"{path}/{name}")
            for day, name in partitions.items()
            if day <= cutoff_day
        }
        return {day: version for day, version in versions.items() if version}

    def empty_file(self, feed: str, day: date) -> str | None:
        """Return the name of a zero-byte file in the day's partition, if any. Spark readers silently skip these."""
        partition_path = f"{self._locate(feed)[1]}/{DELIVERY_DAY_COLUMNS[feed]}={day}"
        return next(
            (
                entry.name
                for entry in HadoopFileSystem(self.spark, partition_path).listing(
                    partition_path
                )
                if entry.size == 0
            ),
            None,
        )

    def read(self, feed: str, days: Collection[date] | None = None) -> DataFrame:
        """Read the feed with its declared schema, optionally filtered to the given delivery ``days``."""
        feed_format, path = self._locate(feed)
        raw_df = feed_format.open(self.spark, self.spark.read, path)
        if days is not None:
            raw_df = raw_df.filter(on_days(DELIVERY_DAY_COLUMNS[feed], days))
        if self.known_to and feed in DELIVERY_DAY_COLUMNS:
            raw_df = raw_df.filter(
                f"{DELIVERY_DAY_COLUMNS[feed]} <= {sql_literal(self.known_to.run_day)}"
            )
        if self.known_to and feed == "user_docs":
            raw_df = raw_df.filter(
                f"created_at IS NULL OR created_at < {sql_literal(self.known_to.run_at_utc)}"
            )
        return feed_format.finish(raw_df)

    def stream(
        self, feed: str, files_per_batch: int | None = None
    ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        """Return a stream of the feed's new files and a function that converts each micro-batch to its schema."""
        feed_format, path = self._locate(feed)
        return (
            feed_format.open(
                self.spark, self._stream_reader(files_per_batch), _to_stream_glob(path)
            ),
            feed_format.finish,
        )

    def arrivals(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the ``path`` and nullable delivery ``day`` of each new file without reading its contents."""
        reader = self._stream_reader(files_per_batch).options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        day_sql = f"try_cast(regexp_extract(path, '.*/{DELIVERY_DAY_COLUMNS[feed]}=([^/]*)/') AS DATE) AS day"
        return reader.load(
            _to_stream_glob(self._locate(feed)[1]), "binaryFile", FILE_SCHEMA
        ).selectExpr("path", day_sql)

    def empty(self, feed: str) -> DataFrame:
        """Return an empty DataFrame with the feed's schema."""
        return create_literal_df(self.spark, [], FEED_SCHEMAS[feed])

    def channel_rules(self) -> DataFrame:
        """Read the site's channel rules, or log a warning and use the defaults if the feed is missing."""
        if self.has("channel_rules"):
            return self.read("channel_rules")
        log.warning(
            "There are no channel rules in %s; the starter rules apply", self.folder
        )
        return load_default_rules(self.spark)

    def _stream_reader(self, files_per_batch: int | None) -> DataStreamReader:
        # By default Spark ignores files over a week older than the newest one, which could drop late arrivals.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )

    def _locate(self, feed: str) -> tuple[FeedFormat, str]:
        parquet_path = f"{self.folder}/{feed}.parquet"
        if HadoopFileSystem(self.spark, self.folder).exists(parquet_path):
            return PlainFormat("parquet", FEED_SCHEMAS[feed]), parquet_path
        return NATIVE_FORMATS[feed], f"{self.folder}/{feed}"


def _to_stream_glob(path: str) -> str:
    """Convert a Parquet path to a glob. It may be a single file, which a stream can only watch through a glob."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/{{{name}}}" if name.endswith(".parquet") else path


def load_default_rules(spark: SparkSession) -> DataFrame:
    """Load the bundled channel rules, which are site-agnostic and use only standard tracker fields."""
    text = (
        resources.files(__package__)
        .joinpath("starter_channel_rules.csv")
        .read_text(encoding="utf-8")
    )
    rules = [
        {name: value for name, value in rule.items() if value}
        | {
            "priority": int(rule["priority"]),
            "needs_referrer": rule["needs_referrer"] == "true",
        }
        for rule in csv.DictReader(
            line for line in text.splitlines() if not line.startswith("#")
        )
    ]
    return create_literal_df(spark, rules, FEED_SCHEMAS["channel_rules"])
