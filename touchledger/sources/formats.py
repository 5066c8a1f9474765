"""File formats for landed feeds: Parquet, or the source systems' native text and JSON.

Reads are split into two steps so that batch and streaming jobs can share them. ``open`` defines the scan
using either a batch or a streaming reader. ``finish`` converts a batch of scanned rows to the feed's schema.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from touchledger.operators.joins import lookup
from touchledger.sources import schemas
from touchledger.sources.tab_separated import read_exports
from touchledger.sources.text_lines import (
    FILE_METADATA_COLUMNS,
    number_lines,
    get_part_sort_keys,
)

Reader = DataFrameReader | DataStreamReader

# Schema of the binaryFile data source, used to list files.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_SEGMENT_SUFFIX_PATTERN = r"\.from-(\d+)\z"


class FeedFormat:
    """Base class for feed file formats."""

    def open(self, spark: SparkSession, reader: Reader, path: str) -> DataFrame:
        """Scan the files at ``path``."""
        raise NotImplementedError

    def finish(self, raw_df: DataFrame) -> DataFrame:
        """Convert a batch of scanned rows to the feed's schema."""
        return raw_df


@dataclass(frozen=True)
class PlainFormat(FeedFormat):
    """Files that already match the feed's schema."""

    file_type: str
    schema: str

    def open(self, spark: SparkSession, reader: Reader, path: str) -> DataFrame:
        strict_options = {
            "mode": "FAILFAST",
            "header": "true",
            "enforceSchema": "false",
            "comment": "#",
        }
        return reader.schema(self.schema).load(
            path,
            self.file_type,
            **({} if self.file_type == "parquet" else strict_options),
        )


@dataclass(frozen=True)
class TsvExportFormat(FeedFormat):
    """TSV exports split into arbitrarily named part files at ``export_day=<day>/<name>``. See ``read_exports``."""

    fields: tuple[str, ...]

    def open(self, spark: SparkSession, reader: Reader, path: str) -> DataFrame:
        """List the part files without parsing them, since their schemas are unknown until the headers are read."""
        files_df = reader.schema(FILE_SCHEMA).load(path, "binaryFile")
        day_sql = (
            "date(export_day)"
            if "export_day" in files_df.columns
            else "date(raise_error(path || ' is of no day'))"
        )
        return files_df.selectExpr(f"{day_sql} AS export_day", "path")

    def finish(self, raw_df: DataFrame) -> DataFrame:
        return read_exports(raw_df.sparkSession, raw_df.collect(), self.fields)


@dataclass(frozen=True)
class JsonLinesFormat(FeedFormat):
    """A JSON Lines extract of the app database. A malformed record fails the read."""

    schema: str
    columns: tuple[str, ...]

    def open(self, spark: SparkSession, reader: Reader, path: str) -> DataFrame:
        return (
            reader.schema(self.schema)
            .option("mode", "FAILFAST")
            .json(path)
            .selectExpr(*self.columns)
        )


@dataclass(frozen=True)
class ApiResponseFormat(FeedFormat):
    """Paginated ad platform API responses, one file per page at ``snapshot_day=<day>/page-<n>.json``."""

    columns: tuple[str, ...]

    def open(self, spark: SparkSession, reader: Reader, path: str) -> DataFrame:
        pages_df = reader.schema("value string, snapshot_day date").text(
            path, wholetext=True
        )
        return pages_df.selectExpr(
            "_metadata.file_name AS _name", "snapshot_day", *self.columns
        )

    def finish(self, raw_df: DataFrame) -> DataFrame:
        """Add a ``page_id`` that encodes the snapshot day and the file's rank within that day."""
        join_keys = ["snapshot_day", "_name"]
        rank = F.rank().over(
            Window.partitionBy("snapshot_day").orderBy(*get_part_sort_keys())
        )
        page_ids_df = raw_df.select(
            *join_keys,
            (expr("shiftleft(bigint(unix_date(snapshot_day)), 32)") + rank).alias(
                "page_id"
            ),
        )
        return lookup(raw_df, page_ids_df, join_keys).select(
            "page_id", *raw_df.drop("_name").columns
        )


class LogFileFormat(FeedFormat):
    """Plain-text logs, identified by file name.

    Streaming reads each file only once, so an active log is delivered in segments: ``<name>.from-<n>``
    contains the log ``<name>`` starting at line n. Segments may overlap or arrive late.
    """

    def open(self, spark: SparkSession, reader: Reader, path: str) -> DataFrame:
        return reader.text(path).selectExpr(
            "value AS line_text", *FILE_METADATA_COLUMNS
        )

    def finish(self, raw_df: DataFrame) -> DataFrame:
        return number_lines(raw_df).selectExpr(
            f"regexp_replace(_name, r'{_SEGMENT_SUFFIX_PATTERN}', '') AS log_id",
            f"_line - 1 + coalesce(bigint(nullif(regexp_extract(_name, r'{_SEGMENT_SUFFIX_PATTERN}'), '')), 1) AS line_no",
            "line_text",
        )


def _unwrap_field_sql(field: str, wrapper_key: str) -> str:
    """Build SQL to extract an app database value that is either plain or wrapped, as in ``{"$oid": "..."}``."""
    return f"IF(startswith({field}, '{{'), from_json({field}, 'map<string,string>')['{wrapper_key}'], {field})"


_CREATED_AT_SQL = f"try_cast({_unwrap_field_sql('created_at', '$date')} AS TIMESTAMP_NTZ) AS created_at"

_AD_RESPONSE_SQL = """from_json(value, '
    error struct<error_code: int>,
    result struct<Ads: array<struct<
        Id: bigint, CampaignId: bigint, AdGroupId: bigint, State: string, Status: string, Type: string,
        TextAd: struct<
            Title: string, Title2: string, Text: string, Href: string, DisplayUrlPath: string, AdImageHash: string
        >,
        DynamicTextAd: struct<Text: string>
    >>>')"""
_ADS_SQL = f"""transform({_AD_RESPONSE_SQL}.result.Ads, ad -> struct(
    ad.Id AS ad_id, ad.CampaignId AS campaign_id, ad.AdGroupId AS ad_group_id,
    ad.State AS ad_state, ad.Status AS status, ad.Type AS ad_type,
    struct(
        ad.TextAd.Title AS title, ad.TextAd.Title2 AS title2, ad.TextAd.Text AS body, ad.TextAd.Href AS href,
        ad.TextAd.DisplayUrlPath AS display_url_path, ad.TextAd.AdImageHash AS image_hash
    ) AS text_ad,
    struct(ad.DynamicTextAd.Text AS body) AS dynamic_text_ad
)) AS ads"""
# Truncated pages and errors without a code still count as failures.
_AD_ERROR_SQL = f"""IF(
    NOT array_contains(json_object_keys(value), 'error'), NULL, coalesce({_AD_RESPONSE_SQL}.error.error_code, -1)
) AS error_code"""

NATIVE_FORMATS: dict[str, FeedFormat] = {
    "tracker_visits": TsvExportFormat(schemas.VISIT_FIELDS),
    "tracker_hits": TsvExportFormat(schemas.HIT_FIELDS),
    "ad_cost_reports": TsvExportFormat(schemas.AD_COST_FIELDS),
    "keyword_cost_reports": TsvExportFormat(schemas.KEYWORD_COST_FIELDS),
    "visitor_params": PlainFormat("json", schemas.FEED_SCHEMAS["visitor_params"]),
    "user_docs": JsonLinesFormat(
        "_id string, created_at string, platform string, referrer string, affiliate_settings struct<ref_code: string>",
        (
            f"{_unwrap_field_sql('_id', '$oid')} AS account_id",
            _CREATED_AT_SQL,
            "platform",
            f"{_unwrap_field_sql('referrer', '$oid')} AS referrer",
            "affiliate_settings",
        ),
    ),
    "payment_docs": JsonLinesFormat(
        "_id string, user string, amount double, status string, provider string, created_at string, dump_day date",
        (
            f"{_unwrap_field_sql('_id', '$oid')} AS payment_id",
            "dump_day",
            f"{_unwrap_field_sql('`user`', '$oid')} AS account_id",
            "amount",
            "status",
            "provider",
            _CREATED_AT_SQL,
        ),
    ),
    "ad_pages": ApiResponseFormat((_AD_ERROR_SQL, _ADS_SQL)),
    "ad_lookups": PlainFormat("json", schemas.FEED_SCHEMAS["ad_lookups"]),
    "image_pages": ApiResponseFormat(("value AS body",)),
    "channel_rules": PlainFormat("csv", schemas.FEED_SCHEMAS["channel_rules"]),
    "loader_logs": LogFileFormat(),
}
