"""Strict TSV export reader: each delivery is either read in full or rejected with a validation error."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, from_csv
from pyspark.sql.types import StringType, StructField, StructType

from touchledger.operators.maintenance import union_all
from touchledger.sources.files import HadoopFileSystem, escape_glob
from touchledger.sources.headers import to_column_name
from touchledger.sources.schemas import build_export_schema
from touchledger.sources.scratch import create_literal_df, stage
from touchledger.sources.text_lines import (
    FILE_METADATA_COLUMNS,
    ends_in_quotes_sql,
    merge_multiline_records,
    number_lines,
)

TSV_DIALECT = {"sep": "\t", "header": "true", "escape": '"'}

# Number of low bits of load_seq that hold the line's position in its delivery. The high bits hold the export day.
_POSITION_BITS = 47


class MalformedExportError(ValueError):
    """One or more deliveries are malformed. ``reasons`` maps each affected export day to its first error."""

    def __init__(self, reasons: Mapping[date, str]):
        super().__init__(
            "; ".join(
                f"the export of {day} is unreadable: {reason}"
                for day, reason in sorted(reasons.items())
            )
        )
        self.reasons = dict(reasons)


def read_exports(
    spark: SparkSession, parts: Iterable[tuple[date, str]], fields: Sequence[str]
) -> DataFrame:
    """Read complete deliveries, given the export day and path of each part file. All fields are read as strings.

    Each delivery has its own header, repeated in every part file. Undeclared fields are passed through.
    Lines are numbered in ``get_part_sort_keys`` order, unless the export has its own ``load_seq`` field.

    Raises:
        MalformedExportError: If a header is missing a field or differs within a delivery, a line has the wrong
            number of fields, or a quote is never closed.
    """
    headers, paths_by_header = {}, defaultdict(list)
    for day, path in sorted(parts):
        if day not in headers:
            headers[day] = HadoopFileSystem(spark, path).first_line(path)
        paths_by_header[headers[day]].append(path)
    if reasons := {
        day: error
        for day, header in headers.items()
        if (error := _find_header_error(header, fields))
    }:
        raise MalformedExportError(reasons)

    results = [
        _read_parts(spark, header, paths) for header, paths in paths_by_header.items()
    ]
    if reasons := {
        day: error for _, errors in results for day, error in errors.items()
    }:
        raise MalformedExportError(reasons)
    return union_all(
        [
            create_literal_df(spark, [], build_export_schema(tuple(fields))),
            *(lines for lines, _ in results),
        ]
    ).fillna("")


def _columns(header: str) -> list[str]:
    return [to_column_name(field.strip('"')) for field in header.split("\t")]


def _find_header_error(header: str, fields: Sequence[str]) -> str | None:
    columns = _columns(header)
    if missing := [field for field in fields if field not in columns]:
        return f"the header lacks the fields {', '.join(missing)}"
    return (
        "the header names a field twice" if len(set(columns)) < len(columns) else None
    )


def _read_parts(
    spark: SparkSession, header: str, paths: list[str]
) -> tuple[DataFrame, dict[date, str]]:
    """Read part files that share a header, returning their rows and the first error of each malformed delivery."""
    reader = spark.read.schema("value string, export_day date")
    base_path = paths[0].rpartition("/export_day=")[0]
    scanned = reader.option("basePath", base_path).text(
        list(map(escape_glob, paths)), lineSep="\n"
    )
    lines = scanned.selectExpr("*", *FILE_METADATA_COLUMNS)

    # Fast path: most deliveries have no multiline fields and need only this pass.
    records = number_lines(_parse_records(lines, header), "export_day")
    errors, has_unclosed_quotes = _find_delivery_errors(records)
    if has_unclosed_quotes:
        records = stage(
            _parse_records(
                merge_multiline_records(number_lines(lines, "export_day")), header
            ),
            compact=True,
        )
        errors, _ = _find_delivery_errors(records)

    load_seq = expr(
        f"shiftleft(bigint(unix_date(export_day)), {_POSITION_BITS}) + _place"
    )
    fields = {
        name: col("fields")[name].alias(name)
        for name in _columns(header)
        if name != "export_day"
    }
    if "load_seq" in fields:
        load_seq = coalesce(fields.pop("load_seq").try_cast("bigint"), load_seq)
    data_rows = records.filter("_line > 1 AND NOT is_blank")
    return (
        data_rows.select(load_seq.alias("load_seq"), "export_day", *fields.values()),
        errors,
    )


def _parse_records(records: DataFrame, header: str) -> DataFrame:
    """Replace each record's raw text with a parsed ``fields`` struct and validation flags."""
    schema = StructType(
        [StructField(name, StringType()) for name in (*_columns(header), "_malformed")]
    )
    text = expr("IF(endswith(value, char(13)), left(value, length(value) - 1), value)")
    parsed_columns = {
        "fields": from_csv(
            text,
            schema.toDDL(),
            TSV_DIALECT | {"columnNameOfCorruptRecord": "_malformed"},
        ),
        "is_header": text == header,
        "is_blank": text == "",
        "is_unclosed": expr(ends_in_quotes_sql("value")),
    }
    return records.withColumns(parsed_columns).drop("value")


def _find_delivery_errors(records: DataFrame) -> tuple[dict[date, str], bool]:
    """Return the first error of each malformed delivery, and whether any record has an unclosed quote."""
    error_sql = """CASE
        WHEN is_unclosed THEN 'opens a quote that is never closed'
        WHEN _line = 1 AND NOT is_header THEN 'is not the header of the other parts'
        WHEN fields._malformed IS NOT NULL AND NOT is_blank THEN 'has the wrong number of fields'
    END"""
    invalid = records.withColumn("fault", expr(error_sql)).filter("fault IS NOT NULL")
    first_error = expr(
        "min_by(concat('line ', _line, ' of ', _name, ' ', fault), _place) AS first"
    )
    errors = (
        invalid.groupBy("export_day")
        .agg(first_error, expr("bool_or(is_unclosed) AS is_unclosed"))
        .collect()
    )
    return {row.export_day: row["first"] for row in errors}, any(
        row.is_unclosed for row in errors
    )
