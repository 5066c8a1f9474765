"""Tests for lenient type coercion and header normalization."""

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from touchledger.functions.parsing import coerce_types, parse_column, trim_to_null
from touchledger.sources.headers import to_column_name
from touchledger.sources.scratch import create_literal_df

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, texts: list[str]) -> list:
    df = create_literal_df(spark, [{"text": text} for text in texts], "text string")
    return df.select(expression).toArrow().column(0).to_pylist()


@hypothesis_settings
@given(
    st.lists(
        st.text("-+0123456789. e", max_size=7) | st.integers(-40_000, 40_000).map(str),
        min_size=60,
    )
)
def test_parses_only_plain_integers_within_range(spark, texts):
    def expected(text: str) -> int | None:
        if not re.fullmatch(r"-?[0-9]+(\.0)?", text):
            return None
        return int(float(text)) if -(2**15) <= float(text) < 2**15 else None

    assert evaluate(spark, parse_column("text", "smallint"), texts) == list(
        map(expected, texts)
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            *(st.integers(0, max_value) for max_value in (2400, 13, 32, 24, 60, 60))
        ),
        min_size=60,
    )
)
def test_parses_only_valid_timestamps(spark, fields):
    def expected(parts: tuple[int, ...]) -> datetime | None:
        try:
            return datetime(*parts)
        except ValueError:
            return None

    texts = ["{:04}-{:02}-{:02} {:02}:{:02}:{:02}".format(*parts) for parts in fields]
    assert evaluate(spark, parse_column("text", "timestamp_ntz"), texts) == list(
        map(expected, fields)
    )


def test_trim_to_null_strips_surrounding_unicode_whitespace(spark):
    texts = ["\t a b \n", "　 x\u0085", " \r\n", "​x"]
    assert evaluate(spark, trim_to_null("text"), texts) == ["a b", "x", None, "​x"]


def test_coerce_types_skips_missing_columns(spark):
    typed_df = coerce_types(
        create_literal_df(spark, [{"a": "1"}], "a string"), {"a": "int", "b": "date"}
    )
    assert typed_df.dtypes == [("a", "int")]


@pytest.mark.parametrize(
    ("field", "column"),
    [
        ("ym:s:clientID", "client_id"),
        ("ym:s:startURL", "start_url"),
        ("ym:s:from", "ref_from"),
        ("ym:s:cross_device_lastUTMSource", "last_utm_source"),
        ("ym:s:cross_device_firstDirectClickBanner", "first_banner_id"),
        (
            "ym:s:cross_device_last_significantTrafficSource",
            "last_significant_traffic_type",
        ),
        ("CriterionType", "criterion_type"),
        ("last_banner_id", "last_banner_id"),
    ],
)
def test_maps_header_fields_to_column_names(field, column):
    assert to_column_name(field) == column
