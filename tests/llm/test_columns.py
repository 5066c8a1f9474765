"""Test that operators accept any column names, pass other columns through, and overwrite existing output columns."""

import pytest
from pyspark.sql.functions import array, col, create_map, lit

from tests.llm.brute_force import assert_rows
from tests.llm.made_up import table
from touchledger.llm.decontamination import find_contamination
from touchledger.llm.embedding_dedup import group_similar_vectors
from touchledger.llm.jaccard_join import JaccardJoin
from touchledger.llm.language_id import identify_languages, train_language_model
from touchledger.llm.line_dedup import remove_similar_lines
from touchledger.llm.quality_classifier import score_quality, train_quality_model
from touchledger.llm.queries import (
    BYTE_TOKENIZER,
    SENTENCEPIECE_MODEL,
    WORD_TOKENIZER,
    tokenizer_path,
)
from touchledger.llm.sentence_pieces import encode_pieces
from touchledger.llm.substring_dedup import remove_duplicate_passages
from touchledger.llm.suffix_dedup import remove_duplicate_substrings
from touchledger.llm.token_alignment import LinkCounts, align_tokens
from touchledger.llm.token_files import read_token_files, write_token_files
from touchledger.llm.url_filter import classify_urls

COLUMN_KWARGS = {"id_col": "my.id", "text_col": "the `text`"}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id",
    "text",
    "key",
    "block",
    "words",
    "lines",
    "size",
    "vector",
    "root",
    "spans",
    "extra_1",
    "shard",
)


def rules(docs):
    return table(
        docs.sparkSession,
        [("org", "/", "block")],
        "host string, path string, verdict string",
    )


def languages(docs):
    model = train_language_model(docs, steps=1, lang_col="words", **COLUMN_KWARGS)
    return identify_languages(docs, model, text_col=COLUMN_KWARGS["text_col"])


def run_token_alignment(docs):
    paths = tokenizer_path(BYTE_TOKENIZER), tokenizer_path(SENTENCEPIECE_MODEL)
    return LinkCounts(
        align_tokens(docs, *paths, text_col=COLUMN_KWARGS["text_col"])
    ).documents()


def run_quality_scoring(docs):
    model = train_quality_model(
        docs, docs.withColumn("good", lit(True)), label_col="good", **COLUMN_KWARGS
    )
    return score_quality(docs, model, text_col=COLUMN_KWARGS["text_col"])


# Maps an output column to (operator, expected column values for two identical documents).
OPERATORS = {
    "n_hit": (
        lambda docs: find_contamination(
            docs, docs, item_id_col="id", item_text_col="words", **COLUMN_KWARGS
        ),
        [0, 0],
    ),
    "removed_lines": (
        lambda docs: remove_similar_lines(docs, **COLUMN_KWARGS),
        [[], [0]],
    ),
    "n_removed": (
        lambda docs: remove_duplicate_substrings(docs, length=8, **COLUMN_KWARGS),
        [0, 11],
    ),
    "n_words": (lambda docs: remove_duplicate_passages(docs, **COLUMN_KWARGS), [3, 3]),
    "verdict": (
        lambda docs: classify_urls(
            docs, rules(docs), url_col=COLUMN_KWARGS["text_col"]
        ),
        ["allow"] * 2,
    ),
    "n_links": (
        lambda docs: group_similar_vectors(docs, id_col="my.id", vector_col="numbers"),
        [1, 1],
    ),
    "lang_pred": (languages, ["own"] * 2),
    "decoded": (
        lambda docs: encode_pieces(
            docs,
            tokenizer_path(SENTENCEPIECE_MODEL),
            decode=True,
            text_col=COLUMN_KWARGS["text_col"],
        ),
        ["one two six"] * 2,
    ),
    "component_id": (lambda docs: JaccardJoin(docs, **COLUMN_KWARGS).groups(), [0, 0]),
    "count_sum": (run_token_alignment, [6, 6]),
    "predicted": (run_quality_scoring, [1, 1]),
}


@pytest.fixture
def docs(spark):
    doc_cols = col("id").cast("int").alias("my.id"), lit("one two six").alias(
        "the `text`"
    )
    extra_cols = array(lit(1), lit(2)).alias("numbers"), create_map(
        lit("a"), lit(1)
    ).alias("tags")
    return spark.range(0, 2, 1, 1).select(
        *doc_cols,
        *extra_cols,
        *(lit("own").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


@pytest.mark.parametrize("column", OPERATORS)
def test_other_columns_pass_through(docs, column):
    operator, expected_values = OPERATORS[column]
    result_df = operator(docs.withColumn(column.upper(), lit("replaced")))
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert_rows(
        result_df.select(column, *INTERNAL_COLUMN_NAMES),
        [(value, *["own"] * len(INTERNAL_COLUMN_NAMES)) for value in expected_values],
    )


def test_token_files_exclude_other_columns(spark, docs, tmp_path):
    write_token_files(
        docs, str(tmp_path), tokenizer_path(WORD_TOKENIZER), end_id=2, **COLUMN_KWARGS
    )
    assert_rows(
        read_token_files(spark, str(tmp_path)).drop("token_ids"), [(0, 0, 4), (1, 4, 4)]
    )


def test_rejects_non_integer_ids_before_running_jobs(spark, tmp_path):
    docs = table(spark, [("a", "one")], "doc_id string, text string")
    with pytest.raises(TypeError, match="ids must be integers"):
        remove_duplicate_passages(docs)
    with pytest.raises(TypeError, match="ids must be integers"):
        write_token_files(docs, str(tmp_path), tokenizer_path(WORD_TOKENIZER), end_id=2)
