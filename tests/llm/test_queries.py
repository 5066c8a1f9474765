"""Test the built-in queries on the sample tables against SQL, brute-force and tokenizer library references."""

import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.brute_force import assert_rows
from touchledger.llm import plain_sql, queries


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def database(folder):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


@pytest.fixture(scope="module")
def docs(database) -> list[tuple]:
    return database.execute(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall()


def digest(data: str | bytes) -> str:
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "repeated_passages",
        "url_verdicts",
        "vector_groups",
        "shingle_groups",
    ],
)
def test_query_matches_reference_sql(spark, folder, database, name):
    result = getattr(queries, name)(spark, folder)
    expected = database.sql(plain_sql.get_query_sql(name))
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


def test_line_dedup_matches_brute_force(spark, folder, docs):
    expected = brute_force.expected_line_dedup(docs, 80)
    rows = [
        (doc_id, num_lines, len(removed), removed, text)
        for doc_id, text, num_lines, removed in expected
    ]
    assert_rows(queries.deduplicate_similar_lines(spark, folder), rows)


def test_substring_dedup_matches_brute_force(spark, folder, docs):
    expected = brute_force.expected_byte_dedup(docs, 50)
    rows = [
        (doc_id, size, removed, len(spans), digest(kept_bytes))
        for doc_id, kept_bytes, size, removed, spans in expected
    ]
    assert_rows(queries.deduplicate_substrings(spark, folder), rows)


def test_token_files_round_trip(spark, folder, docs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for _, text in docs
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    rows = [
        (doc[0], offset, len(ids), zlib.crc32(ids))
        for doc, ids, offset in zip(docs, token_ids, offsets)
    ]
    assert_rows(queries.round_trip_token_files(spark, folder), rows)


def test_sentencepiece_tokenization_matches_library(spark, folder, docs):
    processor = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )
    token_ids = {doc_id: processor.encode(text, add_eos=True) for doc_id, text in docs}
    rows = [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(processor.decode(ids)),
        )
        for doc_id, ids in token_ids.items()
    ]
    assert_rows(queries.tokenize_with_sentencepiece(spark, folder), rows)


def test_language_id_held_out_accuracy_without_label_leakage(
    spark, sample_data, tmp_path
):
    docs = queries.read_table(spark, str(sample_data / "sf0.01"), "documents")
    languages = dict(docs.select("doc_id", "lang").collect())
    held_out = [
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    label_expr = f"IF(doc_id IN {tuple(held_out)}, 'hidden', lang) AS lang"
    masked_docs = docs.selectExpr(
        "doc_id", "text", label_expr, "'a column of its own' AS held_out"
    )
    masked_docs.write.parquet(str(tmp_path / "documents.parquet"))

    rows = queries.detect_document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in rows if row.held_out} == set(held_out)
    assert {row.lang_pred for row in rows} - {"und"} == set(languages.values())
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
