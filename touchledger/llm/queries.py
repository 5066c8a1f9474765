"""Queries that run each operator on a full table with production parameters and summarize the result per row.

Tokenizer files are loaded from the directory given by the ``TOKENIZER_DIR`` environment variable.
"""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat_ws, lit, regexp_extract_all, sha2

from touchledger.llm.decontamination import find_contamination
from touchledger.llm.embedding_dedup import group_similar_vectors
from touchledger.llm.frames import WORD_PATTERN
from touchledger.llm.jaccard_join import JaccardJoin
from touchledger.llm.language_id import identify_languages, train_language_model
from touchledger.llm.line_dedup import remove_similar_lines
from touchledger.llm.quality_classifier import score_quality, train_quality_model
from touchledger.llm.sentence_pieces import encode_pieces
from touchledger.llm.substring_dedup import remove_duplicate_passages
from touchledger.llm.suffix_dedup import remove_duplicate_substrings
from touchledger.llm.token_alignment import LinkCounts, align_tokens
from touchledger.llm.token_files import read_token_files, write_token_files
from touchledger.llm.url_filter import classify_urls
from touchledger.llm.word_cache import to_numpy_arrays
from touchledger.sources.scratch import create_literal_df, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
)
# Selects the 20% holdout split that is excluded from training. Documents with a null id are in neither split.
_HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 5 = 0"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and hash the matching item ids."""
    contamination = find_contamination(
        _read_documents(spark, folder),
        read_table(spark, folder, "benchmark"),
        window=10,
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def deduplicate_similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least 0.8 with an earlier line's."""
    deduplicated = remove_similar_lines(_read_documents(spark, folder), threshold=0.8)
    return deduplicated.selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        "text",
    )


def deduplicate_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and return counts and a digest of the remaining bytes."""
    deduplicated = remove_duplicate_substrings(
        _read_documents(spark, folder), length=50
    )
    span_count_expr = "bigint(size(removed_spans)) AS n_spans"
    digest_expr = "sha2(kept_bytes, 256) AS kept_sha256"
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", "n_removed", span_count_expr, digest_expr
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 35-word windows, and return per-document word counts and a digest of the remaining words."""
    deduplicated = remove_duplicate_passages(_read_documents(spark, folder), window=35)
    remaining_words = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return classify_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    ).drop("url")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with a cosine similarity of at least 0.95.

    Returns each embedding's degree, its component, and whether it is the first member of that component.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return group_similar_vectors(vectors, threshold=0.95).drop("embedding")


def round_trip_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to ORC files as token ids, and read back each one's offset, token count and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, folder),
        output_path,
        tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    checksum = arrow_udf(_compute_checksums, "long")("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def detect_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% training split, and flag holdout documents.

    A document with a null id is in neither split: ``held_out`` is null and it is excluded from training.
    """
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "text", "lang", f"{_HOLDOUT_CONDITION} AS held_out"
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def tokenize_with_sentencepiece(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, including EOS, and digests of its ids and decoded text."""
    tokenized = encode_pieces(
        _read_documents(spark, folder), tokenizer_path(SENTENCEPIECE_MODEL), decode=True
    )
    return tokenized.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's distinct 4-word shingle count and its component at a Jaccard threshold of 0.85."""
    groups = JaccardJoin(
        _read_documents(spark, folder), shingle_words=4, threshold=0.85
    ).groups()
    return groups.select("doc_id", "n_shingles", "component_id")


def compute_token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent the end-aligned pairs are."""
    tokenizer_paths = tokenizer_path(BYTE_TOKENIZER), tokenizer_path(
        SENTENCEPIECE_MODEL
    )
    count_exprs = {
        "n_a": "size(a_ids)",
        "n_b": "size(b_ids)",
        "n_groups": "n_groups",
        "n_links": "size(a_linked)",
    }
    aligned = align_tokens(
        _read_documents(spark, folder), *tokenizer_paths, link="end"
    ).selectExpr(
        "doc_id",
        *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
        "IF(n_groups > 0, sha2(groups, 256), '') AS groups_sha256",
        "id_pairs",
    )
    return (
        LinkCounts(aligned)
        .documents()
        .select("doc_id", *count_exprs, "n_best", "count_sum", "groups_sha256")
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of the 80% training split."""
    docs = _read_documents(spark, folder)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(f"NOT ({_HOLDOUT_CONDITION})")
    )
    scored = score_quality(docs, model, threshold=0.3)
    return scored.selectExpr(
        "doc_id", f"{_HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _compute_checksums(token_ids: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(np.asarray(ids, "<i4")) for ids in to_numpy_arrays(token_ids)],
        pa.int64(),
    )
