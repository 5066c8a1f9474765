"""Corpus preprocessing pipeline: language filtering, line and document deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last return the same columns as their input, regardless of column names.

Each row is treated as a separate document, even if its id is null or duplicated. Ids must be integers, and null ids
sort last. Null and empty texts are dropped by the language stage and pass through all other stages. Texts are never
truncated, regardless of length. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_count, size

from touchledger.llm.decontamination import find_contamination
from touchledger.llm.frames import WORD_PATTERN, AliasedFrame, stage
from touchledger.llm.jaccard_join import JaccardJoin
from touchledger.llm.language_id import (
    has_letter,
    identify_languages,
    train_language_model,
)
from touchledger.llm.line_dedup import remove_similar_lines
from touchledger.llm.queries import SENTENCEPIECE_MODEL, read_table, tokenizer_path
from touchledger.llm.sentence_pieces import encode_pieces

# Minimum relative margin between the top two language scores for a prediction to be accepted.
MIN_LANGUAGE_MARGIN = 0.1
# Documents that lose more than this fraction of their words to line deduplication are dropped as duplicates.
MAX_DUPLICATE_WORD_RATIO = 0.5
SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def filter_by_language_confidence(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language score margin is below ``MIN_LANGUAGE_MARGIN``.

    The model is trained on the input's ``lang`` column, which is left unchanged. If there are no training labels,
    the margin check is skipped and every document containing a letter is kept.
    """
    aliased = AliasedFrame(docs, doc_id="doc_id", text="text", lang="lang")
    model = train_language_model(aliased.rows)
    if not model.languages:
        return aliased.restore(aliased.rows.filter(has_letter("text")))
    predictions_df = identify_languages(aliased.rows, model, with_lead=True)
    return aliased.restore(predictions_df.filter(col("lead") >= MIN_LANGUAGE_MARGIN))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose most of their words as a result.

    A near-duplicate document would be reduced to a few edited lines, which later stages could not match to the original.
    ``n_chars`` is recomputed from the deduplicated text.
    """
    aliased = AliasedFrame(docs, doc_id="doc_id", text="text", n_chars="n_chars")
    deduped_df = remove_similar_lines(
        aliased.rows.withColumn("original", col("text")), threshold=SIMILARITY_THRESHOLD
    )
    words_before, words_after = (
        regexp_count(column, lit(WORD_PATTERN)) for column in ("original", "text")
    )
    filtered_df = deduped_df.filter(
        (size("removed_lines") == 0)
        | (words_before - words_after <= MAX_DUPLICATE_WORD_RATIO * words_before)
    )
    return aliased.restore(
        filtered_df.withColumn("n_chars", length("text").cast("long"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words are not clustered and are kept."""
    aliased = AliasedFrame(docs, doc_id="doc_id", text="text")
    clusters_df = JaccardJoin(
        aliased.rows, shingle_words=SHINGLE_WORDS, threshold=SIMILARITY_THRESHOLD
    ).groups()
    return aliased.restore(clusters_df.filter("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    aliased = AliasedFrame(docs, doc_id="doc_id", text="text")
    contamination_df = find_contamination(
        aliased.rows, read_table(spark, sf_dir, "benchmark")
    )
    return aliased.restore(contamination_df.filter("NOT contaminated"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` (including EOS), ``n_tokens`` and ``round_trip`` (whether decoding reproduces the text).

    Input columns with these names are overwritten.
    """
    aliased = AliasedFrame(docs, text="text")
    tokenized_df = encode_pieces(
        aliased.rows, tokenizer_path(SENTENCEPIECE_MODEL), decode=True
    )
    output_exprs = {"token_ids": "token_ids", "n_tokens": "bigint(size(token_ids))"}
    return aliased.restore(
        tokenized_df, output_exprs | {"round_trip": "decoded = coalesce(text, '')"}
    )


STAGES = [
    ("language_id", filter_by_language_confidence),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
