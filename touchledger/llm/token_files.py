"""Store token ids as ORC files sorted by document id, for training jobs that read in parallel or by id.

``<folder>/documents`` holds one file per shard (a range of ids), with one row per document. ORC run-length encodes
the integers, in stripes that separate tasks can read. Row indexes and Bloom filters on ``doc_id`` let readers skip
files, stripes and row groups that lack the requested ids. ``<folder>/shards`` records each shard's global token
offset. It is written last, so its presence marks the output as complete.
"""

import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr, spark_partition_id

from touchledger.llm.arrays import list_array, lengths_to_offsets
from touchledger.llm.frames import (
    AliasedFrame,
    require_integer_ids,
    broadcast_if_small,
    with_arrow_columns,
)
from touchledger.llm.word_cache import WordCache, append_end_id

# Maximum text size per shard, assuming evenly distributed ids.
SHARD_BYTES = 256 << 20

_DOCUMENT_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, token_ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start long, n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
_WORDS_PER_BATCH = 500
# Sentinel word that rarely occurs in real text.
_SEPARATOR = "\x01"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text with the tokenizers library, append ``end_id``, and write the ids to a new ``folder``.

    No other special tokens are added. Every input row is written, and extra columns are dropped. Null text is
    treated as empty, and long texts are never split across rows. Document ids must be integers. Null ids sort last,
    and rows with the same id are ordered by the hash of their text.

    Args:
        tokenizer_path: Driver-readable path to a tokenizer file. The file is broadcast; its size depends only on
            the vocabulary.
        index_stride: Documents per row group, the smallest unit that a reader can skip. Must be at least 1,000.
    """
    spark = docs.sparkSession
    require_integer_ids(docs, id_col)
    texts_df = AliasedFrame(docs, id=id_col, text=text_col).rows.selectExpr(
        "bigint(id) AS doc_id",
        "xxhash64(id, text) AS tie",
        "coalesce(text, '') AS text",
    )
    total_bytes = texts_df.selectExpr("sum(64L + octet_length(text))").first()[0] or 1
    parallelism = spark.sparkContext.defaultParallelism
    sort_keys = asc_nulls_last("doc_id"), "tie"
    sharded_df = texts_df.repartitionByRange(
        parallelism * ceil(total_bytes / SHARD_BYTES / parallelism), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    broadcast_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    encoded_df = with_arrow_columns(
        sharded_df.withColumn("shard", spark_partition_id()),
        "start_in_shard long, n_tokens long, token_ids array<int>",
        lambda: _ShardEncoder(
            tokenizers.Tokenizer.from_str(broadcast_json.value), end_id
        ),
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1_000,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    encoded_df.drop("tie", "text").write.options(**orc_options).orc(
        f"{folder}/documents"
    )
    _build_shard_table(_read_documents(spark, folder)).write.orc(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shard_offsets_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .orc(f"{folder}/shards")
        .select("shard", "shard_start")
    )
    joined_df = _read_documents(spark, folder).join(
        broadcast_if_small(shard_offsets_df), "shard"
    )
    return joined_df.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "token_ids"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_SCHEMA).orc(f"{folder}/documents")


def _build_shard_table(documents: DataFrame) -> DataFrame:
    """Aggregate to one row per shard, so that the unpartitioned running-total window stays small."""
    total_exprs = "count(*) AS n_documents", "sum(n_tokens) AS n_tokens"
    id_range_exprs = "min(doc_id) AS first_doc_id", "max(doc_id) AS last_doc_id"
    shards_df = documents.groupBy("shard").agg(*map(expr, total_exprs + id_range_exprs))
    return shards_df.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS shard_start"
    )


class _ShardEncoder:
    """Encodes the batches of one shard in order, tracking the running token offset."""

    def __init__(self, tokenizer: tokenizers.Tokenizer, end_id: int):
        # Each task has one core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode: Callable[[pa.Array], pa.ListArray] = partial(
            _encode_full_texts, tokenizer
        )
        if _ignores_whitespace(tokenizer):
            self._encode = partial(
                _encode_by_words, WordCache(partial(_encode_words, tokenizer))
            )
        self._end_id, self._written = end_id, 0

    def __call__(self, batch: pa.RecordBatch) -> tuple:
        token_ids = append_end_id(self._encode(batch["text"]), self._end_id)
        lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
        offsets = self._written + lengths_to_offsets(lengths)
        self._written = offsets[-1]
        return offsets[:-1], lengths, token_ids


def _ignores_whitespace(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether the tokenizer uses an end-of-word suffix and drops whitespace, so words encode independently."""
    encode = partial(_ids, tokenizer)
    has_word_suffix = bool(getattr(tokenizer.model, "end_of_word_suffix", None))
    return has_word_suffix and all(
        encode(f"{space}of{space}the{space}") == encode("of") + encode("the")
        for space in " \t\n\v\f\r"
    )


def _encode_by_words(cache: WordCache, texts: pa.Array) -> pa.ListArray:
    words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    return cache.token_ids(words.flatten(), words.value_lengths().to_numpy())


def _encode_words(tokenizer: tokenizers.Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in separator-delimited batches, falling back to one call per word if the split is ambiguous."""
    separator_ids = _ids(tokenizer, _SEPARATOR)
    encoded_batches = []
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = words[start : start + _WORDS_PER_BATCH]
        ids = np.array(
            _ids(
                tokenizer,
                f" {_SEPARATOR} ".join([*batch.to_numpy(zero_copy_only=False), ""]),
            ),
            np.int32,
        )
        word_ends = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else ()
        )
        if len(word_ends) == len(batch):
            encoded_batches.append(
                list_array(
                    ids[ids != separator_ids[0]], np.diff(word_ends, prepend=-1) - 1
                )
            )
        else:
            encoded_batches.append(_encode_full_texts(tokenizer, batch))
    return pa.concat_arrays(encoded_batches)


def _encode_full_texts(
    tokenizer: tokenizers.Tokenizer, texts: pa.Array
) -> pa.ListArray:
    id_lists = [_ids(tokenizer, text) for text in texts.to_pylist()]
    return list_array(
        np.fromiter(chain.from_iterable(id_lists), np.int32),
        np.fromiter(map(len, id_lists), np.int64),
    )


def _ids(tokenizer: tokenizers.Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
