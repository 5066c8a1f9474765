"""Align the tokens of two tokenizers by byte span, and count linked token id pairs across a corpus.

Cross-tokenizer distillation and embedding transfer both need to know which tokens represent the same text. Each token
covers a byte interval. The intervals of both tokenizers are sorted by start offset and merged into *groups*: a new
group begins where a start offset reaches the running maximum of the end offsets. Within a group, a *link* pairs one
token from each tokenizer.

    bytes   " unbelievable"
    A       [ un][bel][iev][able]        groups   un | un ;  bel,iev | believ ;  able | ab,le
    B       [ un][believ][ab][le]
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from touchledger.llm.arrays import (
    mark_run_starts,
    list_array,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    find_runs,
)
from touchledger.llm.frames import (
    AliasedFrame,
    broadcast_if_small,
    stage,
    with_arrow_columns,
)
from touchledger.llm.vocabularies import JointEncoder, TokenizerFile, concat_token_bytes
from touchledger.operators.joins import lookup

# Which overlapping tokens are linked: all of them, or only those with the same start or end byte offset.
LINK_RULES = ("overlap", "start", "end")

_RESULT_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "n_groups": "long",
    "groups": "string",
    "a_linked": "array<int>",
    "b_linked": "array<int>",
    "id_pairs": "array<struct<a_id: int, b_id: int, links: int>>",
}
_DELIMITERS = (",", "|", ";", "")
# The output is ten times the size of the input text, so batches are smaller than usual.
_BATCH_BYTES = 1 << 20
# Approximate number of tokens aligned per chunk, chosen so that the working arrays fit in the CPU cache.
_TOKENS_PER_CHUNK = 1 << 16


def align_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    *,
    link: str = "overlap",
    text_col: str = "text",
) -> DataFrame:
    """Prefix each text with a space, encode it with two tokenizers, and align their tokens.

    Special tokens are neither added nor recognised. Each input row produces one output row, including long texts
    and duplicates. A text has no tokens, groups or links if it is null or empty, or if either tokenizer fails to
    round-trip its exact bytes, as when SentencePiece treats U+2581 as a space.

    Args:
        a_path: Driver-readable path to a byte-level BPE ``.json`` or SentencePiece BPE ``.model`` file; the same
            applies to ``b_path``. Both files are broadcast, and their size depends only on the vocabulary.
        link: One of ``LINK_RULES``.

    Returns:
        The input columns plus the following, which overwrite input columns of the same name: ``a_ids`` and ``b_ids``;
        ``n_groups``; ``groups``, the grouped ids formatted as ``a1,a2|b1;a3|b2,b3``; ``a_linked`` and ``b_linked``,
        the zero-based token indices of each link; and ``id_pairs``, each linked id pair with its ``links`` count.
    """
    if link not in LINK_RULES:
        raise ValueError(
            f"unknown link rule {link!r}; choose from {', '.join(LINK_RULES)}"
        )
    broadcast_files = docs.sparkSession.sparkContext.broadcast(
        [tuple(TokenizerFile.read(path)) for path in (a_path, b_path)]
    )

    def create_aligner() -> Callable[[pa.RecordBatch], tuple]:
        return _Aligner(
            JointEncoder(
                *(TokenizerFile(*file).load() for file in broadcast_files.value)
            ),
            link,
        )

    frame = AliasedFrame(docs, text=text_col)
    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    return frame.restore(
        with_arrow_columns(frame.rows, result_schema, create_aligner, _BATCH_BYTES),
        {name: name for name in _RESULT_TYPES},
    )


class LinkCounts:
    """Corpus-wide link counts for each pair of token ids.

    The constructor materialises the aligned documents so that they are encoded only once; drop unneeded columns
    first. Only ``id_pairs`` is read, and null is treated as empty. Duplicate rows are counted each time they occur.

    Attributes:
        pairs: One row per linked ``a_id`` and ``b_id`` with its ``count``. ``is_best`` is true if no other id is
            linked to that ``b_id`` more often, so tied pairs are all marked best.
    """

    def __init__(self, aligned_df: DataFrame):
        self._table = AliasedFrame(aligned_df, id_pairs="id_pairs")
        self._rows = stage(
            self._table.rows.withColumn("key", monotonically_increasing_id())
        )
        self._entries = self._rows.selectExpr("key", "inline(id_pairs)")
        # Links are pre-aggregated map-side, and a window partition has at most one row per id of the other vocabulary.
        counts_df = self._entries.groupBy("a_id", "b_id").agg(
            F.sum("links").alias("count")
        )
        self.pairs = stage(
            counts_df.selectExpr(
                "*", "count = max(count) OVER (PARTITION BY b_id) AS is_best"
            )
        )

    def documents(self) -> DataFrame:
        """Return each document with its link statistics, ``n_best`` and ``count_sum``.

        ``n_best`` counts the links that belong to a best pair, and ``count_sum`` sums the corpus-wide counts of all
        links. Both overwrite input columns of the same name. A low ``n_best`` indicates unusual tokenization.
        """
        scored_df = lookup(
            self._entries, broadcast_if_small(self.pairs), ["a_id", "b_id"]
        )
        totals_df = scored_df.groupBy("key").agg(
            expr("sum(IF(is_best, links, 0)) AS n_best"),
            expr("sum(links * count) AS count_sum"),
        )
        result_exprs = {
            name: f"coalesce({name}, 0L)" for name in ("n_best", "count_sum")
        }
        return self._table.restore(
            self._rows.join(totals_df, "key", "left"), result_exprs
        )


class TokenAlignment(NamedTuple):
    """Alignment of two tokenizations of the same bytes. Tokens are identified by their index in their own sequence.

    Attributes:
        a_firsts: Index of the first A token in each group; ``b_firsts`` is the same for B.
        a_overlaps: Together with ``b_overlaps``, every pair of overlapping tokens, ordered by byte offset.
    """

    a_firsts: np.ndarray
    b_firsts: np.ndarray
    a_overlaps: np.ndarray
    b_overlaps: np.ndarray


def coalesce(a_offsets: np.ndarray, b_offsets: np.ndarray) -> TokenAlignment:
    """Group and pair overlapping tokens, given their byte offsets. Both sides must cover the same byte range."""
    starts = np.concatenate([a_offsets[:-1], b_offsets[:-1]])
    ends = np.concatenate([a_offsets[1:], b_offsets[1:]])
    is_b = np.arange(len(starts)) >= len(a_offsets) - 1
    order = np.lexsort((is_b, starts))
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[1:] >= running_max_end[:-1]

    latest_b = np.cumsum(is_b[order], dtype=np.int32) - 1
    latest_a = np.arange(-1, len(order) - 1, dtype=np.int32) - latest_b
    # A group always starts with an A token. Each subsequent token overlaps exactly one token sorted before it (the
    # latest from the other side), so a group always yields fewer pairs than it has tokens.
    group_starts = np.flatnonzero(is_group_start)
    continuations = np.flatnonzero(~is_group_start)
    return TokenAlignment(
        latest_a[group_starts],
        latest_b[group_starts] + 1,
        latest_a[continuations],
        latest_b[continuations],
    )


class _Aligner:
    """Computes the alignment columns for the Arrow batches of one task."""

    def __init__(self, encoder: JointEncoder, link: str):
        self._encoder, self._link = encoder, link
        ids = range(max(len(encoder.a.lengths), len(encoder.b.lengths)))
        self._numerals = pa.array(
            [f"{delimiter}{id_}" for id_ in ids for delimiter in _DELIMITERS]
        )

    def __call__(self, batch: pa.RecordBatch) -> tuple:
        a_ids, b_ids = self._encoder.encode(batch["text"])
        token_counts = (
            a_ids.value_lengths().to_numpy() + b_ids.value_lengths().to_numpy()
        )
        chunk_results = [
            self._align(a_ids[chunk], b_ids[chunk])
            for chunk in slice_by_weight(token_counts, _TOKENS_PER_CHUNK)
        ]
        return (
            a_ids,
            b_ids,
            *(pa.concat_arrays(column) for column in zip(*chunk_results, strict=True)),
        )

    def _align(self, a_lists: pa.ListArray, b_lists: pa.ListArray) -> tuple:
        """Align a chunk of texts as one sequence. Both sides share every text boundary, so no group spans two texts."""
        a_ids = a_lists.flatten().to_numpy()
        b_ids = b_lists.flatten().to_numpy()
        a_text_offsets, b_text_offsets = (
            lengths_to_offsets(ids.value_lengths().to_numpy()).astype(np.int32)
            for ids in (a_lists, b_lists)
        )
        a_byte_offsets = lengths_to_offsets(self._encoder.a.lengths[a_ids])
        b_byte_offsets = lengths_to_offsets(self._encoder.b.lengths[b_ids])
        alignment = coalesce(a_byte_offsets, b_byte_offsets)
        a_linked = alignment.a_overlaps
        b_linked = alignment.b_overlaps
        if self._link != "overlap":
            shift = int(self._link == "end")
            matches = np.flatnonzero(
                a_byte_offsets[shift:][a_linked] == b_byte_offsets[shift:][b_linked]
            )
            a_linked = a_linked[matches]
            b_linked = b_linked[matches]

        links_per_text = np.diff(np.searchsorted(a_linked, a_text_offsets))
        return (
            pa.array(
                np.diff(np.searchsorted(alignment.a_firsts, a_text_offsets)), pa.int64()
            ),
            self._written(a_ids, b_ids, alignment, a_text_offsets + b_text_offsets),
            list_array(
                a_linked - np.repeat(a_text_offsets[:-1], links_per_text),
                links_per_text,
            ),
            list_array(
                b_linked - np.repeat(b_text_offsets[:-1], links_per_text),
                links_per_text,
            ),
            _count_id_pairs(a_ids[a_linked], b_ids[b_linked], links_per_text),
        )

    def _written(
        self,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        alignment: TokenAlignment,
        text_offsets: np.ndarray,
    ) -> pa.Array:
        """Format each text's groups as delimiter-prefixed ids. ``text_offsets`` counts the tokens of both sides."""
        codes = np.full(len(a_ids) + len(b_ids), _DELIMITERS.index(","), np.int32)
        codes[alignment.a_firsts + alignment.b_firsts] = _DELIMITERS.index(";")
        codes[np.append(alignment.a_firsts, len(a_ids))[1:] + alignment.b_firsts] = (
            _DELIMITERS.index("|")
        )
        is_a = np.logical_xor.accumulate(codes != _DELIMITERS.index(","))
        codes[text_offsets[text_offsets < len(codes)]] = _DELIMITERS.index("")
        codes[np.flatnonzero(is_a)] += len(_DELIMITERS) * a_ids
        codes[np.flatnonzero(~is_a)] += len(_DELIMITERS) * b_ids
        return concat_token_bytes(
            self._numerals, pa.ListArray.from_arrays(text_offsets, codes)
        ).view(pa.string())


def _count_id_pairs(
    a_ids: np.ndarray, b_ids: np.ndarray, links_per_text: np.ndarray
) -> pa.ListArray:
    """Return each text's distinct id pairs in ascending order, with their link counts in that text."""
    a_bits, b_bits = (int(ids.max(initial=0)).bit_length() for ids in (a_ids, b_ids))
    keys = np.sort((parent_indices(links_per_text) << a_bits | a_ids) << b_bits | b_ids)
    run_starts, counts = find_runs(mark_run_starts(keys))
    keys = keys[run_starts]
    fields = keys >> b_bits & (1 << a_bits) - 1, keys & (1 << b_bits) - 1, counts
    pairs = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields], ["a_id", "b_id", "links"]
    )
    return list_array(
        pairs, np.bincount(keys >> a_bits + b_bits, minlength=len(links_per_text))
    )
