"""Remove byte substrings that also occur in an earlier document, using a bucketed suffix array.

Suffixes that share their first ``length`` bytes have the same anchor (minimizer): the minimum hash over the shorter
substrings of those bytes. The suffix array can therefore be partitioned by anchor, and anchors that occur only once
in the corpus need no sorting. Adjacent suffixes usually share an anchor and are shuffled to its bucket as one segment.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from touchledger.llm.arrays import (
    mark_run_starts,
    merge_spans,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    find_runs,
    span_list_array,
)
from touchledger.llm.blocks import TextBlocks, FeatureCounts, Features
from touchledger.llm.frames import KeyedFrame
from touchledger.llm.packets import (
    PACKET_SCHEMA,
    Post,
    get_destination,
    make_records,
    unpack,
)
from touchledger.llm.suffix_sort import sort_suffixes
from touchledger.llm.texts import HASH_MULTIPLIERS, TextBuffer, mix64

# To avoid skew, suffixes whose anchor occurs more often than this are spread over all buckets by their own hashes.
HOT_ANCHOR = 20_000

# Number of bytes hashed or suffixes sorted per chunk; small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
_SPAN_DTYPE = np.dtype([("row", "i4"), ("start", "i4"), ("length", "i4")])
_RESULT_SCHEMA = "kept binary, had_text boolean, n_bytes long, spans array<struct<start: long, stop: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, *, length: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Substrings are compared byte by byte on the original input and never cross document boundaries. Duplicates
    within a document are kept unless they also occur in an earlier document.

    Produces one output row per input row. Rows with the same id are not deduplicated against each other, and null
    ids sort last. Null text stays null and has zero bytes, and text shorter than ``length`` is unchanged.
    Each text is searched in full, regardless of length. Ids must be integers.

    Returns:
        The input columns with the text deduplicated; the remainder of a partially removed character becomes U+FFFD.
        Also adds ``kept_bytes`` (the exact remaining bytes), ``n_bytes`` (before removal), ``n_removed`` and
        ``removed_spans`` (maximal half-open intervals of zero-based byte offsets). Existing columns with these
        names are overwritten.
    """
    if length < 8:
        raise ValueError("repeated strings must have at least 8 bytes")
    corpus = KeyedFrame(docs, id=id_col, text=text_col)
    blocks = TextBlocks(corpus.rows)
    post = blocks.post
    segments_df = blocks.with_counts(
        partial(_extract_anchor_features, length),
        partial(_shuffle_segments, length, post),
        PACKET_SCHEMA,
    )
    buckets = post.deliver(segments_df, _segment_dtype(length))
    spans_df = buckets.applyInArrow(
        lambda packets: _sort_bucket(length, post, packets), PACKET_SCHEMA
    )
    schema = StructType(
        [*corpus.rows.drop("text").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    deduped_df = blocks.with_packets(
        post.deliver(spans_df, _SPAN_DTYPE), _deduplicate_block, schema
    )
    return corpus.restore(
        deduped_df.selectExpr(
            "*", "IF(had_text, make_valid_utf8(string(kept)), NULL) AS text"
        ),
        {
            "kept_bytes": "kept",
            "n_bytes": "n_bytes",
            "n_removed": "n_bytes - length(kept)",
            "removed_spans": "spans",
        },
    )


def _segment_dtype(length: int) -> np.dtype:
    """Return the record dtype of a segment: consecutive suffixes of one row, along with their bytes.

    The ``settled`` flag marks segments whose suffixes are already known to be duplicates.
    """
    location_fields = [(name, "i4") for name in ("block", "row", "start", "suffixes")]
    payload_field = ("bytes", "u1", (2 * length - _anchor_length(length),))
    return np.dtype(
        [
            ("id", "i8"),
            ("anchor", "u4"),
            *location_fields,
            ("settled", "?"),
            payload_field,
        ]
    )


def _anchor_length(length: int) -> int:
    return 8 * max(1, length // 16)


def _find_anchor_runs(
    texts: TextBuffer, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, suffix count and anchor of each run of suffixes that share an anchor.

    Suffixes shorter than ``length`` bytes are ignored.
    """
    anchor_length = _anchor_length(length)
    suffix_counts = np.maximum(texts.lengths - length + 1, 0)
    mask_run_lengths = np.column_stack(
        [suffix_counts, texts.lengths + 1 - suffix_counts]
    ).ravel()
    is_long_enough = np.repeat(
        np.arange(len(mask_run_lengths)) % 2 == 0, mask_run_lengths
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for chunk_start in range(0, len(texts.data) - length, _CHUNK_SIZE):
        hashes = mix64(
            texts.eights[
                chunk_start : min(chunk_start + _CHUNK_SIZE + length, len(texts.data))
                - 8
            ].copy()
        )
        min_hashes = hashes[: len(hashes) - anchor_length + 8]
        for offset in range(8, anchor_length, 8):
            min_hashes = (
                min_hashes * HASH_MULTIPLIERS[2]
                + hashes[offset : offset + len(min_hashes)]
            )
        window_size = 1
        while step := min(window_size, length - anchor_length + 1 - window_size):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window_size = window_size + step
        is_valid = is_long_enough[chunk_start : chunk_start + len(min_hashes)]
        starts, counts = find_runs(mark_run_starts(min_hashes, is_valid))
        starts, counts = starts[is_valid[starts]], counts[is_valid[starts]]
        results.append((chunk_start + starts, counts, min_hashes[starts]))
    starts, counts, minimizers = (
        np.concatenate(column) for column in zip(*results, strict=True)
    )
    # Anchors only select candidates for sorting, so truncating the hash is safe and reduces the shuffle size.
    return starts, counts, mix64(minimizers) << 16


def _extract_anchor_features(length: int, rows: pa.Table) -> Features:
    return Features(_find_anchor_runs(TextBuffer(rows["text"]), length)[2])


def _shuffle_segments(
    length: int, post: Post, block: int, rows: pa.Table, counts: FeatureCounts
) -> pa.Table:
    """Route suffixes with a repeated anchor to their buckets, except for duplicates already found within the block."""
    texts = TextBuffer(rows["text"])
    dtype = _segment_dtype(length)
    width = dtype["bytes"].itemsize
    starts, suffix_counts, anchors = _find_anchor_runs(texts, length)
    anchor_counts = counts.of(anchors)
    is_hot = anchor_counts > HOT_ANCHOR
    max_suffixes = np.where(is_hot, 1, width - length + 1)
    segment_counts = np.where(anchor_counts > 1, -(-suffix_counts // max_suffixes), 0)
    run_idx = parent_indices(segment_counts)
    offsets = concat_ranges(0, segment_counts) * max_suffixes[run_idx]
    starts = starts[run_idx] + offsets
    suffix_counts = np.minimum(suffix_counts[run_idx] - offsets, max_suffixes[run_idx])
    anchors = anchors[run_idx]
    hot_idx = np.flatnonzero(is_hot[run_idx])
    anchors[hot_idx] = texts.hashes(starts[hot_idx], starts[hot_idx] + length)

    row_idx = parent_indices(texts.per_text(starts))
    ids = rows["id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
    payload = sliding_window_view(np.pad(texts.data, (0, width)), width)[starts]
    payload *= np.arange(width) < (suffix_counts + length - 1)[:, None]
    first_match = _find_first_equal_rows(payload)
    is_duplicate = (ids[row_idx[first_match]] < ids[row_idx]) & (
        suffix_counts[first_match] == suffix_counts
    )
    starts -= texts.starts[row_idx]

    candidates = np.flatnonzero(~is_duplicate)
    location = {
        "block": block,
        "row": row_idx[candidates],
        "start": starts[candidates],
        "suffixes": suffix_counts[candidates],
    }
    segments = make_records(
        dtype,
        len(candidates),
        id=ids[row_idx[candidates]],
        anchor=anchors[candidates] >> 16,
        bytes=payload[candidates],
        **location,
    )
    row_idx, starts, stops = merge_spans(
        row_idx[is_duplicate],
        starts[is_duplicate],
        (starts + suffix_counts)[is_duplicate],
    )
    duplicates = make_records(
        dtype,
        len(row_idx),
        settled=True,
        block=block,
        row=row_idx,
        start=starts,
        suffixes=stops - starts,
    )
    destinations = np.append(
        post.address_of(anchors[candidates]), np.full(len(row_idx), block)
    )
    return post.pack(block, destinations, np.concatenate([segments, duplicates]))


def _find_first_equal_rows(matrix: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each row of a byte matrix."""
    strings = pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    codes = strings.dictionary_encode().indices.to_numpy()
    return np.unique(codes, return_index=True)[1][codes]


def _sort_bucket(length: int, post: Post, packets: pa.Table) -> pa.Table:
    """Sort a bucket's suffixes in chunks of anchors and route the duplicate byte spans back to their source blocks."""
    segments = unpack(packets, _segment_dtype(length))
    duplicate_idx = np.flatnonzero(segments["settled"])
    order = np.flatnonzero(~segments["settled"])
    order = order[np.argsort(segments["anchor"][order])]
    run_starts, run_lengths = find_runs(mark_run_starts(segments["anchor"][order]))
    results = [
        (
            duplicate_idx,
            np.zeros_like(duplicate_idx),
            segments["suffixes"][duplicate_idx],
        )
    ]
    for chunk in slice_by_weight(
        np.add.reduceat(segments["suffixes"][order], run_starts), _CHUNK_SIZE
    ):
        selected_idx = order[concat_ranges(run_starts[chunk], run_lengths[chunk])]
        segment_idx, starts, stops = _find_duplicate_suffixes(
            segments.take(selected_idx), length
        )
        results.append((selected_idx[segment_idx], starts, stops))
    segment_idx, starts, stops = (
        np.concatenate(column) for column in zip(*results, strict=True)
    )
    location = {
        "row": segments["row"][segment_idx],
        "start": segments["start"][segment_idx] + starts,
    }
    spans = make_records(
        _SPAN_DTYPE, len(segment_idx), length=stops - starts + length - 1, **location
    )
    return post.pack(get_destination(packets), segments["block"][segment_idx], spans)


def _find_duplicate_suffixes(
    segments: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-segment intervals of suffixes whose first ``length`` bytes occur in a document with a smaller id."""
    segment_idx = parent_indices(segments["suffixes"])
    offsets = concat_ranges(0, segments["suffixes"])
    starts = segment_idx * segments["bytes"].shape[1] + offsets
    order, is_run_start = sort_suffixes(
        segments["bytes"].ravel(),
        starts,
        segments["anchor"].astype(np.int64)[segment_idx],
        length,
    )
    ids = segments["id"].copy()[segment_idx[order]]
    run_starts, run_lengths = find_runs(is_run_start)
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ids > np.repeat(
        np.minimum.reduceat(ids, run_starts), run_lengths
    )
    run_starts, run_lengths = find_runs(mark_run_starts(segment_idx, is_duplicate))
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    return (
        segment_idx[run_starts],
        offsets[run_starts],
        offsets[run_starts] + run_lengths,
    )


def _deduplicate_block(_block: int, rows: pa.Table, packets: pa.Table) -> pa.Table:
    texts = TextBuffer(rows["text"])
    spans = unpack(packets, _SPAN_DTYPE)
    spans = spans.take(np.argsort(spans["row"].astype(np.int64) << 32 | spans["start"]))
    row_idx, starts, stops = merge_spans(
        spans["row"].astype(np.int64), spans["start"], spans["start"] + spans["length"]
    )
    output_cols = {
        "kept": texts.without(
            row_idx, texts.starts[row_idx] + starts, texts.starts[row_idx] + stops
        ),
        "had_text": rows["text"].is_valid(),
        "n_bytes": texts.lengths,
        "spans": span_list_array(row_idx, starts, stops, len(rows)),
    }
    return pa.table(
        {name: rows[name] for name in rows.column_names if name != "text"} | output_cols
    )
