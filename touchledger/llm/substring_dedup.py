"""Remove passages that occur more than once in the corpus by counting Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from touchledger.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    span_list_array,
)
from touchledger.llm.blocks import TextBlocks, FeatureCounts, Features
from touchledger.llm.frames import KeyedFrame
from touchledger.llm.texts import HASH_MULTIPLIERS, TextBuffer, rabin_karp

_RESULT_SCHEMA = "kept binary, had_text boolean, n_words long, spans array<struct<start: long, stop: long>>"


def remove_duplicate_passages(
    docs: DataFrame, *, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs elsewhere, including in the same document.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, so every occurrence is removed, including the first. Whitespace around a removed span is preserved.
    Windows are compared using two hashes; the false positive rate is about 1 in 10^13 windows at any corpus size.

    Produces one output row per input row, regardless of id; repeated rows count as duplicates of each other.
    Null text stays null and has zero words, and text shorter than the window is unchanged. Each text is searched
    in full within a single task, regardless of length. Ids must be integers.

    Returns:
        The input columns with the text deduplicated, plus ``n_words`` (before removal), ``n_removed`` and
        ``removed_spans`` (maximal half-open intervals of zero-based word indices). Existing columns with these
        names are overwritten.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = KeyedFrame(docs, id=id_col, text=text_col)
    schema = StructType(
        [*corpus.rows.drop("text").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    deduped_df = TextBlocks(corpus.rows).with_counts(
        partial(_hash_windows, window), partial(_deduplicate_block, window), schema
    )
    return corpus.restore(
        deduped_df.selectExpr("*", "IF(had_text, string(kept), NULL) AS text"),
        {
            "n_words": "n_words",
            "n_removed": "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)",
            "removed_spans": "spans",
        },
    )


class _WordWindows:
    """The words of a block and the starting word index of each sliding window that fits within its document."""

    def __init__(self, rows: pa.Table, window: int):
        self.texts = TextBuffer(rows["text"])
        self.word_starts, self.word_stops = self.texts.words()
        self.word_counts = self.texts.per_text(self.word_starts)
        self.first_words = lengths_to_offsets(self.word_counts)[:-1]
        self.per_text = np.maximum(self.word_counts - window + 1, 0)
        self.starts = concat_ranges(self.first_words, self.per_text)
        self._stops = self.starts + window
        self._words = self.texts.hashes(self.word_starts, self.word_stops)

    def hashes(self, base: int = HASH_MULTIPLIERS[0]) -> np.ndarray:
        return rabin_karp(self._words, self.starts, self._stops, base)


def _hash_windows(window: int, rows: pa.Table) -> Features:
    windows = _WordWindows(rows, window)
    return Features(windows.hashes(), routes=windows.hashes(HASH_MULTIPLIERS[1]))


def _deduplicate_block(
    window: int, _block: int, rows: pa.Table, counts: FeatureCounts
) -> pa.Table:
    windows = _WordWindows(rows, window)
    is_duplicate = counts.of(windows.hashes()) > 1
    starts = windows.starts[is_duplicate]
    row_idx, starts, stops = merge_spans(
        parent_indices(windows.per_text)[is_duplicate], starts, starts + window
    )
    doc_offsets = windows.first_words[row_idx]
    output_cols = {
        "kept": windows.texts.without(
            row_idx, windows.word_starts[starts], windows.word_stops[stops - 1]
        ),
        "had_text": rows["text"].is_valid(),
        "n_words": windows.word_counts,
        "spans": span_list_array(
            row_idx, starts - doc_offsets, stops - doc_offsets, len(rows)
        ),
    }
    return pa.table(
        {name: rows[name] for name in rows.column_names if name != "text"} | output_cols
    )
