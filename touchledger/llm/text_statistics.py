"""Figures that tell prose from junk in any language, computed over whole texts. Everything here runs inside tasks.

They follow the filters of the C4 and Gopher corpora (Raffel and others, 2020; Rae and others, 2021), as continuous
values instead of rules.
"""

import string

import numpy as np
import pyarrow as pa

from touchledger.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from touchledger.llm.texts import TextBuffer, mix64, rabin_karp

# Kinds of bytes. Whatever is left of ASCII, apart from white space, is a symbol.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "beyond_ascii": bytes(range(128, 256)),
    "digit": string.digits.encode(),
    "sentence_end": b".!?",
    "punctuation": b",;:'\"()-",
    "white_space": string.whitespace.encode(),
    "symbol": b"",
}
_LETTER_CLASSES = ("lower_case", "upper_case", "beyond_ascii")
_LONG_WORD_BYTES, _SHORT_LINE_WORDS = 20, 5
_NGRAM_SIZES = (2, 5)

STATISTICS = (
    "log_bytes",
    *(f"{kind}_share" for kind in _BYTE_CLASSES),
    "log_words",
    "mean_word_bytes",
    "long_word_share",
    "letterless_word_share",
    "capitalised_word_share",
    "sentence_end_word_share",
    "distinct_word_share",
    "top_word_share",
    *(f"repeated_{words}_gram_share" for words in _NGRAM_SIZES),
    "log_lines",
    "mean_line_words",
    "short_line_share",
    "sentence_end_line_share",
    "repeated_line_share",
)


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """The ``STATISTICS`` of each text, a row each. Null counts as empty, and a share of nothing is 0."""
    texts = TextBuffer(column)
    kind_of = np.full(256, len(_BYTE_CLASSES) - 1, np.uint8)
    code = list(_BYTE_CLASSES).index
    for name, members in _BYTE_CLASSES.items():
        kind_of[list(members)] = code(name)
    kinds = kind_of[texts.data]
    tallies = np.bincount(
        parent_indices(texts.lengths + 1) * len(_BYTE_CLASSES) + kinds,
        minlength=len(column) * len(_BYTE_CLASSES),
    )
    tallies = tallies.reshape(-1, len(_BYTE_CLASSES)).T
    tallies[code("white_space")] -= 1
    figures = {"log_bytes": np.log1p(texts.lengths)}
    figures |= {
        f"{name}_share": _ratio(tally, texts.lengths)
        for name, tally in zip(_BYTE_CLASSES, tallies, strict=True)
    }

    starts, stops = texts.words()
    words = texts.per_text(starts)
    hashes = texts.hashes(starts, stops)
    ends_sentence = kinds[stops - 1] == code("sentence_end")
    distinct, most = _count_distinct_and_max_frequency(hashes, words)
    figures |= {
        "log_words": np.log1p(words),
        "mean_word_bytes": _mean_per_list(stops - starts, words),
        "long_word_share": _mean_per_list(stops - starts >= _LONG_WORD_BYTES, words),
        "letterless_word_share": _mean_per_list(
            ~np.logical_or.reduceat(kinds < len(_LETTER_CLASSES), starts), words
        ),
        "capitalised_word_share": _mean_per_list(
            kinds[starts] == code("upper_case"), words
        ),
        "sentence_end_word_share": _mean_per_list(ends_sentence, words),
        "distinct_word_share": _ratio(distinct, words),
        "top_word_share": _ratio(most, words),
    }
    for length in _NGRAM_SIZES:
        grams = np.maximum(words - length + 1, 0)
        firsts = concat_ranges(lengths_to_offsets(words)[:-1], grams)
        figures[f"repeated_{length}_gram_share"] = _repeated(
            rabin_karp(hashes, firsts, firsts + length), grams
        )

    # Only lines with words count. Their bounds are word numbers.
    bounds = np.unique(
        np.append(0, np.searchsorted(starts, np.flatnonzero(texts.data == ord("\n"))))
    )
    lines = texts.per_text(starts[bounds[:-1]])
    figures |= {
        "log_lines": np.log1p(lines),
        "mean_line_words": _ratio(words, lines),
        "short_line_share": _mean_per_list(np.diff(bounds) < _SHORT_LINE_WORDS, lines),
        "sentence_end_line_share": _mean_per_list(ends_sentence[bounds[1:] - 1], lines),
        "repeated_line_share": _repeated(
            rabin_karp(hashes, bounds[:-1], bounds[1:]), lines
        ),
    }
    return np.column_stack([figures[name] for name in STATISTICS]).astype(np.float32)


def _ratio(parts: np.ndarray, wholes: np.ndarray) -> np.ndarray:
    return parts / np.maximum(wholes, 1)


def _mean_per_list(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The mean of each of consecutive lists of whole numbers."""
    return _ratio(
        np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)]), lengths
    )


def _repeated(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The share of each list that repeats an earlier element."""
    return _ratio(
        lengths - _count_distinct_and_max_frequency(mix64(hashes), lengths)[0], lengths
    )


def _count_distinct_and_max_frequency(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each list of hashes, compared by their top 40 bits, how many differ and how often the commonest occurs."""
    entries = np.sort(parent_indices(lengths) << 40 | (hashes >> 24).view(np.int64))
    firsts, counts = find_runs(mark_run_starts(entries))
    lists = entries[firsts] >> 40
    most = np.zeros(len(lengths), np.int64)
    np.maximum.at(most, lists, counts)
    return np.bincount(lists, minlength=len(lengths)), most
