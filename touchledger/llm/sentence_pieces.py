"""Encode and decode text with a SentencePiece BPE model, validating the encoding against the sentencepiece library."""

import heapq
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from touchledger.llm.arrays import (
    binary_array,
    mark_run_starts,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from touchledger.llm.frames import AliasedFrame, with_arrow_columns
from touchledger.llm.texts import TextBuffer
from touchledger.llm.word_cache import WordCache, to_numpy_arrays, append_end_id

# Words of up to this many characters use the vectorized merge; longer words are merged individually with a heap.
MAX_VECTORIZED_LENGTH = 48

# SentencePiece's whitespace marker.
_SPACE = "▁"
# The two leading bits of a UTF-8 continuation byte.
_CONTINUATION = 0b10
_WORDS_PER_CHECK = 50


class EncodingMismatchError(RuntimeError):
    """Raised when the encoding differs from sentencepiece's, meaning the model is not a plain BPE model."""


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    add_end: bool = True,
    decode: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Encode each text exactly as the sentencepiece library does without sampling.

    Each text is split into characters, and every adjacent pair that forms a vocabulary piece is a merge candidate.
    The highest-scoring candidate (leftmost on ties) is merged and the new adjacent pairs are considered, until no
    candidates remain. Words new to a task are validated against the library; a mismatch raises
    ``EncodingMismatchError``.

    Produces one output row per input row, regardless of text length. Null text is treated as empty and encodes to
    just the EOS id.

    Args:
        model_path: Model file readable from the driver. It is broadcast; its size depends only on the vocabulary.
        decode: Also decode the ids, as ``decode_pieces`` does, in the same pass and Python process.

    Returns:
        The input columns plus ``token_ids`` and, if requested, ``decoded``. Existing columns with these names are
        overwritten.
    """
    model_proto = Path(model_path).read_bytes()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model_proto, tuple(build_merge_table(_library(model_proto))))
    )

    def make_batch_encoder() -> Callable[[pa.RecordBatch], tuple]:
        processor = _library(broadcast_model.value[0])
        encoder = PieceEncoder(processor, MergeTable(*broadcast_model.value[1]))

        def encode_batch(batch: pa.RecordBatch) -> tuple:
            token_ids = encoder.encode(batch["text"], add_end)
            return token_ids, (
                _decode(processor, token_ids)
                if decode
                else pa.nulls(len(batch), pa.string())
            )

        return encode_batch

    frame = AliasedFrame(docs, text=text_col)
    output_cols = {"token_ids": "token_ids"} | (
        {"decoded": "decoded"} if decode else {}
    )
    return frame.restore(
        with_arrow_columns(
            frame.rows, "token_ids array<int>, decoded string", make_batch_encoder
        ),
        output_cols,
    )


def decode_pieces(
    encoded_df: DataFrame, model_path: str, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids with sentencepiece, adding or overwriting the ``decoded`` column.

    Produces one output row per input row. Null lists, null ids and the EOS id decode to the empty string.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def make_batch_decoder() -> Callable[[pa.RecordBatch], tuple]:
        processor = _library(broadcast_model.value)
        return lambda batch: (_decode(processor, batch["ids"]),)

    frame = AliasedFrame(encoded_df, ids=ids_col)
    return frame.restore(
        with_arrow_columns(frame.rows, "decoded string", make_batch_decoder),
        {"decoded": "decoded"},
    )


class MergeTable(NamedTuple):
    """Lookup tables for the BPE merge rules of a vocabulary.

    A piece's symbol id is its piece id. Characters that only occur inside longer pieces are numbered after the pieces.

    Attributes:
        characters: Maps each code point to its symbol id.
        pairs: Maps a symbol pair, keyed as ``left << 32 | right``, to the id of the merged piece.
        priorities: Rank of each piece by descending score. A trailing sentinel ranks id -1 (an unmergeable pair) last.
        is_boundary: Indexed by the byte pair ``left << 8 | right``. True if no piece contains the pair, so text can be
            split into words there.
    """

    characters: dict[int, int]
    pairs: dict[int, int]
    priorities: np.ndarray
    is_boundary: np.ndarray


def build_merge_table(processor: sentencepiece.SentencePieceProcessor) -> MergeTable:
    """Build the merge table for a loaded SentencePiece model."""
    ids = range(len(processor))
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    regular_ids = (
        id_ for id_ in ids if not any(is_special(id_) for is_special in special_checks)
    )
    pieces = {
        processor.id_to_piece(id_).replace(_SPACE, " "): id_ for id_ in regular_ids
    }
    extra_chars = sorted(set("".join(pieces)) - set(pieces))
    symbols = pieces | {
        character: len(ids) + index for index, character in enumerate(extra_chars)
    }
    pairs = {
        symbols[piece[:split]] << 32 | symbols[piece[split:]]: id_
        for piece, id_ in pieces.items()
        for split in range(1, len(piece))
        if piece[:split] in symbols and piece[split:] in symbols
    }
    ranks = np.unique([-processor.get_score(id_) for id_ in ids], return_inverse=True)[
        1
    ]
    is_boundary = np.tile(np.arange(256) >> 6 != _CONTINUATION, 256)
    is_boundary[
        [
            left << 8 | right
            for piece in pieces
            for left, right in pairwise(piece.encode())
        ]
    ] = False
    characters = {
        ord(symbol): symbol_id
        for symbol, symbol_id in symbols.items()
        if len(symbol) == 1
    }
    return MergeTable(characters, pairs, np.append(ranks, len(ids)), is_boundary)


class PieceEncoder:
    """Encodes Arrow batches of texts within one task."""

    def __init__(
        self, processor: sentencepiece.SentencePieceProcessor, merges: MergeTable
    ):
        self._library, self._merges = processor, merges
        self._symbol_of = _make_vectorized_lookup(merges.characters)
        self._merge_of = _make_vectorized_lookup(merges.pairs)
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        self._cache = WordCache(self._encode_words)
        self._unchecked = []

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        """Return the token ids of each text, validating newly seen words against sentencepiece."""
        token_ids = self._encode_texts(texts.fill_null("").to_pylist())
        words = self._unchecked
        check_texts = [
            "\n".join(words[start : start + _WORDS_PER_CHECK])
            for start in range(0, len(words), _WORDS_PER_CHECK)
        ]
        for text, actual_ids in zip(
            check_texts, to_numpy_arrays(self._encode_texts(check_texts)), strict=True
        ):
            if actual_ids.tolist() != self._library.encode(text):
                raise EncodingMismatchError(
                    f"the library gives other ids for {text[:200]!r}"
                )
        words.clear()
        return (
            append_end_id(token_ids, self._library.eos_id()) if add_end else token_ids
        )

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        normalized = TextBuffer(
            pa.array(
                [self._library.normalize(text).replace(_SPACE, " ") for text in texts],
                pa.string(),
            )
        )
        data = np.delete(normalized.data, normalized.starts + normalized.lengths)
        offsets = lengths_to_offsets(normalized.lengths)
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = self._merges.is_boundary[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = binary_array(data, word_offsets).view(pa.string())
        return self._fuse_unknown(
            self._cache.token_ids(
                words, np.diff(np.searchsorted(word_offsets, offsets))
            )
        )

    def _fuse_unknown(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids into one if the vocabulary has no byte fallback."""
        if self._byte_ids[0] != self._library.unk_id():
            return token_ids
        ids = token_ids.flatten().to_numpy()
        text_idx = token_ids.value_parent_indices().to_numpy()
        keep_mask = (ids != self._library.unk_id()) | mark_run_starts(ids, text_idx)
        return list_array(
            ids[keep_mask], np.bincount(text_idx[keep_mask], minlength=len(token_ids))
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        self._unchecked += word_list
        code_points = np.frombuffer("".join(word_list).encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        symbols = self._symbol_of(code_points)
        is_active = np.ones(len(symbols), bool)
        for length in np.unique(lengths[lengths > 1]):
            positions = offsets[:-1][lengths == length, None] + np.arange(length)
            if length <= MAX_VECTORIZED_LENGTH:
                symbols[positions], is_active[positions] = self._merge_in_lockstep(
                    symbols[positions]
                )
            else:
                for char_idx in positions:
                    symbols[char_idx], is_active[char_idx] = self._merge_with_heap(
                        symbols[char_idx].tolist()
                    )

        # Use byte fallback for out-of-vocabulary characters.
        data = np.frombuffer("".join(word_list).encode(), np.uint8)
        char_starts = np.flatnonzero(data >> 6 != _CONTINUATION)
        is_piece = (symbols >= 0) & (symbols < len(self._library))
        ids = self._byte_ids[data]
        ids[char_starts[is_piece]] = symbols[is_piece]
        token_counts = is_active * np.where(
            is_piece, 1, np.diff(char_starts, append=len(data))
        )
        return list_array(
            ids[concat_ranges(char_starts, token_counts)],
            np.diff(lengths_to_offsets(token_counts)[offsets]),
        )

    def _merge_in_lockstep(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply vectorized BPE merges to words of equal length, one merge per word per iteration.

        Returns:
            The symbol at each position, and a mask that is False where a symbol was merged into one to its left.
        """
        n_words, length = symbols.shape
        # Pad each word with an unmergeable sentinel so that merges cannot cross words in the flattened array.
        symbols = np.pad(symbols, ((0, 0), (0, 1)), constant_values=-1).ravel()
        next_idx = np.arange(len(symbols)) + 1
        prev_idx = np.arange(len(symbols)) - 1
        candidates = np.append(self._merge_of(symbols[:-1] << 32 | symbols[1:]), -1)
        is_active = np.ones(len(symbols), bool)
        word_idx = np.arange(n_words)
        while len(word_idx):
            left = word_idx * (length + 1) + self._merges.priorities[
                candidates.reshape(n_words, -1)[word_idx]
            ].argmin(axis=1)
            word_idx = word_idx[candidates[left] >= 0]
            left = left[candidates[left] >= 0]
            right = next_idx[left]
            symbols[left], candidates[right], is_active[right] = (
                candidates[left],
                -1,
                False,
            )
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            stale_idx = np.concatenate([prev_idx[left], left])
            candidates[stale_idx] = self._merge_of(
                symbols[stale_idx] << 32
                | symbols[np.concatenate([left, next_idx[left]])]
            )
        return (
            symbols.reshape(n_words, -1)[:, :-1],
            is_active.reshape(n_words, -1)[:, :-1],
        )

    def _merge_with_heap(self, symbols: list[int]) -> tuple[list[int], list[bool]]:
        """Apply BPE merges to a single word of any length. Stale heap entries are skipped when popped."""
        symbols, is_active, heap = [*symbols, -1], [True] * len(symbols), []
        next_idx = list(range(1, len(symbols) + 1))
        prev_idx = list(range(-1, len(symbols) - 1))

        def push_candidate(left: int, right: int) -> None:
            if (
                piece_id := self._merges.pairs.get(symbols[left] << 32 | symbols[right])
            ) is not None:
                heapq.heappush(
                    heap,
                    (
                        int(self._merges.priorities[piece_id]),
                        left,
                        right,
                        symbols[right],
                        piece_id,
                    ),
                )

        for left in range(len(is_active) - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, expected_symbol, piece_id = heapq.heappop(heap)
            if (
                is_active[left]
                and next_idx[left] == right
                and symbols[right] == expected_symbol
            ):
                symbols[left], is_active[right] = piece_id, False
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        return symbols[:-1], is_active


def _library(model_proto: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model_proto)


def _make_vectorized_lookup(
    mapping: dict[int, int],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that looks up an array of keys in ``mapping``, giving -1 for missing keys."""
    keys, values = np.fromiter(mapping, np.int64), np.fromiter(
        mapping.values(), np.int64
    )
    order = np.argsort(keys)
    keys, values = np.append(keys[order], np.iinfo(np.int64).max), np.append(
        values[order], -1
    )

    def look_up(query_keys: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(keys, query_keys)
        return np.where(keys[positions] == query_keys, values[positions], -1)

    return look_up


def _decode(
    processor: sentencepiece.SentencePieceProcessor, token_ids: pa.ListArray
) -> pa.Array:
    if token_ids.flatten().null_count:
        non_null_ids = [
            [id_ for id_ in ids or () if id_ is not None]
            for ids in token_ids.to_pylist()
        ]
        token_ids = pa.array(non_null_ids, token_ids.type)
    return pa.array(
        [
            processor.decode(ids.tolist()) if len(ids) else ""
            for ids in to_numpy_arrays(token_ids)
        ],
        pa.string(),
    )
