"""A common interface to BPE models from tokenizers and sentencepiece: text to token ids, and token ids to bytes."""

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from touchledger.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from touchledger.llm.word_cache import WordCache

_SPACE = ord(" ")
_WORDS_PER_CALL = 24


class Vocabulary:
    """A loaded tokenizer.

    Args:
        encode: Returns the token ids of each text in a batch. Every text starts with a space.
        token_bytes: The bytes of each token, indexed by id.

    Attributes:
        lengths: The byte length of each token, indexed by id.
        binds_space: For each byte value, whether any token contains it directly before a space. No BPE merge joins
            any other byte to a following space, so a text can be split there and encoded word by word.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        token_bytes: Sequence[bytes],
    ):
        self._encode = encode
        self._spellings = pa.array(token_bytes, pa.binary())
        self.lengths = pc.binary_length(self._spellings).to_numpy()
        self.binds_space = np.zeros(256, bool)
        tokens_with_space = (token for token in token_bytes if b" " in token[1:])
        self.binds_space[
            [
                left
                for token in tokens_with_space
                for left, right in pairwise(token)
                if right == _SPACE
            ]
        ] = True

    def encode_words(
        self, words: pa.BinaryArray, per_call: int = _WORDS_PER_CALL
    ) -> pa.ListArray:
        """Encode space-prefixed words, returning an empty list for any word that does not round-trip.

        Words are concatenated into lines for encoding, and the tokens are mapped back to words by byte offset.
        """
        data, offsets = _get_buffer_and_offsets(words)
        is_line_end = self.binds_space[data[offsets[1:] - 1]] | (
            np.arange(len(words))[::-1] % per_call == 0
        )
        line_bounds = np.append(0, np.flatnonzero(is_line_end) + 1)
        lines = binary_array(data, offsets[line_bounds])
        id_lists = list(
            self._encode(
                [
                    line.decode(errors="replace")
                    for line in lines.to_numpy(zero_copy_only=False)
                ]
            )
        )
        ids = list_array(
            np.fromiter(chain.from_iterable(id_lists), np.int32),
            np.fromiter(map(len, id_lists), np.int64),
        )

        is_valid_line = pc.equal(
            concat_token_bytes(self._spellings, ids), lines
        ).to_numpy(zero_copy_only=False)
        is_valid_word = np.repeat(is_valid_line, np.diff(line_bounds))
        ids = ids.filter(is_valid_line).flatten().to_numpy()
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.lengths[ids]),
            lengths_to_offsets(np.diff(offsets) * is_valid_word),
        )
        encoded = list_array(ids, np.diff(token_offsets))
        if per_call == 1 or is_valid_word.all():
            return encoded
        retried = self.encode_words(words.filter(~is_valid_word), per_call=1)
        indices = np.where(
            is_valid_word,
            np.arange(len(words)),
            len(words) + np.cumsum(~is_valid_word) - 1,
        )
        return pa.concat_arrays([encoded, retried]).take(indices)


class TokenizerFile(NamedTuple):
    """A serialised tokenizer that can be broadcast to executors."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a tokenizers ``.json`` file or a sentencepiece ``.model`` file."""
        if Path(path).suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(Path(path).suffix, Path(path).read_bytes())

    def load(self) -> Vocabulary:
        """Load the tokenizer, configured to add no special tokens and to treat their strings as plain text."""
        return (
            _load_byte_level_vocabulary(self.content)
            if self.suffix == ".json"
            else _load_sentencepiece_vocabulary(self.content)
        )


class JointEncoder:
    """Encodes Arrow batches with two vocabularies, ``a`` and ``b``, caching each distinct word per task."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Prefix each text with a space and return its token ids from both vocabularies.

        Both lists are empty if the text is null or empty, or if it fails to round-trip in either vocabulary.
        """
        texts = texts.cast(pa.binary()).fill_null(b"")
        prefixes = pc.if_else(pc.equal(texts, b""), b"", b" ")
        data, offsets = _get_buffer_and_offsets(
            pc.binary_join_element_wise(prefixes, texts, b"")
        )
        space_indices = np.flatnonzero(data == _SPACE)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[space_indices] = ~(self.a.binds_space | self.b.binds_space)[
            data[space_indices - 1]
        ]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = binary_array(data, word_offsets).view(pa.string())
        joint_ids = self._cache.token_ids(
            words, np.diff(np.searchsorted(word_offsets, offsets))
        )

        ids = joint_ids.flatten().to_numpy()
        joint_offsets = joint_ids.offsets.to_numpy()
        a_indices = np.flatnonzero(ids >= 0)
        a_ids = ids[a_indices]
        a_offsets = np.searchsorted(a_indices, joint_offsets)
        is_valid = np.diff(
            lengths_to_offsets(self.a.lengths[a_ids])[a_offsets]
        ) == np.diff(offsets)
        b_ids = ~ids[np.flatnonzero(ids < 0)]
        return _mask_lists(is_valid, a_ids, a_offsets), _mask_lists(
            is_valid, b_ids, joint_offsets - a_offsets
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Return each word's A ids followed by its bitwise-inverted B ids, or an empty list if either is empty."""
        a_ids, b_ids = (
            vocab.encode_words(words.view(pa.binary())) for vocab in (self.a, self.b)
        )
        ids = np.concatenate([a_ids.flatten().to_numpy(), ~b_ids.flatten().to_numpy()])
        lengths = np.stack(
            [a_ids.value_lengths().to_numpy(), b_ids.value_lengths().to_numpy()]
        )
        starts = lengths_to_offsets(lengths.ravel())[:-1].reshape(2, -1)
        lengths = lengths * lengths.all(axis=0)
        return list_array(
            ids[concat_ranges(starts.T.ravel(), lengths.T.ravel())], lengths.sum(axis=0)
        )


def concat_token_bytes(token_bytes: pa.Array, ids: pa.ListArray) -> pa.BinaryArray:
    """Look up each id in ``token_bytes`` and concatenate the results for each list."""
    data, offsets = _get_buffer_and_offsets(token_bytes.take(ids.flatten()))
    return binary_array(
        data, offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
    )


def _get_buffer_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of an Arrow string or binary array."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def _mask_lists(
    keep_mask: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    lengths = np.diff(offsets)
    return list_array(
        ids if keep_mask.all() else ids[np.repeat(keep_mask, lengths)],
        lengths * keep_mask,
    )


def _load_byte_level_vocabulary(content: bytes) -> Vocabulary:
    # Each task has one core, so tokenizer threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Byte-level BPE maps printable Latin-1 bytes to themselves, and the rest, in order, to code points from U+0100.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != _SPACE
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in printable_bytes]
    unicode_to_byte = dict(enumerate(remapped_bytes, start=0x100))
    tokens = (
        tokenizer.id_to_token(id_) or "" for id_ in range(tokenizer.get_vocab_size())
    )

    def encode(texts: list[str]) -> Iterable[list[int]]:
        return (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )

    return Vocabulary(
        encode,
        [
            token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ],
    )


def _load_sentencepiece_vocabulary(content: bytes) -> Vocabulary:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def get_token_bytes(id_: int) -> bytes:
        piece = processor.id_to_piece(id_)
        return (
            bytes([int(piece[1:-1], 16)])
            if processor.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )

    def encode(texts: list[str]) -> Iterable[list[int]]:
        # SentencePiece adds the leading space itself, except for empty input.
        return (
            processor.encode(text[1:]) or [processor.piece_to_id("▁")] for text in texts
        )

    return Vocabulary(encode, [get_token_bytes(id_) for id_ in range(len(processor))])
