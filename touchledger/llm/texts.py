"""A column of texts as one buffer of bytes, with its words and their hashes. Everything here runs inside tasks."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchledger.llm.arrays import binary_array, lengths_to_offsets

# The multipliers of the SplitMix64 finaliser, and its increment. All are odd, so they have inverses modulo 2^64.
HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)
# Longer words are hashed one by one instead of eight bytes at a time for all words at once.
_LONG_WORD_THRESHOLD = 64


class TextBuffer:
    """Texts in UTF-8, laid end to end. A line feed is put after each, and null counts as empty.

    Attributes:
        data: All bytes.
        starts: Where each text begins in ``data``.
        lengths: Its number of bytes, without the added line feed.
        eights: The eight bytes from each position on as one little-endian number, padded with zeros.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        ended = pc.binary_join_element_wise(
            column, *(pa.scalar(part, pa.large_binary()) for part in (b"", b"\n"))
        )
        ended = ended.combine_chunks() if isinstance(ended, pa.ChunkedArray) else ended
        self.lengths = pc.binary_length(column).to_numpy()
        offsets = lengths_to_offsets(self.lengths + 1)
        self.starts = offsets[:-1]
        padded = np.zeros(offsets[-1] + 8, np.uint8)
        self.data = padded[:-8]
        self.data[:] = np.frombuffer(ended.buffers()[2], np.uint8, len(self.data))
        self.eights = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and stop of every run of bytes other than ASCII white space."""
        in_word = (self.data != ord(" ")) & (
            self.data - ord("\t") > ord("\r") - ord("\t")
        )
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        return edges[::2].copy(), edges[1::2].copy()

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the sorted ``positions`` lie in each text."""
        return np.diff(np.searchsorted(positions, self.starts), append=len(positions))

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each non-empty span."""
        masks = np.array([256**size - 1 for size in range(9)], np.uint64)
        lengths = stops - starts
        hashes = lengths.view(np.uint64) * HASH_MULTIPLIERS[2]
        hashes = mix64(hashes ^ self.eights[starts] & masks.take(lengths, mode="clip"))
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_THRESHOLD, 8):
            left = lengths[longer] - done
            hashes[longer] = mix64(
                hashes[longer]
                ^ self.eights[starts[longer] + done] & masks.take(left, mode="clip")
            )
            longer = longer[left > 8]
        for index in longer:
            hashes[index] = int.from_bytes(
                blake2b(self.data[starts[index] : stops[index]], digest_size=8).digest()
            )
        return hashes

    def without(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.BinaryArray:
        """The texts less some sorted, disjoint spans of ``data``, each inside the text that ``rows`` names."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(self.data)]]
        )
        kept = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        kept[self.starts + self.lengths] = False
        lost = np.bincount(rows, stops - starts, len(self.starts)).astype(np.int64)
        return binary_array(self.data[kept], lengths_to_offsets(self.lengths - lost))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    mixed = values ^ values >> 30
    mixed *= HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def rabin_karp(
    tokens: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    base: int = HASH_MULTIPLIERS[0],
) -> np.ndarray:
    """The polynomial hash modulo 2^64 of each span of ``tokens``, in constant time whatever its length.

    Rolling a hash along adds the term that enters and takes off the one that leaves. That is the difference
    of two running sums, divided by the power of ``base`` at which the span starts.
    """
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * np.cumprod(np.full(len(tokens), base, np.uint64)), out=sums[1:])
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 2**64), np.uint64))
    return (sums[stops] - sums[starts]) * inverse_powers[starts]
