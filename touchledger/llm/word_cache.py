"""Tokenise each distinct word once per task, since most words in a corpus are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchledger.llm.arrays import list_array, lengths_to_offsets

# The cache is cleared once it exceeds this many words (about 40 bytes each).
CAPACITY = 1_500_000


class WordCache:
    """Caches the token ids that ``encode`` returns for each word."""

    def __init__(self, encode: Callable[[pa.StringArray], pa.ListArray]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def token_ids(
        self, words: pa.StringArray, words_per_text: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text, given a flat array of words and the word count of each text."""
        if len(self._words) > CAPACITY:
            self._words, self._ids = self._words[:0], self._ids[:0]
        dict_encoded = words.dictionary_encode()
        # Build the hash table on the batch and probe it with the cached words, since the batch is the smaller side.
        batch_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays(
                [self._words, dict_encoded.dictionary.take(misses)]
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(dict_encoded.dictionary.take(misses))]
            )
        ids_per_word = self._ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(lengths_to_offsets(words_per_text)),
            ids_per_word.values,
        )


def append_end_id(token_ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """Append ``end_id`` to each list."""
    lengths = token_ids.value_lengths().to_numpy()
    return list_array(
        np.insert(
            token_ids.flatten().to_numpy(), lengths_to_offsets(lengths)[1:], end_id
        ),
        lengths + 1,
    )


def to_numpy_arrays(token_ids: pa.ListArray) -> list[np.ndarray]:
    """Convert each list to a NumPy array, treating null as empty."""
    lengths = token_ids.value_lengths().fill_null(0).to_numpy()
    return np.split(token_ids.flatten().to_numpy(), lengths_to_offsets(lengths)[1:])[
        :-1
    ]
