"""Word-level caching for tokenizers, so repeated words are encoded only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strayfinder.llm.arrays import pack, unpack

# Per-worker cache limits: number of words and bytes per word. Uncached words are re-encoded in each batch.
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 64

# A flat array of token IDs for several texts, and each text's offsets into it.
Encoded = tuple[np.ndarray, np.ndarray]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly before runs of spaces, around newlines, and between a-z and a comma or period.

    Returns a flat array of words, and each text's offsets into it.
    """
    data, offsets = unpack(texts)
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_newline[1:] | is_newline[:-1]
    before_punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[
        before_punct[
            (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
        ]
        + 1
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class CachedWordEncoder:
    """Encodes texts with a per-word cache. Tokens must never cross the boundaries produced by ``split_words``."""

    def __init__(self, encode_words: Callable[[list[str]], Encoded]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode texts as a flat array of token IDs with per-text offsets."""
        words, text_offsets = split_words(texts)
        words = words.dictionary_encode()
        distinct_words = words.dictionary
        # Arrow rehashes the second argument on every call, so pass the batch's words there rather than the cache.
        batch_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        new_ids, new_offsets = self._encode_words(
            new_words.to_numpy(zero_copy_only=False).tolist()
        )
        new_encodings = pack(new_ids.astype(np.int32), new_offsets)
        distinct_encodings = pa.concat_arrays([self._ids, new_encodings]).take(
            cache_indices
        )

        is_cacheable = pc.binary_length(new_words).to_numpy() <= LONGEST_REMEMBERED
        if len(
            indices_to_cache := np.flatnonzero(is_cacheable)[
                : REMEMBERED_WORDS - len(self._words)
            ]
        ):
            self._words = pa.concat_arrays(
                [self._words, new_words.take(indices_to_cache)]
            )
            self._ids = pa.concat_arrays(
                [self._ids, new_encodings.take(indices_to_cache)]
            )

        ids, offsets = unpack(distinct_encodings.take(words.indices), "i4")
        return ids, offsets[text_offsets]


def flatten(rows: list[list[int]]) -> Encoded:
    """Flatten lists of token IDs into one array with row offsets."""
    nested = pa.array(rows, pa.list_(pa.int32()))
    return nested.values.to_numpy(), nested.offsets.to_numpy()


def append_to_rows(ids: np.ndarray, offsets: np.ndarray, eos_id: int) -> Encoded:
    """Append ``eos_id`` to each row of token IDs."""
    return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
