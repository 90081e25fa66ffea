"""Extract sets of word shingles from texts as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from strayfinder.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    ranges,
    mix64,
)

_WORD_BASE = np.uint64(0xD1342543DE82EF95)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles of ``shingle_words`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with too few words yields a single shingle,
    and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    word_counts = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
    words = tokens.values.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    starts = lengths_to_offsets(word_counts + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[ranges(starts[:-1], word_counts)] = word_hashes[
        words.indices.to_numpy()[is_word]
    ]
    hashes = padded[: starts[-1]].copy()
    for shift in range(1, shingle_words):
        hashes *= _WORD_BASE
        hashes += padded[shift : shift + starts[-1]]

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingles = mix64(hashes[ranges(starts[:-1], shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    row_indices = offsets_to_row_indices(offsets)
    is_first = is_run_start(row_indices, shingles)
    return row_indices[is_first], shingles[is_first]
