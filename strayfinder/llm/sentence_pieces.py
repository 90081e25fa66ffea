"""Encoding and decoding with SentencePiece BPE vocabularies (Kudo and Richardson, 2018)."""

import heapq
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from strayfinder.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    unpack,
)
from strayfinder.llm.batches import map_column
from strayfinder.llm.expressions import text_or_empty
from strayfinder.llm.word_memory import (
    Encoded,
    CachedWordEncoder,
    append_to_rows,
    flatten,
)

_SPACE_MARK = "▁"
_CROSSES_WORDS = re.compile(r"[^ ] |.\n|\n.|[a-z][,.]", re.DOTALL)
_IDS_PER_SLICE = 1_000_000
# A private-use character that never merges. Wrapping a word in it stops the library from adding or trimming spaces.
_SENTINEL = "\U0010fffd"


class SentencePieces:
    """Tokenizer column functions for one ``.model`` file. They operate row by row and need no shuffle.

    BPE merging is implemented here and validated against the sentencepiece library in every Arrow batch, on each
    newly encoded word and one full text. A mismatch fails the job, which is what happens with a non-BPE model.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self._codec = spark.sparkContext.broadcast(
            _Codec(Path(model_path).read_bytes())
        )

    def encode(self, text: Column | str, add_eos: bool = True) -> Column:
        """Encode text as an array of token IDs. Null is treated as empty text, which yields only the EOS ID."""
        codec = self._codec
        return map_column(
            text_or_empty(text),
            lambda texts: codec.value.encode(texts, add_eos),
            "ARRAY<INT>",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs. Null arrays, null IDs and control IDs produce no text; unknown IDs fail."""
        codec = self._codec
        token_ids = coalesce(ids, array()).cast("ARRAY<INT>")
        return map_column(
            token_ids, lambda rows: codec.value.decode(rows), "STRING", _IDS_PER_SLICE
        )

    def round_trip(self, text: Column | str, add_eos: bool = True) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, computed in one Python worker to save memory."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts, add_eos)
            return pa.StructArray.from_arrays(
                [ids, codec.value.decode(ids)], ["ids", "decoded"]
            )

        return map_column(
            text_or_empty(text),
            encode_and_decode,
            "STRUCT<ids: ARRAY<INT>, decoded: STRING>",
        )


def merge_symbols(word: str, scores: dict[str, float]) -> list[str]:
    """Split a word into characters and merge the highest-scoring adjacent pair until no pair is in the vocabulary.

    The heap orders mergeable pairs by score and then position. An entry is stale once either symbol has changed.
    """
    symbols, end = list(word), len(word)
    prev_indices = list(range(-1, end))
    next_indices = list(range(1, end + 1))
    heap = [
        (-scores[pair], left, pair)
        for left in range(end - 1)
        if (pair := word[left : left + 2]) in scores
    ]
    heapq.heapify(heap)
    while heap:
        _, left, piece = heapq.heappop(heap)
        right = next_indices[left]
        if (
            not symbols[left]
            or right == end
            or len(symbols[left]) + len(symbols[right]) != len(piece)
        ):
            continue
        symbols[left], symbols[right] = piece, ""
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        if prev_index >= 0 and (pair := symbols[prev_index] + piece) in scores:
            heapq.heappush(heap, (-scores[pair], prev_index, pair))
        if next_index < end and (pair := piece + symbols[next_index]) in scores:
            heapq.heappush(heap, (-scores[pair], left, pair))
    return [symbol for symbol in symbols if symbol]


class _Codec:
    """Wraps a serialized model. Each worker builds its lookup tables once, replacing the space marker with a space."""

    def __init__(self, model: bytes):
        self._model = model

    def encode(self, texts: pa.Array, add_eos: bool) -> pa.Array:
        raw_texts = texts.to_pylist()
        normalized = [
            self._library.normalize(text).replace(_SPACE_MARK, " ")
            for text in raw_texts
        ]
        ids, offsets = self._memory.encode(pa.array(normalized, pa.large_string()))
        _check_matches_reference(
            ids[: offsets[1]].tolist(), self._library.encode(raw_texts[0])
        )
        if add_eos:
            ids, offsets = append_to_rows(ids, offsets, self._library.eos_id())
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, rows: pa.Array) -> pa.Array:
        ids = rows.flatten().fill_null(self._library.eos_id()).to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(rows).to_numpy())
        surfaces, is_special = self._surfaces
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(is_special):
            raise ValueError(f"ids must lie between 0 and {len(is_special) - 1}")

        is_nonempty = np.diff(offsets) > 0
        surface_indices = ids.copy()
        is_nonfinal_special = is_special[ids]
        surface_indices[offsets[:-1][is_nonempty]] += len(is_special)
        is_nonfinal_special[offsets[1:][is_nonempty] - 1] = False
        data, byte_offsets = unpack(surfaces.take(surface_indices))
        texts = [
            text.decode(errors="replace")
            for text in pack(data, byte_offsets[offsets]).to_pylist()
        ]

        # Fall back to the library for invalid UTF-8 and special IDs before the end of a row, as it has its own rules.
        invalid_rows = [
            row for row, text in enumerate(texts) if "\N{REPLACEMENT CHARACTER}" in text
        ]
        for row in {
            *invalid_rows,
            *offsets_to_row_indices(offsets)[is_nonfinal_special],
        }:
            texts[row] = self._library.decode(
                ids[offsets[row] : offsets[row + 1]].tolist()
            )
        _check_matches_reference(
            texts[0], self._library.decode(ids[: offsets[1]].tolist()) or ""
        )
        return pa.array(texts, pa.string())

    def _encode_words(self, words: list[str]) -> Encoded:
        vocab, scores = self._pieces
        encoded = [
            [
                token_id
                for piece in merge_symbols(word, scores)
                for token_id in vocab.get(piece) or self._spell(piece)
            ]
            for word in words
        ]
        prefix_len = len(self._library.encode(_SENTINEL))
        suffix_len = len(self._spell(_SENTINEL))
        reference_ids = self._library.encode(
            [_SENTINEL + word + _SENTINEL for word in words], num_threads=1
        )
        _check_matches_reference(
            encoded, [ids[prefix_len:-suffix_len] for ids in reference_ids]
        )
        return flatten(encoded)

    def _spell(self, symbol: str) -> list[int]:
        return [self._byte_ids[byte] for byte in symbol.encode()]

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _memory(self) -> CachedWordEncoder:
        return CachedWordEncoder(self._encode_words)

    @cached_property
    def _byte_ids(self) -> list[int]:
        ids = [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if self._library.unk_id() in ids:
            raise ValueError("the model must have byte fallback")
        return ids

    @cached_property
    def _pieces(self) -> tuple[dict[str, list[int]], dict[str, float]]:
        processor = self._library
        exclusions = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in exclusions)
        ]
        vocab = {
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " "): [token_id]
            for token_id in normal_ids
        }
        if any(map(_CROSSES_WORDS.search, vocab)):
            raise ValueError(
                "the model must not have pieces that reach across words, their punctuation or lines"
            )
        return vocab, {
            piece: processor.get_score(token_id) for piece, (token_id,) in vocab.items()
        }

    @cached_property
    def _surfaces(self) -> tuple[pa.Array, np.ndarray]:
        """Decoded bytes by token ID (all mid-text forms, then all start-of-text forms), and a mask of special IDs."""
        vocab_size = self._library.get_piece_size()
        start_forms = [
            self._library.decode([token_id]).encode() for token_id in range(vocab_size)
        ]
        mid_forms = list(start_forms)
        is_special = np.ones(vocab_size, bool)
        for piece, (token_id,) in self._pieces[0].items():
            mid_forms[token_id], is_special[token_id] = piece.encode(), False
        for byte, token_id in enumerate(self._byte_ids):
            mid_forms[token_id], start_forms[token_id], is_special[token_id] = (
                bytes([byte]),
                bytes([byte]),
                False,
            )
        return pa.array(mid_forms + start_forms, pa.large_binary()), is_special


def _check_matches_reference(actual: object, expected: object) -> None:
    if actual != expected:
        raise ValueError(
            "the result differs from the sentencepiece library's; is this a plain BPE model?"
        )
