"""Pack documents into training sequences using lexical retrieval (Zhao et al., 2024).

The first document of a sequence is its seed. A BM25 inverted index ranks the unused documents against the seed, and
the top matches fill the context window. The last one is split to fit, and its remainder seeds the next sequence. The
index is split into bounded-size shards that are packed independently. Terms are token ids with corpus-wide weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    xxhash64,
)
from tokenizers import Tokenizer

from strayfinder.functions.columns import quoted
from strayfinder.llm.arrays import (
    count_pairs,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    pack,
    ranges,
    mix64,
    unpack,
)
from strayfinder.llm.batches import map_column, map_groups, map_partitions, slices
from strayfinder.llm.expressions import text_or_empty
from strayfinder.llm.word_memory import (
    Encoded,
    CachedWordEncoder,
    append_to_rows,
    flatten,
)
from strayfinder.sources.scratch import materialize

WINDOW = 4096
SHARD_WINDOWS = 256

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75

# Word-level caching is enabled only if encoding this text word by word gives the same ids as encoding it whole.
_PROBE = "It's a  test.\n\n 12 words,\t\n<b>Ü </b> e.g., a.b... \n"
_WORDS_PER_CALL = 40

# Prune used documents from the index whenever the unused fraction falls below this threshold.
_PRUNE_AT = 0.75

# A term is common if it occurs in more than this fraction of a shard's documents.
_COMMON_SHARE = 0.125


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    shard_windows: int = SHARD_WINDOWS,
) -> DataFrame:
    """Tokenize each document with a ``tokenizers`` file, append ``eos_id``, and pack the ids into sequences.

    Returns one row per document chunk: the key, its ``start`` in the document, its ``length``, the document's
    ``doc_tokens``, its ``sequence_id``, its ``offset`` in the sequence, and its ``token_ids`` as little-endian uint32.
    Other columns are ignored. Each shard has about ``shard_windows`` sequences, all full except the last. Rows with
    null or duplicate keys are packed too; a null or empty text yields only ``eos_id``. A row hash breaks score ties.
    """
    spark = documents.sparkSession
    encoder = _Encoder(Path(tokenizer_path).read_text(encoding="utf-8"), eos_id)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    id_type = encoder.id_type
    texts_df = documents.select(quoted(key), text_or_empty(quoted(text))).toDF(
        "key", "text"
    )
    encoded = map_column(
        col("text"),
        lambda texts: broadcast_encoder.value.encode(texts),
        _Encoder.RESULT_TYPE,
    )
    # The row id distinguishes exact duplicates. The hash is materialized so downstream retries see the same values.
    row_hash = xxhash64("key", monotonically_increasing_id()).alias("draw")
    tokens_df = materialize(
        texts_df.select("key", encoded.alias("encoded")).select(
            "key", row_hash, "encoded.*"
        )
    )

    topics = (
        tokens_df.groupBy("topic")
        .agg(F.sum("n_tokens").alias("mass"), count("*").alias("documents"))
        .toArrow()
    )
    weights = spark.sparkContext.broadcast(
        _compute_term_weights(tokens_df, topics, encoder)
    )
    sharded_df = _assign_shards(
        tokens_df, topics.sort_by("topic"), window * shard_windows
    )
    schema = (
        f"key {texts_df.schema['key'].dataType.simpleString()}, start BIGINT, length BIGINT, doc_tokens BIGINT, "
        "sequence_id BIGINT, offset BIGINT, token_ids BINARY"
    )
    chunks_df = map_groups(
        sharded_df,
        ["shard"],
        lambda shard: _pack_shard(shard, weights.value, id_type, window),
        schema,
    )
    return chunks_df.withColumnRenamed("key", key)


@dataclass(frozen=True)
class TermWeights:
    """Corpus-wide BM25 statistics: each term's inverse document frequency and the mean document length."""

    idf: np.ndarray
    mean_length: float


class Bm25Index:
    """An inverted index for one shard, mapping each term to its documents and its contribution to their scores.

    Common terms are stored as dense rows instead of posting lists, because dense rows are much cheaper to sum.
    """

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, weights: TermWeights):
        self._size = len(offsets) - 1
        terms, documents, term_freqs = count_pairs(ids, offsets_to_row_indices(offsets))
        length_norms = K1 * (1 - B + B * np.diff(offsets) / weights.mean_length)
        impacts = (
            weights.idf[terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norms[documents])
        )
        doc_freqs = np.bincount(terms, minlength=len(weights.idf))
        self._is_common = doc_freqs > _COMMON_SHARE * self._size
        self._row_of, self._columns = np.cumsum(self._is_common) - 1, np.arange(
            self._size
        )
        is_dense = self._is_common[terms]
        self._rows = np.zeros((self._is_common.sum(), self._size))
        self._rows[self._row_of[terms[is_dense]], documents[is_dense]] = impacts[
            is_dense
        ]
        self._documents = documents[~is_dense]
        self._impacts = impacts[~is_dense]
        self._starts = lengths_to_offsets(np.where(self._is_common, 0, doc_freqs))

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Return each document's BM25 score for the distinct query terms."""
        terms = np.sort(query.astype(np.int32))
        terms = terms[is_run_start(terms)].astype(np.intp)
        postings = ranges(
            self._starts[terms], self._starts[terms + 1] - self._starts[terms]
        )
        scores = np.zeros(self._size)
        scores[self._columns] = self._rows[
            self._row_of[terms[self._is_common[terms]]]
        ].sum(axis=0)
        return scores + np.bincount(
            self._documents[postings], self._impacts[postings], self._size
        )

    def keep_only(self, keep_mask: np.ndarray) -> None:
        """Prune the postings of documents excluded by ``keep_mask``. Pruned documents score 0."""
        postings = np.flatnonzero(keep_mask[self._documents])
        self._documents, self._impacts = (
            self._documents[postings],
            self._impacts[postings],
        )
        self._starts = np.searchsorted(postings, self._starts)
        columns = np.flatnonzero(keep_mask[self._columns])
        self._columns, self._rows = self._columns[columns], self._rows.take(
            columns, axis=1
        )


def fill_windows(
    ids: np.ndarray, offsets: np.ndarray, index: Bm25Index, window: int
) -> list[int]:
    """Return a shard's document indices in packing order."""
    lengths = np.diff(offsets)
    is_unused = np.ones(len(lengths), bool)
    order = []
    packed_tokens = 0
    num_indexed = len(lengths)
    while len(order) < len(lengths):
        candidates = np.flatnonzero(is_unused)
        if len(candidates) < _PRUNE_AT * num_indexed:
            index.keep_only(is_unused)
            num_indexed = len(candidates)
        if remaining_capacity := -packed_tokens % window:
            scores = index.scores(ids[offsets[order[-1]] : offsets[order[-1] + 1]])
            candidates = candidates[np.argsort(-scores[candidates], kind="stable")]
        candidates = candidates[
            : np.searchsorted(np.cumsum(lengths[candidates]), remaining_capacity) + 1
        ]
        is_unused[candidates] = False
        order += candidates.tolist()
        packed_tokens += int(lengths[candidates].sum())
    return order


class _Encoder:
    """A tokenizer wrapper that each worker initializes once from a serialized definition."""

    RESULT_TYPE = "STRUCT<ids: BINARY, n_tokens: BIGINT, topic: BIGINT>"

    def __init__(self, definition: str, eos_id: int):
        self._definition = definition
        self._end_id = eos_id
        self.id_count = (
            max(eos_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.id_type = "<u2" if self.id_count <= 1 << 16 else "<u4"

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids and ``topic``, a MinHash of the ids that similar texts tend to share."""
        ids, offsets = (
            self._memory.encode(texts) if self._memory else self._encode_whole(texts)
        )
        ids, offsets = append_to_rows(ids, offsets, self._end_id)
        topics = np.minimum.reduceat(self._hash_ranks[ids], offsets[:-1])
        columns = [pack(ids.astype(self.id_type), offsets), np.diff(offsets), topics]
        return pa.StructArray.from_arrays(columns, ["ids", "n_tokens", "topic"])

    def _encode_whole(self, texts: pa.Array) -> Encoded:
        return flatten(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )

    def _encode_words(self, words: list[str]) -> Encoded:
        """Encode words in newline-separated batches, using token offsets to map the tokens back to words."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = []
        token_starts = []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch_text = "\n".join(words[batch_start : batch_start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(batch_text, add_special_tokens=False)
            ids.append(encoding.ids)
            token_starts.append([start for start, _ in encoding.offsets])
        (ids, batch_offsets), word_starts = flatten(ids), lengths_to_offsets(
            lengths + 1
        )
        token_starts = flatten(token_starts)[0] + np.repeat(
            word_starts[:-1:_WORDS_PER_CALL], np.diff(batch_offsets)
        )
        word_indices = np.searchsorted(word_starts, token_starts, "right") - 1
        in_word = token_starts < word_starts[word_indices] + lengths[word_indices]
        return ids[in_word], lengths_to_offsets(
            np.bincount(word_indices[in_word], minlength=len(words))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> CachedWordEncoder | None:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        encoder = CachedWordEncoder(self._encode_words)
        probe = pa.array([_PROBE, f"Next\n{_PROBE}", " ".join(added_tokens)])
        return (
            encoder
            if np.array_equal(encoder.encode(probe)[0], self._encode_whole(probe)[0])
            else None
        )

    @cached_property
    def _hash_ranks(self) -> np.ndarray:
        ranks = np.argsort(mix64(np.arange(self.id_count)))
        ranks[self._end_id] = self.id_count
        return ranks


def _compute_term_weights(
    tokens_df: DataFrame, topics: pa.Table, encoder: _Encoder
) -> TermWeights:
    """Compute BM25 weights from document frequencies. Like the topics, these are bounded by the vocabulary size."""
    vocab_size = encoder.id_count
    id_type = encoder.id_type

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for packed_ids in (
            batch["ids"][chunk] for batch in batches for chunk in slices(batch["ids"])
        ):
            ids, offsets = unpack(packed_ids, id_type)
            ids = ids.astype(np.intp)
            for start, end in pairwise(offsets.tolist()):
                # NumPy increments a repeated index only once, so a document counts once per distinct token id.
                counts[ids[start:end]] += 1
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts_df = map_partitions(
        tokens_df.select("ids"), count_doc_freqs, "term BIGINT, documents BIGINT"
    )
    terms, counts = partial_counts_df.groupBy("term").sum("documents").toArrow().columns
    doc_freqs = np.bincount(terms.to_numpy(), counts.to_numpy(), vocab_size)
    num_docs = max(topics["documents"].to_numpy().sum(), 1)
    return TermWeights(
        np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)),
        topics["mass"].to_numpy().sum() / num_docs,
    )


def _assign_shards(
    tokens_df: DataFrame, topics: pa.Table, shard_tokens: int
) -> DataFrame:
    """Range-partition topics into balanced shards by cumulative token count. Large topics span multiple shards."""
    topic_offsets = lengths_to_offsets(topics["mass"].to_numpy())
    total_tokens = max(int(topic_offsets[-1]), 1)
    balanced_size = -(-total_tokens // -(-total_tokens // shard_tokens))
    offsets_df = tokens_df.sparkSession.createDataFrame(
        topics.append_column("first", [topic_offsets[:-1]])
    )
    shard = expr(f"(first + pmod(draw, mass)) div {balanced_size}")
    return tokens_df.join(broadcast(offsets_df), "topic").select(
        "key", "draw", "ids", shard.alias("shard")
    )


def _pack_shard(
    shard: pa.Table, weights: TermWeights, id_type: str, window: int
) -> pa.Table:
    shard = shard.sort_by("draw")
    ids, offsets = unpack(shard["ids"], id_type)
    order = np.array(
        fill_windows(ids, offsets, Bm25Index(ids, offsets, weights), window)
    )
    lengths = np.diff(offsets)[order]
    packed_offsets = lengths_to_offsets(lengths)
    boundaries = np.union1d(packed_offsets, np.arange(0, packed_offsets[-1], window))
    doc_indices = np.searchsorted(packed_offsets, boundaries[:-1], "right") - 1
    chunks = {
        "key": shard["key"].take(order[doc_indices]),
        "start": boundaries[:-1] - packed_offsets[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": lengths[doc_indices],
        "sequence_id": (shard["shard"][0].as_py() << 32) + boundaries[:-1] // window,
        "offset": boundaries[:-1] % window,
        "token_ids": pack(
            ids[ranges(offsets[order], lengths)].astype("<u4"), boundaries
        ),
    }
    return pa.table(chunks)
