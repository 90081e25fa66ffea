"""Tests for packing lexically similar documents into token sequences."""

import math
import random
import string
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers

from strayfinder.llm import packing, word_memory
from strayfinder.llm.arrays import lengths_to_offsets, ranges
from strayfinder.llm.corpus import load, vocabulary_path
from strayfinder.llm.jobs import PACKING_TOKENIZER, packed_sequences
from strayfinder.llm.packing import Bm25Index, TermWeights, pack_documents
from tests.comparing import collect_rows, sample_data_dir
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text

TOKENIZER_PATH = vocabulary_path(PACKING_TOKENIZER)


def sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return sorted(lengths.values())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_reassembled_chunks_match_tokenizer_output(documents, name):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 20_000),
        *(make_random_text(rng, rng.randrange(200)) for _ in range(300)),
    ]
    chunks = pack_documents(
        documents(texts), vocabulary_path(name), 2, window=128, shard_windows=100
    ).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids + [2]
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)
    lengths = sequence_lengths(chunks)
    assert lengths[-1] == 128 and sum(lengths) > 0.99 * 128 * len(lengths)
    assert len({chunk.sequence_id >> 32 for chunk in chunks}) > 3


def test_tokenizer_with_prepend_normalizer_encodes_whole_texts(documents, tmp_path):
    vocabulary = {
        character: token_id
        for token_id, character in enumerate("?^#" + string.ascii_letters + " \n")
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [], unk_token="?"))
    tokenizer.normalizer = normalizers.Prepend("^")
    tokenizer.save(str(tmp_path / "marking.json"))
    texts = ["one two", "two\none", "three one", "one"] * 3
    for chunk in pack_documents(
        documents(texts), str(tmp_path / "marking.json"), 2
    ).collect():
        assert np.frombuffer(chunk.token_ids, "<u4").tolist() == tokenizer.encode(
            texts[chunk.doc_id]
        ).ids + [2]


def test_sequences_group_documents_by_topic(documents):
    rng = random.Random(1)
    topics = [
        "apple pear plum grape",
        "iron zinc lead copper",
        "red blue green pink",
        "dog cat horse sheep",
    ]
    texts = [
        " ".join(rng.choices(topics[doc_id % 4].split() + ["the", "and"], k=20))
        for doc_id in range(200)
    ]
    topics_by_sequence = defaultdict(set)
    for chunk in pack_documents(
        documents(texts), TOKENIZER_PATH, 2, window=100
    ).collect():
        topics_by_sequence[chunk.sequence_id].add(chunk.doc_id % 4)
    assert (
        len(topics_by_sequence) == 42
        and sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values()) <= 4
    )


def test_scores_match_bm25_formula():
    texts = [[0, 1, 1], [1, 2], [3], [0, 0, 0, 2, 4]]
    weights = TermWeights(np.array([0.5, 1.0, 1.5, 2.0, 2.5]), 2.75)
    index = Bm25Index(
        np.concatenate(texts), lengths_to_offsets(list(map(len, texts))), weights
    )
    for text, score in zip(texts, index.scores(np.array([1, 0, 1]))):
        length_norm = 1.2 * (0.25 + 0.75 * len(text) / 2.75)
        term_scores = [
            weights.idf[term]
            * text.count(term)
            * 2.2
            / (text.count(term) + length_norm)
            for term in (0, 1)
        ]
        assert math.isclose(score, sum(term_scores))


def test_common_terms_are_scored_without_scanning_postings(monkeypatch):
    postings_scanned = []
    texts = [[0, 1 + i % 50] for i in range(100)]
    monkeypatch.setattr(
        packing,
        "ranges",
        lambda starts, sizes: postings_scanned.append(sizes.sum())
        or ranges(starts, sizes),
    )
    index = Bm25Index(
        np.concatenate(texts),
        lengths_to_offsets([2] * 100),
        TermWeights(np.ones(51), 2),
    )
    expected = np.array([1.0 + (8 in text) for text in texts])
    keep_mask = np.arange(100) >= 30
    np.testing.assert_allclose(index.scores(np.array([0, 8])), expected)
    index.keep_only(keep_mask)
    np.testing.assert_allclose(index.scores(np.array([0, 8])), expected * keep_mask)
    assert postings_scanned == [2, 1]


def test_full_word_cache_encodes_only_cache_misses(monkeypatch):
    monkeypatch.setattr(word_memory, "REMEMBERED_WORDS", 3)
    encode_calls = []

    def encode_words(words):
        encode_calls.append(words)
        return word_memory.flatten([list(word.encode()) for word in words])

    encoder = word_memory.CachedWordEncoder(encode_words)
    for text in ("a b b", "a c d b", "", "a d c"):
        assert encoder.encode(pa.array([text]))[0].tolist() == list(text.encode())
    assert encode_calls == [["a", " b"], [" c", " d"], [], [" d"]]


def test_duplicate_rows_and_null_keys_are_packed_across_shards(documents):
    input_df = documents(["the same words"] * 600, [7] * 300 + [None] * 300)
    chunks = pack_documents(
        input_df, TOKENIZER_PATH, 2, window=16, shard_windows=15
    ).collect()
    assert sum(sequence_lengths(chunks)) == 600 * 4
    assert len({chunk.sequence_id >> 32 for chunk in chunks}) == 10
    assert pack_documents(documents([]), TOKENIZER_PATH, 2).collect() == []


def test_report_checksums_every_chunk(spark):
    data_dir = sample_data_dir("sf0.001")
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    texts = collect_rows(load(spark, data_dir, "documents").select("doc_id", "text"))
    tokens_by_doc = {
        doc_id: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4"
        )
        for doc_id, text in texts
    }
    chunks = packed_sequences(spark, data_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    lengths = sequence_lengths(chunks)
    assert sum(lengths) == sum(map(len, tokens_by_doc.values())) and set(
        lengths[1:]
    ) == {4096}
