"""Tests for SentencePiece encoding and decoding, validated against the sentencepiece library."""

import hashlib
import random

from sentencepiece import SentencePieceProcessor

from strayfinder.llm.corpus import load, vocabulary_path
from strayfinder.llm.jobs import PIECE_MODEL, sentence_piece_round_trip
from strayfinder.llm.sentence_pieces import SentencePieces, merge_symbols
from tests.comparing import assert_rows, collect_rows, sample_data_dir
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text

MODEL_PATH = vocabulary_path(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


def test_merge_prefers_highest_score_then_leftmost_pair():
    assert merge_symbols("abc", {"ab": -2, "bc": -1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": -1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"ab": -1, "cd": -2, "bc": -3, "abcd": -4}) == ["abcd"]
    assert merge_symbols("", {}) == []


def test_round_trip_matches_reference_on_edge_case_and_random_texts(spark, documents):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 100_000),
        "=-" * 20_000,
    ]
    texts += [
        "".join(rng.choices("  \n\r\tthe.;*▁é情🙂0", k=rng.randrange(60)))
        for _ in range(1000)
    ]
    tokenizer = SentencePieces(spark, MODEL_PATH)
    encoded_df = documents(texts).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    expected = [REFERENCE_TOKENIZER.encode(text or "", add_eos=True) for text in texts]
    assert_rows(
        encoded_df.withColumn("decoded", tokenizer.decode("ids")),
        [
            (doc_id, ids, REFERENCE_TOKENIZER.decode(ids))
            for doc_id, ids in enumerate(expected)
        ],
    )
    assert (
        documents([]).select(tokenizer.decode(tokenizer.encode("text"))).collect() == []
    )


def test_decode_matches_reference_on_arbitrary_token_ids(spark, table):
    rng = random.Random(1)
    candidate_ids = [0, 1, 2, 35, 68, 198, 172, 229, 153, 132, 259, 272, 28705, 28708]
    rows = [rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(2000)]
    input_df = table(
        "ids ARRAY<BIGINT>", [(ids,) for ids in [*rows, None, [None, 272]]]
    )
    expected = [(ids, REFERENCE_TOKENIZER.decode(ids)) for ids in rows] + [
        (None, ""),
        ([None, 272], "the"),
    ]
    assert_rows(
        input_df.withColumn("text", SentencePieces(spark, MODEL_PATH).decode("ids")),
        expected,
    )


def test_report_hashes_match_reference_output(spark):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = sample_data_dir("sf0.01")
    texts = collect_rows(load(spark, data_dir, "documents").select("doc_id", "text"))
    encoded = [
        (doc_id, REFERENCE_TOKENIZER.encode(text, add_eos=True))
        for doc_id, text in texts
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(REFERENCE_TOKENIZER.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_rows(sentence_piece_round_trip(spark, data_dir), expected)
