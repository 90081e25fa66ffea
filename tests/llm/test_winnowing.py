"""Tests for winnowing fingerprints against a brute-force reference implementation."""

import random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_digest

from strayfinder.llm.winnowing import (
    BASE,
    MODULUS,
    format_fingerprint,
    fingerprint_similarity,
    winnow,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text


def reference_fingerprint(text, gram, window):
    word_hashes = [
        int.from_bytes(xxh64_digest(word.encode(), 42), signed=True) % MODULUS
        for word in text.lower().split()
    ]
    hashes, rolling_hash = [], 0
    for i, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rolling_hash * BASE
            + word_hash
            - (word_hashes[i - gram] * BASE**gram if i >= gram else 0)
        ) % MODULUS
        if i + 1 >= min(gram, len(word_hashes)):
            hashes.append(rolling_hash)
    windows = [
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window + 1, 1))
    ]
    selected_positions = {
        min(reversed(positions), key=hashes.__getitem__)
        for positions in windows
        if positions
    }
    return [{"hash": hashes[i], "position": i} for i in sorted(selected_positions)]


@pytest.mark.parametrize(("gram", "window"), [(5, 8), (1, 1), (2, 7), (3, 13)])
def test_fingerprints_match_reference_implementation(documents, gram, window):
    rng = random.Random(0)
    texts = [make_random_text(rng, num_words) for num_words in [*range(30), 50_000]]
    texts += ["Tie " * 40, *(" ".join(rng.choices("ab", k=60)) for _ in range(10))]
    expected = [
        (doc_id, reference_fingerprint(text, gram, window))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        documents(texts).select("doc_id", winnow("text", gram, window)), expected
    )


def test_detects_shared_twelve_word_passages_at_correct_offset(table):
    rng = random.Random(1)
    passages = [make_random_text(rng, 12) for _ in range(200)]
    rows = [
        (
            f"{make_random_text(rng, 20)} {shared} {make_random_text(rng, 9)}",
            f"{make_random_text(rng, 3)} {shared}",
        )
        for shared in passages
    ]
    for fingerprint_a, fingerprint_b in collect_rows(
        table("a STRING, b STRING", rows).select(winnow("a"), winnow("b"))
    ):
        assert any(
            {**entry, "position": entry["position"] + 17} in fingerprint_a
            for entry in fingerprint_b
        )


def test_edge_case_texts_match_themselves_without_python_udfs(documents, capsys):
    fingerprints_df = documents(EDGE_CASE_TEXTS * 2).select(
        "text", winnow("text").alias("own")
    )
    fingerprint = col("own")
    rows = set(
        collect_rows(
            fingerprints_df.select(
                "text",
                format_fingerprint(fingerprint),
                fingerprint_similarity(fingerprint, fingerprint),
            )
        )
    )
    assert len(rows) == len(EDGE_CASE_TEXTS)
    assert all(
        similarity == 1 and bool(formatted) == bool(text and text.strip())
        for text, formatted, similarity in rows
    )
    assert documents([]).select(winnow("text")).collect() == []
    fingerprints_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_similarity_reflects_overlap_with_and_without_spaces(table):
    rng = random.Random(2)
    spaced = [make_random_text(rng, 1000) for _ in range(3)]
    unspaced = [
        "".join(chr(rng.randrange(0x4E00, 0x5000)) for _ in range(1000))
        for _ in range(3)
    ]
    rows = [
        (f"{shared} {suffix_a}", f"{shared} {suffix_b}", suffix_b)
        for shared, suffix_a, suffix_b in (spaced, unspaced)
    ]
    texts_df = table("a STRING, b STRING, c STRING", rows)
    for overlap_score, disjoint_score in collect_rows(
        texts_df.select(
            fingerprint_similarity(winnow("a"), winnow("b")),
            fingerprint_similarity(winnow("a"), winnow("c")),
        )
    ):
        assert 0.3 < overlap_score < 0.37 and disjoint_score == 0
