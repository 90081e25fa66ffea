"""Tests for the Jaccard similarity join, validated against brute-force comparison of shingle sets."""

import random

import numpy as np
import pytest

from strayfinder.llm.arrays import lengths_to_offsets
from strayfinder.llm.jaccard.divide_skip import InvertedIndex
from strayfinder.llm.jaccard.join import drop_near_duplicates, jaccard_clusters
from tests.comparing import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_connected_components,
    replace_random_words,
    make_random_text,
)


def reference_jaccard_clusters(texts, ids, shingle_size=5, percent=75):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized
    ]

    def is_similar(i, j):
        return shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= percent * len(shingle_sets[i] | shingle_sets[j])

    return [
        (id_, len(shingles), *row)
        for id_, shingles, row in zip(
            ids, shingle_sets, brute_force_connected_components(ids, is_similar)
        )
    ]


@pytest.mark.parametrize("block", [1, 7, 256])
def test_divide_skip_matches_full_posting_list_scan(block):
    rng = np.random.default_rng(block)
    incidence = rng.random((300, 40)) < rng.random(40) ** 3
    index = InvertedIndex(
        np.nonzero(incidence)[1] * 2, lengths_to_offsets(incidence.sum(axis=1)), block
    )
    for _ in range(200):
        terms = rng.choice(40, 12, replace=False)
        weights = rng.integers(1, 6, 13)
        min_overlap = rng.integers(1, 25)
        id_limit = rng.integers(1, 301)
        totals = incidence[:id_limit, terms] @ weights[:-1]
        matches, overlaps = index.search(
            np.append(terms * 2, rng.choice([-1, 11, 99])),
            weights,
            min_overlap,
            id_limit,
        )
        assert matches.tolist() == np.flatnonzero(totals >= min_overlap).tolist()
        assert overlaps.tolist() == totals[matches].tolist()


def test_clusters_match_brute_force_with_skewed_groups_and_shared_passages(documents):
    rng = random.Random(0)
    template = make_random_text(rng, 80)
    passage = make_random_text(rng, 30)
    long_text = make_random_text(rng, 5000)
    texts = [
        replace_random_words(rng, template, rng.randrange(4)) for _ in range(150)
    ] + [template.upper()] * 40
    texts += [
        f"{passage}\n{make_random_text(rng, rng.randrange(12))}" for _ in range(100)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "TWO words", "ärger", "Ärger"]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 100),
        replace_random_words(rng, long_text, 200),
    ]
    chain_words = make_random_text(rng, 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    ids = rng.sample(range(1000), len(texts))
    assert_rows(
        jaccard_clusters(documents(texts, ids), shard_texts=16),
        reference_jaccard_clusters(texts, ids),
    )


def test_custom_threshold_is_inclusive(documents, without_broadcasts):
    texts = ["a b c d e", "a b c", "p q r s t u", "p q r", "x y", "x y x y x"]
    clusters_df = jaccard_clusters(documents(texts), shingle_words=2, percent=50)
    assert_rows(
        clusters_df,
        [
            (0, 4, 1, 0),
            (1, 2, 1, 0),
            (2, 5, 0, 2),
            (3, 2, 0, 3),
            (4, 1, 1, 4),
            (5, 2, 1, 4),
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(documents):
    rng = random.Random(1)
    text = make_random_text(rng, 100)
    other_text = make_random_text(rng, 100)
    rows = [(5, text), (5, text), (None, text), (9, replace_random_words(rng, text, 1))]
    rows += [(9, other_text), (None, "alone"), (1, None), (2, "")]
    input_df = documents([text for _, text in rows], [id_ for id_, _ in rows])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), [(5, text), *rows[4:]])


def test_empty_input_returns_no_rows(documents):
    assert jaccard_clusters(documents([])).collect() == []
