"""Tests for language identification on the sample documents and two synthetic languages."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa

from strayfinder.llm.corpus import load
from strayfinder.llm.jobs import language_predictions
from strayfinder.llm.language import Landmarks, LanguageModel, extract_ngram_features
from tests.comparing import assert_rows, collect_rows, sample_data_dir
from tests.llm.texts import make_random_text

SYLLABLES = {"aa": "ka lo mi nu pe ra", "bb": "zy ox ul ka ef ij"}
LABELLED_SCHEMA = "text STRING, lang STRING"


def make_labelled_rows(rows_per_language):
    rng = random.Random(0)
    return [
        (make_random_text(rng, rng.randint(2, 40), SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(rows_per_language)
    ]


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["abcab", "", "Bca é", "x"]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {text[i : i + size] for size in (1, 2, 3) for i in range(len(text) - size + 1)}
        for text in padded
    ]
    expected = [
        [len(left & right) / math.sqrt(len(left) * len(right)) for right in ngrams]
        for left in ngrams
    ]
    features = extract_ngram_features(pa.array(texts))
    assert np.allclose(Landmarks.of(features).kernel(features), expected)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(table):
    rows = make_labelled_rows(10)
    model = LanguageModel.fit(
        table(
            LABELLED_SCHEMA, rows * 2 + [(None, "aa"), ("123", "cc"), ("zyox", None)]
        ),
        ridge=0.5,
    )
    features = extract_ngram_features(pa.array([text for text, _ in rows]))
    kernel = Landmarks.of(features).kernel(features)
    targets = np.repeat(np.eye(2), 10, axis=0)
    expected = kernel @ np.linalg.solve(kernel + 0.5 * np.eye(20), targets)
    assert model.languages == ["aa", "bb"]
    assert np.allclose(
        model.landmarks.kernel(features) @ model.weights, expected, atol=1e-4
    )


def test_predict_handles_edge_cases_and_does_not_truncate_long_texts(table, documents):
    rng = random.Random(1)
    model = LanguageModel.fit(
        table(LABELLED_SCHEMA, make_labelled_rows(200)),
        texts_per_language=50,
        landmark_texts=20,
    )
    text_with_bb_suffix = "ka " * 100_000 + make_random_text(rng, 200, SYLLABLES["bb"])
    texts = [None, "", " 12 + 3 🙂", text_with_bb_suffix, "kalo minu pera", "情報理論"]
    predictions_df = (
        documents(texts)
        .select("doc_id", model.predict("text").alias("result"))
        .select("doc_id", "result.*")
    )
    _, languages, scores = zip(*sorted(collect_rows(predictions_df)))
    assert languages[:5] == (
        "und",
        "und",
        "und",
        "bb",
        "aa",
    ) and model.weights.shape == (20, 2)
    assert scores[:3] == (0, 0, 0) and min(scores[3:5]) > 0.5 and scores[5] < 0.2


def test_predicts_undetermined_without_training_data(table, documents):
    prediction = LanguageModel.fit(table(LABELLED_SCHEMA, [])).predict("text")
    assert_rows(documents(["words"]).select(prediction["language"]), [("und",)])
    assert documents([]).select(prediction).collect() == []


def test_accuracy_on_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    labels = dict(
        collect_rows(load(spark, data_dir, "documents").select("doc_id", "lang"))
    )
    report = collect_rows(language_predictions(spark, data_dir))
    assert len(report) == len(labels) and all(0 <= score <= 1 for *_, score in report)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in report
    )
    assert (
        np.mean(
            [labels[doc_id] == lang for doc_id, held_out, lang, _ in report if held_out]
        )
        > 0.98
    )
