"""Language identification with a string kernel and kernel ridge regression.

Uses the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the number of distinct character
n-grams, up to a maximum length, that two texts share, normalized so that self-similarity is 1. Each text is compared
only with a fixed number of landmark texts (the Nyström method), and a one-vs-rest ridge regression per
language weights those similarities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    regexp_like,
    row_number,
    xxhash64,
)

from strayfinder.llm.arrays import lengths_to_offsets, pack, unpack
from strayfinder.llm.batches import map_column, map_partitions
from strayfinder.llm.expressions import text_or_empty
from strayfinder.operators.joins import lookup_join
from strayfinder.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3

# Number of hash bits per n-gram, which determines the size of the feature vector.
_NGRAM_HASH_BITS = 16
_HASH_FACTOR = np.uint32(0x9E3779B1)
_TEXTS_PER_PRODUCT = 256
_BYTES_PER_SLICE = 1_000_000
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class Landmarks:
    """Reference texts for the kernel approximation: the union of their n-grams and their normalized feature vectors."""

    grams: np.ndarray
    scaled: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray) -> "Landmarks":
        """Build landmarks from n-gram presence vectors."""
        ngrams = np.flatnonzero(features.any(axis=0))
        return cls(
            ngrams, np.ascontiguousarray((features[:, ngrams] / _norms(features)).T)
        )

    def kernel(self, features: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the feature vectors and the landmarks."""
        return (
            features.take(self.grams, axis=1).astype(np.float32)
            @ self.scaled
            / _norms(features)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one weight per landmark and language."""

    languages: list[str]
    landmarks: Landmarks
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        text_col: Column | str = "text",
        language_col: Column | str = "lang",
        texts_per_language: int = 1000,
        landmark_texts: int = 256,
        ridge: float = 0.01,
    ) -> "LanguageModel":
        """Train on at most ``texts_per_language`` distinct, untruncated texts per language, sampled by hash.

        Rows with no language or no letters are ignored, and duplicates count once. If no rows remain, the model
        predicts ``und`` for every text. The ``landmark_texts`` are selected round-robin across languages, so allow
        a few dozen per language. Only the landmarks (up to 256 kB each) and the regression sums are collected to
        the driver.
        """
        examples = materialize(
            _sample_features(training_df, text_col, language_col, texts_per_language)
        )
        languages = sorted(
            name for [name] in examples.filter("rank = 1").select("language").collect()
        )
        features = _unpack_features(
            examples.orderBy("rank", "language")
            .limit(landmark_texts)
            .toArrow()["spectrum"]
        )
        landmarks = Landmarks.of(features)
        if not languages:
            return cls(languages, landmarks, np.zeros((0, 0)))

        gram_matrix, targets = np.hsplit(
            _regression_sums(examples, landmarks, languages), [len(features)]
        )
        weights = np.linalg.lstsq(
            gram_matrix + ridge * landmarks.kernel(features), targets, rcond=1e-10
        )[0]
        return cls(languages, landmarks, weights)

    def predict(self, text_col: Column | str) -> Column:
        """Predict the ``language`` of the full text, with the regression estimate clipped to [0, 1] as its ``score``.

        Texts that are null or have no letters return ``und`` with score 0. Ties are broken by language name.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        result_type = "STRUCT<language: STRING, score: DOUBLE>"
        return map_column(
            text_or_empty(text_col),
            lambda texts: broadcast_model.value._predict(texts),
            result_type,
            _BYTES_PER_SLICE,
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        contains_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and contains_letter.any():
            kernel = np.vstack(
                [
                    self.landmarks.kernel(extract_ngram_features(block))
                    for block in _blocks(texts.filter(contains_letter))
                ]
            )
            estimates = kernel @ self.weights
            labels[contains_letter] = np.array(self.languages, object)[
                estimates.argmax(axis=1)
            ]
            scores[contains_letter] = estimates.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["language", "score"]
        )


def has_letter(text_col: Column | str) -> Column:
    """Return whether the text contains a letter in any script, which language identification requires."""
    return regexp_like(text_col, lit(_LETTER))


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return each text's hashed n-gram presence vector, after lowercasing and padding both ends with a space."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_starts = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << _NGRAM_HASH_BITS, lengths
    )
    # N-grams that cross a text boundary are written to a trailing sentinel slot and discarded.
    features = np.zeros((len(padded) << _NGRAM_HASH_BITS) + 1, bool)
    boundaries = lengths_to_offsets(lengths)[1:-1]
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[shift:]) * _HASH_FACTOR
        indices = row_starts[: len(hashes)] | hashes >> (32 - _NGRAM_HASH_BITS)
        for lookback in range(1, shift + 1):
            indices[boundaries - lookback] = len(features) - 1
        features[indices] = True
    return features[:-1].reshape(len(padded), -1)


def _sample_features(
    training_df: DataFrame,
    text_col: Column | str,
    language_col: Column | str,
    sample_size: int,
) -> DataFrame:
    """Return feature vectors for the ``sample_size`` texts with the lowest hashes in each language.

    An approximate distinct count sets each language's hash cutoff, so only slightly more rows than needed are shuffled.
    """
    rows = training_df.select(text_or_empty(text_col), language_col).toDF(
        "text", "language"
    )
    rows = rows.filter(col("language").isNotNull() & has_letter("text")).withColumn(
        "draw", xxhash64("text")
    )
    fraction = (1.3 * sample_size + 30) / approx_count_distinct("draw")
    fractions = materialize(rows.groupBy("language").agg(fraction.alias("share")))
    sample = lookup_join(rows, fractions, ["language"], "inner").filter(
        "draw / pow(2, 64) + 0.5 <= share"
    )
    sample = sample.dropDuplicates(["language", "draw"])
    sample = sample.select(
        "language",
        "draw",
        map_column(col("text"), _pack_features, "BINARY").alias("spectrum"),
    )
    rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    return sample.select("language", "spectrum", rank.alias("rank")).filter(
        col("rank") <= sample_size
    )


def _regression_sums(
    examples: DataFrame, landmarks: Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute ``[K'K | K'Y]`` from the example-landmark kernel matrix ``K`` and one-hot language labels ``Y``."""
    broadcast_landmarks = examples.sparkSession.sparkContext.broadcast(landmarks)
    shape = (landmarks.scaled.shape[1], landmarks.scaled.shape[1] + len(languages))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for block in (block for batch in batches for block in _blocks(batch)):
            kernel = broadcast_landmarks.value.kernel(
                _unpack_features(block["spectrum"])
            ).astype(np.float64)
            targets = block["language"].to_numpy(zero_copy_only=False)[
                :, None
            ] == np.array(languages, object)
            sums += kernel.T @ np.hstack([kernel, targets])
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": indices, "value": sums.ravel()[indices]})

    partial_sums = map_partitions(
        examples, compute_partial_sums, "cell BIGINT, value DOUBLE"
    )
    indices, totals = partial_sums.groupBy("cell").sum("value").toArrow().columns
    return np.bincount(
        indices.to_numpy(), totals.to_numpy(), shape[0] * shape[1]
    ).reshape(shape)


def _blocks(rows: pa.Array | pa.RecordBatch) -> Iterator:
    return (
        rows[start : start + _TEXTS_PER_PRODUCT]
        for start in range(0, len(rows), _TEXTS_PER_PRODUCT)
    )


def _norms(features: np.ndarray) -> np.ndarray:
    return np.sqrt(np.array([np.count_nonzero(row) for row in features], np.float32))[
        :, None
    ]


def _pack_features(texts: pa.Array) -> pa.Array:
    bits = np.vstack(
        [np.packbits(extract_ngram_features(block), axis=1) for block in _blocks(texts)]
    )
    return pack(bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1])


def _unpack_features(packed: pa.Array) -> np.ndarray:
    return (
        np.unpackbits(unpack(packed)[0]).view(bool).reshape(-1, 1 << _NGRAM_HASH_BITS)
    )
