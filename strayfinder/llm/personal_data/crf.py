"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

Each line is split into segments. A segment is either a single non-entity token, which scores 0, or a bounded-length
entity, scored by its kind's weights for its span-level features. A higher total score makes a segmentation more likely.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from strayfinder.llm.personal_data.patterns import Span
from strayfinder.llm.personal_data.segments import (
    FEATURE_BITS,
    MAX_ENTITY_TOKENS,
    Segments,
)

Example = tuple[str, Sequence[Span]]

_LENGTHS = range(1, MAX_ENTITY_TOKENS + 1)
_LINES_PER_BATCH = 100
_SEGMENTS_PER_CHUNK = 50_000


@dataclass(frozen=True)
class SpanModel:
    """A semi-Markov CRF with one weight per hashed feature and entity kind."""

    kinds: list[str]
    weights: np.ndarray

    @classmethod
    def train(
        cls, examples: Sequence[Example], epochs: int = 3, learning_rate: float = 0.4
    ) -> "SpanModel":
        """Maximize the conditional likelihood of labelled lines with AdaGrad. Non-candidate spans are ignored."""
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        weights = np.zeros((1 << FEATURE_BITS, len(kinds)), np.float32)
        squared_grad_sums = np.full_like(weights, 0.1)
        batch_starts = range(0, len(examples) if kinds else 0, _LINES_PER_BATCH)
        batches = [
            _TrainingBatch(examples[start : start + _LINES_PER_BATCH], kinds)
            for start in batch_starts
        ]
        for batch in batches * epochs:
            gradient = batch.gradient(weights[batch.used])
            squared_grad_sums[batch.used] += gradient**2
            weights[batch.used] += (
                learning_rate * gradient / np.sqrt(squared_grad_sums[batch.used])
            )
        return cls(kinds, weights)

    def decode(self, lines: Sequence[str]) -> list[tuple[int, Span]]:
        """Viterbi-decode each line and return its entities, in order, as (line index, span) pairs."""
        if not lines or not self.kinds:
            return []
        segments = Segments(lines)
        # best_scores[n] is the best score for the first n tokens; backpointers[n] is the last entity on that path.
        best_scores, backpointers = [0.0], [None]
        for end, start, kind, score in sorted(self._worthwhile(segments)):
            best_scores += best_scores[-1:] * (end + 1 - len(best_scores))
            backpointers += backpointers[-1:] * (end + 1 - len(backpointers))
            if best_scores[start] + score > best_scores[end]:
                best_scores[end], backpointers[end] = best_scores[start] + score, (
                    start,
                    end,
                    kind,
                )
        predictions, entity = [], backpointers[-1]
        while entity:
            start, end, kind = entity
            span = Span(
                self.kinds[kind],
                int(segments.starts[start]),
                int(segments.ends[end - 1]),
            )
            predictions.append((int(segments.lines[start]), span))
            entity = backpointers[start]
        return predictions[::-1]

    def _worthwhile(self, segments: Segments) -> list[tuple[int, int, int, float]]:
        """Return the segments whose best kind beats the non-entity score of 0. Only these can be on the best path."""
        positive_segments = []
        for length in _LENGTHS:
            candidates = segments.candidates(length)
            for chunk_start in range(0, len(candidates), _SEGMENTS_PER_CHUNK):
                starts = candidates[chunk_start : chunk_start + _SEGMENTS_PER_CHUNK]
                scores = self.weights[segments.features(starts, length).T].sum(axis=0)
                mask = scores.max(axis=1) > 0
                columns = (
                    starts[mask] + length,
                    starts[mask],
                    scores[mask].argmax(axis=1),
                    scores[mask].max(axis=1),
                )
                positive_segments += zip(*(column.tolist() for column in columns))
        return positive_segments


class _TrainingBatch:
    """Candidate segments, features and ground-truth labels for a mini-batch of lines."""

    def __init__(self, examples: Sequence[Example], kinds: list[str]):
        segments = Segments([line for line, _ in examples])
        candidates = [segments.candidates(length) for length in _LENGTHS]
        features = np.concatenate(
            [
                segments.features(starts, length)
                for starts, length in zip(candidates, _LENGTHS)
            ]
        )
        self.used, feature_indices = np.unique(features.T, return_inverse=True)
        self._features = feature_indices.astype(np.min_scalar_type(len(self.used)))
        starts = np.concatenate(candidates)
        self._length = np.repeat(_LENGTHS, list(map(len, candidates)))
        self._line = segments.lines[starts]
        self._first = starts - segments.offsets[self._line]
        self._shape = (
            len(examples),
            np.diff(segments.offsets).max(),
            MAX_ENTITY_TOKENS,
        )

        extents = (
            self._line,
            segments.starts[starts],
            segments.ends[starts + self._length - 1],
        )
        row_by_extent = {
            extent: row
            for row, extent in enumerate(zip(*(column.tolist() for column in extents)))
        }
        self._truth = np.zeros((len(starts), len(kinds)), np.int8)
        for line, (_, spans) in enumerate(examples):
            for kind, start, end in spans:
                if (line, start, end) in row_by_extent:
                    self._truth[row_by_extent[line, start, end], kinds.index(kind)] = 1

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return observed minus expected counts for the ``used`` features, using the forward-backward algorithm."""
        scores = weights[self._features].sum(axis=0, dtype=np.float64)
        span_scores = np.logaddexp.reduce(scores, axis=1)
        num_tokens = self._shape[1]
        ends = self._first + self._length
        forward = self._log_sums(ends, span_scores)
        backward = self._log_sums(num_tokens - self._first, span_scores)
        log_context = (
            forward[self._line, self._first]
            + backward[self._line, num_tokens - ends]
            - forward[self._line, -1]
        )
        errors = np.tile(
            (self._truth - np.exp(scores + log_context[:, None])).T, len(self._features)
        )
        return np.column_stack(
            [
                np.bincount(self._features.ravel(), error, len(weights))
                for error in errors
            ]
        )

    def _log_sums(self, ends: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the log partition function over the segmentations of the first n tokens, for each line and n."""
        num_lines, num_tokens, max_len = self._shape
        scores_by_end = np.full(self._shape, -np.inf)
        scores_by_end[self._line, ends - 1, max_len - self._length] = scores
        scores_by_end[:, :, -1] = np.logaddexp(scores_by_end[:, :, -1], 0)
        log_sums = np.zeros((num_lines, num_tokens + max_len))
        for i in range(num_tokens):
            log_sums[:, i + max_len] = np.logaddexp.reduce(
                log_sums[:, i : i + max_len] + scores_by_end[:, i], axis=1
            )
        return log_sums[:, max_len - 1 :]
