"""Candidate entity spans in lines of text, and their span-level features."""

import re
import zlib
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from strayfinder.llm.arrays import lengths_to_offsets, offsets_to_row_indices, mix64

# An entity has at most this many tokens, stays within one line, and contains a token matching ANCHOR.
MAX_ENTITY_TOKENS = 15
FEATURE_BITS = 17

TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
ANCHOR = rf"[0-9@]|\b(?:dot|DOT|{'|'.join(TITLES)})\b"

_TOKEN = re.compile(r"[^\W_]+|\S")
_ANCHOR = re.compile(ANCHOR)
_SEQUENCE_BASE = np.uint64(0x100000001B3)
# Pad both ends of each line so that context features can index past its boundaries.
_PADDING_TOKENS = 3


class Segments:
    """Tokenized lines, padded and concatenated into flat arrays. A token is an alphanumeric run or a single symbol."""

    def __init__(self, lines: Sequence[str]):
        padding = [(-2, -1, *_token_features(""))] * _PADDING_TOKENS
        tokens = []
        counts = []
        for line in lines:
            line_tokens = [
                (*match.span(), *_token_features(match[0]))
                for match in _TOKEN.finditer(line)
            ]
            tokens.append(np.array(padding + line_tokens + padding, np.int64))
            counts.append(len(line_tokens) + 2 * _PADDING_TOKENS)
        self.offsets = lengths_to_offsets(counts)
        self.lines = offsets_to_row_indices(self.offsets)
        table = np.ascontiguousarray(np.concatenate(tokens).T)
        self.starts, self.ends = table[:2]
        self._words, self._shapes, self._classes, *stats = table[2:].view(np.uint64)
        self._glued = (self.starts == np.roll(self.ends, 1)).astype(np.uint64)
        prefix_sums = [
            lengths_to_offsets(column).view(np.uint64)
            for column in (*stats, self._glued, self.starts < 0)
        ]
        (
            self._digits,
            self._spelled,
            self._ats,
            self._dots,
            self._anchors,
            self._joints,
            self._blanks,
        ) = prefix_sums

        indices = np.arange(len(self.starts))
        is_cue = (stats[0] + stats[1] > 0) | (self.starts < 0)
        self._cue_before = np.roll(
            np.maximum.accumulate(np.where(is_cue, indices, 0)), 1
        )

    def candidates(self, length: int) -> np.ndarray:
        """Return the start token index of every candidate entity span of ``length`` tokens."""
        has_anchor = self._anchors[length:] > self._anchors[:-length]
        return np.flatnonzero(
            has_anchor & (self._blanks[length:] == self._blanks[:-length])
        )

    def features(self, start: np.ndarray, length: int) -> np.ndarray:
        """Return one row of hashed features per span, covering its shape, counts, boundary tokens and context."""
        end = start + length
        last = start + length - 1
        cue = self._cue_before[start]
        words = self._words
        shapes = self._shapes
        classes = self._classes
        adjacent = self._glued
        num_digits, num_alpha, num_ats, num_dots, num_adjacent = (
            sums[end] - sums[start]
            for sums in (
                self._digits,
                self._spelled,
                self._ats,
                self._dots,
                self._joints,
            )
        )
        shape_hash = shapes[start]
        class_hash = classes[start]
        for index in (start + step for step in range(1, length)):
            shape_hash = (
                shape_hash * _SEQUENCE_BASE + shapes[index] * 2 + adjacent[index]
            )
            class_hash = (
                class_hash * _SEQUENCE_BASE + classes[index] * 2 + adjacent[index]
            )
        num_tokens = np.full(len(start), length, np.uint64)
        templates = [
            [num_tokens * 0],
            [shape_hash],
            [class_hash],
            [num_tokens, num_adjacent],
            [num_digits, num_alpha],
            [np.minimum(num_digits, 24)],
            [num_alpha],
            [num_ats, num_dots],
            [shapes[start], shapes[last]],
            [words[start]],
            [words[last]],
            [shapes[start], adjacent[start + 1], words[start + 1]],
            [words[last - 1], adjacent[last], classes[last]],
            [classes[start - 1], adjacent[start], classes[start]],
            [
                classes[start - 2],
                adjacent[start - 1],
                classes[start - 1],
                adjacent[start],
            ],
            [classes[last], adjacent[end], classes[end]],
            [adjacent[end], classes[end], adjacent[end + 1], classes[end + 1]],
            [words[cue]],
            [words[cue], class_hash],
            [words[self._cue_before[cue]]],
            [words[end]],
        ]
        hashes = np.empty((len(start), len(templates)), np.uint64)
        for template_index, parts in enumerate(templates):
            hashes[:, template_index] = template_index + 1
            for part in parts:
                hashes[:, template_index] = (
                    hashes[:, template_index] * _SEQUENCE_BASE + part
                )
        return (mix64(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


@lru_cache(maxsize=1 << 16)
def _token_features(token: str) -> tuple[int, ...]:
    """Return a token's word, shape and class hashes, its digit count, and its alphabetic, at, dot and anchor flags."""
    word = token.lower()
    if token.isdigit():
        kind, shape = (
            "number",
            f"number {min(len(token), 20)} {token[0] == '0' and len(token) < 12}",
        )
    elif token.isalpha():
        kind = shape = (
            "title" if token.istitle() else "upper" if token.isupper() else "lower"
        )
    elif token.isalnum():
        kind, shape = (
            "mixed",
            f"mixed {min(len(token).bit_length(), 5)} {token[:2].isalpha() and token.isupper()}",
        )
    else:
        kind = shape = token
    hashes = (
        zlib.crc32(part.encode())
        for part in (word if token.isalpha() else shape, shape, kind)
    )
    flags = (
        token.isalpha(),
        word in ("at", "@"),
        word in ("dot", "."),
        bool(_ANCHOR.search(token)),
    )
    return (*hashes, sum(map(str.isdigit, token)), *flags)
