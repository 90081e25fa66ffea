"""Tests for PII detection and masking. All addresses, numbers, names and credentials are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strayfinder.llm.corpus import load
from strayfinder.llm.jobs import personal_data_spans
from strayfinder.llm.personal_data.crf import SpanModel
from strayfinder.llm.personal_data.detection import (
    find_all_spans,
    default_model,
    find_personal_data,
    fit_model,
    mask_personal_data,
)
from strayfinder.llm.personal_data.examples import generate_synthetic_examples
from strayfinder.llm.personal_data.patterns import find_pattern_spans
from strayfinder.llm.personal_data.segments import (
    FEATURE_BITS,
    MAX_ENTITY_TOKENS,
    Segments,
)
from tests.comparing import assert_rows, collect_rows, sample_data_dir
from tests.llm.texts import EDGE_CASE_TEXTS


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "1",
    "255",
    "256",
    "0007",
    "x@y.z",
    "1.2.3",
    "4111" + "1" * 12,
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_optimized_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


@pytest.mark.parametrize("seed", range(5))
def test_decode_finds_highest_scoring_segmentation(seed):
    weights = (
        np.random.default_rng(seed)
        .normal(-0.1, 1, (1 << FEATURE_BITS, 2))
        .astype(np.float32)
    )
    line = "call 12-3 or Dr x 7"
    segments = Segments([line])
    span_scores = {
        (
            kind,
            segments.starts[first_token],
            segments.ends[first_token + length - 1],
        ): score
        for length in range(1, MAX_ENTITY_TOKENS + 1)
        for first_token in segments.candidates(length)
        for kind, score in zip(
            "ab",
            weights[segments.features(np.array([first_token]), length)[0]].sum(axis=0),
        )
    }

    def iter_segmentations(position):
        yield []
        for span in (span for span in span_scores if span[1] >= position):
            yield from ([span, *rest] for rest in iter_segmentations(span[2]))

    best_spans = max(
        iter_segmentations(0), key=lambda spans: sum(map(span_scores.get, spans))
    )
    assert (
        best_spans
        and [span for _, span in SpanModel(["a", "b"], weights).decode([line])]
        == best_spans
    )


def test_model_generalizes_to_unseen_lines():
    examples = generate_synthetic_examples(1000, seed=1)
    expected = {
        (line_idx, span)
        for line_idx, (_, spans) in enumerate(examples)
        for span in spans
    }
    predicted = set(default_model().decode([line for line, _ in examples]))
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Write to jane.roe [at] example [dot] org, please.",
            [("mailbox", "jane.roe [at] example [dot] org")],
        ),
        (
            "🙂\nYou can call (555) 010-9921 after six.",
            [("telephone", "(555) 010-9921")],
        ),
        (
            "Seen by Dr. Jane Roe with SSN 000-12-3456.",
            [("person", "Dr. Jane Roe"), ("ssn", "000-12-3456")],
        ),
        ('then token = "' + "0a1b2c3d" * 5 + '" was set', [("secret", "0a1b2c3d" * 5)]),
        ("paid by 4111 1111 1111 1111 today", [("card", "4111 1111 1111 1111")]),
        ("paid by 4111111111111112 today", [("account", "4111111111111112")]),
        ("ring +1 (555) 010-9921 now", [("phone", "+1 (555) 010-9921")]),
        ("Then 192.0.2.104 went, sadly quiet. Nobody knew", [("ip", "192.0.2.104")]),
        ("In 1999, version 2.0 cost $1,250.00 (see pages 120-135).", []),
    ],
)
def test_detects_entity_types_and_span_boundaries(text, expected):
    [spans] = find_all_spans(pa.array([text]), default_model())
    assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def test_span_offsets_are_correct_in_long_multiline_text():
    line = "é SSN 000-12-3456\n"
    spans, clean_text_spans = find_all_spans(
        pa.array([line * 12_000, "nothing"]), default_model()
    )
    assert (
        spans
        == [
            ("ssn", offset + 6, offset + 17)
            for offset in range(0, 12_000 * len(line), len(line))
        ]
        and clean_text_spans == []
    )


def test_masks_pii_and_preserves_clean_and_edge_case_texts(documents):
    long_text = "x" * 200_000 + "@ " + "7" * 200_000 + " word" * 50_000
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text + " a@b.example",
        "1.2.3.4@host.example and 10.0.0.1",
    ]
    masked_df = documents(texts).select("doc_id", mask_personal_data("text"))
    expected = [text or "" for text in texts[:-2]] + [
        long_text + " [EMAIL]",
        "[EMAIL] and [IP]",
    ]
    assert_rows(masked_df, enumerate(expected))
    assert documents([]).select(find_personal_data("text")).collect() == []


def test_fit_model_learns_custom_entity_type(table):
    rows = [
        (
            f"{prefix} AB-{number} ok",
            [{"kind": "badge", "start": 6, "end": 12}] if prefix == "badge" else None,
        )
        for prefix, number in itertools.product(["badge", "shelf"], range(100, 400))
    ]
    schema = (
        "text STRING, spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    )
    model = fit_model(table(schema, [*rows, (None, None)]), max_lines=500)
    assert model.decode(["shelf AB-999 ok", "badge AB-999 ok"]) == [
        (1, ("badge", 6, 12))
    ]
    assert fit_model(table(schema, [])).decode(["badge AB-999"]) == []


def test_report_includes_every_pattern_span(spark):
    data_dir = sample_data_dir("sf0.01")
    texts = dict(
        collect_rows(load(spark, data_dir, "documents").select("doc_id", "text"))
    )
    report = collect_rows(personal_data_spans(spark, data_dir))
    for doc_id, *counts, digest, spans in report:
        expected_spans = reference_pii_spans(texts[doc_id])
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and spans.startswith(serialized)
        assert bool(spans) == bool(
            expected_spans or re.search("[0-9]{16}|token", texts[doc_id])
        )
    assert len(report) == len(texts)
