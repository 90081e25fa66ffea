"""Detect and mask personal data in DataFrame text columns. Both operations are row-wise and need no shuffle."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from strayfinder.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from strayfinder.llm.batches import map_column, slices
from strayfinder.llm.expressions import text_or_empty
from strayfinder.llm.personal_data.crf import SpanModel
from strayfinder.llm.personal_data.examples import generate_synthetic_examples
from strayfinder.llm.personal_data.patterns import Span, find_pattern_spans
from strayfinder.llm.personal_data.segments import ANCHOR

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
# Decoding needs up to 1 KB of memory per byte of input in a batch.
_DECODE_BATCH_BYTES = 100_000


@cache
def default_model() -> SpanModel:
    """Train on synthetic data to detect account, host (IPv6), mailbox (obfuscated), person, secret, ssn, telephone."""
    return SpanModel.train(generate_synthetic_examples())


def fit_model(
    labelled_df: DataFrame,
    line: str = "text",
    spans: str = "spans",
    max_lines: int = 20_000,
) -> SpanModel:
    """Train on at most ``max_lines`` distinct labelled lines, sampled deterministically by hash.

    ``spans`` is an array of ``kind``, ``start`` and ``end`` structs. Null lines, arrays and spans are treated as empty.
    """
    df = (
        labelled_df.select(text_or_empty(line), spans)
        .toDF("line", "spans")
        .filter(col("line").rlike(ANCHOR))
    )
    sample = df.distinct().orderBy(xxhash64("line", "spans")).limit(max_lines).collect()
    return SpanModel.train(
        [
            (text, [Span(*span) for span in labels or [] if span and None not in span])
            for text, labels in sample
        ]
    )


def find_personal_data(text: Column | str, model: SpanModel | None = None) -> Column:
    """Return the ``kind``, ``start`` and ``end`` (in code points) of each span in the text. Null text has no spans.

    Regex matches come first, in the order email, ip, card, phone. Model predictions follow, sorted by kind and
    excluding those fully covered by regex matches. Spans of the same kind are sorted by start offset.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(
        model or default_model()
    )

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(find_all_spans(texts, broadcast_model.value), _SPANS)

    return map_column(
        text_or_empty(text),
        detect_batch,
        "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>",
    )


def mask_personal_data(text: Column | str, model: SpanModel | None = None) -> Column:
    """Replace each span with its kind, e.g. ``[EMAIL]``, merging overlapping spans. Null text is treated as empty."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(
        model or default_model()
    )

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _mask_spans,
                texts.to_pylist(),
                find_all_spans(texts, broadcast_model.value),
            ),
            pa.string(),
            size=len(texts),
        )

    return map_column(text_or_empty(text), mask_batch, "STRING")


def find_all_spans(texts: pa.Array, model: SpanModel) -> list[list[Span]]:
    """Return the spans in each text. Every span contains an ``ANCHOR`` match, so lines without one are skipped."""
    lines = pc.split_pattern(texts, "\n")
    row_offsets = lines.offsets.to_numpy()
    lines = lines.flatten()
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(lines, ANCHOR).to_numpy(zero_copy_only=False)
    )
    row_indices = offsets_to_row_indices(row_offsets)[candidate_indices]
    line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    char_offsets = (
        line_starts[candidate_indices] - line_starts[row_offsets[row_indices]]
    ).tolist()

    model_spans = {row: [] for row in row_indices.tolist()}
    for batch_slice in slices(
        lines := lines.take(candidate_indices), _DECODE_BATCH_BYTES
    ):
        for index_in_batch, (kind, start, end) in model.decode(
            lines[batch_slice].to_pylist()
        ):
            line = batch_slice.start + index_in_batch
            model_spans[row_indices[line]].append(
                Span(kind, start + char_offsets[line], end + char_offsets[line])
            )
    all_spans = [[]] * len(texts)
    for row, spans in model_spans.items():
        text = texts[row].as_py()
        pattern_spans, is_covered = find_pattern_spans(text), np.zeros(len(text), bool)
        for span in pattern_spans:
            is_covered[span.start : span.end] = True
        all_spans[row] = pattern_spans + sorted(
            span for span in spans if not is_covered[span.start : span.end].all()
        )
    return all_spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
