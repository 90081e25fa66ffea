"""Tests for full and incremental line-level deduplication."""

import random
import string
from collections import Counter

import pytest

from strayfinder.llm.line_dedup import LineRuns, drop_common_lines
from tests.comparing import assert_rows
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text


def key_of(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def reference_line_dedup(texts, corpus, min_documents):
    doc_counts = Counter(
        key
        for text in corpus
        for key in set(map(key_of, (text or "").split("\n")))
        if key
    )
    for lines in ((text or "").split("\n") for text in texts):
        retained_lines = [
            line for line in lines if doc_counts[key_of(line)] < min_documents
        ]
        yield "\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)


def test_drops_lines_at_or_above_document_frequency_threshold(
    documents, without_broadcasts
):
    rng = random.Random(0)
    texts = [
        f"{make_random_text(rng, 4)}\n\nHot line\n \nEND" for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    texts += ["ten\nnine\nnine"] * 9 + ["\t TEN\r\nend"]
    texts += ["Ärger", "ärger", " ten", "ÜBER\x0b", "Über"] * 5
    texts.append("hot line\nkept\n" * 30_000)
    cleaned_df = drop_common_lines(documents(texts))
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "n_dropped",
    ]
    expected = [
        (doc_id, *row, "extra")
        for doc_id, row in enumerate(reference_line_dedup(texts, texts, 10))
    ]
    assert_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped", "row"), expected
    )


def test_duplicate_rows_are_counted_once_and_preserved(documents):
    input_df = documents(
        ["a\nb"] * 3 + ["b\nc", "b\nd"], [1, 1, 1, None, None]
    ).withColumnRenamed("count", "n_lines")
    cleaned_df = drop_common_lines(input_df, min_documents=3, batches=1).select(
        "doc_id", "text", "n_lines"
    )
    assert_rows(cleaned_df, [(1, "a", 2)] * 3 + [(None, "c", 2), (None, "d", 2)])


def test_empty_input_returns_no_rows(documents):
    assert drop_common_lines(documents([]), batches=2).collect() == []


def test_incremental_dedup_preserves_counts_across_compaction_and_replays(
    spark, documents, tmp_path
):
    state_dir = str(tmp_path / "line runs")
    seen_texts = []
    run_counts = []
    for batch_id in range(4):
        texts = [f"each batch\nonly {batch_id}", f"twice\nagain {batch_id}", "twice"]
        seen_texts += texts
        batch_df = documents(texts, range(10 * batch_id, 10 * batch_id + 3))
        runs = LineRuns(spark, state_dir, min_documents=4, runs_per_level=2)
        for _ in range(1 + (batch_id == 2)):
            cleaned_df = runs.clean(batch_df).select("text", "n_lines", "n_dropped")
            assert_rows(cleaned_df, reference_line_dedup(texts, seen_texts, 4))
        run_counts.append([len(level) for level in runs.levels()])
    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1]]
    compacted_df = spark.read.parquet(f"{state_dir}/{runs.levels()[2][0]}")
    assert_rows(compacted_df.groupBy("documents").count(), [(4, 2), (1, 8)])
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
    with pytest.raises(ValueError, match="was begun with"):
        LineRuns(spark, state_dir, min_documents=5)
