"""Tests for the corpus pipeline, using synthetic documents with one test case per stage."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from strayfinder.llm.corpus import SCHEMAS, vocabulary_path
from strayfinder.llm.jobs import PACKING_TOKENIZER
from strayfinder.sources.versions import read_table
from tests.llm.texts import replace_random_words, make_random_text

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_consumes_previous_stage_output(spark, table, tmp_path):
    rng = random.Random(0)
    clean_texts = {doc_id: make_random_text(rng, 100) for doc_id in range(20)} | {
        20: make_random_text(rng, 20_000)
    }
    texts = {doc_id: f"{text}\nkalo minu" for doc_id, text in clean_texts.items()}
    texts |= {
        30: None,
        31: "12 345",
        32: clean_texts[3],
        33: replace_random_words(rng, clean_texts[4], 1),
        34: f"{clean_texts[5][:99]} a@b.example",
    }
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, None)
        for doc_id, text in texts.items()
    ]
    table(SCHEMAS["documents"], rows + rows[:1]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    chunks = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        .orderBy("start")
        .collect()
    )

    stage_dfs = [
        read_table(spark, tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == COLUMNS for df in stage_dfs)
    lang_filtered, line_deduped, doc_deduped, masked = (
        df.orderBy("doc_id").collect() for df in stage_dfs
    )
    assert (
        [row.doc_id for row in lang_filtered]
        == [row.doc_id for row in line_deduped]
        == [0, *clean_texts, 32, 33, 34]
    )
    assert [(row.doc_id, row.text) for row in doc_deduped] == [
        *clean_texts.items(),
        (34, texts[34]),
    ]
    assert [row.text for row in masked] == [
        *clean_texts.values(),
        f"{clean_texts[5][:99]} [EMAIL]",
    ]
    assert all(row.n_chars == len(row.text) for row in line_deduped + masked)
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER))
    for row in masked:
        token_ids = np.frombuffer(
            b"".join(chunk.token_ids for chunk in chunks if chunk.doc_id == row.doc_id),
            "<u4",
        )
        assert token_ids.tolist() == tokenizer.encode(
            row.text, add_special_tokens=False
        ).ids + [2]


def test_language_filter_on_unlabelled_data_drops_only_texts_without_letters(
    spark, table
):
    unlabelled_df = table(
        SCHEMAS["documents"],
        [(None, text, None, None, None) for text in ("words", "123", "", None)],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, unlabelled_df, "unused")
    assert [row.text for row in filtered_df.collect()] == ["words"]


def test_stages_handle_empty_input_and_preserve_extra_columns(spark, table):
    empty_df = table(
        f"{SCHEMAS['documents']}, n_lines STRING, score STRING, rest STRING, `a.b` STRING",
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, empty_df, "unused")
        assert result_df.collect() == [] and (
            name == "packing" or result_df.dtypes == empty_df.dtypes
        )
