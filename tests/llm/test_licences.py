"""Tests for matching texts to known licences. All copyright holders are fictitious."""

import textwrap
from importlib import resources
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from strayfinder.llm.corpus import load
from strayfinder.llm.jobs import licence_scan
from strayfinder.llm.licences.canonical import canonical_text
from strayfinder.llm.licences.catalogue import (
    built_in_licences,
    build_catalogue,
    read_licences,
)
from strayfinder.llm.licences.scan import scan_licences
from tests.comparing import assert_rows, collect_rows, sample_data_dir
from tests.llm.texts import EDGE_CASE_TEXTS

# Debian-based distributions install the official texts of the long licences under these file names.
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
LONG_LICENCES = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
}


def get_licence_body(licence):
    text = (
        resources.files("strayfinder.llm.licences")
        .joinpath("texts", f"{licence}.txt")
        .read_text()
    )
    return text.split("\n\n", 2)[2]


def test_canonical_text_normalizes_wording_and_strips_boilerplate(documents):
    cases = {
        "The LICENCE, whilst “authorised” & sub-licenced": "thelicensewhileauthorizedandsublicensed",
        " * Copyright (c) 2021 Jane Roe\n * kept": "kept",
        "© Example Ltd\r\nAll rights reserved.\r\nkept": "kept",
        "the above\ncopyright notice": "theabovecopyrightnotice",
        "1. first\n (b) second\n(c) third, see 2.": "firstsecondthirdsee2",
        "the copyright\n   owner": "thecopyrightholder",
    }
    assert_rows(
        documents(list(cases)).select("text", canonical_text(col("text"))),
        cases.items(),
    )


@pytest.mark.parametrize("broadcast_digests", [0, 200_000])
def test_matches_reformatted_licences_but_not_modified_terms(
    spark, documents, broadcast_digests
):
    cases = [
        (
            "Copyright 2020 Jane Roe\n"
            + textwrap.indent(textwrap.fill(get_licence_body("MIT"), 50), "# "),
            "MIT",
            [],
        ),
        (
            "MIT Licence\n\n"
            + get_licence_body("MIT").upper().replace("SUBLICENSE", "sub-licence"),
            "MIT",
            [],
        ),
        (
            get_licence_body("BSD-3-Clause")
            .replace("1.", "*")
            .replace("COPYRIGHT HOLDER ", "COPYRIGHT OWNER "),
            "BSD-3-Clause",
            [],
        ),
        (get_licence_body("BSD-2-Clause"), "BSD-2-Clause", []),
        (
            get_licence_body("MIT").replace("without restriction", "with restriction"),
            None,
            [],
        ),
        (
            get_licence_body("MIT") + "The Software shall not be used on Sundays.",
            None,
            [],
        ),
        (
            "word " * 100_000
            + "\n// SPDX-License-Identifier: MPL-2.0"
            + "\nLicense: ISC" * 2,
            None,
            ["ISC", "MPL-2.0"],
        ),
        ("It is not released under the MIT License.", None, []),
        *((text, None, []) for text in EDGE_CASE_TEXTS),
    ]
    input_df = documents([text for text, _, _ in cases])
    result_df = scan_licences(
        input_df, built_in_licences(spark), broadcast_digests=broadcast_digests
    )
    assert_rows(
        result_df.drop("canonical_sha256"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)],
    )


@pytest.mark.skipif(
    not all((SYSTEM_LICENCES_DIR / name).exists() for name in LONG_LICENCES),
    reason="needs the published texts",
)
def test_matches_reformatted_long_licences_but_not_modified_terms(spark, documents):
    cases = []
    for name, licence in LONG_LICENCES.items():
        text = (SYSTEM_LICENCES_DIR / name).read_text()
        reformatted = textwrap.indent(
            text.replace("License", "Licence").upper(), " * "
        ).replace("\n", "\r\n")
        cases += [(text, licence), (f"Copyright 2020 Jane Roe\n{reformatted}", licence)]
        cases += [
            (text.partition("END OF TERMS")[0], licence),
            (text.replace(" not ", " "), None),
        ]
    result_df = scan_licences(
        documents([text for text, _ in cases]), built_in_licences(spark)
    )
    assert_rows(
        result_df.select("doc_id", "licence"),
        [(doc_id, case[1]) for doc_id, case in enumerate(cases)],
    )


def test_only_appendix_after_terms_is_optional(table, documents):
    parts = [
        "Do as you like.",
        "Keep this note.",
        "END OF TERMS AND CONDITIONS",
        "How to apply it:",
        "copy it.",
    ]
    catalogue_df = build_catalogue(
        table(
            "licence STRING, text STRING", [("Own", "\n".join(parts)), ("Null", None)]
        )
    )
    result_df = scan_licences(
        documents([" ".join(parts[:count]) for count in range(6)]), catalogue_df
    )
    assert_rows(
        result_df.select("doc_id", "licence"),
        enumerate([None, None, "Own", "Own", None, "Own"]),
    )


def test_custom_catalogue_handles_ties_and_duplicate_rows(
    spark, table, documents, tmp_path
):
    for name, text in {
        "Own-B": "Do as you like.",
        "Own-A": "do as you LIKE",
        "Blank": " ",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalogue_df = read_licences(spark, str(tmp_path)).union(
        table("licence STRING, digest STRING", [("Null", None)])
    )
    result_df = scan_licences(
        documents(["Do as you like!"] * 3 + [""], [1, 1, None, 2]), catalogue_df
    )
    assert_rows(
        result_df.select("doc_id", "licence"),
        [(1, "Own-A"), (None, "Own-A"), (2, None)],
    )
    assert scan_licences(documents([]), catalogue_df).collect() == []


def test_report_finds_sample_notices_without_python_udfs(spark, capsys):
    data_dir = sample_data_dir("sf0.01")
    report_df = licence_scan(spark, data_dir)
    texts = dict(
        collect_rows(load(spark, data_dir, "documents").select("doc_id", "text"))
    )
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if "Released under the MIT License." in text.split("\n")
    }
    assert expected_ids and expected_ids == {
        doc_id for doc_id, *_, notices in collect_rows(report_df) if "MIT" in notices
    }
    report_df.explain()
    assert "Python" not in capsys.readouterr().out
