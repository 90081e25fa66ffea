"""Catalogues of known licences. Each row holds a ``licence`` and the ``digest`` of one canonicalized text variant."""

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from strayfinder.llm.licences.canonical import canonical_digest

# Maps each SPDX identifier family to the names used for it in notices and to its versions.
_FAMILIES = {
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
    "Apache": (["Apache License", "Apache"], ["1.1", "2.0"]),
    "BSD-2-Clause": (["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"], []),
    "BSD-3-Clause": (["BSD 3-Clause", "3-Clause BSD", "New BSD"], []),
    "CC-BY": (["Creative Commons Attribution", "CC BY"], ["3.0", "4.0"]),
    "CC-BY-NC": (
        ["Creative Commons Attribution-NonCommercial", "CC BY-NC"],
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-ND": (
        ["Creative Commons Attribution-NonCommercial-NoDerivatives", "CC BY-NC-ND"],
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-SA": (
        ["Creative Commons Attribution-NonCommercial-ShareAlike", "CC BY-NC-SA"],
        ["3.0", "4.0"],
    ),
    "CC-BY-ND": (
        ["Creative Commons Attribution-NoDerivatives", "CC BY-ND"],
        ["3.0", "4.0"],
    ),
    "CC-BY-SA": (
        ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
        ["3.0", "4.0"],
    ),
    "CC0": (["Creative Commons Zero", "CC0"], ["1.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["2.0", "3.0"]),
    "ISC": (["ISC"], []),
    "LGPL": (["GNU Lesser General Public License", "GNU LGPL", "LGPL"], ["2.1", "3.0"]),
    "MIT": (["MIT"], []),
    "MPL": (["Mozilla Public License", "MPL"], ["1.1", "2.0"]),
}
_NOTICE_OPENINGS = [
    f"{subject} {verb} under {article}"
    for subject in ("", "This work is", "This project is", "This software is")
    for verb in ("licensed", "released", "distributed")
    for article in ("", "the", "a")
] + ["SPDX-License-Identifier:", "License:"]
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Text after this marker is an appendix on how to apply the licence, which many copies omit.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_TEXTS_TYPE = "ARRAY<STRUCT<licence: STRING, text: STRING>>"


def built_in_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of licences and common one-line notices.

    Short licences in ``texts`` are included with and without their title. Long licences are bundled only as digests,
    computed by ``read_licences`` from the published texts.
    """
    package = resources.files(__package__)
    full_texts = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for file in package.joinpath("texts").iterdir():
        text = file.read_text(encoding="utf-8")
        full_texts += [
            (file.name.removesuffix(".txt"), variant)
            for variant in (text, text.partition("\n")[2])
        ]
    notices = _create_texts_df(spark, _licence_names()).withColumn(
        "opening", explode(lit(_NOTICE_OPENINGS))
    )
    texts = _create_texts_df(spark, full_texts).union(
        notices.select("licence", concat_ws(" ", "opening", "text"))
    )
    long_digests = [
        line.split()
        for line in package.joinpath("long_digests.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ]
    return build_catalogue(texts).union(_create_texts_df(spark, long_digests))


def read_licences(spark: SparkSession, licence_dir: str) -> DataFrame:
    """Read a catalogue from a directory of text files, each named after its licence, such as the SPDX list."""
    files = spark.read.text(licence_dir, wholetext=True)
    name = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    return build_catalogue(
        files.select(name.alias("licence"), col("value").alias("text"))
    )


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Compute digests for rows of ``licence`` and ``text``, both with and without any appendix after the terms."""
    terms = substring_index("text", _END_OF_TERMS, 1)
    variants = array("text", terms, concat(terms, lit(_END_OF_TERMS)))
    variant = explode(
        when(col("text").contains(_END_OF_TERMS), variants).otherwise(array("text"))
    )
    variants_df = texts.select("licence", variant.alias("wording"))
    return variants_df.select(
        "licence", canonical_digest(col("wording")).alias("digest")
    )


def _licence_names() -> list[tuple[str, str]]:
    rows = []
    for family, (names, versions) in _FAMILIES.items():
        rows += [(family, name) for name in names if not versions]
        rows += [
            (f"{family}-{version}", f"{name} {prefix}{number}")
            for name in names
            for version in versions
            for number in sorted({version, version.removesuffix(".0")})
            for prefix in ("", "v", "version ")
        ]
    return rows + [
        (licence, f"{name} License") for licence, name in rows if "License" not in name
    ]


def _create_texts_df(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    rows_json = lit(
        json.dumps([{"licence": licence, "text": text} for licence, text in rows])
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(rows_json, _TEXTS_TYPE))
    )
