"""Licence text canonicalization based on the SPDX licence matching guidelines."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace, sha2

# Maps spelling variants to their standard form. Applied after lowercasing and removing whitespace and punctuation.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "isation": "ization",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organise": "organize",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "utilise": "utilize",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"^[^\p{L}\p{N}(©\n]*+"
# Require a symbol, year or placeholder after "Copyright", since a wrapped line of prose can also start with the word.
_COPYRIGHT_LINE = r"(?:copyright[ \t:]*+(?:\(c\)|[©<\[{0-9])|©|\(c\)[ \t]*+[0-9]{4}).*+(?:\s*+all rights reserved)?"
_BULLET = r"\(?(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_IGNORED_AT_LINE_START = rf"(?md){_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_BULLET})"


def canonical_text(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list markers, keep letters and digits, and normalize spelling."""
    canonical = regexp_replace(lower(text), _IGNORED_AT_LINE_START, "")
    canonical = regexp_replace(canonical, r"[^a-z\p{L}\p{N}&]+", "")
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        canonical = replace(canonical, lit(variant), lit(standard))
    return canonical


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the canonicalized text as lowercase hex."""
    return sha2(canonical_text(text), 256)
