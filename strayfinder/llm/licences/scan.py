"""Match documents against a catalogue of known licences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    col,
    collect_set,
    concat,
    lit,
    posexplode,
    split,
    transform,
    when,
)

from strayfinder.functions.columns import quoted
from strayfinder.llm.expressions import text_or_empty
from strayfinder.llm.licences.canonical import canonical_digest
from strayfinder.operators.joins import salted_join
from strayfinder.sources.scratch import materialize

# Broadcast catalogues of up to this many digests (about 20 MB). Larger catalogues use a shuffle join.
MAX_BROADCAST_DIGESTS = 200_000


def scan_licences(
    documents: DataFrame,
    catalogue: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    broadcast_digests: int = MAX_BROADCAST_DIGESTS,
) -> DataFrame:
    """Match each full text, and each of its full lines, against a ``catalogue`` of ``licence`` and ``digest``.

    Returns the key, the text's ``canonical_sha256``, the ``licence`` matching the full text (or null), and
    ``notices``, a sorted array of the licences matching individual lines. Other columns are ignored. Rows are
    deduplicated by key (including null) and canonical text. Null and empty texts never match. If several licences
    share a canonical text, the one whose name sorts first is used.
    """
    lookup_df = catalogue.filter(col("digest") != canonical_digest(lit("")))
    lookup_df = materialize(
        lookup_df.groupBy("digest").agg(F.min("licence").alias("licence"))
    )

    texts_df = documents.select(quoted(key), text_or_empty(quoted(text))).toDF(
        "key", "text"
    )
    texts_df = texts_df.withColumn("canonical_sha256", canonical_digest(col("text")))
    digests = concat(
        array("canonical_sha256"), transform(split("text", "\n"), canonical_digest)
    )
    exploded_df = texts_df.select(
        "key", "canonical_sha256", posexplode(digests).alias("line", "digest")
    )
    if lookup_df.count() <= broadcast_digests:
        joined_df = exploded_df.join(broadcast(lookup_df), "digest", "left")
    else:
        joined_df = salted_join(materialize(exploded_df), lookup_df, ["digest"])

    is_line = col("line") > 0
    result_df = joined_df.groupBy("key", "canonical_sha256").agg(
        F.min(when(~is_line, col("licence"))).alias("licence"),
        array_sort(collect_set(when(is_line, col("licence")))).alias("notices"),
    )
    return result_df.withColumnRenamed("key", key)
