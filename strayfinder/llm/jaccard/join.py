"""Distributed Jaccard self-join, sharded so that each candidate pair is compared in exactly one bounded-size task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    length,
    md5,
    octet_length,
    pmod,
    size,
    struct,
    unhex,
    xxhash64,
)

from strayfinder.functions.columns import quoted
from strayfinder.llm.arrays import unpack
from strayfinder.llm.batches import map_groups
from strayfinder.llm.expressions import text_or_empty
from strayfinder.llm.jaccard.divide_skip import InvertedIndex
from strayfinder.llm.jaccard.lists import build_text_profiles
from strayfinder.llm.links import (
    LINK_STATS_SCHEMA,
    LinkStats,
    distinct_contents,
    assign_clusters,
)
from strayfinder.operators.joins import lookup_join
from strayfinder.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
TEXTS_PER_SHARD = 512

# When sizing shards, every this many bytes of posting list IDs count as one additional text.
_LIST_BYTES_PER_TEXT = 16_000


def jaccard_clusters(
    documents: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    shard_texts: int = TEXTS_PER_SHARD,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row with its integer key, ``n_shingles``, ``n_links`` (the number of other rows linked
    to it) and ``component_id`` (the smallest key in its connected component). Other columns are ignored. Texts that
    are null or have no words are never linked. Repeated rows are treated like any other duplicates, and a null key
    is never considered the smallest.
    """
    clusters = _classes(
        documents, key_col, text_col, shingle_words, percent, shard_texts
    )
    return clusters.select(
        col("id").alias(key_col), "n_shingles", "n_links", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the row with the smallest key in each ``jaccard_clusters`` component, preserving all columns.

    Ties on the key are broken by lowest digest, then arbitrarily. Rows without words are always kept.
    """
    linked = _classes(
        documents, key_col, text_col, shingle_words, percent, TEXTS_PER_SHARD
    ).filter("n_links > 0")
    duplicate_keys = linked.groupBy("id", "digest", "is_first").count()
    duplicate_keys = materialize(
        duplicate_keys.filter("NOT is_first OR count > 1").drop("count")
    )
    rows = documents.select(
        struct("*").alias("row"), *_id_and_digest_columns(key_col, text_col)
    )
    deduplicated = lookup_join(
        rows, duplicate_keys, ["id", "digest"], "left_anti", null_matches=True
    )
    if not (tied_keys := duplicate_keys.filter("is_first")).isEmpty():
        tied_rows = lookup_join(
            rows, tied_keys, ["id", "digest"], "left_semi", null_matches=True
        )
        deduplicated = deduplicated.unionByName(
            tied_rows.dropDuplicates(["id", "digest"])
        )
    return deduplicated.select("row.*")


def _classes(
    documents: DataFrame,
    key_col: str,
    text_col: str,
    shingle_words: int,
    percent: int,
    shard_texts: int,
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    rows = documents.select(
        *_id_and_digest_columns(key_col, text_col),
        text_or_empty(quoted(text_col)).alias("text"),
    )
    members = materialize(
        rows.select("id", "digest", octet_length("text").alias("bytes"))
    )
    text_bytes = members.agg(F.sum("bytes")).first()[0] or 0
    profiles = build_text_profiles(rows.drop("id"), text_bytes, shingle_words, percent)
    contents = materialize(profiles.join(distinct_contents(members), "digest"))

    sharded = materialize(
        _assign_shards(contents.filter(size("prefix") > 0), shard_texts)
    )
    task_inputs = sharded.select(
        "shard", "node", "copies", "n_shingles", "lists", "weights"
    )
    task_inputs = task_inputs.join(
        _plan_search_tasks(sharded, shard_texts), "shard"
    ).withColumn("visits", expr("shard != host"))
    link_stats = map_groups(
        task_inputs,
        ["host", "turn"],
        lambda texts: _search_shard(texts, percent),
        LINK_STATS_SCHEMA,
    )
    clusters = assign_clusters(
        members, contents.select("digest", "node", "copies", "n_shingles"), link_stats
    )
    return clusters.fillna(0, ["n_shingles"])


def _id_and_digest_columns(key_col: str, text_col: str) -> list[Column]:
    digest = unhex(md5(text_or_empty(quoted(text_col))))
    return [col(quoted(key_col)).cast("long").alias("id"), digest.alias("digest")]


def _assign_shards(texts: DataFrame, shard_texts: int) -> DataFrame:
    """Assign a ``shard`` by MinHash (``home``), salting large groups to cap the expected ``load`` at ``shard_texts``."""
    group_sizes = texts.groupBy("home").agg(
        F.sum(1 + length("lists") / _LIST_BYTES_PER_TEXT).cast("long").alias("total")
    )
    num_shards = ceil(col("total") / shard_texts)
    shard = xxhash64("home", pmod(xxhash64("digest"), num_shards))
    return lookup_join(texts, group_sizes, ["home"]).withColumns(
        {"shard": shard, "load": ceil(col("total") / num_shards)}
    )


def _plan_search_tasks(sharded: DataFrame, shard_texts: int) -> DataFrame:
    """Map each ``shard`` to its search tasks, keyed by the indexed shard (``host``) and a task number (``turn``).

    Task 0 is the shard's self-join. When two shards share a prefix list, the smaller probes the index of the larger.
    Probe shards are spread over as many additional tasks as their total load requires.
    """
    shard_prefixes = sharded.select(
        struct("load", "shard").alias("rank"), explode("prefix").alias("list")
    ).distinct()
    pairs = (
        shard_prefixes.toDF("visitor", "list")
        .join(shard_prefixes.toDF("host", "list"), "list")
        .filter("visitor < host")
    )
    probes = materialize(
        pairs.selectExpr(
            "visitor.shard", "visitor.load", "host.shard AS host"
        ).distinct()
    )
    task_counts = probes.groupBy("host").agg(
        ceil(F.sum("load") / shard_texts).alias("turns")
    )
    probes = lookup_join(probes, task_counts, ["host"]).withColumn(
        "turn", expr("1 + pmod(xxhash64(shard), turns)")
    )
    cross_shard_tasks = probes.selectExpr(
        "explode(array(shard, host)) AS shard", "host", "turn"
    )
    return cross_shard_tasks.union(
        sharded.selectExpr("shard", "shard AS host", "0 AS turn")
    ).distinct()


def _search_shard(texts: pa.Table, percent: int) -> pa.Table:
    """Index the ``host`` shard, query it with each probe text, and return the link statistics.

    If there are no probe texts, self-join the shard by matching each text against the preceding ones.
    """
    texts = texts.sort_by("visits").combine_chunks()
    num_indexed = len(texts) - np.count_nonzero(texts["visits"].to_numpy())
    (list_ids, offsets), weights = unpack(texts["lists"], "u8"), unpack(
        texts["weights"], "u4"
    )[0].astype(np.int64)
    sizes = texts["n_shingles"].to_numpy()
    # Use the tighter of two lower bounds on overlap: from the text's own size, and from the smallest indexed text.
    min_overlaps = np.maximum(
        -(-percent * sizes // 100),
        -(-percent * (sizes + sizes[:num_indexed].min()) // (100 + percent)),
    )

    index = InvertedIndex(list_ids[: offsets[num_indexed]], offsets[: num_indexed + 1])
    link_stats = LinkStats(texts["node"], texts["copies"].to_numpy())
    for query in range(num_indexed, len(texts)) or range(1, num_indexed):
        query_slice = slice(offsets[query], offsets[query + 1])
        matches, overlaps = index.search(
            list_ids[query_slice],
            weights[query_slice],
            int(min_overlaps[query]),
            min(query, num_indexed),
        )
        matches = matches[
            100 * overlaps >= percent * (sizes[query] + sizes[matches] - overlaps)
        ]
        link_stats.add(np.full(len(matches), query), matches)
    return link_stats.rows()
