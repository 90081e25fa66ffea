"""Build the corpus's posting lists and profile each distinct text by the lists that contain it.

Shingles that occur in exactly the same texts, such as those of a shared passage, are merged into one list whose
*weight* is the shingle count. Shingles unique to one text are only counted. This reduces each text to a few weighted
lists, from which its exact overlap with any other text can be computed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strayfinder.llm.arrays import (
    count_pairs,
    lengths_to_offsets,
    is_run_start,
    pack,
    mix64,
    unpack,
)
from strayfinder.llm.batches import map_partitions, shuffle_partitions, slices
from strayfinder.llm.jaccard.shingles import shingle_sets

# Target bytes of text per task. Building the posting lists takes about ten times as much memory.
BUCKET_TEXT_BYTES = 12_000_000

# Records are shuffled in bundles, with one row per text slice, record kind and bucket. A posting is eight bytes:
# the low bits of the shingle hash (the high bits select the bucket) and the text's position in the slice.
_BUNDLE_SCHEMA = "bucket INT, kind STRING, first_text BIGINT, records BINARY"
_RECORDS = {
    "posting": np.dtype("u8"),
    "membership": np.dtype(
        [("text", "i8"), ("list", "u8"), ("length", "u4"), ("weight", "u4")]
    ),
    "text": np.dtype([("text", "i8"), ("size", "i8"), ("digest", "V16")]),
}
_POSITION_BITS = 16
_PROFILE_SCHEMA = "digest BINARY, n_shingles BIGINT, lists BINARY, weights BINARY, prefix ARRAY<BIGINT>, home BIGINT"

# Minimum sample count for a hot shingle, i.e. one whose posting list alone would fill about a tenth of a bucket.
_MIN_HOT_SAMPLE_COUNT = 16
_TEXT_BYTES_PER_HOT_POSTING = 64
_HOT_LENGTH = 2**32 - 1

Batches = Iterator[pa.RecordBatch]


def build_text_profiles(
    texts: DataFrame, text_bytes: int, shingle_words: int, percent: int
) -> DataFrame:
    """Build one profile per distinct text with words, from rows of a 16-byte ``digest`` and a ``text``.

    A profile holds ``n_shingles`` and the IDs (``lists``) and ``weights`` of the text's shared posting lists.
    ``prefix`` holds enough of the shortest lists that any two texts meeting the similarity threshold have one in
    common; it is empty if the text shares too few shingles to have a match. ``home`` is the MinHash of the lists,
    which is usually equal for similar texts.
    """
    buckets = max(shuffle_partitions(texts), math.ceil(text_bytes / BUCKET_TEXT_BYTES))
    hot_shingles = _find_hot_shingles(
        texts, text_bytes / buckets / _TEXT_BYTES_PER_HOT_POSTING, shingle_words
    )
    hot_shingles = texts.sparkSession.sparkContext.broadcast(hot_shingles)
    sorted_texts = texts.sortWithinPartitions("digest")
    postings = map_partitions(
        sorted_texts,
        lambda batches: _emit_postings(
            batches, shingle_words, hot_shingles.value, buckets
        ),
        _BUNDLE_SCHEMA,
    )
    by_shingle = postings.repartitionById(buckets, "bucket")
    memberships = map_partitions(
        by_shingle,
        lambda batches: _build_posting_lists(batches, buckets),
        _BUNDLE_SCHEMA,
    )
    by_text = memberships.repartitionById(buckets, "bucket")
    return map_partitions(
        by_text, lambda batches: _aggregate_profiles(batches, percent), _PROFILE_SCHEMA
    ).dropDuplicates(["digest"])


def _find_hot_shingles(
    texts: DataFrame, min_postings: float, shingle_words: int
) -> np.ndarray:
    """Return the sorted shingles estimated, by sampling, to occur in at least ``min_postings`` texts.

    There are at most about ten per bucket. They only affect how postings are routed, never the result.
    """

    def extract_shingles(batches: Batches) -> Batches:
        for rows in (
            batch[part] for batch in batches for part in slices(batch["text"])
        ):
            row_indices, hashes = shingle_sets(rows["text"], shingle_words)
            yield pa.record_batch(
                {
                    "digest": rows["digest"].take(row_indices),
                    "shingle": hashes.view(np.int64),
                }
            )

    sample = texts.sample(
        _MIN_HOT_SAMPLE_COUNT / max(min_postings, _MIN_HOT_SAMPLE_COUNT), seed=0
    )
    counts = (
        map_partitions(sample, extract_shingles, "digest BINARY, shingle BIGINT")
        .distinct()
        .groupBy("shingle")
        .count()
    )
    return np.sort(
        counts.filter(col("count") >= _MIN_HOT_SAMPLE_COUNT)
        .toArrow()["shingle"]
        .to_numpy()
        .view(np.uint64)
    )


def _emit_postings(
    batches: Batches, shingle_words: int, hot_shingles: np.ndarray, buckets: int
) -> Batches:
    """Route each posting to its shingle's bucket. To avoid skew, hot shingles emit membership records directly.

    Text IDs combine the partition ID with the digest's rank in the partition, so they are stable across task retries.
    """
    first_text_id = TaskContext.get().partitionId() << 32
    for rows in _distinct_slices(batches):
        row_indices, shingles = shingle_sets(rows["text"], shingle_words)
        nonempty_rows, sizes = np.unique_counts(row_indices)
        digests = unpack(rows["digest"], "V16")[0]
        is_hot = _isin_sorted(shingles, hot_shingles)
        yield _bundle_by_text(
            "text",
            buckets,
            text=first_text_id + nonempty_rows,
            size=sizes,
            digest=digests[nonempty_rows],
        )
        hot_memberships = {
            "text": first_text_id + row_indices[is_hot],
            "list": shingles[is_hot],
            "length": _HOT_LENGTH,
            "weight": 1,
        }
        yield _bundle_by_text("membership", buckets, **hot_memberships)
        postings = shingles << np.uint64(_POSITION_BITS) | row_indices.view(np.uint64)
        yield _bundle_records(
            "posting", postings[~is_hot], shingles[~is_hot], buckets, first_text_id
        )
        first_text_id += len(rows)


def _build_posting_lists(batches: Batches, buckets: int) -> Batches:
    """Build one bucket's posting lists and emit a membership record for each text in each list.

    A list's ID is a hash of its text IDs. Records other than postings pass through unchanged.
    """
    chunks = []
    for batch in batches:
        is_posting = pc.equal(batch["kind"], "posting")
        yield batch.filter(pc.invert(is_posting))
        postings, offsets = unpack(
            batch["records"].filter(is_posting), _RECORDS["posting"]
        )
        first_text_ids = np.repeat(
            batch["first_text"].filter(is_posting).to_numpy(), np.diff(offsets)
        )
        chunks.append(
            (
                postings >> np.uint64(_POSITION_BITS),
                first_text_ids + (postings.view(np.int64) & (1 << _POSITION_BITS) - 1),
            )
        )
    if not chunks:
        return
    shingles, text_ids = map(np.concatenate, zip(*chunks))
    chunks.clear()
    order = np.argsort(shingles)
    lengths = np.diff(np.flatnonzero(is_run_start(shingles[order])), append=len(order))
    text_ids = text_ids[order[np.repeat(lengths > 1, lengths)]]
    lengths = lengths[lengths > 1]
    list_ids = np.add.reduceat(mix64(text_ids), lengths_to_offsets(lengths)[:-1])

    list_ids, first_indices, list_indices = np.unique(
        list_ids, return_index=True, return_inverse=True
    )
    text_ids, text_indices = np.unique_inverse(text_ids)
    text_indices, list_indices, weights = count_pairs(
        text_indices, np.repeat(list_indices, lengths)
    )
    memberships = {
        "text": text_ids[text_indices],
        "list": list_ids[list_indices],
        "length": lengths[first_indices[list_indices]],
        "weight": weights,
    }
    yield _bundle_by_text("membership", buckets, **memberships)


def _aggregate_profiles(batches: Batches, percent: int) -> Batches:
    """Build profiles by summing each text's list weights across buckets, with lists ordered shortest first."""
    if not (batches := list(batches)):
        return
    bundles = pa.Table.from_batches(batches)
    texts, memberships = (
        unpack(
            bundles["records"].filter(pc.equal(bundles["kind"], kind)), _RECORDS[kind]
        )[0]
        for kind in ("text", "membership")
    )
    texts = texts[np.argsort(texts["text"])]
    memberships = memberships[
        np.lexsort((memberships["list"], memberships["length"], memberships["text"]))
    ]
    run_starts = np.flatnonzero(is_run_start(memberships["text"], memberships["list"]))
    text_indices = np.searchsorted(texts["text"], memberships["text"][run_starts])
    list_ids = memberships["list"][run_starts]
    weights = np.add.reduceat(memberships["weight"], run_starts).astype(np.uint32)

    # Prefix filter: include a list if it and the longer lists together could still reach the required overlap.
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    cumulative_weights = lengths_to_offsets(weights)
    in_prefix = (
        100 * (cumulative_weights[offsets[text_indices + 1]] - cumulative_weights[:-1])
        >= percent * texts["size"][text_indices]
    )
    has_prefix = in_prefix[offsets[text_indices]]
    minhash_scores = -np.log((mix64(list_ids) + 1.0) / 2**64) / weights
    profiles = {
        "digest": pack(texts["digest"], np.arange(len(texts) + 1)),
        "n_shingles": texts["size"].copy(),
        "lists": pack(list_ids[has_prefix], lengths_to_offsets(has_prefix)[offsets]),
        "weights": pack(weights[has_prefix], lengths_to_offsets(has_prefix)[offsets]),
        "prefix": pa.ListArray.from_arrays(
            lengths_to_offsets(in_prefix)[offsets], list_ids[in_prefix].view(np.int64)
        ),
        "home": np.append(
            list_ids[np.lexsort((minhash_scores, text_indices))].view(np.int64), 0
        )[offsets[:-1]],
    }
    yield pa.record_batch(profiles)


def _distinct_slices(batches: Batches) -> Batches:
    """Yield slices deduplicated by digest, keeping the first row for each. The input must be sorted by digest."""
    previous_digest = None
    for rows in (batch[part] for batch in batches for part in slices(batch["text"])):
        is_new = is_run_start(unpack(rows["digest"], "S16")[0])
        is_new[0], previous_digest = (
            rows["digest"][0].as_py() != previous_digest,
            rows["digest"][-1].as_py(),
        )
        yield from (
            pa.table(rows.filter(is_new)).to_batches(1 << _POSITION_BITS)
            if is_new.any()
            else []
        )


def _bundle_by_text(
    kind: str, buckets: int, **fields: np.ndarray | int
) -> pa.RecordBatch:
    """Build records from ``fields`` and bundle them into buckets by text ID hash."""
    records = np.empty(len(fields["text"]), _RECORDS[kind])
    for name, values in fields.items():
        records[name] = values
    return _bundle_records(kind, records, mix64(fields["text"]), buckets)


def _bundle_records(
    kind: str,
    records: np.ndarray,
    hashes: np.ndarray,
    buckets: int,
    first_text_id: int = 0,
) -> pa.RecordBatch:
    bucket_ids = (
        (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).astype(np.min_scalar_type(buckets))
    sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(sizes)
    bundles = {
        "bucket": nonempty_buckets.astype(np.int32),
        "kind": pa.repeat(kind, len(nonempty_buckets)),
        "first_text": pa.repeat(first_text_id, len(nonempty_buckets)),
        "records": pack(
            records[np.argsort(bucket_ids, kind="stable")],
            lengths_to_offsets(sizes[nonempty_buckets]),
        ),
    }
    return pa.record_batch(bundles)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
