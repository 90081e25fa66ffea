"""Read WARC files in parallel byte ranges, verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task therefore lists
every candidate record with the offset of its successor, and only candidates reachable from the start of the file are
kept. Pointer jumping finds them: first within each range, then across ranges in a logarithmic number of joins.
"""

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from strayfinder.llm.batches import (
    DEFAULT_SLICE_SIZE,
    map_partitions,
    shuffle_partitions,
)
from strayfinder.llm.warc.records import (
    ArchiveReader,
    InvalidRecordError,
    payload_digest,
)
from strayfinder.operators.joins import lookup_join
from strayfinder.sources.scratch import materialize

RANGE_BYTES = 4 * 1024 * 1024

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def read_archives(
    spark: SparkSession,
    folder: str,
    range_bytes: int = RANGE_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read every WARC record in a folder, with its file ``path``, byte ``offset`` and all ``headers``.

    ``payload`` is the content block without HTTP headers, and ``payload_digest`` is computed from it. The main WARC
    headers are also columns, null if missing: ``record_type``, ``record_id``, ``refers_to_id``, ``url``, ``page_id``.
    An invalid record fails the job if ``strict`` is set; otherwise the rest of that file is skipped.
    """
    files = materialize(
        spark.read.format("binaryFile")
        .load(folder)
        .selectExpr("_metadata.file_path path", "length")
    )
    max_size, num_ranges = (
        files.agg(F.max("length"), F.sum(ceil(col("length") / range_bytes)))
        .fillna(1)
        .first()
    )
    num_partitions = min(num_ranges, shuffle_partitions(files))
    ranges = files.withColumn(
        "offset", explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    )
    exits = map_partitions(
        ranges.repartition(num_partitions),
        lambda batches: _find_range_exits(batches, range_bytes),
        "path STRING, offset BIGINT, successor BIGINT",
    )
    starts = find_reachable_offsets(
        files.withColumn("offset", lit(0)), exits, math.ceil(max_size / range_bytes) - 1
    )
    records = map_partitions(
        starts.repartition(num_partitions),
        lambda batches: _read_range_records(batches, range_bytes, strict),
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )
    fields = {
        "record_type": "type",
        "record_id": "record-id",
        "refers_to_id": "refers-to",
        "url": "target-uri",
    }
    records = records.withColumns(
        {column: col("headers")[f"warc-{field}"] for column, field in fields.items()}
    )
    return records.withColumn(
        "page_id", col("headers")["warc-page-id"].try_cast("long")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``record_type`` and full payload size and digest of each response and revisit record.

    A revisit takes its size and digest from the response it references, and ``refers_to`` is that response's page ID.
    All three are null if the response is missing.
    """
    metadata = records.where("record_type IN ('response', 'revisit')").select(
        "page_id",
        "record_type",
        expr("if(record_type = 'revisit', refers_to_id, record_id) AS response_id"),
        expr(
            "struct(page_id, bigint(length(payload)) AS payload_bytes, payload_digest) AS own"
        ),
    )
    metadata = materialize(metadata)
    responses = metadata.where("record_type = 'response'")
    originals = responses.groupBy("response_id").agg(F.max("own").alias("original"))
    revisits = lookup_join(
        metadata.where("record_type = 'revisit'"), originals, ["response_id"]
    )
    resolved = responses.withColumn(
        "original", col("own").withField("page_id", lit(None))
    ).unionByName(revisits)
    return resolved.selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def find_reachable_offsets(
    starts: DataFrame, pointers: DataFrame, max_hops: int
) -> DataFrame:
    """Return each row of ``starts``, plus a copy for every ``offset`` in its ``path`` reachable within ``max_hops``.

    Each iteration follows the pointers from all offsets reached so far, then doubles the pointers' stride.
    """
    join_keys, reachable = ["path", "offset"], starts
    for _ in range(max_hops.bit_length()):
        pointers = materialize(pointers)
        successors = (
            reachable.join(pointers, join_keys)
            .drop("offset")
            .withColumnRenamed("successor", "offset")
        )
        reachable = materialize(reachable.unionByName(successors))
        pointers = pointers.toDF("path", "origin", "offset").join(pointers, join_keys)
        pointers = pointers.selectExpr("path", "origin AS offset", "successor")
    return reachable


def _find_range_exits(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the offset where each candidate's chain enters a later range, omitting chains that break or end first."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        end = split["offset"] + range_bytes
        with _open_archive(split) as archive:
            offsets, successors = (
                np.array([*archive.candidates(split["offset"], end)], np.int64)
                .reshape(-1, 2)
                .T
            )
        tails = np.where(
            np.isin(successors, offsets),
            np.searchsorted(offsets, successors),
            np.arange(len(offsets)),
        )
        while not np.array_equal(tails, tails[tails]):
            tails = tails[tails]
        exits = successors[tails]
        has_exit = (exits >= end) & (exits < split["length"])
        paths = pa.repeat(split["path"], has_exit.sum())
        yield pa.record_batch(
            {"path": paths, "offset": offsets[has_exit], "successor": exits[has_exit]}
        )


def _read_range_records(
    batches: Iterator[pa.RecordBatch], range_bytes: int, strict: bool
) -> Iterator[pa.RecordBatch]:
    """Read records from each verified start offset to the end of its range, yielding batches of bounded size."""
    rows, batch_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for row in _follow_chain(
            split, (split["offset"] // range_bytes + 1) * range_bytes, strict
        ):
            rows.append(row)
            batch_bytes += len(row["payload"]) + sum(map(len, row["headers"].values()))
            if batch_bytes >= DEFAULT_SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _follow_chain(split: dict, end: int, strict: bool) -> Iterator[dict]:
    path, offset = split["path"], split["offset"]
    with _open_archive(split) as archive:
        while offset < min(end, archive.size):
            try:
                headers, block, next_offset = archive.record(offset)
            except InvalidRecordError as error:
                if strict:
                    raise InvalidRecordError(
                        f"{path} is broken at byte {offset}: {error}"
                    ) from error
                return
            is_http = headers.get("content-type", "").startswith("application/http")
            payload = block.partition(b"\r\n\r\n")[2] if is_http else block
            yield dict(
                zip(
                    _RECORD_SCHEMA.names,
                    (path, offset, headers, payload, payload_digest(payload)),
                )
            )
            offset = next_offset


@contextmanager
def _open_archive(file: dict) -> Iterator[ArchiveReader]:
    file_system, path = FileSystem.from_uri(file["path"])
    with io.BufferedReader(file_system.open_input_file(path), 1 << 20) as stream:
        yield ArchiveReader(stream, file["length"])
