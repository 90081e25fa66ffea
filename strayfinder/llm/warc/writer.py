"""Write pages to WARC files with deduplicated payloads."""

import base64
import datetime as dt
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    to_json,
    unhex,
    when,
)

from strayfinder.functions.columns import quoted
from strayfinder.llm.batches import map_partitions, slices
from strayfinder.llm.warc.records import serialize_record
from strayfinder.operators.joins import lookup_join
from strayfinder.sources.files import OwnedFolder, qualify_path, join_path, write_text
from strayfinder.sources.scratch import materialize

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
) -> None:
    """Write one record per row to a new folder, one WARC file per partition, uncompressed if ``gzip_level`` is None.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest integer key becomes the
    response record and the others become revisit records referencing it. Null keys sort lowest, and ties are broken
    by a hash of the URL. The key is stored as ``WARC-Page-ID``; extra columns are ignored. Null HTML is written as
    empty, and a null URL as ``about:blank``. Exact duplicate rows produce exact duplicate records. A ``_SUCCESS``
    file marks the folder as complete.
    """
    spark = pages.sparkSession
    df = pages.select(
        col(quoted(key_col)).cast("long").alias("page_id"),
        coalesce(make_valid_utf8(quoted(url_col)), lit("about:blank")).alias("url"),
        coalesce(quoted(html_col), lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha1("payload")))
    df = df.withColumn("record_id", F.md5(to_json(struct("page_id", "url", "digest"))))

    metadata = materialize(df.select("digest", "page_id", "record_id"))
    originals = metadata.groupBy("digest").agg(
        F.max(struct("page_id", "record_id"))["record_id"].alias("original")
    )
    is_revisit = (col("original") != col("record_id")) & (
        length("payload") >= min_revisit_bytes
    )
    records = lookup_join(df, originals, ["digest"], skew_of=metadata)
    records = records.withColumn("original", when(is_revisit, col("original")))

    uri = qualify_path(spark, OwnedFolder(spark, folder).path)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    paths = map_partitions(
        records,
        lambda batches: _write_archive(batches, uri, date, gzip_level),
        "path STRING",
    )
    paths.write.format("noop").mode("append").save()
    write_text(spark, join_path(folder, "_SUCCESS"), "")


def _write_archive(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    date: str,
    gzip_level: int | None,
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temp file and rename it, so task retries overwrite rather than duplicate output."""
    pages = (
        page
        for batch in batches
        for rows in slices(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    if not (first_page := next(pages, None)):
        return
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc" + (
        "" if gzip_level is None else ".gz"
    )
    temp_path = join_path(folder, f".{file_name}.{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for page in itertools.chain([first_page], pages):
            record = _build_record(page, date)
            stream.write(
                record if gzip_level is None else _gzip_member(record, gzip_level)
            )
    file_system.move(temp_path, join_path(folder, file_name))
    yield pa.record_batch({"path": [join_path(folder_uri, file_name)]})


def _build_record(page: dict, date: str) -> bytes:
    original_id = page["original"]
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": _urn(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), page["url"]
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(page["digest"]).decode(),
        "WARC-Profile": original_id and _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original_id and _urn(original_id),
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields,
        _HTTP_HEAD % len(page["payload"]) + (b"" if original_id else page["payload"]),
    )


def _gzip_member(record: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=31)
    return compressor.compress(record) + compressor.flush()


def _urn(md5: str) -> str:
    return f"<{uuid.UUID(md5, version=3).urn}>"
