"""Tests for writing and reading WARC archives. All pages and corrupted archives are synthetic."""

import gzip
import random

import pytest

from strayfinder.llm.warc.reader import (
    find_reachable_offsets,
    read_archives,
    resolve_revisits,
)
from strayfinder.llm.warc.records import payload_digest, serialize_record
from strayfinder.llm.warc.writer import write_archives
from tests.comparing import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING, digest STRING"
DECOY_RECORD = serialize_record(
    {"WARC-Type": "response", "WARC-Page-ID": 999}, b"decoy"
)


def resource(block):
    return serialize_record({"WARC-Type": "resource"}, block)


@pytest.mark.parametrize("gzip_level", [None, 6])
def test_round_trip_preserves_pages_with_embedded_warc_records(
    spark, table, tmp_path, gzip_level
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        DECOY_RECORD.decode() * 200,
        make_random_text(rng, 4000),
        *(make_random_text(rng, 30) for _ in range(40)),
    ]
    pages = [
        (page_id, f"https://example.org/{page_id}", text, "extra")
        for page_id, text in enumerate(texts)
    ]
    archive_dir = str(tmp_path / "the archives")
    write_archives(
        table(PAGES_SCHEMA, pages).repartition(2), archive_dir, gzip_level=gzip_level
    )
    records_df = read_archives(spark, archive_dir, range_bytes=5000).select(
        "page_id", "url", "payload"
    )
    assert_rows(
        records_df, [(page_id, url, text.encode()) for page_id, url, text, _ in pages]
    )


def test_nested_gzip_members_are_not_parsed_as_records(spark, tmp_path):
    blocks = [b"first", gzip.compress(DECOY_RECORD) * 30, b"last"]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(resource(block), 0) for block in blocks)
    )
    records = (
        read_archives(spark, str(tmp_path), range_bytes=1000)
        .orderBy("offset")
        .collect()
    )
    assert [(record.record_type, record.payload) for record in records] == [
        ("resource", block) for block in blocks
    ]


def test_pointer_jumping_returns_only_offsets_reachable_from_start(table):
    pointers = [("a", offset, offset + 2) for offset in range(14)] + [("b", 1, 2)]
    starts_df = table("path STRING, offset BIGINT", [("a", 0), ("b", 0)])
    reachable_df = find_reachable_offsets(
        starts_df, table("path STRING, offset BIGINT, successor BIGINT", pointers), 7
    )
    assert_rows(
        reachable_df, [("b", 0)] + [("a", offset) for offset in range(0, 15, 2)]
    )


def test_truncated_record_raises_in_strict_mode_and_otherwise_stops_reading(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        resource(b"sound") + resource(DECOY_RECORD + b"and more")[:-6]
    )
    with pytest.raises(Exception, match="is broken at byte"):
        read_archives(spark, str(tmp_path)).collect()
    assert_rows(
        read_archives(spark, str(tmp_path), strict=False).select("payload"),
        [(b"sound",)],
    )


def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, table, tmp_path, without_broadcasts
):
    pages = [
        (page_id, "https://example.org/\r\nWARC-Type: x", "é hot", None)
        for page_id in range(1500)
    ]
    pages += [(-1, None, None, None), (-2, None, "", None), (None, None, "", None)] + [
        (-3, "u", "twice", None)
    ] * 2
    write_archives(table(PAGES_SCHEMA, pages), str(tmp_path / "all"))
    hot_metadata = (6, payload_digest("é hot".encode()))
    empty_metadata = (0, "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ")
    expected = [
        (page_id, *hot_metadata, "revisit", 1499) for page_id in range(1499)
    ] + [(1499, *hot_metadata, "response", None)]
    expected += [
        (-1, *empty_metadata, "response", None),
        (-2, *empty_metadata, "revisit", -1),
        (None, *empty_metadata, "revisit", -1),
    ]
    expected += [(-3, 5, payload_digest(b"twice"), "response", None)] * 2
    assert_rows(resolve_revisits(read_archives(spark, str(tmp_path / "all"))), expected)
    assert (
        b"".join(
            gzip.decompress(path.read_bytes()) for path in tmp_path.glob("all/*.gz")
        ).count(b" hot")
        == 1
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, table, tmp_path):
    pages_df = table(
        PAGES_SCHEMA,
        [
            (page_id, "u", html, None)
            for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
        ],
    )
    write_archives(pages_df, str(tmp_path / "new"), min_revisit_bytes=3)
    revisits_df = read_archives(spark, str(tmp_path / "new")).filter(
        "record_type = 'revisit'"
    )
    assert_rows(revisits_df.select("page_id", "payload"), [(2, b"")])


def test_writer_handles_empty_input_and_refuses_to_overwrite(spark, table, tmp_path):
    archive_dir = str(tmp_path / "none")
    write_archives(table(PAGES_SCHEMA, []), archive_dir)
    assert resolve_revisits(read_archives(spark, archive_dir)).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(table(PAGES_SCHEMA, []), archive_dir)
