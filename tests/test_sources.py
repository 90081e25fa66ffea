"""Tests for versioned and keyed tables, scratch storage, CSV I/O, the extract cache and JDBC sources."""

import datetime as dt
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull, spark_partition_id

from strayfinder.sources import versions
from strayfinder.sources.cache import get_or_build_extract
from strayfinder.sources.csv_files import acquire_csv, read_csv, write_csv
from strayfinder.sources.database import (
    JDBC_CONF_PREFIX,
    read_query,
    write_database_table,
)
from strayfinder.sources.deliveries import content_digest
from strayfinder.sources.files import glob
from strayfinder.sources.journal import Journal
from strayfinder.sources.keyed_table import KeyedTable
from strayfinder.sources.scratch import materialize, scratch_scope, get_shared_dir
from strayfinder.sources.versions import (
    append_idempotent,
    list_committed_versions,
    read_append_only_table,
    read_table,
    write_table,
)
from tests.comparing import assert_rows
from tests.faults import undo_last_commit


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


@pytest.fixture
def database(spark):
    """Yield the name of an in-memory Derby database embedded in the Spark JVM (no server or port needed)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    spark.conf.set(JDBC_CONF_PREFIX + "url", "jdbc:derby:memory:{database};create=true")
    yield "shop"
    spark.conf.unset(JDBC_CONF_PREFIX + "url")


def test_failed_overwrite_leaves_previous_version_readable(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path)
    initial_df = write_table(spark.range(3), tmp_path)
    with pytest.raises(PySparkException):
        write_table(initial_df.selectExpr("1 div id AS id"), tmp_path)
    assert_rows(read_table(spark, tmp_path), zip([0, 1, 2]))
    write_table(initial_df.selectExpr("id + 10 AS id"), tmp_path)
    assert_rows(read_table(spark, tmp_path), zip([10, 11, 12]))


def test_append_is_idempotent_without_listing_other_batches(
    spark, tmp_path, monkeypatch
):
    patterns = []
    monkeypatch.setattr(
        versions,
        "glob",
        lambda session, pattern: patterns.append(pattern) or glob(session, pattern),
    )
    for batch_id in ("monday", "tuesday", "monday"):
        patterns.clear()
        append_idempotent(spark.range(2), tmp_path, batch_id)
        assert patterns and all(
            pattern.startswith(f"{tmp_path}/{batch_id}/") for pattern in patterns
        )
    assert read_append_only_table(spark, tmp_path, "id BIGINT").count() == 4
    with pytest.raises(ValueError, match="letters"):
        append_idempotent(spark.range(2), tmp_path, "../elsewhere")


@pytest.mark.parametrize("compact_after", [2, 16])
def test_keyed_table_handles_upserts_deletes_and_replays(
    spark, table, tmp_path, compact_after
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "key STRING, n INT", ["key"], "key", compact_after
    )
    batches = [
        ("a", [("x", 1), ("y", 1), (None, 1), ("never", None)]),
        ("b", [("x", 2), ("y", None)]),
        ("c", [(None, 3), ("z", 3)]),
        ("a", [("x", 99)]),
        ("d", [("y", 4), ("z", None)]),
    ]
    assert keyed_table.read().isEmpty()
    for batch_id, rows in batches:
        keyed_table.merge(
            table("key STRING, n INT", rows), batch_id, delete_where=isnull("n")
        )
    assert_rows(keyed_table.read(), [("x", 2), ("y", 4), (None, 3)])
    assert_rows(keyed_table.changed_keys("b"), zip("xy"))
    superseded = set(map(local_path, keyed_table.superseded_paths()))
    assert bool(superseded) == (compact_after == 2)
    assert not superseded & {
        local_path(uri).parent for uri in keyed_table.read().inputFiles()
    }


def test_compaction_skips_unchanged_partitions(spark, table, tmp_path):
    schema = "day DATE, n INT"
    january = dt.date(2021, 1, 31)
    february = dt.date(2021, 2, 1)
    keyed_table = KeyedTable(
        spark, str(tmp_path), schema, ["day"], "day", compact_after=2
    )
    keyed_table.merge(table(schema, [(january, 0), (february, 0)]), "both")
    for i in (1, 2):
        keyed_table.merge(table(schema, [(february, i)]), f"update-{i}")
    layers = {
        local_path(uri).parts[-2]: local_path(uri).parts[-3][:12]
        for uri in keyed_table.read().inputFiles()
    }
    assert layers == {"_part=202101": "layer-000001", "_part=202102": "layer-000003"}
    assert (
        len(keyed_table.read().inputFiles()) == 2
        and len(keyed_table.superseded_paths()) == 2
    )
    assert_rows(
        keyed_table.read(near=table(schema, [(february, None)])), [(february, 2)]
    )


def test_journal_counts_commits_and_finds_entries_by_batch_id(spark, tmp_path):
    for i in range(20):
        assert Journal(spark, tmp_path).count() == i and not Journal(
            spark, tmp_path
        ).find(f"day/{i}")
        Journal(spark, tmp_path).commit(f"day/{i}", rows=i)
    assert [
        Journal(spark, tmp_path).find(f"day/{i}")["rows"] for i in range(20)
    ] == list(range(20))


def test_digest_depends_on_content_and_duplicates_but_not_row_order(table):
    def digest(*rows):
        return content_digest(table("a STRING, b STRING", rows))

    assert digest(("x", None), ("y", "z")) == digest(("y", "z"), ("x", None))
    assert (
        len(
            {
                digest(),
                digest(("x", None)),
                digest((None, "x")),
                digest(("x", None), ("x", None)),
            }
        )
        == 4
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [local_path(uri) for uri in materialize(spark.range(3)).inputFiles()]
        assert all(
            path.is_relative_to(local_path(get_shared_dir(spark))) and path.exists()
            for path in files
        )
    assert not any(path.exists() for path in files)
    assert outer_df.count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared/strayfinder"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_round_trip_is_lossless(spark, table, tmp_path):
    texts = [
        None,
        "",
        "NULL",
        '""',
        '"',
        " padded ",
        "a,b",
        'say "hi"',
        "back\\",
        '\\"',
        "# x",
    ]
    texts += ["a\nb", "a\r\nb", "a\rb", "\r"]
    texts += ["\t", "é☀", "nul\0byte", "x" * 50_000]
    numbers = [None, math.nan, math.inf, -math.inf, 0.1, 1e-320]
    timestamp = dt.datetime(2019, 3, 10, 2, 30, 0, 123456)
    rows = [
        (i, text, numbers[i % len(numbers)], timestamp, text)
        for i, text in enumerate(texts)
    ]
    schema = "id INT, text STRING, x DOUBLE, time TIMESTAMP_NTZ, last STRING"
    assert_rows(read_csv(spark, write_csv(table(schema, rows), tmp_path), schema), rows)


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "days.csv").write_bytes(
        b"day,cups,price\r\n2017-01-01,10,0.5\r\n2017-01-02,,0.5\r\n"
    )
    df = read_csv(spark, tmp_path, line_end=None)
    assert_rows(df, [(dt.date(2017, 1, 1), 10, 0.5), (dt.date(2017, 1, 2), None, 0.5)])


def test_csv_copy_is_refreshed_unless_cached_and_committed(spark, tmp_path):
    source_path = tmp_path / "source.csv"
    cache_dir = tmp_path / "copy"

    def write_and_ingest(note: str, cached: bool) -> str:
        source_path.write_text(f"note,id\n{note},1\n")
        [(actual_note, _)] = acquire_csv(
            spark,
            source_path,
            cache_dir,
            "note STRING, id INT",
            key="id",
            cached=cached,
        ).collect()
        return actual_note

    assert write_and_ingest("first", cached=True) == "first"
    assert write_and_ingest("second", cached=True) == "first"
    undo_last_commit(cache_dir)
    assert write_and_ingest("third", cached=True) == "third"
    assert write_and_ingest("fourth", cached=False) == "fourth"
    [cached_file] = local_path(list_committed_versions(spark, cache_dir)[-1].path).glob(
        "*.csv"
    )
    assert cached_file.read_text() == "id,note\n1,fourth\n"


def test_extract_is_rebuilt_only_if_input_changes_or_cache_is_uncommitted(
    spark, tmp_path
):
    source_dir = tmp_path / "source"
    cache_dir = tmp_path / "cache"
    builds = []
    source_dir.mkdir()
    (source_dir / "monday").write_text("1")

    def count_extract_rows() -> int:
        def build():
            builds.append(spark.range(len(builds) + 1))
            return builds[-1]

        return get_or_build_extract(
            spark, "numbers", [source_dir], build, cache_dir
        ).count()

    assert [count_extract_rows(), count_extract_rows()] == [1, 1]
    undo_last_commit(next(cache_dir.iterdir()))
    assert [count_extract_rows(), count_extract_rows()] == [2, 2]
    (source_dir / "tuesday").write_text("2")
    assert count_extract_rows() == 3


def test_partitioned_jdbc_read_does_not_drop_or_duplicate_rows(spark, table, database):
    rows = [
        (-(2**63), " Café "),
        (None, "no key"),
        (0, None),
        (1, ""),
        (1, ""),
        (2**63 - 1, "x" * 40_000),
    ]
    write_database_table(table("id BIGINT, name STRING", rows), database, "customers")
    result_df = read_query(
        spark, database, "SELECT * FROM customers", split_by="id", connections=4
    )
    assert result_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows(result_df, rows)
    assert read_query(
        spark, database, "SELECT * FROM customers WHERE 1 = 0", split_by="id"
    ).isEmpty()


def test_read_query_requires_jdbc_url_in_session_conf(spark):
    spark.conf.unset(JDBC_CONF_PREFIX + "url")
    with pytest.raises(ValueError, match="jdbc.url"):
        read_query(spark, "shop", "SELECT 1")
