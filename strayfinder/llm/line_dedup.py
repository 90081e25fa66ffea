"""Cross-document line deduplication, backed by LSM-style levels of sorted runs of line hashes.

Lines are normalized by trimming whitespace and lowercasing A-Z. A normalized line is *common* once its document
frequency reaches a threshold, and all its occurrences are then dropped. Blank lines are always kept.
"""

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    greatest,
    inline,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode,
    size,
    split,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from strayfinder.functions.columns import quoted, text_literal
from strayfinder.llm.batches import shuffle_partitions
from strayfinder.llm.expressions import text_or_empty
from strayfinder.operators.joins import lookup_join, salted_join
from strayfinder.sources.deliveries import content_digest
from strayfinder.sources.files import qualify_path, join_path
from strayfinder.sources.journal import Journal, record_or_validate_settings
from strayfinder.sources.scratch import materialize, new_scratch_path

MIN_DOCUMENTS = 10
RUNS_PER_LEVEL = 3

_RUN_SCHEMA = "line_hash BINARY, documents BIGINT"
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def drop_common_lines(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
    with_counts: bool = True,
) -> DataFrame:
    """Drop every line whose normalized form occurs in at least ``min_documents`` of the input documents.

    The input is indexed into new runs in ``batches`` batches, then cleaned once all are added. Every row is returned
    with its text replaced; ``with_counts`` adds or replaces ``n_lines`` (before dropping) and ``n_dropped``. A null or
    empty text counts as one empty line. Rows with the same key and text (including nulls) count as one document.
    """
    runs = LineRuns(
        documents.sparkSession, new_scratch_path(documents.sparkSession), min_documents
    )
    lines = materialize(line_hashes(documents, key, text))
    for batch in range(batches):
        runs.add(
            lines.filter(pmod(xxhash64("document"), lit(batches)) == batch),
            f"batch-{batch}",
        )
    return runs.strip(documents, lines, key, text, with_counts)


class LineRuns:
    """An incremental index of line hashes, each with its cumulative document count as of its last update.

    A run is a Parquet table bucketed and sorted by hash, so it can be sort-merge joined with a batch without being
    shuffled. Each batch adds a run to level 0. When a level reaches ``runs_per_level`` runs, they are compacted into
    one run on the next level. Deleting superseded runs is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = MIN_DOCUMENTS,
        runs_per_level: int = RUNS_PER_LEVEL,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        record_or_validate_settings(spark, folder, min_documents=min_documents)
        self._spark = spark
        self._folder = folder
        self._journal = Journal(spark, folder)
        self._min_documents = min_documents
        self._runs_per_level = runs_per_level

    def clean(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Index a batch of new documents and clean it like ``drop_common_lines``, using counts from all batches so far.

        Idempotent: batches are identified by a content digest, so a replayed batch is not counted twice.
        """
        lines = materialize(line_hashes(documents, key, text))
        self.add(lines, content_digest(lines))
        return self.strip(documents, lines, key, text)

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Add a batch of ``line_hashes`` to the counts, unless ``batch_id`` has already been committed."""
        if self._journal.find(batch_id):
            return
        num_buckets = self._journal.latest().get("buckets", shuffle_partitions(lines))
        levels = self.levels()
        counts_df = (
            lines.select("line_hash", "document")
            .distinct()
            .groupBy("line_hash")
            .count()
        )
        batch_df = counts_df.repartition(num_buckets, "line_hash").withColumn(
            "earlier", lit(0)
        )
        for run_df in (
            self._read(run_name, num_buckets) for level in levels for run_name in level
        ):
            # Skip hashes that are already common, which keeps boilerplate out of all later runs.
            batch_df = batch_df.join(
                self._common(run_df).hint("merge"), "line_hash", "left_anti"
            )
            batch_df = batch_df.join(run_df.hint("merge"), "line_hash", "left")
            batch_df = batch_df.select(
                "line_hash", "count", greatest("earlier", "documents").alias("earlier")
            )
        run_name = self._write(
            batch_df.selectExpr("line_hash", "earlier + count AS documents"),
            num_buckets,
        )
        self._journal.commit(
            batch_id,
            buckets=num_buckets,
            levels=self._place(run_name, levels, num_buckets),
        )

    def levels(self) -> list[list[str]]:
        """Return the names of the current runs, grouped by level."""
        return self._journal.latest().get("levels", [])

    def strip(
        self,
        documents: DataFrame,
        lines: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        with_counts: bool = True,
    ) -> DataFrame:
        """Remove the currently common lines from ``documents``, given their ``line_hashes`` in ``lines``."""
        dropped_df = (
            self._common_among(lines)
            .groupBy("document")
            .agg(collect_set("line").alias("dropped"))
        )
        df = documents.select(struct("*").alias("row"), _document_digest(key, text))
        df = lookup_join(df, dropped_df, ["document"], skew_of=lines).select(
            "row",
            split(text_or_empty(col("row")[text]), "\n").alias("lines"),
            coalesce("dropped", array()).alias("dropped"),
        )
        retained_lines = expr(
            "transform(array_except(sequence(0, size(lines) - 1), dropped), line -> lines[line])"
        )
        cleaned_row = col("row").withField(
            quoted(text), array_join(retained_lines, "\n")
        )
        if with_counts:
            cleaned_row = cleaned_row.withField("n_lines", size("lines").cast("long"))
            cleaned_row = cleaned_row.withField(
                "n_dropped", size("dropped").cast("long")
            )
        return df.select(inline(array(cleaned_row)))

    def _common_among(self, lines: DataFrame) -> DataFrame:
        state = self._journal.latest()
        if not state:
            return lines.limit(0)
        run_dfs = [
            self._read(run_name, state["buckets"])
            for level in state["levels"]
            for run_name in level
        ]
        return salted_join(
            lines,
            self._common(reduce(DataFrame.union, run_dfs)),
            ["line_hash"],
            "left_semi",
        )

    def _place(
        self, run_name: str, levels: list[list[str]], num_buckets: int
    ) -> list[list[str]]:
        """Add a run to the first level, recursively compact full levels, and return the updated levels."""
        first_level, *deeper_levels = levels or [[]]
        first_level = [*first_level, run_name]
        if len(first_level) < self._runs_per_level:
            return [first_level, *deeper_levels]
        # Read as plain Parquet: Spark 4.1 treats a bare union of bucketed scans as bucketed without aligning buckets.
        df = self._spark.read.schema(_RUN_SCHEMA).parquet(
            *map(self._location, first_level)
        )
        df = df.repartition(num_buckets, "line_hash")
        compacted_run = self._write(
            df.groupBy("line_hash").agg(F.max("documents").alias("documents")),
            num_buckets,
        )
        return [[], *self._place(compacted_run, deeper_levels, num_buckets)]

    def _common(self, run_df: DataFrame) -> DataFrame:
        return run_df.filter(col("documents") >= self._min_documents).select(
            "line_hash"
        )

    # Spark stores bucketing metadata only in its catalog, so each read or write briefly registers an external table.
    def _write(self, df: DataFrame, num_buckets: int) -> str:
        run_name = f"line_run_{uuid.uuid4().hex}"
        writer = (
            df.repartition(num_buckets, "line_hash")
            .write.bucketBy(num_buckets, "line_hash")
            .sortBy("line_hash")
        )
        writer.saveAsTable(run_name, "parquet", path=self._location(run_name))
        self._spark.sql(f"DROP TABLE {run_name}")
        return run_name

    def _read(self, run_name: str, num_buckets: int) -> DataFrame:
        table_name = f"line_run_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
            f"SORTED BY (line_hash) INTO {num_buckets} BUCKETS LOCATION {text_literal(self._location(run_name))}"
        )
        run_df = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return run_df

    def _location(self, run_name: str) -> str:
        return unquote(qualify_path(self._spark, join_path(self._folder, run_name)))


def line_hashes(
    documents: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the ``document`` digest, zero-based ``line`` number and ``line_hash`` of each non-blank line."""
    lines = documents.select(
        _document_digest(key, text),
        split(text_or_empty(quoted(text)), "\n").alias("lines"),
    )
    lines = lines.select("document", posexplode("lines").alias("line", "content"))
    lines = lines.withColumn("content", btrim("content", lit(_WHITE_SPACE))).filter(
        "content != ''"
    )
    is_ascii = octet_length("content") == length("content")
    lowered = when(is_ascii, lower("content")).otherwise(
        translate("content", _UPPER_CASE, _UPPER_CASE.lower())
    )
    return lines.select("document", "line", unhex(md5(lowered)).alias("line_hash"))


def _document_digest(key: str, text: str) -> Column:
    payload = concat_ws(
        "\n",
        coalesce(col(quoted(key)).cast("string"), lit("")),
        text_or_empty(quoted(text)),
    )
    return unhex(md5(payload)).alias("document")
