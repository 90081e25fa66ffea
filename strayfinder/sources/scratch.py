"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A result that several later steps read is written there as Parquet. It then survives the loss of any executor,
its lineage is cut, and the optimizer knows its real size when it chooses a join.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strayfinder.sources.files import OwnedFolder, join_path

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_scratch_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the library's directory on storage shared by all executors.

    If none is configured, only local sessions fall back to a temporary directory, which is deleted on process exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that every executor can read and write"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="strayfinder-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(Path(temp_dir.name).as_uri())
        root = sc.getCheckpointDir()
    return join_path(root, "strayfinder")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results materialized within the context when it exits.

    Write out any results you need first: lazy DataFrames that depend on the scratch files are unreadable afterwards.
    """
    scratch_dir = OwnedFolder(spark, new_shared_path(spark, "scratch"))
    token = _scratch_scope_dir.set(scratch_dir.path)
    try:
        yield
    finally:
        _scratch_scope_dir.reset(token)
        scratch_dir.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result, cleaned up by the enclosing ``scratch_scope``, if any."""
    return join_path(
        _scratch_scope_dir.get() or join_path(get_shared_dir(spark), "scratch"),
        uuid.uuid4().hex,
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to avoid recomputation."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def localize(frame: DataFrame) -> DataFrame:
    """Collect a DataFrame to the driver and return an in-memory copy. Use only for results of bounded size."""
    return frame.sparkSession.createDataFrame(frame.toArrow(), frame.schema)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow so that Spark can read it without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names=struct_type.names),
        struct_type,
    )
