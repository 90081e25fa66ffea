"""Versioned tables that can be safely overwritten on reruns.

A table is a directory of numbered versions. Each write goes to a new subdirectory and is committed only once Spark
writes its ``_SUCCESS`` marker. As a result, an interrupted job leaves the previous version readable, and a job can
read the table it is about to overwrite. Nothing is ever deleted.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from strayfinder.sources.files import glob, join_path
from strayfinder.sources.scratch import create_literal_df

_LABEL = r"[A-Za-z0-9][A-Za-z0-9_.-]*"
_COMPLETE_VERSION = re.compile(
    rf"(?P<path>.*/v(?P<number>\d+)-(?P<label>{_LABEL})-[0-9a-f]{{8}})/_SUCCESS"
)


class Version(NamedTuple):
    """A committed version of a table."""

    number: int
    label: str
    path: str


def validate_path_segment(name: str) -> str:
    """Return ``name`` if it is a safe path segment; otherwise raise ValueError."""
    if not re.fullmatch(_LABEL, name):
        raise ValueError(
            f"{name!r} may hold only letters, digits and, after the first, '_', '.' and '-'"
        )
    return name


def list_committed_versions(spark: SparkSession, table: str) -> list[Version]:
    """Return a table's committed versions, oldest first."""
    matches = map(
        _COMPLETE_VERSION.fullmatch, glob(spark, join_path(table, "v*", "_SUCCESS"))
    )
    return sorted(
        Version(int(match["number"]), match["label"], match["path"])
        for match in matches
        if match
    )


def write_version(
    spark: SparkSession, writer: DataFrameWriter, table: str, label: str = "full"
) -> Version:
    """Write the table's next version using a preconfigured writer."""
    validate_path_segment(label)
    version_number = (
        max(
            (version.number for version in list_committed_versions(spark, table)),
            default=0,
        )
        + 1
    )
    path = join_path(table, f"v{version_number:06d}-{label}-{uuid.uuid4().hex[:8]}")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)
    return Version(version_number, label, path)


def read_versions(
    spark: SparkSession, versions: Sequence[Version], schema: str | StructType
) -> DataFrame:
    """Read the union of the given Parquet versions, or return an empty DataFrame if there are none."""
    if not versions:
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*[version.path for version in versions])


def write_table(
    df: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back from storage."""
    spark = df.sparkSession
    version = write_version(
        spark, df.write.format("parquet").partitionBy(*partition_by), table
    )
    return read_versions(spark, [version], df.schema).to(df.schema.toNullable())


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest committed version of a table written by ``write_table``."""
    versions = list_committed_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no complete version of a table is stored at {table}")
    return spark.read.parquet(versions[-1].path)


def append_idempotent(df: DataFrame, table: str, delivery: str) -> None:
    """Append a batch unless its idempotency key, ``delivery``, is committed. Lists only that batch's directory."""
    spark = df.sparkSession
    batch_dir = join_path(table, validate_path_segment(delivery))
    if not list_committed_versions(spark, batch_dir):
        write_version(spark, df.write.format("parquet"), batch_dir)


def read_append_only_table(
    spark: SparkSession, table: str, schema: str | StructType
) -> DataFrame:
    """Read all committed batches of a table written by ``append_idempotent``."""
    return read_versions(
        spark, list_committed_versions(spark, join_path(table, "*")), schema
    )
