"""Lossless CSV reads and writes, and CSV caching for slow sources."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strayfinder.functions.columns import quoted, require_columns
from strayfinder.sources.versions import list_committed_versions, write_version

# Multiline CSV files are not splittable across tasks, so cap their size.
ROWS_PER_FILE = 1_000_000

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read CSV files with a header. If no schema is given, it is inferred in an extra pass.

    An unquoted empty field is null and a quoted one is an empty string. The read fails if the header does not
    match the schema or a value cannot be parsed as its type. ``line_end=None`` auto-detects each file's line
    ending, which handles Windows files but also normalizes that line ending inside quoted fields.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        str(path),
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep=line_end,
        # Spark reads any string equal to this sentinel as null. The default would also match empty strings.
        nullValue=uuid.uuid4().hex,
    )


def write_csv(df: DataFrame, table_path: str, key: str | None = None) -> str:
    """Replace a CSV table, with ``key`` as the first column, and return the new version's directory."""
    if key is not None:
        require_columns(df, [key])
        df = df.select(
            quoted(key), *[quoted(name) for name in df.columns if name != key]
        )
    writer = df.write.format("csv").options(
        **_CSV_OPTIONS,
        lineSep="\n",
        maxRecordsPerFile=ROWS_PER_FILE,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )
    return write_version(df.sparkSession, writer, table_path).path


def acquire_csv(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str,
    schema: str,
    key: str,
    cached: bool = False,
) -> DataFrame:
    """Read a CSV source through a cached copy.

    By default the copy is refreshed from the source first. With ``cached``, the source is read only if no
    committed copy exists.
    """
    source_schema = StructType.fromDDL(schema)
    versions = list_committed_versions(spark, copy_dir) if cached else []
    copy_path = (
        versions[-1].path
        if versions
        else write_csv(read_csv(spark, source_dir, source_schema), copy_dir, key)
    )
    key_first_schema = StructType(
        sorted(source_schema, key=lambda field: field.name != key)
    )
    return read_csv(spark, copy_path, key_first_schema).select(
        *map(quoted, source_schema.names)
    )
