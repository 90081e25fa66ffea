"""A cache for expensive extracts, invalidated when their input files change."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from strayfinder import __version__
from strayfinder.sources.deliveries import content_digest
from strayfinder.sources.files import join_path
from strayfinder.sources.scratch import get_shared_dir
from strayfinder.sources.versions import (
    list_committed_versions,
    read_table,
    write_table,
)


def get_or_build_extract(
    spark: SparkSession,
    name: str,
    input_paths: Sequence[str],
    build: Callable[[], DataFrame],
    cache_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Return a cached extract, calling ``build`` only if no committed version exists or ``refresh`` is set.

    The cache key includes the library version and the paths, sizes and modification times of the files under
    ``input_paths``, so changed input never returns a stale result.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(str, input_paths)))
    )
    file_metadata = files.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified"
    )
    fingerprint = f"{__version__}-{content_digest(file_metadata)}"
    table_path = join_path(
        cache_dir or join_path(get_shared_dir(spark), "extracts"),
        f"{name}-{fingerprint}",
    )
    if refresh or not list_committed_versions(spark, table_path):
        return write_table(build(), table_path)
    return read_table(spark, table_path)
