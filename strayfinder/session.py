"""Local Spark session setup and Python worker configuration."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

# In local mode, query and task startup account for much of a job's runtime. These settings reduce that overhead.
_LOW_OVERHEAD_CONF = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


def get_local_session(
    cores: int | str = "*", memory: str = "8g", shuffle_partitions: int = 8
) -> SparkSession:
    """Return the active session or start a local one. On a cluster, pass your own session to the jobs."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("strayfinder")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", shuffle_partitions)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=_LOW_OVERHEAD_CONF)
        .getOrCreate()
    )


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's library path to the workers' ``PYTHONPATH``, in case the library is not installed."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
