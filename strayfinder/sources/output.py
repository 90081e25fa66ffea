"""Output directory for a job's tables and reports."""

import datetime as dt
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strayfinder.sources.files import join_path, write_text
from strayfinder.sources.scratch import new_shared_path
from strayfinder.sources.versions import write_table

logger = logging.getLogger(__name__)


class JobOutput:
    """Writes named tables and reports under one directory, defaulting to a new one on shared storage."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(output_dir) if output_dir else new_shared_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return join_path(self.folder, name)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the named table and return a DataFrame that reads it back from storage."""
        stored_df = write_table(df, self.path(name), partition_by)
        logger.info("wrote %s", self.path(name))
        return stored_df

    def report(self, name: str, summary: dict) -> None:
        """Log a run summary and save it as a timestamped JSON file under ``reports``."""
        summary_json = json.dumps(summary, ensure_ascii=False)
        timestamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        write_text(
            self.spark,
            join_path(self.folder, "reports", f"{name}-{timestamp}.json"),
            summary_json + "\n",
        )
        logger.info("%s: %s", name, summary_json)
