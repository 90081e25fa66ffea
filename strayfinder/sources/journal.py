"""Commit log for an incrementally updated table, with one entry per delivery."""

import hashlib
import json

from pyspark.sql import SparkSession

from strayfinder.sources.files import exists, join_path, read_text, write_text


class Journal:
    """A single-writer log of numbered JSON entries, each holding a delivery name and the resulting table state.

    The log directory is never listed. The latest entry is found by exponential search, and a delivery by a marker
    file keyed on its name, so commit cost stays roughly constant as the log grows.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._folder = join_path(table_path, "_journal")
        self._counted = 0

    def count(self) -> int:
        """Return the number of entries."""
        step = 1
        while exists(self._spark, self._entry_path(self._counted + step)):
            self._counted += step
            step *= 2
        while step := step // 2:
            if exists(self._spark, self._entry_path(self._counted + step)):
                self._counted += step
        return self._counted

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        return self._entry(self._counted) if self.count() else {}

    def find(self, delivery: str) -> dict:
        """Return the entry for ``delivery``, or an empty dict if there is none."""
        marker = self._marker_path(delivery)
        entry = (
            self._entry(int(read_text(self._spark, marker)))
            if exists(self._spark, marker)
            else self.latest()
        )
        return entry if entry.get("delivery") == delivery else {}

    def commit(self, delivery: str, **state: object) -> None:
        """Append an entry. Its marker is deferred to the next commit, so a single atomic write commits the entry."""
        if (previous := self.latest()) and not exists(
            self._spark, marker := self._marker_path(previous["delivery"])
        ):
            write_text(self._spark, marker, str(self._counted))
        write_text(
            self._spark,
            self._entry_path(self._counted + 1),
            json.dumps({"delivery": delivery, **state}),
        )

    def _entry(self, version: int) -> dict:
        return json.loads(read_text(self._spark, self._entry_path(version)))

    def _entry_path(self, version: int) -> str:
        return join_path(self._folder, f"{version:09d}.json")

    def _marker_path(self, delivery: str) -> str:
        return join_path(
            self._folder, "deliveries", hashlib.sha256(delivery.encode()).hexdigest()
        )


def record_or_validate_settings(
    spark: SparkSession, directory: str, **settings: object
) -> None:
    """Record the settings that a folder's contents depend on. If it was begun with others, raise a ValueError."""
    path = join_path(directory, "_settings.json")
    settings_json = json.dumps(settings, sort_keys=True)
    if not exists(spark, path):
        write_text(spark, path, settings_json)
    elif json.loads(stored_json := read_text(spark, path)) != json.loads(settings_json):
        raise ValueError(
            f"{directory} was begun with {stored_json}, and cannot be continued with {settings_json}"
        )
