"""A merge-on-read Parquet table that supports upserts and deletes."""

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    month,
    pmod,
    row_number,
    xxhash64,
    year,
)
from pyspark.sql.types import DateType, StructType

from strayfinder.sources.files import glob, join_path
from strayfinder.sources.journal import Journal
from strayfinder.sources.scratch import create_literal_df

# Number of delta layers at which a partition is compacted into a new snapshot.
COMPACTION_THRESHOLD = 16

# Maps each partition directory name to the layers holding its rows: the base snapshot, then its deltas.
Layers = Mapping[str, Sequence[str]]


class KeyedTable:
    """A table with one row per key, where each partition holds a base snapshot and subsequent deltas.

    Rows are partitioned by one column, whose value must not change for a given key. Dates are partitioned by month;
    other types are hash-bucketed, with two buckets per shuffle partition at the time of the first merge. A delivery
    reads, writes and compacts only the affected partitions. Merges are atomic and idempotent by delivery name, so a
    replayed delivery is applied only once. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _deleted BOOLEAN, _version BIGINT"
        )
        self._partition_by = partition_by
        self._compact_after = compact_after
        self._journal = Journal(spark, path)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If ``near`` is given, prune to the partitions its rows map to."""
        return self._current(self._layers(near))

    def stored_rows(self, near: DataFrame | None = None) -> int:
        """Return an upper bound on the row count of ``read``.

        Superseded rows are included, so only the Parquet footers are read.
        """
        return self._rows(
            (layer, part)
            for part, names in self._layers(near).items()
            for layer in names
        ).count()

    def has_merged(self, delivery: str) -> bool:
        """Return whether ``delivery`` has already been applied."""
        return bool(self._journal.find(delivery))

    def changed_keys(self, delivery: str) -> DataFrame:
        """Return the keys that ``delivery`` inserted, updated or deleted."""
        return self._rows(self._journal.find(delivery).get("changed", [])).select(
            *self.keys
        )

    def merge(
        self, changes: DataFrame, delivery: str, delete_where: Column | None = None
    ) -> None:
        """Upsert ``changes``, which must have one row per key. Rows matching ``delete_where`` delete their key."""
        if self.has_merged(delivery):
            return
        layers = self._journal.latest().get("layers", {})
        changed = self._write(
            changes,
            lit(False) if delete_where is None else delete_where.eqNullSafe(True),
        )
        for layer, part in changed:
            layers.setdefault(part, []).append(layer)
        if to_compact := {
            part: names
            for part, names in layers.items()
            if len(names) > self._compact_after
        }:
            layers = {
                part: names for part, names in layers.items() if part not in to_compact
            }
            layers |= {
                part: [layer]
                for layer, part in self._write(self._current(to_compact), lit(False))
            }
        self._journal.commit(
            delivery, buckets=self._buckets(), changed=changed, layers=layers
        )

    def superseded_paths(self) -> list[str]:
        """List directories no longer needed by reads or the latest merge. They are safe to delete between merges."""
        state = self._journal.latest()
        referenced = {
            (layer, part)
            for part, names in state.get("layers", {}).items()
            for layer in names
        }
        referenced.update(map(tuple, state.get("changed", [])))
        stored_paths = glob(self.spark, join_path(self.path, "layer-*", "_part=*"))
        return [
            path
            for path in stored_paths
            if tuple(path.split("/")[-2:]) not in referenced
        ]

    def _layers(self, near: DataFrame | None) -> Layers:
        layers = self._journal.latest().get("layers", {})
        if layers and near is not None:
            target_partitions = {
                f"_part={part}"
                for [part] in near.select(self._partition()).distinct().collect()
            }
            layers = {
                part: names
                for part, names in layers.items()
                if part in target_partitions
            }
        return layers

    def _current(self, layers: Layers) -> DataFrame:
        """Apply the latest change per key to the snapshot rows, dropping deleted keys.

        Force a sort-merge join so the changes are never broadcast. Spark estimates their size from the files, where
        a sorted row compresses to a few bytes, and would build a hash table of millions of keys in one process.
        """
        df = self._rows((names[0], part) for part, names in layers.items())
        if delta_dirs := [
            (layer, part) for part, names in layers.items() for layer in names[1:]
        ]:
            changes = self._rows(delta_dirs)
            version_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
            latest_changes = (
                changes.withColumn("_age", row_number().over(version_window))
                .filter("_age = 1")
                .drop("_age")
            )
            join_condition = [df[key].eqNullSafe(changes[key]) for key in self.keys]
            df = df.join(
                changes.hint("merge"), join_condition, "left_anti"
            ).unionByName(latest_changes)
        return df.filter("NOT _deleted").select(*self.columns)

    def _write(self, df: DataFrame, is_deleted: Column) -> list[tuple[str, str]]:
        """Write ``df`` as a new layer, sorted for data skipping, and return the (layer, partition) pairs written."""
        version = self._journal.count() + 1
        layer = f"layer-{version:06d}-{uuid.uuid4().hex[:8]}"
        versioned = df.select(
            *self.columns, is_deleted.alias("_deleted"), lit(version).alias("_version")
        )
        partitioned = (
            versioned.to(self._stored_schema)
            .withColumn("_part", self._partition())
            .hint("rebalance", "_part")
        )
        layer_dir = join_path(self.path, layer)
        partitioned.sortWithinPartitions("_part", self._partition_by).write.partitionBy(
            "_part"
        ).parquet(layer_dir)
        return [
            (layer, path.split("/")[-1])
            for path in glob(self.spark, join_path(layer_dir, "_part=*"))
        ]

    def _rows(self, partition_dirs: Iterable[Sequence[str]]) -> DataFrame:
        if paths := [join_path(self.path, *segments) for segments in partition_dirs]:
            return self.spark.read.schema(self._stored_schema).parquet(*paths)
        return create_literal_df(self.spark, [], self._stored_schema)

    def _partition(self) -> Column:
        data_type = self._stored_schema[self._partition_by].dataType
        value = col(self._partition_by).cast(data_type)
        if isinstance(data_type, DateType):
            return coalesce(year(value) * 100 + month(value), lit(0))
        return pmod(xxhash64(value), lit(self._buckets()))

    def _buckets(self) -> int:
        return self._journal.latest().get("buckets") or 2 * int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
