"""Parquet-backed tables that are written incrementally and tolerate interrupted jobs.

Writes are idempotent: each batch has its own directories, named by batch ID, so rewriting a batch
replaces it without creating duplicates. Each table supports a single writer at a time.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qrelmill.sources import files


class AppendTable:
    """An append-only table. A batch becomes visible once it is committed."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[int]:
        """Return the sorted IDs of all committed batches."""
        partitions = (
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("batch=")
        )
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in partitions)
        return [
            batch_id
            for batch_id in batch_ids
            if files.is_complete(self.spark, self._folder(batch_id))
        ]

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Write the rows under the given batch ID, defaulting to the next one."""
        batch_id = max(self.batches(), default=-1) + 1 if batch is None else batch
        files.replace(rows, self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return files.read_folders(
            self.spark,
            self.schema,
            [self._folder(batch_id) for batch_id in self.batches()],
        )

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"


class DailyTable:
    """An event table partitioned by `day` and deduplicated regardless of how often or how late events arrive.

    The table itself serves as the deduplication state. Duplicates share the same day, so each batch is
    checked only against the keys in its own day partitions, and no separate state accumulates over time.
    An interrupted batch may be visible in only some of its partitions until it is rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)

    def append(self, rows: DataFrame, batch: int) -> None:
        """Write the rows without deduplicating them."""
        writer = rows.withColumn("batch", F.lit(batch)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("day", "batch").parquet(self.path, "overwrite")

    def append_new(
        self,
        rows: DataFrame,
        batch: int,
        days: Sequence[date],
        predicate: Column | None = None,
    ) -> None:
        """Append the distinct rows whose key does not appear in an earlier batch.

        `days` must include every day in `rows`. The optional `predicate` narrows the scan and must hold for all `rows`.
        """
        rows = rows.distinct()
        existing = self._read(days).filter(F.col("batch") < batch)
        existing_keys = (
            existing if predicate is None else existing.filter(predicate)
        ).select(*self.key)
        # Semi-join the existing keys against the batch first to avoid shuffling them when the batch is small.
        self.append(
            rows.join(
                existing_keys.join(rows, self.key, "left_semi"), self.key, "left_anti"
            ),
            batch,
        )

    def read(
        self, days: Sequence[date] | None = None, batch: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by `days` and `batch`."""
        df = self._read(days)
        return (df if batch is None else df.filter(F.col("batch") == batch)).drop(
            "batch"
        )

    def days(self) -> list[date]:
        """Return the dates of the existing partitions."""
        partitions = (
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("day=")
        )
        return [date.fromisoformat(name.removeprefix("day=")) for name in partitions]

    def _read(self, days: Sequence[date] | None) -> DataFrame:
        paths = [
            f"{self.path}/day={day}"
            for day in self.days()
            if days is None or day in days
        ]
        return files.read_folders(
            self.spark, f"{self.schema}, batch bigint", paths, basePath=self.path
        )


class KeyedTable:
    """A merge-on-read table with upserts by key and atomically committed, numbered versions.

    Each version is either a full snapshot or a delta, so an upsert only needs to write the changed keys.
    Reads apply the deltas to the latest snapshot, and every `compact_every`th upsert compacts them into
    a new snapshot. Older versions are kept for active readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.compact_every = compact_every

    def version(self) -> int:
        """Return the current version number, or -1 if nothing has been committed."""
        return _get_latest_version(self._live_folders())

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._merge(self._live_folders())

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `rows`. No-op if the given `version` is not newer than the current one."""
        current_version = self.version()
        if version is None or version > current_version:
            self._write(
                rows, current_version + 1 if version is None else version, "full"
            )

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        remove: DataFrame | None = None,
    ) -> None:
        """Delete existing rows whose key is in `rows` or `remove`, and insert `rows`.

        No-op if the given `version` is not newer than the current one.
        """
        active_dirs = self._live_folders()
        version = _get_latest_version(active_dirs) + 1 if version is None else version
        if version <= _get_latest_version(active_dirs):
            return
        changes = rows.withColumn("_removed", F.lit(False))
        if remove is not None:
            tombstones = remove.select(*self.key, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", F.lit(version).cast("bigint"))
        if not active_dirs:
            self._write(rows, version, "full")
        elif len(active_dirs) >= self.compact_every:
            self._write(self._merge(active_dirs, changes), version, "full")
        else:
            self._write(changes, version, "changes")

    def add_counts(self, counts: DataFrame, version: int) -> None:
        """Upsert `counts` (one row per key), adding its non-key columns to the existing totals."""
        count_columns = [name for name in counts.columns if name not in self.key]
        existing = self.read().select(
            *self.key, F.struct(*count_columns).alias("_stored")
        )
        totals = {
            name: F.col(name) + F.coalesce(f"_stored.{name}", F.lit(0))
            for name in count_columns
        }
        self.upsert(
            counts.join(existing, self.key, "left").withColumns(totals).drop("_stored"),
            version,
        )

    def obsolete_folders(self) -> list[str]:
        """Return the directories older than the latest full snapshot, which a retention job may delete."""
        active_dirs = self._live_folders()
        return [
            f"{self.path}/{name}"
            for name in self._folders()
            if active_dirs and name < active_dirs[0]
        ]

    def _merge(
        self, active_dirs: Sequence[str], pending_changes: DataFrame | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in active_dirs]
        snapshot = files.read_folders(self.spark, self.schema, paths[:1])
        if len(paths) <= 1 and pending_changes is None:
            return snapshot
        changes = files.read_folders(
            self.spark, f"{self.schema}, _removed boolean, _version bigint", paths[1:]
        )
        if pending_changes is not None:
            changes = changes.unionByName(pending_changes)
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        latest_upserts = changes.withColumn("_age", version_rank).filter(
            (F.col("_age") == 1) & ~F.col("_removed")
        )
        unchanged = snapshot.join(changes.select(*self.key), self.key, "left_anti")
        return latest_upserts.select(*snapshot.columns).unionByName(unchanged)

    def _write(self, rows: DataFrame, version: int, version_type: str) -> None:
        files.replace(rows, f"{self.path}/{version:010d}-{version_type}")

    def _folders(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [name for name in names if name.endswith(("-full", "-changes"))]

    def _live_folders(self) -> list[str]:
        """Return the directory names of the latest committed snapshot and all committed deltas after it."""
        active_dirs = []
        for name in reversed(self._folders()):
            if files.is_complete(self.spark, f"{self.path}/{name}"):
                active_dirs.insert(0, name)
                if name.endswith("-full"):
                    break
        return active_dirs


def _get_latest_version(version_dirs: Sequence[str]) -> int:
    return int(version_dirs[-1].partition("-")[0]) if version_dirs else -1
