"""Equi-joins that handle data skew by salting hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.functions.columns import array_literal
from qrelmill.operators.sketches import estimate_item_counts, sketch_frequent_items
from qrelmill.workspace import is_broadcastable, get_shuffle_partitions

# Session config for the maximum number of rows a single task should process for one key.
ROWS_PER_TASK_SETTING = "spark.qrelmill.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# Any key beyond this limit holds under 0.4% of the rows and is left to AQE skew handling.
_TRACKED_KEYS = 256
_SKETCH_COUNTERS = 3000

# More salt buckets would increase replication of the other side without improving balance.
_SALT_BUCKETS_PER_PARTITION = 8

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The most frequent join keys, with `slices` mapping each key's hash to its number of salt buckets.

    Salting only affects load balancing. Join results are the same regardless of which keys are tracked.
    """

    keys: Sequence[str]
    slices: dict[int, int]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "HotKeys":
        """Detect hot keys with a single-pass sketch, skipping the scan if `row_count` is too small to cause skew."""
        if row_count is not None and row_count <= rows_per_task(rows.sparkSession):
            return cls(keys, {})
        hashes = rows.select(F.xxhash64(*keys).alias("key"))
        return cls._heaviest(
            keys,
            estimate_item_counts(
                sketch_frequent_items(hashes, "key", _SKETCH_COUNTERS)
            ),
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], count_col: str
    ) -> "HotKeys":
        """Detect hot keys from a table with one row per key and its row count in `count_col`."""
        return cls._heaviest(
            keys,
            counts.select(
                F.xxhash64(*keys).alias("item"), F.col(count_col).alias("count")
            ),
        )

    @classmethod
    def _heaviest(cls, keys: Sequence[str], counts: DataFrame) -> "HotKeys":
        max_rows = rows_per_task(counts.sparkSession)
        hot_keys = (
            counts.filter(F.col("count") > max_rows)
            .orderBy(F.desc("count"))
            .take(_TRACKED_KEYS)
        )
        max_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
            counts.sparkSession
        )
        return cls(
            keys,
            {
                key["item"]: min(ceil(key["count"] / max_rows), max_buckets)
                for key in hot_keys
            },
        )

    @property
    def join_columns(self) -> list[str]:
        """The join keys for the outputs of `spread` and `repeat`, including the salt if any key is hot."""
        return [*self.keys, _SALT] if self.slices else list(self.keys)

    @property
    def lists_all(self) -> bool:
        """Whether every key that exceeds the per-task row limit is tracked."""
        return len(self.slices) < _TRACKED_KEYS

    def is_hot(self) -> Column:
        """Check whether a row has one of the tracked hot keys."""
        return self._slice_count() > 1

    def spread(self, rows: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        """Distribute each hot key's rows across its salt buckets, deterministically across task retries.

        The hash includes the input partition id as well as `hash_cols`, so even exact duplicates are distributed.
        """
        if not self.slices:
            return rows
        row_hash = F.xxhash64(*hash_cols, F.spark_partition_id())
        return rows.withColumn(_SALT, F.pmod(row_hash, self._slice_count()).cast("int"))

    def repeat(self, table: DataFrame) -> DataFrame:
        """Replicate each hot key's rows to all of its salt buckets."""
        if not self.slices:
            return table
        return table.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), self._slice_count() - 1))
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join `rows` to `table`, salting hot keys. `how` must be inner, left, left_semi or left_anti."""
        return (
            self.spread(rows, spread_by)
            .join(self.repeat(table), self.join_columns, how)
            .drop(_SALT)
        )

    def pair(
        self, rows: DataFrame, other_rows: DataFrame, spread_by: Sequence[str]
    ) -> DataFrame:
        """Run a many-to-many join of `rows` and `other_rows`, salting hot keys."""
        # Repartition explicitly, since Spark would size tasks by the small input rather than the large join output.
        salted = self.spread(rows, spread_by).repartition(
            get_shuffle_partitions(rows.sparkSession), *self.join_columns
        )
        return salted.join(self.repeat(other_rows), self.join_columns).drop(_SALT)

    def _slice_count(self) -> Column:
        bucket_counts = F.map_from_arrays(
            array_literal(self.slices.keys(), "bigint"),
            array_literal(self.slices.values(), "int"),
        )
        return F.coalesce(bucket_counts[F.xxhash64(*self.keys)], F.lit(1))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task should process for one key."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed `rows` to a `table` with few rows per key.

    `spread_by` lists columns that distinguish rows with the same key. The join keys must have the same
    types on both sides. They are read twice from `rows`, so checkpoint it if it is expensive to compute.
    Hot key detection is skipped if `table` can be broadcast, since `rows` is then not shuffled.
    """
    if is_broadcastable(table):
        return rows.join(table, list(keys), how)
    return HotKeys.find(rows, keys).join(rows, table, spread_by, how)
