"""Skew-resistant row numbering, running totals, lag and top-k operators.

A window sends all rows of a partition to a single task. These operators instead range-partition the
sort order into evenly sized ranges, which also splits hot keys, and then propagate one summary per
range across the range boundaries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qrelmill.functions.columns import array_literal
from qrelmill.operators.joins import HotKeys
from qrelmill.workspace import checkpoint, get_shuffle_partitions

SortKeys = Sequence[Column | str]

_RANGE_ID = "_range"
_ORIGIN = "_origin"
_IS_OVERLAP = "_borrowed"


def assign_row_ids(
    df: DataFrame, order_by: SortKeys = (), start: int = 0, name: str = "id"
) -> DataFrame:
    """Assign consecutive row ids from `start`, following `order_by` or in arbitrary order if it is empty."""
    columns = df.columns
    if order_by:
        # Break ties by input partition so that many rows with the same sort key can span several ranges.
        df = df.withColumn(_ORIGIN, F.spark_partition_id()).orderBy(*order_by, _ORIGIN)
    partitioned = checkpoint(
        df.select(
            *columns,
            F.spark_partition_id().alias(_RANGE_ID),
            F.monotonically_increasing_id().alias(name),
        )
    )
    range_stats = (
        partitioned.groupBy(_RANGE_ID).agg(F.count("*"), F.min(name)).collect()
    )
    offsets = _compute_prefix_sums(
        {range_id: row_count for range_id, row_count, _ in range_stats}
    )
    for range_id, _, first_id in range_stats:
        offsets[range_id] += start - first_id
    return partitioned.select(
        (F.col(name) + _lookup_by_range_id(offsets)).alias(name), *columns
    )


def assign_unique_ids(df: DataFrame, name: str = "id") -> DataFrame:
    """Assign each row a unique 64-bit id without a shuffle. The ids are not consecutive."""
    return df.select(F.monotonically_increasing_id().alias(name), "*")


def with_running_totals(
    df: DataFrame, order_by: SortKeys, count_cols: Sequence[str]
) -> DataFrame:
    """Add `running_<name>` and `total_<name>` for each integer column in `count_cols`.

    The sort order must have no ties. Running totals include the current row.
    """
    partitioned = _range_partition(df, order_by)
    subtotals = (
        partitioned.groupBy(_RANGE_ID)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .collect()
    )
    running_window = (
        Window.partitionBy(_RANGE_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = {}
    for name in count_cols:
        prefix_sums = _compute_prefix_sums(
            {row[_RANGE_ID]: row[name] for row in subtotals}
        )
        new_cols[f"running_{name}"] = _lookup_by_range_id(prefix_sums) + F.sum(
            name
        ).over(running_window)
        new_cols[f"total_{name}"] = F.lit(prefix_sums[-1]).cast("bigint")
    return _repartition_by_range_id(partitioned).withColumns(new_cols).drop(_RANGE_ID)


def with_previous_row(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct holding the preceding row in the group, or null for the group's first row.

    `hot_keys` specifies the grouping columns and their hot values, and may be computed on a cheaper
    superset of the rows. The sort order is ascending and must have no ties within a group.
    """
    value_cols = [name for name in df.columns if name not in hot_keys.keys]

    def add_lag(rows: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols, *hot_keys.keys).orderBy(*order_by)
        return rows.withColumn("previous", F.lag(F.struct(*value_cols)).over(window))

    def add_lag_by_range(rows: DataFrame) -> DataFrame:
        overlapping = _range_partition_with_overlap(rows, [*hot_keys.keys, *order_by])
        return (
            add_lag(_repartition_by_range_id(overlapping), _RANGE_ID)
            .filter(~F.col(_IS_OVERLAP))
            .drop(_RANGE_ID, _IS_OVERLAP)
        )

    if not hot_keys.slices:
        return add_lag(df)
    rows = checkpoint(df)
    if not hot_keys.lists_all:
        return add_lag_by_range(rows)
    return add_lag(rows.filter(~hot_keys.is_hot())).unionByName(
        add_lag_by_range(rows.filter(hot_keys.is_hot()))
    )


def get_top_k(
    df: DataFrame, order_by: SortKeys, k: int, name: str = "position"
) -> DataFrame:
    """Return the top `k` rows, numbered from 1.

    Each input partition emits only its local top `k`, so the window sees only the final `k` rows.
    """
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(name), "*")
    )


def get_top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortKeys,
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1.

    Each input partition emits only its local top `k` per group. Spark does this automatically for
    small `k`; at or above its window group limit threshold, an explicit extra pass is needed.
    """

    def rank_and_limit(rows: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return rows.withColumn(name, row_number).filter(F.col(name) <= k)

    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn(_ORIGIN, F.spark_partition_id()), *group_cols, _ORIGIN
        ).drop(_ORIGIN)
    return rank_and_limit(df, *group_cols)


def get_latest_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group. Partial aggregation reduces hot groups before the shuffle."""
    value_cols = [name for name in df.columns if name not in group_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    return (
        df.groupBy(*group_cols)
        .agg(latest)
        .select(*group_cols, "latest.*")
        .select(*df.columns)
    )


def _range_partition(df: DataFrame, order_by: SortKeys) -> DataFrame:
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    # Range boundaries are sampled, so checkpoint to ensure that every consumer sees the same ranges.
    return checkpoint(partitioned.withColumn(_RANGE_ID, F.spark_partition_id()))


def _range_partition_with_overlap(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows and copy the last row of each range into the next range."""
    partitioned = _range_partition(df, order_by)
    # Every range except the last ends at a sampled row, so there are no empty intermediate ranges.
    overlap = get_latest_per_group(partitioned, [_RANGE_ID], order_by).withColumn(
        _RANGE_ID, F.col(_RANGE_ID) + 1
    )
    return partitioned.withColumn(_IS_OVERLAP, F.lit(False)).unionByName(
        overlap.withColumn(_IS_OVERLAP, F.lit(True))
    )


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    # A window's default shuffle would hash or coalesce several ranges into one task.
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), _RANGE_ID)


def _compute_prefix_sums(subtotals: Mapping[int, int]) -> list[int]:
    """Return the exclusive prefix sum for each range, followed by the grand total."""
    range_ids = range(max(subtotals, default=-1) + 1)
    return list(
        accumulate((subtotals.get(range_id) or 0 for range_id in range_ids), initial=0)
    )


def _lookup_by_range_id(values: Sequence[int]) -> Column:
    return array_literal(values, "bigint")[F.col(_RANGE_ID)]
