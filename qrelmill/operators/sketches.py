"""Fixed-size sketches, merged in two stages.

Each input partition builds its own sketch. A large table has so many partitions that their sketches
would overload a single merge task, so they are first merged within a few hundred shards.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

_NUM_SHARDS = 256


def group_by_shard(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` and a shard derived from the input partition id, for the first merge stage."""
    return df.withColumn("_shard", F.spark_partition_id() % _NUM_SHARDS).groupBy(
        *keys, "_shard"
    )


def sketch_frequent_items(df: DataFrame, column: str, num_counters: int) -> DataFrame:
    """Return each shard's row count (`rows`) and its approximate most frequent values of `column` (`items`)."""
    items = F.call_function(
        "approx_top_k", F.col(column), F.lit(num_counters), F.lit(num_counters)
    )
    return group_by_shard(df).agg(F.count("*").alias("rows"), items.alias("items"))


def estimate_item_counts(sketches: DataFrame) -> DataFrame:
    """Merge the per-shard output of `sketch_frequent_items` into an estimated `count` per `item`.

    The error is less than 6 / `num_counters` of the total row count, as is the true count of any omitted item.
    """
    return (
        sketches.select(F.inline("items"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
