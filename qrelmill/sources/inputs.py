"""Readers for the input tables.

A source is either the path of a Parquet file or directory, or `catalog:<table>`. A data directory
stores each table as `<name>.parquet`; `catalog:<database>` can be used in place of a data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import ITEM_TYPE, SNAPSHOT
from qrelmill.operators.records import validate_records, filter_good_records
from qrelmill.operators.requests import searches
from qrelmill.schemas import INPUT_SCHEMAS
from qrelmill.workspace import estimate_size_bytes

CATALOG_PREFIX = "catalog:"

_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def resolve_source(data_dir: str, table: str) -> str:
    """Return the path or catalog reference of an input table in `data_dir`."""
    if data_dir.startswith(CATALOG_PREFIX):
        return f"{data_dir}.{table}"
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def scan(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read the given input table from `source`.

    Files are read with an explicit schema. This skips schema inference and prunes unused nested
    fields of array elements, which Spark does not do automatically below an explode.
    """
    if source.startswith(CATALOG_PREFIX):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(source)


def scan_search_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the full request log with its nested schema."""
    return scan(spark, source, "search_log")


def scan_entity_snapshot(
    spark: SparkSession,
    source: str,
    snapshot: str = SNAPSHOT,
    entity_type: str = ITEM_TYPE,
) -> DataFrame:
    """Read the entities of one type from a snapshot. Partition pruning skips the other snapshots."""
    return scan(spark, source, "entities").filter(
        (F.col("snapshot") == snapshot) & (F.col("typ") == entity_type)
    )


def list_snapshots(entities: DataFrame) -> list[str]:
    """Return all snapshot labels, oldest first. Safe to collect, since there is only one label per dump."""
    return sorted(
        row.snapshot for row in entities.select("snapshot").distinct().collect()
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return scan(spark, resolve_source(data_dir, table), table)


def read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the searches from the request log in `data_dir`."""
    return searches(scan_search_log(spark, resolve_source(data_dir, "search_log")))


def read_items(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Read the items from one snapshot of the entities table in `data_dir`."""
    return scan_entity_snapshot(spark, resolve_source(data_dir, "entities"), snapshot)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded responses in `data_dir`, repartitioning if needed so that parsing uses all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, "search_responses"), "response_id"
    )


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small DataFrame across all cores by `partition_key`. Larger ones are returned unchanged.

    Text compresses so well that an input with only a few splits can still be slow to process.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) <= parallelism * _MIN_SPLIT_BYTES / 2:
        return df.repartition(parallelism, partition_key)
    return df


def read_pending_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate records in `data_dir` that pass validation."""
    return filter_good_records(
        validate_records(read_table(spark, data_dir, "candidate_records"))
    )
