"""Extract judgments from knowledge-base snapshots and write them to Parquet."""

import logging
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from qrelmill.defaults import SNAPSHOT
from qrelmill.operators.judgments import extract_judgments
from qrelmill.operators.ordering import assign_row_ids, assign_unique_ids
from qrelmill.schemas import JUDGMENT_COLUMNS, JUDGMENT_SCHEMA
from qrelmill.sources import files
from qrelmill.sources.inputs import (
    list_snapshots,
    scan,
    scan_entity_snapshot,
    resolve_source,
)
from qrelmill.workspace import make_temp_path

logger = logging.getLogger(__name__)


def build_judgments(entities: DataFrame, ids: str = "unique") -> DataFrame:
    """Extract judgments from the entities and assign each an `id`.

    'unique' IDs have gaps but require no shuffle. 'dense' IDs are consecutive from 0, ordered by the
    other columns, which makes them deterministic and small enough for a 32-bit key.
    """
    if ids not in ("unique", "dense"):
        raise ValueError(f"ids must be 'unique' or 'dense', not {ids!r}")
    judgments = extract_judgments(entities)
    return (
        assign_unique_ids(judgments)
        if ids == "unique"
        else assign_row_ids(judgments, JUDGMENT_COLUMNS)
    )


def gather_judgments(
    spark: SparkSession, source: str, snapshot: str, output: str, ids: str = "unique"
) -> None:
    """Write one snapshot's judgments to the Parquet directory `output`, which must not already exist."""
    files.check_not_exists(spark, output)
    files.write_judgments_parquet(
        build_judgments(scan_entity_snapshot(spark, source, snapshot), ids), output
    )


def backfill_judgments(
    spark: SparkSession, source: str, output: str, rebuild: Collection[str] = ()
) -> list[str]:
    """Backfill `output` with one partition of judgments per snapshot and return the snapshots written.

    Complete partitions are skipped unless their snapshot is in `rebuild`, so an interrupted run
    resumes from the snapshot it was writing.
    """
    snapshots = list_snapshots(scan(spark, source, "entities"))
    pending = [
        s
        for s in snapshots
        if s in rebuild or not files.is_complete(spark, _partition_path(output, s))
    ]
    for snapshot in pending:
        judgments = extract_judgments(scan_entity_snapshot(spark, source, snapshot))
        files.replace(judgments, _partition_path(output, snapshot))
        logger.info("Wrote the judgments of snapshot %s to %s", snapshot, output)
    return pending


def read_backfill(spark: SparkSession, output: str) -> DataFrame:
    """Read the judgments from all complete snapshot partitions."""
    partition_paths = (
        f"{output}/{name}"
        for name in files.list_names(spark, output)
        if name.startswith("snapshot=")
    )
    complete_paths = [
        path for path in partition_paths if files.is_complete(spark, path)
    ]
    judgments = files.read_folders(
        spark, f"snapshot string, {JUDGMENT_SCHEMA}", complete_paths, basePath=output
    )
    return judgments.fillna({"snapshot": ""})


def judgments_gather(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Write one snapshot's judgments to a Parquet directory and read it back."""
    output = make_temp_path(spark, "judgments")
    gather_judgments(spark, resolve_source(data_dir, "entities"), snapshot, output)
    return spark.read.schema(f"id bigint, {JUDGMENT_SCHEMA}").parquet(output)


def judgments_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the judgments of all snapshots into one partitioned table and read it back."""
    output = make_temp_path(spark, "judgments-by-snapshot")
    backfill_judgments(spark, resolve_source(data_dir, "entities"), output)
    return read_backfill(spark, output)


def _partition_path(output: str, snapshot: str) -> str:
    """Return a snapshot's Hive-style partition path. Spark reads an empty snapshot label back as null."""
    escaped = re.sub(
        r"[^\w.\-\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", snapshot
    )
    return f"{output}/snapshot={escaped or '__HIVE_DEFAULT_PARTITION__'}"
