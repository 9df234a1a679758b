"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import gc
import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A Parquet table with narrow rows grows tenfold or more when loaded into a join's hash table.
_SMALL_BROADCAST_BYTES = 1024 * 1024

# Gives a Bloom filter a false positive rate of about 2%.
_BLOOM_BITS_PER_KEY = 8

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str] = {}
_setting_lock = threading.Lock()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode, as it does in tests."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="qrelmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage, preserving its partitions and their row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet table and read it back.

    Unlike a checkpoint, the table has accurate size statistics. Spark therefore broadcasts it only if
    it is actually small, and size estimates do not compound across loop iterations.
    """
    path = make_temp_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_counted(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and, in the same pass, count its rows (only those matching `condition`, if given)."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    table = materialize(df.observe(observation, count_expr.alias("rows")))
    return table, observation.get["rows"]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without triggering a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def limit_broadcast_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the broadcast threshold so only tables that stay small in memory are broadcast.

    Spark estimates a stored table by its compressed size, and a multi-step job keeps several broadcasts in memory.
    """
    threshold = min(spark._jconf.autoBroadcastJoinThreshold(), _SMALL_BROADCAST_BYTES)
    return _override_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", str(threshold)
    )


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each action, instead of waiting for garbage collection."""
    return _override_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def enable_adaptive_execution(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable adaptive query execution (AQE) to coalesce small shuffle partitions and split skewed ones.

    A stateful streaming query disables AQE for its whole session, even though the steps in its sink are stateless.
    """
    return _override_setting(spark, "spark.sql.adaptive.enabled", "true")


@contextmanager
def bloom_filtered_joins(spark: SparkSession, keys: int) -> Iterator[None]:
    """Enable runtime Bloom filters, sized for `keys` join keys, to drop most unmatched rows before the shuffle.

    Prepare the build side with `add_bloom_filter_predicate`. By default, Spark injects a filter only between a scan
    over 10 GB and one under 10 MB. The filter uses the first join column and is capped at 8 MB regardless of key count.
    """
    keys = max(keys, 1)
    settings = {
        "runtimeFilter.number.threshold": 1,
        "runtime.bloomFilter.applicationSideScanSizeThreshold": 0,
        "runtime.bloomFilter.creationSideThreshold": sys.maxsize,
        "runtime.bloomFilter.expectedNumItems": keys,
        "runtime.bloomFilter.maxNumItems": sys.maxsize,
        "runtime.bloomFilter.numBits": keys * _BLOOM_BITS_PER_KEY,
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(
                _override_setting(spark, f"spark.sql.optimizer.{name}", str(value))
            )
        yield


def add_bloom_filter_predicate(df: DataFrame, key: str) -> DataFrame:
    """Add an always-true predicate, since Spark does not build a Bloom filter from an unfiltered scan."""
    return df.filter(F.xxhash64(key) >= -(2**63))


def release_finished_steps(spark: SparkSession) -> None:
    """Force garbage collection to free the plans and broadcasts of finished steps.

    This pauses the session, so call it only once per pass. Spark has no API to release a join's broadcast and frees
    it only after garbage collection. Otherwise a series of short steps grows the JVM heap, however little is in use.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. Settings are session-wide, so the last thread to exit restores the original."""
    setting_key = (spark, name)
    with _setting_lock:
        _original_settings.setdefault(setting_key, spark.conf.get(name))
        _setting_ref_counts[setting_key] += 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _setting_lock:
            _setting_ref_counts[setting_key] -= 1
            if not _setting_ref_counts[setting_key]:
                del _setting_ref_counts[setting_key]
                spark.conf.set(name, _original_settings.pop(setting_key))
