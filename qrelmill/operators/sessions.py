"""Sessionization and activity per client IP. Traffic can be heavily skewed, since an IP may be a gateway."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qrelmill.functions.clock import MICROS_PER_SECOND, seconds_between, time_bucket
from qrelmill.operators.joins import HotKeys
from qrelmill.operators.ordering import with_previous_row
from qrelmill.operators.requests import (
    deduplicate_requests,
    project_query_fields,
    searches,
)

REFORMULATION_SECONDS = 300
SESSION_GAP_SECONDS = 1800

# Burst detection uses time buckets of this many spans. Adjacent buckets overlap by one span.
_SPANS_PER_BUCKET = 30


def find_reformulations(
    log: DataFrame, within_seconds: int = REFORMULATION_SECONDS
) -> DataFrame:
    """Find a client's consecutive searches, at most `within_seconds` apart, that change `from_term` to `to_term`.

    `rescued` is true if the first search returned no hits and the second returned at least one.
    """
    hot_ips = HotKeys.find(project_query_fields(log).dropna(subset=["ip"]), ["ip"])
    valid_searches = searches(log).filter(
        F.col("ip").isNotNull() & (F.col("term") != "")
    )
    events = deduplicate_requests(
        valid_searches, "ip", "dt", "term", (F.col("hit_count") > 0).alias("found")
    )
    return (
        with_previous_row(events, hot_ips, ["dt", "request_id"])
        .filter(F.col("previous.term") != F.col("term"))
        .filter(seconds_between("previous.dt", "dt") <= within_seconds)
        .select(
            F.col("previous.term").alias("from_term"),
            F.col("term").alias("to_term"),
            "ip",
            (F.col("found") & ~F.col("previous.found")).alias("rescued"),
        )
    )


def compute_peak_rates(events: DataFrame, span_seconds: int) -> DataFrame:
    """Compute `peak` per `ip`: the maximum event count in any half-open `dt` interval of `span_seconds`.

    Events are pre-aggregated by timestamp and partitioned by time bucket, so a window partition has at
    most one row per distinct timestamp in its bucket, regardless of the IP's traffic.
    """
    bucket_seconds = span_seconds * _SPANS_PER_BUCKET
    lookback_start = F.timestamp_seconds(F.unix_seconds("dt") - span_seconds)
    buckets = F.sequence(
        time_bucket(lookback_start, bucket_seconds), time_bucket("dt", bucket_seconds)
    )
    sliding_window = (
        Window.partitionBy("ip", "stretch")
        .orderBy(F.unix_micros("dt"))
        .rangeBetween(Window.currentRow, span_seconds * MICROS_PER_SECOND - 1)
    )
    return (
        events.groupBy("ip", "dt")
        .count()
        .withColumn("stretch", F.explode(buckets))
        .withColumn("in_span", F.sum("count").over(sliding_window))
        .groupBy("ip")
        .agg(F.max("in_span").alias("peak"))
    )


def build_partial_sessions(bucketed_searches: DataFrame) -> DataFrame:
    """Aggregate searches by `ip` and `slot`. A slot as long as the session gap cannot contain a session break.

    Each partial session has `first_dt`, a `searches` count, its `last` search and its smallest request id as `session`.
    """
    last_search = F.max(
        F.struct("dt", "request_id", (F.col("hit_count") == 0).alias("is_empty"))
    )
    return bucketed_searches.groupBy("ip", "slot").agg(
        F.min("request_id").alias("session"),
        F.min("dt").alias("first_dt"),
        F.count("*").alias("searches"),
        last_search.alias("last"),
    )


def with_merged_sessions(
    partial_sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Add `whole`, a summary of the session formed by merging partial sessions at most `gap_seconds` apart.

    Partial sessions may overlap and may include previously merged sessions. The merged session takes the id of
    the one with the most `terms`. Window partitions hold about one row per time slot, regardless of an IP's traffic.
    """
    ip_window = Window.partitionBy("ip").orderBy("first_dt", "session")
    previous_end = F.max("last.dt").over(
        ip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(
        seconds_between(previous_end, "first_dt") <= gap_seconds, None
    ).otherwise(F.col("first_dt"))
    session_window = Window.partitionBy("ip", "opened")
    merged_session = F.struct(
        F.max_by("session", F.struct("terms", "session"))
        .over(session_window)
        .alias("session"),
        F.col("opened").alias("first_dt"),
        F.sum("searches").over(session_window).alias("searches"),
        F.max("last").over(session_window).alias("last"),
    )
    return (
        partial_sessions.withColumn("opened", session_start)
        .withColumn("opened", F.max("opened").over(ip_window))
        .withColumn("whole", merged_session)
        .drop("opened")
    )
