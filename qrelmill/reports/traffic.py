"""Reports on the requests and clients that the traffic weights are derived from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.functions.clock import utc_day
from qrelmill.operators.requests import (
    first_failed_rule,
    is_late,
    deduplicate_requests,
    filter_search_requests,
)
from qrelmill.operators.sessions import compute_peak_rates, find_reformulations
from qrelmill.operators.terms import term_frequency
from qrelmill.sources.inputs import read_searches, read_table
from qrelmill.workspace import checkpoint


def search_requests_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the normalized term, client IP and language from each search form request."""
    return filter_search_requests(read_table(spark, data_dir, "search_log"))


def request_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of log rows kept or dropped by each filter rule, including duplicates and late arrivals.

    A row's `stage` is the first rule it fails, or 'kept'. `deliveries` is the raw row count, and `requests`
    is the deduplicated count.
    """
    stage = F.coalesce(first_failed_rule(), F.lit("kept"))
    return (
        read_table(spark, data_dir, "search_log")
        .groupBy(
            "request_id",
            utc_day("dt").alias("day"),
            stage.alias("stage"),
            is_late().alias("late"),
        )
        .count()
        .groupBy("day", "stage")
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("requests"),
            F.count_if("late").alias("late_requests"),
        )
    )


def term_client_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct clients per term, to distinguish broad demand from one client's repeated searches.

    `top_client_share` is the fraction of the term's frequency that comes from its most active IP address.
    """
    return (
        term_frequency(read_searches(spark, data_dir), "ip")
        .groupBy("term")
        .agg(
            F.sum("freq").alias("freq"),
            F.count("ip").alias("clients"),
            F.try_divide(F.max("freq"), F.sum("freq")).alias("top_client_share"),
        )
    )


def query_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find synonym candidates: pairs of terms searched consecutively by the same client.

    `rescued` counts the cases where the first search returned no results and the second returned at least one.
    """
    return (
        find_reformulations(read_table(spark, data_dir, "search_log"))
        .groupBy("from_term", "to_term")
        .agg(
            F.count("*").alias("times"),
            F.count_distinct("ip").alias("clients"),
            F.count_if("rescued").alias("rescued"),
        )
    )


def automated_clients(
    spark: SparkSession, data_dir: str, burst_threshold: int = 20
) -> DataFrame:
    """Compute each IP's peak search count in any 60-second window, flagging `burst_threshold` or more as automated."""
    searches_with_ip = read_searches(spark, data_dir).filter(F.col("ip").isNotNull())
    requests = checkpoint(
        deduplicate_requests(searches_with_ip, "ip", "dt", "term").drop("request_id")
    )
    peak_rates = compute_peak_rates(requests, span_seconds=60).withColumnRenamed(
        "peak", "peak_minute"
    )
    return (
        requests.groupBy("ip")
        .agg(F.count("*").alias("searches"), F.count_distinct("term").alias("terms"))
        .join(peak_rates, "ip")
        .withColumn("automated", F.col("peak_minute") >= burst_threshold)
    )
