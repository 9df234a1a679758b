"""Streaming job that classifies search service responses by outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.functions.clock import utc_hour
from qrelmill.operators.responses import (
    SEARCH_KEY,
    count_hits,
    filter_responses,
    flatten_hits,
    is_ok,
    limit_hits,
    parse_responses,
)
from qrelmill.sources.stored_tables import AppendTable, KeyedTable
from qrelmill.streaming.job import StreamJob

_RESPONSE_METADATA_SCHEMA = "response_id bigint, fetched_at timestamp, term string, language string, synonyms boolean"
_RESPONSE_METADATA_COLUMNS = ("response_id", "fetched_at", *SEARCH_KEY)

HITS_SCHEMA = f"{_RESPONSE_METADATA_SCHEMA}, pos int, result string, score double"
QUARANTINE_SCHEMA = (
    f"{_RESPONSE_METADATA_SCHEMA}, status int, body string, outcome string"
)
OUTCOME_COUNTS_SCHEMA = "hour timestamp, outcome string, responses bigint, hits bigint"


class ResponseTriage(StreamJob):
    """Stores the top hits of valid responses, quarantines the rest with their raw body, and counts both per hour."""

    table = "search_responses"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hits = AppendTable(spark, f"{folder}/hits", HITS_SCHEMA)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.counts = KeyedTable(
            spark, f"{folder}/counts", OUTCOME_COUNTS_SCHEMA, key=["hour", "outcome"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.withColumn("raw", F.col("body"))
            .transform(parse_responses)
            .transform(filter_responses, keep_rejected=True)
            .transform(limit_hits)
            .select(
                *_RESPONSE_METADATA_COLUMNS,
                "status",
                F.when(~is_ok(), F.col("raw")).alias("body"),
                "outcome",
                "hits",
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.hits.append(
            flatten_hits(
                batch.filter(is_ok()).select(*_RESPONSE_METADATA_COLUMNS, "hits")
            ),
            batch_id,
        )
        self.quarantine.append(batch.filter(~is_ok()).drop("hits"), batch_id)
        counts = (
            count_hits(batch)
            .groupBy(utc_hour("fetched_at").alias("hour"), "outcome")
            .agg(F.count("*").alias("responses"), F.sum("n_results").alias("hits"))
        )
        self.counts.add_counts(counts, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


def stream_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded responses as a stream and return response and hit counts per hour and outcome."""
    return ResponseTriage.replay(spark, data_dir)
