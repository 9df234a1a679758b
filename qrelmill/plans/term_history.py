"""Persistent per-term traffic statistics, updated incrementally from the search log by arrival day."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.functions.clock import start_of_day, utc_day
from qrelmill.operators.requests import searches
from qrelmill.operators.terms import join_languages
from qrelmill.sources import files
from qrelmill.sources.inputs import read_table
from qrelmill.sources.stored_tables import KeyedTable
from qrelmill.workspace import make_temp_path

logger = logging.getLogger(__name__)

_TERM_STATS_SCHEMA = "term string, freq bigint, langs array<string>, first_seen timestamp, last_seen timestamp"


class TermHistory:
    """Track each term's frequency, languages and first and last search times across all merged days.

    Days are based on `received_at`, so a late-arriving search counts on its arrival day and no day needs
    reprocessing. Each table version has its own list of merged days, written just before that version.
    Only the current version's list is read, so the list and table stay consistent after an interrupted run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.table = KeyedTable(
            spark, f"{path}/terms", _TERM_STATS_SCHEMA, key=["term"]
        )

    def merged_days(self) -> set[date]:
        """Return the days already merged into the table."""
        version = self.table.version()
        if version < 0:
            return set()
        return {
            date.fromisoformat(day)
            for day in files.read_text(self.spark, self._days_file(version)).split()
        }

    def merge(
        self, log_df: DataFrame, days: Iterable[date], days_per_batch: int = 1
    ) -> list[date]:
        """Merge log rows for any `days` not yet merged, oldest first, and return those days.

        Pass only completed days: rows that arrive on a day after it has been merged are not picked up.
        """
        pending_days = sorted(set(days) - self.merged_days())
        for batch in batched(pending_days, days_per_batch):
            self._merge_batch(log_df, batch)
            logger.info(
                "Merged the arrivals of %s to %s into %s",
                batch[0],
                batch[-1],
                self.path,
            )
        return pending_days

    def update(
        self, log_df: DataFrame, before: date, days_per_batch: int = 1
    ) -> list[date]:
        """Merge the days strictly between the last merged day and `before`, skipping earlier rows."""
        merged = self.merged_days()
        recent_df = (
            log_df.filter(
                F.col("received_at") >= start_of_day(max(merged) + timedelta(days=1))
            )
            if merged
            else log_df
        )
        return self.merge(
            log_df,
            (day for day in list_arrival_days(recent_df) if day < before),
            days_per_batch,
        )

    def read(self) -> DataFrame:
        """Return the current statistics for all terms."""
        languages = join_languages("langs").alias("languages")
        return self.table.read().select(
            "term", "freq", languages, "first_seen", "last_seen"
        )

    def _merge_batch(self, log_df: DataFrame, days: Sequence[date]) -> None:
        existing_df = self.table.read().select(
            "term", F.struct("freq", "langs", "first_seen", "last_seen").alias("old")
        )
        updates_df = (
            _aggregate_term_stats(_filter_by_arrival_days(log_df, days))
            .join(existing_df, "term", "left")
            .select(
                "term",
                (F.col("freq") + F.coalesce("old.freq", F.lit(0))).alias("freq"),
                F.coalesce(F.array_union("langs", "old.langs"), "langs").alias("langs"),
                F.least("first_seen", "old.first_seen").alias("first_seen"),
                F.greatest("last_seen", "old.last_seen").alias("last_seen"),
            )
        )
        version = self.table.version() + 1
        merged = sorted(self.merged_days().union(days))
        files.write_text(
            self.spark, self._days_file(version), "".join(f"{day}\n" for day in merged)
        )
        self.table.upsert(updates_df, version)

    def _days_file(self, version: int) -> str:
        return f"{self.path}/merged-days/{version:010d}.txt"


def list_arrival_days(log_df: DataFrame) -> list[date]:
    """Return the distinct UTC dates of `received_at` in ascending order."""
    return sorted(
        day for (day,) in log_df.select(utc_day("received_at")).distinct().collect()
    )


def term_stats_incremental(
    spark: SparkSession, data_dir: str, min_batches: int = 3
) -> DataFrame:
    """Build the term history from the full log in at least `min_batches` merges and return its statistics."""
    log_df = read_table(spark, data_dir, "search_log")
    days = list_arrival_days(log_df)
    history = TermHistory(spark, make_temp_path(spark, "term-history"))
    history.merge(log_df, days, days_per_batch=max(1, len(days) // min_batches))
    return history.read()


def _filter_by_arrival_days(log_df: DataFrame, days: Sequence[date]) -> DataFrame:
    # The range predicate is pushed down to the scan so it can skip files for other days.
    start = start_of_day(min(days))
    end = start_of_day(max(days) + timedelta(days=1))
    received_at = F.col("received_at")
    return log_df.filter(
        (received_at >= start) & (received_at < end) & utc_day(received_at).isin(*days)
    )


def _aggregate_term_stats(log_df: DataFrame) -> DataFrame:
    return (
        searches(log_df)
        .groupBy("term", "lang")
        .agg(
            F.count("ip").alias("freq"),
            F.min("dt").alias("first_seen"),
            F.max("dt").alias("last_seen"),
        )
        .groupBy("term")
        .agg(
            F.sum("freq").alias("freq"),
            F.collect_list("lang").alias("langs"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
