"""Streaming jobs over the search log that deduplicate redelivered requests."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import PAGE_HITS
from qrelmill.functions.clock import (
    DAY_SECONDS,
    seconds_between,
    start_of_day,
    time_bucket,
    utc_day,
    utc_hour,
)
from qrelmill.functions.columns import any_of
from qrelmill.operators.joins import skew_join
from qrelmill.operators.judgments import get_undisputed_items
from qrelmill.operators.requests import is_late, searches
from qrelmill.operators.responses import first_positions
from qrelmill.operators.sessions import (
    SESSION_GAP_SECONDS,
    build_partial_sessions,
    with_merged_sessions,
)
from qrelmill.sources.inputs import read_table
from qrelmill.sources.stored_tables import DailyTable, KeyedTable
from qrelmill.streaming.job import StreamJob, collect_distinct_days
from qrelmill.workspace import checkpoint, materialize

SEARCHES_SCHEMA = "request_id bigint, day date, dt timestamp, term string, ip string, lang string, hit_count int"
HOURLY_TRAFFIC_SCHEMA = "hour timestamp, lang string, searches bigint, zero_hits bigint"
SESSIONS_SCHEMA = """
    session bigint, day date, ip string, first_dt timestamp, searches bigint, terms bigint,
    last struct<dt: timestamp, request_id: bigint, is_empty: boolean>
"""
SESSION_TERMS_SCHEMA = "session bigint, day date, term string"
ALERTS_SCHEMA = (
    "request_id bigint, day date, term string, lang string, result string, pos int"
)

# Sentinel partition for the terms of all sessions longer than one day.
_LONG_SESSION_PARTITION = date(1970, 1, 1)


class SearchIngest(StreamJob):
    """Ingests request events into a deduplicated table of searches, partitioned by day."""

    table = "search_log"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.searches = DailyTable(
            spark, f"{folder}/searches", SEARCHES_SCHEMA, key=["request_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _flatten_searches(stream).drop("late")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.searches.append_new(batch, batch_id, *_get_days_and_time_filter(batch))

    def result(self) -> DataFrame:
        return self.searches.read()


class HourlyTraffic(StreamJob):
    """Counts total and zero-hit searches per hour and language. Late searches go to a separate table."""

    table = "search_log"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.on_time = DailyTable(
            spark, f"{folder}/on-time", SEARCHES_SCHEMA, key=["request_id"]
        )
        self.late = DailyTable(
            spark, f"{folder}/late", SEARCHES_SCHEMA, key=["request_id"]
        )
        self.hours = KeyedTable(
            spark, f"{folder}/hours", HOURLY_TRAFFIC_SCHEMA, key=["hour", "lang"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _flatten_searches(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        days, time_filter = _get_days_and_time_filter(batch)
        self.late.append_new(
            batch.filter("late").drop("late"), batch_id, days, time_filter
        )
        self.on_time.append_new(
            batch.filter(~F.col("late")).drop("late"), batch_id, days, time_filter
        )
        new_counts = (
            self.on_time.read(days, batch=batch_id)
            .groupBy(utc_hour("dt").alias("hour"), "lang")
            .agg(
                F.count("*").alias("searches"),
                F.count_if(F.col("hit_count") == 0).alias("zero_hits"),
            )
        )
        self.hours.add_counts(new_counts, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class SearchSessions(StreamJob):
    """Sessionizes on-time searches by IP address, including sessions that are still open.

    Each batch is aggregated into partial sessions and merged with adjacent stored sessions, which it may extend at
    either end or bridge. Searches from earlier batches are never reprocessed. Distinct terms are kept in a separate
    table, partitioned by session start day, or in `_LONG_SESSION_PARTITION` for sessions longer than a day. A batch
    therefore scans only its own days, the preceding day and that partition, even if a gateway's session never ends.
    """

    table = "search_log"

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self.searches = DailyTable(
            spark, f"{folder}/searches", SEARCHES_SCHEMA, key=["request_id"]
        )
        self.terms = DailyTable(
            spark,
            f"{folder}/terms",
            SESSION_TERMS_SCHEMA,
            key=["day", "session", "term"],
        )
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", SESSIONS_SCHEMA, key=["session"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            _flatten_searches(stream)
            .filter(F.col("ip").isNotNull() & ~F.col("late"))
            .drop("late")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        days, time_filter = _get_days_and_time_filter(batch)
        if not days or batch_id <= self.sessions.version():
            return
        self.searches.append_new(batch, batch_id, days, time_filter)
        new_searches = self.searches.read(days, batch=batch_id).withColumn(
            "slot", time_bucket("dt", self.gap_seconds)
        )
        new_partials = build_partial_sessions(new_searches)
        partials = new_partials.unionByName(
            self._sessions_near(new_partials, min(days)), allowMissingColumns=True
        )
        is_long_session = (
            seconds_between("whole.first_dt", "whole.last.dt") > DAY_SECONDS
        )
        target_partition = F.when(
            is_long_session, F.lit(_LONG_SESSION_PARTITION)
        ).otherwise(utc_day("whole.first_dt"))
        partials = materialize(
            with_merged_sessions(partials, self.gap_seconds).withColumn(
                "home", target_partition
            )
        )

        new_term_counts = (
            self._add_terms(new_searches, partials, batch_id)
            .groupBy("session")
            .agg(F.count("*").alias("added"))
        )
        sessions = (
            partials.select(
                "ip",
                F.col("home").alias("day"),
                "whole.*",
                F.when(_is_in_target_partition(), F.col("terms")).alias("terms"),
            )
            .groupBy("session", "day", "ip", "first_dt", "searches", "last")
            .agg(F.sum("terms").alias("terms"))
            .join(new_term_counts, "session", "left")
            .withColumn("terms", F.zeroifnull("terms") + F.zeroifnull("added"))
        )
        self.sessions.upsert(
            sessions.drop("added"),
            batch_id,
            remove=partials.filter(F.col("slot").isNull()),
        )

    def result(self) -> DataFrame:
        last_dt = F.col("last.dt").alias("last_dt")
        ended_empty = F.col("last.is_empty").alias("ended_empty")
        return self.sessions.read().select(
            "ip", "first_dt", last_dt, "searches", "terms", ended_empty
        )

    def _sessions_near(self, new_partials: DataFrame, first_day: date) -> DataFrame:
        ip_time_ranges = new_partials.groupBy("ip").agg(
            F.min("first_dt").alias("since"), F.max("last.dt").alias("until")
        )
        # A literal bound is pushed down to the scan, which then skips sessions from earlier days.
        lower_bound = start_of_day(first_day) - timedelta(seconds=self.gap_seconds)
        return (
            self.sessions.read()
            .filter(F.col("last.dt") >= lower_bound)
            .join(ip_time_ranges, "ip")
            .filter(seconds_between("last.dt", "since") <= self.gap_seconds)
            .filter(seconds_between("until", "first_dt") <= self.gap_seconds)
            .drop("since", "until")
        )

    def _add_terms(
        self, new_searches: DataFrame, partials: DataFrame, batch_id: int
    ) -> DataFrame:
        """Append terms from new searches and moved sessions under their merged session. Return the inserted rows."""
        target_partitions, source_partitions = partials.agg(
            F.collect_set("home"),
            F.collect_set(F.when(~_is_in_target_partition(), F.col("day"))),
        ).first()
        moved_sessions = partials.filter(~_is_in_target_partition()).select(
            "day", "session", "home", "whole"
        )
        new_terms = skew_join(
            new_searches,
            partials.select("ip", "slot", "home", "whole"),
            ["ip", "slot"],
            ["request_id"],
        )
        moved_terms = skew_join(
            self.terms.read(source_partitions),
            moved_sessions,
            ["day", "session"],
            spread_by=["term"],
        )
        columns = ("whole.session", F.col("home").alias("day"), "term")
        self.terms.append_new(
            new_terms.select(*columns).union(moved_terms.select(*columns)),
            batch_id,
            target_partitions,
        )
        return self.terms.read(target_partitions, batch=batch_id)


class BadResultsShown(StreamJob):
    """Records an alert for each first-page result that the evaluation table rates negatively for that search."""

    table = "search_log"

    def __init__(self, spark: SparkSession, folder: str, rated_results: DataFrame):
        super().__init__(spark, folder)
        bad_results = get_undisputed_items(rated_results).filter(F.col("rating") == -1)
        self.bad = materialize(
            bad_results.select("term", F.col("language").alias("lang"), "result")
        )
        self.alerts = DailyTable(
            spark, f"{folder}/alerts", ALERTS_SCHEMA, key=["request_id", "result"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        first_page = F.slice("hits.title", 1, PAGE_HITS).alias("titles")
        return searches(stream).select(
            "request_id", utc_day("dt").alias("day"), "term", "lang", first_page
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        bad_impressions = skew_join(
            first_positions(batch), self.bad, self.bad.columns, spread_by=["request_id"]
        )
        self.alerts.append_new(
            checkpoint(bad_impressions), batch_id, collect_distinct_days(batch)
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("day")


def stream_search_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the search log as a stream and return the deduplicated searches."""
    return SearchIngest.replay(spark, data_dir)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the search log as a stream and return on-time search counts per hour and language."""
    return HourlyTraffic.replay(spark, data_dir)


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the search log as a stream and return sessions, flagging those whose last search had no hits."""
    return SearchSessions.replay(spark, data_dir)


def stream_bad_results_shown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the search log as a stream and return first-page results rated negatively in the evaluation table."""
    return BadResultsShown.replay(
        spark, data_dir, rated_results=read_table(spark, data_dir, "rated_results")
    )


def _flatten_searches(search_log: DataFrame) -> DataFrame:
    day = utc_day("dt").alias("day")
    late = is_late().alias("late")
    return searches(search_log).select(
        "request_id", day, "dt", "term", "ip", "lang", "hit_count", late
    )


def _is_in_target_partition() -> Column:
    """Check whether a stored session already has its merged session's ID and partition. Null for new partials."""
    is_in_place = (F.col("session") == F.col("whole.session")) & (
        F.col("day") == F.col("home")
    )
    return F.when(F.col("slot").isNull(), is_in_place)


def _get_days_and_time_filter(batch: DataFrame) -> tuple[list[date], Column]:
    """Return the batch's distinct days and a pushdown predicate covering its `dt` range on each day."""
    day_ranges = (
        batch.groupBy("day")
        .agg(F.min(F.unix_micros("dt")), F.max(F.unix_micros("dt")))
        .collect()
    )
    bounds = (
        [F.timestamp_micros(F.lit(micros)) for micros in min_max]
        for _, *min_max in day_ranges
    )
    return [row.day for row in day_ranges], any_of(
        F.col("dt").between(start, end) for start, end in bounds
    )
