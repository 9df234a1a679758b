"""Streaming jobs that update ratings from votes and entity versions, regardless of arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import ITEM_TYPE
from qrelmill.functions.clock import utc_day
from qrelmill.operators.entities import ranked_images, usable_links
from qrelmill.operators.joins import skew_join
from qrelmill.operators.judgments import extract_judgments
from qrelmill.operators.ordering import get_latest_per_group
from qrelmill.operators.votes import (
    VOTE_KEY,
    counted_votes,
    is_counted,
    majority_rating,
    tally_votes,
)
from qrelmill.schemas import ENTITY_ID_COLUMN, ITEM_KEY
from qrelmill.sources.stored_tables import DailyTable, KeyedTable
from qrelmill.streaming.job import StreamJob, collect_distinct_days
from qrelmill.workspace import enable_adaptive_execution, is_broadcastable, materialize

_ITEM_KEY_SCHEMA = "term string, language string, result string"

BALLOTS_SCHEMA = f"{_ITEM_KEY_SCHEMA}, rater_id bigint, voted_at timestamp, vote_id bigint, rating int, day date"
CONSENSUS_SCHEMA = f"{_ITEM_KEY_SCHEMA}, positives bigint, negatives bigint, rating int, last_voted_at timestamp, day date"
CURRENT_JUDGMENTS_SCHEMA = "entity_id string, snapshot string, searchTerm string, language string, result string, rating int"


class VoteConsensus(StreamJob):
    """Maintains each item's majority rating. A rater's later vote replaces or withdraws their earlier one.

    The state store holds one fixed-size row per rater and item, so items with many raters do not cause skew.
    Each change is emitted with the vote it replaces, and the delta is applied to the stored tally. An item is
    recounted only when its latest vote is withdrawn, or when a rater who has changed their rating repeats an
    earlier one. To support recounts, changes also go to a changelog partitioned by the day of the item's first vote.
    """

    table = "rater_votes"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ballots = DailyTable(
            spark, f"{folder}/ballots", BALLOTS_SCHEMA, key=["vote_id"]
        )
        self.consensus = KeyedTable(
            spark, f"{folder}/consensus", CONSENSUS_SCHEMA, key=ITEM_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return track_vote_changes(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.consensus.version():
            return
        with enable_adaptive_execution(batch.sparkSession):
            tallies = materialize(self._tallies_after(batch))
            self._log(batch, tallies, batch_id)
            self._publish(tallies, batch_id)

    def result(self) -> DataFrame:
        return self.consensus.read().drop("day")

    def _log(self, changes: DataFrame, tallies: DataFrame, batch_id: int) -> None:
        ballots = changes.drop("old_rating", "old_voted_at", "is_old_lost")
        ballots_with_day = skew_join(
            ballots, tallies.select(*ITEM_KEY, "day"), ITEM_KEY, spread_by=["rater_id"]
        )
        # Rebalance by day; the join's output partitioning would write one file per task and day.
        self.ballots.append(ballots_with_day.hint("rebalance", "day"), batch_id)

    def _publish(self, tallies: DataFrame, batch_id: int) -> None:
        is_valid = ~F.col("is_stale") & _has_votes()
        stale_items = tallies.filter("is_stale").select(*ITEM_KEY, "day")
        updates = (
            tallies.filter(is_valid)
            .drop("is_stale")
            .withColumn("rating", majority_rating())
        )
        if days := collect_distinct_days(stale_items):
            # Materialize for accurate size statistics, so a few stale items can be broadcast without shuffling the log.
            ballots = skew_join(
                self.ballots.read(days),
                materialize(stale_items),
                stale_items.columns,
                ["rater_id"],
                "left_semi",
            )
            last_voted_at = F.max("voted_at").alias("last_voted_at")
            day = F.min("day").alias("day")
            updates = updates.unionByName(
                tally_votes(counted_votes(ballots), last_voted_at, day)
            )
        self.consensus.upsert(updates, batch_id, remove=tallies.filter(~is_valid))

    def _tallies_after(self, changes: DataFrame) -> DataFrame:
        """Return updated tallies for the changed items. `is_stale` flags those that need a recount."""

        def count_delta(rating: int) -> Column:
            return F.count_if(F.col("rating") == rating) - F.count_if(
                F.col("old_rating") == rating
            )

        is_withdrawal = (F.col("old_rating") != 0) & ~is_counted()
        deltas = changes.groupBy(*ITEM_KEY).agg(
            count_delta(1).alias("more_positives"),
            count_delta(-1).alias("more_negatives"),
            F.max(F.when(is_counted(), F.col("voted_at"))).alias("cast_at"),
            F.max(F.when(is_withdrawal, F.col("old_voted_at"))).alias("withdrawn_at"),
            utc_day(F.min("voted_at")).alias("first_day"),
            F.bool_or("is_old_lost").alias("is_old_lost"),
        )
        stored_tallies = self.consensus.read()
        changed_keys = deltas.select(*ITEM_KEY)
        if is_broadcastable(changed_keys):
            # Pre-filter to avoid shuffling unchanged items. For a large batch this would only duplicate the join below.
            stored_tallies = stored_tallies.join(
                changed_keys, list(ITEM_KEY), "left_semi"
            )
        last_voted_at = F.greatest("last_voted_at", "cast_at")
        totals = {
            name: F.zeroifnull(name) + F.col(f"more_{name}")
            for name in ("positives", "negatives")
        }
        tallies = deltas.join(stored_tallies, list(ITEM_KEY), "left").withColumns(
            totals
        )
        return tallies.select(
            *ITEM_KEY,
            *totals,
            last_voted_at.alias("last_voted_at"),
            F.coalesce("day", "first_day").alias("day"),
            (
                F.col("is_old_lost")
                | (F.col("withdrawn_at").eqNullSafe(last_voted_at) & _has_votes())
            ).alias("is_stale"),
        )


class JudgmentUpdates(StreamJob):
    """Maintains the judgments for each entity's latest version.

    The state store holds that version, trimmed to its ranked images and usable links, so a
    late-arriving older version cannot restore deleted judgments.
    """

    table = "entities"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.judgments = KeyedTable(
            spark, f"{folder}/judgments", CURRENT_JUDGMENTS_SCHEMA, key=["entity_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        trimmed = stream.select(
            "id",
            "snapshot",
            "typ",
            ranked_images().alias("claims"),
            usable_links().alias("siteLinks"),
        )
        return get_latest_per_group(trimmed, ["id"], ["snapshot"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        judgments = extract_judgments(
            batch.filter(F.col("typ") == ITEM_TYPE), "snapshot"
        )
        changed_keys = batch.select(F.col("id").alias("entity_id"))
        self.judgments.upsert(
            judgments.withColumnRenamed(ENTITY_ID_COLUMN, "entity_id"),
            batch_id,
            changed_keys,
        )

    def result(self) -> DataFrame:
        return self.judgments.read()


def track_vote_changes(votes: DataFrame) -> DataFrame:
    """Emit each vote that becomes a rater's latest for an item, with `old_rating` and `old_voted_at`.

    Ratings that are neither positive nor negative become 0, as does the old rating of a first vote. The state is a
    plain aggregate: the rater's latest vote for each of the three ratings, tagged with its batch timestamp. A vote
    with a new rating therefore preserves the previous vote, while a repeated rating overwrites a stored vote.
    `is_old_lost` flags changes whose effect on the tally cannot be determined as a result.
    """
    batch_time_ms = F.unix_millis(F.current_timestamp())

    def aggregate_rating_state(rating: int) -> Column:
        # Negate the batch timestamp so that max() picks the first arrival among duplicate votes.
        vote = F.struct(
            "voted_at", "vote_id", "rating", (-F.col("batch")).alias("seniority")
        )
        matching_vote, matching_batch = (
            F.when(F.col("rating") == rating, value) for value in (vote, F.col("batch"))
        )
        return F.struct(
            F.max(matching_vote).alias("vote"),
            F.min(matching_batch).alias("since"),
            F.max(matching_batch).alias("until"),
        )

    def is_from_current_batch(vote: Column) -> Column:
        return vote["seniority"] == -F.col("now")

    def was_in_earlier_batch(rating_state: Column) -> Column:
        return (rating_state["since"] != F.col("now")) | (
            rating_state["until"] != F.col("now")
        )

    ballots = (
        votes.dropna(subset=list(ITEM_KEY))
        .withColumns(
            {
                "rating": F.when(is_counted(), F.col("rating")).otherwise(0),
                "batch": batch_time_ms,
            }
        )
        .groupBy(*VOTE_KEY)
        .agg(F.array(*map(aggregate_rating_state, (1, -1, 0))).alias("ratings"))
        .withColumn("now", batch_time_ms)
        .withColumns(
            {
                "new": F.array_max("ratings.vote"),
                "earlier": F.filter("ratings", was_in_earlier_batch)["vote"],
            }
        )
        .withColumn("old", F.array_max("earlier"))
    )
    # If all earlier votes share a rating, the old rating is known, and only a withdrawal needs the old timestamp.
    needs_old_vote = (F.size("earlier") > 1) | (
        (F.col("new.rating") == 0) & (F.col("old.rating") != 0)
    )
    return ballots.filter(is_from_current_batch(F.col("new"))).select(
        *VOTE_KEY,
        "new.voted_at",
        "new.vote_id",
        "new.rating",
        F.col("old.voted_at").alias("old_voted_at"),
        F.zeroifnull("old.rating").alias("old_rating"),
        (F.exists("earlier", is_from_current_batch) & needs_old_vote).alias(
            "is_old_lost"
        ),
    )


def stream_vote_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the votes as a stream and return each item's majority rating."""
    return VoteConsensus.replay(spark, data_dir)


def stream_judgment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all entity versions as a stream and return the judgments for each entity's latest version."""
    return JudgmentUpdates.replay(spark, data_dir)


def _has_votes() -> Column:
    return F.col("positives") + F.col("negatives") > 0
