"""Joint estimation of rater accuracy and item relevance.

This is expectation-maximization (EM) with one accuracy per rater, based on Dawid and Skene, "Maximum
likelihood estimation of observer error-rates using the EM algorithm" (1979). An item's `relevance` is
initialized to its fraction of positive votes. Each iteration sets a rater's accuracy to their smoothed mean
agreement with the items' relevance, then weights every vote by the log odds of its rater's accuracy.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.functions.columns import array_literal
from qrelmill.functions.text import fingerprint
from qrelmill.models.logistic import sigmoid
from qrelmill.operators.joins import HotKeys
from qrelmill.operators.ordering import assign_row_ids
from qrelmill.operators.votes import counted_votes
from qrelmill.schemas import ITEM_KEY
from qrelmill.sources.inputs import read_table
from qrelmill.workspace import checkpoint, materialize, make_temp_path

ITERATIONS = 20

# Accuracies are inlined as an array literal for up to this many raters, and joined above that.
MAX_INLINE_RATERS = 50_000


class ReliabilityEstimates(NamedTuple):
    """`raters` has `rater_id`, `votes` and `accuracy`; `items` has the item key and `relevance`."""

    raters: DataFrame
    items: DataFrame


def rater_reliability(
    spark: SparkSession, data_dir: str, items_output: str = ""
) -> DataFrame:
    """Return each rater's accuracy, and write item relevance to the new directory `items_output` or a temp path."""
    raters, items = estimate_reliability(
        counted_votes(read_table(spark, data_dir, "rater_votes"))
    )
    items.write.parquet(items_output or make_temp_path(spark, "item-relevance"))
    return raters


def estimate_reliability(
    counted_votes_df: DataFrame,
    iterations: int = ITERATIONS,
    max_inline: int = MAX_INLINE_RATERS,
) -> ReliabilityEstimates:
    """Run a fixed number of EM iterations on the output of `counted_votes`."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    votes = checkpoint(counted_votes_df.select(*ITEM_KEY, "rater_id", "rating"))
    raters = assign_row_ids(
        votes.groupBy("rater_id").agg(F.count("*").alias("votes")), name="rater"
    )
    rater_count = raters.count()
    if rater_count <= max_inline:
        return _estimate_with_inline_accuracies(votes, raters, rater_count, iterations)
    return _estimate_with_joined_accuracies(votes, iterations)


def _estimate_with_inline_accuracies(
    votes: DataFrame, raters: DataFrame, rater_count: int, iterations: int
) -> ReliabilityEstimates:
    """Group votes into per-item arrays once, so each iteration is one scan that shuffles only per-rater sums.

    An item has at most one vote per rater, so the limit on raters also bounds the size of these arrays.
    """
    item_votes = checkpoint(
        votes.join(F.broadcast(raters), "rater_id")
        .groupBy(*ITEM_KEY)
        .agg(
            F.collect_list(
                F.struct(F.col("rater").cast("int").alias("rater"), "rating")
            ).alias("ballot")
        )
    )
    relevance = F.array_size(
        F.filter("ballot", lambda vote: vote["rating"] == 1)
    ) / F.array_size("ballot")
    for _ in range(iterations):
        exploded_votes = item_votes.select(
            relevance.alias("relevance"), "ballot"
        ).select("relevance", F.inline("ballot"))
        accuracy_by_rater = dict(
            exploded_votes.groupBy("rater").agg(_rater_accuracy()).collect()
        )
        accuracies = array_literal(
            (accuracy_by_rater[rater] for rater in range(rater_count)), "double"
        )
        relevance = _relevance_from_votes(accuracies)
    return ReliabilityEstimates(
        raters.select(
            "rater_id", "votes", accuracies[F.col("rater")].alias("accuracy")
        ),
        item_votes.select(*ITEM_KEY, relevance.alias("relevance")),
    )


def _relevance_from_votes(accuracies: Column) -> Column:
    def add_log_odds(acc: Column, vote: Column) -> Column:
        return acc + _vote_log_odds(vote["rating"], accuracies[vote["rater"]])

    return sigmoid(F.aggregate("ballot", F.lit(0.0), add_log_odds))


def _estimate_with_joined_accuracies(
    votes: DataFrame, iterations: int
) -> ReliabilityEstimates:
    """Pre-partition the votes once by item and once by rater, so that iterations shuffle only the estimates."""
    ratings = votes.select(fingerprint(*ITEM_KEY).alias("item"), "rater_id", "rating")
    hot_items = HotKeys.find(ratings, ["item"])
    hot_raters = HotKeys.find(ratings, ["rater_id"])
    by_item = _partition_and_persist_votes(ratings, hot_items, "rater_id")
    by_rater = _partition_and_persist_votes(ratings, hot_raters, "item")
    try:
        items = ratings.groupBy("item").agg(
            F.avg((F.col("rating") == 1).cast("double")).alias("relevance")
        )
        for _ in range(iterations):
            raters = materialize(
                by_item.join(hot_items.repeat(items), hot_items.join_columns)
                .groupBy("rater_id")
                .agg(F.count("*").alias("votes"), _rater_accuracy().alias("accuracy"))
            )
            items = (
                by_rater.join(hot_raters.repeat(raters), hot_raters.join_columns)
                .groupBy("item")
                .agg(
                    sigmoid(
                        F.sum(_vote_log_odds(F.col("rating"), F.col("accuracy")))
                    ).alias("relevance")
                )
            )
        item_keys = (
            votes.select(*ITEM_KEY)
            .distinct()
            .withColumn("item", fingerprint(*ITEM_KEY))
        )
        return ReliabilityEstimates(
            raters, item_keys.join(materialize(items), "item").drop("item")
        )
    finally:
        by_item.unpersist()
        by_rater.unpersist()


def _partition_and_persist_votes(
    votes: DataFrame, hot_keys: HotKeys, salt_by: str
) -> DataFrame:
    salted_votes = hot_keys.spread(votes, [salt_by])
    return (
        salted_votes.repartition(*hot_keys.join_columns)
        .sortWithinPartitions(*hot_keys.join_columns)
        .persist()
    )


def _rater_accuracy() -> Column:
    agreement = F.when(F.col("rating") == 1, F.col("relevance")).otherwise(
        1 - F.col("relevance")
    )
    return (1 + F.sum(agreement)) / (2 + F.count("*"))


def _vote_log_odds(rating: Column, accuracy: Column) -> Column:
    return rating * F.log(accuracy / (1 - accuracy))
