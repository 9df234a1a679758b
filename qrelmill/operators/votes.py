"""Deduplicate, filter and aggregate rater votes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qrelmill.functions.columns import is_finite
from qrelmill.operators.judgments import rating_counts
from qrelmill.operators.ordering import get_latest_per_group
from qrelmill.schemas import ITEM_KEY

VOTE_KEY = (*ITEM_KEY, "rater_id")


def get_latest_votes(votes: DataFrame) -> DataFrame:
    """Return the latest vote per rater and item regardless of rating, dropping votes with nulls in the item key."""
    return get_latest_per_group(
        votes.dropna(subset=list(ITEM_KEY)), VOTE_KEY, ["voted_at", "vote_id"]
    )


def is_counted() -> Column:
    """Return whether a latest vote is positive or negative. Any other rating retracts the rater's earlier votes."""
    return F.col("rating").isin(1, -1)


def counted_votes(votes: DataFrame) -> DataFrame:
    """Return the latest votes that have a positive or negative rating."""
    return get_latest_votes(votes).filter(is_counted())


def tally_votes(valid_votes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate votes per item into `positives`, `negatives`, any `extra_aggs` and the majority `rating`."""
    return (
        valid_votes.groupBy(*ITEM_KEY)
        .agg(*rating_counts(), *extra_aggs)
        .withColumn("rating", majority_rating())
    )


def majority_rating() -> Column:
    """Return the rating with the most votes, or null on a tie."""
    net_votes = F.col("positives") - F.col("negatives")
    return F.when(net_votes > 0, 1).when(net_votes < 0, -1)


def vote_margin() -> Column:
    """Return the absolute difference between the positive and negative vote counts."""
    return F.abs(F.col("positives") - F.col("negatives"))


def get_consensus_items(votes: DataFrame, min_margin: int) -> DataFrame:
    """Return the vote tallies of items with a vote margin of at least `min_margin`, excluding ties."""
    return tally_votes(counted_votes(votes)).filter(vote_margin() >= max(min_margin, 1))


def count_votes_by_score(valid_votes: DataFrame) -> DataFrame:
    """Count votes as `positives` and `negatives` for each distinct finite `score`."""
    return (
        valid_votes.filter(is_finite(F.col("score")))
        .groupBy("score")
        .agg(*rating_counts())
    )
