"""Ranking metrics for recorded searches, evaluated against relevance judgments."""

from itertools import accumulate
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qrelmill.defaults import PAGE_HITS
from qrelmill.functions.columns import array_literal
from qrelmill.operators.joins import skew_join
from qrelmill.operators.judgments import rating_counts
from qrelmill.operators.responses import SEARCH_KEY, get_latest_rankings
from qrelmill.workspace import materialize

# Smaller differences in average precision are floating-point noise and count as ties.
_FLOAT_TOLERANCE = 1e-9


def find_rated_positions(
    responses: DataFrame, items: DataFrame, two_sided: bool = False
) -> DataFrame:
    """Find the positions of rated `items` in the latest valid response of each search that has ratings.

    Returns one row per term, language and synonyms setting. `positives` and `negatives` count all rated
    results for the search; `good` and `bad` hold the sorted, 1-based positions at which the returned
    ones first appear. Array sizes are bounded by the ranking length. With `two_sided`, a search must
    have both positive and negative ratings. Response bodies of excluded searches are never parsed.
    """
    items = materialize(items)
    totals = items.groupBy("term", "language").agg(*rating_counts())
    if two_sided:
        totals = totals.filter((F.col("positives") > 0) & (F.col("negatives") > 0))
    rated_responses = skew_join(
        responses, materialize(totals), ["term", "language"], spread_by=["response_id"]
    )

    def collect_positions(rating: int) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("rating") == rating, F.col("place")))
        )

    # The rankings are already partitioned by term and language, so the join shuffles the items but no hits.
    return (
        skew_join(
            items,
            get_latest_rankings(rated_responses),
            ["term", "language"],
            spread_by=["result"],
        )
        .withColumn("place", F.nullifzero(F.array_position("titles", F.col("result"))))
        .groupBy(*SEARCH_KEY, "positives", "negatives")
        .agg(collect_positions(1).alias("good"), collect_positions(-1).alias("bad"))
    )


def compute_ranking_metrics(
    responses: DataFrame, items: DataFrame, k: int = PAGE_HITS
) -> DataFrame:
    """Compute precision@k, nDCG@k, and full-ranking recall and average precision for each search."""
    num_relevant = F.col("positives")
    relevant_ranks = F.col("good")
    top_k_ranks = F.filter(relevant_ranks, lambda rank: rank <= k)
    precisions = F.transform(relevant_ranks, lambda rank, index: (index + 1) / rank)
    discounted_gains = F.transform(top_k_ranks, lambda rank: 1 / F.log2(rank + 1))
    ideal_dcg_values = array_literal(
        accumulate(1 / log2(rank + 1) for rank in range(1, k + 1)), "double"
    )
    ideal_dcg = F.element_at(
        ideal_dcg_values, F.least(num_relevant, F.lit(k)).cast("int")
    )
    return find_rated_positions(responses, items.filter(F.col("rating") == 1)).select(
        *SEARCH_KEY,
        (F.array_size(top_k_ranks) / k).alias(f"precision_at_{k}"),
        (F.array_size(relevant_ranks) / num_relevant).alias("recall"),
        (_array_sum(precisions, "double") / num_relevant).alias("average_precision"),
        (_array_sum(discounted_gains, "double") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )


def pair_average_precisions(metrics: DataFrame) -> DataFrame:
    """Return average precision with synonyms `on` and `off`, and the `gain`, per term and language that has both."""
    precision = F.col("average_precision")
    synonyms = F.col("synonyms")
    return (
        metrics.groupBy("term", "language")
        .agg(
            F.max(F.when(synonyms, precision)).alias("on"),
            F.max(F.when(~synonyms, precision)).alias("off"),
        )
        .dropna(subset=["on", "off"])
        .withColumn("gain", F.col("on") - F.col("off"))
    )


def compute_synonym_effects(metrics: DataFrame) -> DataFrame:
    """Summarize paired average precision per language: means, wins, losses and standard error of the mean gain."""
    gain = F.col("gain")
    return (
        pair_average_precisions(metrics)
        .groupBy("language")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("on").alias("mean_on"),
            F.avg("off").alias("mean_off"),
            F.count_if(gain > _FLOAT_TOLERANCE).alias("wins"),
            F.count_if(gain < -_FLOAT_TOLERANCE).alias("losses"),
            (F.stddev_samp(gain) / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )


def count_pair_orderings(responses: DataFrame, items: DataFrame) -> DataFrame:
    """Count correctly and incorrectly ordered (positive, negative) result pairs for each search.

    Pairs are counted without being materialized: a returned result outranks every result with the
    opposite rating except those that precede it. `undecided` counts pairs where neither was returned.
    """

    def count_outranked(
        ranks_col: str, other_ranks_col: str, other_total_col: str
    ) -> Column:
        def count_below(rank: Column) -> Column:
            return F.col(other_total_col) - F.array_size(
                F.filter(other_ranks_col, lambda other: other < rank)
            )

        return _array_sum(F.transform(ranks_col, count_below), "bigint")

    missing_positives = F.col("positives") - F.array_size("good")
    missing_negatives = F.col("negatives") - F.array_size("bad")
    return find_rated_positions(responses, items, two_sided=True).select(
        *SEARCH_KEY,
        count_outranked("good", "bad", "negatives").alias("correct"),
        count_outranked("bad", "good", "positives").alias("wrong"),
        (missing_positives * missing_negatives).alias("undecided"),
    )


def _array_sum(values: Column, data_type: str) -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)
