"""Reports on search quality and the effect of synonyms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import PAGE_HITS, SEED, SNAPSHOT
from qrelmill.operators.judgments import (
    extract_judgments,
    get_undisputed_items,
    unquote_titles,
)
from qrelmill.operators.metrics import (
    count_pair_orderings,
    pair_average_precisions,
    compute_ranking_metrics,
    compute_synonym_effects,
)
from qrelmill.operators.requests import deduplicate_requests
from qrelmill.operators.resampling import EXACT_DECIMAL_TYPE, bootstrap_mean
from qrelmill.operators.terms import term_searches
from qrelmill.sources.inputs import (
    read_items,
    read_responses,
    read_searches,
    read_table,
)


def search_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, average precision and nDCG for each recorded search with a relevant result.

    A result is relevant if the evaluation table rates it 1 and never -1. Each search is scored on its latest
    valid response, and duplicate titles count only at their first position.
    """
    return _compute_metrics(read_responses(spark, data_dir), data_dir)


def traffic_weighted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic-weighted nDCG per language to reflect the quality users experience.

    `measured` counts the searches that have an evaluation. `plain_ndcg` is the unweighted mean over their terms.
    """
    ndcg = F.col(f"ndcg_at_{PAGE_HITS}")
    searches = F.col("searches")
    metrics_df = _compute_metrics(
        read_responses(spark, data_dir).filter("synonyms"), data_dir
    )
    measured_searches = F.sum(F.when(ndcg.isNotNull(), searches).otherwise(0))
    return (
        term_searches(
            deduplicate_requests(read_searches(spark, data_dir), "term", "lang"), "lang"
        )
        .join(
            metrics_df.select("term", F.col("language").alias("lang"), ndcg),
            ["lang", "term"],
            "left",
        )
        .groupBy("lang")
        .agg(
            F.sum(searches).alias("searches"),
            measured_searches.alias("measured"),
            F.try_divide(F.sum(ndcg * searches), measured_searches).alias(
                "weighted_ndcg"
            ),
            F.avg(ndcg).alias("plain_ndcg"),
        )
    )


def synonym_effect_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired comparison of average precision with synonyms on and off, per language.

    `wins` and `losses` count the searches that synonyms help and hurt. `std_error` refers to the mean gain.
    """
    return compute_synonym_effects(search_quality_metrics(spark, data_dir))


def synonym_effect_bootstrap(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = SEED
) -> DataFrame:
    """Estimate the mean gain in average precision from synonyms, with a 95% bootstrap confidence interval.

    Resampling is done by term because a term's results in different languages are not independent.
    """
    mean_gain = F.sum(F.col("gain").cast(EXACT_DECIMAL_TYPE)).cast("double") / F.count(
        "*"
    )
    gains_df = (
        pair_average_precisions(search_quality_metrics(spark, data_dir))
        .groupBy("term")
        .agg(mean_gain.alias("gain"))
    )
    return bootstrap_mean(gains_df, "term", "gain", resamples, seed=seed).toDF(
        "terms", "gain", "low", "high"
    )


def claim_rank_pair_accuracy(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Count how often the search service ranks a term's preferred image above its deprecated one."""
    items_df = get_undisputed_items(
        unquote_titles(extract_judgments(read_items(spark, data_dir, snapshot)))
    )
    return (
        count_pair_orderings(read_responses(spark, data_dir), items_df)
        .groupBy("language", "synonyms")
        .agg(*(F.sum(name).alias(name) for name in ("correct", "wrong", "undecided")))
        .filter(F.col("correct") + F.col("wrong") + F.col("undecided") > 0)
    )


def _compute_metrics(responses_df: DataFrame, data_dir: str) -> DataFrame:
    rated_results_df = read_table(responses_df.sparkSession, data_dir, "rated_results")
    return compute_ranking_metrics(responses_df, get_undisputed_items(rated_results_df))
