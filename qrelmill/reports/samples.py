"""Sampling strategies for the terms, languages and hits shown to raters."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import PAGE_HITS, SAMPLE_TERMS, SEED
from qrelmill.operators.responses import get_valid_responses
from qrelmill.operators.sampling import (
    pick_language,
    sample_hits,
    stratified_sample,
    weighted_sample,
)
from qrelmill.operators.terms import term_frequency, term_stats
from qrelmill.sources.inputs import read_responses, read_searches
from qrelmill.workspace import checkpoint


def term_sample_weighted(
    spark: SparkSession, data_dir: str, n: int = SAMPLE_TERMS, seed: int = SEED
) -> DataFrame:
    """Sample `n` terms without replacement, weighted by frequency, in draw order."""
    return weighted_sample(term_frequency(read_searches(spark, data_dir)), n, seed=seed)


def term_sample_head_tail(
    spark: SparkSession,
    data_dir: str,
    n: int = SAMPLE_TERMS,
    threshold: int = 50,
    seed: int = SEED,
) -> DataFrame:
    """Uniformly sample `n // 2` terms from each stratum: head (frequency >= `threshold`) and tail (the rest)."""
    stratum = (
        F.when(F.col("freq") >= threshold, "head").otherwise("tail").alias("stratum")
    )
    terms = term_frequency(read_searches(spark, data_dir)).select(
        stratum, "term", "freq"
    )
    return stratified_sample(terms, "stratum", n // 2, seed=seed).drop("draw")


def term_sample_per_language(
    spark: SparkSession, data_dir: str, n: int = 100, seed: int = SEED
) -> DataFrame:
    """Sample `n` terms per language, weighted by frequency, so that low-traffic languages are also rated."""
    terms = term_frequency(read_searches(spark, data_dir), "lang")
    return stratified_sample(terms, "lang", n, weight="freq", seed=seed).drop("draw")


def term_language_pick(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """For each term, select which of its languages a collection run would search in."""
    return pick_language(term_stats(read_searches(spark, data_dir)), seed).drop("freq")


def response_hits_sample(
    spark: SparkSession, data_dir: str, k: int = PAGE_HITS, seed: int = SEED
) -> DataFrame:
    """Sample `k` of the top hits from each valid response and rank them by score."""
    responses = get_valid_responses(read_responses(spark, data_dir)).select(
        "response_id", "hits"
    )
    return sample_hits(responses, k, key="response_id", seed=seed)


def term_inclusion_probabilities(
    spark: SparkSession, data_dir: str, n: int = SAMPLE_TERMS
) -> DataFrame:
    """Compute each term's inclusion probability in a frequency-weighted sample of size `n`.

    `weight` is the inverse-probability-weighted frequency, which scales the sample up to total traffic.
    The probability is the exponential CDF at the threshold where the expected sample size is `n`
    (Rosén, "Asymptotic theory for order sampling", 1997).
    """
    terms = checkpoint(
        term_frequency(read_searches(spark, data_dir)).filter(F.col("freq") > 0)
    )
    # Safe to collect to the driver: N searches yield fewer than sqrt(2N) distinct frequencies.
    histogram = terms.groupBy("freq").count().toArrow()
    freq = histogram["freq"].to_numpy()
    count = histogram["count"].to_numpy()
    probability = (
        -F.expm1(-_solve_inclusion_threshold(freq, count, n) * F.col("freq"))
        if count.sum() > n
        else F.lit(1.0)
    )
    return terms.withColumns(
        {"probability": probability, "weight": F.col("freq") / probability}
    )


def _solve_inclusion_threshold(freq: np.ndarray, count: np.ndarray, n: int) -> float:
    """Solve sum(count * (1 - exp(-t * freq))) = n for t using Newton's method.

    The sum is concave, so the iteration converges monotonically from below.
    """
    order = np.argsort(freq)
    freq = freq[order].astype(float)
    count = count[order]
    t = 0.0
    while True:
        step = (n + count @ np.expm1(-t * freq)) / (count @ (freq * np.exp(-t * freq)))
        if step <= 1e-15 * t:
            return float(t)
        t += step
