from collections import Counter
from math import exp, sqrt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from qrelmill.operators.responses import get_valid_responses
from qrelmill.operators.sampling import (
    pick_language,
    sample_hits,
    stratified_sample,
    weighted_sample,
)
from qrelmill.plans.candidates import candidates_collect
from qrelmill.reports import samples
from qrelmill.reports.quality import synonym_effect_bootstrap
from qrelmill.reports.responses import response_hits_flatten
from qrelmill.steps.requests import frequency_per_term
from qrelmill.streaming.terms import stream_term_sample
from tests.awkward import generate_edge_case_tables
from tests.building import hit, make_numbered_hits, request, response, write_tables
from tests.comparing import to_sorted_rows


def assert_within_binomial_tolerance(observed, trials, probability):
    assert abs(observed - trials * probability) <= 4 * sqrt(
        trials * probability * (1 - probability)
    )


def compute_inclusion_probabilities(freq: dict[str, int], n: int) -> dict[str, float]:
    low, high = 0.0, 100.0
    for _ in range(70):
        t = (low + high) / 2
        low, high = (
            (t, high) if sum(1 - exp(-t * f) for f in freq.values()) < n else (low, t)
        )
    return {term: 1 - exp(-t * f) for term, f in freq.items()}


def assert_sampled_by_weight(sampled: list[str], freq: dict[str, int]):
    assert len(set(sampled)) == len(sampled) and all(freq[term] > 0 for term in sampled)
    probs = compute_inclusion_probabilities(freq, len(sampled))
    for threshold in set(freq.values()):
        probs_above = [probs[term] for term in freq if freq[term] >= threshold]
        stddev = sqrt(sum(p * (1 - p) for p in probs_above))
        assert (
            abs(sum(freq[term] >= threshold for term in sampled) - sum(probs_above))
            <= 4 * stddev + 2
        )


@pytest.fixture(scope="module")
def freq(spark, large_sample_dir):
    return dict(to_sorted_rows(frequency_per_term(spark, large_sample_dir)))


def test_weighted_sample_and_its_prefix_follow_term_frequency(
    spark, large_sample_dir, freq
):
    rows = to_sorted_rows(samples.term_sample_weighted(spark, large_sample_dir))
    assert [draw for draw, _, _ in rows] == list(range(1, 1001))
    assert all(freq[term] == count for _, term, count in rows)
    for n in (100, 1000):
        assert_sampled_by_weight([term for _, term, _ in rows[:n]], freq)


def test_streaming_sample_follows_term_frequency(spark, data_dir):
    freq = {f"term {n}": 1 + 400 // (n + 1) for n in range(3000)}
    log = [request(term) for term, count in freq.items() for _ in range(count)]
    sampled = [
        term
        for (term,) in to_sorted_rows(
            stream_term_sample(spark, data_dir(search_log=log + log[-1:] * 500), n=300)
        )
    ]
    assert len(sampled) == 300
    assert_sampled_by_weight(sampled, freq)


def test_draws_without_replacement_are_proportional_to_remaining_weights(spark):
    weights, trials = {"a": 1, "b": 3, "c": 6}, 20_000
    choices = F.explode(
        F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    )
    strata = spark.range(trials).select("id", choices.alias("term", "freq"))
    draw_pairs = (
        stratified_sample(strata, "id", 2, "freq")
        .groupBy("id")
        .pivot("draw", [1, 2])
        .agg(F.first("term"))
    )
    for (first, second), count in Counter(
        (row[1], row[2]) for row in draw_pairs.collect()
    ).items():
        assert_within_binomial_tolerance(
            count, trials, weights[first] / 10 * weights[second] / (10 - weights[first])
        )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    terms = spark.range(500).select(
        F.col("id").cast("string").alias("term"), (F.col("id") % 9).alias("freq")
    )
    sample = to_sorted_rows(weighted_sample(terms, 50))
    assert sample == to_sorted_rows(
        weighted_sample(terms.repartition(7).sortWithinPartitions(F.desc("term")), 50)
    )
    assert sample != to_sorted_rows(weighted_sample(terms, 50, seed=1))


@pytest.mark.parametrize(
    "dataset",
    [
        candidates_collect,
        samples.term_sample_weighted,
        samples.term_language_pick,
        samples.response_hits_sample,
        synonym_effect_bootstrap,
    ],
)
def test_sampling_is_independent_of_row_order_and_file_layout(spark, tmp_path, dataset):
    tables = generate_edge_case_tables(seed=3)
    original_dir = write_tables(tmp_path / "forwards", tables)
    reversed_dir = write_tables(
        tmp_path / "backwards",
        {name: rows[::-1] for name, rows in tables.items()},
        files=5,
    )
    sampled = to_sorted_rows(dataset(spark, original_dir))
    assert sampled and sampled == to_sorted_rows(dataset(spark, reversed_dir))


def test_rows_without_positive_weight_are_never_sampled(spark):
    weights = [("a", 1.0), ("b", 0.0), ("c", None), ("d", float("nan"))]
    terms = spark.createDataFrame(weights, "term string, freq double")
    assert weighted_sample(terms, 3).collect() == [(1, "a", 1.0)]
    with pytest.raises(ValueError):
        weighted_sample(terms, 3, strict=True)


@pytest.mark.parametrize("weight", [-1.0, float("inf")])
def test_rejects_negative_and_infinite_weights(spark, weight):
    with pytest.raises(PySparkException, match="weights must be"):
        weighted_sample(
            spark.createDataFrame([("a", weight)], "term string, freq double")
        ).collect()


def test_head_and_tail_strata_are_sampled_separately_and_uniformly(
    spark, large_sample_dir, freq
):
    rows = to_sorted_rows(samples.term_sample_head_tail(spark, large_sample_dir))
    assert {term for stratum, term, _ in rows if stratum == "head"} == {
        term for term in freq if freq[term] >= 50
    }
    tail = [f for stratum, _, f in rows if stratum == "tail"]
    population = [f for f in freq.values() if f < 50]
    assert len(tail) == 500
    assert_within_binomial_tolerance(
        sum(f > 1 for f in tail), 500, sum(f > 1 for f in population) / len(population)
    )


def test_weighted_sample_is_stratified_by_language(spark, data_dir):
    freq = {f"term {n}": 1 + 100 // (n + 1) for n in range(600)}
    log = [request(term, "en") for term, count in freq.items() for _ in range(count)]
    log += [request("term 1", "de"), request("term 2", "de", ip=None)]
    rows = to_sorted_rows(
        samples.term_sample_per_language(spark, data_dir(search_log=log))
    )
    assert (
        rows[0] == ("de", "term 1", 1)
        and [lang for lang, _, _ in rows[1:]] == ["en"] * 100
    )
    assert_sampled_by_weight([term for _, term, _ in rows[1:]], freq)


def test_inclusion_probabilities_match_bisection_reference(
    spark, large_sample_dir, freq
):
    rows = to_sorted_rows(samples.term_inclusion_probabilities(spark, large_sample_dir))
    expected = compute_inclusion_probabilities(
        {term: f for term, f in freq.items() if f}, 1000
    )
    assert {term: p for term, _, p, _ in rows} == pytest.approx(expected, rel=1e-9)
    assert all(weight == pytest.approx(f / p) for _, f, p, weight in rows)


@pytest.mark.parametrize(("n", "expected"), [(2, 2 / 3), (3, 1.0), (4, 1.0)])
def test_inclusion_probabilities_for_sample_sizes_near_population_size(
    spark, data_dir, n, expected
):
    df = samples.term_inclusion_probabilities(
        spark, data_dir(search_log=[request(term) for term in "abc"]), n
    )
    assert [row.probability for row in df.collect()] == pytest.approx([expected] * 3)


def test_pick_language_samples_uniformly_from_comma_separated_list(spark):
    terms = spark.range(8000).select(
        F.col("id").cast("string").alias("term"), F.lit(",de,en,de").alias("languages")
    )
    counts = dict(pick_language(terms).groupBy("language").count().collect())
    for language, probability in {"": 0.25, "de": 0.5, "en": 0.25}.items():
        assert_within_binomial_tolerance(counts[language], 8000, probability)


def test_top_hits_are_sampled_uniformly_and_ranked_by_score(spark, large_sample_dir):
    all_hits = {
        (r[0], r[1]): r[5:]
        for r in to_sorted_rows(response_hits_flatten(spark, large_sample_dir))
    }
    sampled = to_sorted_rows(samples.response_hits_sample(spark, large_sample_dir))
    sizes = Counter(response_id for response_id, _ in all_hits)
    assert len({row[:2] for row in sampled}) == len(sampled)
    assert all(all_hits[row[:2]] == row[3:] for row in sampled)

    by_rank = sorted(sampled, key=lambda row: (row[0], row[2]))
    assert [(r[0], r[2]) for r in by_rank] == [
        (i, p + 1) for i in sorted(sizes) for p in range(min(sizes[i], 12))
    ]
    score_keys = [(row[0], row[4] is None, -(row[4] or 0)) for row in by_rank]
    assert score_keys == sorted(score_keys)

    position_counts = Counter(row[1] for row in sampled)
    for pos in range(50):
        probs = [min(1, 12 / size) for size in sizes.values() if size > pos]
        assert abs(position_counts[pos] - sum(probs)) <= 4 * sqrt(
            sum(p * (1 - p) for p in probs)
        )


def test_sample_hits_keeps_all_hits_of_short_responses_including_duplicates(frame):
    rows = [
        response(str(n), hits=make_numbered_hits(n)) for n in (0, 1, 11, 12, 13, 60)
    ]
    rows.append(
        response(
            "ties",
            hits=[hit("C", None), hit("B", 1), hit("A", 1), hit("B", 1), hit("D", 2)],
        )
    )
    sampled = sample_hits(
        get_valid_responses(frame("search_responses", rows))
    ).collect()
    assert Counter(row.term for row in sampled) == {
        "1": 1,
        "11": 11,
        "12": 12,
        "13": 12,
        "60": 12,
        "ties": 5,
    }
    assert [row.result for row in sampled if row.term == "ties"] == [
        "D",
        "A",
        "B",
        "B",
        "C",
    ]
