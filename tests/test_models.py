"""Tests that the models match local reference implementations or perform well on held-out data."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations
from math import exp, log
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from qrelmill.models import synonyms as synonym_model
from qrelmill.models.calibration import score_calibration
from qrelmill.models.logistic import LogisticModel
from qrelmill.models.relevance import relevance_model
from qrelmill.models.reliability import estimate_reliability, rater_reliability
from qrelmill.models.synonyms import learned_synonym_suggestions, score_term_pairs
from qrelmill.models.topics import term_sample_per_topic, term_topic_clusters
from qrelmill.models.unsafe_media import candidates_withheld, unsafe_media_screen
from qrelmill.operators.definitions_sql import RESPONSES_CTES, VOTES_CTES
from qrelmill.operators.entities import find_known_synonyms
from qrelmill.operators.joins import ROWS_PER_TASK_SETTING
from qrelmill.operators.terms import term_frequency
from qrelmill.operators.votes import counted_votes
from qrelmill.reports.entities import term_synonym_expansion
from qrelmill.sources.inputs import (
    read_items,
    read_responses,
    read_searches,
    read_table,
)
from qrelmill.workspace import get_shared_dir
from tests.building import (
    SECONDS_PER_DAY,
    entity,
    hit,
    page,
    records,
    request,
    response,
    vote,
)
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.configuring import settings

COUNTED_VOTES_SQL = f"WITH {VOTES_CTES} SELECT term, language, result, rater_id, rating, score, voted_at FROM counted_votes"


def compute_roc_auc(labels, scores) -> float:
    labels = np.asarray(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def reference_logistic_probabilities(features, labels) -> np.ndarray:
    """Fit an unregularized logistic regression and return its in-sample probabilities."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(40):
        fitted = 1 / (1 + np.exp(-design_matrix @ weights))
        weights += np.linalg.solve(
            (design_matrix.T * fitted * (1 - fitted)) @ design_matrix,
            design_matrix.T @ (labels - fitted),
        )
    return fitted


def reference_rater_reliability(votes, iterations):
    by_item = defaultdict(list)
    by_rater = defaultdict(list)
    for *item, rater, rating in votes:
        by_item[tuple(item)].append((rater, rating))
        by_rater[rater].append((tuple(item), rating))
    relevance = {
        item: np.mean([rating == 1 for _, rating in item_votes])
        for item, item_votes in by_item.items()
    }
    for _ in range(iterations):
        accuracy = {
            rater: (
                1
                + sum(
                    relevance[i] if rating == 1 else 1 - relevance[i]
                    for i, rating in rater_votes
                )
            )
            / (2 + len(rater_votes))
            for rater, rater_votes in by_rater.items()
        }
        relevance = {
            item: 1
            / (
                1
                + exp(
                    -sum(
                        rating * log(accuracy[r] / (1 - accuracy[r]))
                        for r, rating in item_votes
                    )
                )
            )
            for item, item_votes in by_item.items()
        }
    raters = [
        (rater, len(rater_votes), accuracy[rater])
        for rater, rater_votes in by_rater.items()
    ]
    return raters, [(*item, probability) for item, probability in relevance.items()]


def test_reliability_matches_reference_implementation(spark, sample_dir, tmp_path):
    raters, items = reference_rater_reliability(
        [row[:5] for row in to_sorted_rows(run_sql(COUNTED_VOTES_SQL, sample_dir))], 20
    )
    assert_same_rows(
        rater_reliability(spark, sample_dir, items_output=f"{tmp_path}/items"), raters
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/items"), items)


def test_reliability_matches_reference_when_raters_exceed_inline_limit(
    frame, as_if_large
):
    rng = Random(0)
    raters = (rng.choice([1, rng.randrange(30)]) for _ in range(300))
    votes = [
        vote(rater, rng.choice([1, 1, -1]), f"{rng.randrange(25)}") for rater in raters
    ]
    votes_df = counted_votes(frame("rater_votes", votes))
    expected = reference_rater_reliability(
        votes_df.select("term", "language", "result", "rater_id", "rating").collect(), 4
    )
    for actual_df, expected_rows in zip(
        estimate_reliability(votes_df, iterations=4, max_inline=5), expected
    ):
        assert_same_rows(actual_df, expected_rows)


def test_calibration_matches_maximum_likelihood_fit(spark, sample_dir):
    votes = run_sql(
        f"{COUNTED_VOTES_SQL} WHERE isfinite(score)", sample_dir
    ).to_pandas()
    votes["fitted"] = reference_logistic_probabilities(
        votes.score, (votes.rating == 1).to_numpy()
    )
    expected = votes.groupby("score").fitted.agg(["size", "first"]).itertuples()
    assert_same_rows(score_calibration(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "scored_ratings",
    [
        [(1, 1), (2, 1)],
        [(1, -1), (2, 1)],
        [(1, 1), (2, 1), (2, -1), (3, -1)],
        [(1, 1), (1, -1)],
    ],
    ids=["one rating", "separated", "touching", "one score"],
)
def test_calibration_is_null_without_unique_finite_mle(spark, data_dir, scored_ratings):
    votes = [
        vote(n, rating, score=score) for n, (score, rating) in enumerate(scored_ratings)
    ]
    assert {
        row.probability
        for row in score_calibration(spark, data_dir(rater_votes=votes)).collect()
    } == {None}


def test_calibration_converges_with_near_separation_and_outlier_score(spark, data_dir):
    scored_ratings = [(n, 1 if n > 50 else -1) for n in range(100)] + [
        (49, 1),
        (1e9, 1),
    ]
    votes = [
        vote(n, rating, score=score) for n, (score, rating) in enumerate(scored_ratings)
    ]
    fitted = {
        row.score: row.probability
        for row in score_calibration(spark, data_dir(rater_votes=votes)).collect()
    }
    residuals = np.array(
        [(rating == 1) - fitted[score] for score, rating in scored_ratings]
    )
    assert residuals.sum() == pytest.approx(0, abs=1e-7)
    assert residuals @ [score for score, _ in scored_ratings] == pytest.approx(
        0, abs=1e-5
    )


def test_relevance_model_outperforms_search_score_on_holdout(spark, large_sample_dir):
    votes = run_sql(COUNTED_VOTES_SQL, large_sample_dir).to_pandas()
    items = votes.groupby(["term", "language", "result"]).agg(
        {"rating": "sum", "score": "mean", "voted_at": "min"}
    )
    holdout = items[items.voted_at >= datetime(2021, 12, 6)]
    predictions = (
        relevance_model(spark, large_sample_dir)
        .toPandas()
        .set_index(["term", "language", "result"])
    )
    assert (
        sorted(predictions.index) == sorted(holdout.index)
        and predictions.probability.between(0, 1).all()
    )
    labeled = holdout[holdout.rating != 0].join(predictions)
    baseline_auc = compute_roc_auc(labeled.rating > 0, labeled.score.fillna(-np.inf))
    assert (
        compute_roc_auc(labeled.rating > 0, labeled.probability) >= baseline_auc + 0.04
    )


def test_relevance_model_has_no_holdout_label_leakage(spark, data_dir):
    train_votes = [
        vote(1, 1 if n % 5 > 1 else -1, f"Old {n}.jpg", score=n % 5) for n in range(40)
    ]

    def predict_with_holdout_rating(rating):
        holdout_votes = [
            vote(1, rating, f"New {score}.jpg", second=7 * SECONDS_PER_DAY, score=score)
            for score in (None, 0, 4)
        ]
        return to_sorted_rows(
            relevance_model(
                spark, data_dir(rater_votes=train_votes + holdout_votes, media_files=[])
            )
        )

    predictions = predict_with_holdout_rating(1)
    assert_same_rows(predictions, predict_with_holdout_rating(-1))
    assert predictions[0][3] < 0.5 < predictions[1][3] and 0 < predictions[2][3] < 1


def test_unsafe_screen_auc_is_close_to_in_sample_fit(spark, sample_dir):
    labeled_sql = "SELECT page_id, features, unsafe FROM media_files WHERE len(features) = 8 AND unsafe IS NOT NULL"
    pages = (
        run_sql(labeled_sql, sample_dir)
        .to_pandas()
        .merge(unsafe_media_screen(spark, sample_dir).toPandas())
    )
    in_sample = reference_logistic_probabilities(
        np.stack(pages.features), pages.unsafe.to_numpy()
    )
    assert (
        compute_roc_auc(pages.unsafe, pages.probability)
        >= compute_roc_auc(pages.unsafe, in_sample) - 0.03
    )
    assert pages.probability.mean() == pytest.approx(pages.unsafe.mean(), abs=0.01)
    assert pages.withhold.equals(pages.unsafe)


def test_unsafe_screen_has_no_label_leakage_and_withholds_unscored_pages(
    spark, data_dir
):
    rng = Random(0)
    feature_vectors = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(200)]
    other_pages = [
        page(n, f"{n}.jpg", features=vector, unsafe=vector[0] > 0)
        for n, vector in enumerate(feature_vectors)
    ]
    other_pages += [page(-2, "Short.jpg", features=[1.0])]
    other_pages += [page(-3, "Infinite.jpg", features=[float("inf")] * 8, unsafe=False)]

    def screen_with_label(label):
        target_page = page(-1, "Own.jpg", features=[3.0] + [0.0] * 7, unsafe=label)
        return to_sorted_rows(
            unsafe_media_screen(
                spark, data_dir(media_files=[target_page, *other_pages])
            )
        )[:3]

    unlabeled = screen_with_label(None)
    labeled_safe = screen_with_label(False)
    assert unlabeled == [
        (-3, None, False),
        (-2, None, True),
        (-1, pytest.approx(1, abs=0.05), True),
    ]
    assert labeled_safe[2] == (-1, pytest.approx(unlabeled[2][1], rel=1e-9), False)


def test_withheld_candidates_report_first_matching_reason(spark, data_dir):
    candidates = [
        ("cold", "Gone"),
        ("cat", "Gone"),
        ("cat", "Deleted"),
        ("cat", "Unsafe"),
        ("", "Unknown"),
        ("cat", "Safe"),
    ]
    input_dir = data_dir(
        candidate_records=records(
            "not a record", *(f"1,{term},en,{title}," for term, title in candidates)
        ),
        media_files=[
            page(1, "Deleted", deleted=True),
            page(2, "Unsafe", unsafe=True),
            page(3, "Unknown"),
            page(4, "Safe", unsafe=False),
        ],
        blocked_words=[{"word": "old"}],
    )
    reasons = [row[-1] for row in to_sorted_rows(candidates_withheld(spark, input_dir))]
    assert reasons == [
        "blocked_term",
        "missing_file",
        "deleted_file",
        "unsafe_file",
        "unsafe_file",
    ]


def test_candidates_are_screened_by_final_redirect_target(spark, data_dir):
    target_pages = [
        page(1, "Unsafe", unsafe=True),
        page(2, "Deleted", deleted=True),
        page(3, "Safe", unsafe=False),
    ]
    redirects = {
        "To unsafe": 1,
        "To deleted": 2,
        "To nowhere": 99,
        "Loop": 13,
        "To safe": 3,
        "Twice to safe": 14,
    }
    redirect_pages = [
        page(10 + n, *redirect) for n, redirect in enumerate(redirects.items())
    ]
    redirect_pages[4] |= {"deleted": True, "unsafe": True}
    input_dir = data_dir(
        candidate_records=records(*(f"1,cat,en,{title}," for title in redirects)),
        media_files=target_pages + redirect_pages,
        blocked_words=[],
    )
    assert dict(
        candidates_withheld(spark, input_dir).select("result", "reason").collect()
    ) == {
        "To unsafe": "unsafe_file",
        "To deleted": "deleted_file",
        "To nowhere": "missing_file",
        "Loop": "missing_file",
    }


def answered(term, titles, language="en", second=0):
    return response(term, language, [hit(title, 1) for title in titles], second)


@pytest.fixture
def planted_topics(data_dir):
    rng = Random(0)
    log_rows = [request("unanswered")]
    responses = []
    for topic in range(12):
        for n in range(8):
            titles = [
                f"Topic {topic} file {file_id}.jpg"
                for file_id in rng.sample(range(10), 7)
            ]
            titles.insert(rng.randrange(3), "Everywhere.jpg")
            log_rows += [request(f"topic {topic} term {n}")] * (9 - n)
            responses.append(
                response(
                    f"topic {topic} term {n}", hits=[hit(title, 1) for title in titles]
                )
            )
    return data_dir(search_log=log_rows, search_responses=responses)


def test_topic_sample_has_one_term_per_sampled_topic(spark, planted_topics):
    sample = to_sorted_rows(term_sample_per_topic(spark, planted_topics, n=9))
    assert [draw for draw, *_ in sample] == list(range(1, 10))
    assert len({topic for _, topic, *_ in sample}) == 9
    assert all(term.split()[1] == topic.split()[1] for _, topic, _, term, _ in sample)


def test_clustering_recovers_planted_topics_despite_hub_file(spark, planted_topics):
    clusters = term_topic_clusters(spark, planted_topics).collect()
    expected = {
        f"topic {topic} term {n}": (f"topic {topic} term 0", 8)
        for topic in range(12)
        for n in range(8)
    }
    assert {row.term: (row.topic, row.topic_terms) for row in clusters} == {
        **expected,
        "unanswered": (None, None),
    }


def test_clustering_yields_one_topic_per_subject_regardless_of_size(spark, data_dir):
    rng = Random(0)
    subjects = {f"equal {size}": [range(7)] * size for size in (22, 100, 3000)}
    subjects |= {
        f"shuffled {size}": [rng.sample(range(10), 7) for _ in range(size)]
        for size in (22, 100)
    }
    subjects["loose"] = [rng.sample(range(100), 10) for _ in range(2000)]
    subjects["with a file of their own"] = [[*range(7), 7 + n] for n in range(100)]
    responses = [
        answered(
            f"{subject} term {n}",
            [f"{subject} file {file_id}" for file_id in file_ids] + ["Everywhere"],
        )
        for subject, result_lists in subjects.items()
        for n, file_ids in enumerate(result_lists)
    ]
    input_dir = data_dir(
        search_log=[request(row["term"]) for row in responses],
        search_responses=responses,
    )
    topics = term_topic_clusters(spark, input_dir).select("term", "topic").collect()
    assert len({topic for _, topic in topics}) == len(subjects)
    assert all(
        term.split(" term ")[0] == topic.split(" term ")[0] for term, topic in topics
    )


def test_clustering_uses_hits_beyond_first_page_and_older_responses_in_other_languages(
    spark, data_dir
):
    responses = []
    for n in range(3):
        unique_titles = [f"Own {n} {file_id}" for file_id in range(12)]
        responses.append(
            answered(
                f"deep {n}",
                unique_titles + [f"Deep {file_id}" for file_id in range(45)],
            )
        )
        responses.append(
            answered(
                f"foreign {n}", [f"Foreign {file_id}" for file_id in range(8)], "de"
            )
        )
        responses.append(answered(f"foreign {n}", [f"Other {n}"], second=9))
    input_dir = data_dir(
        search_log=[request(row["term"]) for row in responses],
        search_responses=responses,
    )
    topic_by_term = dict(
        term_topic_clusters(spark, input_dir).select("term", "topic").collect()
    )
    assert topic_by_term == {
        f"{kind} {n}": f"{kind} 0" for kind in ("deep", "foreign") for n in range(3)
    }


def test_clustering_groups_terms_with_shared_results_without_oversized_topics(
    spark, large_sample_dir
):
    overlap_sql = f"""
        WITH {RESPONSES_CTES},
        links AS (FROM (SELECT DISTINCT term, result FROM all_hits) QUALIFY count(*) OVER (PARTITION BY result) <= 50)
        SELECT a.term, b.term FROM links a JOIN links b USING (result)
        WHERE a.term < b.term GROUP BY ALL HAVING count(*) >= 3"""
    topic_by_term = dict(
        term_topic_clusters(spark, large_sample_dir)
        .dropna()
        .select("term", "topic")
        .collect()
    )
    pairs = [
        pair
        for pair in to_sorted_rows(run_sql(overlap_sql, large_sample_dir))
        if topic_by_term.keys() >= set(pair)
    ]
    sizes = Counter(topic_by_term.values())
    assert (
        np.mean(
            [topic_by_term[term_a] == topic_by_term[term_b] for term_a, term_b in pairs]
        )
        > 0.85
    )
    assert (
        max(sizes.values()) < len(topic_by_term) / 50
        and sum(size == 1 for size in sizes.values()) < len(topic_by_term) / 50
    )


def test_synonyms_held_out_of_knowledge_base_are_suggested(spark, large_sample_dir):
    terms_df = term_frequency(read_searches(spark, large_sample_dir)).select("term")
    searched_terms = {row.term for row in terms_df.collect()}
    expansion_pairs = [
        row[:2]
        for row in to_sorted_rows(term_synonym_expansion(spark, large_sample_dir))
    ]
    synonyms = {
        (term, synonym)
        for term, synonym in expansion_pairs
        if term < synonym and synonym in searched_terms
    }
    train_items_df = read_items(spark, large_sample_dir).where(F.xxhash64("id") > 0)
    log_df = read_table(spark, large_sample_dir, "search_log")
    responses_df = read_responses(spark, large_sample_dir)
    pairs = score_term_pairs(log_df, responses_df, train_items_df).toPandas()
    train_synonyms_df = find_known_synonyms(train_items_df, terms_df)
    holdout_pairs = synonyms - {row[:2] for row in to_sorted_rows(train_synonyms_df)}

    unknown_pairs = pairs[~pairs.known]
    is_holdout = np.array(
        [
            pair in holdout_pairs
            for pair in zip(unknown_pairs.term, unknown_pairs.synonym)
        ]
    )
    is_suggested = (unknown_pairs.similarity >= 0.5).to_numpy()
    assert len(holdout_pairs) > 500 and is_holdout.sum() > 0.6 * len(holdout_pairs)
    assert compute_roc_auc(is_holdout, unknown_pairs.similarity) > 0.85
    assert is_suggested[is_holdout & (unknown_pairs.clients > 0)].mean() > 0.5
    assert (is_suggested & is_holdout).sum() > len(holdout_pairs) / 3
    assert is_holdout[is_suggested].mean() > 4 * is_holdout.mean()


@pytest.mark.parametrize("has_knowledge", [True, False])
def test_pairs_with_shared_results_are_suggested_with_or_without_shared_word(
    spark, data_dir, has_knowledge
):
    known_pairs = [
        (f"{letter * 4} alias", f"known {letter * 5}") for letter in "abcdef"
    ]
    spelling_variants = [
        ("x" * length, "x" * (length - 1) + "y") for length in (255, 256, 5000)
    ]
    new_pairs = [("couch", "sofa"), ("red automobile", "red car")]
    responses = [
        answered(term, [f"File {n} {file_id}" for file_id in range(6)] + ["Everywhere"])
        for n, pair in enumerate(known_pairs + spelling_variants + new_pairs)
        for term in pair
    ]
    entities = [
        entity(f"Q{n}", [], [("enwiki", name) for name in pair])
        for n, pair in enumerate(known_pairs)
    ]
    input_dir = data_dir(
        search_log=[
            request(row["term"], second=SECONDS_PER_DAY * n)
            for n, row in enumerate(responses)
        ],
        search_responses=responses,
        entities=entities if has_knowledge else [],
    )
    suggestions_df = learned_synonym_suggestions(spark, input_dir).select(
        "term", "synonym", "learned"
    )
    assert_same_rows(
        suggestions_df,
        [
            (*pair, has_knowledge)
            for pair in (new_pairs if has_knowledge else known_pairs + new_pairs)
        ],
    )


def test_all_pairs_are_scored_regardless_of_terms_per_result(frame):
    rng = Random(0)
    terms = sorted(f"{rng.getrandbits(64):016x}" for _ in range(130))
    responses = [
        answered(term, [f"File {file_id}" for file_id in range(6)] + ["Everywhere"])
        for term in terms[:100]
    ]
    responses += [answered(term, [f"Own {term}", "Everywhere"]) for term in terms[100:]]
    log_df = frame(
        "search_log",
        [request(term, second=SECONDS_PER_DAY * n) for n, term in enumerate(terms)],
    )
    pairs = score_term_pairs(
        log_df, frame("search_responses", responses), frame("entities", [])
    ).collect()
    similar_pairs = {
        row[:2]: row.shared_results
        for row in pairs
        if row.similarity == pytest.approx(1)
    }
    assert len(similar_pairs) == 4950 and similar_pairs == dict.fromkeys(
        combinations(terms[:100], 2), 7
    )
    assert sorted(row[:2] for row in pairs) == list(combinations(terms, 2))


def test_suggestions_do_not_materialize_all_hub_file_pairs(spark, data_dir):
    rng = Random(0)
    terms = sorted(f"{rng.getrandbits(64):016x}" for _ in range(1000))
    responses = [answered(term, ["Everywhere"]) for term in terms[:5]]
    responses += [answered(term, [f"Own {term}", "Everywhere"]) for term in terms[5:]]
    log_rows = [
        request(term, second=SECONDS_PER_DAY * n) for n, term in enumerate(terms)
    ]
    input_dir = data_dir(search_log=log_rows, search_responses=responses, entities=[])
    scratch_dir = Path(get_shared_dir(spark))
    existing_files = set(scratch_dir.glob("step-*/*.parquet"))
    suggestions_df = learned_synonym_suggestions(spark, input_dir).select(
        "term", "synonym", "shared_results"
    )
    assert_same_rows(
        suggestions_df, [(*pair, 1) for pair in combinations(terms[:5], 2)]
    )
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(scratch_dir.glob("step-*/*.parquet")) - existing_files
    )
    assert 0 < rows_written < 50 * len(terms)


@pytest.mark.parametrize("slope", [3.0, -3.0])
def test_hub_pair_blocking_matches_exhaustive_counts_and_pairs(
    frame, spark, monkeypatch, slope
):
    rng, weight_totals = Random(0), []
    terms = [f"{rng.getrandbits(64):016x} word{rng.randrange(30)}" for _ in range(90)]
    result_lists = [
        [f"Hub {hub}" for hub in range(3) if rng.random() < 0.4] for _ in terms[:75]
    ]
    result_lists += [[f"Subject {file_id}" for file_id in range(4)] for _ in terms[75:]]
    result_lists = [
        titles + [f"File {rng.randrange(60)}" for _ in range(rng.randrange(3))]
        for titles in result_lists
    ]
    responses = [
        answered(term, rng.sample(titles, len(titles)))
        for term, titles in zip(terms, result_lists)
    ]
    searched_terms = [
        term for term in terms for _ in range(rng.choice([1, 1, 2, 11, 12]))
    ]
    log_rows = [
        request(term, second=SECONDS_PER_DAY * n)
        for n, term in enumerate(searched_terms)
    ]
    log_rows += [
        request(term, ip="192.0.2.2", second=n) for n, term in enumerate(terms[:10])
    ]
    entities = [
        entity(f"Q{n}", [], [("enwiki", name) for name in rng.sample(terms, 3)])
        for n in range(10)
    ]
    input_dfs = (
        frame("search_log", log_rows),
        frame("search_responses", responses),
        frame("entities", entities),
    )

    def fake_fit_logistic(examples):
        weight_totals.append(
            to_sorted_rows(examples.groupBy("label").agg(F.sum("weight")))
        )
        return LogisticModel(-2.0, [1.0, 1.0, 1.0, 1.0, -slope, 1.0, slope, 1.0, 1.0])

    monkeypatch.setattr(synonym_model, "fit_logistic", fake_fit_logistic)
    exhaustive_df = score_term_pairs(*input_dfs, hub_terms=len(terms))
    with settings(spark, {ROWS_PER_TASK_SETTING: "20"}):
        blockwise_df = score_term_pairs(*input_dfs, min_similarity=0.5, hub_terms=10)
    assert_same_rows(blockwise_df, exhaustive_df.where("similarity >= 0.5"))
    assert_same_rows(*weight_totals)
    assert 100 < blockwise_df.count() < exhaustive_df.count() - 100


def test_known_synonyms_are_not_suggested(spark, sample_dir):
    suggestions = {
        row[:2]
        for row in to_sorted_rows(learned_synonym_suggestions(spark, sample_dir))
    }
    assert suggestions and not suggestions & {
        row[:2] for row in to_sorted_rows(term_synonym_expansion(spark, sample_dir))
    }
