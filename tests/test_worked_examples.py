"""Test datasets against hand-calculated results for boundary cases."""

from datetime import date
from math import log2

import pytest

from qrelmill.datasets import find_datasets
from qrelmill.operators.joins import ROWS_PER_TASK_SETTING
from tests.building import (
    SECONDS_PER_DAY,
    claim,
    entity,
    hit,
    rated,
    records,
    request,
    response,
    vote,
)
from tests.comparing import assert_same_rows
from tests.configuring import settings

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


@pytest.fixture
def dataset(spark, data_dir):
    return lambda name, **tables: find_datasets()[name](spark, data_dir(**tables))


def make_ranked_hits(titles_by_rank, num_hits):
    """Build hits with the given titles at their 1-based ranks and placeholder titles elsewhere."""
    return [
        hit(titles_by_rank.get(rank, f"Filler {rank}"), 1)
        for rank in range(1, num_hits + 1)
    ]


def test_quality_metrics_at_rank_cutoffs_12_and_50_with_duplicate_title(dataset):
    hits = make_ranked_hits(
        {2: "A", 3: "A", 4: "Disputed", 12: "B", 13: "C", 50: "D", 51: "E"}, 51
    )
    ratings = [
        rated(n, " CAT", title, 1) for n, title in enumerate([*"AABCDE", "Disputed"])
    ]
    metrics_df = dataset(
        "search_quality_metrics",
        search_responses=[
            response(hits=[hit("A", 1)]),
            response(hits=hits, second=1),
            response(status=500, second=2),
        ],
        rated_results=[*ratings, rated(9, "cat", "Disputed", -1)],
    )
    ndcg = (1 / log2(3) + 1 / log2(13)) / (
        1 + 1 / log2(3) + 1 / 2 + 1 / log2(5) + 1 / log2(6)
    )
    assert_same_rows(
        metrics_df,
        [
            (
                "cat",
                "en",
                True,
                2 / 12,
                4 / 5,
                (1 / 2 + 2 / 12 + 3 / 13 + 4 / 50) / 5,
                ndcg,
            )
        ],
    )


@pytest.mark.parametrize(
    "rows_per_task",
    ["1", "1500", "10000"],
    ids=["all terms hot", "one hot", "none hot"],
)
def test_hub_results_count_distinct_terms_and_deduplicate_files_per_response(
    spark, dataset, rows_per_task
):
    search_results = [
        ("cat", "BAA"),
        ("cat", "BA"),
        ("cat", "CB"),
        ("cat", [None, "A"]),
        ("", "CA"),
        (None, "DA"),
        ("eel", ""),
    ]
    responses = [
        response(term, hits=[hit(title, 1) for title in titles])
        for term, titles in search_results
    ]
    responses += [response("dog", hits=[hit("A", 1), hit("", 1)])] * 2
    responses += [
        response("fox", hits=[hit("A", 1)], **overrides)
        for overrides in ({"synonyms": False}, {"status": 500})
    ]
    with settings(
        spark,
        {ROWS_PER_TASK_SETTING: rows_per_task, "spark.sql.shuffle.partitions": "2"},
    ):
        hubs_df = dataset(
            "hub_results", search_responses=[*responses, response("fox", body=None)]
        )
    expected = [
        (1, "A", 3, 7, 0),
        (2, "C", 2, 2, 0),
        (3, "", 1, 2, 1),
        (4, "B", 1, 3, 0),
        (5, "D", 0, 1, 0),
    ]
    assert_same_rows(hubs_df, expected)


def test_traffic_weighted_quality_counts_each_request_once(dataset):
    search_log = [request("cat")] * 2 + [
        request("Cat"),
        request("cat "),
        request("dog"),
        request("eel"),
        request(lang="de"),
    ]
    quality_df = dataset(
        "traffic_weighted_quality",
        search_log=search_log,
        search_responses=[
            response("cat", hits=make_ranked_hits({1: "A"}, 1)),
            response("dog", hits=make_ranked_hits({3: "A"}, 3)),
            response("eel", hits=make_ranked_hits({1: "A"}, 1), synonyms=False),
        ],
        rated_results=[
            rated(n, term, "A", 1) for n, term in enumerate(["cat", "dog", "eel"])
        ],
    )
    assert_same_rows(
        quality_df, [("en", 5, 4, 3.5 / 4, 1.5 / 2), ("de", 1, 0, None, None)]
    )


def test_pair_accuracy_with_missing_duplicate_and_disputed_images(dataset):
    positive_titles = ["Good 1", "Good 2", "Good 3", "Both"]
    negative_titles = ["Bad 1", "Bad 2", "Both"]
    claims = [claim(f'"{title}"') for title in positive_titles] + [
        claim(f'"{title}"', "deprecated") for title in negative_titles
    ]
    hits = make_ranked_hits(
        {1: "Both", 2: "Good 1", 3: "Bad 1", 4: "Good 1", 50: "Good 2", 51: "Bad 2"}, 51
    )
    tables = {
        "entities": [entity("Q1", claims)],
        "search_responses": [response(hits=hits)],
    }
    accuracy_df = dataset("claim_rank_pair_accuracy", **tables)
    assert_same_rows(accuracy_df, [("en", True, 3, 2, 1)])


def test_rater_agreement_after_corrections_and_withdrawals(dataset):
    votes = [vote(1, 1, "A"), vote(2, -1, "A"), vote(2, 1, "A", second=1)]
    votes += [vote(1, 1, "B"), vote(2, -1, "B"), vote(3, -1, "B")]
    votes += [vote(1, 1, "Alone"), vote(2, 1, "Alone"), vote(2, 0, "Alone")]
    votes += [vote(1, 1, "A", language="de"), vote(2, 1, "A", language="de")]
    expected = [("en", 2, 5, 1, 1 - 4 * (1 * 2 / 2) / (3 * 2)), ("de", 1, 2, 1, None)]
    assert_same_rows(dataset("rater_agreement", rater_votes=votes), expected)


def test_weekly_drift_at_week_boundary_and_after_empty_week(dataset):
    search_log = [request(term, second=SECONDS_PER_WEEK - 1) for term in "aaab"] + [
        request(term, second=SECONDS_PER_WEEK) for term in ("a", "")
    ]
    drift_df = dataset(
        "term_weekly_drift",
        search_log=[*search_log, search_log[-1], request(second=3 * SECONDS_PER_WEEK)],
    )
    assert_same_rows(
        drift_df, [(date(2021, 12, 6), 2, 2, 1, 1 / 2, (1 / 4 + 1 / 4 + 1 / 2) / 2)]
    )


def test_automated_clients_at_threshold_of_20_searches_in_60_seconds(dataset):
    def make_request_burst(ip, last_second):
        return [request(str(n % 2), ip=ip, second=1790) for n in range(19)] + [
            request("", ip=ip, second=last_second)
        ]

    clients_df = dataset(
        "automated_clients",
        search_log=make_request_burst("inside", 1849.5)
        + make_request_burst("outside", 1850) * 2,
    )
    assert_same_rows(
        clients_df, [("inside", 20, 3, 20, True), ("outside", 20, 3, 19, False)]
    )


def test_reformulations_at_300_second_boundary(dataset):
    first_client_requests = [
        request("a", hits=[]),
        request(" ", second=1),
        request("b", second=300),
        request("c", second=601),
    ]
    other_client_requests = [
        request(term, ip="other", second=5) for term in ("a", "A", "b", "a")
    ]
    reformulations_df = dataset(
        "query_reformulations",
        search_log=first_client_requests * 2 + other_client_requests,
    )
    assert_same_rows(reformulations_df, [("a", "b", 2, 2, 1), ("b", "a", 1, 1, 0)])


def test_result_drift_compares_top_12_hits_and_skips_failed_responses(dataset):
    responses = [
        response(
            hits=make_ranked_hits({1: "A", 2: "A", 12: "B", 13: "C"}, 13), response_id=7
        ),
        response(status=503, second=1, response_id=8),
        response(
            hits=make_ranked_hits({1: "A", 2: None, 12: "C", 13: "B"}, 13),
            second=59.9,
            response_id=3,
        ),
        response(hits=[], second=59.9, response_id=4),
    ]
    assert_same_rows(
        dataset("result_drift", search_responses=responses),
        [(3, 7, 59, 1, 1, 10), (4, 3, 0, 0, 11, 0)],
    )


def test_snapshot_changes_track_transitions_across_all_states(dataset):
    versions = [
        entity("Q1", [claim("A"), claim("Same")], snapshot="1"),
        entity(
            "Q1",
            [
                claim("A"),
                claim("A", "deprecated"),
                claim("B", "deprecated"),
                claim("Same"),
            ]
            * 2,
            snapshot="2",
        ),
        entity("P1", [claim("A")], snapshot="3", typ="property"),
    ]
    changes = [
        ("2", "A", "positive", "both"),
        ("2", "B", "absent", "negative"),
        ("3", "A", "both", "absent"),
    ]
    changes += [("3", "B", "negative", "absent"), ("3", "Same", "positive", "absent")]
    expected = [(snapshot, "Q1", "Cat", "en", *rest) for snapshot, *rest in changes]
    assert_same_rows(dataset("judgments_snapshot_changes", entities=versions), expected)


def test_votes_upsert_requires_margin_of_two(dataset):
    ratings_by_title = {
        "Flipped": [1, 1],
        "Close": [1, 1, -1],
        "Same": [-1, -1],
        "New": [-1, -1, -1, 1],
    }
    merged_df = dataset(
        "votes_upsert",
        rater_votes=[
            vote(rater_id, rating, title)
            for title, ratings in ratings_by_title.items()
            for rater_id, rating in enumerate(ratings)
        ],
        rated_results=[
            rated(n, "Cat", title, -1, "en", "Q1")
            for n, title in enumerate(["flipped", "Close", "Same"])
        ],
    )
    expected = [
        (0, "Cat", "Q1", "en", "flipped", 1, "updated"),
        (1, "Cat", "Q1", "en", "Close", -1, "kept"),
    ]
    expected += [
        (2, "Cat", "Q1", "en", "Same", -1, "kept"),
        (3, "cat", None, "en", "New", -1, "inserted"),
    ]
    assert_same_rows(merged_df, expected)


def test_next_labeling_batch_orders_by_priority_then_fewest_votes_then_id(dataset):
    candidates = [
        ("dog", "Unvoted"),
        ("Cat", "Tied"),
        ("Cat", "Settled"),
        ("Cat", "Leading"),
        ("Cat", "Unvoted"),
    ] * 2
    ratings_by_title = {"Tied": [1, -1], "Settled": [1, 1], "Leading": [-1]}
    queue_df = dataset(
        "labeling_next_batch",
        candidate_records=records(
            *(f"1,{term},en,{title}," for term, title in candidates), "1,,en,No term,"
        ),
        rater_votes=[
            vote(*rater_and_rating, title, term="Cat")
            for title in ratings_by_title
            for rater_and_rating in enumerate(ratings_by_title[title])
        ],
        search_log=[request("cat"), request("CAT", "de")],
    )
    expected = [
        (1, 4, "Unvoted", 3.0),
        (2, 1, "Tied", 3.0),
        (3, 3, "Leading", 1.5),
        (4, 0, "Unvoted", 1.0),
    ]
    assert_same_rows(queue_df.select("position", "id", "result", "priority"), expected)


def test_language_transfer_skips_ambiguous_disputed_and_existing_ratings(dataset):
    entities = [
        entity(
            "Q1",
            [],
            [
                ("enwiki", "Cat"),
                ("dewiki", "Katze"),
                ("dewikiquote", "katze"),
                ("wikiwiki", "X"),
            ],
        )
    ]
    entities += [
        entity(entity_id, [], [("enwiki", "Bank"), ("frwiki", entity_id)])
        for entity_id in ("Q2", "Q3")
    ]
    ratings = [
        rated(1, "cat", "A", 1),
        rated(2, "kitty", "A", 1, entity_id="Q1"),
        rated(3, "bank", "B", 1),
    ]
    ratings += [rated(4, None, "C", 1, entity_id="Q1"), rated(5, "cat", "C", -1)]
    transferred_df = dataset(
        "ratings_language_transfer", entities=entities, rated_results=ratings
    )
    assert_same_rows(transferred_df, [("katze", "de", "A", 1, 2, 1)])
