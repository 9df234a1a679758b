"""Check the physical plan properties that affect performance on large tables."""

import pytest

from qrelmill.datasets import find_datasets
from qrelmill.models import topics
from qrelmill.models.topics import term_topic_clusters
from qrelmill.operators import graphs
from qrelmill.operators.graphs import follow_pointers
from qrelmill.plans.judgments import build_judgments
from qrelmill.sources import search_service
from qrelmill.sources.inputs import read_searches, read_table, scan_entity_snapshot
from qrelmill.sources.search_service import RecordedSearchService, search_params
from qrelmill.workspace import is_broadcastable, materialize, materialize_counted
from tests.building import claim, entity, hit, rated, request, response
from tests.comparing import assert_same_rows
from tests.configuring import settings


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(dataset):
        df = (
            find_datasets()[dataset](spark, sample_dir)
            if isinstance(dataset, str)
            else dataset
        )
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_log_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("search_requests_extract")
    assert "EqualTo(database,commonswiki)" in plan and "EqualTo(source,web)" in plan
    assert (
        "geocoded_data" not in plan
        and "received_at" not in plan
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "name", ["allowed_terms", "blocklist_impact", "term_sample_weighted"]
)
def test_terms_are_normalized_once_regardless_of_downstream_filters(plan_of, name):
    assert plan_of(name).count("lower(") == 1


def test_judgments_scan_one_partition_once_without_shuffle(
    spark, frame, tmp_path, plan_of
):
    versions = [
        entity("Q1", [claim("A.jpg")], snapshot=snapshot)
        for snapshot in ("2021-12-06", "2021-12-13")
    ]
    frame("entities", versions).write.partitionBy("snapshot").parquet(
        f"{tmp_path}/entities"
    )
    judgments = build_judgments(scan_entity_snapshot(spark, f"{tmp_path}/entities"))
    plan = plan_of(judgments)
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert "PartitionFilters: [isnotnull(snapshot" in plan
    assert judgments.count() == 1


def test_sample_limits_are_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("term_sample_weighted")
    assert plan_of("term_sample_per_language").count("WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "name",
    ["response_outcomes", "response_hits_sample", "accepted_responses", "hub_results"],
)
def test_response_body_is_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "term_blocklist_screen",
        "term_typo_matches",
        "claim_rank_pair_accuracy",
        "score_threshold_curve",
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_shuffles(plan_of, name):
    plan = plan_of(name)
    assert (
        "Cartesian" not in plan
        and "NestedLoop" not in plan
        and "SinglePartition" not in plan
    )


def test_hub_results_shuffle_before_exploding_except_for_skewed_terms(
    spark, data_dir, plan_of
):
    plan = plan_of("hub_results")
    assert (
        plan.index("Generate posexplode") < plan.index("Exchange hashpartitioning(term")
        and "Union" not in plan
    )
    responses = [
        response("cat" if n < 8 else f"term {n}", hits=[hit("Cat.jpg", 1)])
        for n in range(40)
    ]
    hubs = find_datasets()["hub_results"](spark, data_dir(search_responses=responses))
    assert "Union" in plan_of(hubs)
    assert_same_rows(hubs, [(1, "Cat.jpg", 33, 40, 0)])


def test_rankings_are_scored_without_shuffling_their_hits(spark, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of("search_quality_metrics")
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning(term" in line
    ]
    assert len(shuffles) == 3 and not any("result" in line for line in shuffles)


def test_quality_metrics_handle_heavily_rated_terms_and_edge_case_rankings(
    spark, data_dir, as_if_large
):
    rankings = {"cat": [None, "0.jpg", "0.jpg", "7.jpg"], "dog": [], "": [None]}
    responses = [
        response(term, hits=[hit(title, 1) for title in titles])
        for term, titles in rankings.items()
    ]
    items = [
        *(("cat", f"{n}.jpg") for n in range(8)),
        ("dog", "0.jpg"),
        ("", ""),
        ("", None),
        (None, "0.jpg"),
    ]
    input_dir = data_dir(
        search_responses=responses * 2,
        rated_results=[rated(1, *item, 1) for item in items * 2],
    )
    metrics = find_datasets()["search_quality_metrics"](spark, input_dir).select(
        "term", "recall", "average_precision"
    )
    assert_same_rows(
        metrics,
        [("cat", 2 / 8, (1 / 2 + 2 / 4) / 8), ("dog", 0.0, 0.0), ("", 0.0, 0.0)],
    )


def test_large_search_sets_prefilter_responses_with_bloom_filter(
    spark, data_dir, plan_of, as_if_large, monkeypatch
):
    plans = []

    def with_plan_capture(func):
        return lambda df: plans.append(plan_of(df)) or func(df)

    monkeypatch.setattr(search_service, "_FEW_SEARCHES_BYTES", 0)
    for name in ("materialize", "_instalments"):
        monkeypatch.setattr(
            search_service, name, with_plan_capture(getattr(search_service, name))
        )
    recorded = [
        response(body="old"),
        response(body="new", second=1, response_id=-(2**63)),
        response("unasked"),
    ]
    recorded += [
        response("", status=None, body=None),
        response(None),
        *[response("twice", body="copy")] * 2,
    ]
    service = RecordedSearchService(
        read_table(spark, data_dir(search_responses=recorded), "search_responses")
    )
    rows = [
        (term, "en", n % 2)
        for n, term in enumerate(["cat", "", "twice", "unknown", None])
    ]
    searches = materialize(
        spark.createDataFrame(rows, "term string, language string, instalment int")
    )
    first_batch, second_batch = service.answer_instalments(searches, search_params())

    expected = [
        ("cat", "new"),
        ("", None),
        ("twice", "copy"),
        ("twice", "copy"),
        ("unknown", None),
        (None, None),
    ]
    assert_same_rows(first_batch.union(second_batch).select("term", "body"), expected)
    assert not list(
        service.answer_instalments(searches.filter("instalment = 2"), search_params())
    )
    for plan in plans[:2]:
        assert "might_contain" in plan and "Broadcast" not in plan
    assert "might_contain" not in plan_of(service.answer(searches, search_params()))


def test_topic_clustering_does_not_broadcast_highly_compressed_tables(
    spark, data_dir, monkeypatch
):
    large_df = materialize(spark.range(1_000_000))
    would_broadcast = []

    def materialize_spy(df):
        would_broadcast.append(is_broadcastable(large_df))
        return materialize(df)

    monkeypatch.setattr(topics, "materialize", materialize_spy)
    responses = [response(term, hits=[hit("Cat.jpg", 1)]) for term in ("cat", "kitten")]
    input_dir = data_dir(
        search_log=[request("cat"), request("kitten")], search_responses=responses
    )
    assert dict(
        term_topic_clusters(spark, input_dir).select("term", "topic").collect()
    ) == {"cat": "cat", "kitten": "cat"}
    assert would_broadcast and not any(would_broadcast)
    assert is_broadcastable(large_df)


def test_jvm_garbage_is_collected_after_each_topic_merge_iteration(
    spark, data_dir, monkeypatch
):
    weak_refs, were_freed = [], []

    def follow_pointers_with_garbage(pointers):
        were_freed.extend(ref.get() is None for ref in weak_refs)
        resolved = follow_pointers(pointers)
        # After surviving a GC cycle, the object is as hard to reclaim as the query plans of a long iteration.
        garbage = spark._jvm.java.lang.Object()
        spark._jvm.System.gc()
        weak_refs.append(spark._jvm.java.lang.ref.WeakReference(garbage))
        # Release the reference now; by default, Py4J releases it later in a background thread.
        garbage._gateway_client.garbage_collect_object(
            garbage._target_id, enqueue=False
        )
        return resolved

    monkeypatch.setattr(topics, "follow_pointers", follow_pointers_with_garbage)
    responses = [
        response(term, hits=[hit(f"{term} 1.jpg", 1), hit("Pet.jpg", 1)])
        for term in ("cat", "kitten")
    ]
    input_dir = data_dir(
        search_log=[request("cat"), request("kitten")], search_responses=responses
    )
    assert dict(
        term_topic_clusters(spark, input_dir).select("term", "topic").collect()
    ) == {"cat": "cat", "kitten": "cat"}
    assert weak_refs and weak_refs[0].get() is None and all(were_freed)


def test_small_pointer_table_resolves_in_few_iterations_with_one_broadcast_each(
    spark, plan_of, monkeypatch
):
    plans = []

    def materialize_counted_spy(df, condition):
        plans.append(plan_of(df))
        return materialize_counted(df, condition)

    monkeypatch.setattr(graphs, "materialize_counted", materialize_counted_spy)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        resolved = follow_pointers(
            spark.range(15).selectExpr("id AS node", "id + 1 AS target")
        )
    assert sorted(resolved.collect()) == [(node, 15, 15 - node) for node in range(15)]
    assert [plan.count("- BroadcastExchange") for plan in plans] == [0, 1, 1]


def test_reads_tables_from_catalog(spark, frame):
    frame("search_log", [request()]).createOrReplaceGlobalTempView("search_log")
    assert read_searches(spark, "catalog:global_temp").first().term == "cat"
