"""Run every dataset on sample, edge-case and empty tables, and compare it with its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from qrelmill.datasets import find_datasets, find_sql
from qrelmill.plans.jobs_sql import (
    ACCEPTED_JUDGMENTS_SQL,
    EVALUATED_CALLS_SQL,
    TABLE_AFTER_JUDGMENTS_SQL,
    TABLE_AFTER_VOTES_SQL,
)
from qrelmill.schemas import INPUT_SCHEMAS
from qrelmill.steps.steps_sql import UNNUMBERED_JUDGMENTS_SQL
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
)
from tests.configuring import LARGE_DATA_CONF, settings

DATASETS = find_datasets()
SQL_STATEMENTS = find_sql()


class DatasetResults:
    """Results of all datasets for one data directory, computed concurrently because each uses only a few cores."""

    def __init__(self, spark, data_dir):
        self.data_dir = data_dir
        with ThreadPoolExecutor(6) as pool:
            self.runs = {
                name: pool.submit(lambda fn: fn(spark, data_dir).toArrow(), dataset_fn)
                for name, dataset_fn in DATASETS.items()
            }

    def __getitem__(self, name):
        return self.runs[name].result()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return DatasetResults(spark, sample_dir)
    input_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "empty":
        return DatasetResults(
            spark, write_tables(input_dir, {table: [] for table in INPUT_SCHEMAS})
        )
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "3"}):
        return DatasetResults(
            spark, write_tables(input_dir, generate_edge_case_tables(seed=1), files=4)
        )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_dataset_matches_reference_sql(results, name):
    assert_matches_sql(results[name], SQL_STATEMENTS[name], results.data_dir)


@pytest.mark.parametrize(
    "name", [name for name in DATASETS if name not in SQL_STATEMENTS]
)
def test_dataset_runs_and_has_no_nans(results, name):
    float_columns = [
        column for column in results[name].columns if pa.types.is_floating(column.type)
    ]
    assert not any(pc.any(pc.is_nan(column)).as_py() for column in float_columns)


@pytest.mark.parametrize("name", ["judgments_gather", "judgments_with_unique_ids"])
def test_gathered_judgments_are_complete_and_have_unique_ids(results, name):
    judgments = results[name]
    assert_matches_sql(
        judgments.drop_columns("id"), UNNUMBERED_JUDGMENTS_SQL, results.data_dir
    )
    assert len(judgments["id"].drop_null().unique()) == judgments.num_rows


def test_evaluated_calls_are_complete_with_unique_ids_and_non_null_timestamps(results):
    calls = results["synonym_evaluation_run"]
    assert_matches_sql(
        calls.drop_columns(["response_id", "fetched_at"]),
        EVALUATED_CALLS_SQL,
        results.data_dir,
    )
    assert (
        len(calls["response_id"].drop_null().unique())
        == len(calls["fetched_at"].drop_null())
        == calls.num_rows
    )


def test_publishes_accepted_judgments_with_sequential_ids_from_one(results):
    published = results["judgments_db_load"]
    assert_matches_sql(
        published.drop_columns("id"), ACCEPTED_JUDGMENTS_SQL, results.data_dir
    )
    assert sorted(published["id"].to_pylist()) == list(range(1, published.num_rows + 1))


@pytest.mark.parametrize("name", ["judgments_upsert", "votes_upsert"])
def test_upsert_preserves_existing_ids_and_assigns_higher_ids_to_inserts(results, name):
    expected_sql = (
        TABLE_AFTER_JUDGMENTS_SQL
        if name == "judgments_upsert"
        else TABLE_AFTER_VOTES_SQL
    )
    rows = to_sorted_rows(results[name])
    existing_ids = [row[0] for row in rows if row[-1] != "inserted"]
    new_ids = [row[0] for row in rows if row[-1] == "inserted"]
    assert len(set(new_ids)) == len(new_ids)
    assert all(new_id > max(existing_ids) for new_id in new_ids[:1])
    rows_without_new_ids = [
        (None if row[-1] == "inserted" else row[0], *row[1:]) for row in rows
    ]
    assert_same_rows(rows_without_new_ids, run_sql(expected_sql, results.data_dir))


def test_loading_candidates_into_labeling_table_preserves_rows_and_order(results):
    loaded_rows = to_sorted_rows(results["candidates_to_labeling_table"])
    expected = [
        tuple(None if value == "" else value for value in row)
        for row in to_sorted_rows(results["collected_candidates"])
    ]
    assert_same_rows(results["candidates_collect"], expected)
    assert_same_rows([row[1:-1] for row in loaded_rows], expected)
    assert [row[0] for row in loaded_rows] == list(range(len(loaded_rows)))
    sort_keys = [
        (search_id, score is None, -(score or 0))
        for _, search_id, *_, score, _ in loaded_rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_collected_candidates_are_consistent_with_intermediate_datasets(results):
    language_by_term = dict(to_sorted_rows(results["planned_searches"]))
    candidate_pool = {}
    for term, lang, _, result, score in to_sorted_rows(results["candidates_full_pool"]):
        candidate_pool.setdefault((term, lang), []).append((result, score))
    sampled_searches = [
        (term, language_by_term.get(term))
        for _, term, _ in to_sorted_rows(results["term_sample_weighted"])
    ]
    expected = {
        search_id: search
        for search_id, search in enumerate(
            filter(candidate_pool.__contains__, sampled_searches), start=1
        )
    }

    hits_by_search_id = {}
    for search_id, term, lang, result, score in to_sorted_rows(
        results["collected_candidates"]
    ):
        assert expected[search_id] == (term, lang)
        hits_by_search_id.setdefault(search_id, []).append((result, score))
    assert hits_by_search_id.keys() == expected.keys()
    for search_id, hits in hits_by_search_id.items():
        available_hits = candidate_pool[expected[search_id]]
        assert len(hits) == min(12, len(available_hits))
        assert all(hits.count(hit) <= available_hits.count(hit) for hit in hits)


def test_union_preserves_all_rows_from_both_batches(results):
    expected = [
        row[1:-1] for row in to_sorted_rows(results["labeling_table_load"])
    ] + to_sorted_rows(results["collected_candidates"])
    assert_same_rows(results["waiting_and_collected_candidates"], expected)
