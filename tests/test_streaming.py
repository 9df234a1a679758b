"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from qrelmill.sources import files
from qrelmill.sources.inputs import read_table
from qrelmill.sources.stored_tables import DailyTable, KeyedTable
from qrelmill.streaming import ratings, streams_sql
from qrelmill.streaming.job import replay_table, read_file_stream
from qrelmill.streaming.ratings import JudgmentUpdates, VoteConsensus
from qrelmill.streaming.responses import ResponseTriage
from qrelmill.streaming.searches import (
    BadResultsShown,
    HourlyTraffic,
    SearchIngest,
    SearchSessions,
)
from qrelmill.streaming.terms import TermSample, TermStats
from qrelmill.workspace import materialize
from tests.awkward import generate_edge_case_tables
from tests.building import (
    SECONDS_PER_DAY,
    at,
    claim,
    entity,
    make_numbered_hits,
    request,
    response,
    vote,
    write_file,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, to_sorted_rows

SQL_BY_JOB = {
    SearchIngest: streams_sql.STREAM_SEARCH_INGEST_SQL,
    HourlyTraffic: streams_sql.STREAM_HOURLY_TRAFFIC_SQL,
    SearchSessions: streams_sql.STREAM_SEARCH_SESSIONS_SQL,
    BadResultsShown: streams_sql.STREAM_BAD_RESULTS_SHOWN_SQL,
    TermStats: streams_sql.STREAM_TERM_STATS_SQL,
    ResponseTriage: streams_sql.STREAM_RESPONSE_TRIAGE_SQL,
    VoteConsensus: streams_sql.STREAM_VOTE_CONSENSUS_SQL,
    JudgmentUpdates: streams_sql.STREAM_JUDGMENT_UPDATES_SQL,
}


def stopped_and_restarted(spark, job_class, data_dir, folder):
    """Run a job with two injected failures, restarting after each, and return the final result.

    The first failure occurs before the second batch is written to the job's last table.
    The second occurs after the third batch is stored but before Spark commits it.
    """
    job_kwargs = (
        {"rated_results": read_table(spark, data_dir, "rated_results")}
        if job_class is BadResultsShown
        else {}
    )
    first_run, second_run, third_run = (
        job_class(spark, folder, **job_kwargs) for _ in range(3)
    )
    stream = replay_table(spark, data_dir, job_class.table)

    last_table = [
        table
        for table in vars(first_run).values()
        if isinstance(table, KeyedTable | DailyTable)
    ][-1]
    method_name = "upsert" if isinstance(last_table, KeyedTable) else "append_new"
    original_write = getattr(last_table, method_name)
    original_store = second_run.store

    def fail_before_write(df, batch_id, *args, **kwargs):
        assert batch_id != 1, "stopped on purpose"
        original_write(df, batch_id, *args, **kwargs)

    def fail_after_store(batch_df, batch_id):
        original_store(batch_df, batch_id)
        assert batch_id != 2, "stopped on purpose"

    setattr(last_table, method_name, fail_before_write)
    second_run.store = fail_after_store
    for job in (first_run, second_run):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job.catch_up(stream)
    return third_run.catch_up(stream).toArrow()


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2), files=3
    )


@pytest.fixture(scope="module")
def restarts(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        return {
            job_class: pool.submit(
                stopped_and_restarted,
                spark,
                job_class,
                awkward_dir,
                str(tmp_path_factory.mktemp("job")),
            )
            for job_class in SQL_BY_JOB
        }


@pytest.mark.parametrize("job_class", SQL_BY_JOB)
def test_restart_does_not_lose_or_duplicate_rows(restarts, awkward_dir, job_class):
    assert_matches_sql(restarts[job_class].result(), SQL_BY_JOB[job_class], awkward_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows as a new input batch, runs the job and returns its sorted result."""

    def run_batch(job, *rows):
        write_file(tmp_path / "landing", job.table, list(rows))
        return to_sorted_rows(
            job.catch_up(read_file_stream(spark, str(tmp_path / "landing"), job.table))
        )

    return run_batch


def test_single_file_table_is_replayed_in_multiple_batches(spark, sample_dir, tmp_path):
    job = TermStats(spark, str(tmp_path))
    job.catch_up(replay_table(spark, sample_dir, "search_log"))
    assert job.terms.version() >= 2


def test_consensus_applies_corrections_and_withdrawals_and_ignores_stale_votes(
    spark, tmp_path, deliver
):
    job = VoteConsensus(spark, str(tmp_path))
    item_key = ("cat", "en", "Cat.jpg")
    assert deliver(job, vote(1, 1, second=5), vote(2, -1, second=3)) == to_sorted_rows(
        [(*item_key, 1, 1, None, at(5))]
    )
    assert deliver(job, vote(1, 0, second=6), vote(2, 1, second=2)) == to_sorted_rows(
        [(*item_key, 0, 1, -1, at(3))]
    )
    assert deliver(job, vote(2, None, second=3), vote(1, 1, second=4)) == []


def test_incremental_consensus_matches_full_recompute_for_all_vote_and_batch_combinations(
    spark, tmp_path, deliver
):
    job = VoteConsensus(spark, str(tmp_path))
    batches = [[], [], []]
    received_votes = []
    for scenario_id, scenario in enumerate(
        product(product((1, -1, None), range(3)), repeat=4)
    ):
        for day, (rating, batch_id) in enumerate(scenario):
            batches[batch_id].append(
                vote(1, rating, f"{scenario_id}.jpg", second=day * SECONDS_PER_DAY)
            )
        if scenario_id % 2:
            batches[0].append(vote(2, 1, f"{scenario_id}.jpg", second=1))
    for batch in batches:
        received_votes += batch
        sorted_votes = sorted(received_votes, key=lambda row: row["voted_at"])
        active_votes_by_result, expected = {}, []
        for (result, _), row in {
            (row["result"], row["rater_id"]): row for row in sorted_votes
        }.items():
            if row["rating"]:
                active_votes_by_result.setdefault(result, []).append(row)
        for result, rows in active_votes_by_result.items():
            positives, negatives = (
                sum(row["rating"] == sign for row in rows) for sign in (1, -1)
            )
            majority = (positives > negatives) - (positives < negatives) or None
            expected.append(
                (
                    "cat",
                    "en",
                    result,
                    positives,
                    negatives,
                    majority,
                    max(row["voted_at"] for row in rows),
                )
            )
        assert deliver(job, *batch, *received_votes[::7]) == to_sorted_rows(expected)


def test_older_entity_version_does_not_overwrite_newer_version(
    spark, tmp_path, deliver
):
    job = JudgmentUpdates(spark, str(tmp_path))
    judgment = ("Q1", "2021-12-13", "Cat", "en", "A.jpg", 1)
    assert deliver(job, entity("Q1", [claim("A.jpg")] * 2)) == [judgment] * 2
    assert deliver(job, entity("Q1", [], snapshot="2021-12-20")) == []
    assert deliver(job, entity("Q1", [claim("B.jpg")], snapshot="2021-12-06")) == []


def test_out_of_order_search_merges_two_sessions_across_midnight(
    spark, tmp_path, deliver
):
    job = SearchSessions(spark, str(tmp_path))
    ip = "192.0.2.1"
    assert (
        len(
            deliver(
                job,
                request("a", second=-2000),
                request("b", second=-1800),
                request("a", second=1800),
            )
        )
        == 2
    )
    assert deliver(job, request("c", second=0, hits=[])) == to_sorted_rows(
        [(ip, at(-2000), at(1800), 4, 3, False)]
    )
    assert deliver(job, request(second=3601, hits=[]))[1:] == to_sorted_rows(
        [(ip, at(3601), at(3601), 1, 1, True)]
    )


@pytest.fixture
def opened(monkeypatch):
    """Record the last two path components of each day partition that is read."""
    partitions_read = set()
    original_read = files.read_folders

    def spy_read_folders(spark, schema, folders, **options):
        partitions_read.update(
            "/".join(folder.split("/")[-2:]) for folder in folders if "day=" in folder
        )
        return original_read(spark, schema, folders, **options)

    monkeypatch.setattr(files, "read_folders", spy_read_folders)
    return partitions_read


def test_long_running_session_does_not_rescan_old_partitions(
    spark, tmp_path, deliver, opened
):
    job = SearchSessions(spark, str(tmp_path))
    ip = "192.0.2.1"
    gateway_requests = [
        request(f"term {n % 100}", second=1800 * n) for n in range(48 * 6)
    ]
    deliver(job, *gateway_requests[:30])
    deliver(job, *gateway_requests[30:])
    opened.clear()
    new_requests = [
        request("term 7", second=6 * SECONDS_PER_DAY),
        request("new", second=6 * SECONDS_PER_DAY + 1, hits=[]),
    ]
    assert deliver(job, *new_requests, *new_requests) == to_sorted_rows(
        [(ip, at(0), at(6 * SECONDS_PER_DAY + 1), 290, 101, True)]
    )
    assert opened == {"searches/day=2021-12-05", "terms/day=1970-01-01"}


def test_stored_votes_are_reread_only_for_items_whose_latest_vote_is_withdrawn(
    spark, tmp_path, deliver, opened
):
    job = VoteConsensus(spark, str(tmp_path))
    deliver(
        job,
        vote(1, 1, "Old.jpg"),
        *(
            vote(rater_id, 1, second=SECONDS_PER_DAY + rater_id)
            for rater_id in (1, 2, 3)
        ),
    )
    deliver(
        job,
        vote(1, 0, second=2 * SECONDS_PER_DAY),
        vote(2, -1, second=2 * SECONDS_PER_DAY),
        vote(2**62 + 1, 1, "Old.jpg", second=3 * SECONDS_PER_DAY),
    )
    assert not opened
    assert deliver(job, vote(2, 0, second=4 * SECONDS_PER_DAY)) == to_sorted_rows(
        [
            ("cat", "en", "Cat.jpg", 1, 0, 1, at(SECONDS_PER_DAY + 3)),
            ("cat", "en", "Old.jpg", 2, 0, 1, at(3 * SECONDS_PER_DAY)),
        ]
    )
    assert opened == {"ballots/day=2021-11-30"}


def test_large_batch_uses_one_join_and_writes_each_consensus_row_once(
    spark, tmp_path, deliver, as_if_large, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    job = VoteConsensus(spark, str(tmp_path))
    deliver(job, vote(1, 1), vote(1, 1, "Gone.jpg"))
    monkeypatch.setattr(ratings, "materialize", explain_and_materialize)
    consensus_rows = deliver(
        job, vote(2, 1, second=1), vote(1, 0, "Gone.jpg", second=1)
    )
    assert consensus_rows == to_sorted_rows([("cat", "en", "Cat.jpg", 2, 0, 1, at(1))])
    assert capsys.readouterr().out.count("Join") == 1
    changes_df = spark.read.parquet(f"{tmp_path}/consensus/0000000001-changes")
    assert_same_rows(
        changes_df.select("result", "_removed"),
        [("Cat.jpg", False), ("Gone.jpg", True)],
    )


def test_small_vote_batch_writes_one_file_per_day_and_one_consensus_file(
    spark, tmp_path, deliver
):
    votes = [
        vote(rater_id, 1, f"{n}.jpg", second=n % 3 * SECONDS_PER_DAY)
        for n in range(30)
        for rater_id in range(4)
    ]
    assert len(deliver(VoteConsensus(spark, str(tmp_path)), *votes)) == 30
    assert len(list(tmp_path.glob("ballots/day=*/batch=0/*.parquet"))) == 3
    assert len(list(tmp_path.glob("consensus/*/*.parquet"))) == 1


def test_consensus_ignores_duplicate_votes_and_null_item_keys(
    spark, tmp_path, deliver, as_if_large
):
    job = VoteConsensus(spark, str(tmp_path))
    valid_vote = vote(1, 1, "", term="")
    null_key_votes = [
        vote(2, 1, None),
        vote(2, 1, term=None),
        vote(2, -1, language=None),
    ]
    assert deliver(job, *null_key_votes) == []
    for _ in range(2):
        assert deliver(
            job, valid_vote, valid_vote, vote(3, 9), *null_key_votes
        ) == to_sorted_rows([("", "en", "", 1, 0, 1, at(0))])


def test_late_searches_are_written_to_side_output_once(spark, tmp_path, deliver):
    job = HourlyTraffic(spark, str(tmp_path))
    on_time_request = request(delay=3600, hits=[])
    late_request = request(delay=3601)
    for _ in range(2):
        assert deliver(job, on_time_request, late_request) == to_sorted_rows(
            [(at(0), "en", 1, 1)]
        )
    assert [row.request_id for row in job.late.read().collect()] == [
        late_request["request_id"]
    ]


def test_triage_stores_hits_and_quarantines_raw_failed_responses(
    spark, tmp_path, deliver
):
    job = ResponseTriage(spark, str(tmp_path))
    counts = deliver(
        job, response(hits=make_numbered_hits(60)), response(status=503, body="busy")
    )
    assert counts == to_sorted_rows([(at(0), "http_error", 1, 0), (at(0), "ok", 1, 50)])
    assert_same_rows(
        job.hits.read().select("pos", "result"),
        [(pos, f"File {pos}.jpg") for pos in range(50)],
    )
    assert_same_rows(
        job.quarantine.read().select("status", "body", "outcome"),
        [(503, "busy", "http_error")],
    )


def test_term_sample_is_independent_of_arrival_order(
    spark, tmp_path, deliver, data_dir
):
    search_log = [request(f"term {n % 70}") for n in range(200)] + [
        request("no address", ip=None)
    ] * 500
    job = TermSample(spark, str(tmp_path), n=20)
    assert len(deliver(job, *search_log[190:])) == 10
    assert len(deliver(job, *search_log[100:])) == 20
    assert deliver(job, *search_log[:150]) == to_sorted_rows(
        TermSample.replay(spark, data_dir(search_log=search_log), n=20)
    )


def test_running_job_processes_rows_appended_to_catalog_table(spark, frame, tmp_path):
    def append_request(term):
        frame("search_log", [request(term)]).write.mode("append").saveAsTable(
            "live_log"
        )

    append_request("cat")
    job = TermStats(spark, str(tmp_path))
    query = job.start(
        read_file_stream(spark, "catalog:live_log", job.table), every="100 milliseconds"
    )
    try:
        append_request("Cat")
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(job.result()) == [("cat", 2, "en")]
