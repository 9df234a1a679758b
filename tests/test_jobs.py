"""Tests for batch job idempotency, crash recovery, argument validation and reporting."""

import csv
import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from qrelmill.operators.judgments import extract_judgments
from qrelmill.plans import release
from qrelmill.plans.candidates import (
    SKIPPED_REPORT,
    SampleDesign,
    build_candidates,
    collect_candidates,
)
from qrelmill.plans.evaluation_table import (
    merge_judgments,
    publish_judgments,
    get_or_create_evaluation_table,
)
from qrelmill.plans.fetching import (
    ANSWERS,
    EFFECT,
    get_response_table,
    evaluate_synonyms,
    fetch_all_responses,
)
from qrelmill.plans.judgments import backfill_judgments, gather_judgments, read_backfill
from qrelmill.plans.labeling import (
    REJECTS_REPORT,
    collect_and_load,
    export_labeling_scripts,
    load_labeling_table,
    merge_ratings,
)
from qrelmill.plans.term_history import TermHistory, list_arrival_days
from qrelmill.sources.inputs import resolve_source
from qrelmill.sources.search_service import (
    HttpSearchService,
    RecordedSearchService,
    SearchService,
)
from qrelmill.sources.sql_tables import CatalogTable, create_scratch_table
from qrelmill.workspace import make_temp_path
from tests.building import (
    SECONDS_PER_DAY,
    at,
    make_response_body,
    claim,
    entity,
    hit,
    make_numbered_hits,
    page,
    rated,
    records,
    request,
    response,
    vote,
)
from tests.comparing import assert_same_rows, to_sorted_rows


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_, **__):
    raise SimulatedCrash


class UnreachableService(SearchService):
    answer = stop


def read_file_contents(directory) -> dict[Path, bytes]:
    return {
        file: file.read_bytes() for file in Path(directory).rglob("*") if file.is_file()
    }


def test_collect_candidates_writes_sorted_output_and_reports_skipped_terms(
    spark, frame, tmp_path, as_if_large
):
    valid_terms = [f"good {n}" for n in range(20)]
    log_df = frame(
        "search_log",
        [
            request(t)
            for t in [*valid_terms, "down", "html", "odd", "none", "unknown", "cold"]
        ],
    )
    responses = [
        response(term, hits=[hit("No score.jpg", None), *make_numbered_hits(5)])
        for term in [*valid_terms, "cold"]
    ]
    responses += [response("down", status=503), response("html", body="<p>")]
    responses += [response("odd", body="{}"), response("none")]
    output_dir = tmp_path / "candidates"
    collect_candidates(
        log_df,
        RecordedSearchService(frame("search_responses", responses)),
        ["old"],
        str(output_dir),
    )

    csv_rows = [
        row
        for file in sorted(output_dir.glob("*.csv"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    scores = ["100.0", "99.0", "98.0", "97.0", "96.0", ""]
    assert [(row["search_id"], row["score"]) for row in csv_rows] == [
        (str(n), s) for n in range(1, 21) for s in scores
    ]
    assert dict(
        spark.read.parquet(f"{output_dir}/{SKIPPED_REPORT}")
        .select("term", "reason")
        .collect()
    ) == {
        "down": "http_error",
        "unknown": "http_error",
        "html": "non_json",
        "odd": "missing_keys",
        "none": "no_results",
    }


def test_http_candidates_are_independent_of_row_order(frame):
    body = make_response_body(make_numbered_hits(60))
    service = HttpSearchService(
        "https://search.example.org/", transport=lambda url, timeout: (200, body)
    )
    log_rows = [
        request(f"term {n % 40}", lang) for n in range(90) for lang in ("en", "de")
    ]
    first, second = (
        build_candidates(
            frame("search_log", rows), service, [], SampleDesign(terms=10)
        ).candidates.collect()
        for rows in (log_rows, log_rows[::-1])
    )
    assert first == second
    assert Counter(row.search_id for row in first) == dict.fromkeys(range(1, 11), 12)
    assert min(row.score for row in first) > 50


def test_invalid_arguments_raise_before_any_search(frame, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    log_df = frame("search_log", [request()])
    with pytest.raises(FileExistsError):
        collect_candidates(log_df, None, [], str(tmp_path))
    with pytest.raises(ValueError):
        collect_candidates(log_df, None, [], "")
    with pytest.raises(ValueError):
        SampleDesign(keep=0)


def test_collect_and_load_rerun_overwrites_both_outputs_even_when_empty(
    spark, frame, tmp_path
):
    log_df = frame("search_log", [request()])
    table = create_scratch_table(spark, "labeling")
    for num_hits, expected in [(3, 3), (3, 3), (0, 0)]:
        service = RecordedSearchService(
            frame("search_responses", [response(hits=make_numbered_hits(num_hits))])
        )
        collect_and_load(log_df, service, [], str(tmp_path / "candidates"), table)
        assert table.read(spark).count() == expected


def test_interrupted_fetch_resumes_without_duplicate_requests(spark, frame, tmp_path):
    terms = [f"term {n}" for n in range(30)]
    recorded_service = RecordedSearchService(
        frame("search_responses", [response(term, body=term) for term in terms[:20]])
    )
    log_df = frame("search_log", [request(term) for term in terms * 2])
    output_dir = str(tmp_path)
    requested_terms = []

    class CrashingService(SearchService):
        def __init__(self, batches_before_crash):
            self.left = batches_before_crash

        def answer(self, searches, params):
            if not self.left:
                raise SimulatedCrash
            self.left -= 1
            requested_terms.extend(row.term for row in searches.collect())
            return recorded_service.answer(searches, params)

    with pytest.raises(SimulatedCrash):
        fetch_all_responses(log_df, CrashingService(2), output_dir, instalments=4)
    assert (
        0
        < get_response_table(spark, output_dir).read().count()
        == len(requested_terms)
        < 30
    )
    fetch_all_responses(log_df, CrashingService(3), output_dir, instalments=3)
    fetch_all_responses(log_df, CrashingService(0), output_dir)

    assert sorted(requested_terms) == sorted(terms)
    expected = [(term, "en", 200, term) for term in terms[:20]] + [
        (term, "en", None, None) for term in terms[20:]
    ]
    stored_df = get_response_table(spark, output_dir).read()
    assert_same_rows(stored_df.select("term", "language", "status", "body"), expected)
    assert (
        stored_df.filter("synonyms AND fetched_at IS NOT NULL")
        .select("response_id")
        .distinct()
        .count()
        == 30
    )


def test_recorded_response_read_count_is_independent_of_batch_count(
    spark, frame, tmp_path
):
    terms = [f"term {n}" for n in range(30)]
    rows_read = spark.sparkContext.accumulator(0)
    read_counts = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    log_df = frame("search_log", [*map(request, terms)])
    responses_df = frame("search_responses", [*map(response, terms)])
    service = RecordedSearchService(
        responses_df.mapInArrow(count_rows, responses_df.schema)
    )
    for num_batches in (1, 8):
        count_before = rows_read.value
        fetch_all_responses(log_df, service, f"{tmp_path}/{num_batches}", num_batches)
        read_counts.append(rows_read.value - count_before)
    assert (
        read_counts[0] == read_counts[1] > 0
        and len(get_response_table(spark, f"{tmp_path}/8").batches()) > 4
    )


def test_synonym_evaluation_fetches_each_variant_once_and_compares_responses(
    spark, frame, tmp_path
):
    bodies = {
        True: make_response_body([hit("Cat.jpg", 2)]),
        False: make_response_body([hit("Dog.jpg", 2), hit("Cat.jpg", 1)]),
    }

    def fake_transport(url, timeout):
        assert all(
            part in url
            for part in ("uselang=en", "limit=50", "cirrusDumpResult=1", "ns6=1")
        )
        return (
            (404, "gone")
            if "search=down" in url
            else (200, bodies["mediasearch_synonyms" in url])
        )

    ratings = [
        rated(1, "Cat ", "Cat.jpg", 1),
        rated(2, "cat", "A.jpg", -1),
        rated(3, "down", None, 0),
    ]
    for service in (
        HttpSearchService("https://search.example.org/", transport=fake_transport),
        UnreachableService(),
    ):
        evaluate_synonyms(frame("rated_results", ratings), service, str(tmp_path))
        responses_df = (
            get_response_table(spark, f"{tmp_path}/{ANSWERS}")
            .read()
            .select("term", "synonyms", "status")
        )
        assert to_sorted_rows(responses_df) == [
            ("cat", False, 200),
            ("cat", True, 200),
            ("down", False, 404),
            ("down", True, 404),
        ]
        assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/{EFFECT}")) == [
            ("en", 1, 1.0, 0.5, 1, 0, None)
        ]


def test_mysql_scripts_create_load_and_swap_staging_table(spark, frame, tmp_path):
    candidates_df = frame(
        "candidate_records",
        records('1,"it\'s\\\0\n\r\x1a🦋",,NULL,-1e30', "bad", "2,b,en,B.jpg,"),
    )
    export_labeling_scripts(spark, candidates_df, "labeling", str(tmp_path / "out"))
    scripts = sorted(
        file
        for pattern in ("*.sql", "2-insert/part-*")
        for file in (tmp_path / "out").glob(pattern)
    )
    assert re.sub(
        "labeling_[0-9a-f]{12}", "new", "".join(file.read_text() for file in scripts)
    ).splitlines() == [
        "SET NAMES utf8mb4;",
        "DROP TABLE IF EXISTS `new`, `new_old`;",
        "CREATE TABLE `new` (",
        "  `id` INT NOT NULL PRIMARY KEY,",
        "  `search_id` INT,",
        "  `term` VARCHAR(10),",
        "  `language` VARCHAR(2),",
        "  `result` VARCHAR(5),",
        "  `score` DOUBLE,",
        "  `rating` SMALLINT",
        ") DEFAULT CHARSET=utf8mb4;",
        "INSERT INTO `new` VALUES",
        r"(0,1,'it\'s\\\0\n\r\Z🦋',NULL,'NULL',-1.0E30,NULL),",
        "(1,2,'b','en','B.jpg',NULL,NULL);",
        "CREATE TABLE IF NOT EXISTS `labeling` LIKE `new`;",
        "RENAME TABLE `labeling` TO `new_old`, `new` TO `labeling`;",
        "DROP TABLE `new_old`;",
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/out/{REJECTS_REPORT}").first().csv_text == "bad"
    )
    with pytest.raises(FileExistsError):
        export_labeling_scripts(spark, candidates_df, "labeling", str(tmp_path / "out"))


def test_release_is_atomic_and_reports_rejection_reasons(
    spark, data_dir, tmp_path, monkeypatch
):
    ratings = [
        ("Cat", "Old", -1),
        ("Cat", "Both", 1),
        ("cat ", "Both", -1),
        ("Cat", "Gone", 1),
        ("Cat", "Loop", 1),
    ]
    ratings += [
        ("Cat", "Nowhere", 1),
        (" ", "New", 1),
        ("ant", "New", 1),
        ("ant", "Both", 0),
    ]
    input_dir = data_dir(
        rater_votes=[vote(1, 1, "New"), vote(2, 1, "New"), vote(1, -1, "Claimed")],
        rated_results=[rated(n, *row) for n, row in enumerate(ratings)],
        entities=[entity("Q1", [claim('"Claimed"'), claim('"Both"')])],
        media_files=[
            page(1, "New"),
            page(2, "Old", 1),
            page(3, "Both"),
            page(4, "Gone", deleted=True),
        ]
        + [page(5, "Loop", 5), page(6, "Claimed"), page(7, "New", deleted=True)],
    )
    output_dir = str(tmp_path / "release")
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(release, "assign_row_ids", stop)
        release.release_evaluation_set(spark, input_dir, "2021-12-13", output_dir)
    assert not Path(output_dir).exists()

    release.release_evaluation_set(spark, input_dir, "2021-12-13", output_dir)
    assert to_sorted_rows(release.read_release(spark, output_dir)) == [
        (1, "ant", "en", "New", 1, "table", False),
        (2, "cat", "en", "Claimed", 1, "claims", False),
        (2, "cat", "en", "New", 1, "votes", True),
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{output_dir}/{release.REJECTED}").select(
            "result", "source", "reason"
        )
    ) == [
        ("Both", "claims", "contradiction"),
        *[("Both", "table", "contradiction")] * 2,
        ("Gone", "table", "deleted_file"),
        ("Loop", "table", "rename_loop"),
        ("New", "table", "no_term"),
        ("Nowhere", "table", "missing_file"),
    ]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_load_quarantines_malformed_records_and_vote_merge_is_idempotent(
    spark, frame, tmp_path, in_catalog
):
    candidate_rows = records(
        "search_id,term,language,result,score",
        "1,cat,en,Cat.jpg,2",
        "1,cat",
        "2,cat,en,Dog.jpg,",
    )
    table = (
        CatalogTable("rated", make_temp_path(spark, "rated"))
        if in_catalog
        else create_scratch_table(spark, "rated")
    )
    for _ in range(2):
        load_labeling_table(
            spark, frame("candidate_records", candidate_rows), table, str(tmp_path)
        )
    rejects = [
        spark.read.parquet(str(run_dir)).select("csv_text", "reason").collect()
        for run_dir in tmp_path.iterdir()
    ]
    assert rejects == [[("1,cat", "wrong_field_count")]] * 2

    votes = [
        vote(1, -1),
        vote(1, 1),
        vote(2, 1),
        vote(3, -1),
        vote(4, -1),
        vote(4, 0, second=1),
    ]
    votes.append(vote(1, 1, "Not in the table.jpg"))
    for _ in range(2):
        merge_ratings(frame("rater_votes", votes), table)
        expected = [
            (0, 1, "cat", "en", "Cat.jpg", 2.0, 1, 3),
            (1, 2, "cat", "en", "Dog.jpg", None, None, 0),
        ]
        assert_same_rows(table.read(spark), expected)


def test_gather_judgments_pairs_claims_with_sitelinks_and_never_overwrites(
    spark, data_dir, tmp_path
):
    claims = [
        claim('"A.jpg"'),
        claim('"A.jpg"', "deprecated"),
        claim('"B.jpg"', "normal"),
        claim(None),
    ]
    sitelinks = [("enwiki", "Cat"), ("commonswiki", "Category:Cat"), (None, "Cat")]
    source = resolve_source(
        data_dir(entities=[entity("Q1", claims, sitelinks)]), "entities"
    )
    output_dir = str(tmp_path / "out")
    gather_judgments(spark, source, "2021-12-13", output_dir, ids="dense")
    assert to_sorted_rows(spark.read.parquet(output_dir)) == [
        (0, "Cat", "Q1", "en", None, 1),
        (1, "Cat", "Q1", "en", '"A.jpg"', -1),
        (2, "Cat", "Q1", "en", '"A.jpg"', 1),
    ]
    files_before = read_file_contents(output_dir)
    with pytest.raises(FileExistsError):
        gather_judgments(spark, source, "2021-12-06", output_dir)
    assert read_file_contents(output_dir) == files_before


def test_backfill_rebuilds_only_incomplete_and_requested_snapshots(
    spark, frame, data_dir, tmp_path
):
    snapshots = ["", "007", "2021-12-13", "a/b=c: 100%"]
    entity_versions = [
        entity("Q1", [claim("A.jpg")], snapshot=snapshot) for snapshot in snapshots
    ]
    source = resolve_source(data_dir(entities=entity_versions), "entities")
    output_dir = str(tmp_path)
    writer = extract_judgments(frame("entities", entity_versions)).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{output_dir}/snapshot=007"
    )
    assert read_backfill(spark, output_dir).count() == 0

    assert backfill_judgments(spark, source, output_dir) == snapshots
    assert backfill_judgments(spark, source, output_dir) == []
    files_before = read_file_contents(f"{output_dir}/snapshot=007")
    assert backfill_judgments(spark, source, output_dir, rebuild=["2021-12-13"]) == [
        "2021-12-13"
    ]
    assert read_file_contents(f"{output_dir}/snapshot=007") == files_before
    assert to_sorted_rows(read_backfill(spark, output_dir)) == [
        (s, "Cat", "Q1", "en", "A.jpg", 1) for s in snapshots
    ]


def test_publish_quarantines_invalid_judgments_with_reasons(spark, frame, tmp_path):
    claims = [
        claim('"A.jpg"'),
        claim('"a.JPG"', "deprecated"),
        claim(None),
        claim("x" * 256),
        claim("b"),
        claim('"B"'),
    ]
    table = create_scratch_table(spark, "evaluation")
    publish_judgments(
        extract_judgments(frame("entities", [entity("Q1", claims)])),
        table,
        str(tmp_path),
    )
    assert to_sorted_rows(table.read(spark)) == [(1, "Cat", "Q1", "en", "B", 1)]
    assert dict(
        spark.read.parquet(str(tmp_path)).select("result", "reason").collect()
    ) == {
        "A.jpg": "contradiction",
        "a.JPG": "contradiction",
        None: "missing_text",
        "x" * 256: "too_long",
    }


def test_merge_judgments_is_atomic_and_idempotent(frame, tmp_path, monkeypatch):
    existing_rows = [
        rated(5, "CAT", "a.jpg", -1),
        rated(9, "Cat", "B.jpg", 1, entity_id="Q1"),
        rated(2, "cat ", "C.jpg", 0),
    ]
    judgments_df = extract_judgments(
        frame("entities", [entity("Q1", [claim(f'"{name}.jpg"') for name in "ABC"])])
    )
    table = get_or_create_evaluation_table(
        frame("rated_results", existing_rows), str(tmp_path)
    )
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(table, "upsert", stop)
        merge_judgments(judgments_df, table)
    assert_same_rows(table.read(), [tuple(row.values()) for row in existing_rows])

    assert to_sorted_rows(merge_judgments(judgments_df, table)) == [
        (5, "CAT", "Q1", "en", "a.jpg", 1, "updated"),
        (10, "Cat", "Q1", "en", "C.jpg", 1, "inserted"),
    ]
    files_after_merge = read_file_contents(tmp_path)
    table = get_or_create_evaluation_table(
        frame("rated_results", existing_rows), str(tmp_path)
    )
    assert merge_judgments(judgments_df, table).count() == 0
    assert (
        read_file_contents(tmp_path) == files_after_merge and table.read().count() == 4
    )


def test_term_history_merges_each_day_exactly_once_across_restarts(
    spark, frame, tmp_path, monkeypatch
):
    rows = [
        request(lang="fr", second=5),
        request(second=SECONDS_PER_DAY),
        request(lang="de", second=1, delay=2 * SECONDS_PER_DAY),
    ]
    log_df = frame(
        "search_log", [*rows, request("dog", ip=None, second=SECONDS_PER_DAY)]
    )
    days = list_arrival_days(log_df)
    history = TermHistory(spark, str(tmp_path))
    assert history.merge(log_df, days[:1] * 2) == [date(2021, 11, 29)]
    monkeypatch.setattr(history.table, "upsert", stop)
    with pytest.raises(SimulatedCrash):
        history.merge(log_df, days, days_per_batch=2)

    restarted = TermHistory(spark, str(tmp_path))
    assert restarted.merged_days() == set(days[:1])
    assert restarted.update(log_df, before=days[2]) == days[1:2]
    assert restarted.merge(log_df, days) == days[2:]
    assert restarted.merge(log_df, days) == []
    assert_same_rows(
        restarted.read(),
        [
            ("cat", 3, "de,en,fr", at(1), at(SECONDS_PER_DAY)),
            ("dog", 0, "en", at(SECONDS_PER_DAY), at(SECONDS_PER_DAY)),
        ],
    )
