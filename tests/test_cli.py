import json

import pytest

from qrelmill.cli import main
from qrelmill.plans.fetching import get_response_table
from qrelmill.plans.judgments import read_backfill
from qrelmill.plans.release import read_release
from qrelmill.plans.term_history import TermHistory
from qrelmill.sources.candidate_files import read_candidates_csv
from qrelmill.sources.mysql import read_scripts
from qrelmill.sources.sql_tables import create_scratch_table
from qrelmill.streaming.terms import TermStats
from tests.building import (
    SECONDS_PER_DAY,
    claim,
    entity,
    make_numbered_hits,
    page,
    rated,
    request,
    response,
    vote,
)


@pytest.fixture
def table(spark):
    return create_scratch_table(spark, "cli")


@pytest.fixture
def run(spark, data_dir, tmp_path, table):
    """Return a CLI runner that replaces the {data}, {out} and {db} placeholders with this test's paths."""
    input_dir = data_dir(
        search_log=[request("cat"), request("cold", second=SECONDS_PER_DAY)],
        search_responses=[
            response(term, hits=make_numbered_hits(20)) for term in ("cat", "cold")
        ],
        blocked_words=[{"word": "old"}],
        entities=[entity("Q1", [claim('"A.jpg"')])],
        rater_votes=[vote(1, 1, f"File {n}.jpg") for n in range(20)],
        rated_results=[rated(1, "cat", "a.jpg", -1)],
        media_files=[page(1, "A.jpg")],
    )
    (tmp_path / "db.json").write_text(
        json.dumps({"url": table.url, "table": table.name})
    )
    return lambda command: main(
        command.format(data=input_dir, out=tmp_path, db=tmp_path / "db.json").split(),
        spark,
    )


LOG_ARGS = "--log {data}/search_log.parquet"
RECORDED_ARGS = "--recorded {data}/search_responses.parquet"
COLLECTION_ARGS = (
    f"{LOG_ARGS} {RECORDED_ARGS} --blocklist {{data}}/blocked_words.parquet"
)
ENTITIES_ARGS = "--entities {data}/entities.parquet"


def test_labeling_commands_end_to_end(spark, run, table, tmp_path):
    run(f"collect-candidates {COLLECTION_ARGS} --output {{out}}/csv --keep 5")
    run("combine-candidates --csv {out}/csv --output {out}/all")
    assert read_candidates_csv(spark, f"{tmp_path}/all").count() == 5
    run("load-labeling --csv {out}/all --database {db} --rejects {out}/rejects")
    run("merge-ratings --votes {data}/rater_votes.parquet --database {db}")
    assert [row.rating for row in table.read(spark).collect()] == [1] * 5
    run(f"collect-and-load {COLLECTION_ARGS} --output {{out}}/csv --database {{db}}")
    assert [row.rating for row in table.read(spark).collect()] == [None] * 12


def test_judgment_commands_end_to_end(spark, run, table, tmp_path, capsys):
    snapshot_args = f"{ENTITIES_ARGS} --snapshot 2021-12-13"
    run(f"gather-judgments {snapshot_args} --output {{out}}/one")
    run(f"backfill-judgments {ENTITIES_ARGS} --output {{out}}/all")
    run(
        f"publish-judgments {snapshot_args} --database {{db}} --rejects {{out}}/rejects"
    )
    run(
        f"merge-judgments {snapshot_args} --rated-results {{data}}/rated_results.parquet --output {{out}}/merged"
    )
    assert spark.read.parquet(f"{tmp_path}/one").first().result == '"A.jpg"'
    assert read_backfill(spark, f"{tmp_path}/all").count() == 1
    assert table.read(spark).first().result == "A.jpg"
    assert "updated" in capsys.readouterr().out


def test_long_running_commands(spark, run, tmp_path):
    run(f"fetch-answers {LOG_ARGS} {RECORDED_ARGS} --output {{out}}/answers")
    run(f"update-term-history {LOG_ARGS} --output {{out}}/history --before 2021-11-30")
    run("stream term-stats --landing {data}/search_log.parquet --output {out}/live")
    assert get_response_table(spark, f"{tmp_path}/answers").read().count() == 2
    assert TermHistory(spark, f"{tmp_path}/history").read().count() == 1
    assert TermStats(spark, f"{tmp_path}/live").result().count() == 2


def test_export_evaluate_and_release_commands(spark, run, tmp_path):
    (tmp_path / "waiting.csv").write_text("1,cat,en,A.jpg,1\n")
    run(
        "export-labeling --csv {out}/waiting.csv --table labeling --output {out}/scripts"
    )
    run(
        f"evaluate-synonyms --rated-results {{data}}/rated_results.parquet {RECORDED_ARGS} --output {{out}}/evaluation"
    )
    run("release-ratings {data} --snapshot 2021-12-13 --output {out}/release")
    assert read_scripts(spark, f"{tmp_path}/scripts").first().term_sql == "'cat'"
    assert (
        get_response_table(spark, f"{tmp_path}/evaluation/answers").read().count() == 2
    )
    assert read_release(spark, f"{tmp_path}/release").first().source == "claims"


def test_datasets_are_listed_and_accept_options(spark, run, tmp_path, capsys):
    run("list-datasets")
    assert "term_sample_weighted" in capsys.readouterr().out
    run("dataset term_sample_weighted {data} --output {out}/sample --set n=1")
    assert spark.read.parquet(f"{tmp_path}/sample").count() == 1


@pytest.mark.parametrize(
    "line",
    [
        "",
        f"collect-candidates {COLLECTION_ARGS}",
        f"collect-candidates {COLLECTION_ARGS} --output {{out}}/csv --terms 0",
        f"collect-candidates {COLLECTION_ARGS} --output {{data}}",
        f"fetch-answers {LOG_ARGS} --endpoint ftp://example.org --output {{out}}/answers",
        f"gather-judgments {ENTITIES_ARGS} --snapshot 2021-12-13 --output {{out}}",
        "load-labeling --csv {out}/csv --database {out}/missing.json --rejects {out}/rejects",
        "export-labeling --csv {out}/csv --table a;b --output {out}/scripts",
        "stream bad-results-shown --landing {data} --output {out}/live",
        "dataset term_sample_weighted {data} --set size=1",
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2
