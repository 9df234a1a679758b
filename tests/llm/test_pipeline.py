"""All personal data in this file is synthetic."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from qrelmill.llm.tables import SCHEMAS, materialize_to_shared_folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
    write_table,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(0)
    clean = [
        (n, generate_text(rng, 199) + " ann@example.org", "en", "ab"[n % 2])
        for n in range(60)
    ]
    low_quality = [
        (100, "too short", "en", "a"),
        (101, "again and again " * 50, "en", "b"),
    ]
    duplicates = [
        (102, clean[1][1], "en", "b"),
        (103, make_near_duplicate(rng, clean[3][1], 2), "en", "b"),
    ]
    tokenized_rows = corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", clean + low_quality + duplicates)
    ).collect()

    assert Counter(row.source for row in tokenized_rows) == {"a": 20, "b": 40}
    assert {row.doc_id for row in tokenized_rows if row.source == "b"} == set(
        range(1, 60, 2)
    )
    assert all(
        row.doc_id < 100 and row.n_tokens == len(row.token_ids) > 200
        for row in tokenized_rows
    )
    email_domains = {row.decoded_text.partition("@")[2] for row in tokenized_rows}
    assert len(email_domains) == 1 and "example" not in email_domains.pop()


@pytest.mark.parametrize("is_empty", [False, True])
def test_each_stage_handles_edge_case_rows_in_isolation(spark, is_empty):
    long_text = generate_text(Random(1), 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (50, long_text, "en", "a", 1),
        (50, long_text, "en", "a", 1),
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, "documents", [] if is_empty else rows),
        "kept row replaced n_tokens",
    )
    results = {
        name: materialize_to_shared_folder(stage(spark, docs_df, "unused"))
        for name, stage in corpus_pipeline.STAGES
    }
    *corpus_dfs, tokens_df = results.values()
    assert all(
        df.dtypes == spark.createDataFrame([], SCHEMAS["documents"]).dtypes
        for df in corpus_dfs
    )
    assert [df.count() for df in results.values()] == (
        [0] * 5 if is_empty else [3, 8, 12, 6 * 3 + 1, 12]
    )
    assert tokens_df.filter("n_tokens IS NULL").count() == 0
