from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from qrelmill.llm.quality import (
    METRIC_COLUMNS,
    check_rules,
    document_quality,
    fit_prior,
    apply_host_verdicts,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
    read_rows,
    uses_python_workers,
    add_conflicting_columns,
    words,
    write_table,
)


def reference_quality_metrics(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(doc_words) < 50 or 100 * n_repeated > 50 * len(doc_words)
    return (
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_distinct_words(count, start=0):
    return " ".join(f"word{n}" for n in range(start, start + count))


def test_metrics_match_reference_implementation(spark, sample_dir, tmp_path):
    rng = Random(0)
    texts = (
        [row[1] for row in read_rows(sample_dir, "documents")]
        + EDGE_CASE_TEXTS
        + [generate_text(rng, 300_000)]
    )
    texts += [
        " ".join(rng.choices("abc", k=length))
        for length in range(20)
        for _ in range(10)
    ]
    quality_df = document_quality(
        spark, write_table(tmp_path, "documents", list(enumerate(texts)))
    )
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        quality_df.select("doc_id", *METRIC_COLUMNS, "base_failed"), expected
    )
    assert quality_df.filter("base_failed AND kept").count() == 0


def test_each_rule_fails_just_past_its_threshold(spark):
    cases = {
        make_distinct_words(49): ["too_short"],
        make_distinct_words(50): [],
        f"{make_distinct_words(15)} {make_distinct_words(30, 100)} {make_distinct_words(15)}": [],
        f"{make_distinct_words(15)} {make_distinct_words(29, 100)} {make_distinct_words(15)}": [
            "repeated_words"
        ],
        make_distinct_words(50) + "#" * 5: [],
        make_distinct_words(50) + "#" * 6: ["symbols"],
        make_distinct_words(50) + "\nmenu" * 3: [],
        make_distinct_words(50) + "\nmenu" * 4: ["repeated_lines"],
        make_distinct_words(50) + "x" * 400: ["word_length"],
    }
    checked_df = check_rules(documents(spark, list(cases)))
    assert dict(checked_df.select("text", "failed_rules").collect()) == cases
    assert not uses_python_workers(checked_df)


def test_drops_low_quality_documents_and_keeps_long_clean_ones(spark, sample_dir):
    labeled_df = document_quality(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labeled_df.filter("quality = 0")
        .agg(F.avg(F.col("kept").cast("int")))
        .first()[0]
        < 0.02
    )
    assert (
        labeled_df.filter("quality = 1 AND NOT base_failed AND NOT kept").count() == 0
    )


def test_host_filter_drops_low_quality_host_but_keeps_small_sample_host(
    spark, as_if_large
):
    host_counts = {"farm": (90, 10), "unlucky": (2, 1), None: (30, 1)} | {
        f"site {n}": (n % 4, 20) for n in range(30)
    }
    rows = [
        (None, text, None, host)
        for host, (n_bad, n_good) in host_counts.items()
        for text in ["junk"] * n_bad + [make_distinct_words(60)] * n_good
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, "documents", rows),
        "host row n_docs n_lines kept n_words _salt",
    )
    verdicts_df = apply_host_verdicts(check_rules(docs_df))
    kept_counts_df = verdicts_df.groupBy("source", "host", "_salt").agg(
        F.count_if("kept")
    )
    assert_same_rows(
        kept_counts_df,
        [
            (host, "host", "_salt", n_good * (host != "farm"))
            for host, (_, n_good) in host_counts.items()
        ],
    )
    failure_rates = dict(
        verdicts_df.select("source", "host_failure_rate").distinct().collect()
    )
    assert (
        failure_rates[None] is None
        and failure_rates["unlucky"] < 0.55
        and 0.8 < failure_rates["farm"] < 0.9
    )
    assert not uses_python_workers(verdicts_df)


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = Random(1)
    doc_counts = [rng.randrange(1, 200) for _ in range(3000)]
    host_counts = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(3, 12)))
        for n_docs in doc_counts
    ]
    prior = fit_prior(
        spark.createDataFrame(host_counts, "n_docs bigint, n_failed bigint")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.1)


@pytest.mark.parametrize("texts", [[], [None], [make_distinct_words(60)]])
def test_handles_corpora_too_small_to_fit_prior(spark, texts):
    docs_df = make_dataframe(
        spark, "documents", [(1, text, None, "only") for text in texts]
    )
    assert [
        row.kept for row in apply_host_verdicts(check_rules(docs_df)).collect()
    ] == [bool(text) for text in texts]
