"""All URLs in this file are synthetic."""

import re
import zlib
from collections import Counter, defaultdict
from math import log
from random import Random

import pytest

from qrelmill.llm import urls
from qrelmill.llm.urls import UrlModelConfig, UrlRule, filter_urls, url_verdicts
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_dataframe,
    uses_python_workers,
    add_conflicting_columns,
    write_table,
)

MATCHED_URL_CASES = {
    "https://Example.COM/en/a?b#c": (
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/x": (
        "m.www.example.com",
        "/en/x",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/x": ("notexample.com", "/en/x", "com/", "allow"),
    "http://example.com/EN/x": ("example.com", "/EN/x", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "://net/es/?to=http://a.com/": ("net", "/es/", "net/es/", "block"),
    "x://É.net/fr/\nÉ": ("É.net", "/fr/\nÉ", "net/fr/", "block"),
}
UNMATCHED_URL_CASES = {
    None: ("", ""),
    "": ("", ""),
    "example.com/en/": ("", ""),
    "http://example.com": ("example.com", ""),
    "http://example.com?/en/": ("example.com", ""),
    "http://example.com:80/en/": ("example.com:80", "/en/"),
    "http://a.org/" + "long" * 50_000: ("a.org", "/" + "long" * 50_000),
}


def make_pages_df(spark, page_urls):
    return make_dataframe(spark, "pages", list(enumerate(page_urls)))


def extract_char_ngrams(url, order=5):
    normalized = re.sub(
        r"\d", "0", "".join(char.lower() if "!" <= char <= "~" else "X" for char in url)
    )
    padded = "S" * (order - 1) + normalized + "E"
    return [padded[start : start + order] for start in range(len(normalized) + 1)]


def fit_witten_bell(training_urls):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in training_urls for ngram in extract_char_ngrams(url)):
        for start in range(len(ngram)):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def probability(ngram):
        counts = counts_by_context[ngram[:-1]]
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 61
        total, n_distinct = counts.total(), len(counts)
        return (
            (counts[ngram[-1]] + n_distinct * lower_order_prob) / (total + n_distinct)
            if total > 1
            else lower_order_prob
        )

    return probability


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    page_urls = [*MATCHED_URL_CASES, *UNMATCHED_URL_CASES]
    rows = (
        url_verdicts(spark, write_table(tmp_path, "pages", list(enumerate(page_urls))))
        .orderBy("page_id")
        .collect()
    )
    assert [row[1:5] for row in rows[: len(MATCHED_URL_CASES)]] == list(
        MATCHED_URL_CASES.values()
    )
    assert [row[1:4] for row in rows[len(MATCHED_URL_CASES) :]] == [
        (*parts, None) for parts in UNMATCHED_URL_CASES.values()
    ]
    assert all(row.verdict in ("allow", "block") for row in rows)


@pytest.mark.parametrize("broadcast_grams", [0, 500_000])
def test_scores_match_reference_models(
    spark, sample_dir, monkeypatch, as_if_large, broadcast_grams
):
    monkeypatch.setattr(urls, "_BROADCAST_GRAMS", broadcast_grams)
    verdicts_df = filter_urls(
        spark.read.parquet(f"{sample_dir}/pages.parquet").drop("html")
    )
    rows = verdicts_df.collect()
    training_set = {
        (row.url, row.verdict)
        for row in rows
        if row.rule and zlib.crc32(row.url.encode()) % 100 >= 20
    }
    allow_model, block_model = (
        fit_witten_bell(url for url, verdict in training_set if verdict == label)
        for label in urls.VERDICTS
    )
    for row in rows:
        log_ratios = [
            log(block_model(ngram) / allow_model(ngram))
            for ngram in extract_char_ngrams(row.url)
        ]
        assert row.score == pytest.approx(sum(log_ratios) / len(log_ratios))
        assert row.rule or row.verdict == (
            "block" if row.block_probability > 0.5 else "allow"
        )
    assert not uses_python_workers(verdicts_df)


def test_model_generalizes_to_hosts_without_rules(spark):
    rng = Random(0)
    topics = {
        True: "casino bonus pills cheap winner".split(),
        False: "library science garden news".split(),
    }

    def make_url(is_spam, host):
        return f"https://{host}.example/{'-'.join(rng.choices(topics[is_spam], k=3))}/{rng.randrange(9999)}"

    host_labels = {
        "".join(rng.choices("abcdefghij", k=7)): n % 2 == 0 for n in range(120)
    }
    rules = [
        UrlRule("block" if is_spam else "allow", f"{host}.example")
        for host, is_spam in list(host_labels.items())[:80]
    ]
    url_labels = {
        make_url(is_spam, host): is_spam
        for host, is_spam in host_labels.items()
        for _ in range(5)
    }
    unmatched_rows = (
        filter_urls(make_pages_df(spark, list(url_labels)), rules)
        .filter("rule IS NULL")
        .collect()
    )
    assert len(unmatched_rows) == 200
    assert (
        sum((row.verdict == "block") == url_labels[row.url] for row in unmatched_rows)
        >= 196
    )
    assert (
        sum(
            (row.block_probability - url_labels[row.url]) ** 2 for row in unmatched_rows
        )
        / len(unmatched_rows)
        < 0.02
    )


@pytest.mark.parametrize("rules", [[], [UrlRule("block", "a.org")]])
def test_unmatched_urls_are_allowed_when_a_training_class_is_missing(spark, rules):
    verdicts_df = filter_urls(
        make_pages_df(spark, ["http://a.org/", "http://b.org/"]), rules
    ).select("verdict", "score")
    assert_same_rows(
        verdicts_df, [("block" if rules else "allow", None), ("allow", None)]
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, as_if_large):
    rows = [(None, "http://a.com/")] * 20 + [
        (1, "http://a.net/es/"),
        (2, "http://a.net/es"),
    ]
    pages_df = add_conflicting_columns(
        make_dataframe(spark, "pages", rows), "row count ruled gram host verdict"
    )
    verdicts_df = filter_urls(
        pages_df, model=UrlModelConfig(min_context_count=1)
    ).select("page_id", "verdict", "count")
    assert_same_rows(
        verdicts_df,
        [(None, "allow", "count")] * 20
        + [(1, "block", "count"), (2, "block", "count")],
    )
    assert filter_urls(make_pages_df(spark, [])).collect() == []
