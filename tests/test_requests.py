from datetime import date

import pytest
from pyspark.sql import functions as F

from qrelmill.functions.clock import start_of_week, utc_day, utc_hour
from qrelmill.functions.text import WHITESPACE, language_of_site, unquote
from qrelmill.operators.requests import (
    first_failed_rule,
    normalize_terms,
    filter_search_requests,
    searches,
)
from qrelmill.operators.terms import sort_terms, term_stats
from qrelmill.reports.terms import term_normalization_gaps
from tests.building import at, request
from tests.comparing import to_sorted_rows


def test_filter_rules_drop_invalid_requests_and_report_first_failure(frame):
    cases = [
        (request(hits=[]), None),
        (request(lang=""), None),
        (request(title="Special:Search/cats"), None),
        (request(database="enwiki", source="api"), "database"),
        (request(source=None), "source"),
        (request(params=None), "params"),
        (request(hits=None), "hits"),
        (request(lang=None), "uselang"),
        (request(title="special:search"), "title"),
        (request(referer="indexXphp"), "referer"),
        (request(http=None), "referer"),
        (request(term=None), "search"),
    ]
    log = frame("search_log", [row for row, _ in cases])
    assert [
        rule
        for _, rule in to_sorted_rows(log.select("request_id", first_failed_rule()))
    ] == [rule for _, rule in cases]
    assert searches(log).count() == 3
    assert to_sorted_rows(filter_search_requests(log).select("term")) == [
        (None,),
        ("cat",),
        ("cat",),
        ("cat",),
    ]


def test_term_normalization_matches_python_lower_and_strip(spark):
    assert WHITESPACE == "".join(filter(str.isspace, map(chr, range(0x110000))))
    raw_terms = [f"{space}Big{space}Cat{space}" for space in WHITESPACE]
    raw_terms += ["İΣΑΣ", "ẞ", "\N{ZERO WIDTH SPACE}x", "  ", "🦋 "]
    terms = normalize_terms(
        spark.createDataFrame([(text,) for text in raw_terms], "term string")
    )
    assert [row.term for row in terms.collect()] == [
        text.lower().strip() for text in raw_terms
    ]


def test_term_stats_counts_requests_with_ip_and_sorts_languages(frame):
    log = [
        request("Cat", "fr"),
        request("\tcat\n", "en"),
        request("CAT", "fr"),
        request("dog", ip=None),
        request("   "),
        request("ant"),
        request(None),
    ]
    ranked = sort_terms(term_stats(filter_search_requests(frame("search_log", log))))
    assert ranked.collect() == [
        ("cat", 3, "en,fr"),
        ("", 1, "en"),
        ("ant", 1, "en"),
        ("dog", 0, "en"),
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            language_of_site,
            {
                "enwiki": "en",
                "zh_min_nanwiktionary": "zh_min_nan",
                "wikixwiki": "",
                "other": "other",
            },
        ),
        (
            unquote,
            {
                '"a"': "a",
                '""a""': '"a"',
                '"a"b"': 'a"b',
                '""': "",
                '"': '"',
                '"a': '"a',
                '"🦋\n"': "🦋\n",
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    texts = spark.createDataFrame([(text,) for text in [*cases, None]], "text string")
    assert dict(texts.select("text", function(F.col("text"))).collect()) == {
        **cases,
        None: None,
    }


def test_date_functions_use_utc_regardless_of_session_time_zone(spark, as_if_large):
    timestamps = spark.createDataFrame([(at(-0.5),), (at(0),)], "dt timestamp")
    assert to_sorted_rows(
        timestamps.select(utc_hour("dt"), utc_day("dt"), start_of_week(utc_day("dt")))
    ) == to_sorted_rows(
        [
            (at(-3600), date(2021, 11, 28), date(2021, 11, 22)),
            (at(0), date(2021, 11, 29), date(2021, 11, 29)),
        ]
    )


def test_normalization_gaps_group_unicode_and_whitespace_variants_but_preserve_accents(
    spark, data_dir
):
    raw_terms = [
        "big cat",
        "big  cat",
        "big  cat",
        "ｂig\N{NO-BREAK SPACE}cat",
        "café",
        "cafe\N{COMBINING ACUTE ACCENT}",
    ]
    raw_terms += ["cafe", "\N{TRADE MARK SIGN}", "tm"]
    gaps = term_normalization_gaps(
        spark, data_dir(search_log=[request(text) for text in raw_terms])
    )
    assert to_sorted_rows(gaps) == [
        ("big cat", 3, 4, "big  cat", 2),
        ("café", 2, 2, "cafe\N{COMBINING ACUTE ACCENT}", 1),
        ("tm", 2, 2, "tm", 1),
    ]
