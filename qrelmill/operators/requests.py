"""Extract user searches on the media site from the nested request log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qrelmill.defaults import (
    LATE_SECONDS,
    MEDIA_SITE,
    REFERER_MARKER,
    SEARCH_PAGES,
    WEB_SOURCE,
)
from qrelmill.functions.clock import seconds_between
from qrelmill.functions.columns import all_of, any_of, evaluate_once
from qrelmill.functions.text import normalize_term


def filter_valid_requests(
    df: DataFrame, database: str = MEDIA_SITE, source: str = WEB_SOURCE
) -> DataFrame:
    """Keep requests for the given site and source that have parameters, a language and a hit list."""
    return df.filter(all_of(_validity_rules(database, source).values()))


def filter_search_pages(
    df: DataFrame, markers: Sequence[str] = SEARCH_PAGES
) -> DataFrame:
    """Keep requests whose page title contains one of the markers."""
    return df.filter(_is_search_page(markers))


def filter_referer(df: DataFrame, marker: str = REFERER_MARKER) -> DataFrame:
    """Keep requests whose referer contains the marker, which indicates a search form submission."""
    return df.filter(_referer_contains(marker))


def project_query_fields(df: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Select the raw search text (`term`), the client IP (`ip`) and the language (`lang`)."""
    return df.select(
        *keep,
        F.col("params.search").alias("term"),
        F.col("http.client_ip").alias("ip"),
        F.col("params.uselang").alias("lang"),
    )


def normalize_terms(df: DataFrame, column: str = "term") -> DataFrame:
    """Lowercase a text column and trim leading and trailing Unicode whitespace."""
    return df.withColumn(column, evaluate_once(normalize_term(column)))


def filter_search_requests(
    log: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return requests made from the search form, with a null `term` if no search text was sent."""
    return (
        log.transform(filter_valid_requests)
        .transform(filter_search_pages)
        .transform(filter_referer)
        .transform(project_query_fields, keep)
        .transform(normalize_terms)
    )


def searches(log: DataFrame) -> DataFrame:
    """Return the log's search rows, including redeliveries, with `hit_count`, `term`, `ip` and `lang` added."""
    with_text = log.filter(_has_search_text())
    return filter_search_requests(
        with_text, [*log.columns, F.array_size("hits").alias("hit_count")]
    )


def deduplicate_requests(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `request_id` and `columns`, dropping exact duplicates caused by redelivery."""
    return df.select("request_id", *columns).distinct()


def is_late(seconds: int = LATE_SECONDS) -> Column:
    """Return whether a request was ingested more than `seconds` after its event time."""
    return seconds_between("dt", "received_at") > seconds


def first_failed_rule() -> Column:
    """Return the name of the first search filter rule that a log row fails, or null if it passes all."""
    rules = {
        **_validity_rules(MEDIA_SITE, WEB_SOURCE),
        "title": _is_search_page(SEARCH_PAGES),
        "referer": _referer_contains(REFERER_MARKER),
        "search": _has_search_text(),
    }
    return F.coalesce(
        *(F.when(~passed.eqNullSafe(True), name) for name, passed in rules.items())
    )


def _validity_rules(database: str, source: str) -> dict[str, Column]:
    return {
        "database": F.col("database") == database,
        "source": F.col("source") == source,
        "params": F.col("params").isNotNull(),
        "hits": F.col("hits").isNotNull(),
        "uselang": F.col("params.uselang").isNotNull(),
    }


def _is_search_page(markers: Sequence[str]) -> Column:
    return any_of(F.col("params.title").contains(marker) for marker in markers)


def _referer_contains(marker: str) -> Column:
    return F.col("http.request_headers.referer").contains(marker)


def _has_search_text() -> Column:
    return F.col("params.search").isNotNull()
