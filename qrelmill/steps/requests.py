"""Pipeline steps that derive a collection run's searches from the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.operators.blocklist import drop_blocklisted
from qrelmill.operators.requests import (
    filter_referer,
    filter_search_pages,
    filter_valid_requests,
    normalize_terms,
    project_query_fields,
)
from qrelmill.operators.sampling import pick_language, weighted_sample
from qrelmill.operators.terms import (
    sort_terms,
    term_frequency,
    term_languages,
    term_stats,
)
from qrelmill.sources.inputs import (
    read_searches,
    read_table,
    scan_search_log,
    resolve_source,
)
from qrelmill.sources.search_service import RecordedSearchService, fetch_results


def logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows, flattening the nested fields used by the collection job."""
    return _flatten_log(_log(spark, data_dir))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web requests to the media site that have parameters, a language and a hit list."""
    return _flatten_log(filter_valid_requests(_log(spark, data_dir)))


def search_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search page requests across all sites."""
    return _flatten_log(filter_search_pages(_log(spark, data_dir)))


def form_referred_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose referer is a search form, across all sites."""
    return _flatten_log(filter_referer(_log(spark, data_dir)))


def typed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw query text, client IP and language."""
    return project_query_fields(_log(spark, data_dir), keep=["request_id"])


def normalized_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw query text (`typed`) and its normalized `term`."""
    return normalize_terms(
        typed_queries(spark, data_dir).select(
            "request_id", F.col("term").alias("typed"), "term"
        )
    )


def frequency_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's frequency, which is used as its sampling weight."""
    return term_frequency(read_searches(spark, data_dir))


def languages_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the languages each term was searched in."""
    return term_languages(read_searches(spark, data_dir))


def terms_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all terms with their frequency and languages, sorted by descending frequency."""
    return sort_terms(term_stats(read_searches(spark, data_dir)))


def drawn_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms sampled for a collection run, with their languages, before blocklist filtering."""
    return weighted_sample(term_stats(read_searches(spark, data_dir)))


def allowed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all terms that pass the blocklist filter."""
    return drop_blocklisted(
        term_stats(read_searches(spark, data_dir)),
        read_table(spark, data_dir, "blocked_words"),
    )


def planned_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term and language that would be sent for each allowed term."""
    return pick_language(allowed_terms(spark, data_dir)).select("term", "language")


def answered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded response status and body for each planned search."""
    service = RecordedSearchService(read_table(spark, data_dir, "search_responses"))
    return fetch_results(planned_searches(spark, data_dir), service)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_search_log(spark, resolve_source(data_dir, "search_log"))


def _flatten_log(log: DataFrame) -> DataFrame:
    return log.select(
        "request_id",
        "database",
        "source",
        "params.title",
        "params.search",
        "params.uselang",
        "http.client_ip",
        "http.request_headers.referer",
        "geocoded_data.country",
        F.array_size("hits").alias("hit_count"),
    )
