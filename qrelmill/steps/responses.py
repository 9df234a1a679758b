"""Pipeline steps that turn search responses into candidates, treating each recorded response as one search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.operators.responses import (
    CALL_ORDER,
    SEARCH_KEY,
    assign_search_ids,
    count_hits,
    filter_responses,
    flatten_hits,
    limit_hits,
    parse_responses,
    sort_hits,
)
from qrelmill.operators.sampling import sample_hits
from qrelmill.plans.candidates import build_candidates, load_recorded_inputs
from qrelmill.schemas import CANDIDATE_COLUMNS
from qrelmill.sources.candidate_files import read_candidates_csv, write_candidates_csv
from qrelmill.sources.inputs import read_responses
from qrelmill.workspace import materialize, make_temp_path


def parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's JSON validity flag and hit count, regardless of status."""
    parsed = parse_responses(read_responses(spark, data_dir))
    return parsed.select(
        "response_id", "status", "is_json", F.array_size("hits").alias("hit_count")
    )


def accepted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that pass `filter_responses`."""
    return _read_accepted_responses(spark, data_dir).select(
        "response_id", *SEARCH_KEY, "status"
    )


def hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and sample size for each accepted response."""
    return count_hits(_read_accepted_responses(spark, data_dir)).select(
        "response_id", *SEARCH_KEY, "n_results", "n_sampled"
    )


def returned_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits from accepted responses, including those beyond the requested limit."""
    return flatten_hits(
        _read_accepted_responses(spark, data_dir).select("response_id", "hits")
    )


def eligible_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits from accepted responses that are eligible for sampling."""
    return flatten_hits(
        limit_hits(_read_accepted_responses(spark, data_dir)).select(
            "response_id", "hits"
        )
    )


def numbered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign search IDs to the accepted responses in call order."""
    responses = _read_accepted_responses(spark, data_dir).select(
        *CALL_ORDER, "term", "language"
    )
    return assign_search_ids(materialize(responses), CALL_ORDER).drop("fetched_at")


def drawn_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates sampled from each search's hits."""
    return sample_hits(
        _read_numbered_searches(spark, data_dir), key="response_id"
    ).select(*CANDIDATE_COLUMNS)


def hits_in_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all eligible hits as candidates, sorted in CSV output order."""
    return sort_hits(
        flatten_hits(_read_numbered_searches(spark, data_dir)).select(
            *CANDIDATE_COLUMNS
        )
    )


def hits_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all eligible hits as candidates after a CSV round trip."""
    output_path = make_temp_path(spark, "all-candidates")
    write_candidates_csv(
        flatten_hits(_read_numbered_searches(spark, data_dir)), output_path
    )
    return read_candidates_csv(spark, output_path)


def collected_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a collection run's candidates before they are written."""
    return build_candidates(*load_recorded_inputs(spark, data_dir)).candidates


def _read_accepted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_responses(parse_responses(read_responses(spark, data_dir)))


def _read_numbered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = limit_hits(_read_accepted_responses(spark, data_dir)).select(
        *CALL_ORDER, "term", "language", "hits"
    )
    return assign_search_ids(materialize(responses), CALL_ORDER)
