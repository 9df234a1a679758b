"""Fetch search service responses in resumable batches and use them to evaluate search quality."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import SYNONYMS_FLAG
from qrelmill.functions.text import normalize_term
from qrelmill.operators.judgments import get_undisputed_items
from qrelmill.operators.metrics import compute_ranking_metrics, compute_synonym_effects
from qrelmill.operators.ordering import assign_row_ids
from qrelmill.operators.requests import searches
from qrelmill.operators.responses import SEARCH_KEY, filter_responses, parse_responses
from qrelmill.schemas import INPUT_SCHEMAS
from qrelmill.sources import files
from qrelmill.sources.inputs import read_table
from qrelmill.sources.search_service import (
    RecordedSearchService,
    SearchService,
    search_params,
)
from qrelmill.sources.stored_tables import AppendTable
from qrelmill.workspace import make_temp_path

logger = logging.getLogger(__name__)

# Output subdirectories of an evaluation run.
ANSWERS = "answers"
METRICS = "metrics"
EFFECT = "effect-by-language"


def get_response_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the response table at `path`. It uses the `search_responses` schema, so every report can read it."""
    return AppendTable(spark, path, INPUT_SCHEMAS["search_responses"])


def fetch_answers(
    requests: DataFrame, service: SearchService, output: str, instalments: int = 3
) -> None:
    """Fetch a response for each distinct (`term`, `language`, `synonyms`) key not already in `output`.

    Requests are hash-partitioned into `instalments` batches. Each batch is timestamped and appended as soon as
    it completes, so an interruption loses only the in-flight batch. The service limits request concurrency.
    """
    if instalments < 1:
        raise ValueError("instalments must be at least 1")
    response_table = get_response_table(requests.sparkSession, output)
    pending = (
        requests.select(*SEARCH_KEY)
        .distinct()
        .join(response_table.read(), list(SEARCH_KEY), "left_anti")
    )
    max_id = response_table.read().agg(F.max("response_id")).first()[0] or 0
    queue = assign_row_ids(pending, start=max_id + 1, name="response_id")
    batched = queue.withColumn(
        "instalment", F.pmod(F.xxhash64("term", "language"), F.lit(instalments))
    )
    params = F.map_filter(
        search_params(), lambda name, _: F.col("synonyms") | (name != SYNONYMS_FLAG)
    )
    for batch_number, responses in enumerate(
        service.answer_instalments(batched, params), start=1
    ):
        response_table.append(responses.withColumn("fetched_at", F.current_timestamp()))
        logger.info(
            "Stored instalment %d of at most %d in %s",
            batch_number,
            instalments,
            output,
        )


def fetch_all_responses(
    search_log: DataFrame, service: SearchService, output: str, instalments: int = 3
) -> None:
    """Run `fetch_answers` for each logged term and language, with synonyms enabled."""
    requests = searches(search_log).select(
        "term", F.col("lang").alias("language"), F.lit(True).alias("synonyms")
    )
    fetch_answers(requests, service, output, instalments)


def evaluate_synonyms(
    rated_results: DataFrame, service: SearchService, output: str, instalments: int = 3
) -> None:
    """Run every search in the evaluation table with and without synonyms, and score the stored responses.

    Both requests for a search share a batch, which minimizes index drift between them. Rerun to resume an
    interrupted fetch, or to score the same responses against newer ratings.
    """
    spark = rated_results.sparkSession
    rated_searches = rated_results.select(
        normalize_term("searchTerm").alias("term"), "language"
    ).dropna()
    requests = rated_searches.withColumn("synonyms", F.explode(F.lit([True, False])))
    fetch_answers(requests, service, f"{output}/{ANSWERS}", instalments)
    metrics = compute_ranking_metrics(
        get_response_table(spark, f"{output}/{ANSWERS}").read(),
        get_undisputed_items(rated_results),
    )
    files.replace(metrics, f"{output}/{METRICS}")
    files.replace(
        compute_synonym_effects(spark.read.parquet(f"{output}/{METRICS}")),
        f"{output}/{EFFECT}",
    )


def search_results_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the recorded response for every logged search and read the response table back."""
    output = make_temp_path(spark, "answers")
    service = RecordedSearchService(read_table(spark, data_dir, "search_responses"))
    fetch_all_responses(read_table(spark, data_dir, "search_log"), service, output)
    return (
        get_response_table(spark, output)
        .read()
        .select("term", "language", "status", "body")
    )


def synonym_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate synonyms using the recorded responses and return each request with its outcome and metrics."""
    output = make_temp_path(spark, "evaluation-run")
    service = RecordedSearchService(read_table(spark, data_dir, "search_responses"))
    evaluate_synonyms(read_table(spark, data_dir, "rated_results"), service, output)
    responses = parse_responses(
        get_response_table(spark, f"{output}/{ANSWERS}").read(), ["title"]
    )
    metrics = spark.read.parquet(f"{output}/{METRICS}")
    return (
        filter_responses(responses, keep_rejected=True)
        .join(metrics, list(SEARCH_KEY), "left")
        .select(
            "response_id",
            *SEARCH_KEY,
            "fetched_at",
            "status",
            "outcome",
            *metrics.drop(*SEARCH_KEY).columns,
        )
    )
