"""Sample search results from the request log and write them to CSV for human rating."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import PAGE_HITS, SAMPLE_TERMS, SEED, TOP_HITS
from qrelmill.operators.blocklist import Blocklist, drop_blocklisted
from qrelmill.operators.requests import searches
from qrelmill.operators.responses import (
    assign_search_ids,
    filter_responses,
    flatten_hits,
    is_ok,
    limit_hits,
    parse_responses,
    sort_hits,
)
from qrelmill.operators.sampling import pick_language, sample_hits, weighted_sample
from qrelmill.operators.terms import term_stats
from qrelmill.schemas import CANDIDATE_COLUMNS
from qrelmill.sources import files
from qrelmill.sources.candidate_files import read_candidates_csv, write_candidates_csv
from qrelmill.sources.inputs import read_responses, read_searches, read_table
from qrelmill.sources.search_service import (
    RecordedSearchService,
    SearchService,
    fetch_results,
)
from qrelmill.workspace import checkpoint, make_temp_path

logger = logging.getLogger(__name__)

# Path of the Parquet report of skipped searches, relative to the CSV output directory.
SKIPPED_REPORT = f"{files.REPORTS_DIR}/skipped"


@dataclass(frozen=True)
class SampleDesign:
    """Sampling configuration: the number of `terms` to sample, `top` hits to request, and hits to `keep`."""

    terms: int = SAMPLE_TERMS
    top: int = TOP_HITS
    keep: int = PAGE_HITS
    seed: int = SEED

    def __post_init__(self):
        for name in ("terms", "top", "keep"):
            size = getattr(self, name)
            if not isinstance(size, int) or size < 1:
                raise ValueError(f"{name} must be a positive integer, not {size!r}")


class CollectionResult(NamedTuple):
    """The collected candidates and the skipped searches, with a `reason` for each skip."""

    candidates: DataFrame
    skipped: DataFrame


def build_candidates(
    search_log: DataFrame,
    service: SearchService,
    blocklist: Blocklist,
    design: SampleDesign = SampleDesign(),
) -> CollectionResult:
    """Sample terms weighted by traffic, run one search per term, and sample hits from each response.

    Weighting by traffic yields a mix of popular and rare terms. Blocklisted terms are dropped after
    sampling and are not replaced. Successful searches are assigned IDs in sampling order.
    """
    responses = checkpoint(
        searches(search_log)
        .transform(term_stats)
        .transform(weighted_sample, design.terms, seed=design.seed)
        .transform(drop_blocklisted, blocklist)
        .transform(pick_language, design.seed)
        .drop("freq", "languages")
        .transform(fetch_results, service, design.top)
        .transform(parse_responses)
        .transform(filter_responses, keep_rejected=True)
        .transform(limit_hits, design.top)
    )
    candidates = (
        responses.filter(is_ok())
        .transform(assign_search_ids, ["draw"])
        .transform(sample_hits, design.keep, seed=design.seed)
        .select(*CANDIDATE_COLUMNS)
        .transform(sort_hits)
    )
    reason = F.col("outcome").alias("reason")
    return CollectionResult(
        candidates,
        responses.filter(~is_ok()).select("draw", "term", "language", "status", reason),
    )


def collect_candidates(
    search_log: DataFrame,
    service: SearchService,
    blocklist: Blocklist,
    output: str,
    design: SampleDesign = SampleDesign(),
) -> None:
    """Overwrite `output` with the candidates as CSV and a report of the skipped searches."""
    files.check_replaceable(search_log.sparkSession, output, "csv")
    candidates, skipped = build_candidates(search_log, service, blocklist, design)
    write_candidates_csv(candidates, output)
    skipped.write.parquet(f"{output}/{SKIPPED_REPORT}")
    logger.info(
        "Wrote candidates to %s and the skipped searches to %s below it",
        output,
        SKIPPED_REPORT,
    )


def load_recorded_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SearchService, Blocklist]:
    """Load the search log, a service that replays recorded responses, and the blocklist from `data_dir`."""
    return (
        read_table(spark, data_dir, "search_log"),
        RecordedSearchService(read_table(spark, data_dir, "search_responses")),
        read_table(spark, data_dir, "blocked_words"),
    )


def candidates_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect candidates using the recorded responses and read the CSV back."""
    output = make_temp_path(spark, "candidates")
    collect_candidates(*load_recorded_inputs(spark, data_dir), output)
    return read_candidates_csv(spark, output)


def candidates_full_pool(
    spark: SparkSession, data_dir: str, top: int = TOP_HITS
) -> DataFrame:
    """Return every hit eligible for sampling, across all non-blocklisted terms and their languages."""
    return (
        term_stats(read_searches(spark, data_dir))
        .filter(F.col("freq") > 0)
        .transform(drop_blocklisted, read_table(spark, data_dir, "blocked_words"))
        .select(
            "term",
            F.explode(F.array_distinct(F.split("languages", ","))).alias("language"),
        )
        .transform(
            fetch_results, RecordedSearchService(read_responses(spark, data_dir)), top
        )
        .transform(parse_responses)
        .transform(filter_responses)
        .transform(limit_hits, top)
        .select("term", "language", "hits")
        .transform(flatten_hits)
    )
