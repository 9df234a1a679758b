"""Reports on search responses: failures, hits, result drift over time and the effect of synonyms."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qrelmill.defaults import PAGE_HITS, TOP_HITS
from qrelmill.functions.clock import seconds_between
from qrelmill.operators.blocklist import drop_blocklisted
from qrelmill.operators.joins import HotKeys, rows_per_task
from qrelmill.operators.judgments import get_rated_items
from qrelmill.operators.ordering import get_top_k, with_previous_row
from qrelmill.operators.responses import (
    CALL_ORDER,
    SEARCH_KEY,
    count_hits,
    filter_responses,
    first_positions,
    flatten_hits,
    get_latest_rankings,
    parse_responses,
    extract_rankings,
    get_valid_responses,
)
from qrelmill.operators.sketches import estimate_item_counts, sketch_frequent_items
from qrelmill.operators.votes import is_counted
from qrelmill.schemas import ITEM_KEY
from qrelmill.sources.inputs import read_responses, read_table
from qrelmill.workspace import get_shuffle_partitions

# Size of the sketch used to detect hot terms. It only affects load balancing; all terms are counted exactly.
_TERM_COUNTERS = 3000

# Maximum fraction of a task's target row count for one term's hits, since they add to the task's baseline load.
_TERM_SHARE = 0.1

# A task holds both its hits and its per-file counts, so it gets only a fraction of an input split's output.
_TASKS_PER_SPLIT = 3


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome ('ok' or the rejection reason) and hit counts."""
    return (
        read_responses(spark, data_dir)
        .transform(parse_responses, fields=())
        .transform(filter_responses, keep_rejected=True)
        .transform(count_hits)
        .select("response_id", "outcome", "n_results", "n_sampled")
    )


def response_hits_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per top hit of each valid response."""
    hits_df = flatten_hits(get_valid_responses(read_responses(spark, data_dir)))
    return hits_df.select("response_id", "pos", *SEARCH_KEY, "result", "score")


def synonym_result_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each search's latest results with synonyms on and off.

    Results are compared as sets of titles. `same_first` is true when both have the same top result.
    """
    on_titles = _title_set("on")
    off_titles = _title_set("off")
    union_size = F.col("on_results") + F.col("off_results") - F.col("shared")

    def get_latest_titles(condition: Column) -> Column:
        return F.max(F.when(condition, F.struct(*CALL_ORDER, "titles")))["titles"]

    return (
        extract_rankings(read_responses(spark, data_dir))
        .groupBy("term", "language")
        .agg(
            get_latest_titles(F.col("synonyms")).alias("on"),
            get_latest_titles(~F.col("synonyms")).alias("off"),
        )
        .dropna(subset=["on", "off"])
        .select(
            "term",
            "language",
            F.array_size(on_titles).alias("on_results"),
            F.array_size(off_titles).alias("off_results"),
            F.array_size(F.array_intersect(on_titles, off_titles)).alias("shared"),
            (F.get("on", 0) == F.get("off", 0)).eqNullSafe(True).alias("same_first"),
        )
        .withColumn("jaccard", F.try_divide(F.col("shared"), union_size))
        .select(
            "term",
            "language",
            "on_results",
            "off_results",
            "shared",
            "jaccard",
            "same_first",
        )
    )


def result_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure first-page changes between consecutive valid responses for the same search.

    `entered`, `dropped` and `stayed` count distinct titles.
    """
    hot_keys = HotKeys.find(read_table(spark, data_dir, "search_responses"), SEARCH_KEY)
    pages_df = extract_rankings(read_responses(spark, data_dir), PAGE_HITS).withColumn(
        "titles", _title_set("titles")
    )
    overlap_size = F.array_size(F.array_intersect("titles", "previous.titles"))
    return (
        with_previous_row(pages_df, hot_keys, CALL_ORDER)
        .filter(F.col("previous").isNotNull())
        .select(
            "response_id",
            F.col("previous.response_id").alias("previous_id"),
            F.floor(seconds_between("previous.fetched_at", "fetched_at")).alias(
                "seconds"
            ),
            (F.array_size("titles") - overlap_size).alias("entered"),
            (F.array_size("previous.titles") - overlap_size).alias("dropped"),
            overlap_size.alias("stayed"),
        )
    )


def hub_results(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Find the `k` files returned for the most distinct terms. Such files waste raters' time.

    Each term's hits are counted in a single task, except for hot terms, which are spread out to avoid skew.
    """
    responses_df = read_responses(spark, data_dir).filter("synonyms")
    raw_responses_df = read_table(spark, data_dir, "search_responses")
    hot_term_hashes = _find_hot_terms(raw_responses_df.filter("synonyms"))
    is_hot = F.xxhash64("term").isin(hot_term_hashes)
    num_splits = max(
        spark.sparkContext.defaultParallelism, raw_responses_df.rdd.getNumPartitions()
    )
    contributions_df = _compute_contributions_by_term(
        responses_df.filter(~is_hot), num_splits * _TASKS_PER_SPLIT
    )
    if hot_term_hashes:
        contributions_df = contributions_df.unionByName(
            _compute_contributions_by_term_and_file(responses_df.filter(is_hot))
        )
    file_stats_df = contributions_df.groupBy("result").agg(
        F.count_if("counts_term").alias("terms"),
        F.sum("responses").alias("responses"),
        F.min("pos").alias("best_pos"),
    )
    return get_top_k(file_stats_df, [F.desc("terms"), "result"], k)


def unrated_hit_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrated results from the latest first pages, with synonyms on or off.

    Blocklisted terms are excluded. `found_by` is the synonyms setting that returned the result: 'on', 'off' or 'both'.
    """
    found_with_synonyms = F.bool_or("synonyms")
    found_without_synonyms = F.bool_or(~F.col("synonyms"))
    pool_df = (
        get_latest_rankings(read_responses(spark, data_dir), PAGE_HITS)
        .transform(drop_blocklisted, read_table(spark, data_dir, "blocked_words"))
        .transform(first_positions)
        .groupBy(*ITEM_KEY)
        .agg(
            F.min("pos").alias("best_pos"),
            F.when(found_with_synonyms & found_without_synonyms, "both")
            .when(found_with_synonyms, "on")
            .otherwise("off")
            .alias("found_by"),
        )
    )
    voted_df = (
        read_table(spark, data_dir, "rater_votes")
        .filter(is_counted())
        .select(*ITEM_KEY)
    )
    rated_df = get_rated_items(read_table(spark, data_dir, "rated_results")).select(
        *ITEM_KEY
    )
    return pool_df.join(
        voted_df.union(rated_df).distinct(), list(ITEM_KEY), "left_anti"
    )


def _find_hot_terms(responses_df: DataFrame) -> list[int]:
    """Return hashes of terms that exceed the average partition size or may have enough hits to overload a task."""
    spark = responses_df.sparkSession
    hashes_df = responses_df.select(F.xxhash64("term").alias("term"))
    threshold = min(
        responses_df.count() / get_shuffle_partitions(spark),
        _TERM_SHARE * rows_per_task(spark) / TOP_HITS,
    )
    hot_terms_df = estimate_item_counts(
        sketch_frequent_items(hashes_df, "term", _TERM_COUNTERS)
    ).filter(F.col("count") > threshold)
    return [
        row.item for row in hot_terms_df.orderBy(F.desc("count")).take(_TERM_COUNTERS)
    ]


def _compute_contributions_by_term(
    responses_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute each hit's contribution to its file's counts, repartitioning before the explode to cut shuffle cost."""
    hits_df = first_positions(
        extract_rankings(responses_df)
        .select("term", "titles")
        .repartition(num_partitions, "term")
    )
    is_first = (
        F.row_number().over(Window.partitionBy("result", "term").orderBy("pos")) == 1
    )
    return hits_df.withColumns(
        {"responses": F.lit(1), "counts_term": is_first & F.col("term").isNotNull()}
    )


def _compute_contributions_by_term_and_file(responses_df: DataFrame) -> DataFrame:
    """Compute per-file contributions for hot terms, combining repeated hits map-side before shuffling to all tasks."""
    hits_df = first_positions(extract_rankings(responses_df))
    pairs_df = hits_df.groupBy("term", "result").agg(
        F.min("pos").alias("pos"), F.count("*").alias("responses")
    )
    return pairs_df.withColumn("counts_term", F.col("term").isNotNull())


def _title_set(titles_col: str) -> Column:
    return F.array_except(titles_col, F.array(F.lit(None).cast("string")))
