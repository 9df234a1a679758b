"""Reports on the search terms in the request log, including their traffic and spelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.functions.clock import start_of_week, utc_day
from qrelmill.functions.text import fold_term
from qrelmill.operators.blocklist import match_blocklist
from qrelmill.operators.joins import skew_join
from qrelmill.operators.ordering import (
    assign_row_ids,
    with_running_totals,
    get_top_k_per_group,
)
from qrelmill.operators.requests import deduplicate_requests
from qrelmill.operators.spelling import suggest_corrections
from qrelmill.operators.terms import (
    popularity_order,
    most_popular_term,
    term_frequency,
    term_searches,
    term_stats,
)
from qrelmill.sources.inputs import read_searches, read_table
from qrelmill.workspace import checkpoint


def term_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terms by frequency and list the languages each was searched in."""
    return assign_row_ids(
        term_stats(read_searches(spark, data_dir)),
        popularity_order(),
        start=1,
        name="position",
    )


def term_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each frequency, compute the number of terms at or above it and their cumulative traffic share."""
    histogram = (
        term_frequency(read_searches(spark, data_dir))
        .groupBy("freq")
        .agg(F.count("*").alias("terms"), F.sum("freq").alias("traffic"))
    )
    return with_running_totals(
        histogram, [F.desc("freq")], ["terms", "traffic"]
    ).select(
        "freq",
        "terms",
        F.col("running_terms").alias("terms_at_least"),
        F.try_divide("running_traffic", "total_traffic").alias("traffic_share"),
    )


def top_terms_by_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` non-empty terms per country, with each term's share of that country's searches."""
    country = F.coalesce("geocoded_data.country", F.lit("unknown")).alias("country")
    counts = term_searches(read_searches(spark, data_dir), country).filter(
        F.col("term") != ""
    )
    totals = counts.groupBy("country").agg(F.sum("searches").alias("total"))
    return (
        get_top_k_per_group(counts, ["country"], popularity_order("searches"), k)
        .join(totals, "country")
        .select(
            "country",
            "position",
            "term",
            "searches",
            (F.col("searches") / F.col("total")).alias("share"),
        )
    )


def zero_result_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (term, language) pairs with zero-result searches, where synonyms could help most.

    Requests are deduplicated. `found_elsewhere` is true if the term returned results in another language.
    """
    non_empty_searches = read_searches(spark, data_dir).filter(F.col("term") != "")
    counts = checkpoint(
        deduplicate_requests(
            non_empty_searches, "term", "lang", (F.col("hit_count") == 0).alias("empty")
        )
        .groupBy("term", "lang")
        .agg(F.count("*").alias("searches"), F.count_if("empty").alias("zero_hits"))
    )
    has_results = F.col("zero_hits") < F.col("searches")
    lang_counts = (
        counts.filter(has_results)
        .groupBy("term")
        .agg(F.count("*").alias("finding_languages"))
    )
    return skew_join(
        counts.filter(F.col("zero_hits") > 0), lang_counts, ["term"], ["lang"], "left"
    ).select(
        *counts.columns,
        (F.col("zero_hits") / F.col("searches")).alias("zero_share"),
        (F.coalesce("finding_languages", F.lit(0)) > has_results.cast("int")).alias(
            "found_elsewhere"
        ),
    )


def term_weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the term distribution, to detect when a rated sample is stale.

    `new_terms` counts terms not searched in the previous week, and `new_share` is their share of the week's searches.
    `distance` is the total variation distance between the two weeks' distributions: 0 if equal, 1 if disjoint.
    """
    requests = deduplicate_requests(
        read_searches(spark, data_dir),
        "term",
        start_of_week(utc_day("dt")).alias("week"),
    )
    zero = F.lit(0).cast("bigint")
    as_current = F.struct("week", F.col("searches").alias("now"), zero.alias("before"))
    as_previous = F.struct(
        F.date_add("week", 7).alias("week"),
        zero.alias("now"),
        F.col("searches").alias("before"),
    )
    # Terms with the same pair of counts contribute equally to every metric, so aggregate them before joining to totals.
    histogram = (
        term_searches(requests, "week")
        .select("term", F.inline(F.array(as_current, as_previous)))
        .groupBy("week", "term")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy("week", "now", "before")
        .count()
    )
    current = F.col("now")
    previous = F.col("before")
    num_terms = F.col("count")
    totals = (
        histogram.groupBy("week")
        .agg(
            F.sum(current * num_terms).alias("searches"),
            F.sum(previous * num_terms).alias("searches_before"),
        )
        .filter((F.col("searches") > 0) & (F.col("searches_before") > 0))
    )
    current_share = current / F.col("searches")
    previous_share = previous / F.col("searches_before")
    num_new_terms = F.when(previous == 0, num_terms).otherwise(0)
    return (
        histogram.join(totals, "week")
        .groupBy("week", "searches")
        .agg(
            F.sum(F.when(current > 0, num_terms)).alias("terms"),
            F.sum(num_new_terms).alias("new_terms"),
            (F.sum(num_new_terms * current) / F.col("searches")).alias("new_share"),
            F.least(
                F.sum(num_terms * F.abs(current_share - previous_share)) / 2, F.lit(1.0)
            ).alias("distance"),
        )
    )


def term_typo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings: terms at edit distance 1 from a more frequently searched term."""
    return suggest_corrections(term_searches(read_searches(spark, data_dir)))


def term_normalization_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that are counted separately but differ only in Unicode form or internal whitespace.

    Returns one row per normalized (`folded`) form with multiple `variants`. `main_term` is the most searched variant.
    """
    return (
        term_searches(read_searches(spark, data_dir))
        .withColumn("folded", fold_term("term"))
        .groupBy("folded")
        .agg(
            F.count("*").alias("variants"),
            F.sum("searches").alias("searches"),
            most_popular_term().alias("main_term"),
            F.max("searches").alias("main_searches"),
        )
        .filter(F.col("variants") > 1)
    )


def term_blocklist_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every term with the blocked words it contains."""
    is_blocked = F.array_size("blocked_by") > 0
    return _screen_terms(spark, data_dir).select(
        "term",
        "searches",
        is_blocked.alias("blocked"),
        F.when(is_blocked, F.array_join("blocked_by", ",")).alias("words"),
    )


def blocklist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms and searches filtered out by each blocked word.

    `inside_terms` counts terms that contain the word only as a substring of a longer word (likely false positives).
    `sole_terms` counts terms that match no other blocked word, and would be unblocked if this one were removed.
    """
    space = F.lit(" ")
    is_whole_word = F.concat(space, "term", space).contains(
        F.concat(space, "word", space)
    )
    impact = (
        _screen_terms(spark, data_dir)
        .withColumn("word", F.explode("blocked_by"))
        .groupBy("word")
        .agg(
            F.count("*").alias("terms"),
            F.sum("searches").alias("searches"),
            F.count_if(~is_whole_word).alias("inside_terms"),
            F.count_if(F.array_size("blocked_by") == 1).alias("sole_terms"),
        )
    )
    return (
        read_table(spark, data_dir, "blocked_words")
        .join(impact, "word", "left")
        .fillna(0)
    )


def _screen_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = term_searches(read_searches(spark, data_dir))
    return match_blocklist(terms, read_table(spark, data_dir, "blocked_words"))
