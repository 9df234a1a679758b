"""Traffic statistics per search term. Partial aggregation before the shuffle keeps hot terms from causing skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def term_frequency(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count each term's searches that have a client IP, as `freq`. This is not a count of distinct IPs."""
    return (
        _drop_null_terms(df)
        .groupBy(*group_cols, "term")
        .agg(F.count("ip").alias("freq"))
    )


def term_searches(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count all searches per term, with or without a client IP, as `searches`."""
    return (
        _drop_null_terms(df)
        .groupBy(*group_cols, "term")
        .agg(F.count("*").alias("searches"))
    )


def term_stats(df: DataFrame) -> DataFrame:
    """Compute `freq` and `languages` for each term.

    Counting per language first lets the log scan use a compact hash aggregate, and leaves only one
    row per term and language to be collected into lists.
    """
    return (
        term_frequency(df, "lang")
        .groupBy("term")
        .agg(
            F.sum("freq").alias("freq"),
            join_languages(F.collect_list("lang")).alias("languages"),
        )
    )


def term_languages(df: DataFrame) -> DataFrame:
    """Return the distinct `languages` in which each term was searched."""
    return term_stats(df).select("term", "languages")


def join_languages(languages: Column | str) -> Column:
    """Join an array of distinct languages into a comma-separated string, in code point order."""
    return F.array_join(F.sort_array(languages), ",")


def popularity_order(count_col: str = "freq") -> list[Column]:
    """Return sort keys that order terms by descending count, breaking ties in code point order."""
    return [F.desc(count_col), F.asc("term")]


def most_popular_term(count_col: str = "searches") -> Column:
    """Return an aggregate for the term that ranks first in `popularity_order`."""
    return F.min(F.struct(-F.col(count_col), "term"))["term"]


def sort_terms(df: DataFrame) -> DataFrame:
    """Sort terms by descending `freq`."""
    return df.orderBy(*popularity_order())


def _drop_null_terms(df: DataFrame) -> DataFrame:
    return df.filter(F.col("term").isNotNull())
