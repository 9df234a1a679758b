"""Publish all ratings as one evaluation dataset and propagate ratings to languages without raters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import MIN_LEAD, SNAPSHOT
from qrelmill.functions.text import normalize_term
from qrelmill.operators.entities import count_entities_per_name, names_by_language
from qrelmill.operators.joins import skew_join
from qrelmill.operators.judgments import extract_judgments, unquote_titles
from qrelmill.operators.ordering import assign_row_ids
from qrelmill.operators.votes import get_consensus_items
from qrelmill.reports.media import resolve_current_titles
from qrelmill.schemas import ENTITY_ID_COLUMN, ITEM_KEY
from qrelmill.sources import files
from qrelmill.sources.inputs import read_items, read_table
from qrelmill.workspace import materialize, make_temp_path

# Rating sources in order of precedence, highest first.
SOURCES = ("votes", "table", "claims")

# Output tables of a release.
SEARCHES = "searches"
RATINGS = "ratings"
REJECTED = "rejected"

_SEARCH_KEY = ["term", "language"]


def release_evaluation_set(
    spark: SparkSession, data_dir: str, snapshot: str, output: str
) -> None:
    """Atomically publish the ratings in `data_dir` to the new directory `output`.

    Renamed files resolve to their current titles. When sources conflict, the highest-precedence rating is used and
    flagged as disputed. A rating is rejected, with its source and reason, if it has no term or language, if its
    title does not resolve to an existing file, or if the item's highest-precedence source has conflicting ratings.
    """
    with files.published_at_once(spark, output) as staging_dir:
        validated = _validate_ratings(
            _read_source_ratings(spark, data_dir, snapshot),
            read_table(spark, data_dir, "media_files"),
        )
        valid_ratings = validated.filter(F.col("reason").isNull()).drop("reason")
        items = materialize(_resolve_conflicts(valid_ratings))

        conflict_keys = items.filter(F.col("rating").isNull()).select(
            *ITEM_KEY, F.lit("contradiction").alias("reason")
        )
        conflicting_ratings = skew_join(
            valid_ratings, conflict_keys, ITEM_KEY, spread_by=["source"]
        )
        validated.dropna(subset=["reason"]).unionByName(
            conflicting_ratings
        ).write.parquet(f"{staging_dir}/{REJECTED}")

        accepted = items.dropna(subset=["rating"])
        searches = assign_row_ids(
            accepted.select(*_SEARCH_KEY).distinct(),
            _SEARCH_KEY,
            start=1,
            name="search_id",
        )
        searches.write.parquet(f"{staging_dir}/{SEARCHES}")
        ratings = skew_join(accepted, searches, _SEARCH_KEY, spread_by=["result"])
        ratings.select(
            "search_id", "result", "rating", "source", "disputed"
        ).write.parquet(f"{staging_dir}/{RATINGS}")


def read_release(spark: SparkSession, folder: str) -> DataFrame:
    """Read a release's ratings joined to their searches."""
    ratings, searches = (
        spark.read.parquet(f"{folder}/{table_name}")
        for table_name in (RATINGS, SEARCHES)
    )
    joined = skew_join(ratings, searches, ["search_id"], spread_by=["result"])
    return joined.select("search_id", *ITEM_KEY, "rating", "source", "disputed")


def evaluation_set_release(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Publish consensus ratings, the evaluation table and a snapshot's judgments as one release and read it back."""
    output = make_temp_path(spark, "release")
    release_evaluation_set(spark, data_dir, snapshot, output)
    return read_release(spark, output)


def ratings_language_transfer(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Propagate ratings to all page titles of each rated term's entity, so more languages can be evaluated.

    A row uses its own entity ID, falling back to an unambiguous title match on term and language. Items that are
    already rated or would get conflicting ratings are excluded. `sources` counts the rows contributing to a rating.
    """
    names = materialize(
        names_by_language(read_items(spark, data_dir, snapshot)).filter(
            F.col("language") != ""
        )
    )
    rated_results = (
        read_table(spark, data_dir, "rated_results")
        .filter(F.col("rating").isin(1, -1) & F.col("result").isNotNull())
        .withColumns(
            {
                "term": normalize_term("searchTerm"),
                "rating": F.col("rating").cast("int"),
            }
        )
    )
    # Each row maps to at most one entity, so counts can be pre-aggregated before the join to entity titles.
    entity_ratings = materialize(
        skew_join(
            rated_results,
            count_entities_per_name(names),
            _SEARCH_KEY,
            spread_by=["id"],
            how="left",
        )
        .groupBy(
            F.coalesce(ENTITY_ID_COLUMN, "entity_id").alias("entity"),
            "result",
            "rating",
        )
        .agg(F.count("*").alias("sources"), F.min("id").alias("source_id"))
        .dropna(subset=["entity"])
    )
    unanimous_rating = F.when(
        F.min("rating") == F.max("rating"), F.min("rating")
    ).alias("rating")
    return (
        skew_join(
            entity_ratings,
            names.withColumnRenamed("id", "entity"),
            ["entity"],
            spread_by=["result"],
        )
        .groupBy(*ITEM_KEY)
        .agg(
            unanimous_rating,
            F.sum("sources").alias("sources"),
            F.min("source_id").alias("source_id"),
        )
        .dropna(subset=["rating"])
        .join(rated_results.select(*ITEM_KEY).distinct(), list(ITEM_KEY), "left_anti")
    )


def _read_source_ratings(
    spark: SparkSession, data_dir: str, snapshot: str
) -> DataFrame:
    """Return the deduplicated union of the ratings from all sources, tagged with their `source`."""
    source_dfs = (
        get_consensus_items(
            read_table(spark, data_dir, "rater_votes"), MIN_LEAD
        ).withColumnRenamed("term", "searchTerm"),
        read_table(spark, data_dir, "rated_results").filter(
            F.col("rating").isin(1, -1)
        ),
        unquote_titles(extract_judgments(read_items(spark, data_dir, snapshot))),
    )
    columns = (
        normalize_term("searchTerm").alias("term"),
        "language",
        "result",
        F.col("rating").cast("int"),
    )
    votes, table, claims = (
        df.select(*columns, F.lit(name).alias("source"))
        for name, df in zip(SOURCES, source_dfs)
    )
    return materialize(votes.union(table).union(claims).distinct())


def _validate_ratings(ratings: DataFrame, media_files: DataFrame) -> DataFrame:
    """Resolve valid ratings to their file's current title and set a rejection `reason` on the rest."""
    reason = (
        F.when(F.coalesce("term", F.lit("")) == "", "no_term")
        .when(F.coalesce("language", F.lit("")) == "", "no_language")
        .when(F.col("state") == "loop", "rename_loop")
        .when(F.col("state") == "deleted", "deleted_file")
        .when(F.col("current_title").isNull(), "missing_file")
    )
    title_lookup = resolve_current_titles(media_files).withColumnRenamed(
        "title", "result"
    )
    joined = skew_join(
        ratings, title_lookup, ["result"], spread_by=_SEARCH_KEY, how="left"
    )
    title = F.when(reason.isNull(), F.col("current_title")).otherwise(F.col("result"))
    return materialize(
        joined.withColumns({"result": title, "reason": reason}).select(
            *ratings.columns, "reason"
        )
    )


def _resolve_conflicts(ratings: DataFrame) -> DataFrame:
    """Return each item's highest-precedence `source`, its `rating` (null if inconsistent), and a `disputed` flag."""
    source_rank = F.array_position(F.lit(list(SOURCES)), F.col("source")).cast("int")
    positive_rank, negative_rank = (
        F.min(F.when(F.col("rating") == rating, source_rank)) for rating in (1, -1)
    )
    return ratings.groupBy(*ITEM_KEY).agg(
        F.when(
            ~positive_rank.eqNullSafe(negative_rank), F.min_by("rating", source_rank)
        ).alias("rating"),
        F.element_at(F.lit(list(SOURCES)), F.min(source_rank)).alias("source"),
        (F.min("rating") != F.max("rating")).alias("disputed"),
    )
