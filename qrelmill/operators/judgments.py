"""Derive relevance judgments from the ranks that editors assigned to an entity's images.

A preferred image is a relevant result for each of the entity's page titles, and a deprecated image
is an irrelevant one.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qrelmill.defaults import IMAGE_PROPERTY, MEDIA_SITE, RANK_RATINGS
from qrelmill.functions.text import normalize_term, unquote
from qrelmill.operators.entities import (
    explode_claims,
    explode_sitelinks,
    is_ranked_image,
    is_usable_link,
    site_language,
)
from qrelmill.schemas import ENTITY_ID_COLUMN, ITEM_KEY

# Maps each part of the evaluation table's case-insensitive unique key to its source column.
_KEY_SOURCE_COLUMNS = {
    "term_key": "searchTerm",
    "language_key": "language",
    "result_key": "result",
}
UNIQUE_KEY = tuple(_KEY_SOURCE_COLUMNS)


def filter_ranked_claims(
    df: DataFrame,
    prop: str = IMAGE_PROPERTY,
    ranks: Collection[str] = tuple(RANK_RATINGS),
    exclude_sites: Collection[str] = (MEDIA_SITE,),
) -> DataFrame:
    """Keep rows whose `claim` is an image with one of `ranks` and whose `link` points to a non-excluded site."""
    return df.filter(
        is_ranked_image(F.col("claim"), prop, ranks)
        & is_usable_link(F.col("link"), exclude_sites)
    )


def label_by_rank(
    df: DataFrame, ratings: Mapping[str, int] = RANK_RATINGS
) -> DataFrame:
    """Map the rank of `claim` to a `rating` column, which is null for unmapped ranks."""
    cases = (
        F.when(F.col("claim.rank") == rank, rating) for rank, rating in ratings.items()
    )
    return df.withColumn("rating", F.coalesce(*cases))


def project_judgments(df: DataFrame, *keep: str) -> DataFrame:
    """Project to the evaluation tool's schema. `result` retains the quotes from the claim value."""
    return df.select(
        *keep,
        F.col("link.title").alias("searchTerm"),
        F.col("id").alias(ENTITY_ID_COLUMN),
        "language",
        F.col("claim.mainSnak.dataValue.value").alias("result"),
        "rating",
    )


def union_judgments(negative: DataFrame, positive: DataFrame) -> DataFrame:
    """Union the negative and positive judgments, keeping duplicates and conflicting ratings."""
    return negative.unionByName(positive)


def extract_judgments(
    entities: DataFrame, *keep: str, ratings: Mapping[str, int] = RANK_RATINGS
) -> DataFrame:
    """Return one judgment per ranked image and usable link of each entity row, in one scan with no shuffle.

    Spark pushes the claim filter down between the two explodes, so links are exploded only for ranked images.
    """
    return (
        entities.transform(explode_claims)
        .transform(explode_sitelinks)
        .transform(filter_ranked_claims, ranks=tuple(ratings))
        .transform(label_by_rank, ratings)
        .transform(site_language)
        .transform(project_judgments, *keep)
    )


def unquote_titles(judgments: DataFrame) -> DataFrame:
    """Strip the quotes around `result` to match the file title format used in hits and votes."""
    return judgments.withColumn("result", unquote(F.col("result")))


def with_unique_key(df: DataFrame) -> DataFrame:
    """Add the `UNIQUE_KEY` columns by lowercasing their source columns."""
    return df.withColumns(
        {key: F.lower(source) for key, source in _KEY_SOURCE_COLUMNS.items()}
    )


def get_rated_items(df: DataFrame) -> DataFrame:
    """Return rows rated 1 or -1 with non-null keys, normalized to match the search log.

    `df` must use the evaluation tool's schema.
    """
    return (
        df.filter(F.col("rating").isin(1, -1))
        .dropna(subset=list(_KEY_SOURCE_COLUMNS.values()))
        .select(
            normalize_term("searchTerm").alias("term"),
            "language",
            "result",
            F.col("rating").cast("int"),
        )
    )


def get_undisputed_items(df: DataFrame) -> DataFrame:
    """Deduplicate the output of `get_rated_items`, dropping items with conflicting ratings."""
    return (
        get_rated_items(df)
        .groupBy(*ITEM_KEY)
        .agg(F.min("rating").alias("rating"), F.max("rating").alias("highest"))
        .filter(F.col("rating") == F.col("highest"))
        .drop("highest")
    )


def rating_counts() -> list[Column]:
    """Return aggregate expressions that count ratings of 1 as `positives` and -1 as `negatives`."""
    rating = F.col("rating")
    return [
        F.count_if(rating == 1).alias("positives"),
        F.count_if(rating == -1).alias("negatives"),
    ]
