"""Pipeline steps that derive judgments from a knowledge-base snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import DEPRECATED, PREFERRED, RANK_RATINGS, SNAPSHOT
from qrelmill.operators.entities import explode_claims, explode_sitelinks, site_language
from qrelmill.operators.judgments import (
    filter_ranked_claims,
    extract_judgments,
    label_by_rank,
    union_judgments,
)
from qrelmill.operators.ordering import assign_unique_ids
from qrelmill.plans.judgments import build_judgments
from qrelmill.sources.files import write_judgments_parquet
from qrelmill.sources.inputs import read_items
from qrelmill.workspace import make_temp_path

_CLAIM_COLUMNS = (
    "pos",
    "claim.mainSnak.property",
    "claim.rank",
    "claim.mainSnak.dataValue.value",
)
_LINK_COLUMNS = ("link.site", "link.title")


def snapshot_items(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Return the snapshot's items with their claim and site link counts."""
    counts = (
        F.array_size("claims").alias("claim_count"),
        F.array_size("siteLinks").alias("link_count"),
    )
    return read_items(spark, data_dir, snapshot).select("id", "snapshot", *counts)


def item_claims(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Return one row per claim, with the number of site links it would be paired with."""
    link_count = F.array_size("siteLinks").alias("link_count")
    return explode_claims(read_items(spark, data_dir, snapshot)).select(
        "id", *_CLAIM_COLUMNS, link_count
    )


def item_links(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Return one row per item and site link."""
    return explode_sitelinks(read_items(spark, data_dir, snapshot)).select(
        "id", *_LINK_COLUMNS
    )


def site_languages(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Return each linked site with its link count and the language parsed from its site code."""
    sites = (
        item_links(spark, data_dir, snapshot)
        .groupBy("site")
        .agg(F.count("*").alias("links"))
    )
    return site_language(sites, "site")


def ranked_image_links(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Pair each item's ranked images with its valid site links."""
    return _read_ranked_pairs(spark, data_dir, snapshot).select(
        "id", *_CLAIM_COLUMNS, *_LINK_COLUMNS
    )


def rated_image_links(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Return the (image, site link) pairs with a rating derived from the image's rank."""
    return label_by_rank(_read_ranked_pairs(spark, data_dir, snapshot)).select(
        "id", *_CLAIM_COLUMNS, *_LINK_COLUMNS, "rating"
    )


def unnumbered_judgments(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Return the judgments with the evaluation tool's column names, before IDs are assigned."""
    return extract_judgments(read_items(spark, data_dir, snapshot))


def judgments_rank_by_rank(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Extract negative and positive judgments separately and union them, negatives first."""
    items = read_items(spark, data_dir, snapshot)
    negative, positive = (
        extract_judgments(items, ratings={r: RANK_RATINGS[r]})
        for r in (DEPRECATED, PREFERRED)
    )
    return union_judgments(negative, positive)


def judgments_with_unique_ids(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Return the judgments with unique, non-consecutive IDs."""
    return assign_unique_ids(unnumbered_judgments(spark, data_dir, snapshot))


def judgments_with_dense_ids(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Return the judgments with consecutive zero-based IDs, assigned by sorting on their columns."""
    return build_judgments(read_items(spark, data_dir, snapshot), ids="dense")


def judgments_through_parquet(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Return the judgments with dense IDs after a Parquet round trip."""
    output_path = make_temp_path(spark, "judgments")
    write_judgments_parquet(
        judgments_with_dense_ids(spark, data_dir, snapshot), output_path
    )
    return spark.read.parquet(output_path)


def _read_ranked_pairs(spark: SparkSession, data_dir: str, snapshot: str) -> DataFrame:
    return filter_ranked_claims(
        explode_sitelinks(explode_claims(read_items(spark, data_dir, snapshot)))
    )
