"""Reports on whether files referenced by judgments and ratings still exist in the media catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import SNAPSHOT
from qrelmill.functions.text import unquote
from qrelmill.operators.entities import ranked_images, usable_links
from qrelmill.operators.graphs import follow_pointers
from qrelmill.operators.joins import skew_join
from qrelmill.sources.inputs import read_items, read_table


def judgments_media_check(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Return each judged file with its judgment count and state: live, renamed, deleted or missing."""
    judged_files_df = (
        read_items(spark, data_dir, snapshot)
        .select(F.array_size(usable_links()).alias("links"), "claims")
        .filter(F.col("links") > 0)
        .select("links", F.explode(ranked_images()).alias("claim"))
        .groupBy(unquote(F.col("claim.mainSnak.dataValue.value")).alias("title"))
        .agg(F.sum("links").alias("judgments"))
        .dropna(subset=["title"])
    )
    state = (
        F.when(F.col("page_id").isNull(), "missing")
        .when(F.col("redirect_to").isNotNull(), "renamed")
        .when(F.col("deleted"), "deleted")
        .otherwise("live")
    )
    joined_df = judged_files_df.join(
        read_table(spark, data_dir, "media_files"), "title", "left"
    )
    return joined_df.select("title", "judgments", "page_id", state.alias("state"))


def rated_results_follow_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the file in each evaluation table row to its current title and state, following all redirects."""
    rated_df = read_table(spark, data_dir, "rated_results").select(
        "id", F.col("result").alias("title")
    )
    resolved_df = resolve_current_titles(read_table(spark, data_dir, "media_files"))
    return skew_join(
        rated_df, resolved_df, ["title"], spread_by=["id"], how="left"
    ).select(
        "id",
        F.coalesce("state", F.lit("missing")).alias("state"),
        "current_title",
        "hops",
    )


def resolve_current_titles(media_files_df: DataFrame) -> DataFrame:
    """Return the `state` of each `title`, plus `current_title` and `hops` for 'live' and 'deleted' files.

    The other states are 'loop' for redirect cycles and 'missing' for dangling redirects.
    Only redirect pages are traversed. If several pages share a title, the lowest page ID is used.
    """
    is_redirect = F.col("redirect_to").isNotNull()
    targets_df = media_files_df.filter(~is_redirect).select(
        F.col("page_id").alias("target"),
        F.when(F.col("deleted"), "deleted").otherwise("live").alias("state"),
        F.col("title").alias("current_title"),
    )
    redirects_df = media_files_df.filter(is_redirect).select(
        F.col("page_id").alias("node"), F.col("redirect_to").alias("target"), "title"
    )
    resolved_redirects_df = (
        skew_join(
            follow_pointers(redirects_df),
            targets_df,
            ["target"],
            spread_by=["node"],
            how="left",
        )
        .join(redirects_df.select("node", "title"), "node")
        .select(
            "node",
            "title",
            F.coalesce(
                "state", F.when(F.col("target").isNull(), "loop"), F.lit("missing")
            ).alias("state"),
            "current_title",
            F.when(F.col("current_title").isNotNull(), F.col("hops").cast("int")).alias(
                "hops"
            ),
        )
    )
    non_redirects_df = targets_df.withColumnRenamed("target", "node").withColumns(
        {"title": F.col("current_title"), "hops": F.lit(0)}
    )
    resolution = F.min_by(F.struct("state", "current_title", "hops"), "node").alias(
        "fate"
    )
    return (
        non_redirects_df.unionByName(resolved_redirects_df)
        .groupBy("title")
        .agg(resolution)
        .select("title", "fate.*")
    )
