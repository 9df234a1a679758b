"""Reports on the consistency, balance and coverage of judgments derived from the knowledge base."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import DEPRECATED, IMAGE_PROPERTY, ITEM_TYPE, PREFERRED, SNAPSHOT
from qrelmill.functions.columns import array_literal
from qrelmill.operators.entities import usable_links
from qrelmill.operators.judgments import (
    UNIQUE_KEY,
    extract_judgments,
    get_rated_items,
    rating_counts,
    get_undisputed_items,
    unquote_titles,
    with_unique_key,
)
from qrelmill.operators.terms import term_searches
from qrelmill.operators.votes import counted_votes, tally_votes
from qrelmill.schemas import ENTITY_ID_COLUMN, ITEM_KEY
from qrelmill.sources.inputs import (
    list_snapshots,
    read_items,
    read_searches,
    read_table,
)


def judgment_key_conflicts(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Find evaluation table keys with multiple judgments and classify them as repeats or contradictions."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    return (
        extract_judgments(read_items(spark, data_dir, snapshot))
        .dropna(subset=["searchTerm", "result"])
        .transform(with_unique_key)
        .groupBy(*UNIQUE_KEY)
        .agg(*rating_counts(), F.count_distinct(ENTITY_ID_COLUMN).alias("entities"))
        .filter(positives + negatives > 1)
        .withColumn(
            "kind",
            F.when((positives > 0) & (negatives > 0), "contradiction").otherwise(
                "repeat"
            ),
        )
    )


def judgments_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return judgments that were added, removed or changed rating between consecutive snapshots.

    A state is 'positive', 'negative', 'both' or 'absent'. Each judgment is emitted twice, as the new state of
    its own snapshot and as the old state of the next, so one aggregation compares all consecutive snapshots.
    """
    entities_df = read_table(spark, data_dir, "entities")
    snapshots = list_snapshots(entities_df)
    next_snapshot_map = F.map_from_arrays(
        array_literal(snapshots[:-1], "string"), array_literal(snapshots[1:], "string")
    )
    as_new = F.struct(F.col("snapshot").alias("compared_at"), F.lit(True).alias("new"))
    as_old = F.struct(
        next_snapshot_map[F.col("snapshot")].alias("compared_at"),
        F.lit(False).alias("new"),
    )

    def aggregate_state(condition: Column) -> Column:
        has_positive, has_negative = (
            F.bool_or(condition & (F.col("rating") == rating)) for rating in (1, -1)
        )
        state = (
            F.when(has_positive & has_negative, "both")
            .when(has_positive, "positive")
            .when(has_negative, "negative")
        )
        return state.otherwise("absent")

    return (
        extract_judgments(entities_df.filter(F.col("typ") == ITEM_TYPE), "snapshot")
        .dropna(subset=["searchTerm", "result"])
        .select("*", F.inline(F.array(as_new, as_old)))
        .filter(F.col("compared_at") != min(snapshots, default=""))
        .groupBy(
            "compared_at",
            F.col(ENTITY_ID_COLUMN).alias("entity_id"),
            "searchTerm",
            "language",
            "result",
        )
        .agg(
            aggregate_state(~F.col("new")).alias("old_state"),
            aggregate_state(F.col("new")).alias("new_state"),
        )
        .filter(F.col("old_state") != F.col("new_state"))
        .withColumnRenamed("compared_at", "snapshot")
    )


def judgment_language_balance(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Count positive judgments, negative judgments and terms with both, per language."""
    has_term = F.col("searchTerm").isNotNull()
    return (
        extract_judgments(read_items(spark, data_dir, snapshot))
        .groupBy("language", "searchTerm")
        .agg(
            *rating_counts(), F.count_if(F.col("result").isNull()).alias("null_results")
        )
        .groupBy("language")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "null_results")
            ),
            F.count_if(has_term).alias("terms"),
            F.count_if(
                has_term & (F.col("positives") > 0) & (F.col("negatives") > 0)
            ).alias("two_sided_terms"),
        )
    )


def image_claim_rank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per snapshot with the ranked images and usable links needed to yield judgments.

    `profile` shows whether an item has preferred or deprecated images. `linked_items` counts items with a usable link.
    """
    image_claims = F.filter(
        "claims", lambda claim: claim["mainSnak"]["property"] == IMAGE_PROPERTY
    )
    image_count = F.coalesce(F.array_size("ranks"), F.lit(0))
    has_preferred = F.array_contains("ranks", PREFERRED)
    has_deprecated = F.array_contains("ranks", DEPRECATED)
    profile = (
        F.when(image_count == 0, "no_image")
        .when(has_preferred & has_deprecated, "both")
        .when(has_preferred, PREFERRED)
        .when(has_deprecated, DEPRECATED)
        .otherwise("unranked")
    )
    return (
        read_table(spark, data_dir, "entities")
        .filter(F.col("typ") == ITEM_TYPE)
        .withColumns(
            {"ranks": image_claims["rank"], "linked": F.array_size(usable_links()) > 0}
        )
        .select(
            "snapshot",
            "id",
            profile.alias("profile"),
            image_count.alias("images"),
            "linked",
        )
        .distinct()
        .groupBy("snapshot", "profile")
        .agg(
            F.count("*").alias("items"),
            F.sum("images").alias("image_claims"),
            F.count_if("linked").alias("linked_items"),
        )
    )


def judgment_traffic_coverage(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Compute the fraction of logged searches whose term has a judgment, per language."""
    judged_terms_df = (
        get_rated_items(extract_judgments(read_items(spark, data_dir, snapshot)))
        .select("term", F.col("language").alias("lang"), F.lit(True).alias("covered"))
        .distinct()
    )
    return (
        term_searches(read_searches(spark, data_dir), "lang")
        .join(judged_terms_df, ["lang", "term"], "left")
        .groupBy("lang")
        .agg(
            F.sum("searches").alias("searches"),
            F.sum(F.when(F.col("covered"), F.col("searches")).otherwise(0)).alias(
                "covered_searches"
            ),
            F.count("*").alias("terms"),
            F.count("covered").alias("covered_terms"),
        )
        .withColumn("coverage", F.col("covered_searches") / F.col("searches"))
    )


def judgments_vs_votes(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Cross-tabulate ratings derived from claim ranks against raters' majority votes, per language."""
    judgments_df = unquote_titles(
        extract_judgments(read_items(spark, data_dir, snapshot))
    )
    claim_ratings_df = get_undisputed_items(judgments_df).withColumnRenamed(
        "rating", "claim_rating"
    )
    return (
        tally_votes(counted_votes(read_table(spark, data_dir, "rater_votes")))
        .select(*ITEM_KEY, F.col("rating").alias("vote_rating"))
        .dropna(subset=["vote_rating"])
        .join(claim_ratings_df, list(ITEM_KEY))
        .groupBy("language", "claim_rating", "vote_rating")
        .agg(F.count("*").alias("items"))
    )
