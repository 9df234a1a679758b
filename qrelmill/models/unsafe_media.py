"""A classifier trained on labelled pictures, used to withhold unsafe ones from raters."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import SEED
from qrelmill.functions.columns import all_of, is_finite
from qrelmill.functions.randomness import seeded_hash
from qrelmill.models.logistic import LogisticModel, fit_logistic
from qrelmill.operators.blocklist import match_blocklist
from qrelmill.operators.joins import skew_join
from qrelmill.reports.media import resolve_current_titles
from qrelmill.sources.inputs import read_table, read_pending_candidates
from qrelmill.workspace import checkpoint, materialize

# Length of a picture's feature vector.
NUM_PICTURE_FEATURES = 8


def has_picture_features() -> Column:
    """Check that `features` has exactly `NUM_PICTURE_FEATURES` values, all finite."""
    finite_checks = (
        is_finite(F.get("features", index)) for index in range(NUM_PICTURE_FEATURES)
    )
    return (F.array_size("features") == NUM_PICTURE_FEATURES) & all_of(finite_checks)


def unsafe_media_screen(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each page's probability of being unsafe, and whether to withhold it.

    An existing label takes precedence. Otherwise a page is withheld unless it scores below `threshold`.
    """
    scored_pages = score_unsafe(read_table(spark, data_dir, "media_files"))
    return scored_pages.select(
        "page_id", "probability", _should_withhold(threshold).alias("withhold")
    )


def candidates_withheld(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return the pending candidates to withhold from raters, each with the first `reason` that applies.

    The blocklist alone does not catch unsafe pictures returned for harmless terms, or missing and deleted files.
    Raters see a title's final redirect target, so that page is screened. Redirect cycles count as missing files.
    """
    media_files = read_table(spark, data_dir, "media_files")
    withhold_flags = (
        score_unsafe(media_files)
        .filter(F.col("redirect_to").isNull())
        .groupBy(F.col("title").alias("current_title"))
        .agg(F.bool_or(_should_withhold(threshold)).alias("withhold"))
    )
    resolved_titles = materialize(
        resolve_current_titles(media_files).withColumnRenamed("title", "result")
    )
    pages = skew_join(
        resolved_titles,
        withhold_flags,
        ["current_title"],
        spread_by=["result"],
        how="left",
    )
    pending_candidates = checkpoint(read_pending_candidates(spark, data_dir))
    reason = (
        F.when(F.array_size("blocked_by") > 0, "blocked_term")
        .when(F.col("current_title").isNull(), "missing_file")
        .when(F.col("state") == "deleted", "deleted_file")
        .when(F.col("withhold"), "unsafe_file")
    )
    return (
        skew_join(
            pending_candidates, pages, ["result"], spread_by=["record_id"], how="left"
        )
        .transform(match_blocklist, read_table(spark, data_dir, "blocked_words"))
        .select(*pending_candidates.columns, reason.alias("reason"))
        .dropna(subset=["reason"])
    )


def score_unsafe(
    media_files: DataFrame, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add an out-of-fold `probability`, which is null for a page without valid features.

    Pages are hashed into folds, and each fold is scored by a model trained on the other folds. This
    prevents label leakage, so the scores of labelled pages can be used to evaluate the model.
    """
    fold = F.pmod(seeded_hash(seed, "fold", "page_id"), F.lit(num_folds))
    examples = checkpoint(
        media_files.filter(has_picture_features() & F.col("unsafe").isNotNull()).select(
            fold.alias("fold"),
            "features",
            F.col("unsafe").alias("label"),
            F.lit(1).alias("weight"),
        )
    )

    def fit_excluding_fold(held_out: int) -> LogisticModel:
        return fit_logistic(examples.filter(F.col("fold") != held_out))

    inherit_session = inheritable_thread_target(media_files.sparkSession)
    with ThreadPoolExecutor(num_folds) as pool:
        futures = [
            pool.submit(inherit_session(fit_excluding_fold), held_out)
            for held_out in range(num_folds)
        ]
    fold_scores = (
        F.when(fold == index, future.result().probability(F.col("features")))
        for index, future in enumerate(futures)
    )
    return media_files.withColumn(
        "probability", F.when(has_picture_features(), F.coalesce(*fold_scores))
    )


def _should_withhold(threshold: float) -> Column:
    return F.coalesce("unsafe", F.col("probability") >= threshold, F.lit(True))
