"""A model that predicts which candidates raters will judge relevant, improving on the search score alone."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.functions.columns import is_finite
from qrelmill.functions.text import distinct_words
from qrelmill.models.logistic import fit_logistic
from qrelmill.models.unsafe_media import NUM_PICTURE_FEATURES, has_picture_features
from qrelmill.operators.joins import skew_join
from qrelmill.operators.votes import counted_votes, tally_votes
from qrelmill.schemas import ITEM_KEY
from qrelmill.sources.inputs import read_table
from qrelmill.workspace import checkpoint


def relevance_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2021-12-06"
) -> DataFrame:
    """Predict the relevance probability of each item whose first vote is on or after the UTC date `cutoff`.

    The model is trained only on votes for the earlier items.
    """
    votes = counted_votes(read_table(spark, data_dir, "rater_votes"))
    is_new = F.min("voted_at") >= datetime.fromisoformat(cutoff).replace(tzinfo=UTC)
    mean_score = F.avg(F.when(is_finite(F.col("score")), F.col("score")))
    items = checkpoint(
        tally_votes(votes, is_new.alias("new"), mean_score.alias("score"))
    )
    features_df = checkpoint(
        with_item_features(items, read_table(spark, data_dir, "media_files"))
    )

    weighted_labels = F.stack(
        F.lit(2), F.lit(True), F.col("positives"), F.lit(False), F.col("negatives")
    )
    examples = features_df.filter(~F.col("new")).select(
        "features", weighted_labels.alias("label", "weight")
    )
    model = fit_logistic(examples.filter(F.col("weight") > 0))
    return features_df.filter("new").select(
        *ITEM_KEY, model.probability(F.col("features")).alias("probability")
    )


def with_item_features(items: DataFrame, media_files: DataFrame) -> DataFrame:
    """Add a `features` array built from the search score, term-title match and picture features.

    Missing inputs are imputed with 0 and flagged by an indicator feature.
    """
    picture_features = media_files.filter(has_picture_features()).select(
        F.col("title").alias("result"), F.col("features").alias("picture")
    )
    term_words = F.col("_term_words")
    title_words = F.col("_title_words")
    shared_word_count = F.array_size(F.array_intersect(term_words, title_words))
    features = [
        F.signum("score") * F.log1p(F.abs("score")),
        F.col("score").isNull(),
        F.try_divide(shared_word_count, F.array_size(term_words)),
        F.try_divide(shared_word_count, F.array_size(title_words)),
        F.lower("result").contains(F.lower("term")),
        F.col("picture").isNull(),
        *(F.get("picture", index) for index in range(NUM_PICTURE_FEATURES)),
    ]
    return (
        skew_join(
            items,
            picture_features,
            ["result"],
            spread_by=["term", "language"],
            how="left",
        )
        .withColumns(
            {
                "_term_words": distinct_words("term"),
                "_title_words": distinct_words("result"),
            }
        )
        .select(
            *items.columns, F.array(*map(_number_or_zero, features)).alias("features")
        )
    )


def _number_or_zero(value: Column) -> Column:
    number = value.cast("double")
    return F.when(is_finite(number), number).otherwise(0.0)
