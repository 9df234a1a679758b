"""Reports on inter-rater agreement and search score quality, based on rater votes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.operators.ordering import with_running_totals
from qrelmill.operators.votes import counted_votes, tally_votes, count_votes_by_score
from qrelmill.sources.inputs import read_table


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-corrected inter-rater agreement (Krippendorff's alpha) per language."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    num_votes = positives + negatives
    observed_disagreement = F.sum(
        positives.cast("double") * negatives / (num_votes - 1)
    )
    expected_disagreement = (
        F.sum(positives).cast("double") * F.sum(negatives) / (F.sum(num_votes) - 1)
    )
    return (
        tally_votes(counted_votes(read_table(spark, data_dir, "rater_votes")))
        .filter(num_votes > 1)
        .groupBy("language")
        .agg(
            F.count("*").alias("items"),
            F.sum(num_votes).alias("votes"),
            F.count_if((positives == 0) | (negatives == 0)).alias("unanimous"),
            (1 - F.try_divide(observed_disagreement, expected_disagreement)).alias(
                "alpha"
            ),
        )
    )


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every search score threshold, using the votes as ground truth."""
    votes_by_score = count_votes_by_score(
        counted_votes(read_table(spark, data_dir, "rater_votes"))
    )
    true_positives = F.col("running_positives")
    false_positives = F.col("running_negatives")
    return with_running_totals(
        votes_by_score, [F.desc("score")], ["positives", "negatives"]
    ).select(
        F.col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (true_positives / (true_positives + false_positives)).alias("precision"),
        F.try_divide(true_positives, F.col("total_positives")).alias("recall"),
    )
