"""Logistic regression, fitted by Spark ML and applied as a plain column expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one weight per feature. An intercept-only model predicts a constant."""

    intercept: float
    weights: Sequence[float] = ()

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for an array of features."""
        terms = (features[index] * weight for index, weight in enumerate(self.weights))
        return sigmoid(sum(terms, F.lit(self.intercept)))


def fit_logistic(examples: DataFrame, l2_penalty: float = 1.0) -> LogisticModel:
    """Fit a logistic regression on rows with an array of finite `features`, a boolean `label` and a `weight`.

    `l2_penalty` is divided by the total example weight, so it regularizes small training sets and has little
    effect on large ones. If only one class is present, the model predicts the smoothed base rate.
    """
    label, weight = F.col("label"), F.col("weight")
    pos_weight, neg_weight = (
        examples.agg(*(F.sum(F.when(mask, weight)) for mask in (label, ~label)))
        .fillna(0)
        .first()
    )
    if not pos_weight or not neg_weight:
        return LogisticModel(log((pos_weight + 1) / (neg_weight + 1)))
    train_df = examples.select(
        array_to_vector(F.col("features").cast("array<double>")).alias("features"),
        label.cast("double"),
        weight.cast("double"),
    )
    model = LogisticRegression(
        weightCol="weight", regParam=l2_penalty / (pos_weight + neg_weight)
    ).fit(train_df)
    return LogisticModel(model.intercept, model.coefficients.toArray().tolist())
