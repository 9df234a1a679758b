"""Calibration of search scores to the probability that a rater judges the result relevant."""

from math import hypot, inf, sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from qrelmill.models.logistic import sigmoid
from qrelmill.operators.votes import counted_votes, count_votes_by_score
from qrelmill.sources.inputs import read_table
from qrelmill.workspace import checkpoint

_MAX_ITERATIONS = 200

# Newton's method converges quadratically, so any steps after one this small are negligible.
_CONVERGENCE_TOLERANCE = 1e-7


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote count and calibrated relevance probability for each score that has votes."""
    votes_by_score = checkpoint(
        count_votes_by_score(counted_votes(read_table(spark, data_dir, "rater_votes")))
    )
    vote_count = F.col("positives") + F.col("negatives")
    return votes_by_score.select(
        "score",
        vote_count.alias("votes"),
        fit_calibration(votes_by_score).alias("probability"),
    )


def fit_calibration(votes_by_score: DataFrame) -> Column:
    """Fit a maximum-likelihood logistic curve to `positives` and `negatives`, as an expression over `score`.

    The result is null unless the score ranges of the two classes overlap, as the likelihood has no unique
    finite maximum otherwise. Each Newton step runs one aggregation, and a step that increases the loss is halved.
    """
    score = F.col("score")
    positive_score = F.when(F.col("positives") > 0, score)
    negative_score = F.when(F.col("negatives") > 0, score)
    has_overlap, mean_score = votes_by_score.agg(
        (F.min(positive_score) < F.max(negative_score))
        & (F.min(negative_score) < F.max(positive_score)),
        F.avg(score),
    ).first()
    if not has_overlap:
        return F.lit(None).cast("double")

    best = candidate = _Line(mean_score, 0.0, 0.0)
    best_loss = inf
    for _ in range(_MAX_ITERATIONS):
        sums = _compute_likelihood_sums(votes_by_score, candidate)
        if sums.loss > best_loss * (1 + 1e-12):
            candidate = candidate.halfway_to(best)
            continue
        best, best_loss = candidate, sums.loss
        candidate, step_size = _newton_step(best, sums)
        if step_size <= _CONVERGENCE_TOLERANCE:
            return sigmoid(candidate.at(score))
    raise RuntimeError(f"the calibration did not converge in {_MAX_ITERATIONS} passes")


class _Line(NamedTuple):
    """Linear model of the log odds: `level + slope * (score - centre)`."""

    centre: float
    level: float
    slope: float

    def at(self, score):
        return (score - self.centre) * self.slope + self.level

    def halfway_to(self, other: "_Line") -> "_Line":
        return _Line(
            self.centre,
            (self.level + other.at(self.centre)) / 2,
            (self.slope + other.slope) / 2,
        )


def _compute_likelihood_sums(votes_by_score: DataFrame, line: _Line) -> Row:
    """Aggregate the negative log-likelihood of `line` and the sums needed for its gradient and Hessian."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    z = line.at(F.col("score"))
    x = F.col("score") - line.centre
    linear_loss = F.when(z > 0, negatives * z).otherwise(-positives * z)
    residual = positives * sigmoid(-z) - negatives * sigmoid(z)
    variance = (positives + negatives) * sigmoid(z) * sigmoid(-z)
    terms = {
        "loss": linear_loss + (positives + negatives) * F.log1p(F.exp(-F.abs(z))),
        "surplus": residual,
        "surplus_x": residual * x,
        "variance": variance,
        "variance_x": variance * x,
        "variance_xx": variance * x * x,
    }
    return votes_by_score.agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    ).first()


def _newton_step(line: _Line, sums: Row) -> tuple[_Line, float]:
    """Take one Newton step and return the updated line and the approximate change in log odds.

    The line is recentred on the variance-weighted mean score. This decouples the intercept from the
    slope and avoids precision loss from outlying scores.
    """
    shift = sums.variance_x / sums.variance
    curvature = max(
        sums.variance_xx - shift * sums.variance_x, 1e-12 * sums.variance_xx
    )
    d_level = sums.surplus / sums.variance
    d_slope = (sums.surplus_x - shift * sums.surplus) / curvature
    centre = line.centre + shift
    return _Line(centre, line.at(centre) + d_level, line.slope + d_slope), hypot(
        d_level, d_slope * sqrt(curvature / sums.variance)
    )
