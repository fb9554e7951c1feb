"""Probability calibration of raw classifier scores using isotonic regression."""

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.llm.columns import lower_bound, let


class Calibration(NamedTuple):
    """A non-decreasing, piecewise linear map from score to probability, clamped at both ends."""

    scores: list[float]
    probabilities: list[float]

    @classmethod
    def constant(cls, probability: float) -> "Calibration":
        """Return a constant calibration, for a classifier with no discriminative features."""
        return cls([0.0], [float(probability)])

    @classmethod
    def fit(cls, scored_df: DataFrame) -> "Calibration":
        """Fit on the `score` and `label` columns. Rows should be held out from classifier training.

        The regression shuffles by score, and tree models give most texts the same score. To avoid
        skew, equal scores are first aggregated into one weighted point, which gives the same fit.
        """
        points = scored_df.groupBy("score").agg(
            F.avg("label").alias("label"), F.count("*").alias("n")
        )
        points = points.withColumn("features", array_to_vector(F.array("score")))
        model = IsotonicRegression(weightCol="n").fit(points)
        return cls(
            model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
        )

    def probability(self, score: Column) -> Column:
        """Return the calibrated probability for `score`."""
        xs = F.lit(self.scores)
        ys = F.lit(self.probabilities)

        def interpolate(idx: Column) -> Column:
            fraction = (score - xs[idx - 1]) / (xs[idx] - xs[idx - 1])
            return F.least(ys[idx - 1] + fraction * (ys[idx] - ys[idx - 1]), ys[idx])

        return (
            F.when(score <= self.scores[0], self.probabilities[0])
            .when(score >= self.scores[-1], self.probabilities[-1])
            .otherwise(let(lower_bound(xs, score), interpolate))
        )
