"""Repeat-purchase prediction using logistic regression on customer order history."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.analytics.common import aggregate_customer_periods
from starsmith.functions.columns import total
from starsmith.models.records import StoredParameters, report_evaluation
from starsmith.plans.layers import Layers
from starsmith.plans.warehouse import MODELS, Warehouse
from starsmith.sources.staging import stage_summary

HORIZON_MONTHS = 6
RECENT_DAYS = (90, 180, 365)


def build_customer_snapshot(daily_activity: DataFrame, cutoff: Column) -> DataFrame:
    """Build per-customer features as of `cutoff` from daily `aggregate_customer_periods` output.

    `history` and last_order_date use only days before the cutoff. bought_again is the label:
    whether the customer ordered within the prediction horizon.
    """
    day = F.col("day")
    age_days = F.when(day < cutoff, F.datediff(cutoff, day))
    recency_to_avg_gap_ratio = F.min(age_days) * F.count(age_days) / F.max(age_days)
    features = [
        F.min(age_days),
        F.max(age_days),
        F.count(age_days),
        *(F.count_if(age_days <= lookback_days) for lookback_days in RECENT_DAYS),
        recency_to_avg_gap_ratio,
        total(F.when(day < cutoff, F.col("line_count"))),
    ]
    in_horizon = (day >= cutoff) & (day < F.add_months(cutoff, HORIZON_MONTHS))
    customers = daily_activity.groupBy("customer_id").agg(
        F.max(F.when(day < cutoff, day)).alias("last_order_date"),
        F.bool_or(in_horizon).alias("bought_again"),
        F.array(*map(F.log1p, features)).alias("history"),
    )
    return customers.where(F.isnotnull("last_order_date"))


@dataclass(frozen=True)
class RepeatPurchaseModel(StoredParameters):
    """Logistic regression model of repeat purchases over a snapshot's `history` features."""

    SCHEMA = "intercept double, weights array<double>"

    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, snapshot: DataFrame) -> "RepeatPurchaseModel":
        """Fit on a staged snapshot. Fall back to a smoothed base rate if a class is missing."""
        positive_count, row_count = snapshot.agg(
            F.count_if("bought_again"), F.count("*")
        ).first()
        if positive_count in (0, row_count):
            return cls(
                math.log((positive_count + 1) / (row_count - positive_count + 1)), []
            )
        training_df = snapshot.select(
            array_to_vector(F.col("history")).alias("features"),
            F.col("bought_again").cast("double").alias("label"),
        )
        regression = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(
            training_df
        )
        return cls(regression.intercept, regression.coefficients.toArray().tolist())

    def probability(self) -> Column:
        """Return the predicted repeat-purchase probability for a snapshot row."""
        terms = (F.col("history")[i] * weight for i, weight in enumerate(self.weights))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def predict_repeat_purchase(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Return predicted and actual repeat purchases for the six months starting at `cutoff`.

    Training labels come from the preceding six months, so no data from `cutoff` onward leaks into
    the model. The model is saved, and its mean squared error is reported alongside that of the best
    constant baseline.
    """
    warehouse = Warehouse(spark, target)
    day = F.col("sls_order_dt").alias("day")
    daily_activity = stage_summary(
        aggregate_customer_periods(Layers(spark, source), day)
    )
    train_cutoff = F.add_months(F.lit(cutoff), -HORIZON_MONTHS)
    model = RepeatPurchaseModel.fit(
        stage_summary(build_customer_snapshot(daily_activity, train_cutoff))
    )
    model.save(warehouse.table(MODELS, "repeat_purchase"))

    scored = build_customer_snapshot(daily_activity, F.lit(cutoff)).withColumn(
        "probability", model.probability()
    )
    predictions = stage_summary(scored.drop("history"))
    label = F.col("bought_again").cast("double")
    metrics = predictions.agg(
        F.avg((F.col("probability") - label) ** 2).alias("mean_squared_error"),
        F.var_pop(label).alias("constant_guess_error"),
    )
    report_evaluation(warehouse, "repeat_purchase", metrics.first().asDict())
    return predictions
