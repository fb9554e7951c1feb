"""Customer segmentation using k-means on recency, frequency and monetary (RFM) metrics."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.analytics.customers import compute_rfm_metrics
from starsmith.models.records import StoredParameters
from starsmith.plans.layers import DEFAULT_LOAD_TIME, Layers
from starsmith.plans.warehouse import MODELS, Warehouse
from starsmith.sources.staging import stage_summary

RFM_COLUMNS = ["recency_days", "order_count", "revenue"]


def _log_transform_rfm() -> list[Column]:
    """Log-transform the heavy-tailed RFM metrics so that an outlier doesn't get its own cluster."""
    return [F.log1p(F.greatest(col, F.lit(0))) for col in RFM_COLUMNS]


@dataclass(frozen=True)
class SegmentModel(StoredParameters):
    """Standardisation parameters for the log-transformed RFM metrics, and the cluster centres."""

    SCHEMA = "means array<double>, scales array<double>, centres array<array<double>>"

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, customers: DataFrame, segments: int) -> "SegmentModel":
        """Fit up to `segments` clusters. `customers` is read many times and should be staged."""
        means, stddevs = customers.agg(
            F.array(*map(F.avg, _log_transform_rfm())),
            F.array(*map(F.stddev_pop, _log_transform_rfm())),
        ).first()
        means = [mean or 0.0 for mean in means]
        scales = [1 / stddev if (stddev or 0) > 1e-12 else 0.0 for stddev in stddevs]
        if not any(
            scales
        ):  # Empty input or zero variance; k-means needs two distinct points
            return cls(means, scales, centres=[[0.0] * len(RFM_COLUMNS)])
        feature_vector = array_to_vector(F.array(*cls(means, scales, [])._point()))
        training_df = customers.select(feature_vector.alias("features"))
        kmeans = KMeans(k=segments, seed=0, maxIter=50, tol=0.01).fit(training_df)
        return cls(
            means, scales, sorted(centre.tolist() for centre in kmeans.clusterCenters())
        )

    def segment(self) -> Column:
        """Return the index of the cluster centre nearest to a row's standardised features."""
        features = self._point()
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(features, centre))
                for centre in self.centres
            )
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def _point(self) -> list[Column]:
        features_with_stats = zip(_log_transform_rfm(), self.means, self.scales)
        return [(x - mean) * scale for x, mean, scale in features_with_stats]


def customer_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_time: datetime = DEFAULT_LOAD_TIME,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers with at least one purchase into segments by their RFM metrics.

    Segments are numbered by recency, most recently active first. The model is saved for later
    scoring.
    """
    customers = stage_summary(
        compute_rfm_metrics(Layers(spark, source), load_time.date())
    )
    model = SegmentModel.fit(customers, segments)
    model.save(Warehouse(spark, target).table(MODELS, "customer_segments"))
    return customers.withColumn("segment", model.segment())
