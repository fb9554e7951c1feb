"""Naive Bayes classification of product categories from name, cost and product line."""

import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.models.records import report_evaluation
from starsmith.plans.gold import DIM_PRODUCTS
from starsmith.plans.layers import Layers
from starsmith.plans.warehouse import MODELS, Warehouse
from starsmith.sources.tables import Table

# Feature hashing keeps the model size fixed regardless of the vocabulary size.
NUM_FEATURE_BUCKETS = 1 << 15


def _with_feature_tokens(products_df: DataFrame) -> DataFrame:
    """Add feature tokens for all words in the name, the product line and the log2 cost bucket."""
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    line_token = F.concat(F.lit("line:"), "product_line")
    cost_token = F.concat(F.lit("cost:"), F.floor(F.log2("cost")))
    tokens = F.concat(
        F.coalesce(words, F.array()), F.array_compact(F.array(line_token, cost_token))
    )
    return products_df.withColumn("clues", F.array_distinct(tokens))


class CategoryModel:
    """A category classifier for rows with product_name, cost and product_line."""

    def __init__(self, stages: PipelineModel):
        self._stages = stages

    @classmethod
    def fit(cls, products_df: DataFrame) -> "CategoryModel":
        """Train the classifier. Requires at least one product with a non-null category."""
        label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(
            products_df
        )
        stages = [
            HashingTF(
                inputCol="clues", outputCol="features", numFeatures=NUM_FEATURE_BUCKETS
            ),
            NaiveBayes(smoothing=0.1),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=label_indexer.labels,
            ),
        ]
        return cls(
            Pipeline(stages=stages).fit(
                label_indexer.transform(_with_feature_tokens(products_df))
            )
        )

    @classmethod
    def load(cls, table: Table) -> "CategoryModel":
        """Load the most recently saved model."""
        return cls(PipelineModel.load(f"{table.path}/{table.marks()['model']}"))

    def save(self, table: Table) -> None:
        """Save the model to a new folder under the table, then mark it as the current version."""
        folder = f"model_{uuid.uuid4().hex}"
        self._stages.save(f"{table.path}/{folder}")
        table.set_marks({"model": folder})

    def predict(self, products_df: DataFrame) -> DataFrame:
        """Add the predicted_category column."""
        predictions_df = self._stages.transform(_with_feature_tokens(products_df))
        return predictions_df.select(*products_df.columns, "predicted_category")


def predict_missing_category(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict a category for every current product, mainly to fill gaps in the category lookup.

    Products without a category get the role 'unlabelled'. The rest are 'train' if they started
    before `cutoff` and 'test' otherwise. Saves the model and reports its test accuracy.
    """
    warehouse = Warehouse(spark, target)
    role = (
        F.when(F.isnull("category"), "unlabelled")
        .when(F.col("start_date") >= cutoff, "test")
        .otherwise("train")
    )
    products_df = Layers(spark, source).dimension(DIM_PRODUCTS).withColumn("role", role)
    train_df = products_df.where(F.col("role") == "train")
    if train_df.isEmpty():
        predictions_df = products_df.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    else:
        model = CategoryModel.fit(train_df)
        model.save(warehouse.table(MODELS, "product_category"))
        predictions_df = model.predict(products_df)

    is_correct = (F.col("predicted_category") == F.col("category")).cast("int")
    metrics_df = predictions_df.where(F.col("role") == "test").agg(
        F.avg(is_correct).alias("accuracy")
    )
    report_evaluation(warehouse, "product_category", metrics_df.first().asDict())
    return predictions_df.select(
        "product_key", "product_number", "category", "role", "predicted_category"
    )
