"""Product recommendations from association rules, with popular products as a fallback.

A rule A -> B means that orders containing A often contain B. A candidate's score is the total
confidence of the rules leading to it from products the customer owns. A product's confidences sum
to at most its average order size, so the minimum confidence also bounds its number of rules.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.analytics.baskets import get_basket_items, compute_pair_statistics
from starsmith.models.records import report_evaluation
from starsmith.operators.frames import union_all, union_with_label
from starsmith.operators.joins import (
    ForeignKey,
    balanced_join,
    enrich_left,
    present_in_all,
    sparse_filter_join,
)
from starsmith.operators.ordering import assign_surrogate_key
from starsmith.operators.profiling import group_counts
from starsmith.plans.layers import Layers
from starsmith.plans.warehouse import MODELS, Warehouse
from starsmith.session import run_concurrently
from starsmith.sources.schemas import PRODUCTS
from starsmith.sources.staging import prepare_join_lookup, stage, stage_summary

MIN_RULE_ORDERS = 3
MIN_RULE_CONFIDENCE = 0.05

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_number"]
_RANKS_PER_BLOCK = 4096


def _select_top_unowned(
    candidates_df: DataFrame, owned_df: DataFrame, score: Column, count: int
) -> DataFrame:
    """Aggregate candidates to a `score` and keep each customer's top `count` unowned products.

    A customer's candidates are aggregated in one partition, which emits only the top rows. To
    avoid skew, customers who own thousands of products are salted by product hash.
    """
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_number"
    )
    skewed_customers_df = stage_summary(
        group_counts(owned_df, ["customer_id"], min_count=_RANKS_PER_BLOCK + 1)
    )
    n_salts = F.coalesce(F.ceil(F.col("row_count") / _RANKS_PER_BLOCK), F.lit(1))
    combined_df = union_all(
        [candidates_df, owned_df.withColumn("is_owned", F.lit(True))]
    )
    return (
        enrich_left(
            combined_df, [ForeignKey("customer_id", skewed_customers_df, "customer_id")]
        )
        .select(
            *combined_df.columns,
            F.pmod(F.hash("product_number"), n_salts).alias("piece"),
        )
        .repartition("customer_id", "piece")
        .groupBy(*_CUSTOMER_PRODUCT_KEYS, "piece")
        .agg(score.alias("score"), F.count("is_owned").alias("owned"))
        .where(F.col("owned") == 0)
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= count)
        .select("customer_id", "position", "product_number", "score")
    )


def recommend_popular(owned_df: DataFrame, count: int) -> DataFrame:
    """Return each customer's `count` most popular unowned products, scored by number of buyers.

    For a customer who owns n products, only the top n + count ranks are needed. Ranks are
    generated in blocks, so a customer who owns most of the catalog is spread across partitions.
    """
    buyer_counts_df = group_counts(owned_df, ["product_number"], name="buyers")
    popularity_df = assign_surrogate_key(
        buyer_counts_df, "rank", [F.desc("buyers"), "product_number"]
    )
    max_rank = F.col("row_count") + count
    block_start = F.col("first")
    block_end = F.least(block_start + _RANKS_PER_BLOCK - 1, max_rank)
    ranks_df = (
        group_counts(owned_df, ["customer_id"])
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_BLOCK)))
        )
        .repartition("customer_id", "first")
        .withColumn("rank", F.explode(F.sequence(block_start, block_end)))
        .select("customer_id", "rank")
    )
    candidates_df = enrich_left(
        ranks_df, [ForeignKey("rank", popularity_df, "rank")]
    ).where(F.isnotnull("buyers"))
    return _select_top_unowned(
        candidates_df.drop("rank"), owned_df, F.max("buyers"), count
    )


def mine_association_rules(lines_df: DataFrame) -> DataFrame:
    """Return association rules from product_number to `suggested`, with their confidence."""
    rules_df = compute_pair_statistics(
        get_basket_items(lines_df), MIN_RULE_ORDERS
    ).selectExpr(
        "stack(2, product_a, product_b, confidence_ab, product_b, product_a, confidence_ba)"
        " AS (product_number, suggested, confidence)"
    )
    return rules_df.where(F.col("confidence") >= MIN_RULE_CONFIDENCE)


def recommend(
    owned_df: DataFrame, rules_df: DataFrame, popular_df: DataFrame, count: int
) -> DataFrame:
    """Rank by total rule confidence. Popular products with no rule follow, with negative scores."""
    joined_df = enrich_left(
        owned_df,
        [ForeignKey("product_number", prepare_join_lookup(rules_df), "product_number")],
    )
    candidates_df = joined_df.where(F.isnotnull("suggested")).selectExpr(
        "customer_id", "suggested AS product_number", "confidence"
    )
    score = F.coalesce(F.round(F.sum("confidence"), 9), -F.min("position"))
    return _select_top_unowned(
        union_all([candidates_df, popular_df.drop("score")]), owned_df, score, count
    )


def compute_hit_rates(
    recommendations: dict[str, DataFrame], holdout_df: DataFrame
) -> dict[str, float | None]:
    """Return, per list, the fraction of `holdout_df` customers who bought a recommended product."""
    combined_df = union_with_label(
        "list",
        {
            name: df.select(*_CUSTOMER_PRODUCT_KEYS)
            for name, df in recommendations.items()
        },
    )
    hits_df = sparse_filter_join(
        combined_df, holdout_df, _CUSTOMER_PRODUCT_KEYS, "left_semi"
    )
    customer_hits_df = (
        union_all([holdout_df.select("customer_id"), hits_df])
        .groupBy("customer_id")
        .agg(
            *(
                F.max(F.col("list").eqNullSafe(name).cast("int")).alias(name)
                for name in recommendations
            )
        )
    )
    return (
        customer_hits_df.agg(*(F.avg(name).alias(name) for name in recommendations))
        .first()
        .asDict()
    )


def recommend_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: date = date(2025, 7, 1),
    count: int = 10,
) -> DataFrame:
    """Recommend `count` products that each customer has not bought, and save the result.

    Trains only on purchases before `cutoff`. Later purchases are held out to measure the hit
    rate, which is reported alongside that of a popularity baseline.
    """
    warehouse = Warehouse(spark, target)
    layers = Layers(spark, source)
    foreign_keys = [layers.known_customer(), layers.known_product()]
    # Encode product numbers as surrogate keys, which keep the sort order and are much smaller.
    product_numbers_df = layers.silver(PRODUCTS).select("prd_key").dropna().distinct()
    codes_df = assign_surrogate_key(product_numbers_df, "code", ["prd_key"])
    lines_df = present_in_all(layers.sales_with("sls_order_dt"), foreign_keys)
    purchases_df = stage(
        enrich_left(lines_df, [ForeignKey("sls_prd_key", codes_df, "prd_key")])
        .withColumn("is_training", F.col("sls_order_dt") < cutoff)
        .select(
            "sls_ord_num",
            "sls_cust_id",
            F.col("code").alias("sls_prd_key"),
            "is_training",
        )
    )
    interactions_df = stage_summary(
        purchases_df.groupBy("sls_cust_id", "sls_prd_key")
        .agg(F.bool_or("is_training"))
        .toDF(*_CUSTOMER_PRODUCT_KEYS, "is_training")
    )
    owned_df = interactions_df.where("is_training").select(*_CUSTOMER_PRODUCT_KEYS)
    rules_df, popular_df = run_concurrently(
        spark,
        lambda: mine_association_rules(purchases_df.where("is_training")),
        lambda: stage_summary(recommend_popular(owned_df, count)),
    )
    recommendations_df = stage_summary(recommend(owned_df, rules_df, popular_df, count))
    decoded_df = enrich_left(
        recommendations_df, [ForeignKey("product_number", codes_df, "code")]
    )
    table = warehouse.table(MODELS, "product_recommendations")
    table.full_refresh(
        decoded_df.withColumn("product_number", F.col("prd_key")).drop("prd_key")
    )

    holdout_df = balanced_join(
        interactions_df.where("NOT is_training"), owned_df, ["customer_id"], "left_semi"
    )
    hit_rates = compute_hit_rates(
        {"hit_rate": recommendations_df, "popularity_hit_rate": popular_df}, holdout_df
    )
    report_evaluation(warehouse, "product_recommendations", hit_rates)
    return table.read()
