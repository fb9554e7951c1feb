"""Market basket analysis. Each order is treated as the set of its product keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from starsmith.operators.joins import balanced_join
from starsmith.operators.profiling import group_counts
from starsmith.plans.layers import Layers
from starsmith.session import run_concurrently
from starsmith.sources.schemas import ORDER_LINE_KEY, SALES
from starsmith.sources.staging import stage, stage_summary


def get_basket_items(order_lines: DataFrame) -> DataFrame:
    """Return distinct (basket, item) rows from order lines, staged for the basket operators."""
    return stage_summary(
        order_lines.select(*ORDER_LINE_KEY).dropna().distinct().toDF("basket", "item")
    )


def compute_pair_statistics(basket_items: DataFrame, min_orders: int) -> DataFrame:
    """Compute the `product_pairs` metrics from the output of `get_basket_items`."""
    pairs, item_counts, order_count = run_concurrently(
        basket_items.sparkSession,
        lambda: stage_summary(find_frequent_pairs(basket_items, min_orders)),
        lambda: stage(group_counts(basket_items, ["item"])),
        basket_items.select("basket").distinct().count,
    )
    pairs = pairs.toDF("product_a", "product_b", "pair_orders")
    joined = pairs
    for side in "ab":
        side_counts = item_counts.toDF(f"product_{side}", f"orders_{side}")
        joined = balanced_join(
            joined, side_counts, [f"product_{side}"], left_keys=pairs
        )
    pair_orders = F.col("pair_orders")
    orders_a = F.col("orders_a")
    orders_b = F.col("orders_b")
    return joined.withColumns(
        {
            "confidence_ab": pair_orders / orders_a,
            "confidence_ba": pair_orders / orders_b,
            "lift": pair_orders
            * float(order_count)
            / (orders_a.cast("double") * orders_b),
        }
    )


def product_pairs(
    spark: SparkSession, source: str, *, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, for cross-selling.

    confidence_ab is the fraction of orders containing a that also contain b. lift is the ratio of
    observed to expected co-occurrence under independence, so values near 1 only mean that both
    products are popular.
    """
    return compute_pair_statistics(
        get_basket_items(Layers(spark, source).bronze(SALES)), min_orders
    )


def frequent_product_sets(
    spark: SparkSession, source: str, *, min_orders: int = 20
) -> DataFrame:
    """Find candidate bundles: itemsets of two or more products in at least `min_orders` orders."""
    itemsets = find_frequent_itemsets(
        get_basket_items(Layers(spark, source).bronze(SALES)), min_orders
    )
    return itemsets.select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("support").alias("order_count"),
    )
