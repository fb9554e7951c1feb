"""Exact frequent pair and itemset mining for baskets of any size.

The input is a table of distinct (basket, item) rows. Regular baskets enumerate all their pairs;
their size is bounded, so this takes constant work per row. Oversized baskets are never collected
into one array, and their pairs are only generated if they could reach the minimum support (prefix
filtering):

A pair that occurs in s baskets must occur in one that is not among the s - 1 largest baskets of
either item. Each item therefore defers its s - 1 largest oversized baskets, candidate pairs are
generated from the remaining rows, and the deferred baskets are probed for those candidates only.
No frequent pair is missed, and a single order containing the whole catalogue adds no candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsmith.operators.frames import union_all
from starsmith.operators.joins import balanced_join, sparse_filter_join
from starsmith.operators.profiling import group_counts
from starsmith.sources.staging import stage, stage_summary

MAX_REGULAR_BASKET_ITEMS = 256


def _find_oversized_baskets(basket_items: DataFrame, max_size: int) -> DataFrame | None:
    """Return the baskets larger than `max_size` with their size, or None if there are none."""
    sizes = stage(
        group_counts(basket_items, ["basket"], min_count=max_size + 1, name="size")
    )
    return None if sizes.isEmpty() else sizes


def _collect_distinct_baskets(basket_items: DataFrame) -> DataFrame:
    """Collect regular baskets into sorted item arrays, merging duplicates and summing weights."""
    return (
        basket_items.groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .where(F.size("items") > 1)
        .groupBy("items")
        .agg(F.min("basket").alias("basket"), F.sum("weight").alias("weight"))
    )


def _ordinary_pairs(baskets: DataFrame) -> DataFrame:
    """Generate the item pairs within each basket returned by `_collect_distinct_baskets`."""
    exploded = baskets.select("*", F.posexplode("items").alias("at", "a"))
    later_items = F.slice("items", F.col("at") + 2, F.size("items"))
    return exploded.select("basket", "weight", "a", F.explode(later_items).alias("b"))


def _generate_tiled_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs within oversized baskets, tiled so each task pairs two blocks at a time."""
    num_blocks = F.ceil(F.col("size") / block_size)
    blocks = basket_items.groupBy(
        "basket",
        num_blocks.alias("blocks"),
        F.pmod(F.xxhash64("item"), num_blocks).alias("block"),
    ).agg(F.collect_list("item").alias("items"))
    tiles = blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    left = tiles.selectExpr("basket", "block AS x", "partner AS y", "items AS firsts")
    right = tiles.selectExpr("basket", "partner AS x", "block AS y", "items AS seconds")
    return (
        left.hint("merge")
        .join(right, ["basket", "x", "y"])
        .select("basket", F.explode("firsts").alias("a"), "seconds")
        .select("basket", "a", F.explode("seconds").alias("b"))
        .where(F.col("a") < F.col("b"))
    )


def _find_deferred_occurrences(
    pairs: DataFrame, item_col: str, deferred: DataFrame, partners: DataFrame
) -> DataFrame:
    """Find occurrences of `pairs` in the baskets deferred for their `item_col` ("a" or "b")."""
    partner_col = "b" if item_col == "a" else "a"
    probes = balanced_join(
        pairs, deferred.selectExpr("basket", f"item AS {item_col}"), [item_col]
    )
    partner_items = partners.selectExpr("basket", f"item AS {partner_col}")
    return balanced_join(probes, partner_items, ["basket", partner_col], "left_semi")


def _find_pair_occurrences(
    basket_items: DataFrame,
    oversized: DataFrame | None,
    min_support: int,
    max_size: int,
) -> DataFrame:
    """Return (basket, weight, a, b) rows with a < b, complete for pairs that meet `min_support`.

    Oversized baskets are never merged, so their weight is always 1.
    """
    if oversized is None:
        return _ordinary_pairs(_collect_distinct_baskets(basket_items))

    oversized_items = stage(balanced_join(basket_items, oversized, ["basket"]))
    size_desc_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked = oversized_items.withColumn("rank", F.row_number().over(size_desc_window))
    deferred = stage(ranked.where(F.col("rank") < min_support))
    remaining = oversized_items.join(deferred, ["basket", "item"], "left_anti")

    regular = _collect_distinct_baskets(
        balanced_join(basket_items, oversized, ["basket"], "left_anti")
    )
    occurrences = stage(
        union_all(
            [_ordinary_pairs(regular), _generate_tiled_pairs(remaining, max_size)]
        )
    )
    candidates = stage(occurrences.select("a", "b").distinct())
    deferred_a = _find_deferred_occurrences(
        candidates, "a", deferred, partners=oversized_items
    )
    deferred_b_only = _find_deferred_occurrences(
        candidates, "b", deferred, partners=remaining
    )
    return union_all([occurrences, deferred_a, deferred_b_only]).fillna({"weight": 1})


def _filter_by_support(
    occurrences: DataFrame, keys: list[str], min_support: int
) -> DataFrame:
    supports = occurrences.groupBy(*keys).agg(F.sum("weight").alias("support"))
    return supports.where(F.col("support") >= min_support)


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    max_regular_size: int = MAX_REGULAR_BASKET_ITEMS,
) -> DataFrame:
    """Return the item pairs a < b that occur in at least `min_support` baskets, with their support.

    `basket_items` is read several times and should be staged.
    """
    oversized = _find_oversized_baskets(basket_items, max_regular_size)
    basket_items = basket_items.withColumn("weight", F.lit(1))
    occurrences = _find_pair_occurrences(
        basket_items, oversized, min_support, max_regular_size
    )
    return _filter_by_support(occurrences, ["a", "b"], min_support)


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_regular_size: int = MAX_REGULAR_BASKET_ITEMS,
) -> DataFrame:
    """Return the sorted items and support of each itemset of size 2+ that meets `min_support`.

    Each level reduces to pair mining. A (k + 1)-itemset is a pair of frequent k-itemsets that
    differ only in their last item, so the k-itemsets become the items and each (basket, common
    prefix) becomes a basket. Infrequent items are pruned first, as no frequent itemset can contain
    them. `basket_items` is read several times and should be staged.
    """
    levels = []
    frequent_items = group_counts(basket_items, ["item"], min_count=min_support)
    basket_items = stage(
        balanced_join(basket_items, frequent_items, ["item"], "left_semi")
    )
    basket_items = basket_items.withColumns(
        {"item": F.array("item"), "weight": F.lit(1)}
    )
    oversized = _find_oversized_baskets(basket_items, max_regular_size)
    while True:
        if oversized is None:
            # The pairs are read twice. Stage the baskets, which are far smaller than their pairs.
            pairs = _ordinary_pairs(
                stage_summary(_collect_distinct_baskets(basket_items))
            )
        else:
            pairs = _find_pair_occurrences(
                basket_items, oversized, min_support, max_regular_size
            )
        candidates = pairs.select(
            F.struct("basket", F.element_at("a", -1).alias("after")).alias("basket"),
            F.array_append("a", F.element_at("b", -1)).alias("item"),
            "weight",
        )
        # Most itemsets occur once, so prune them by counting their much shorter hashes. A collision
        # can only overcount, and the remaining candidates are then counted exactly.
        hashed = candidates.withColumn("hash", F.hash("item"))
        frequent_hashes = stage_summary(
            _filter_by_support(hashed, ["hash"], min_support)
        )
        candidates = stage(
            sparse_filter_join(hashed, frequent_hashes, ["hash"], "left_semi").drop(
                "hash"
            )
        )
        frequent_itemsets = stage_summary(
            _filter_by_support(candidates, ["item"], min_support)
        )
        levels.append(frequent_itemsets)
        if frequent_itemsets.count() <= len(levels) + 1:
            # A frequent (k + 1)-itemset needs k + 1 frequent k-subsets, and there are too few.
            return union_all(levels).withColumnRenamed("item", "items")
        basket_items = stage(
            balanced_join(candidates, frequent_itemsets, ["item"], "left_semi")
        )
        if oversized is not None:
            oversized = _find_oversized_baskets(basket_items, max_regular_size)
