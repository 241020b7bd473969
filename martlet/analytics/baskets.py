"""Market basket analysis: product pairs, the co-purchase graph and frequent category itemsets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.frames import union_all
from martlet.operators.graph import symmetrize_edges, find_component_roots, page_rank
from martlet.operators.joins import lookup_join
from martlet.operators.pairs import find_frequent_pairs
from martlet.plans.star import Star
from martlet.storage.scratch import materialize


def _basket_items(star: Star) -> DataFrame:
    """Return the distinct (order, product) pairs as ``basket`` and ``item``."""
    items = star.items("order_id", "product_id").dropna()
    return materialize(items.toDF("basket", "item").distinct())


def bought_together(star: Star) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their ``lift``."""
    basket_items = _basket_items(star)
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    item_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items).toDF(
        "product_a", "product_b", "shared_orders"
    )
    for side in ("a", "b"):
        join_key = f"product_{side}"
        pairs = lookup_join(
            pairs, item_counts.toDF(join_key, f"orders_{side}"), [join_key]
        )
    lift = F.col("shared_orders") / F.col("orders_a") * basket_count / F.col("orders_b")
    return pairs.select(
        "product_a",
        "product_b",
        "shared_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def copurchase_groups(star: Star) -> DataFrame:
    """Assign each sold product to its connected component in the graph of repeated co-purchases."""
    basket_items = _basket_items(star)
    edges = materialize(find_frequent_pairs(basket_items))
    roots = find_component_roots(edges, "item_a", "item_b")
    products = (
        union_all(
            [
                basket_items.selectExpr("item AS node"),
                symmetrize_edges(edges, "item_a", "item_b"),
            ]
        )
        .groupBy("node")
        .agg(F.count("neighbour").alias("linked_products"))
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    non_root_counts = roots.groupBy("root").agg(F.count("*").alias("others"))
    return lookup_join(products, non_root_counts, ["root"]).select(
        F.col("node").alias("product_id"),
        F.col("root").alias("group_id"),
        (F.zeroifnull("others") + 1).alias("group_size"),
        "linked_products",
    )


def copurchase_rank(
    star: Star, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the co-purchase graph, weighting edges by shared order count."""
    edges = materialize(find_frequent_pairs(_basket_items(star)))
    ranked = page_rank(edges, "item_a", "item_b", "shared", iterations, damping)
    return ranked.toDF("product_id", "link_weight", "score")


def frequent_category_sets(
    star: Star, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the category itemsets that meet ``min_support`` and occur in at least two orders."""
    # Categories are deduplicated per basket, so basket size is bounded by the number of categories.
    baskets = materialize(
        star.items("order_id", "product_category_name")
        .dropna()
        .groupBy("order_id")
        .agg(F.collect_set("product_category_name").alias("items"))
        .drop("order_id")
    )
    basket_count = max(baskets.count(), 1)
    min_count = max(2, math.ceil(min_support * basket_count))
    # FPGrowth rounds minSupport * basket_count up, so subtract 0.5 to absorb floating-point error.
    fp_growth = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / basket_count))
    order_count = F.col("freq")
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(order_count >= min_count)
        .select(
            F.array_join(F.sort_array("items"), ",").alias("categories"),
            F.size("items").alias("set_size"),
            order_count.alias("orders"),
            (order_count / basket_count).alias("support"),
        )
    )


def query_products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-purchased product pairs and their lift."""
    return bought_together(Star.derived(spark, folder))


def query_group_copurchased_products(spark: SparkSession, folder: str) -> DataFrame:
    """Group products that are connected by repeated co-purchases."""
    return copurchase_groups(Star.derived(spark, folder))


def query_rank_copurchased_products(spark: SparkSession, folder: str) -> DataFrame:
    """Score products by co-purchase centrality to identify anchor products for cross-selling."""
    return copurchase_rank(Star.derived(spark, folder))


def query_frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return category itemsets of any size that frequently occur in the same order."""
    return frequent_category_sets(Star.derived(spark, folder))
