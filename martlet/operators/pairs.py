"""Exact co-occurrence counts for item pairs that share at least two baskets of any size.

Pair generation is quadratic in basket size, so large baskets get two optimizations:

* A pair that shares two baskets shares at least one that is not the largest basket of either item.
  Each item is therefore excluded from its largest basket, its *anchor*, and the pairs found
  elsewhere are checked against the anchors afterwards. The largest basket overall generates no
  pairs. This is the prefix filter of Chaudhuri, Ganti and Kaushik, "A Primitive Operator for
  Similarity Joins" (2006).
* The remaining items of a large basket are hashed into blocks, and each pair of blocks is processed
  as a separate group, so that no task holds a whole basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.joins import lookup_join
from martlet.storage.scratch import materialize

BLOCK_SIZE = 128


def find_frequent_pairs(
    basket_items: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` in two or more baskets, with their ``shared`` count.

    ``basket_items`` must hold distinct, non-null ``basket`` and ``item`` pairs, and is read several
    times.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = basket_sizes.filter(F.col("size") > block_size)
    if large_baskets.isEmpty():
        pair_counts = _count_pairs(basket_items.withColumn("blocks", F.lit(1)))
    else:
        pair_counts = _count_pairs_with_anchors(
            basket_items, materialize(large_baskets), block_size
        )
    return pair_counts.filter("shared >= 2")


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    """Count item pairs, splitting each basket into the number of blocks given by ``blocks``."""
    item = F.col("item")
    in_low_block = F.col("block") == F.col("low")
    block_pairs = (
        basket_items.withColumn("block", F.pmod(F.xxhash64(item), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("basket", "low", "high")
        .agg(
            F.collect_list(F.when(in_low_block, item)).alias("lows"),
            F.collect_list(F.when(~in_low_block, item)).alias("highs"),
        )
    )
    # Within a single block, pair each item only with the items before it.
    paired_items = F.expr("IF(low = high, slice(lows, 1, place), highs)")
    return (
        block_pairs.select("*", F.posexplode("lows").alias("place", "one"))
        .select("one", F.explode(paired_items).alias("other"))
        .groupBy(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
        .agg(F.count("*").alias("shared"))
    )


def _count_pairs_with_anchors(
    basket_items: DataFrame, large_baskets: DataFrame, block_size: int
) -> DataFrame:
    small_basket_items = lookup_join(
        basket_items, large_baskets, ["basket"], "left_anti"
    ).withColumn("blocks", F.lit(1))
    large_basket_items = lookup_join(basket_items, large_baskets, ["basket"], "inner")
    anchors = materialize(
        large_basket_items.groupBy("item").agg(
            F.max(F.struct("size", "basket")).alias("anchor")
        )
    )
    non_anchor_items = materialize(
        lookup_join(large_basket_items, anchors, ["item"])
        .filter("basket != anchor.basket")
        .select("basket", "item")
    )
    block_counts = non_anchor_items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    pair_counts = _count_pairs(
        small_basket_items.unionByName(
            lookup_join(non_anchor_items, block_counts, ["basket"])
        )
    )
    return _add_missed_basket(pair_counts, anchors, large_basket_items)


def _add_missed_basket(
    pair_counts: DataFrame, anchors: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add back the co-occurrences skipped by the prefix filter.

    The only basket that can be missing from a pair's count is the smaller of its two anchors.
    """
    for side in ("a", "b"):
        pair_counts = lookup_join(
            pair_counts,
            anchors.toDF(f"item_{side}", f"anchor_{side}"),
            [f"item_{side}"],
        )
    candidates = pair_counts.selectExpr(
        "item_a",
        "item_b",
        "shared",
        "IF(anchor_a <= anchor_b, anchor_a, anchor_b).basket AS basket",
        "IF(anchor_a <= anchor_b, item_b, item_a) AS item",
    )
    memberships = large_basket_items.select("basket", "item", F.lit(1).alias("held"))
    return lookup_join(candidates, memberships, ["basket", "item"]).select(
        "item_a", "item_b", (F.col("shared") + F.zeroifnull("held")).alias("shared")
    )
