"""Product recommendations based on a buyer's purchase history.

The model combines association rules with popularity. A rule's confidence is the fraction of a
product's repeat co-purchases that involve the target product, and a product's popularity is its
share of all purchases. A product's score for a buyer is the mean confidence of the rules from the
buyer's products to that product, plus its popularity.

A product with no matching rule is scored by popularity alone. A buyer's exact top-k products are
therefore among their rule targets and the most popular products they do not own, which avoids
scoring every product for every buyer.

A best seller has many buyers and many rules, and joining them all would produce buyers x rules
rows. Long rule lists are therefore sorted by ``appeal`` (confidence plus popularity) and truncated
to a given depth, and the resulting candidates are scored exactly. The first excluded rule gives an
upper bound on the score of every other product. Only buyers whose bound exceeds their k-th score
are rescored at a greater depth. This is the threshold algorithm of Fagin, Lotem and Naor, "Optimal
Aggregation Algorithms for Middleware" (2001).
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.columns import all_not_null
from martlet.functions.numbers import ratio
from martlet.models.quality import publish_quality_report
from martlet.operators.frames import union_all
from martlet.operators.graph import symmetrize_edges
from martlet.operators.joins import (
    semi_join,
    lookup_join,
    apply_bloom_filter,
    split_by_bloom_filter,
)
from martlet.operators.ordered import with_running_totals, slice_by_range
from martlet.operators.pairs import find_frequent_pairs
from martlet.plans.star import Star
from martlet.session import run_concurrently
from martlet.sources.catalog import PURCHASED
from martlet.storage.files import HIGH_COMPRESSION_CODEC
from martlet.storage.scratch import materialize
from martlet.storage.warehouse import Warehouse

RECOMMENDATIONS_TABLE = "recommendations"
DEFAULT_CUTOFF = date(2023, 10, 1)

# Pseudo-count added to the denominator to shrink the confidence of low-support rules.
CONFIDENCE_PRIOR = 10

# Initial rule depth per requested recommendation, and the depth multiplier for each later round.
FIRST_DEPTH_FACTOR, _DEEPENING = 3, 8

_RANKS_PER_ROW = 1_024
# Number of top-ranked products to broadcast. Most candidates are among the most popular products.
BROADCAST_RANKS = 100_000
# A buyer's candidates are split across tasks, with about this many popular products per task.
_POPULAR_PER_TASK = 64

_materialize_compressed = partial(materialize, codec=HIGH_COMPRESSION_CODEC)


def recommend_products(
    star: Star, warehouse: Warehouse, cutoff: date = DEFAULT_CUTOFF, length: int = 10
) -> DataFrame:
    """Publish each buyer's top ``length`` unpurchased products, using purchases before ``cutoff``.

    The quality report counts the buyers who later bought a recommended product, for both the model
    and a popularity baseline.
    """
    purchases = _materialize_compressed(
        star.items("customer_unique_id", "order_id", "product_id", PURCHASED)
        .dropna()
        .withColumn(PURCHASED, F.to_date(PURCHASED) < cutoff)
        .toDF("buyer", "basket", "item", "is_history")
        .distinct()
    )
    history = purchases.filter("is_history")
    holdout = purchases.filter("NOT is_history")
    buyer_items = history.select("buyer", "item").distinct()
    rules, popularity = run_concurrently(
        warehouse.spark,
        (
            partial(_build_association_rules, history),
            partial(_rank_by_popularity, buyer_items),
        ),
    )
    # Identify products by rank from here on, since it is much more compact than the product ID.
    ranks = popularity.select("item", "rank")
    owned = _materialize_compressed(
        lookup_join(buyer_items, ranks, ["item"]).drop("item")
    )
    rules = lookup_join(
        lookup_join(rules, ranks, ["item"]),
        ranks.toDF("target", "target_rank"),
        ["target"],
    )

    def write_recommendations() -> DataFrame:
        top_k = recommend_by_rules(
            owned, popularity, rules.drop("item", "target"), length
        )
        columns = ("customer_unique_id", "position", "product_id", "score")
        return txn.replace(RECOMMENDATIONS_TABLE, top_k.toDF(*columns))

    def recommend_by_popularity() -> DataFrame:
        returning_buyer_items = semi_join(
            apply_bloom_filter(owned, holdout, ["buyer"]), holdout, ["buyer"]
        )
        buyers = returning_buyer_items.groupBy("buyer").agg(
            (F.count("*") + length).alias("n_popular")
        )
        candidates = _materialize_compressed(
            _generate_candidates(
                lookup_join(returning_buyer_items, buyers, ["buyer"]), buyers
            )
        )
        return _select_top_candidates(candidates, popularity, length)

    with warehouse.transaction() as txn:
        recommendations, baseline = run_concurrently(
            warehouse.spark, [write_recommendations, recommend_by_popularity]
        )
        report = _build_hit_rate_report(
            recommendations.toDF(*baseline.columns), baseline, holdout
        )
        publish_quality_report(txn, RECOMMENDATIONS_TABLE, report)
    return recommendations


def _build_association_rules(history: DataFrame) -> DataFrame:
    """Build rules from ``item`` to ``target``, each with a ``confidence``.

    A pair's first co-purchase is not counted, since it may be due to chance.
    """
    pairs = _materialize_compressed(
        find_frequent_pairs(history.select("basket", "item"))
    )
    edges = symmetrize_edges(pairs, "item_a", "item_b").selectExpr(
        "node AS item", "neighbour AS target", "shared - 1 AS repeats"
    )
    totals = edges.groupBy("item").agg(
        (F.sum("repeats") + CONFIDENCE_PRIOR).alias("total")
    )
    confidence = ratio("repeats", "total").alias("confidence")
    return lookup_join(edges, totals, ["item"]).select("item", "target", confidence)


def _rank_by_popularity(owned: DataFrame) -> DataFrame:
    """Return each product's ``rank`` by distinct buyers and ``share`` of buyer-product pairs."""
    order_by = [F.desc("buyers"), "item"]
    products = owned.groupBy("item").agg(
        F.count("*").alias("buyers"), F.lit(1).alias("products")
    )
    ranked = with_running_totals(
        slice_by_range(products, *order_by), [], order_by, "buyers", "products"
    )
    return _materialize_compressed(
        ranked.selectExpr(
            "item", "running_products AS rank", "buyers / total_buyers AS share"
        )
    )


def recommend_by_rules(
    owned: DataFrame, popularity: DataFrame, rules: DataFrame, length: int
) -> DataFrame:
    """Return the ``position``, ``item`` and ``score`` of each buyer's top unpurchased products.

    ``owned`` holds ``buyer`` and product ``rank`` pairs, ``popularity`` maps a rank to its ``item``
    and ``share``, and ``rules`` maps a ``rank`` to a ``target_rank`` with a ``confidence``.
    """
    shares = popularity.selectExpr("rank AS target_rank", "share")
    order_by = [F.desc("appeal"), "target_rank"]
    rules = lookup_join(rules, shares, ["target_rank"]).selectExpr(
        "rank",
        "target_rank",
        "confidence",
        "confidence + share AS appeal",
        "1 AS rules",
    )
    rules = _materialize_compressed(
        with_running_totals(
            slice_by_range(rules, "rank", *order_by), ["rank"], order_by, "rules"
        )
    )

    results, depth = [], FIRST_DEPTH_FACTOR * length
    while True:
        top_k, unresolved_buyers = _best_to_depth(
            owned, popularity, rules, length, depth
        )
        if unresolved_buyers.isEmpty():
            return union_all([*results, top_k])
        results.append(lookup_join(top_k, unresolved_buyers, ["buyer"], "left_anti"))
        owned = _materialize_compressed(semi_join(owned, unresolved_buyers, ["buyer"]))
        depth = depth * _DEEPENING


def _best_to_depth(
    owned: DataFrame, popularity: DataFrame, rules: DataFrame, length: int, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return the top products from rules up to ``depth``, and the buyers needing a deeper pass."""
    rule_position = F.col("running_rules")
    is_truncated = F.col("is_cut")
    # An owned product's contribution to a non-candidate's score is bounded by its first excluded
    # rule or, if no rule applies, by the next popularity share.
    next_share = (
        popularity.filter(F.col("rank") == depth + 1)
        .agg(F.zeroifnull(F.max("share")))
        .first()[0]
    )
    first_excluded_rules = rules.filter(rule_position == depth + 1).select(
        "rank", "appeal", "total_rules"
    )
    buyer_items = lookup_join(owned, first_excluded_rules, ["rank"])
    # Skip truncation if a buyer owns so much that exact scoring costs more than joining all rules.
    should_truncate = F.sum("total_rules") > F.count("appeal") * F.count("*") * depth
    buyers = _materialize_compressed(
        buyer_items.groupBy("buyer").agg(
            F.count("*").alias("owns"),
            F.when(
                should_truncate, F.avg(F.greatest("appeal", F.lit(next_share)))
            ).alias("bound"),
            F.greatest(F.count("*") + length, F.when(should_truncate, depth)).alias(
                "n_popular"
            ),
        )
    )
    buyer_items = lookup_join(buyer_items, buyers, ["buyer"]).select(
        "buyer",
        "rank",
        "owns",
        "n_popular",
        all_not_null("appeal", "bound").alias("is_cut"),
    )
    truncated_items = buyer_items.filter(is_truncated)

    def apply_rules(
        antecedents: DataFrame, rule_subset: DataFrame, join_key: list[str]
    ) -> DataFrame:
        matches = lookup_join(antecedents, rule_subset, join_key, "inner")
        affinity = "confidence / owns AS affinity"
        return matches.selectExpr("buyer", "n_popular", "target_rank AS rank", affinity)

    rule_targets = apply_rules(
        truncated_items, rules.filter(rule_position <= depth), ["rank"]
    ).drop("affinity")
    candidates = _materialize_compressed(
        _generate_candidates(
            buyer_items,
            buyers,
            apply_rules(buyer_items.filter(~is_truncated), rules, ["rank"]),
            rule_targets,
        )
    )
    # Only buyers with truncated rules have candidates whose affinity is still incomplete.
    truncated_buyers = buyers.filter(F.isnotnull("bound"))
    partially_scored, fully_scored = split_by_bloom_filter(
        candidates, truncated_buyers, ["buyer"]
    )
    pairs = lookup_join(
        partially_scored.selectExpr("buyer", "rank AS target_rank"),
        truncated_items,
        ["buyer"],
        "inner",
    )
    rescored = (
        union_all(
            [partially_scored, apply_rules(pairs, rules, ["rank", "target_rank"])]
        )
        .groupBy("buyer", "rank")
        .agg(F.sum("affinity").alias("affinity"))
    )
    top_k = _select_top_candidates(
        fully_scored.unionByName(rescored), popularity, length
    )
    kth_best = top_k.filter(F.col("position") == length)
    kth_best = apply_bloom_filter(kth_best, truncated_buyers, ["buyer"])
    unresolved_buyers = truncated_buyers.join(kth_best, "buyer", "left").filter(
        F.col("bound") > F.zeroifnull("score")
    )
    return top_k, _materialize_compressed(unresolved_buyers.select("buyer"))


def _generate_candidates(
    owned: DataFrame, buyers: DataFrame, *rule_matches: DataFrame
) -> DataFrame:
    """Return each buyer's candidate products with their ``affinity``, excluding owned products.

    Candidates come from ``rule_matches`` and the buyer's ``n_popular`` most popular products.
    Popular ranks are generated in chunks, so a reseller's long list is never held in a single row.
    Every input must include the buyer's ``n_popular``. A typical buyer's candidates share one
    partition, so the later ranking shuffles only the top rows.
    """
    n_popular = F.col("n_popular")
    first_rank = F.col("first_rank")
    popular = buyers.withColumn(
        "first_rank", F.explode(F.sequence(F.lit(1), n_popular, F.lit(_RANKS_PER_ROW)))
    ).select(
        "buyer",
        n_popular,
        F.explode(
            F.sequence(
                first_rank, F.least(first_rank + (_RANKS_PER_ROW - 1), n_popular)
            )
        ).alias("rank"),
        F.lit(0.0).alias("affinity"),
    )
    salt = F.pmod("rank", F.ceil(n_popular / _POPULAR_PER_TASK)).alias("part")
    return (
        union_all([owned.withColumn("is_owned", F.lit(True)), popular, *rule_matches])
        .select("buyer", salt, "rank", "affinity", "is_owned")
        .repartition("buyer", "part")
        .groupBy("buyer", "part", "rank")
        .agg(
            F.zeroifnull(F.sum("affinity")).alias("affinity"),
            F.count("is_owned").alias("owned"),
        )
        .filter("owned = 0")
        .drop("owned", "part")
        .sortWithinPartitions("buyer", "rank")
    )


def _select_top_candidates(
    candidates: DataFrame, popularity: DataFrame, length: int
) -> DataFrame:
    ranking_window = Window.partitionBy("buyer").orderBy(F.desc("score"), "rank")
    top_k = _materialize_compressed(
        _join_on_rank(candidates, popularity.select("rank", "share"))
        .withColumn("score", F.col("affinity") + F.col("share"))
        .select(
            "buyer",
            F.row_number().over(ranking_window).alias("position"),
            "rank",
            "score",
        )
        .filter(F.col("position") <= length)
    )
    top_items = _join_on_rank(top_k, popularity.select("rank", "item"))
    return top_items.select("buyer", "position", "item", "score")


def _join_on_rank(df: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join on rank, reading ``df`` twice to shuffle only the less popular products."""
    is_popular = F.col("rank") <= BROADCAST_RANKS
    popular = df.filter(is_popular).join(
        F.broadcast(products.filter(is_popular)), "rank"
    )
    long_tail = lookup_join(
        df.filter(~is_popular), products.filter(~is_popular), ["rank"], "inner"
    )
    return popular.unionByName(long_tail)


def _build_hit_rate_report(
    recommendations: DataFrame, baseline: DataFrame, holdout: DataFrame
) -> DataFrame:
    all_recommendations = union_all(
        df.withColumn("by_model", F.lit(df is recommendations))
        for df in (recommendations, baseline)
    )
    by_model = F.col("by_model")
    join_key = ["buyer", "item"]
    return (
        semi_join(
            apply_bloom_filter(all_recommendations, holdout, join_key),
            holdout,
            join_key,
        )
        .select("buyer", by_model)
        .distinct()
        .agg(
            F.count_if(by_model).alias("hits"),
            F.count_if(~by_model).alias("baseline_hits"),
        )
    )


def query_recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten unpurchased products for each buyer, ranked by score."""
    return recommend_products(Star.derived(spark, folder), Warehouse.temporary(spark))
