"""Iterative algorithms on undirected graphs given as a DataFrame of edges.

No step collects a node's neighbours in one task, so a high-degree node is spread across tasks like
any hot key. Iterations are checkpointed to shared scratch storage to truncate lineage and survive
executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.joins import lookup_join
from martlet.storage.scratch import delete_materialized, materialize

_CHECKPOINT_INTERVAL = 5


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions, as ``node`` and ``neighbour`` columns."""
    directed_edges = (
        F.struct(F.col(start).alias("node"), F.col(end).alias("neighbour"))
        for start, end in ((src_col, dst_col), (dst_col, src_col))
    )
    return edges.select(F.inline(F.array(*directed_edges)), "*").drop(src_col, dst_col)


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which collapse a path of any length in logarithmically many steps.
    """
    current_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    current_edges = materialize(current_edges.filter("high != low").distinct())
    while not _is_forest_of_stars(current_edges):
        previous_edges = current_edges
        current_edges = materialize(_small_star(_large_star(current_edges)))
        delete_materialized(previous_edges)
    return current_edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges).toDF("low", "lowest"), ["low"]
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        symmetrize_edges(edges, "high", "low")
        .groupBy("node")
        .agg(
            F.bool_or(F.col("neighbour") < F.col("node")).alias("is_leaf"),
            F.count("*").alias("degree"),
        )
    )
    return node_stats.filter("is_leaf AND degree > 1").isEmpty()


def page_rank(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    weight_col: str,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` and ``strength`` (weighted degree) of each ``node``.

    ``edges`` must list each edge once with a positive weight, and is read several times. Only nodes
    with an edge are returned, and their scores sum to 1.
    """
    directed_edges = symmetrize_edges(
        edges.select(src_col, dst_col, weight_col), src_col, dst_col
    )
    strength = F.sum(weight_col).alias("strength")
    nodes = materialize(directed_edges.groupBy("node").agg(strength))
    uniform_score = 1 / max(nodes.count(), 1)

    dst_node = F.col("neighbour").alias("node")
    incoming_score = F.sum(F.col("score") * F.col(weight_col) / F.col("strength"))
    new_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )
    ranks = nodes.withColumn("score", F.lit(uniform_score))
    checkpoints = []
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
            delete_materialized(*checkpoints)
            checkpoints = [ranks]
        ranks = (
            lookup_join(directed_edges, ranks, ["node"], "inner")
            .groupBy(dst_node)
            .agg(strength, new_score)
        )
    return ranks
