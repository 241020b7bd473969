"""Connected components of similar pairs within buckets, without enumerating all pairs.

A bucket of near-duplicates may hold a large fraction of the corpus. Its members are first compared
with a few pivots, which merges nearly all of them into one component in linear time. Members of the
same component need no further comparison, so only the *outsiders* (members outside their bucket's
largest component) are then compared with the rest. The result matches an all-pairs comparison.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.arrays import run_offsets, rebatch_by_group
from martlet.llm.corpus import DOC_KEY_TYPE, staged, filter_duplicate_keys
from martlet.operators.graph import find_component_roots
from martlet.operators.joins import lookup_join

# Takes a member's index and candidate indices, and returns a mask of the similar candidates.
Matcher = Callable[[int, np.ndarray], np.ndarray]

_PIVOTS = 8


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node if it is not in ``roots``."""
    return lookup_join(df, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )


def find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple components, with ``root`` and ``is_outsider``."""
    members_with_roots = with_roots(members, roots)
    largest_components = (
        members_with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    return (
        lookup_join(members_with_roots, largest_components, ["bucket"], "inner")
        .withColumn("is_outsider", F.col("root") != F.col("largest"))
        .drop("largest", "parts")
    )


def merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``roots`` updated with materialized ``edges``, whose two columns are current roots."""
    if edges.isEmpty():
        return roots
    root_mapping = find_component_roots(edges, *edges.columns)
    remapped = lookup_join(roots, root_mapping.toDF("root", "new_root"), ["root"])
    return staged(
        root_mapping.union(remapped.select("node", F.coalesce("new_root", "root")))
    )


def find_roots_blockwise(
    members: DataFrame,
    payloads: DataFrame,
    matcher_factory: Callable[[pa.Array], Matcher],
    block_weight: int,
) -> DataFrame:
    """Map each ``node`` to its ``root``: the smallest node reachable via similar same-bucket pairs.

    ``members`` has a ``bucket``, a document key ``node`` and its ``weight``. ``payloads`` has each
    node's ``payload``, from which ``matcher_factory`` builds a matcher. Buckets are split into
    blocks of about ``block_weight``, and no task compares more than two blocks at a time.
    """

    def find_edges(cells: DataFrame) -> DataFrame:
        cell_payloads = lookup_join(cells, payloads, ["node"], "inner").select(
            "cell", "root", "payload"
        )
        return (
            cell_payloads.repartitionByRange("cell")
            .sortWithinPartitions("cell", "root")
            .mapInArrow(
                lambda batches: _spanning_edges(batches, matcher_factory),
                f"node {DOC_KEY_TYPE}, root {DOC_KEY_TYPE}",
            )
        )

    node_hash = F.xxhash64("node")
    n_blocks = F.col("blocks")
    n_blocks_agg = _num_blocks(F.col("weight"), block_weight)
    members = staged(
        filter_duplicate_keys(members, "bucket", n_blocks_agg.alias("blocks"))
    )
    is_pivot = F.pmod(F.hash("node"), "size") < _PIVOTS
    pivot_blocks = F.when(is_pivot, F.sequence(F.lit(0), n_blocks - 1))
    initial_cells = members.withColumn(
        "block", F.explode(pivot_blocks.otherwise(F.array(F.pmod(node_hash, n_blocks))))
    ).select(
        "node", F.col("node").alias("root"), F.xxhash64("bucket", "block").alias("cell")
    )
    roots = find_component_roots(find_edges(initial_cells), "node", "root")
    if members.filter(n_blocks > 1).isEmpty():
        return roots

    unresolved = staged(find_unresolved_members(members.filter(n_blocks > 1), roots))
    outsider_cells = assign_outsider_cells(unresolved, block_weight).select(
        "node", "root", "cell"
    )
    return merge_components(roots, staged(find_edges(outsider_cells)))


def assign_outsider_cells(unresolved: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member once for every ``cell`` (block pair) in which it is compared.

    ``unresolved`` is the materialized output of ``find_unresolved_members``, with a ``weight``.
    Outsiders are assigned the first blocks, and each of these is paired with every block. Each row
    has its own ``block`` number, and that of the cell's other block as ``partner``.
    """
    node_hash = F.xxhash64("node")
    weight = F.col("weight")
    is_outsider = F.col("is_outsider")
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    block_counts = unresolved.groupBy("bucket").agg(
        _num_blocks(F.when(is_outsider, weight), block_weight).alias("outer"),
        _num_blocks(F.when(~is_outsider, weight), block_weight).alias("inner"),
    )
    block = F.when(is_outsider, F.pmod(node_hash, n_outer)).otherwise(
        n_outer + F.pmod(node_hash, n_inner)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_outsider, n_outer + n_inner).otherwise(n_outer) - 1
    )
    cell = F.xxhash64("bucket", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        lookup_join(unresolved, block_counts, ["bucket"], "inner")
        .withColumn("partner", F.explode(partner_blocks))
        .withColumns({"block": block, "cell": cell})
    )


def _num_blocks(weight: Column, block_weight: int) -> Column:
    return F.ceil(F.sum(weight) / block_weight)


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], matcher_factory: Callable[[pa.Array], Matcher]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each root to the smallest root it is connected to within its cell."""
    for batch in rebatch_by_group(batches, "cell"):
        roots, payloads = batch["root"], batch["payload"]
        is_new_root = np.zeros(len(batch) + 1, bool)
        for column in (batch["cell"], *roots.flatten()):
            is_new_root[run_offsets(column.to_numpy())] = True
        initial_labels = np.cumsum(is_new_root[:-1])
        indices = np.arange(len(batch))

        root_indices = indices.copy()
        for start, end in pairwise(run_offsets(batch["cell"].to_numpy()).tolist()):
            matcher = matcher_factory(payloads[start:end])
            root_indices[start:end] = start + _label_components(
                initial_labels[start:end] - initial_labels[start], matcher
            )
        source_indices = indices[is_new_root[:-1] & (root_indices != indices)]
        yield pa.record_batch(
            {
                "node": roots.take(source_indices),
                "root": roots.take(root_indices[source_indices]),
            }
        )


def _label_components(initial_labels: np.ndarray, matcher: Matcher) -> np.ndarray:
    """Label each member with the smallest index in its connected component.

    Members with equal ``initial_labels`` are already connected. Each member is compared only with
    unvisited members, so a group of duplicates takes a single pass.
    """
    root_indices = np.arange(len(initial_labels))
    unvisited = np.arange(len(initial_labels))
    is_label_visited = np.zeros(initial_labels[-1] + 1, bool)
    while len(unvisited) > 1:
        root = unvisited[0]
        matches = unvisited[:1]
        frontier = []
        while True:
            if len(matches):
                is_label_visited[initial_labels[matches]] = True
                in_component = is_label_visited[initial_labels[unvisited]]
                root_indices[unvisited[in_component]] = root
                frontier += unvisited[in_component].tolist()
                unvisited = unvisited[~in_component]
            if not (frontier and len(unvisited)):
                break
            matches = unvisited[matcher(frontier.pop(), unvisited)]
    return root_indices
