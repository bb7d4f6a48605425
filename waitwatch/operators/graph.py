"""Graph algorithms whose number of iterations grows only logarithmically with path length."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, zeroifnull

from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import union_by_name
from waitwatch.storage import pin, stage

# To bound memory use, a task flushes its union-find state once it holds this many nodes.
NODES_PER_MERGE = 1_000_000


def _merge_within_partitions(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Run union-find within each partition, emitting one edge from each node to the smallest node it reaches there.

    Like a partial aggregation, this reduces the shuffle size without changing the resulting components.
    """

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}

        def find_root(node):
            while (parent_node := parent.setdefault(node, node)) != node:
                parent[node] = node = parent[parent_node]
            return node

        def flush(schema: pa.Schema) -> pa.RecordBatch:
            merged = pa.record_batch(
                [list(parent), [find_root(node) for node in parent]], schema=schema
            )
            parent.clear()
            return merged

        for batch in batches:
            for src, dst in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
                smaller, larger = sorted((find_root(src), find_root(dst)))
                parent[larger] = smaller
            if len(parent) >= max_nodes:
                yield flush(batch.schema)
        if parent:
            yield flush(batch.schema)

    return edges.mapInArrow(union_find, edges.schema)


def _small_star(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Connect each node and its targets to the smallest of them. Return the inner-node edges and the leaf edges.

    A leaf has no incoming edges, so it connects no other nodes and can be deferred until its target's root is known.
    """
    targets = edges.select(col("root").alias("node"), lit(True).alias("is_inner"))
    stars = (
        union_by_name(edges, targets)
        .groupBy("node")
        .agg(
            F.min("root").alias("smallest"),
            F.max("is_inner").isNotNull().alias("is_inner"),
        )
    )
    stars = stage(stars)
    target_edges = lookup_join(edges, stars, ["node"]).select("root", "smallest")
    inner_edges, leaf_edges = (
        stars.filter(col("is_inner") == is_inner).drop("is_inner")
        for is_inner in (True, False)
    )
    return target_edges.union(inner_edges).toDF("node", "root"), leaf_edges.toDF(
        "node", "target"
    )


def connected_components(
    edges: DataFrame, one: str, other: str, max_nodes: int = NODES_PER_MERGE
) -> DataFrame:
    """Return each ``node`` of an undirected graph with its ``root``, the smallest node in its connected component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), and defers leaves so that the graph shrinks with every iteration. Edges point from the larger
    node to the smaller, and a root points to itself. Each step is an aggregation and a lookup join, so the edges
    of a high-degree node are spread over many tasks.
    """
    node, root = col("node"), col("root")
    current_edges = edges.select(
        greatest(one, other).alias("node"), least(one, other).alias("root")
    )
    deferred_leaves = []
    while True:
        current_edges = stage(
            _merge_within_partitions(current_edges.distinct(), max_nodes)
        )
        min_neighbors = current_edges.groupBy(node).agg(F.min(root).alias("lowest"))
        with_node_min = lookup_join(current_edges, min_neighbors, ["node"])
        with_root_min = pin(
            lookup_join(
                with_node_min, min_neighbors.toDF("root", "lowest_of_root"), ["root"]
            )
        )
        if with_root_min.filter(
            (root != col("lowest")) | (root != col("lowest_of_root"))
        ).isEmpty():
            break
        # Large-star step: redirect each edge to the smallest neighbor of its target.
        current_edges, leaf_edges = _small_star(
            with_root_min.select(node, col("lowest_of_root").alias("root"))
        )
        deferred_leaves.append(leaf_edges)

    components = min_neighbors.toDF("node", "root")
    for leaf_edges in reversed(deferred_leaves):
        resolved_leaves = lookup_join(
            leaf_edges, components.toDF("target", "root"), ["target"]
        )
        components = stage(components.union(resolved_leaves.select(node, root)))
    return components


def resolve_chain_ends(
    edges: DataFrame, scope: Sequence[str], node_col: str, successor_col: str
) -> DataFrame:
    """Replace each edge's ``successor_col`` with the last node of its chain, and count the ``hops`` to it.

    Within a ``scope``, each node must have at most one outgoing edge and the graph must be acyclic. Each
    iteration doubles the distance that an edge spans (pointer jumping).
    """
    current_edges = stage(edges.withColumn("hops", lit(1)))
    while True:
        next_edges = current_edges.select(*scope, node_col, successor_col, "hops").toDF(
            *scope, successor_col, "_beyond", "_more"
        )
        joined = lookup_join(current_edges, next_edges, [*scope, successor_col], "left")
        if joined.filter(col("_more").isNotNull()).isEmpty():
            return current_edges
        updated_cols = {
            successor_col: coalesce("_beyond", successor_col),
            "hops": col("hops") + zeroifnull("_more"),
        }
        current_edges = stage(
            joined.withColumns(updated_cols).select(*current_edges.columns)
        )


def find_reachable_nodes(
    start_nodes: DataFrame,
    edges: DataFrame,
    scope: Sequence[str],
    node_col: str,
    successor_col: str,
) -> DataFrame:
    """Return ``start_nodes`` and all nodes reachable from them. A node on two chains may appear twice.

    Edges must meet the same requirements as for ``resolve_chain_ends``. Each iteration doubles the traversal depth.
    """
    reachable = start_nodes.select(*scope, node_col)
    edges = edges.select(*scope, node_col, successor_col)
    while True:
        frontier = stage(
            reachable.join(edges, [*scope, node_col])
            .select(*scope, col(successor_col).alias(node_col))
            .distinct()
        )
        if frontier.isEmpty():
            return reachable
        reachable = reachable.union(frontier)
        next_edges = edges.toDF(*scope, successor_col, "_beyond")
        two_hop_edges = lookup_join(edges, next_edges, [*scope, successor_col])
        edges = stage(
            two_hop_edges.select(*scope, node_col, col("_beyond").alias(successor_col))
        )
