"""Connected components by randomized contraction.

Each iteration ranks the nodes randomly, merges every node into the best-ranked node it is known
to be connected to, and rewrites the edges between the merged nodes. This removes a constant
fraction of the nodes on average, regardless of path length (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020). Here nodes can merge beyond their direct
neighbours, because each task first computes the local components of its partition. Edges are
partitioned evenly, so high-degree nodes do not cause skew.
"""

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators import local_components
from postingmill.operators.grouping import join_group_summary
from postingmill.scratch import materialize, materialize_with_count

cloudpickle.register_pickle_by_value(local_components)

EDGES_PER_TASK = 500_000


def _contract_nodes(edges: DataFrame, task_count: int, seed: int) -> DataFrame:
    ranks = {
        f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed)) for endpoint in ("a", "b")
    }
    node_type = edges.schema["a"].dataType.simpleString()
    partitioned = (
        edges.coalesce(1)
        if task_count == 1
        else edges.repartition(task_count, "a", "b")
    )
    return (
        partitioned.withColumns(ranks)
        .mapInArrow(
            local_components.find_component_roots,
            f"node {node_type}, leader_rank bigint, leader {node_type}",
        )
        .groupBy("node")
        .agg(F.min(F.struct("leader_rank", "leader"))["leader"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace nodes in ``column`` with their component, leaving unmapped nodes unchanged."""
    return (
        df.join(mapping.toDF(column, "merged_into"), column, "left")
        .withColumn(column, F.coalesce("merged_into", column))
        .select(*df.columns)
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, min_tasks: int = 1
) -> DataFrame:
    """Return (node, component) for every node that an edge (a, b) connects to another node.

    Nodes may be strings or numbers. Each component is identified by an arbitrary member node.
    """
    previous_mappings = []
    edges, edge_count = materialize_with_count(_simplify_edges(edges), "edges")
    while True:
        task_count = max(math.ceil(edge_count / edges_per_task), min_tasks)
        mapping = materialize(
            _contract_nodes(edges, task_count, seed=len(previous_mappings)),
            "merged-nodes",
        )
        if task_count == 1:
            break
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping
        )
        edges, edge_count = materialize_with_count(
            _simplify_edges(contracted_edges), "edges"
        )
        if not edge_count:
            break
        previous_mappings.append(mapping)
    for previous_mapping in reversed(previous_mappings):
        mapping = _relabel_nodes(previous_mapping, "component", mapping)
    return materialize(mapping, "components") if previous_mappings else mapping


def cluster_by_shared_keys(
    nodes: DataFrame, node_keys: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` column that groups ``nodes`` transitively connected by shared keys.

    ``node_keys`` contains (node, key) rows. Nodes that share a key are connected to the smallest
    of them rather than pairwise, so the edge count per key is linear in its number of nodes.
    """
    node_keys = node_keys.filter(F.col("key").isNotNull())
    shared_keys = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("a"), F.max("node").alias("last"))
        .filter(F.col("a") != F.col("last"))
        .drop("last")
    )
    edges = join_group_summary(node_keys, shared_keys, ["key"]).select(
        "a", F.col("node").alias("b")
    )
    labelled = nodes.join(connected_components(edges, edges_per_task), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))
