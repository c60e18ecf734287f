"""Connected components by iterative graph contraction.

Each iteration splits the edges into partitions of bounded size, runs union-find within each
partition, and replaces every node with its root. Roots are chosen by a hash that is reseeded on
each iteration, so a constant fraction of the nodes is eliminated each time, whether the graph is a
long chain or a star. See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from firmatlas.operators.skew import join_lookup
from firmatlas.sources.storage import materialize, materialize_with_count, scratch_scope

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK_CONF_KEY = "spark.firmatlas.edgesPerTask"
DEFAULT_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a ``component``.

    The label is one of the component's nodes. Nodes that only have self-loops are omitted.
    ``edges_per_task`` defaults to the ``spark.firmatlas.edgesPerTask`` setting.
    """
    if edges_per_task is None:
        edges_per_task = int(
            edges.sparkSession.conf.get(
                EDGES_PER_TASK_CONF_KEY, str(DEFAULT_EDGES_PER_TASK)
            )
        )
    with scratch_scope() as scope:
        edges, edge_count = materialize_with_count(
            edges.select("a", "b").where("a <> b").distinct()
        )
        mappings: list[DataFrame] = []
        while edge_count > edges_per_task:
            partitioned_edges = edges.repartitionByRange(
                math.ceil(edge_count / edges_per_task), "a", "b"
            )
            roots = materialize(
                _find_partition_roots(partitioned_edges, seed=len(mappings))
            )
            best_root = min_by("component", struct("priority", "component")).alias(
                "component"
            )
            mappings.append(materialize(roots.groupBy("node").agg(best_root)))
            edges, edge_count = materialize_with_count(
                _contract_edges(roots, mappings[-1])
            )

        # The remaining edges are known to fit in one partition, so their roots are final.
        labels = _find_partition_roots(edges.coalesce(1), seed=len(mappings)).drop(
            "priority"
        )
        for mapping in reversed(mappings):
            final_labels = materialize(
                labels.selectExpr("node AS component", "component AS final")
            )
            joined = join_lookup(mapping, final_labels, "component")
            labels = joined.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return scope.keep(labels)


def connected_components_by_min_id(edges: DataFrame) -> DataFrame:
    """Run `connected_components` and use each component's smallest node as its ``component`` label."""
    with scratch_scope() as scope:
        labels = connected_components(edges)
        min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
        joined = join_lookup(labels, min_nodes, "component", "inner")
        return scope.keep(joined.selectExpr("node", "smallest AS component"))


def group_by_shared_values(
    node_values: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Group each ``node`` with all nodes transitively connected to it by a shared, non-null ``value``.

    Returns every node with ``group_id`` (the smallest node in its group) and ``group_size``. Nodes
    that share a value are linked to the smallest of them rather than pairwise, so a value shared
    by a million nodes produces only a million edges.
    """
    node_values = materialize(node_values.select("node", "value").distinct())
    non_null_values = node_values.where("value IS NOT NULL").withColumnRenamed(
        "node", "a"
    )
    anchors = non_null_values.groupBy("value").agg(
        F.min("a").alias("b"), count("*").alias("holders")
    )
    labels = connected_components(
        join_lookup(non_null_values, anchors.where("holders > 1"), "value", "inner"),
        edges_per_task,
    )

    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    grouped_nodes = join_lookup(labels, groups, "component", "inner")
    return (
        node_values.select("node")
        .distinct()
        .join(grouped_nodes, "node", "left")
        .selectExpr(
            "node",
            "coalesce(group_id, node) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _contract_edges(roots: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the edges that remain between roots after replacing every node with its best root."""
    root_pairs = (
        roots.join(mapping.withColumnRenamed("component", "a"), "node")
        .select("a", "component")
        .distinct()
    )
    root_mapping = mapping.selectExpr("node AS component", "component AS b")
    contracted = join_lookup(
        materialize(root_pairs), root_mapping, "component", "inner"
    ).where("a <> b")
    return contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _find_partition_roots(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    with_priorities = edges.selectExpr(
        "a",
        "b",
        f"xxhash64(a, {seed}) AS a_priority",
        f"xxhash64(b, {seed}) AS b_priority",
    )
    return with_priorities.mapInPandas(
        _union_find_partition,
        f"node {node_type}, component {node_type}, priority bigint",
    )


def _union_find_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the node with the lowest priority value reachable within the partition."""
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    endpoints = np.concatenate([edges["a"], edges["b"]])
    priorities = np.concatenate([edges["a_priority"], edges["b_priority"]])

    priority_order = np.argsort(priorities)
    codes = np.empty(len(endpoints), dtype=np.int64)
    codes[priority_order], nodes = pd.factorize(endpoints[priority_order])
    node_priority = np.empty(len(nodes), dtype=np.int64)
    node_priority[codes] = priorities

    roots = merge_roots(np.arange(len(nodes)), *np.split(codes, 2))
    yield pd.DataFrame(
        {"node": nodes, "component": nodes[roots], "priority": node_priority[roots]}
    )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find array that maps each index to the lowest reachable index.

    The input array may be mutated and must not be reused.
    """
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
