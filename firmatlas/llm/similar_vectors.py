"""Exact cosine similarity self-join of embeddings, using dual-tree traversal of cover trees.

1. Identical vectors are deduplicated into one *node*.
2. Each node is assigned to the cell of its nearest pivot, and oversized cells are split into blocks.
   Each block's cover tree is built in one task.
3. The cells are indexed in a cover tree too. Traversing it gives the candidate block pairs that cannot
   be pruned by radius, and a task traverses the two trees of each candidate pair.
4. Blocks are batched into small *groups* (the ``team`` column), whose pairs are processed in one task.
   An external block's tree is shuffled to a group once, however many members it is compared with.

The pivots are a bounded sample, but they only affect partitioning: every row is indexed and no similar
pair is missed. Pruning depends on the data. Clustered embeddings leave few candidate block pairs, while
uniformly distributed high-dimensional vectors leave all of them, making the cost quadratic.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from firmatlas.llm.arrays import sizes_to_offsets, concat_ranges
from firmatlas.llm.cover_tree import CoverTree, find_similar_node_pairs
from firmatlas.llm.tasks import CachedBroadcast
from firmatlas.operators.components import merge_roots, connected_components_by_min_id
from firmatlas.operators.skew import join_lookup
from firmatlas.sources.storage import materialize, scratch_scope

DEFAULT_COSINE_THRESHOLD = 0.95
VECTORS_PER_BLOCK = 4096
MAX_PIVOTS = 8192
BLOCKS_PER_GROUP = 4

# Compensates for floating-point error in radii derived from cosines.
_RADIUS_MARGIN = 1e-6

_Visitor = Callable[[CoverTree, CoverTree, float], Iterator[pa.RecordBatch]]


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = DEFAULT_COSINE_THRESHOLD,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest reachable id) and ``kept``.

    Cosine similarity is computed in double precision. Edges are counted and merged inside the tasks, so
    a large cluster of near-duplicates is never materialized as pairs.

    An ``embedding`` that is null, empty, all zeros or contains null or non-finite values matches nothing,
    and vectors of different dimensions never match. Rows with the same ``vec_id`` are deduplicated to
    the greatest valid vector. Rows with a null ``vec_id`` are dropped; other columns are ignored.
    """
    with scratch_scope() as scope:
        membership, nodes = _deduplicate_vectors(embeddings)
        partials = _traverse_block_pairs(
            nodes,
            threshold,
            block_vectors,
            _count_neighbours,
            "node bigint, close bigint, root bigint",
        )
        partials = materialize(partials)
        totals = (
            partials.groupBy("node")
            .agg(F.sum("close").alias("close"))
            .filter("close > 1")
        )
        components = connected_components_by_min_id(
            partials.selectExpr("node AS a", "root AS b")
        )
        linked_nodes = totals.join(components, "node", "left")

        component_id = coalesce("component", "node", "vec_id")
        return scope.keep(
            join_lookup(materialize(membership), linked_nodes, "node").select(
                "vec_id",
                coalesce(col("close") - 1, lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
            )
        )


def find_similar_pairs(
    embeddings: DataFrame,
    threshold: float = DEFAULT_COSINE_THRESHOLD,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return the edges ``a < b`` between similar nodes, and the ``node`` of each ``vec_id`` with a valid vector.

    A node's id is the smallest among identical vectors. Invalid and duplicate rows are handled as in `group_similar_vectors`.
    """
    membership, nodes = _deduplicate_vectors(embeddings)
    edges = _traverse_block_pairs(
        nodes, threshold, block_vectors, _emit_edges, "a bigint, b bigint"
    )
    return edges, membership.filter("node IS NOT NULL")


def _deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``node`` of each ``vec_id`` (null if invalid), and the ``embedding`` and ``copies`` of each node."""

    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    valid_embedding = when(
        forall("embedding", is_finite) & exists("embedding", lambda x: x != 0),
        col("embedding"),
    )
    by_id = embeddings.filter("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    vectors = materialize(by_id.agg(F.max(valid_embedding).alias("embedding")))
    by_embedding = vectors.filter("embedding IS NOT NULL").groupBy("embedding")
    nodes = materialize(
        by_embedding.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    # Whole vectors are a slow join key, so restrict the lookup table to those with duplicates.
    joined = join_lookup(
        vectors,
        materialize(nodes.filter("copies > 1")),
        "embedding",
        spread_by=["vec_id"],
    )
    node = when(isnotnull("embedding"), coalesce("node", "vec_id"))
    return joined.select("vec_id", node.alias("node")), nodes


def _traverse_block_pairs(
    nodes: DataFrame,
    threshold: float,
    block_vectors: int,
    visitor: _Visitor,
    schema: str,
) -> DataFrame:
    """Apply ``visitor`` to the trees of every candidate block pair, including self-pairs, and union the results."""
    if not -1 < threshold < 1:
        raise ValueError(
            f"The threshold must lie strictly between -1 and 1, not at {threshold}"
        )

    def visit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group_rows in groupby(rows, itemgetter("team")):
            member_trees = {}
            for row in group_rows:
                tree = CoverTree.from_bytes(row.pop("tree"))
                if not row["is_guest"]:
                    member_trees[row["block"]] = tree
                for member_id in row["hosts"]:
                    yield from visitor(member_trees[member_id], tree, threshold)

    results = [nodes.sparkSession.createDataFrame([], schema).limit(0)]
    for dimension, n_nodes in nodes.groupBy(size("embedding")).count().collect():
        pairs = _find_candidate_block_pairs(
            nodes.filter(size("embedding") == dimension),
            n_nodes,
            threshold,
            block_vectors,
        )
        results.append(pairs.mapInArrow(visit_pairs, schema))
    return reduce(DataFrame.union, results)


def _find_candidate_block_pairs(
    nodes: DataFrame, n_nodes: int, threshold: float, block_vectors: int
) -> DataFrame:
    """Return the block pairs not pruned by the cell traversal, in the format of `_partition_trees_by_group`."""
    n_pivots = min(MAX_PIVOTS, math.ceil(1.5 * n_nodes / block_vectors))
    sample = nodes.orderBy(xxhash64("node")).limit(n_pivots).select("embedding")
    pivots = _l2_normalise(sample.toArrow()["embedding"].combine_chunks())
    blocks = materialize(
        _build_blocks(nodes, CachedBroadcast(nodes.sparkSession, pivots), block_vectors)
    )

    # Collects at most one row per pivot to the driver.
    cell_radii = blocks.groupBy("cell").agg(F.max("radius").alias("radius")).toArrow()
    cell_ids = cell_radii["cell"].to_numpy()
    cell_index = CachedBroadcast(
        nodes.sparkSession,
        (
            pivots,
            CoverTree.build(
                pivots[cell_ids], cell_ids, cell_radii["radius"].to_numpy()
            ),
        ),
    )

    def find_candidate_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centres, cell_tree = cell_index.value
        for batch in batches:
            labels = np.column_stack([batch["block"], batch["team"]])
            query_tree = CoverTree.build(
                centres[batch["cell"]], labels, batch["radius"].to_numpy()
            )
            for rows, columns in _find_similar_points(query_tree, cell_tree, threshold):
                block_ids, group_ids = query_tree.labels[rows].T
                yield pa.record_batch(
                    {
                        "block": block_ids,
                        "own_team": group_ids,
                        "cell": cell_tree.labels[columns],
                    }
                )

    candidate_cells = blocks.drop("tree").mapInArrow(
        find_candidate_cells, "block bigint, own_team bigint, cell bigint"
    )
    return _partition_trees_by_group(
        candidate_cells.join(
            blocks.selectExpr("cell", "team", "block AS host"), "cell"
        ),
        blocks,
    )


def _partition_trees_by_group(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return one row per group (``team``) and ``block``, with its ``tree`` and the members to compare it with (``hosts``).

    The rows of a group are contiguous, and sorted so that no block precedes any of its ``hosts``.
    """
    # A matching pair is found in both directions. Assign it to one group by hash to balance the load.
    group_pair = least("team", "own_team"), greatest("team", "own_team")
    assigned_group = when(xxhash64(*group_pair) > 0, group_pair[0]).otherwise(
        group_pair[1]
    )
    return (
        pairs.withColumn("is_guest", col("team") != col("own_team"))
        .filter(col("team") == assigned_group)
        .filter("is_guest OR host <= block")
        .groupBy("team", "is_guest", "block")
        .agg(collect_list("host").alias("hosts"))
        .join(blocks.select("block", "tree"), "block")
        .repartition("team")
        .sortWithinPartitions("team", "is_guest", "block")
    )


def _build_blocks(
    nodes: DataFrame, pivots: CachedBroadcast[np.ndarray], block_vectors: int
) -> DataFrame:
    """Return one row per ``block`` with its ``cell``, ``radius`` around the cell's pivot, group (``team``) and ``tree``."""

    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        chunks = np.array_split(_l2_normalise(vectors), math.ceil(len(vectors) / 256))
        return pa.array(
            np.concatenate(
                [(chunk @ pivots.value.T).argmax(axis=1) for chunk in chunks]
            )
        )

    def build_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        points = _l2_normalise(block["embedding"].combine_chunks())
        cell = block["cell"][0].as_py()
        tree = CoverTree.build(
            points, np.column_stack([block["node"], block["copies"]])
        )
        radius = (
            np.linalg.norm(points - pivots.value[cell], axis=1).max() + _RADIUS_MARGIN
        )
        metadata = {
            "cell": [cell],
            "radius": [radius],
            "team": [_assign_block_group(cell, block["part"][0].as_py())],
        }
        return pa.table(
            {"block": block["node"][:1], **metadata, "tree": [tree.to_bytes()]}
        )

    assigned_nodes = materialize(
        nodes.withColumn("cell", arrow_udf(find_nearest_pivot, "bigint")("embedding"))
    )
    block_counts = materialize(
        assigned_nodes.groupBy("cell").agg(
            ceil(count("*") / block_vectors).alias("parts")
        )
    )
    return (
        join_lookup(assigned_nodes, block_counts, "cell", "inner", spread_by=["node"])
        .withColumn("part", pmod(xxhash64("node"), "parts"))
        .groupBy("cell", "part")
        .applyInArrow(
            build_block,
            "block bigint, cell bigint, radius double, team bigint, tree binary",
        )
    )


def _assign_block_group(cell: int, part: int) -> int:
    """Return a block's group id. First blocks are grouped across cells; a cell's extra blocks form their own groups."""
    if part == 0:
        return cell // BLOCKS_PER_GROUP
    return math.ceil(part / BLOCKS_PER_GROUP) * MAX_PIVOTS + cell


def _l2_normalise(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_similar_points(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for the similar points in two trees."""
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        left_sizes = left.end[left_nodes] - left.first[left_nodes]
        rows = concat_ranges(left.first[left_nodes], left_sizes)
        matched_nodes = np.repeat(right_nodes, left_sizes)
        right_sizes = right.end[matched_nodes] - right.first[matched_nodes]
        yield np.repeat(rows, right_sizes), concat_ranges(
            right.first[matched_nodes], right_sizes
        )


def _emit_edges(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[pa.RecordBatch]:
    for rows, columns in _find_similar_points(left, right, threshold):
        endpoints = np.array([left.labels[rows, 0], right.labels[columns, 0]])
        endpoints = endpoints[:, rows < columns] if left is right else endpoints
        yield pa.record_batch({"a": endpoints.min(axis=0), "b": endpoints.max(axis=0)})


def _count_neighbours(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched node with its count of similar vectors in the other block and its local component root."""
    right_offset = 0 if left is right else len(left.points)
    node_ids, copies = np.concatenate([left.labels[:right_offset], right.labels]).T
    copy_offsets = sizes_to_offsets(copies)
    # A tree node covers a contiguous range of points, so range updates can use difference arrays.
    count_deltas, link_deltas = np.zeros((2, len(node_ids) + 1), np.int64)
    roots = np.arange(len(node_ids))
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        left_ranges = left.first[left_nodes], left.end[left_nodes]
        right_ranges = (
            right_offset + right.first[right_nodes],
            right_offset + right.end[right_nodes],
        )
        for (start, end), (other_start, other_end) in (
            [(left_ranges, right_ranges), (right_ranges, left_ranges)]
            if right_offset
            else [(left_ranges, right_ranges)]
        ):
            for deltas, increment, stop in (
                (
                    count_deltas,
                    copy_offsets[other_end] - copy_offsets[other_start],
                    end,
                ),
                (link_deltas, 1, end - 1),
            ):
                np.add.at(deltas, start, increment)
                np.subtract.at(deltas, stop, increment)
        roots = merge_roots(roots, left_ranges[0], right_ranges[0])

    linked_to_next = np.flatnonzero(np.cumsum(link_deltas))
    roots = merge_roots(roots, linked_to_next, linked_to_next + 1)
    neighbour_counts = np.cumsum(count_deltas)[:-1]
    yield pa.record_batch(
        {"node": node_ids, "close": neighbour_counts, "root": node_ids[roots]}
    ).filter(neighbour_counts > 0)
