"""Tests for cover trees and vector similarity search against brute-force all-pairs comparison."""

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from firmatlas.llm.cover_tree import (
    LEAF_SIZE,
    CoverTree,
    _CosineBounds,
    find_similar_node_pairs,
)
from firmatlas.llm.jobs import embedding_groups
from firmatlas.llm.similar_vectors import (
    BLOCKS_PER_GROUP,
    _find_candidate_block_pairs,
    group_similar_vectors,
    find_similar_pairs,
)
from tests.helpers import assert_same_rows
from tests.llm.helpers import make_df, min_reachable_nodes, write_corpus

SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(count, dimensions, seed):
    """Generate unit vectors in clusters ranging from much tighter to much wider than the similarity threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(6, size=count)
    spread = np.array([1e-9, 0.02, 0.15, 0.25, 0.4, 9])[cluster_ids, None]
    points = rng.normal(size=(6, dimensions))[cluster_ids] + spread * rng.normal(
        size=(count, dimensions)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_scattered_vectors(count, seed):
    """Generate random 48-dimensional unit vectors, where every tenth has a neighbour near the similarity threshold."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(count, 48))
    points[1::10] = points[::10] + rng.normal(0, 0.33, (count // 10, 48))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.fixture
def steps(monkeypatch):
    """Record the number of node pairs compared in each traversal step."""
    pair_counts = []
    original_compare = _CosineBounds.compare

    def compare_spy(bounds, left_nodes, right_nodes):
        pair_counts.append(len(left_nodes) * len(right_nodes))
        return original_compare(bounds, left_nodes, right_nodes)

    monkeypatch.setattr(_CosineBounds, "compare", compare_spy)
    return pair_counts


@pytest.mark.parametrize(
    ("dimensions", "threshold"),
    [(1, 0.95), (2, 0.999), (3, 0.5), (8, 0.95), (64, 0.95)],
)
def test_traversal_reports_each_similar_pair_once(dimensions, threshold):
    points = make_clustered_vectors(700, dimensions, seed=dimensions)
    left, right = (
        CoverTree.build(points[indices], indices)
        for indices in np.split(np.arange(700), [400])
    )
    match_counts = np.zeros((700, 700), int)
    for a, b in np.hstack(
        list(
            find_similar_node_pairs(
                left, CoverTree.from_bytes(right.to_bytes()), threshold
            )
        )
    ).T:
        match_counts[
            np.ix_(
                left.labels[left.first[a] : left.end[a]],
                right.labels[right.first[b] : right.end[b]],
            )
        ] += 1
    assert (
        match_counts[:400, 400:] == (points[:400] @ points[400:].T >= threshold)
    ).all()


def test_tree_levels_are_nested_with_halving_radii():
    tree = CoverTree.build(make_clustered_vectors(2000, 3, seed=1), np.arange(2000))
    nodes = [(0, 2.0)]
    for node, max_radius in nodes:
        members = tree.points[tree.first[node] : tree.end[node]]
        assert (
            np.linalg.norm(members - members[0], axis=1).max()
            <= tree.radius[node]
            <= max_radius + 1e-5
        )
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        if len(members) > 1:
            assert [*tree.first[children], tree.end[node]] == [
                tree.first[node],
                *tree.end[children],
            ]
        nodes += [(child, max_radius / 2) for child in children]
    assert len(nodes) == len(tree.first) > 2000 + 2000 / LEAF_SIZE


def test_traversal_stops_at_root_for_tight_or_distant_clusters():
    tight_cluster = np.eye(4)[0] + np.random.default_rng(0).normal(0, 0.01, (500, 4))
    tight_cluster /= np.linalg.norm(tight_cluster, axis=1, keepdims=True)
    tree, opposite_tree = (
        CoverTree.build(points, np.arange(500))
        for points in (tight_cluster, -tight_cluster)
    )
    assert [batch.tolist() for batch in find_similar_node_pairs(tree, tree, 0.95)] == [
        [[0], [0]]
    ]
    assert [
        batch.size for batch in find_similar_node_pairs(tree, opposite_tree, 0.95)
    ] == [0]


def test_scattered_points_are_traversed_in_few_steps(steps):
    tree = CoverTree.build(make_scattered_vectors(1000, seed=4), np.arange(1000))
    match_counts = np.zeros((1000, 1000), int)
    for a, b in np.hstack(list(find_similar_node_pairs(tree, tree, 0.95))).T:
        match_counts[tree.first[a] : tree.end[a], tree.first[b] : tree.end[b]] += 1
    assert (match_counts == (tree.points @ tree.points.T >= 0.95)).all()
    assert np.count_nonzero(tree.n_children) > 100 and len(steps) < 10


def test_traversal_prunes_small_well_separated_clusters(steps):
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(100, 64)), 20, axis=0) + rng.normal(
        0, 0.25, (2000, 64)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    left, right = (
        CoverTree.build(half, np.arange(1000)) for half in np.split(points, 2)
    )
    assert not np.hstack(list(find_similar_node_pairs(left, right, 0.95))).size
    assert sum(steps) < 1000 * 1000 / 20


def test_scattered_vectors_with_nulls_and_duplicates_match_brute_force(spark):
    points = make_scattered_vectors(600, seed=6)
    is_similar = points @ points.T >= 0.95
    groups = min_reachable_nodes(range(600), np.argwhere(is_similar).tolist())
    expected = [(n, is_similar[n].sum() - 1, groups[n], groups[n] == n) for n in groups]
    expected += [(600, 0, 600, True), (601, 0, 601, True)]
    rows = [
        *enumerate(points.tolist()),
        (0, None),
        (600, None),
        (601, []),
        (None, points[0].tolist()),
    ] * 2
    assert_same_rows(
        group_similar_vectors(make_df(spark, rows, SCHEMA), block_vectors=300), expected
    )


@pytest.mark.parametrize("spread", [9, 1e-9], ids=["scattered", "crowded"])
def test_trees_are_replicated_once_per_block_group_and_cover_each_pair_once(
    spark, spread
):
    points = np.eye(48)[0] + np.random.default_rng(7).normal(0, spread, (400, 48))
    rows = [(n, point, 1) for n, point in enumerate(points.tolist())]
    nodes = make_df(spark, rows, "node bigint, embedding array<double>, copies bigint")
    assignments = _find_candidate_block_pairs(
        nodes, len(rows), 0.95, block_vectors=25
    ).collect()

    blocks = sorted({row.block for row in assignments})
    pairs = list(combinations_with_replacement(blocks, 2))
    assert len(assignments) < len(pairs) / 2
    assert (
        sorted(
            tuple(sorted((host, row.block)))
            for row in assignments
            for host in row.hosts
        )
        == pairs
    )
    assert (
        max(Counter(row.team for row in assignments if not row.is_guest).values())
        == BLOCKS_PER_GROUP
    )


def test_dense_cell_with_nulls_and_duplicates_matches_brute_force(spark):
    points = make_scattered_vectors(300, seed=8)
    points[100:] = points[0] + np.random.default_rng(8).normal(0, 1e-10, (200, 48))
    is_similar = points @ points.T >= 0.95
    groups = min_reachable_nodes(range(300), np.argwhere(is_similar).tolist())
    expected = [
        *((n, is_similar[n].sum() - 1, groups[n], groups[n] == n) for n in groups),
        (300, 0, 300, True),
    ]
    rows = [
        *enumerate(points.tolist()),
        (150, None),
        (300, []),
        (None, points[0].tolist()),
    ] * 2
    assert_same_rows(
        group_similar_vectors(make_df(spark, rows, SCHEMA), block_vectors=12), expected
    )


def test_groups_and_link_counts_match_brute_force(spark):
    points = make_clustered_vectors(300, 8, seed=2)
    points = np.vstack([points, points[:20], np.tile(points[7], (150, 1))])
    is_similar = points @ points.T >= 0.95
    groups = min_reachable_nodes(range(len(points)), np.argwhere(is_similar).tolist())
    expected = [(n, is_similar[n].sum() - 1, groups[n], groups[n] == n) for n in groups]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    expected += [(n, 0, n, True) for n in range(-len(invalid_vectors), 0)]
    # Vectors 1000 and 1001 have a cosine similarity of exactly 0.95. Vector 1002 has a different dimension.
    edge_cases = [
        (1000, [1e-300, 0, 0, 0, 0]),
        (1001, [19, 5, 3, 2, 1]),
        (1001, None),
        (1002, [1e300, 0]),
        (None, [1, 0]),
    ]
    expected += [(1000, 1, 1000, True), (1001, 1, 1000, False), (1002, 0, 1002, True)]

    rows = [
        *enumerate((3 * points).tolist()),
        *enumerate(invalid_vectors, start=-len(invalid_vectors)),
        *edge_cases,
        *edge_cases,
    ]
    assert_same_rows(
        group_similar_vectors(make_df(spark, rows, SCHEMA), block_vectors=16), expected
    )


def test_find_similar_pairs_deduplicates_identical_vectors(spark):
    points = make_clustered_vectors(200, 3, seed=3)
    rows = [*enumerate(points.tolist()), (500, points[5].tolist()), (501, None)]
    pairs, membership = find_similar_pairs(
        make_df(spark, rows, SCHEMA), threshold=0.99, block_vectors=40
    )
    assert_same_rows(pairs, np.argwhere(np.triu(points @ points.T >= 0.99, 1)).tolist())
    assert_same_rows(membership, [*((n, n) for n in range(200)), (500, 5)])


def test_empty_input_returns_no_rows(spark, tmp_path):
    result = embedding_groups(spark, write_corpus(tmp_path))
    assert result.dtypes == [
        ("vec_id", "bigint"),
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert result.isEmpty()
