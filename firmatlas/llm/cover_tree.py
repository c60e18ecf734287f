"""Cover tree index over a block of unit vectors, with dual-tree traversal for similarity search.

The centre of a node is one of its points and also the centre of its first child. The children cover
the node's points with balls of half the radius of the parent level, and their centres are separated by more
than that radius (Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor", 2006).
"""

import io
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from firmatlas.llm.arrays import sizes_to_segment_ids, concat_ranges

# Below this many points, a single matrix multiplication is cheaper than another tree level.
LEAF_SIZE = 32
# Added to the radius of internal nodes so that rounding errors never wrongly prune or accept a pair.
_TOLERANCE = 1e-6
# Upper bound on the single-precision rounding error per term of a dot product.
_SINGLE_PRECISION_ERROR = 1e-5
_DOT_PRODUCT_BATCH_SIZE = 1 << 19
# Minimum cost of splitting a node in a separate traversal step, in scalar multiplications of a matrix product.
_TRAVERSAL_STEP_COST = 1 << 21


@dataclass(frozen=True)
class CoverTree:
    """Cover tree that stores ``points`` and their ``labels`` in tree order, and its nodes as parallel arrays.

    Node ``i`` holds ``points[first[i]:end[i]]``, all within ``radius[i]`` of the first point. Its
    ``n_children[i]`` children are stored contiguously from ``first_child[i]``. Node 0 is the root.
    """

    points: np.ndarray
    labels: np.ndarray
    first: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, labels: np.ndarray, extents: np.ndarray | None = None
    ) -> "CoverTree":
        """Build a tree from one or more unit vectors. With ``extents``, each point represents a ball of that radius."""
        extents = np.zeros(len(points)) if extents is None else extents
        order = np.arange(len(points))
        nodes: list[list] = []
        split_queue = deque()

        def add_nodes(starts: np.ndarray, end: int, level: float) -> None:
            sizes = np.diff(starts, append=end)
            members = order[starts[0] : end]
            distances = np.linalg.norm(
                points[members] - points[order[starts]][sizes_to_segment_ids(sizes)],
                axis=1,
            )
            radii = np.maximum.reduceat(
                distances + extents[members], starts - starts[0]
            ) + _TOLERANCE * (sizes > 1)
            for start, size, radius in zip(
                starts.tolist(), sizes.tolist(), radii.tolist(), strict=True
            ):
                nodes.append([start, start + size, radius, 0, 0])
                if size > 1:
                    split_queue.append((nodes[-1], level))

        add_nodes(np.array([0]), len(points), level=2.0)
        while split_queue:
            node, level = split_queue.popleft()
            start, end, radius = node[:3]
            # Skip levels at which the node would have a single child.
            level = min(level / 2, 2.0 ** math.floor(math.log2(radius)))
            members = order[start:end]
            is_last_level = len(members) <= LEAF_SIZE or level < 2 * _TOLERANCE
            centres = (
                np.arange(len(members))
                if is_last_level
                else _greedy_cover(points[members], level)
            )
            sort_order = np.argsort(centres, kind="stable")
            order[start:end] = members[sort_order]
            starts = start + np.flatnonzero(np.diff(centres[sort_order], prepend=-1))
            node[3:] = len(nodes), len(starts)
            add_nodes(starts, end, level)
        return cls(
            points[order], labels[order], *map(np.array, zip(*nodes, strict=True))
        )

    def to_bytes(self) -> bytes:
        """Serialise the tree to bytes."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialise a tree from the output of `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[np.ndarray]:
    """Yield ``(2, n)`` batches of node pairs whose point pairs all have a cosine similarity of at least ``threshold``.

    Each matching point pair belongs to exactly one yielded node pair. A node pair is pruned when its
    centres are too far apart given the radii, and accepted in full when they are close enough; otherwise
    the node with the larger radius is split. Points with extents match if their balls are close enough.
    """
    trees = left, right
    split_priorities = [np.where(tree.n_children, tree.radius, -1) for tree in trees]
    roots = np.zeros(1, np.int64)
    bounds = _CosineBounds(left, right, threshold)
    collapsible = _flag_collapsible_nodes(
        left, right, bounds.reach
    ), _flag_collapsible_nodes(right, left, bounds.reach)
    accepted, frontier = bounds.compare(roots, roots)
    yield accepted
    while frontier.size:
        split_side = split_priorities[1][frontier[1]] > split_priorities[0][frontier[0]]
        next_frontier = []
        for side in (0, 1):
            pairs = frontier[:, split_side == side]
            for children, partners in _iter_child_batches(
                trees[side], collapsible[side], pairs[side], pairs[1 - side]
            ):
                left_nodes, right_nodes = (
                    (partners, children) if side else (children, partners)
                )
                accepted, undecided = bounds.compare(left_nodes, right_nodes)
                next_frontier.append(undecided)
                if accepted.size:
                    yield accepted
        frontier = np.hstack(next_frontier)


def _flag_collapsible_nodes(
    tree: CoverTree, other: CoverTree, max_distance: float
) -> np.ndarray:
    """Return a mask of internal nodes with too large a radius and too few points to justify a traversal step.

    A pair of such nodes is undecided even when their centres are orthogonal, so it is nearly always split. So is
    any node that is paired with itself and not accepted in full. These nodes also have so few points that
    comparing them with the entire other tree costs less than the traversal step.
    """
    has_large_radius = 2 * tree.radius + max_distance > math.sqrt(2)
    if tree is other:
        has_large_radius |= 2 * tree.radius >= max_distance
    has_few_points = tree.end - tree.first <= min(
        LEAF_SIZE, 1 + _TRAVERSAL_STEP_COST // other.points.size
    )
    return has_large_radius & has_few_points & (tree.n_children > 0)


def _iter_child_batches(
    tree: CoverTree, collapsible: np.ndarray, nodes: np.ndarray, partners: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the children of each distinct node with its partner nodes, batched to keep matrix products small.

    A ``collapsible`` child is replaced by its own children.
    """
    sort_order = np.argsort(nodes)
    unique_nodes, group_starts = np.unique(nodes[sort_order], return_index=True)
    for node, node_partners in zip(
        unique_nodes, np.split(partners[sort_order], group_starts)[1:], strict=True
    ):
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        collapsed = children[collapsible[children]]
        if collapsed.size:
            grandchildren = concat_ranges(
                tree.first_child[collapsed], tree.n_children[collapsed]
            )
            children = np.concatenate([children[~collapsible[children]], grandchildren])
        batch_size = max(_DOT_PRODUCT_BATCH_SIZE // len(children), 64)
        for start in range(0, len(node_partners), batch_size):
            yield children, node_partners[start : start + batch_size]


class _CosineBounds:
    """Bounds on the cosine similarity between the points of two nodes, derived from their centres and radii.

    Unit vectors at distance ``d`` have cosine similarity ``1 - d * d / 2``. The bounds replace ``d`` with
    ``reach``, the distance at the threshold, plus or minus the sum of both radii.
    """

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float):
        self._left = left
        self._right = right
        self._threshold = threshold
        self.reach = math.sqrt(2 - 2 * threshold)
        # Append three columns so that one matrix product gives the centres' cosine plus the slack from the radii.
        self._left_rows = self._extended(left)
        self._right_rows = self._extended(right)
        self._right_rows[:, [-2, -1]] = self._right_rows[:, [-1, -2]]

    def compare(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare all pairs of the given nodes and return the fully accepted pairs and the undecided pairs.

        Single precision is used only for pruning, with a safety margin. Accepted pairs are checked in double precision.
        """
        left = self._left
        right = self._right
        threshold = self._threshold
        max_distance = self.reach
        pruning_scores = self._left_rows[left_nodes] @ self._right_rows[right_nodes].T
        candidates = np.flatnonzero(
            pruning_scores
            >= threshold - _SINGLE_PRECISION_ERROR * self._left_rows.shape[1]
        )
        pairs = np.array(
            [
                left_nodes[candidates // len(right_nodes)],
                right_nodes[candidates % len(right_nodes)],
            ]
        )

        radii = left.radius[pairs[0]] + right.radius[pairs[1]]
        both_leaves = (left.n_children[pairs[0]] == 0) & (
            right.n_children[pairs[1]] == 0
        )
        min_cosine = threshold + np.where(
            both_leaves,
            -radii * (max_distance + radii / 2),
            radii * (max_distance - radii / 2),
        )
        to_verify = np.flatnonzero(both_leaves | (radii < max_distance))
        is_accepted = np.zeros(len(candidates), bool)
        if to_verify.size:
            is_accepted[to_verify] = (
                self._cosines(pairs[:, to_verify]) >= min_cosine[to_verify]
            )
        return pairs[:, is_accepted], pairs[:, ~is_accepted & ~both_leaves]

    def _extended(self, tree: CoverTree) -> np.ndarray:
        slack = tree.radius * (self.reach + tree.radius / 2)
        columns = [tree.points[tree.first], tree.radius, slack, np.ones_like(slack)]
        return np.column_stack(columns).astype(np.float32)

    def _cosines(self, pairs: np.ndarray) -> np.ndarray:
        left_centres, left_inverse = np.unique(
            self._left.first[pairs[0]], return_inverse=True
        )
        right_centres, right_inverse = np.unique(
            self._right.first[pairs[1]], return_inverse=True
        )
        return (self._left.points[left_centres] @ self._right.points[right_centres].T)[
            left_inverse, right_inverse
        ]


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the index of each point's centre. A point becomes a centre if no earlier centre is within ``radius``."""
    centres = np.arange(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:128]
        within_radius = points[candidates] @ points[uncovered].T >= 1 - radius**2 / 2
        is_unassigned = np.ones(len(uncovered), bool)
        for row, candidate in enumerate(candidates):
            if is_unassigned[row]:
                is_unassigned[row] = False
                centres[uncovered[within_radius[row] & is_unassigned]] = candidate
                is_unassigned &= ~within_radius[row]
        uncovered = uncovered[is_unassigned]
    return centres
