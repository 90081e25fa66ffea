"""Cover trees on unit vectors (Beygelzimer, Kakade and Langford, 2006), with dual-tree range search."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from strayfinder.llm.arrays import lengths_to_offsets, is_run_start, ranges

# Tolerance for distance bounds. Distances derived from dot products can be off by about 1e-8.
MARGIN = 1e-6

_ROWS_AT_ONCE = 256
_PAIRS_AT_ONCE = 500_000


class CoverTree(NamedTuple):
    """An array-backed cover tree, root first. A node shares its centre with its first child, and a leaf is one point.

    Node ``n`` covers ``sizes[n]`` consecutive ``points`` starting at its centre, ``firsts[n]``, all within
    ``radii[n]`` of that centre. Its children are the nodes in ``range(children[n], children[n + 1])``.
    """

    points: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    def below(self, nodes: int | np.ndarray) -> np.ndarray:
        """Return the children of one or more nodes. Leaves are returned unchanged."""
        nodes = np.atleast_1d(nodes)
        counts = self.children[nodes + 1] - self.children[nodes]
        return ranges(
            np.where(counts > 0, self.children[nodes], nodes), np.maximum(counts, 1)
        )

    def runs(self, nodes: np.ndarray) -> np.ndarray:
        """Return the point index ranges of ``nodes`` as two rows: starts and exclusive ends."""
        return np.array([self.firsts[nodes], self.firsts[nodes] + self.sizes[nodes]])


def cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree(points: np.ndarray, min_cosine: float) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree and return it with the permutation that puts ``points`` in tree order.

    The radius halves at each level, scaled so that one level equals the search distance. A node's children cover it
    at the first level finer than its own radius, and their centres are separated by more than that level's radius.
    """
    base_radius = max(cosine_to_distance(min_cosine), MARGIN)
    nodes, starts, radii, children = [np.arange(len(points))], [0], [], []
    order = np.empty(len(points), np.int64)
    for members, start in zip(nodes, starts):
        children.append(len(nodes))
        order[start] = members[0]
        radii.append(
            cosine_to_distance((points[members] @ points[members[0]]).min())
            if len(members) > 1
            else 0.0
        )
        if len(members) > 1:
            level_radius = base_radius * 2.0 ** math.floor(
                math.log2(max(radii[-1] - MARGIN, MARGIN) / base_radius)
            )
            groups = (
                _greedy_cover(points, members, level_radius)
                if radii[-1] > 2 * MARGIN
                else list(members[:, None])
            )
            nodes += groups
            starts += (
                start + lengths_to_offsets([len(group) for group in groups])[:-1]
            ).tolist()
    sizes = np.array([len(members) for members in nodes])
    return (
        CoverTree(
            points[order],
            np.array(starts),
            sizes,
            np.array(radii),
            np.array([*children, len(nodes)]),
        ),
        order,
    )


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (left, right) point index pairs with similarity of at least ``min_cosine``, in bounded batches."""
    for (starts, ends), right_ranges in find_similar_ranges(left, right, min_cosine):
        points, (lower, upper) = ranges(starts, ends - starts), np.repeat(
            right_ranges, ends - starts, axis=1
        )
        boundaries = np.flatnonzero(
            is_run_start(lengths_to_offsets(upper - lower)[:-1] // _PAIRS_AT_ONCE)
        )[1:]
        for left_indices, right_starts, sizes in np.split(
            np.array([points, lower, upper - lower]), boundaries, axis=1
        ):
            yield np.repeat(left_indices, sizes), ranges(right_starts, sizes)


def find_similar_ranges(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index ranges of node pairs whose point pairs all meet ``min_cosine``. No point pair is repeated.

    Uses dual-tree traversal. A node pair is pruned if its centres are further apart than the search distance plus
    both radii, and accepted in full if they are closer than the search distance minus both radii. In a self-join,
    the two ranges of a pair are either identical or disjoint.
    """
    root = np.array([0])
    reach = cosine_to_distance(min_cosine)
    stack = [iter([(root, root)])]
    while stack:
        if (block := next(stack[-1], None)) is None:
            stack.pop()
            continue
        for lefts, rights, cosines in _near_nodes(left, right, *block, reach):
            distances = cosine_to_distance(cosines)
            slack = left.radii[lefts] + right.radii[rights] + MARGIN
            both_leaves = (left.sizes[lefts] == 1) & (right.sizes[rights] == 1)
            accepted = np.where(
                both_leaves, cosines >= min_cosine, distances + slack <= reach
            )
            undecided = ~both_leaves & ~accepted & (distances - slack <= reach)
            if undecided.any():
                stack.append(
                    _child_blocks(left, right, lefts[undecided], rights[undecided])
                )
            if accepted.any():
                yield left.runs(lefts[accepted]), right.runs(rights[accepted])


def _child_blocks(
    left: CoverTree, right: CoverTree, ones: np.ndarray, others: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand node pairs into blocks of children, where every left node is compared with every right node.

    A node with a large radius has many undecided partners. Putting them in one block lets them share a matrix product.
    """
    left_is_wider = left.radii[ones] >= right.radii[others]
    for node, partners in _group_by_node(ones[left_is_wider], others[left_is_wider]):
        yield left.below(node), right.below(partners)
    for node, partners in _group_by_node(others[~left_is_wider], ones[~left_is_wider]):
        yield left.below(partners), right.below(node)


def _group_by_node(
    nodes: np.ndarray, partners: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(nodes, kind="stable")
    distinct, starts = np.unique(nodes[order], return_index=True)
    return zip(distinct, np.split(partners[order], starts[1:]))


def _near_nodes(
    left: CoverTree,
    right: CoverTree,
    lefts: np.ndarray,
    rights: np.ndarray,
    reach: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the node pairs that a single bound check cannot prune, with the cosine similarity of their centres.

    The bound uses the largest radius on the right, so leaves, which have zero radius, are processed separately.
    """
    is_leaf = right.sizes[rights] == 1
    for right_nodes in filter(len, (rights[is_leaf], rights[~is_leaf])):
        thresholds = (
            1
            - (reach + left.radii[lefts] + right.radii[right_nodes].max() + MARGIN) ** 2
            / 2
        )
        left_centres = left.points[left.firsts[lefts]]
        right_centres = right.points[right.firsts[right_nodes]]
        for row, column, cosines in _cosines_at_least(
            left_centres, right_centres, thresholds[:, None]
        ):
            yield lefts[row], right_nodes[column], cosines


def _cosines_at_least(
    ones: np.ndarray, others: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row, column and float64 value of every cosine similarity that meets its row's threshold.

    A float32 prefilter, which is twice as fast, drops rows that miss the threshold by more than its error bound.
    """
    others_f32 = others.astype(np.float32).T
    tolerance = (others.shape[1] + 4) * np.finfo(np.float32).eps
    batch_size = max(_PAIRS_AT_ONCE // len(others), 1)
    for rows in np.split(
        np.arange(len(ones)), range(batch_size, len(ones), batch_size)
    ):
        rows = rows[
            (ones[rows].astype(np.float32) @ others_f32).max(axis=1)
            >= thresholds[rows, 0] - tolerance
        ]
        if len(rows):
            cosines = ones[rows] @ others.T
            row, column = np.divmod(
                np.flatnonzero(cosines >= thresholds[rows]), len(others)
            )
            yield rows[row], column, cosines[row, column]


def _greedy_cover(
    points: np.ndarray, members: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Greedily pick each uncovered member as a centre and group it with the uncovered members within ``radius``."""
    vectors = points[members]
    uncovered = np.ones(len(members), bool)
    groups = []
    while len(rows := np.flatnonzero(uncovered)[:_ROWS_AT_ONCE]):
        for row, within_radius in zip(
            rows, vectors[rows] @ vectors.T >= 1 - radius**2 / 2
        ):
            if uncovered[row]:
                within_radius[row] = True
                covered = np.flatnonzero(within_radius & uncovered)
                uncovered[covered] = False
                groups.append(members[covered])
    return groups
