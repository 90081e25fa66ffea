"""Tests for embedding near-duplicate detection, validated against brute-force pairwise comparison."""

import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from strayfinder.llm.embeddings import cover_tree
from strayfinder.llm.embeddings.cells import plan_search_tasks, split_into_cells
from strayfinder.llm.embeddings.cover_tree import (
    build_tree,
    find_similar_pairs,
    find_similar_ranges,
)
from strayfinder.llm.embeddings.dedup import cosine_clusters, cosine_pairs
from strayfinder.llm.links import LinkStats, find_min_reachable_nodes
from tests.comparing import assert_rows
from tests.llm.texts import brute_force_connected_components

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, unit STRING"


def make_clustered_vectors(count, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(count // 10, dimensions))[
        rng.zipf(1.3, count) % (count // 10)
    ]
    points = centres + rng.normal(size=(count, dimensions)) * rng.choice(
        [1e-9, 0.05, 0.3, 1], (count, 1)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(2, 0.999), (3, 0.9), (8, 0.5), (64, 0.9)]
)
def test_traversal_finds_each_similar_pair_once(dimensions, min_cosine):
    left, right = (
        build_tree(part, min_cosine)[0]
        for part in np.split(make_clustered_vectors(900, dimensions), [500])
    )
    actual = [
        pair
        for left_idx, right_idx in find_similar_pairs(left, right, min_cosine)
        for pair in zip(left_idx, right_idx)
    ]
    assert actual and sorted(actual) == list(
        zip(*np.nonzero(left.points @ right.points.T >= min_cosine))
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree, order = build_tree(make_clustered_vectors(400, 3), 0.9)
    assert sorted(order) == list(range(400))
    for node in np.flatnonzero(tree.radii > 1e-5):
        children = tree.below(node)
        start = tree.firsts[node]
        distances = np.linalg.norm(
            tree.points[start : start + tree.sizes[node]] - tree.points[start], axis=1
        )
        centres = tree.points[tree.firsts[children]]
        min_separation = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ].min()
        assert (
            tree.firsts[children[0]] == start
            and tree.sizes[children].sum() == tree.sizes[node]
        )
        assert math.isclose(distances.max(), tree.radii[node], abs_tol=1e-7)
        assert min_separation > max(
            tree.radii[node] / 2 - 1e-6, tree.radii[children].max()
        )


@pytest.mark.parametrize("dimensions", [2, 64, 1536])
def test_distinguishes_cosines_within_float32_precision_of_threshold(dimensions):
    for seed in range(20):
        base, orthogonal = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions, 2))
        )[0].T
        for cosine in (0.9 - 1e-12, 0.9 + 1e-12):
            rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
            left, right = (build_tree(point[None], 0.9)[0] for point in (base, rotated))
            assert len(list(find_similar_pairs(left, right, 0.9))) == (cosine > 0.9)


def test_dense_cluster_matches_as_single_range_pair():
    points = 1 + np.random.default_rng(0).normal(size=(3000, 64)) / 20
    tree = build_tree(points / np.linalg.norm(points, axis=1, keepdims=True), 0.9)[0]
    assert np.array_equal(
        list(find_similar_ranges(tree, tree, 0.9)), [[[[0], [3000]], [[0], [3000]]]]
    )


def test_batches_candidate_comparisons_for_high_fanout_nodes():
    points = np.random.default_rng(0).normal(size=(1000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    left, right = (build_tree(part, 0.9)[0] for part in (points[:600], points[400:]))
    with mock.patch.object(
        cover_tree, "_near_nodes", wraps=cover_tree._near_nodes
    ) as near_nodes_spy:
        assert (
            sum(len(left_idx) for left_idx, _ in find_similar_pairs(left, right, 0.9))
            == 200
        )
    assert near_nodes_spy.call_count < len(points)


def test_link_stats_from_ranges_match_expanded_pairs():
    ranges = [
        ((0, 3), (0, 3)),
        ((0, 3), (5, 7)),
        ((3, 4), (3, 4)),
        ((7, 9), (9, 10)),
        ((11, 12), (1, 2)),
    ]
    pairs = {
        tuple(sorted((a, b)))
        for left, right in ranges
        for a in range(*left)
        for b in range(*right)
        if a != b
    }
    range_stats, pair_stats = (
        LinkStats(pa.array(range(12)), 2 ** np.arange(12)) for _ in range(2)
    )
    range_stats.add_runs(*np.transpose(ranges, (1, 2, 0)))
    pair_stats.add(*np.transpose(list(pairs)))
    assert range_stats.rows() == pair_stats.rows()


def test_search_tasks_cover_each_pair_once_and_limit_cell_replication(table):
    vectors = np.random.default_rng(0).normal(size=(400, 32))
    rows = [
        (str(i).encode(), (row / np.linalg.norm(row)).tolist())
        for i, row in enumerate(vectors)
    ]
    points_df, pairs_df = split_into_cells(
        table("digest BINARY, unit ARRAY<DOUBLE>", rows), 0.5, 20
    )
    assignments = plan_search_tasks(points_df, pairs_df, 20).collect()
    expected = pairs_df.collect()
    task_cells = {(row.meeting, row.cell) for row in assignments}
    assert sorted(
        (row.cell, partner) for row in assignments for partner in row.partners
    ) == sorted(expected)
    assert all(
        (row.meeting, partner) in task_cells
        for row in assignments
        for partner in row.partners
    )
    assert (
        np.unique_counts([row.meeting for row in assignments]).counts.max() <= 16
        and len(assignments) < len(expected) / 3
    )


def test_clusters_across_cells_match_brute_force(table):
    points = make_clustered_vectors(400, 12)
    points = np.vstack([points, points[:20] * 3, np.tile(points[30], (200, 1))])
    ids = np.random.default_rng(1).permutation(len(points)).tolist()
    norms = np.linalg.norm(points, axis=1)
    is_similar = points @ points.T / np.outer(norms, norms) >= 0.9
    expected = brute_force_connected_components(ids, lambda i, j: is_similar[i, j])
    clusters_df = cosine_clusters(
        table(VECTOR_SCHEMA, zip(ids, points.tolist(), ["extra"] * len(ids))),
        cell_points=60,
    )
    assert_rows(
        clusters_df, [(id_, *row, id_ == row[1]) for id_, row in zip(ids, expected)]
    )


def test_prunes_distant_cell_pairs(table):
    circle = [
        (str(step).encode(), [math.cos(step / 100), math.sin(step / 100)])
        for step in range(628)
    ]
    points_df, pairs_df = split_into_cells(
        table("digest BINARY, unit ARRAY<DOUBLE>", circle), 0.02, 60
    )
    sizes = [size for _, size in points_df.groupBy("cell").count().collect()]
    assert max(sizes) <= 60 and sum(sizes) == 628 and pairs_df.count() < 4 * len(sizes)


@pytest.mark.parametrize(
    "spacing", [1e-12, 1e12], ids=["near copies", "all equally far"]
)
def test_degenerate_points_partition_into_bounded_cells_with_correct_distances(
    table, spacing
):
    vectors = 1 + np.eye(64) * spacing
    rows = [
        (str(i).encode(), (row / np.linalg.norm(row)).tolist())
        for i, row in enumerate(vectors)
    ]
    rows.append((b"shorter", [1.0]))
    points = split_into_cells(
        table("digest BINARY, unit ARRAY<DOUBLE>", rows), 0.5, 24
    )[0].collect()
    centres = {point.cell: point.unit for point in points if point.distance == 0}
    assert sorted((point.digest, point.unit) for point in points) == sorted(rows)
    assert np.unique_counts([point.cell for point in points]).counts.max() <= 24
    for point in points:
        assert point.lineage[-1] == point.cell
        assert math.isclose(point.distance, math.dist(point.unit, centres[point.cell]))


def test_query_plans_avoid_string_casts_and_zip_with(table, written, capsys):
    cosine_pairs(
        table(VECTOR_SCHEMA, [(*row, None) for row in enumerate(np.eye(30).tolist())]),
        cell_points=25,
    )
    for df in written:
        if "digest" in df.columns:
            df.explain()
    plans = capsys.readouterr().out
    assert plans and "zip_with" not in plans and "as string" not in plans


INVALID_VECTORS = [
    None,
    [],
    [0.0] * 4,
    [1.0, None, 0.0, 0.0],
    [math.nan, 0.0, 0.0, 0.0],
    [-math.inf, 0.0, 0.0, 0.0],
]
BOUNDARY_VECTOR_ROWS = [
    (20, [1e300, 0.0, 0.0, 0.0]),
    (21, [9.0, 3.0, 3.0, 1.0]),
    (22, [9.0, -3.0, -3.0, -1.001]),
    (23, [1.0]),
]


def test_handles_invalid_vectors_null_or_duplicate_keys_and_exact_threshold(table):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        *BOUNDARY_VECTOR_ROWS,
        (23, [1.0]),
        (None, [1e-300]),
        (None, [0.0, 1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22]] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    expected += [(23, 2, 23, True)] * 2 + [(None, 2, 23, False), (None, 0, None, True)]
    assert_rows(
        cosine_clusters(table(VECTOR_SCHEMA, [(*row, None) for row in rows])), expected
    )
    assert cosine_clusters(table(VECTOR_SCHEMA, [])).collect() == []


def test_pairs_use_min_key_per_unit_vector(table):
    rows = [*BOUNDARY_VECTOR_ROWS, (5, [18.0, 6.0, 6.0, 2.0])]
    assert_rows(
        cosine_pairs(table(VECTOR_SCHEMA, [(*row, None) for row in rows])), [(5, 20)]
    )


def test_deduplicates_only_identical_unit_vectors(table):
    vectors = [
        [1.0, 0.0],
        [1.0, -0.0],
        [2.0, 0.0],
        [5.0, 6.0],
        [6.0, 5.0],
        [-5.0, -6.0],
        None,
        None,
    ]
    assert_rows(
        cosine_pairs(
            table(VECTOR_SCHEMA, [(*row, None) for row in enumerate(vectors)])
        ),
        [(0, 1), (3, 4)],
    )


def test_connected_components_of_chain_and_star_graphs(table):
    chain = np.random.default_rng(0).permutation(30).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 30)] + [
        (node, 100) for node in [*range(101, 200), 500]
    ]
    assert_rows(find_min_reachable_nodes(table("a BIGINT, b BIGINT", edges)), expected)
