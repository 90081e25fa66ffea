"""Tests for density-based clustering, novelty detection and neighbour distances against brute-force results."""

import math
from functools import partial

import numpy as np
import pytest

from strayfinder.operators.components import connected_components
from strayfinder.operators.density import clusters, neighbours
from strayfinder.operators.density.clusters import dbscan, dbscan_sweep
from strayfinder.operators.density.grid import Grid, DbscanParams, Space
from strayfinder.operators.density.neighbours import candidate_pairs, with_core_distance
from strayfinder.operators.density.novelty import DensityBaseline
from strayfinder.operators.density.selection import RADII, score_settings
from strayfinder.plans import groceries
from strayfinder.sources.versions import read_table
from tests import brute_force
from tests.comparing import assert_rows, collect_rows
from tests.tables import read_rows


@pytest.fixture
def points_table(table):
    """Return a factory that builds a DataFrame of points keyed by row index, along with its feature column names."""

    def build(points):
        features = [f"f{axis}" for axis in range(len(points[0]))]
        schema = ", ".join(["id BIGINT", *[f"{name} DOUBLE" for name in features]])
        return (
            table(
                schema, [(point_id, *point) for point_id, point in enumerate(points)]
            ),
            features,
        )

    return build


def assert_labels_equal_brute_force(points_table, points, param_grid):
    df, features = points_table(points.tolist())
    labelled_df = dbscan_sweep(df, "id", Space.own_units(df, features), param_grid)
    expected = [
        (setting_id, point_id, int(label), bool(is_core))
        for setting_id, params in enumerate(param_grid, start=1)
        for point_id, (label, is_core) in enumerate(
            zip(*brute_force.dbscan(points, params.eps, params.min_samples))
        )
    ]
    assert_rows(labelled_df.select("setting", "id", "label", "is_core"), expected)


def generate_diagonal_points(rng, size, offset):
    """Sample points on a short diagonal segment at distance ``offset`` from the line y = x."""
    positions = rng.uniform(0, 0.3, size)
    return np.column_stack(
        [positions + offset / math.sqrt(2), positions - offset / math.sqrt(2)]
    )


def test_eps_is_inclusive_and_null_or_non_finite_rows_get_null_labels(points_table):
    df, features = points_table(
        [
            (x,)
            for x in (0.0, 1.0, 2.0, 10.0, 11.0, 12.0, 50.0, None, math.nan, math.inf)
        ]
    )
    labelled_df = dbscan(
        df, "id", Space.own_units(df, features), DbscanParams(1, 3)
    ).orderBy("id")
    labels, is_core = zip(*collect_rows(labelled_df.select("label", "is_core")))
    assert labels == (0, 0, 0, 1, 1, 1, -1, None, None, None)
    assert is_core == (False, True, False, False, True, False, False, None, None, None)


@pytest.mark.parametrize("dimensions", [2, 4])
def test_labels_match_brute_force_on_blobs_lattices_and_duplicates(
    points_table, dimensions
):
    rng = np.random.default_rng(dimensions)
    blobs = [
        rng.normal(rng.uniform(-1, 1, dimensions), stddev, (150, dimensions))
        for stddev in (0.02, 0.1, 0.2)
    ]
    lattice = rng.integers(-10, 10, (300, dimensions)) / 10
    points = rng.permutation(np.vstack([*blobs, lattice, np.zeros((400, dimensions))]))
    param_grid = [
        DbscanParams(0.1, 4),
        DbscanParams(0.1, 20),
        DbscanParams(0.3, 12),
        DbscanParams(0.05, 1),
        DbscanParams(9, 2_000),
    ]
    assert_labels_equal_brute_force(points_table, points, param_grid)


def test_dense_cells_merge_only_when_a_pair_is_within_eps(
    points_table, without_broadcasts
):
    rng = np.random.default_rng(7)
    lines = [generate_diagonal_points(rng, 700, offset) for offset in (0, 1.01, 2.02)]
    points = np.vstack([*lines, generate_diagonal_points(rng, 1, 0.011)])
    assert brute_force.dbscan(points, 1, 5)[0][[0, 700, 1_400]].tolist() == [0, 0, 1]
    assert_labels_equal_brute_force(points_table, points, [DbscanParams(1, 5)])


def test_labels_match_brute_force_with_distributed_connected_components(
    points_table, monkeypatch
):
    monkeypatch.setattr(
        clusters,
        "connected_components",
        partial(connected_components, small_graph_edges=0),
    )
    line = np.arange(0, 3, 0.1)[:, None]
    assert_labels_equal_brute_force(
        points_table, np.vstack([line, line + 4, [[9]]]), [DbscanParams(0.25, 3)]
    )


def test_grid_rejects_eps_too_small_for_data_range(points_table):
    df, features = points_table([(0.0, 0.0), (1e12, 1.0)])
    with pytest.raises(ValueError, match="eps is too small"):
        Grid(Space.own_units(df, features), [DbscanParams(0.001)])


def test_novelty_matches_brute_force_near_dense_cluster_boundary(
    spark, points_table, tmp_path
):
    rng = np.random.default_rng(8)
    train_points = np.vstack(
        [generate_diagonal_points(rng, 2_000, 0), [(0, 0), (1, 1)]]
    )
    just_inside = generate_diagonal_points(rng, 40, 0.0999)
    just_outside = generate_diagonal_points(rng, 40, -0.1001)
    test_points = np.vstack(
        [just_inside, just_outside, rng.uniform(-0.3, 1.3, (200, 2))]
    )
    DensityBaseline.fit(*points_table(train_points.tolist())).save(tmp_path)

    df, _ = points_table([*test_points.tolist(), (1e300, 0.0), (None, 0.0)])
    is_novel = [
        row.is_novel
        for row in DensityBaseline.load(spark, tmp_path)
        .score(df)
        .orderBy("id")
        .collect()
    ]
    core_points = train_points[brute_force.dbscan(train_points, 0.1, 20)[1]]
    assert is_novel == [
        *(brute_force.pairwise_distances(test_points, core_points).min(axis=1) > 0.1),
        True,
        None,
    ]
    assert set(is_novel[:40]) == {False} and set(is_novel[40:80]) == {True}


@pytest.mark.parametrize("dimensions, k", [(1, 1), (3, 20), (5, 3)])
def test_core_distances_match_brute_force_across_densities(points_table, dimensions, k):
    rng = np.random.default_rng(9)
    blobs = [rng.normal(0.5, stddev, (300, dimensions)) for stddev in (1e-12, 1e-3, 1)]
    duplicates = [
        np.full((count, dimensions), coordinate)
        for count, coordinate in ((50, 0), (k // 2, 1), (1, 40))
    ]
    points = np.vstack([*blobs, *duplicates])
    df, features = points_table(points.tolist())
    actual = (
        with_core_distance(df, Space.own_units(df, features), k)
        .orderBy("id")
        .toArrow()["core_distance"]
    )
    np.testing.assert_allclose(
        actual,
        np.sort(brute_force.pairwise_distances(points, points))[:, k - 1],
        rtol=1e-12,
        atol=2e-15,
    )


def test_candidate_pair_count_is_bounded_for_distant_outliers(points_table):
    rng = np.random.default_rng(11)
    points = np.vstack([rng.normal(0, 0.01, (20_000, 3)), rng.uniform(-1, 1, (10, 3))])
    df, features = points_table(points.tolist())
    pair_counts_df = (
        candidate_pairs(df, Space.unit_cube(df, features), 20)
        .groupBy("x0", "x1", "x2")
        .count()
    )
    counts = pair_counts_df.toArrow()["count"].to_numpy()
    assert len(counts) == len(points) and counts.max() < len(points) / 10


def test_core_distances_are_null_with_too_few_points(points_table):
    df, features = points_table([(0.0,), (1.0,), (None,)])
    assert_rows(
        with_core_distance(df, Space.unit_cube(df, features), 3),
        [(0, 0.0, None), (1, 1.0, None)],
    )


def test_approximate_clusters_are_bounded_by_exact_clusters_at_inner_and_outer_eps(
    spark, awkward_dir
):
    customers = read_rows(awkward_dir, "grocery_customers")
    label_by_customer = dict(
        collect_rows(groceries.approx_density_clusters(spark, awkward_dir))
    )
    scaled = brute_force.min_max_scale(
        np.array(
            [[row[name] for name in groceries.PRODUCTS] for row in customers], float
        )
    )
    is_valid = ~np.isnan(scaled).any(axis=1)
    labels = np.array(
        [label_by_customer[row["customer_id"]] for row in customers], float
    )
    assert (np.isnan(labels) == ~is_valid).all()

    points, labels = scaled[is_valid], labels[is_valid]
    (inner_labels, is_inner_core), (outer_labels, is_outer_core) = (
        brute_force.dbscan(points, eps, 20) for eps in (0.1, 0.11)
    )
    assert (labels[outer_labels == -1] == -1).all() and (
        inner_labels[labels == -1] == -1
    ).all()
    assert all(
        len(set(labels[is_inner_core & (inner_labels == cluster)])) == 1
        for cluster in set(inner_labels[is_inner_core])
    )
    adjacency = brute_force.pairwise_distances(points, points) <= 0.11
    for label in set(labels) - {-1}:
        member_adjacency = adjacency[labels == label]
        assert any(
            member_adjacency[:, is_outer_core & (outer_labels == cluster)]
            .any(axis=1)
            .all()
            for cluster in set(outer_labels[is_outer_core])
        )


def test_score_settings_materializes_points_but_not_pairs(points_table, written):
    df, features = points_table(
        np.random.default_rng(12).normal(0, 1, (1_000, 3)).tolist()
    )
    score_settings(df, Space.unit_cube(df, features))
    assert max(materialized_df.count() for materialized_df in written) == 1_000


def test_noise_counts_match_brute_force_across_many_partitions_and_batches(
    spark, points_table, monkeypatch, request
):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 45)
    request.addfinalizer(
        partial(spark.conf.unset, "spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    monkeypatch.setattr(neighbours, "_PATCHES_PER_LANE", 3)
    monkeypatch.setattr(neighbours, "_LEVEL_BITS", 2)
    rng = np.random.default_rng(13)
    blobs = [rng.normal(0.5, stddev, (250, 2)) for stddev in (0.001, 0.02, 0.2)]
    points = np.vstack([*blobs, rng.integers(0, 10, (130, 2)) / 10, np.zeros((40, 2))])
    df, features = points_table(points.tolist())
    candidates = score_settings(
        df, Space.own_units(df, features), (0.001, 0.003, 0.01, 0.03, 0.1, 0.3)
    )
    assert len(candidates) == 15
    for candidate in candidates:
        expected_noise = (
            brute_force.dbscan(points, candidate.eps, candidate.min_samples)[0] == -1
        ).sum()
        assert (candidate.points, candidate.noise) == (len(points), expected_noise)


def test_selected_params_flag_injected_outliers_but_not_border_points(
    spark, data_dir, tmp_path
):
    rng = np.random.default_rng(10)
    centres = np.array([(0.25, 0.25, 0.25), (0.7, 0.7, 0.6)])
    uniform_points = rng.uniform(0, 1, (60, 3))
    injected_outliers = uniform_points[
        brute_force.pairwise_distances(uniform_points, centres).min(axis=1) > 0.35
    ]
    points = np.vstack(
        [injected_outliers, *[rng.normal(centre, 0.04, (600, 3)) for centre in centres]]
    )
    input_dir = data_dir(
        grocery_customers=[
            (customer_id, "shop", *point)
            for customer_id, point in enumerate(points.tolist())
        ]
    )

    labelled_rows = groceries.dbscan_parameter_selection(
        spark, input_dir, output_dir=tmp_path
    ).collect()
    assert {row.customer_id for row in labelled_rows if row.is_outlier} == set(
        range(len(injected_outliers))
    )
    assert {row.label for row in labelled_rows} == {-1, 0, 1}
    scaled = brute_force.min_max_scale(points)
    for row in read_table(spark, tmp_path / "candidates").collect():
        assert (
            row.noise
            == (brute_force.dbscan(scaled, row.eps, row.min_samples)[0] == -1).sum()
        )


def test_same_radii_detect_injected_outliers_at_10x_scale(spark, data_dir, tmp_path):
    rng = np.random.default_rng(10)
    centres = np.array([(0.25, 0.25, 0.25), (0.7, 0.7, 0.6)])
    uniform_points = rng.uniform(0, 1, (600, 3))
    injected_outliers = uniform_points[
        brute_force.pairwise_distances(uniform_points, centres).min(axis=1) > 0.35
    ]
    points = np.vstack(
        [
            injected_outliers,
            *[rng.normal(centre, 0.04, (6_000, 3)) for centre in centres],
        ]
    )
    input_dir = data_dir(
        grocery_customers=[
            (customer_id, "shop", *point)
            for customer_id, point in enumerate(points.tolist())
        ]
    )

    outliers_df = groceries.dbscan_parameter_selection(
        spark, input_dir, output_dir=tmp_path
    ).filter("is_outlier")
    assert_rows(outliers_df.select("customer_id"), zip(range(len(injected_outliers))))
    assert_rows(
        read_table(spark, tmp_path / "candidates").select("eps").distinct(),
        zip(RADII[:-1]),
    )
