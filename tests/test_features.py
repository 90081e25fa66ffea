"""Tests for dataset splitting, scaling, one-hot encoding, k-means and the feature engineering jobs."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from strayfinder.operators.encoding import OneHotEncoder
from strayfinder.operators.kmeans import KMeans
from strayfinder.operators.scaling import STANDARD, Scaler
from strayfinder.operators.splitting import random_split, split_sizes
from strayfinder.plans import homes, profiles, sales
from strayfinder.plans.homes_sql import UNSCALED_HOME_FEATURES
from strayfinder.plans.sales_sql import SCALED_LOCATIONS_AND_PRICES
from strayfinder.sources.versions import read_table
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.tables import read_rows


def assert_near_optimal_clustering(points, labels, centres):
    distances = brute_force.pairwise_distances(points, centres)
    np.testing.assert_allclose(
        distances[np.arange(len(points)), labels], distances.min(axis=1), atol=1e-12
    )
    means = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(len(centres))]
    )
    assert np.linalg.norm(means - centres, axis=1).max() < 0.01
    assert (distances.min(axis=1) ** 2).sum() <= 1.1 * brute_force.best_kmeans_cost(
        points, len(centres)
    )


@pytest.mark.parametrize(
    "rows, sizes",
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (2, (0, 1, 1)),
        (13, (7, 3, 3)),
        (100, (56, 24, 20)),
    ],
)
def test_held_out_sizes_are_rounded_up(spark, rows, sizes):
    split_df, reported_sizes = random_split(spark.range(rows), "id")
    assert tuple(reported_sizes.values()) == sizes
    assert Counter(row.split for row in split_df.collect()) == Counter(reported_sizes)


def test_split_depends_only_on_keys_and_seed(spark):
    df = spark.range(5_000).selectExpr("string(id) AS id")
    split_df, _ = random_split(df, "id")
    assert_rows(random_split(df.repartition(3), "id", bits_per_pass=3)[0], split_df)
    assert split_df.subtract(random_split(df, "id", seed=1)[0]).count() > 2_000


def test_split_has_exact_sizes_and_is_independent_of_key_order(
    spark, data_dir, tmp_path
):
    input_dir = data_dir(parcels=[{"parcelid": key} for key in range(10_001)])
    split_df = profiles.train_validate_test_split(spark, input_dir, output_dir=tmp_path)
    split_names = np.array([name for _, name in sorted(collect_rows(split_df))])
    assert Counter(split_names) == split_sizes(10_001)
    for name, fraction in (("train", 0.56), ("validate", 0.24), ("test", 0.2)):
        decile_fractions = np.array(
            [(decile == name).mean() for decile in np.array_split(split_names, 10)]
        )
        assert np.abs(decile_fractions - fraction).max() < 5 * math.sqrt(
            fraction * (1 - fraction) / 1_000
        )
    assert len(read_table(spark, tmp_path / "splits").columns) == 42


def test_scaling_is_unclipped_and_invertible_after_reload(spark, table, tmp_path):
    schema = "x DOUBLE, constant INT, empty DOUBLE"
    train_df = table(schema, [(0.0, 5, None), (10.0, 5, math.nan)])
    test_df = table(schema, [(20.0, 7, 1.0), (math.inf, 5, None)])
    assert_rows(
        Scaler.fit(train_df, train_df.columns).transform(test_df),
        [(2.0, 2.0, None), (None, 0.0, None)],
    )

    standard_scaler = Scaler.fit(train_df, train_df.columns, STANDARD)
    assert_rows(
        standard_scaler.transform(test_df), [(3.0, 2.0, None), (None, 0.0, None)]
    )
    standard_scaler.save(spark, tmp_path)
    assert_rows(
        Scaler.load(spark, tmp_path).invert(standard_scaler.transform(test_df)),
        [(20.0, 7.0, None), (None, 5.0, None)],
    )


def test_scaling_job_accepts_columns_and_scaler_type(spark, awkward_dir):
    result_pdf = (
        sales.scale_replace_and_invert(spark, awkward_dir, ["bedroomcnt"], STANDARD)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    train_values = result_pdf[result_pdf.split == "train"].bedroomcnt
    np.testing.assert_allclose(
        [train_values.mean(), train_values.std(ddof=0)], [0, 1], atol=1e-9
    )
    np.testing.assert_allclose(
        result_pdf.restored_bedroomcnt,
        result_pdf.restored_bedroomcnt.round(),
        atol=1e-9,
    )


def test_similar_categories_get_distinct_indicator_columns(spark, table, tmp_path):
    schema = "id INT, zone STRING, code INT, empty STRING"
    zones = ["R1", "r1", " r1", "r1_2", "", "it's ${env:HOME}", "x" * 500]
    train_df = table(
        schema, [(row_id, zone, row_id % 2, None) for row_id, zone in enumerate(zones)]
    )
    OneHotEncoder.fit(train_df, ["zone", "code", "empty"], leave_out={"code": 0}).save(
        tmp_path
    )

    encoder = OneHotEncoder.load(spark, tmp_path)
    levels_df = encoder.look_up(
        train_df.union(
            table(schema, [(98, "unseen", 7, "new"), (99, None, None, None)])
        )
    )
    [encoded_df] = encoder.indicator_groups(levels_df)
    assert (
        len({name.lower() for name in encoded_df.columns})
        == len(encoded_df.columns)
        == len(zones) + 2
    )
    expected = [
        (row_id, [f"zone_{zone}", *["code_1"] * (row_id % 2)])
        for row_id, zone in enumerate(zones)
    ]
    expected += [(98, []), (99, [])]
    assert_rows(levels_df.select("id", encoder.hot_labels()), expected)
    labels = {
        level.indicator: f"{level.column}_{level.value}"
        for level in sorted(encoder.vocabulary.collect())
    }
    assert_rows(
        [
            (row.id, [labels[name] for name in labels if row[name]])
            for row in encoded_df.collect()
        ],
        expected,
    )


def test_one_hot_encodes_high_cardinality_column(spark, data_dir, tmp_path):
    levels = range(10_001)
    parcels = [
        {"parcelid": level, "propertyzoningdesc": f"z{level}"} for level in levels
    ]
    input_dir = data_dir(
        parcels=parcels,
        parcel_transactions=[(n, n, 0.0, dt.date(2017, 1, 1)) for n in levels],
    )
    actual_df = sales.one_hot_encode(spark, input_dir, output_dir=tmp_path)
    assert_rows(
        actual_df,
        [
            (level, "train", 10_001, [f"propertyzoningdesc_z{level}"])
            for level in levels
        ],
    )
    active_indicators = []
    for file in tmp_path.glob("encoded_sales*/*/split=train/*.parquet"):
        indicators_pdf = (
            pq.ParquetFile(file).read().to_pandas().set_index("transaction_id")
        )
        active_indicators += [
            (indicators_pdf.index[row], indicators_pdf.columns[column])
            for row, column in np.argwhere(indicators_pdf.to_numpy())
        ]
    assert sorted(active_indicators) == [
        (level, f"propertyzoningdesc_z{level}") for level in levels
    ]


def test_kmeans_on_large_input_converges_near_optimum_and_is_deterministic(table):
    rng = np.random.default_rng(13)
    points = np.vstack(
        [rng.normal(rng.random(3), 0.1, (size, 3)) for size in range(300, 3_000, 300)]
    )
    df = table(
        "id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE",
        [(point_id, *point) for point_id, point in enumerate(points.tolist())],
    )
    model = KMeans.fit(df, "id", ["x", "y", "z"], 8)
    labels = df.orderBy("id").select(model.nearest()).toArrow()[0].to_numpy()
    assert len(points) == 13_500
    assert_near_optimal_clustering(points, labels, np.array(model.centres))
    np.testing.assert_allclose(
        KMeans.fit(df.repartition(3), "id", model.columns, 8).centres, model.centres
    )


def test_kmeans_finds_distant_singleton_cluster_regardless_of_partitioning(
    spark, table, tmp_path
):
    rng = np.random.default_rng(12)
    points = np.vstack(
        [
            *[rng.normal(centre, 0.001, (7_000, 2)) for centre in (0, 0.01, 0.02)],
            [(1, 1)],
        ]
    )
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    df = table("id BIGINT, x DOUBLE, y DOUBLE", [(-1, None, 0.0), *rows])
    KMeans.fit(df, "id", ["x", "y"], 4).save(spark, tmp_path)

    model = KMeans.load(spark, tmp_path)
    np.testing.assert_allclose(
        model.centres, [(0, 0), (0.01, 0.01), (0.02, 0.02), (1, 1)], atol=2e-4
    )
    np.testing.assert_allclose(
        KMeans.fit(df.repartition(5), "id", ["x", "y"], 4).centres,
        model.centres,
        atol=1e-12,
    )
    assert_rows(
        df.groupBy(model.nearest()).count(),
        [(None, 1), (0, 7_000), (1, 7_000), (2, 7_000), (3, 1)],
    )


def test_kmeans_terminates_with_fewer_distinct_points_than_clusters(table):
    model = KMeans.fit(
        table("id INT, x DOUBLE", [(n, 0.1 * (n % 2 + 1)) for n in range(30)]),
        "id",
        ["x"],
        3,
    )
    assert {round(x, 12) for [x] in model.centres} == {0.1, 0.2}


def test_sales_clusters_are_fit_on_train_and_outliers_use_per_cluster_iqr_bound(
    spark, awkward_dir
):
    clustered_df = sales.location_price_clusters(spark, awkward_dir)
    features = [f"scaled_{name}" for name in homes.LOCATION_PRICE]
    assert_matches_sql(
        clustered_df.drop("cluster_id", "centre"),
        SCALED_LOCATIONS_AND_PRICES,
        awkward_dir,
    )
    clustered_pdf = clustered_df.toArrow().to_pandas()
    train_pdf = clustered_pdf[clustered_pdf.split == "train"]
    centres = np.stack(train_pdf.groupby("cluster_id").centre.first())
    assert_near_optimal_clustering(
        train_pdf[features].to_numpy(), train_pdf.cluster_id.to_numpy(), centres
    )

    scored_pdf = sales.cluster_error_outliers(spark, awkward_dir).toArrow().to_pandas()
    scored_pdf = scored_pdf.merge(clustered_pdf, on=["transaction_id", "cluster_id"])
    errors = scored_pdf[scored_pdf.split == "train"].groupby("cluster_id").abs_logerror
    expected_bounds = scored_pdf.cluster_id.map(
        errors.quantile(0.75) + 3 * (errors.quantile(0.75) - errors.quantile(0.25))
    )
    assert len(scored_pdf) == len(clustered_pdf)
    np.testing.assert_allclose(scored_pdf.upper_bound, expected_bounds)
    assert (
        scored_pdf.is_outlier.equals(scored_pdf.abs_logerror > expected_bounds + 1e-9)
        and scored_pdf.is_outlier.any()
    )


def test_parcel_model_ready_scales_clusters_and_encodes_cleaned_homes(
    spark, awkward_dir, tmp_path
):
    features_df = homes.parcel_model_ready(spark, awkward_dir, output_dir=tmp_path)
    unscaled_df = Scaler.load(spark, tmp_path / "scaler").invert(features_df)
    expected_columns = run_sql(UNSCALED_HOME_FEATURES, awkward_dir).schema.names
    assert_matches_sql(
        unscaled_df.select(*expected_columns), UNSCALED_HOME_FEATURES, awkward_dir
    )

    features_pdf = features_df.toArrow().to_pandas()
    train_pdf = features_pdf[features_pdf.split == "train"]
    assert Counter(features_pdf.split) == split_sizes(len(features_pdf))
    assert set(train_pdf[homes.SCALED_FEATURES].min()) == {0} and set(
        train_pdf[homes.SCALED_FEATURES].max()
    ) == {1}
    points_pdf = train_pdf.dropna(subset=list(homes.LOCATION_PRICE))
    labels = points_pdf.filter(like="clusters_locationprice").to_numpy() @ np.arange(
        1, 8
    )
    centres = np.array(KMeans.load(spark, tmp_path / "centres").centres)
    assert_near_optimal_clustering(
        points_pdf[list(homes.LOCATION_PRICE)].to_numpy(), labels, centres
    )


def test_cleaning_raises_when_required_column_is_too_sparse(
    spark, awkward_dir, data_dir
):
    rows_by_table = {
        name: read_rows(awkward_dir, name)
        for name in ("parcels", "parcel_transactions", "parcel_codes")
    }
    rows_by_table["parcels"] = [
        {**parcel, "taxamount": None} for parcel in rows_by_table["parcels"]
    ]
    with pytest.raises(ValueError, match="sparse.*taxamount"):
        homes.parcel_wrangle_clean(spark, data_dir(**rows_by_table))


def test_rejects_unknown_features_and_target_leakage(spark, awkward_dir):
    with pytest.raises(ValueError, match="no column bedrooms"):
        sales.feature_target_tables(spark, awkward_dir, features=["bedrooms"])
    with pytest.raises(ValueError, match="cannot also be a feature"):
        sales.feature_target_tables(spark, awkward_dir, features=["abs_logerror"])
