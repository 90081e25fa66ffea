"""Outlier detection for wholesale customers, based on annual spending in five product categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, count_if, lit

from strayfinder.operators.binning import compute_binned_counts, pair_grid
from strayfinder.operators.density.clusters import (
    NOISE,
    dbscan,
    dbscan_sweep,
    label_counts,
)
from strayfinder.operators.density.cores import find_noise_rows
from strayfinder.operators.density.grid import DbscanParams, Space
from strayfinder.operators.density.neighbours import with_core_distance
from strayfinder.operators.density.selection import (
    MIN_SAMPLES,
    select_best_candidate,
    score_settings,
)
from strayfinder.operators.fences import (
    MILD_MULTIPLIER,
    count_outliers,
    find_outliers,
    fit_approx_fences,
    fit_fences,
)
from strayfinder.operators.quantiles import group_quantiles
from strayfinder.operators.sigma import sigma_outliers
from strayfinder.sources.output import JobOutput
from strayfinder.sources.scratch import create_literal_df, materialize
from strayfinder.sources.tables import load

PRODUCTS = ("fresh", "milk", "grocery", "frozen", "delicassen")
MAIN_PRODUCTS = ("fresh", "milk", "grocery")
OTHER_PRODUCTS = ("frozen", "grocery", "delicassen")

# (eps, min_samples) pairs, ordered from strict to lenient.
SWEEP_SETTINGS = ((0.1, 20), (0.2, 20), (0.7, 5))

_SCALED = "scaled_{}"


def grocery_density_clusters(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = MAIN_PRODUCTS,
    eps: float = 0.1,
    min_samples: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster customers with DBSCAN on their scaled spending. Label -1 marks outliers.

    Writes ``labelled_customers``, which includes all original columns, and ``customers_per_label``.
    """
    customers, space = _load_customers_and_feature_space(spark, data_dir, features)
    labelled = dbscan(customers, "customer_id", space, DbscanParams(eps, min_samples))
    output = JobOutput(spark, output_dir)
    stored = output.write(
        "labelled_customers", space.scaler.transform(labelled, _SCALED)
    )
    output.write("customers_per_label", label_counts(stored, "customers"))
    return stored.select("customer_id", *space.scaler.names(_SCALED), "label")


def grocery_dbscan_sweep(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = OTHER_PRODUCTS,
    settings: Sequence[tuple[float, int]] = SWEEP_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare cluster sizes and outlier counts across DBSCAN parameter settings.

    Writes each customer's scaled features and label for every setting to ``sweep_labels``.
    """
    customers, space = _load_customers_and_feature_space(spark, data_dir, features)
    points = customers.select("customer_id", *features)
    labels = dbscan_sweep(
        points, "customer_id", space, [DbscanParams(*setting) for setting in settings]
    )
    stored = JobOutput(spark, output_dir).write(
        "sweep_labels", space.scaler.transform(labels, _SCALED).drop(*features)
    )
    cluster_sizes = (
        stored.dropna(subset="label")
        .groupBy("setting", "label")
        .agg(count("*").alias("customers"))
    )
    setting_rows = [
        (index, float(eps), min_samples)
        for index, (eps, min_samples) in enumerate(settings, start=1)
    ]
    settings_df = create_literal_df(
        spark, setting_rows, "setting INT, eps DOUBLE, min_samples INT"
    )
    return cluster_sizes.join(broadcast(settings_df), "setting").select(
        "setting", "label", "eps", "min_samples", "customers"
    )


def grocery_cluster_profiles(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MAIN_PRODUCTS
) -> DataFrame:
    """Summarize the size and spending of each cluster and the noise group, to help identify true outliers."""
    customers, space = _load_customers_and_feature_space(spark, data_dir, features)
    labelled = dbscan(customers, "customer_id", space)
    members = materialize(
        labelled.dropna(subset="label").select("label", "is_core", *features)
    )
    cluster_stats = members.groupBy("label").agg(
        count("*").alias("customers"),
        count_if("is_core").alias("core_customers"),
        *[F.max(name).alias(f"max_{name}") for name in features],
    )
    return cluster_stats.join(
        group_quantiles(members, ["label"], features, [0.5]), "label"
    ).select(
        "label",
        "customers",
        "core_customers",
        *[col(name)[0].alias(f"median_{name}") for name in features],
        *[f"max_{name}" for name in features],
    )


def grocery_cluster_pair_grid(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = MAIN_PRODUCTS,
    cells: int = 10,
) -> DataFrame:
    """Count customers by feature pair, grid cell and label, for scatter plots coloured by cluster."""
    customers, space = _load_customers_and_feature_space(spark, data_dir, features)
    grid = pair_grid(
        dbscan(customers, "customer_id", space), features, ["label"], cells
    )
    return grid.withColumnRenamed("row_count", "customers")


def grocery_neighbour_distances(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = MAIN_PRODUCTS,
    min_samples: int = 20,
) -> DataFrame:
    """Compute each customer's core distance (the smallest radius that makes it a core point) to help tune ``eps``."""
    customers, space = _load_customers_and_feature_space(spark, data_dir, features)
    return with_core_distance(customers, space, min_samples).select(
        "customer_id", "core_distance"
    )


def approx_density_clusters(
    spark: SparkSession,
    data_dir: str,
    eps: float = 0.1,
    min_samples: int = 20,
    slack: float = 0.1,
) -> DataFrame:
    """Run approximate DBSCAN on all five products, allowing a ``slack`` tolerance beyond ``eps`` for speed."""
    customers, space = _load_customers_and_feature_space(spark, data_dir, PRODUCTS)
    return dbscan(
        customers, "customer_id", space, DbscanParams(eps, min_samples, slack)
    ).select("customer_id", "label")


def dbscan_parameter_selection(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = MAIN_PRODUCTS,
    radii: Sequence[float] = (),
    min_samples: Sequence[int] = MIN_SAMPLES,
    output_dir: str | None = None,
) -> DataFrame:
    """Label customers using the DBSCAN parameters whose outliers are least sensitive to ``eps``.

    Every row includes the selected parameters. Scores for all settings are written to ``candidates``.
    """
    customers, space = _load_customers_and_feature_space(spark, data_dir, features)
    candidates = score_settings(customers, space, radii, min_samples)
    best = select_best_candidate(candidates)

    output = JobOutput(spark, output_dir)
    schema = "eps DOUBLE, min_samples INT, points BIGINT, noise BIGINT, persistent BIGINT, score DOUBLE"
    output.write("candidates", create_literal_df(spark, candidates, schema))
    output.report("chosen_setting", best._asdict())
    return dbscan(
        customers, "customer_id", space, DbscanParams(best.eps, best.min_samples)
    ).select(
        "customer_id",
        "label",
        (col("label") == NOISE).alias("is_outlier"),
        lit(float(best.eps)).alias("eps"),
        lit(best.min_samples).alias("min_samples"),
        lit(best.score).alias("separation_score"),
    )


def detector_agreement(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MAIN_PRODUCTS
) -> DataFrame:
    """Run the IQR fence, sigma and density detectors and report which of them flag each outlier."""
    customers = _load_customers(spark, data_dir)
    key = ["customer_id"]
    outliers = {
        "by_fence": find_outliers(customers, fit_fences(customers, features), key),
        "by_sigma": sigma_outliers(customers, features, key),
        "by_density": find_noise_rows(customers, Space.unit_cube(customers, features)),
    }
    fence, sigma, density = (
        df.select(*key, lit(name).alias("detector")) for name, df in outliers.items()
    )
    votes = fence.unionByName(sigma).unionByName(density).groupBy(*key)
    flags = votes.agg(
        *[bool_or(col("detector") == name).alias(name) for name in outliers]
    )
    return flags.withColumn("votes", sum(col(name).cast("int") for name in outliers))


def binned_value_counts(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a spending histogram for each product, using equal-width, right-closed bins."""
    return compute_binned_counts(_load_customers(spark, data_dir), PRODUCTS, bins)


def pair_density_grid(spark: SparkSession, data_dir: str, cells: int = 10) -> DataFrame:
    """Count customers by product pair, grid cell and channel, for a pair plot."""
    grid = pair_grid(_load_customers(spark, data_dir), PRODUCTS, ["channel"], cells)
    return grid.withColumnRenamed("row_count", "customers")


def approx_iqr_fences(
    spark: SparkSession, data_dir: str, multiplier: float = MILD_MULTIPLIER
) -> DataFrame:
    """Compute IQR fences from approximate quartiles, with exact counts of the values outside them."""
    customers = _load_customers(spark, data_dir)
    return count_outliers(
        customers, fit_approx_fences(customers, PRODUCTS, multiplier)
    ).select(
        "column_name",
        "n",
        "q1",
        "q3",
        "lower_bound",
        "upper_bound",
        "low_outliers",
        "high_outliers",
    )


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "grocery_customers")


def _load_customers_and_feature_space(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> tuple[DataFrame, Space]:
    customers = _load_customers(spark, data_dir)
    return customers, Space.unit_cube(customers, features)
