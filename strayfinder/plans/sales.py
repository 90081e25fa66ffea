"""Prepare all parcel sales for modelling the estimate error, training on earlier sales and holding out later ones."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from strayfinder.functions.columns import not_null, require_columns
from strayfinder.operators.cleaning import nullify_non_finite
from strayfinder.operators.encoding import GROUP_WIDTH, OneHotEncoder
from strayfinder.operators.fences import EXTREME_MULTIPLIER, TOLERANCE, fit_group_fences
from strayfinder.operators.joins import lookup_join
from strayfinder.operators.kmeans import KMeans
from strayfinder.operators.scaling import MIN_MAX, Scaler
from strayfinder.operators.splitting import (
    SEED,
    SPLITS,
    split_features_and_target,
    time_split,
    filter_train_rows,
)
from strayfinder.plans.homes import KEY, LOCATION_PRICE, LOCATION_PRICE_CLUSTERS
from strayfinder.sources.output import JobOutput
from strayfinder.sources.scratch import localize, materialize
from strayfinder.sources.sizes import repartition_for_compute
from strayfinder.sources.tables import load

VALIDATE_FROM = "2017-08-01"
TEST_FROM = "2017-11-01"

FEATURES = (
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "latitude",
    "longitude",
)
TARGET = "abs_logerror"
CATEGORICALS = ("fips", "propertycountylandusecode", "propertyzoningdesc")

# The reference level, which gets no indicator column and is the baseline for the other levels.
LEFT_OUT_LEVELS = {"fips": 6111}

# Maps each column that is scaled in place to the name of its inverse-transformed column.
RESTORED_NAMES = {
    "calculatedfinishedsquarefeet": "restored_area",
    "structuretaxvaluedollarcnt": "restored_structure_value",
    "landtaxvaluedollarcnt": "restored_land_value",
}


def split_sales(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Inner-join dated sales to parcels and materialize the key, ``split`` and ``columns`` so the join runs once.

    ``columns`` may include columns of either table, ``abs_logerror`` and the unrounded ``ppsqft``.
    """
    sales_df = load(spark, data_dir, "parcel_transactions").filter(
        not_null("transactiondate")
    )
    joined_df = nullify_non_finite(
        lookup_join(sales_df, load(spark, data_dir, "parcels"), ["parcelid"], "inner")
    )
    enriched_df = joined_df.withColumns(
        {
            "split": time_split(col("transactiondate"), VALIDATE_FROM, TEST_FROM),
            "abs_logerror": F.abs("logerror"),
            "ppsqft": try_divide("taxvaluedollarcnt", "calculatedfinishedsquarefeet"),
        }
    )
    require_columns(enriched_df, columns)
    return materialize(enriched_df.select(*dict.fromkeys([KEY, "split", *columns])))


def feature_target_tables(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the six ``features_<split>`` and ``target_<split>`` tables, and return them joined on key and split."""
    output = JobOutput(spark, output_dir)

    def write_splits(prefix: str, df: DataFrame) -> DataFrame:
        split_dfs = [
            output.write(f"{prefix}_{split}", df.filter(col("split") == split))
            for split in SPLITS
        ]
        return reduce(DataFrame.union, split_dfs)

    features_df, target_df = split_features_and_target(
        split_sales(spark, data_dir, [*features, target]), KEY, features, target
    )
    return write_splits("features", features_df).join(
        write_splits("target", target_df), [KEY, "split"]
    )


def scale_replace_and_invert(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = tuple(RESTORED_NAMES),
    kind: str = MIN_MAX,
    output_dir: str | None = None,
) -> DataFrame:
    """Scale columns in place with a scaler fitted on train, then inverse-transform them from the saved outputs.

    ``kind`` is ``min_max`` or ``standard``. Writes ``scaled_sales``, without the original values, and the ``scaler``.
    """
    output = JobOutput(spark, output_dir)
    sales_df = split_sales(spark, data_dir, columns)
    scaler = Scaler.fit(filter_train_rows(sales_df), columns, kind)
    scaler.save(spark, output.path("scaler"))
    scaled_df = output.write("scaled_sales", scaler.transform(sales_df))
    restored_df = Scaler.load(spark, output.path("scaler")).invert(
        scaled_df, "restored_{}"
    )
    return restored_df.withColumnsRenamed(
        {f"restored_{column}": name for column, name in RESTORED_NAMES.items()}
    )


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    categoricals: Sequence[str] = CATEGORICALS,
    output_dir: str | None = None,
) -> DataFrame:
    """One-hot encode the categoricals using the levels seen in train, and list each row's active indicators.

    Writes the ``vocabulary``, and ``encoded_sales`` partitioned by split. Indicators beyond the first group
    of columns go to ``encoded_sales_2`` and so on, which have the same keys.
    """
    output = JobOutput(spark, output_dir)
    sales_df = split_sales(spark, data_dir, categoricals)
    encoder = OneHotEncoder.fit(
        filter_train_rows(sales_df), categoricals, LEFT_OUT_LEVELS
    )
    encoder.save(output.path("vocabulary"))
    levels_df = materialize(encoder.look_up(sales_df))
    indicator_count = encoder.vocabulary.count()
    # Sort while the rows are narrow so the writer does not have to sort rows with hundreds of columns.
    narrow_df = repartition_for_compute(
        levels_df, KEY, effort=min(indicator_count, GROUP_WIDTH)
    ).sortWithinPartitions("split")
    for group_number, encoded_df in enumerate(
        encoder.indicator_groups(narrow_df), start=1
    ):
        output.write(
            "encoded_sales" if group_number == 1 else f"encoded_sales_{group_number}",
            encoded_df,
            partition_by=["split"],
        )
    hot_indicators = encoder.hot_labels().alias("hot_indicators")
    return levels_df.select(
        KEY, "split", lit(indicator_count).alias("indicator_count"), hot_indicators
    )


def location_price_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = LOCATION_PRICE_CLUSTERS,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit k-means on location and price per square foot in train, and assign clusters to the sales of every split.

    Writes the ``scaler`` and the ``centres`` for assigning clusters to new sales.
    """
    sales_df, scaler, model = _cluster_sales(spark, data_dir, k, seed)
    output = JobOutput(spark, output_dir)
    scaler.save(spark, output.path("scaler"))
    model.save(spark, output.path("centres"))
    centroid = model.centre_of(col("cluster_id")).alias("centre")
    return sales_df.select(KEY, "split", *model.columns, "cluster_id", centroid)


def cluster_error_outliers(
    spark: SparkSession,
    data_dir: str,
    k: int = LOCATION_PRICE_CLUSTERS,
    seed: int = SEED,
    multiplier: float = EXTREME_MULTIPLIER,
) -> DataFrame:
    """Flag sales whose estimate error exceeds their location-price cluster's upper IQR fence, fitted on train."""
    sales_df, _, _ = _cluster_sales(spark, data_dir, k, seed)
    fences_df = localize(
        fit_group_fences(
            filter_train_rows(sales_df), ["cluster_id"], [TARGET], multiplier
        )
    )
    return lookup_join(sales_df, fences_df, ["cluster_id"]).selectExpr(
        KEY,
        "cluster_id",
        TARGET,
        f"{TARGET}_upper AS upper_bound",
        f"coalesce({TARGET} - upper_bound > {TOLERANCE}D, false) AS is_outlier",
    )


def _cluster_sales(
    spark: SparkSession, data_dir: str, k: int, seed: int
) -> tuple[DataFrame, Scaler, KMeans]:
    sales_df = nullify_non_finite(
        split_sales(spark, data_dir, [*LOCATION_PRICE, TARGET])
    ).dropna(subset=LOCATION_PRICE)
    scaler = Scaler.fit(filter_train_rows(sales_df), LOCATION_PRICE)
    scaled_df = scaler.transform(sales_df, "scaled_{}")
    model = KMeans.fit(
        filter_train_rows(scaled_df), KEY, scaler.names("scaled_{}"), k, seed
    )
    return scaled_df.withColumn("cluster_id", model.nearest()), scaler, model
