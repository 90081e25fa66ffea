"""Build a clean table of single-unit homes from parcel and sales data, and prepare features for modelling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from strayfinder.functions.numbers import cut, map_codes, percent_rate, unit_price
from strayfinder.operators.cleaning import (
    Range,
    drop_columns,
    drop_rows_with_rare_nulls,
    drop_sparse,
    filter_by_ranges,
    nullify_non_finite,
)
from strayfinder.operators.density.clusters import dbscan
from strayfinder.operators.density.grid import DbscanParams, Space
from strayfinder.operators.encoding import Indicator, with_indicators
from strayfinder.operators.joins import latest_per_key, lookup_join
from strayfinder.operators.kmeans import KMeans
from strayfinder.operators.scaling import Scaler
from strayfinder.operators.splitting import SEED, random_split, filter_train_rows
from strayfinder.sources.cache import get_or_build_extract
from strayfinder.sources.output import JobOutput
from strayfinder.sources.scratch import materialize
from strayfinder.sources.tables import load, table_path

KEY = "transaction_id"
SALE_YEAR = 2017

# Columns included in the extract in addition to the row key.
SNAPSHOT_COLUMNS = """
    parcelid airconditioningtypeid airconditioningdesc architecturalstyletypeid architecturalstyledesc bathroomcnt
    bedroomcnt buildingclasstypeid buildingclassdesc buildingqualitytypeid decktypeid calculatedfinishedsquarefeet
    fips fireplacecnt fireplaceflag garagecarcnt garagetotalsqft hashottuborspa latitude longitude lotsizesquarefeet
    poolcnt poolsizesum propertycountylandusecode propertylandusetypeid propertylandusedesc propertyzoningdesc
    rawcensustractandblock regionidcity regionidcounty regionidneighborhood roomcnt threequarterbathnbr
    typeconstructiontypeid typeconstructiondesc unitcnt yearbuilt numberofstories structuretaxvaluedollarcnt
    taxvaluedollarcnt assessmentyear landtaxvaluedollarcnt taxamount censustractandblock logerror transactiondate
""".split()

# Coded attributes: <name>typeid is looked up in the code list <name>type to produce the column <name>desc.
DESCRIBED_CODES = (
    "airconditioning",
    "architecturalstyle",
    "buildingclass",
    "propertylanduse",
    "typeconstruction",
)

# Land use types that qualify as single-unit homes.
HOME_LAND_USES = (
    "Single Family Residential",
    "Townhouse",
    "Mobile Home",
    "Manufactured, Modular, Prefabricated Homes",
)

# County names by FIPS code.
COUNTIES = {6037: "LA", 6059: "Orange", 6111: "Ventura"}

# Inclusive upper bounds of the first two year-built bins.
ERA_ENDS = (1978, 2000)

PLAUSIBLE = {
    "bathroomcnt": Range(above=0, at_most=6),
    "bedroomcnt": Range(above=0, at_most=7),
    "tax_rate": Range(below=15),
}

# Columns dropped from the clean table, followed by additional columns that must be excluded from model input.
UNUSED_COLUMNS = (
    "lotsizesquarefeet",
    "regionidcity",
    "regionidcounty",
    "assessmentyear",
)
NON_FEATURES = """
    parcelid fips propertycountylandusecode propertylandusedesc rawcensustractandblock roomcnt yearbuilt
    censustractandblock logerror transactiondate
""".split()

# Features to scale, followed by the subset used for location-price clustering.
SCALED_FEATURES = """
    bathroomcnt bedroomcnt calculatedfinishedsquarefeet latitude longitude propertylandusetypeid
    structuretaxvaluedollarcnt landtaxvaluedollarcnt ppsqft tax_rate
""".split()
LOCATION_PRICE = ("latitude", "longitude", "ppsqft")
LOCATION_PRICE_CLUSTERS = 8

# One-hot indicators, omitting each category's reference level: the middle year-built bin, Ventura and cluster 0.
HOME_INDICATORS = [
    Indicator("yearbuilt_bin", 1, "built_before_1978"),
    Indicator("yearbuilt_bin", 3, "built_after_2000"),
    Indicator("county", "LA", "county_la"),
    Indicator("county", "Orange", "county_orange"),
    *[
        Indicator("cluster", n, f"clusters_locationprice_{n}")
        for n in range(1, LOCATION_PRICE_CLUSTERS)
    ],
]

_SOURCES = ("parcels", "parcel_transactions", "parcel_codes")
_CLEANING_NEEDS = """
    bathroomcnt bedroomcnt calculatedfinishedsquarefeet fips yearbuilt taxvaluedollarcnt taxamount logerror
""".split()


def build_latest_snapshot(
    parcels: DataFrame, sales: DataFrame, codes: DataFrame, year: int = SALE_YEAR
) -> DataFrame:
    """Join parcels that have coordinates and were last sold in ``year`` to their latest sales and code descriptions."""
    # Sales before the target year cannot affect the result, so this filter can be pushed down to the scan.
    recent_sales = sales.filter(col("transactiondate") >= f"{year:04d}-01-01")
    latest_sales = latest_per_key(recent_sales, ["parcelid"], "transactiondate").filter(
        F.year("transactiondate") == year
    )
    geocoded_parcels = nullify_non_finite(parcels).dropna(
        subset=["latitude", "longitude"]
    )
    snapshot = lookup_join(
        nullify_non_finite(latest_sales),
        geocoded_parcels,
        ["parcelid"],
        "inner",
        skew_of=recent_sales,
    )
    for name in DESCRIBED_CODES:
        code_lookup = codes.filter(col("code_list") == f"{name}type").select(
            "type_id", "type_desc"
        )
        join_key = f"{name}typeid"
        snapshot = lookup_join(
            snapshot,
            code_lookup.toDF(join_key, f"{name}desc"),
            [join_key],
            skew_of=parcels,
        )
    return snapshot.select(KEY, *SNAPSHOT_COLUMNS)


def clean_homes(
    snapshot: DataFrame, year: int = SALE_YEAR, drop: Sequence[str] = UNUSED_COLUMNS
) -> DataFrame:
    """Filter to single-unit homes, drop sparse or out-of-range data, and derive age, tax, price and county features.

    An unknown column in ``drop`` raises an error, unless it was already dropped for being too sparse.
    """
    is_single_unit = col("propertylandusedesc").isin(*HOME_LAND_USES) & (
        coalesce("unitcnt", lit(1)) == 1
    )
    homes = drop_sparse(snapshot.filter(is_single_unit), exempt=[KEY])
    _validate_required_columns(homes, _CLEANING_NEEDS)

    year_built = col("yearbuilt")
    assessed_value = col("taxvaluedollarcnt")
    min_year_built = homes.agg(F.min(year_built)).collect()[0][0]
    enriched = homes.withColumns(
        {
            "age": year - year_built,
            "yearbuilt_bin": cut(year_built, [min_year_built, *ERA_ENDS, math.inf]),
            "tax_rate": percent_rate(col("taxamount"), assessed_value),
            "ppsqft": unit_price(assessed_value, col("calculatedfinishedsquarefeet")),
            "county": map_codes(col("fips"), COUNTIES),
            "abs_logerror": F.abs("logerror"),
        }
    )
    sparse_columns = set(snapshot.columns) - set(homes.columns)
    filtered = drop_columns(
        filter_by_ranges(enriched, PLAUSIBLE),
        [name for name in drop if name not in sparse_columns],
    )
    return drop_rows_with_rare_nulls(filtered)


def parcel_snapshot_extract(
    spark: SparkSession,
    data_dir: str,
    year: int = SALE_YEAR,
    cache_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Extract the parcels last sold in ``year``. The result is cached and reused until the input changes."""
    return get_or_build_extract(
        spark,
        f"parcel_snapshot_{year}",
        [table_path(data_dir, name) for name in _SOURCES],
        lambda: build_latest_snapshot(
            *[load(spark, data_dir, name) for name in _SOURCES], year
        ),
        cache_dir,
        refresh,
    )


def parcel_wrangle_clean(
    spark: SparkSession,
    data_dir: str,
    drop: Sequence[str] = UNUSED_COLUMNS,
    cache_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the ``clean_homes`` table and return its main columns along with the names of all retained columns."""
    homes = _materialize_clean_homes(
        spark, data_dir, cache_dir, JobOutput(spark, output_dir), drop
    )
    kept_columns = lit(
        ",".join(sorted(name for name in homes.columns if name != KEY))
    ).alias("kept_columns")
    source_columns = [
        "parcelid",
        "bathroomcnt",
        "bedroomcnt",
        "calculatedfinishedsquarefeet",
    ]
    derived_columns = [
        "age",
        "yearbuilt_bin",
        "tax_rate",
        "ppsqft",
        "county",
        "abs_logerror",
    ]
    return homes.select(
        *[
            name
            for name in (KEY, *source_columns, *derived_columns)
            if name not in drop
        ],
        kept_columns,
    )


def parcel_model_ready(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    cache_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Split the clean homes, then apply scaling, location-price clustering and one-hot encoding to every split.

    The scaler and clusters are fitted on the training split. Writes ``model_ready``, partitioned by split, along
    with ``scaler`` and ``centres``.
    """
    output = JobOutput(spark, output_dir)
    homes = _materialize_clean_homes(spark, data_dir, cache_dir, output).drop(
        *NON_FEATURES
    )
    _validate_required_columns(homes, SCALED_FEATURES)
    homes, split_sizes = random_split(homes, KEY, seed)
    output.report("split_sizes", split_sizes)

    scaler = Scaler.fit(filter_train_rows(homes), SCALED_FEATURES)
    scaler.save(spark, output.path("scaler"))
    scaled = scaler.transform(homes)
    kmeans = KMeans.fit(
        filter_train_rows(scaled), KEY, LOCATION_PRICE, LOCATION_PRICE_CLUSTERS, seed
    )
    kmeans.save(spark, output.path("centres"))

    clustered = scaled.withColumn("cluster", kmeans.nearest())
    encoded = with_indicators(
        clustered, ["yearbuilt_bin", "county", "cluster"], HOME_INDICATORS
    )
    stored = output.write("model_ready", encoded, partition_by=["split"])
    indicator_columns = [indicator.name for indicator in HOME_INDICATORS]
    return stored.select(
        KEY, "split", *SCALED_FEATURES, "age", "abs_logerror", *indicator_columns
    )


def home_density_outliers(
    spark: SparkSession,
    data_dir: str,
    eps: float = 0.1,
    min_samples: int = 20,
    cache_dir: str | None = None,
) -> DataFrame:
    """Cluster clean homes with a non-null log error by bedroom count and floor area. Label -1 marks outliers."""
    features = ["bedroomcnt", "calculatedfinishedsquarefeet"]
    homes = clean_homes(parcel_snapshot_extract(spark, data_dir, cache_dir=cache_dir))
    points = materialize(
        homes.dropna(subset="abs_logerror").select(KEY, "parcelid", *features)
    )
    return dbscan(
        points, KEY, Space.unit_cube(points, features), DbscanParams(eps, min_samples)
    ).drop("is_core")


def _materialize_clean_homes(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None,
    output: JobOutput,
    drop: Sequence[str] = UNUSED_COLUMNS,
) -> DataFrame:
    snapshot = parcel_snapshot_extract(spark, data_dir, cache_dir=cache_dir)
    return output.write("clean_homes", clean_homes(snapshot, drop=drop))


def _validate_required_columns(homes: DataFrame, required_columns: list[str]) -> None:
    missing_columns = [name for name in required_columns if name not in homes.columns]
    if missing_columns:
        raise ValueError(
            f"dropped as too sparse, but needed by a later step: {', '.join(missing_columns)}"
        )
