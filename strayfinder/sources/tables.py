"""Job input tables and their declared schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

from strayfinder.sources.files import join_path

SCHEMAS = {
    "page_views": (
        "view_date DATE, view_time STRING, endpoint STRING, user_id BIGINT, cohort_id BIGINT, source_ip STRING"
    ),
    "page_view_lines": "line_id BIGINT, line STRING",
    "cohorts": "cohort_id BIGINT, cohort_name STRING, program_name STRING, start_date DATE, end_date DATE",
    "access_log": "line_id BIGINT, line STRING",
    "access_probes": (
        "probe_id BIGINT, ip STRING, time_text STRING, request_method STRING, status INT, size_bytes BIGINT, "
        "destination STRING, request_agent STRING"
    ),
    "stand_days": (
        "row_id BIGINT, stand_id BIGINT, sale_date DATE, temperature DOUBLE, rainfall DOUBLE, flyers INT, "
        "price DOUBLE, cups_sold INT, remark STRING"
    ),
    "stand_faults": "stand_id BIGINT, fault_date DATE",
    "grocery_customers": (
        "customer_id BIGINT, channel STRING, fresh DOUBLE, milk DOUBLE, grocery DOUBLE, frozen DOUBLE, "
        "delicassen DOUBLE"
    ),
    "parcels": (
        "parcelid BIGINT, airconditioningtypeid BIGINT, architecturalstyletypeid BIGINT, bathroomcnt DOUBLE, "
        "bedroomcnt INT, buildingclasstypeid BIGINT, buildingqualitytypeid BIGINT, decktypeid BIGINT, "
        "calculatedfinishedsquarefeet DOUBLE, fips INT, fireplacecnt INT, fireplaceflag INT, garagecarcnt INT, "
        "garagetotalsqft DOUBLE, hashottuborspa INT, heatingorsystemtypeid BIGINT, latitude DOUBLE, "
        "longitude DOUBLE, lotsizesquarefeet DOUBLE, poolcnt INT, poolsizesum DOUBLE, "
        "propertycountylandusecode STRING, propertylandusetypeid BIGINT, propertyzoningdesc STRING, "
        "rawcensustractandblock DOUBLE, regionidcity BIGINT, regionidcounty BIGINT, regionidneighborhood BIGINT, "
        "roomcnt INT, storytypeid BIGINT, threequarterbathnbr INT, typeconstructiontypeid BIGINT, unitcnt INT, "
        "yearbuilt INT, numberofstories INT, structuretaxvaluedollarcnt DOUBLE, taxvaluedollarcnt DOUBLE, "
        "assessmentyear INT, landtaxvaluedollarcnt DOUBLE, taxamount DOUBLE, censustractandblock BIGINT"
    ),
    "parcel_transactions": "transaction_id BIGINT, parcelid BIGINT, logerror DOUBLE, transactiondate DATE",
    "parcel_codes": "code_list STRING, type_id BIGINT, type_desc STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path in ``data_dir``. A name containing a slash is treated as a path and returned as is."""
    return name if "/" in name else join_path(data_dir, f"{name}.parquet")


def table_name(name_or_path: str) -> str:
    """Return the table name: the last path segment without its ``.parquet`` suffix."""
    return name_or_path.rstrip("/").rpartition("/")[2].removesuffix(".parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name or path, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
