"""DuckDB reference queries for the jobs in ``homes`` that have exact results."""

from strayfinder.plans.homes import (
    DESCRIBED_CODES,
    HOME_LAND_USES,
    SNAPSHOT_COLUMNS,
    UNUSED_COLUMNS,
)
from strayfinder.plans.shared_sql import dbscan_labels_sql, finite_or_null_sql
from strayfinder.sources.tables import SCHEMAS

_DOUBLE_COLUMNS = [
    "logerror",
    *[
        field.split()[0]
        for field in SCHEMAS["parcels"].split(",")
        if field.endswith("DOUBLE")
    ],
]
_DERIVED_COLUMNS = (
    "age",
    "yearbuilt_bin",
    "tax_rate",
    "ppsqft",
    "county",
    "abs_logerror",
)

# The sales CTE: transactions inner-joined to parcels, with NaN and infinite values replaced by null.
SALES = f"""
sales AS (
    SELECT * REPLACE ({", ".join(f"{finite_or_null_sql(name)} AS {name}" for name in _DOUBLE_COLUMNS)})
    FROM parcel_transactions JOIN parcels USING (parcelid)
)"""


def _code_description_sql(name: str) -> str:
    return f"(SELECT type_desc FROM parcel_codes WHERE code_list = '{name}type' AND type_id = {name}typeid) {name}desc"


def _unpivot_sql(table: str, columns: list[str]) -> str:
    structs = ", ".join(
        f"{{column_name: '{name}', filled: {name} IS NOT NULL}}" for name in columns
    )
    return f"SELECT transaction_id, unnest([{structs}], recursive := true) FROM {table}"


PARCEL_SNAPSHOT_EXTRACT = f"""
WITH {SALES},
latest AS (
    SELECT *, {", ".join(map(_code_description_sql, DESCRIBED_CODES))}
    FROM sales QUALIFY transactiondate = max(transactiondate) OVER (PARTITION BY parcelid)
)
SELECT transaction_id, {", ".join(SNAPSHOT_COLUMNS)}
FROM latest WHERE year(transactiondate) = 2017 AND latitude IS NOT NULL AND longitude IS NOT NULL"""

PARCEL_WRANGLE_CLEAN = f"""
WITH homes AS MATERIALIZED (
    FROM ({PARCEL_SNAPSHOT_EXTRACT})
    WHERE propertylandusedesc IN {HOME_LAND_USES} AND (unitcnt = 1 OR unitcnt IS NULL)
),
cells AS ({_unpivot_sql("homes", SNAPSHOT_COLUMNS)}),
dense_columns AS (
    SELECT column_name FROM cells GROUP BY column_name
    HAVING count(*) FILTER (filled) >= round_even(0.65::DOUBLE * count(*), 0)
),
dense_rows AS (
    SELECT transaction_id FROM cells JOIN dense_columns USING (column_name) GROUP BY transaction_id
    HAVING count(*) FILTER (filled) >= round_even(0.85::DOUBLE * count(*), 0)
),
featured AS (
    SELECT *, 2017 - yearbuilt AS age,
        CASE WHEN yearbuilt > min(yearbuilt) OVER () THEN 1 + (yearbuilt > 1978)::INT + (yearbuilt > 2000)::INT END
            AS yearbuilt_bin,
        round_even(taxamount / nullif(taxvaluedollarcnt, 0) * 100 * 100, 0) / 100 AS tax_rate,
        round_even(taxvaluedollarcnt / nullif(calculatedfinishedsquarefeet, 0) * 100, 0) / 100 AS ppsqft,
        CASE fips WHEN 6037 THEN 'LA' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' ELSE fips::VARCHAR END AS county,
        abs(logerror) AS abs_logerror
    FROM homes JOIN dense_rows USING (transaction_id)
),
plausible AS MATERIALIZED (
    FROM featured WHERE bathroomcnt > 0 AND bathroomcnt <= 6 AND bedroomcnt > 0 AND bedroomcnt <= 7 AND tax_rate < 15
),
final_columns AS (FROM dense_columns WHERE column_name NOT IN {UNUSED_COLUMNS} UNION ALL SELECT unnest({list(_DERIVED_COLUMNS)})),
holed AS (
    SELECT transaction_id
    FROM ({_unpivot_sql("plausible", [*SNAPSHOT_COLUMNS, *_DERIVED_COLUMNS])}) JOIN final_columns USING (column_name)
    WINDOW own AS (PARTITION BY column_name)
    QUALIFY NOT filled AND 100 * count(*) FILTER (NOT filled) OVER own < count(*) OVER own
)
SELECT transaction_id, parcelid, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, {", ".join(_DERIVED_COLUMNS)},
    (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM final_columns) AS kept_columns
FROM plausible ANTI JOIN holed USING (transaction_id)"""

_HOMES_WITH_ERROR = f"(FROM ({PARCEL_WRANGLE_CLEAN}) WHERE abs_logerror IS NOT NULL)"

HOME_DENSITY_OUTLIERS = f"""
SELECT transaction_id, parcelid, bedroomcnt, calculatedfinishedsquarefeet, label
FROM ({dbscan_labels_sql(_HOMES_WITH_ERROR, "transaction_id", ("bedroomcnt", "calculatedfinishedsquarefeet"))})"""

# The parcel_model_ready columns that can be compared exactly after inverting the scaling.
UNSCALED_HOME_FEATURES = f"""
SELECT transaction_id, bathroomcnt, ppsqft, tax_rate, age, abs_logerror,
    ((yearbuilt_bin = 1) IS TRUE)::INT AS built_before_1978, ((yearbuilt_bin = 3) IS TRUE)::INT AS built_after_2000,
    ((county = 'LA') IS TRUE)::INT AS county_la, ((county = 'Orange') IS TRUE)::INT AS county_orange
FROM ({PARCEL_WRANGLE_CLEAN})"""
