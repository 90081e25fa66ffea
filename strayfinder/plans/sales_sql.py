"""DuckDB reference queries for the ``sales`` jobs that have exact results."""

from strayfinder.plans.homes_sql import SALES
from strayfinder.plans.shared_sql import time_split_sql, min_max

_SPLIT_SALES = f"""{SALES},
split_sales AS (SELECT *, {time_split_sql("transactiondate")} AS split FROM sales WHERE transactiondate IS NOT NULL)"""

_SCALED_COLUMNS = (
    "calculatedfinishedsquarefeet",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
)


def _inverse_scaled_sql(column: str) -> str:
    return (
        f"if(count(s.{column}) FILTER (split = 'train') OVER () > 0, s.{column}, NULL)"
    )


FEATURE_TARGET_TABLES = f"""
WITH {_SPLIT_SALES}
SELECT transaction_id, split, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, latitude, longitude,
    abs(logerror) AS abs_logerror
FROM split_sales"""

SCALE_REPLACE_AND_INVERT = f"""
WITH {_SPLIT_SALES}
SELECT transaction_id, split, {", ".join(min_max(f"s.{name}", "split = 'train'") + f" AS {name}" for name in _SCALED_COLUMNS)},
    {_inverse_scaled_sql("calculatedfinishedsquarefeet")} AS restored_area,
    {_inverse_scaled_sql("structuretaxvaluedollarcnt")} AS restored_structure_value,
    {_inverse_scaled_sql("landtaxvaluedollarcnt")} AS restored_land_value
FROM split_sales s"""

ONE_HOT_ENCODE = f"""
WITH {_SPLIT_SALES},
levels AS (
    SELECT transaction_id, split, unnest([1, 2, 3]) AS position,
        unnest(['fips_' || nullif(fips, 6111), 'propertycountylandusecode_' || propertycountylandusecode,
            'propertyzoningdesc_' || propertyzoningdesc]) AS level
    FROM split_sales
),
vocabulary AS (SELECT DISTINCT level, true AS is_known FROM levels WHERE split = 'train' AND level IS NOT NULL)
SELECT transaction_id, split, (SELECT count(*) FROM vocabulary)::INT AS indicator_count,
    coalesce(list(level ORDER BY position) FILTER (is_known), []) AS hot_indicators
FROM levels LEFT JOIN vocabulary USING (level) GROUP BY transaction_id, split"""

# The scaling step of location_price_clusters, which can be compared exactly.
SCALED_LOCATIONS_AND_PRICES = f"""
WITH {_SPLIT_SALES},
priced AS (SELECT *, taxvaluedollarcnt / nullif(calculatedfinishedsquarefeet, 0) AS ppsqft FROM split_sales)
SELECT transaction_id, split,
    {min_max("latitude", "split = 'train'")} AS scaled_latitude,
    {min_max("longitude", "split = 'train'")} AS scaled_longitude,
    {min_max("ppsqft", "split = 'train'")} AS scaled_ppsqft
FROM priced WHERE latitude + longitude + ppsqft IS NOT NULL"""
