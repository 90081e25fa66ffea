"""DuckDB reference queries for the jobs in ``groceries`` that have exact results."""

from strayfinder.plans.shared_sql import (
    dbscan_labels_sql,
    finite_or_null_sql,
    min_max,
    readings,
)

_MAIN_PRODUCTS = ("fresh", "milk", "grocery")
_PRODUCTS = (*_MAIN_PRODUCTS, "frozen", "delicassen")
_LABELLED_CUSTOMERS = dbscan_labels_sql(
    "grocery_customers", "customer_id", _MAIN_PRODUCTS
)

GROCERY_DENSITY_CLUSTERS = f"SELECT customer_id, scaled_fresh, scaled_milk, scaled_grocery, label FROM ({_LABELLED_CUSTOMERS})"

GROCERY_DBSCAN_SWEEP = " UNION ALL ".join(
    f"""
    SELECT {index} AS setting, label, {eps}::DOUBLE AS eps, {min_samples} AS min_samples, count(*) AS customers
    FROM ({dbscan_labels_sql("grocery_customers", "customer_id", ("frozen", "grocery", "delicassen"), eps, min_samples)})
    WHERE label IS NOT NULL GROUP BY label"""
    for index, eps, min_samples in ((1, 0.1, 20), (2, 0.2, 20), (3, 0.7, 5))
)

GROCERY_CLUSTER_PROFILES = f"""
SELECT label, count(*) AS customers, count(*) FILTER (is_core) AS core_customers,
    median(fresh) AS median_fresh, median(milk) AS median_milk, median(grocery) AS median_grocery,
    max(fresh) AS max_fresh, max(milk) AS max_milk, max(grocery) AS max_grocery
FROM ({_LABELLED_CUSTOMERS}) WHERE label IS NOT NULL GROUP BY label"""

GROCERY_NEIGHBOUR_DISTANCES = f"""
WITH points AS MATERIALIZED (
    SELECT customer_id, {", ".join(f"{min_max(finite_or_null_sql(name))} AS {axis}" for name, axis in zip(_MAIN_PRODUCTS, "xyz"))}
    FROM grocery_customers QUALIFY x + y + z IS NOT NULL
)
SELECT a.customer_id,
    sqrt(min((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z), 20)[20])
        AS core_distance
FROM points a, points b GROUP BY a.customer_id"""

DETECTOR_AGREEMENT = f"""
WITH {readings("grocery_customers", _MAIN_PRODUCTS)},
limits AS (
    SELECT column_name, quantile_cont(reading, [0.25, 0.75]) AS q, 1.5 * (q[2] - q[1]) + 1e-9 AS margin,
        avg(reading) AS mean, stddev_samp(reading) AS deviation
    FROM readings GROUP BY column_name
),
judged AS (
    SELECT customer_id, bool_or(reading NOT BETWEEN q[1] - margin AND q[2] + margin) AS fence,
        bool_or(abs(reading - mean) > 3 * deviation + 1e-9) AS sigma
    FROM readings JOIN limits USING (column_name) GROUP BY customer_id
)
SELECT customer_id, fence IS TRUE AS by_fence, sigma IS TRUE AS by_sigma, (label = -1) IS TRUE AS by_density,
    by_fence::INT + by_sigma::INT + by_density::INT AS votes
FROM ({_LABELLED_CUSTOMERS}) LEFT JOIN judged USING (customer_id) WHERE votes > 0"""

BINNED_VALUE_COUNTS = f"""
WITH {readings("grocery_customers", _PRODUCTS)},
ranges AS (SELECT column_name, min(reading) AS low, max(reading) - low AS width FROM readings GROUP BY column_name),
bins AS (
    SELECT column_name, bin, low + if(bin = 1, -0.001, (bin - 1) / 10) * width AS lo, low + bin * width / 10 AS hi,
        width * 1e-9 AS margin
    FROM (SELECT *, unnest(range(1, 11))::INT AS bin FROM ranges WHERE width > 0)
)
SELECT column_name, bin, lo, hi, count(*) FILTER (reading > lo + margin AND reading <= hi + margin) AS row_count
FROM bins JOIN readings USING (column_name) GROUP BY column_name, bin, lo, hi"""


def _pair_grid_sql(query: str, columns: tuple[str, ...], group_column: str) -> str:
    return f"""
    WITH customers AS MATERIALIZED ({query}), {readings("customers", columns)},
    cells AS (
        SELECT customer_id, {group_column}, column_name, list_position({list(columns)}, column_name) AS position,
            (reading - min(reading) OVER own) / nullif(max(reading) OVER own - min(reading) OVER own, 0) AS share,
            least(floor((coalesce(share, 0) + 1e-9) * 10) + 1, 10)::INT AS cell
        FROM readings WINDOW own AS (PARTITION BY column_name)
    )
    SELECT x.column_name AS x_column, y.column_name AS y_column, x.cell AS x_cell, y.cell AS y_cell, x.{group_column},
        count(*) AS customers
    FROM cells x JOIN cells y USING (customer_id) WHERE x.position < y.position GROUP BY ALL"""


PAIR_DENSITY_GRID = _pair_grid_sql("FROM grocery_customers", _PRODUCTS, "channel")

GROCERY_CLUSTER_PAIR_GRID = _pair_grid_sql(_LABELLED_CUSTOMERS, _MAIN_PRODUCTS, "label")
