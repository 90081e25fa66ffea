"""DuckDB reference queries for the jobs in ``stands``."""

from strayfinder.plans.shared_sql import (
    time_split_sql,
    finite_or_null_sql,
    min_max,
    readings,
    five_number_summary_sql,
)

_NORMAL_MEASURES = ("temperature", "rainfall", "flyers")
_MEASURES = (*_NORMAL_MEASURES, "price", "cups_sold")
_COLUMNS = ("row_id", "stand_id", "sale_date", *_MEASURES, "remark")

_DAYS = f"""
days AS (
    SELECT * REPLACE ({", ".join(f"{finite_or_null_sql(name)} AS {name}" for name in ("temperature", "rainfall", "price"))})
    FROM stand_days
)"""


def _zscore_sql(value: str, window: str = "") -> str:
    has_variance = f"min({value}) OVER ({window}) < max({value}) OVER ({window})"
    return f"if({has_variance}, ({value} - avg({value}) OVER ({window})) / stddev_samp({value}) OVER ({window}), NULL)"


def _standard(value: str) -> str:
    min_value, max_value, mean, stddev = (
        f"{statistic}({value}) FILTER (split = 'train') OVER ()"
        for statistic in ("min", "max", "avg", "stddev_pop")
    )
    return f"({value} - {mean}) / if({min_value} = {max_value}, 1, {stddev})"


STAND_IQR_OUTLIERS = f"""
WITH {readings("stand_days", _MEASURES)},
quartiles AS (SELECT column_name, quantile_cont(reading, [0.25, 0.75]) AS q FROM readings GROUP BY column_name),
fences AS (
    SELECT column_name, multiplier, q[1] - multiplier * (q[2] - q[1]) AS lower_bound,
        q[2] + multiplier * (q[2] - q[1]) AS upper_bound
    FROM (SELECT *, unnest([1.5, 3])::DOUBLE AS multiplier FROM quartiles)
)
SELECT row_id, column_name, multiplier, sale_date, monthname(sale_date) AS month_name, reading, lower_bound,
    upper_bound, if(reading < lower_bound, 'low', 'high') AS side
FROM readings JOIN fences USING (column_name) WHERE reading NOT BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9"""

STAND_MONTHLY_OUTLIERS = f"""
WITH {readings("stand_days", (*_NORMAL_MEASURES, "cups_sold"))},
grouped AS (
    SELECT *, date_trunc('month', sale_date)::DATE AS month_start,
        quantile_cont(reading, [0.25, 0.75]) OVER (PARTITION BY stand_id, month_start, column_name) AS q
    FROM readings WHERE stand_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT row_id, column_name, stand_id, month_start, reading, q[1] - 1.5 * (q[2] - q[1]) AS lower_bound,
    q[2] + 1.5 * (q[2] - q[1]) AS upper_bound
FROM grouped WHERE reading NOT BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9"""

STAND_SIGMA_OUTLIERS = f"""
WITH {readings("stand_days", _NORMAL_MEASURES)}
SELECT row_id, column_name, sale_date, reading, {_zscore_sql("reading", "PARTITION BY column_name")} AS z_score,
    abs(z_score) > 3 + 1e-9 AS beyond_3_sigma
FROM readings QUALIFY abs(z_score) > 2 + 1e-9"""

ZSCORE_COLUMNS = f"""
WITH {_DAYS}
SELECT row_id, {", ".join(f"{_zscore_sql(name)} AS z_score_{name}" for name in _NORMAL_MEASURES)} FROM days"""

NORMALITY_SCREEN = f"""
WITH {readings("stand_days", _MEASURES)},
scores AS (SELECT column_name, reading, {_zscore_sql("reading", "PARTITION BY column_name")} AS z FROM readings)
SELECT column_name, count(reading) AS n, avg(z ^ 3) / avg(z ^ 2) ^ 1.5 AS skewness,
    avg(z ^ 4) / avg(z ^ 2) ^ 2 - 3 AS excess_kurtosis, avg((abs(z) <= 2 + 1e-9)::INT) AS within_2_sigma,
    avg((abs(z) <= 3 + 1e-9)::INT) AS within_3_sigma
FROM (SELECT unnest({list(_MEASURES)}) AS column_name) LEFT JOIN scores USING (column_name) GROUP BY column_name"""

COLUMN_HISTOGRAMS = f"""
WITH {readings("stand_days", _MEASURES)},
ranges AS (
    SELECT column_name, if(min(reading) = max(reading), 1, max(reading) - min(reading)) AS width,
        min(reading) - if(min(reading) = max(reading), 0.5, 0) AS low
    FROM readings GROUP BY column_name
),
bins AS (
    SELECT column_name, bin, low + (bin - 1) * width / 10 AS lo, low + bin * width / 10 AS hi, width * 1e-9 AS margin
    FROM (SELECT *, unnest(range(1, 11))::INT AS bin FROM ranges)
)
SELECT column_name, bin, lo, hi, NULL::VARCHAR AS category,
    count(*) FILTER (reading >= lo - margin AND (reading < hi - margin OR bin = 10)) AS row_count
FROM bins JOIN readings USING (column_name) GROUP BY column_name, bin, lo, hi
UNION ALL
SELECT 'month', month(sale_date)::INT, NULL, NULL, monthname(sale_date), count(*)
FROM stand_days WHERE sale_date IS NOT NULL GROUP BY ALL"""

DROP_RARE_NULL_ROWS = f"""
WITH {_DAYS}
SELECT * FROM days
QUALIFY {" AND ".join(f"({c} IS NOT NULL OR 100 * count({c}) OVER () <= 99 * count(*) OVER ())" for c in _COLUMNS)}"""

STAND_MONTHLY_QUARTILES = f"""
WITH {_DAYS}
SELECT month(sale_date)::INT AS month, {five_number_summary_sql("temperature")} FROM days WHERE sale_date IS NOT NULL GROUP BY ALL"""

STAND_FAULT_CONTEXT = f"""
WITH {_DAYS}
SELECT stand_id, fault_date, (sale_date - fault_date)::INT AS days_from_fault, row_id, sale_date, temperature
FROM (SELECT DISTINCT * FROM stand_faults) JOIN days USING (stand_id) WHERE abs(days_from_fault) <= 3"""

STAND_READINGS_REPAIR = f"""
WITH {_DAYS},
marked AS (
    SELECT *, EXISTS (FROM stand_faults f WHERE f.stand_id = days.stand_id AND fault_date = sale_date) AS reported
    FROM days
),
eves AS (
    SELECT stand_id, sale_date + 1 AS sale_date, last(temperature ORDER BY row_id) AS previous
    FROM marked WHERE NOT reported GROUP BY ALL
)
SELECT row_id, stand_id, sale_date, if(reported, previous, temperature) AS temperature, abs(flyers::BIGINT) AS flyers,
    reported AS temperature_repaired, coalesce(marked.flyers < 0, false) AS flyers_repaired
FROM marked LEFT JOIN eves USING (stand_id, sale_date)"""

_BEFORE_AND_AFTER = " UNION ALL ".join(f"""
    SELECT row_id, '{name}' AS column_name, days.stand_id, days.sale_date, days.{name}::DOUBLE AS reading_before,
        {"repaired" if name in ("temperature", "flyers") else "days"}.{name}::DOUBLE AS reading_after
    FROM days JOIN repaired USING (row_id)""" for name in _MEASURES)

STAND_REPAIR_AUDIT = f"""
WITH {_DAYS},
repaired AS ({STAND_READINGS_REPAIR}),
ranged AS (
    SELECT *, quantile_cont(reading_before, [0.25, 0.75]) OVER (PARTITION BY column_name) AS q
    FROM ({_BEFORE_AND_AFTER})
),
fenced AS (
    SELECT * EXCLUDE (q), q[1] - 3 * (q[2] - q[1]) AS lower_bound, q[2] + 3 * (q[2] - q[1]) AS upper_bound,
        coalesce(reading_before NOT BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9, false) AS was,
        coalesce(reading_after NOT BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9, false) AS stays
    FROM ranged
)
SELECT * EXCLUDE (was, stays),
    if(stays, if(was, 'remains', 'introduced'), if(reading_after IS NULL, 'blanked', 'resolved')) AS outcome
FROM fenced WHERE was OR stays"""

SCALE_APPEND_COLUMNS = f"""
WITH {_DAYS}
SELECT row_id, split,
    {", ".join(min_max(name, "split = 'train'") + f" AS {name}_min_max" for name in _NORMAL_MEASURES)},
    {", ".join(f"{_standard(name)} AS {name}_standard" for name in _NORMAL_MEASURES)}
FROM (SELECT *, {time_split_sql("sale_date")} AS split FROM days)"""

DENSITY_NOVELTY_SCORING = f"""
WITH {_DAYS},
points AS MATERIALIZED (
    SELECT row_id, is_past, [{", ".join(min_max(name, "is_past") for name in _NORMAL_MEASURES)}] AS p, p[1] x, p[2] y, p[3] z
    FROM (SELECT *, sale_date < '2017-08-01' AS is_past FROM days)
    WHERE is_past IS NOT NULL AND temperature + rainfall + flyers IS NOT NULL
),
near AS NOT MATERIALIZED (
    SELECT a.row_id, a.is_past, b.row_id AS other FROM points a JOIN (FROM points WHERE is_past) b
    ON sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) <= 0.1 + 1e-12
),
cores AS (SELECT row_id AS other FROM near WHERE is_past GROUP BY row_id HAVING count(*) >= 20),
familiar AS (SELECT DISTINCT row_id FROM near JOIN cores USING (other) WHERE NOT is_past)
SELECT row_id, stand_id, sale_date,
    if(temperature + rainfall + flyers IS NULL, NULL, row_id NOT IN (FROM familiar)) AS is_novel
FROM days WHERE sale_date >= '2017-08-01'"""
