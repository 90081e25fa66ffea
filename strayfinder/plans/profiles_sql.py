"""DuckDB reference queries for the ``profiles`` jobs that have exact results."""

from strayfinder.plans.shared_sql import describe_sql, finite_or_null_sql
from strayfinder.sources.tables import SCHEMAS


def _fields(table: str) -> list[list[str]]:
    return [field.split() for field in SCHEMAS[table].split(",")]


def _column_values_sql(name: str, data_type: str) -> str:
    number_expr, text_expr = (
        ("NULL", name) if data_type == "STRING" else (finite_or_null_sql(name), "NULL")
    )
    exact_expr = f"({number_expr} + 0)" if data_type == "DOUBLE" else name
    value_exprs = f"{number_expr}::DOUBLE, {text_expr}::VARCHAR, {exact_expr}::VARCHAR"
    return f"SELECT parcelid, '{name}', {data_type != 'STRING'}, {value_exprs} FROM parcels"


# Defines the cells CTE: parcels unpivoted to one row per parcel and column.
_UNPIVOTED_CELLS = f"""
stacked(parcelid, column_name, is_numeric, number_value, text_value, exact_value) AS (
    {" UNION ALL ".join(_column_values_sql(*field) for field in _fields("parcels"))}
),
cells AS MATERIALIZED (SELECT *, number_value IS NULL AND text_value IS NULL AS is_missing FROM stacked)"""

DESCRIBE_NUMERIC_COLUMNS = describe_sql(
    "parcels", [name for name, data_type in _fields("parcels") if data_type != "STRING"]
)

COLUMN_INFO = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_position, '{data_type.lower()}' AS data_type,
        count(*) AS total_rows, count({name}) AS non_missing, count(DISTINCT {name}) AS distinct_values
    FROM page_views"""
    for position, (name, data_type) in enumerate(_fields("page_views"))
)

TEXT_COLUMN_HISTOGRAMS = """
SELECT *, count(*) AS row_count
FROM (
    SELECT 'stand_days' AS table_name, 'remark' AS column_name, remark AS category FROM stand_days
    UNION ALL SELECT 'page_views', 'view_time', view_time FROM page_views
    UNION ALL SELECT 'page_views', 'endpoint', endpoint FROM page_views
    UNION ALL SELECT 'page_views', 'source_ip', source_ip FROM page_views
)
WHERE category IS NOT NULL GROUP BY ALL"""

COLUMN_OVERVIEW = f"""
WITH {_UNPIVOTED_CELLS},
kinds AS (
    SELECT column_name, count(DISTINCT exact_value) AS distinct_values,
        min(number_value) AS low, max(number_value) - low AS width,
        CASE WHEN distinct_values <= 10 THEN 'values' WHEN distinct_values < 150 AND is_numeric THEN 'bins'
            ELSE 'none' END AS kind
    FROM cells GROUP BY column_name, is_numeric
),
edges AS (
    SELECT *, low + bucket * width / 10 AS edge
    FROM (SELECT *, unnest(range(1, 11))::INT AS bucket FROM kinds WHERE kind = 'bins')
),
placed AS (
    SELECT parcelid, column_name, min(bucket) AS bucket FROM cells JOIN edges USING (column_name)
    WHERE number_value <= edge + width * 1e-9 GROUP BY ALL
)
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY number_value NULLS LAST, text_value NULLS LAST)::INT AS bucket,
    distinct_values, kind, number_value, text_value, count(*) AS row_count
FROM cells JOIN kinds USING (column_name) WHERE kind = 'values'
GROUP BY column_name, distinct_values, kind, number_value, text_value
UNION ALL
SELECT column_name, bucket, distinct_values, kind, edge, NULL, count(parcelid)
FROM edges LEFT JOIN placed USING (column_name, bucket) GROUP BY ALL
UNION ALL
SELECT column_name, 0, distinct_values, kind, NULL, NULL, NULL FROM kinds WHERE kind = 'none'"""

MISSING_BY_COLUMN = f"""
WITH {_UNPIVOTED_CELLS}
SELECT column_name, count(*) FILTER (is_missing) AS missing_values,
    round_even(100 * missing_values / count(*) * 10, 0) / 10 AS percent_missing,
    rank() OVER (ORDER BY missing_values DESC)::INT AS worst_rank
FROM cells GROUP BY column_name HAVING missing_values > 0"""

MISSING_BY_ROW = f"""
WITH {_UNPIVOTED_CELLS},
gaps AS (SELECT count(*) FILTER (is_missing)::INT AS num_cols_missing, count(*) AS width FROM cells GROUP BY parcelid)
SELECT num_cols_missing, round_even(num_cols_missing / width * 100 * 100, 0) / 100 AS percent_cols_missing,
    count(*) AS num_rows
FROM gaps GROUP BY ALL"""

DROP_SPARSE_COLUMNS_AND_ROWS = f"""
WITH {_UNPIVOTED_CELLS},
kept AS (
    SELECT column_name FROM cells GROUP BY column_name
    HAVING count(*) FILTER (NOT is_missing) >= round_even(0.65::DOUBLE * count(*), 0)
)
SELECT parcelid, count(*) FILTER (NOT is_missing)::INT AS filled_columns,
    string_agg(column_name, ',' ORDER BY column_name) AS kept_columns
FROM cells JOIN kept USING (column_name)
GROUP BY parcelid HAVING filled_columns >= round_even(0.85::DOUBLE * count(*), 0)"""


def _iqr_filter_sql(table: str, column: str) -> str:
    return f"""
    SELECT * EXCLUDE (q)
    FROM (SELECT *, quantile_cont({column}, [0.25, 0.75]) OVER () AS q FROM {table} WHERE isfinite({column}))
    WHERE {column} > q[1] - 3 * (q[2] - q[1]) + 1e-9 AND {column} < q[2] + 3 * (q[2] - q[1]) - 1e-9"""


IQR_SEQUENTIAL_REMOVAL = f"""
WITH usual_area AS ({_iqr_filter_sql("parcels", "calculatedfinishedsquarefeet")})
SELECT parcelid, calculatedfinishedsquarefeet, taxamount FROM ({_iqr_filter_sql("usual_area", "taxamount")})"""
