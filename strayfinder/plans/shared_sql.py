"""DuckDB SQL fragments shared by the reference queries.

The ``*_sql`` modules define each job's expected output as simply as possible. They use all-pairs joins and are not
meant to scale. The jobs never run this SQL; the tests compare job results against it.
"""

from collections.abc import Sequence

# Defines the log_lines CTE: the well-formed lines of the access log.
LOG_LINES = r"""
log_fields AS (
    SELECT line_id, unnest(regexp_extract(
        line,
        '^([^ ]+) [^ ]+ [^ ]+ (\[[^\]]*\]) "([^"]*)" (\d{3}|-) (\d{1,18}|-) "([^"]*)" "([^"]*)"$',
        ['ip', 'time_text', 'request', 'status', 'size', 'referrer', 'agent']))
    FROM access_log
),
log_times AS (
    SELECT time_text,
        try_strptime(time_text[2:21], '%d/%b/%Y:%H:%M:%S')
            - to_minutes(if(time_text[-6] = '-', -1, 1)
                * (60 * try_cast(time_text[-5:-4] AS INT) + try_cast(time_text[-3:-2] AS INT))) AS ts
    FROM (SELECT time_text FROM log_fields UNION SELECT time_text FROM access_probes)
    WHERE regexp_full_match(time_text, '\[\d\d/[A-Z][a-z]{2}/\d{4}:([01]\d|2[0-3])(:[0-5]\d){2} ?[+-]\d\d[0-5]\d\]')
        AND time_text[-5:-2] <= '1800' AND time_text[9:12] != '0000'
),
log_lines AS (
    SELECT line_id, nullif(ip, '-') AS ip, ts, nullif(request, '-') AS request,
        try_cast(nullif(status, '-') AS INT) AS status,
        try_cast(nullif(size, '-') AS BIGINT) AS size_bytes, nullif(referrer, '-') AS destination,
        nullif(agent, '-') AS request_agent
    FROM log_fields JOIN log_times USING (time_text)
    WHERE ts IS NOT NULL
)"""

# Defines the new_views CTE: the well-formed lines of the page-view log.
NEW_VIEWS = r"""
new_views AS (
    SELECT line_id, try_cast(f[1] AS DATE) AS view_date, nullif(f[3], '') AS endpoint,
        try_cast(f[4] AS BIGINT) AS user_id, try_cast(f[5] AS BIGINT) AS cohort_id, nullif(f[6], '') AS source_ip
    FROM (SELECT line_id, string_split_regex(line, '[ \t]') AS f FROM page_view_lines)
    WHERE len(f) = 6 AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND try_cast(f[1] AS DATE) >= DATE '0001-01-01'
        AND regexp_full_match(f[4], '\d{0,18}') AND regexp_full_match(f[5], '\d{0,18}')
)"""


def finite_or_null_sql(column: str) -> str:
    """Build an expression that casts a column to double and replaces NaN and infinity with null."""
    return f"if(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL)"


def readings(table: str, columns: Sequence[str]) -> str:
    """Build the ``readings`` CTE: the finite values of ``columns``, unpivoted to ``column_name`` and ``reading``."""
    unpivot_sql = " UNION ALL ".join(
        f"SELECT *, '{name}' AS column_name, {name}::DOUBLE AS reading FROM {table}"
        for name in columns
    )
    return f"readings AS (SELECT * FROM ({unpivot_sql}) WHERE isfinite(reading))"


def five_number_summary_sql(expr: str) -> str:
    """Build aggregates for the min, quartiles and max of an expression."""
    return f"""min({expr}) AS min_value, quantile_cont({expr}, 0.25) AS q1, median({expr}) AS median,
        quantile_cont({expr}, 0.75) AS q3, max({expr}) AS max_value"""


def describe_sql(table: str, columns: Sequence[str]) -> str:
    """Build a query for the count, mean, standard deviation, min, max and quartiles of each column."""
    return f"""
    WITH {readings(table, columns)}
    SELECT column_name, count(reading) AS n, avg(reading) AS mean, stddev_samp(reading) AS std, {five_number_summary_sql("reading")}
    FROM (SELECT unnest({list(columns)}) AS column_name) LEFT JOIN readings USING (column_name) GROUP BY column_name"""


def time_split_sql(date_column: str) -> str:
    """Build an expression that assigns a row to train, validate or test by date."""
    return f"CASE WHEN {date_column} < '2017-08-01' THEN 'train' WHEN {date_column} < '2017-11-01' THEN 'validate' ELSE 'test' END"


def min_max(expr: str, fit_condition: str = "true") -> str:
    """Build a min-max scaling expression fitted on the rows that match ``fit_condition``."""
    min_expr, max_expr = (
        f"{agg}({expr}) FILTER ({fit_condition}) OVER ()" for agg in ("min", "max")
    )
    return f"({expr} - {min_expr}) / if({max_expr} = {min_expr}, 1, {max_expr} - {min_expr})"


def daily_series_sql(views_table: str, key: str) -> str:
    """Build the ``series`` CTE: daily ``pages`` per ``entity``, with missing dates filled with zero."""
    return f"""
    observed AS (
        SELECT {key} AS entity, view_date, count(endpoint) AS pages
        FROM {views_table} WHERE {key} IS NOT NULL AND view_date IS NOT NULL GROUP BY ALL
    ),
    calendar AS (
        SELECT entity, first_day + unnest(range(last_day - first_day + 1))::INT AS view_date
        FROM (SELECT entity, min(view_date) AS first_day, max(view_date) AS last_day FROM observed GROUP BY entity)
    ),
    series AS (
        SELECT entity, view_date, coalesce(pages, 0) AS pages FROM calendar LEFT JOIN observed USING (entity, view_date)
    )"""


def bollinger_bands_sql(views_table: str, key: str, weight: float) -> str:
    """Build the ``series`` and ``bands`` CTEs, recomputing each day's span-30 EWMA bands from its full history."""
    return f"""{daily_series_sql(views_table, key)},
    weighed AS (
        SELECT entity, today.view_date, today.pages, (past.pages - today.pages)::DOUBLE AS gap,
            pow(29 / 31, today.view_date - past.view_date) AS w
        FROM series today JOIN series past USING (entity) WHERE past.view_date <= today.view_date
    ),
    moments AS (
        SELECT entity, view_date, pages, sum(w * gap) / sum(w) AS drift,
            if(count(*) = 1, NULL,
                sqrt((sum(w * gap * gap) / sum(w) - drift * drift) / (1 - sum(w * w) / sum(w) ^ 2))) AS stdev
        FROM weighed GROUP BY entity, view_date, pages
    ),
    bands AS (
        SELECT entity, view_date, pages, pages + drift AS midband, stdev, midband + {weight} * stdev AS ub,
            midband - {weight} * stdev AS lb, 0.5 - drift / nullif(2 * {weight} * stdev, 0) AS pct_b
        FROM moments
    )"""


def user_spikes(views_table: str = "page_views", weight: float = 3.5) -> str:
    """Build a query for the days on which a user's page views exceed the upper Bollinger band."""
    return f"""
    WITH {bollinger_bands_sql(views_table, "user_id", weight)}
    SELECT entity AS user_id, view_date, pages, midband, ub, lb, pct_b FROM bands WHERE pct_b > 1"""


def dbscan_labels_sql(
    table: str,
    key: str,
    features: Sequence[str],
    eps: float = 0.1,
    min_samples: int = 20,
) -> str:
    """Build a DBSCAN query that returns each row with its min-max scaled features, ``label`` and ``is_core``."""
    scaled_columns = [f"scaled_{name}" for name in features]
    return f"""
    WITH RECURSIVE scaled AS (
        SELECT *, {", ".join(f"{min_max(finite_or_null_sql(name))} AS scaled_{name}" for name in features)} FROM {table}
    ),
    near AS MATERIALIZED (
        SELECT a.{key} AS id, b.{key} AS other FROM scaled a JOIN scaled b
        ON sqrt({" + ".join(f"(a.{name} - b.{name}) * (a.{name} - b.{name})" for name in scaled_columns)}) <= {eps} + 1e-12
    ),
    cores AS (SELECT id FROM near GROUP BY id HAVING count(*) >= {min_samples}),
    roots(id, root) USING KEY (id) AS (
        SELECT id, id FROM cores
        UNION ALL
        SELECT near.other, min(roots.root)
        FROM roots JOIN near USING (id) JOIN recurring.roots known ON known.id = near.other
        WHERE roots.root < known.root GROUP BY near.other
    ),
    numbered AS (SELECT id AS other, dense_rank() OVER (ORDER BY root) - 1 AS cluster FROM roots),
    labels AS (
        SELECT id, coalesce(min(cluster), -1)::INT AS label, count(*) >= {min_samples} AS is_core
        FROM near LEFT JOIN numbered USING (other) GROUP BY id
    )
    SELECT scaled.*, label, is_core FROM scaled LEFT JOIN labels ON id = {key}"""
