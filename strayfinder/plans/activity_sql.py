"""DuckDB reference queries for the jobs in ``activity`` that return exact results."""

from strayfinder.plans.shared_sql import NEW_VIEWS, dbscan_labels_sql, min_max

DAILY_ACTIVITY = """
SELECT view_date, count(endpoint) AS pages_accessed, count(DISTINCT user_id) AS users, count(DISTINCT source_ip) AS ips
FROM page_views WHERE view_date IS NOT NULL GROUP BY view_date"""

ANOMALOUS_DAYS = f"""
SELECT view_date, pages_accessed, users, ips, label
FROM ({dbscan_labels_sql(f"({DAILY_ACTIVITY})", "view_date", ["pages_accessed", "users", "ips"])})"""

USER_DAY_DENSITY_OUTLIERS = f"""
WITH days AS (
    SELECT user_id, view_date, count(endpoint) AS pages, count(DISTINCT endpoint) AS endpoints,
        count(DISTINCT source_ip) AS ips
    FROM page_views WHERE user_id IS NOT NULL AND view_date IS NOT NULL GROUP BY ALL
),
points AS (
    SELECT (pages, endpoints, ips) AS point, copies,
        {min_max("pages")} AS x, {min_max("endpoints")} AS y, {min_max("ips")} AS z
    FROM (SELECT pages, endpoints, ips, count(*) AS copies FROM days GROUP BY ALL)
),
near AS (
    SELECT a.point, b.point AS other, b.copies FROM points a JOIN points b
    ON sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) <= 0.1 + 1e-12
),
cores AS (SELECT point AS other FROM near GROUP BY point HAVING sum(copies) >= 20)
SELECT days.* FROM days ANTI JOIN (FROM near JOIN cores USING (other)) ON point = (pages, endpoints, ips)"""

ENDPOINT_FREQUENCIES = """
SELECT endpoint, count(*) AS views, count(*) / (SELECT count(*) FROM page_views) AS share
FROM page_views GROUP BY endpoint"""

ENDPOINT_TOP_AND_BOTTOM = """
WITH ranked AS (
    SELECT endpoint, count(*) AS views, row_number() OVER (ORDER BY count(*) DESC, endpoint) AS position,
        count(*) OVER () AS endpoints
    FROM page_views WHERE endpoint IS NOT NULL GROUP BY endpoint
)
SELECT 'top' AS list_name, position::INT AS place, endpoint, views FROM ranked WHERE position <= 5
UNION ALL
SELECT 'bottom', (endpoints + 1 - position)::INT, endpoint, views FROM ranked WHERE position > endpoints - 10"""

VIEWS_BY_DAY_AND_IP = """
SELECT view_date, source_ip, count(*) AS requests, count(endpoint) AS endpoint_count, count(user_id) AS user_id_count,
    count(cohort_id) AS cohort_id_count
FROM page_views WHERE view_date IS NOT NULL AND source_ip IS NOT NULL GROUP BY ALL"""

IP_AND_USER_ACTIVITY = """
SELECT 'ip' AS entity_kind, source_ip AS entity, count(user_id) AS requests, count(DISTINCT user_id) AS counterparts
FROM page_views WHERE source_ip IS NOT NULL GROUP BY source_ip
UNION ALL
SELECT 'user', user_id::VARCHAR, count(source_ip), count(DISTINCT source_ip)
FROM page_views WHERE user_id IS NOT NULL GROUP BY user_id"""

UNUSUAL_IP_FOR_USER = """
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS of_user,
        count(*) OVER (PARTITION BY source_ip) / count(source_ip) OVER () AS ip_proba
    FROM page_views
)
SELECT user_id, source_ip, count(*) AS views, count(*) / of_user AS proba_ip_given_user, ip_proba,
    min(view_date) AS first_view, max(view_date) AS last_view
FROM counted WHERE user_id IS NOT NULL AND source_ip IS NOT NULL AND ip_proba < 0.01
GROUP BY user_id, source_ip, of_user, ip_proba HAVING 5 * count(*) < of_user"""

RARE_ENDPOINTS_PER_COHORT = """
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_id) AS of_cohort, count(*) OVER (PARTITION BY endpoint) AS site_views,
        count(*) OVER () AS everything
    FROM page_views WHERE endpoint IS NOT NULL
)
SELECT cohort_id, endpoint, count(*) AS views, count(*) / of_cohort AS proba_in_cohort, site_views,
    site_views / everything AS site_proba
FROM counted WHERE cohort_id IS NOT NULL
GROUP BY cohort_id, endpoint, of_cohort, site_views, everything HAVING 100 * count(*) < of_cohort"""

# Covers only the exact per-IP line counts from approx_ip_rarity_scores.
NEW_LINES_PER_IP = f"""
WITH {NEW_VIEWS}
SELECT source_ip, count(*) AS new_lines FROM new_views WHERE source_ip IS NOT NULL GROUP BY source_ip"""
