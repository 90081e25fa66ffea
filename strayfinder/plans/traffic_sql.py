"""DuckDB reference queries for the jobs in ``traffic``."""

from strayfinder.plans.shared_sql import (
    bollinger_bands_sql,
    daily_series_sql,
    user_spikes,
)

USER_TRAFFIC_SPIKES = user_spikes()

SINGLE_USER_SPIKES = user_spikes("(FROM page_views WHERE user_id = 341)", weight=3)

USER_BOLLINGER_BANDS = f"""
WITH {bollinger_bands_sql("page_views", "user_id", 3.5)}
SELECT entity AS user_id, view_date, pages, midband, stdev, ub, lb, pct_b FROM bands"""

USER_DAILY_PAGES = f"""
WITH {daily_series_sql("page_views", "user_id")}
SELECT entity AS user_id, view_date, pages FROM series"""

SITE_DAILY_PAGES = f"""
WITH {daily_series_sql("page_views", "'site'")}
SELECT view_date, pages FROM series"""

SITE_BOLLINGER_BANDS = f"""
WITH {bollinger_bands_sql("page_views", "'site'", 3)}
SELECT view_date, pages, midband, stdev, ub, lb, pct_b FROM bands"""

SITE_TRAFFIC_SPIKES = (
    f"SELECT * EXCLUDE (stdev) FROM ({SITE_BOLLINGER_BANDS}) WHERE pct_b > 1"
)

SITE_MOVING_AVERAGES = f"""
WITH {daily_series_sql("page_views", "'site'")}
SELECT today.view_date, today.pages,
    weighted_avg(past.pages, pow(6 / 8, today.view_date - past.view_date)) AS ema_7,
    weighted_avg(past.pages, pow(13 / 15, today.view_date - past.view_date)) AS ema_14,
    weighted_avg(past.pages, pow(29 / 31, today.view_date - past.view_date)) AS ema_30,
    weighted_avg(past.pages, pow(89 / 91, today.view_date - past.view_date)) AS ema_90
FROM series today JOIN series past ON past.view_date <= today.view_date
GROUP BY today.view_date, today.pages"""

IP_TRAFFIC_SPIKES = f"""
WITH {bollinger_bands_sql("page_views", "source_ip", 3.5)},
visitors AS (SELECT source_ip AS entity, view_date, count(DISTINCT user_id) AS users FROM page_views GROUP BY ALL)
SELECT entity AS source_ip, view_date, pages, midband, ub, lb, pct_b, users
FROM bands JOIN visitors USING (entity, view_date) WHERE pct_b > 1"""

SPIKE_SIZE_DISTRIBUTION = f"""
SELECT pages, count(*) AS spikes, count(DISTINCT user_id) AS users FROM ({USER_TRAFFIC_SPIKES}) GROUP BY pages"""

SPIKE_DRILLDOWN_VIEWS = f"""
WITH spikes AS MATERIALIZED ({USER_TRAFFIC_SPIKES}),
suspects AS (
    SELECT user_id, count(*) AS user_spikes FROM spikes
    GROUP BY user_id HAVING max(pages) = (SELECT max(pages) FROM spikes)
)
SELECT page_views.*, pages AS spike_pages, user_spikes
FROM page_views JOIN suspects USING (user_id) LEFT JOIN spikes USING (user_id, view_date)"""

SCRAPING_EVIDENCE = f"""
WITH marked AS (
    SELECT *, view_date = min(view_date) OVER (PARTITION BY user_id, endpoint) AS first_of_endpoint,
        view_date = min(view_date) OVER (PARTITION BY user_id, source_ip) AS first_of_ip
    FROM page_views
)
SELECT user_id, view_date, pages,
    count(DISTINCT endpoint) AS endpoints, count(DISTINCT endpoint) FILTER (first_of_endpoint) AS new_endpoints,
    count(DISTINCT source_ip) AS ips, count(DISTINCT source_ip) FILTER (first_of_ip) AS new_ips
FROM ({USER_TRAFFIC_SPIKES}) JOIN marked USING (user_id, view_date) GROUP BY ALL"""
