"""DuckDB reference query for the ``incremental`` spike refresh, expressed as a full recompute over all views."""

from strayfinder.plans.shared_sql import NEW_VIEWS, user_spikes

USER_SPIKES_REFRESH = f"""
WITH {NEW_VIEWS},
all_views AS (
    SELECT user_id, view_date, endpoint FROM page_views UNION ALL SELECT user_id, view_date, endpoint FROM new_views
)
SELECT refreshed.*, earlier.pages IS NULL AS is_new
FROM ({user_spikes("all_views")}) refreshed LEFT JOIN ({user_spikes()}) earlier USING (user_id, view_date)"""
