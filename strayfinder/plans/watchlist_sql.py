"""DuckDB reference query for the ``watchlist`` job: the four detector queries run over stored and new views."""

from strayfinder.plans.activity_sql import (
    UNUSUAL_IP_FOR_USER,
    USER_DAY_DENSITY_OUTLIERS,
)
from strayfinder.plans.cohorts_sql import POST_COHORT_ACCESS
from strayfinder.plans.shared_sql import NEW_VIEWS, user_spikes


def _rewrite_for_all_views(sql: str) -> str:
    return sql.replace("page_views", "all_views")


USER_WATCHLIST = f"""
WITH {NEW_VIEWS},
all_views AS (FROM page_views UNION ALL BY NAME FROM new_views),
spiking AS (
    SELECT user_id, count(*) AS n, max(pages) AS peak_pages, first(view_date ORDER BY -pages, view_date) AS peak_date
    FROM ({user_spikes("all_views")}) GROUP BY user_id
),
lingering AS ({_rewrite_for_all_views(POST_COHORT_ACCESS)}),
roaming AS (SELECT user_id, count(*) AS n FROM ({_rewrite_for_all_views(UNUSUAL_IP_FOR_USER)}) GROUP BY user_id),
odd AS (SELECT user_id, count(*) AS n FROM ({_rewrite_for_all_views(USER_DAY_DENSITY_OUTLIERS)}) GROUP BY user_id),
listed AS (
    SELECT user_id, coalesce(spiking.n, 0) AS spikes, peak_pages, peak_date, coalesce(late_views, 0) AS late_views,
        coalesce(roaming.n, 0) AS unusual_ips, coalesce(odd.n, 0) AS odd_days,
        list_count([spiking.n, lingering.late_views, roaming.n, odd.n])::INT AS signals
    FROM spiking FULL JOIN lingering USING (user_id) FULL JOIN roaming USING (user_id) FULL JOIN odd USING (user_id)
)
SELECT *, rank() OVER (ORDER BY signals DESC, peak_pages DESC NULLS LAST) AS watch_rank FROM listed"""
