"""DuckDB reference queries for the jobs in ``cohorts``."""

from strayfinder.plans.shared_sql import daily_series_sql, user_spikes

_STUDENTS = """
students AS (
    SELECT user_id, max(end_date) AS course_end FROM page_views JOIN cohorts USING (cohort_id)
    GROUP BY user_id HAVING count(*) FILTER (program_name = 'staff') = 0
)"""

POST_COHORT_ACCESS = f"""
WITH {_STUDENTS}
SELECT user_id, course_end, count(*) AS late_views, count(DISTINCT view_date) AS late_days,
    max(view_date) AS last_view, (max(view_date) - course_end)::INT AS days_after_end
FROM page_views JOIN students USING (user_id)
WHERE endpoint IS NOT NULL AND view_date > course_end + 90 GROUP BY user_id, course_end"""

POST_COHORT_SPIKES = f"""
WITH {_STUDENTS}
SELECT user_id, view_date, course_end, (view_date - course_end)::INT AS days_after_end, pages, pct_b
FROM ({user_spikes()}) JOIN students USING (user_id) WHERE view_date > course_end"""

USER_PROGRAM_LABELS = """
SELECT user_id,
    count(*) FILTER (starts_with(endpoint, 'web/')) AS web_views,
    count(*) FILTER (starts_with(endpoint, 'data/')) AS data_views,
    ['neither', 'web', 'data', 'both'][1 + sign(web_views) + 2 * sign(data_views)] AS programs_read,
    first(program_name ORDER BY start_date DESC NULLS LAST, cohort_id DESC)
        FILTER (program_name IN ('web', 'data')) AS program_name,
    count(*) FILTER (program_name = 'staff') > 0 AS is_staff
FROM page_views LEFT JOIN cohorts USING (cohort_id) WHERE user_id IS NOT NULL GROUP BY user_id"""

COHORT_DAILY_PAGES = f"""
WITH {daily_series_sql("page_views", "cohort_id")},
visitors AS (SELECT cohort_id AS entity, view_date, count(DISTINCT user_id) AS users FROM page_views GROUP BY ALL)
SELECT entity AS cohort_id, view_date, cohort_name, pages, coalesce(users, 0) AS users,
    if(end_date - start_date IS NULL, NULL, view_date BETWEEN start_date AND end_date) AS in_course
FROM series LEFT JOIN visitors USING (entity, view_date) LEFT JOIN cohorts ON cohorts.cohort_id = entity"""
