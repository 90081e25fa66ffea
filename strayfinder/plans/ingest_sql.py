"""DuckDB reference query for the log validation in ``ingest``, excluding the rejection reason text."""

from strayfinder.plans.shared_sql import LOG_LINES, NEW_VIEWS

REJECTED_LINES = f"""
WITH {LOG_LINES}, {NEW_VIEWS}
SELECT 'access_log' AS log_name, * FROM access_log ANTI JOIN log_lines USING (line_id)
UNION ALL
SELECT 'page_view_lines', * FROM page_view_lines ANTI JOIN new_views USING (line_id)"""
