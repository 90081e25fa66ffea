"""DuckDB reference queries for the output of the ``access`` streams once the full log has been processed."""

from strayfinder.plans.access_sql import scored
from strayfinder.plans.shared_sql import LOG_LINES

RARE_EVENT_ALERTS = f"""
WITH {LOG_LINES}, {scored("log_lines")}
SELECT line_id, ts, ip, status, ip_proba, proba_status_given_ip
FROM scored WHERE is_rare AND ts > '2019-04-17 12:55:14'"""

IP_FREQUENCIES = f"""
WITH {LOG_LINES}
SELECT ip, count(*) AS ip_count, min(ts) AS first_seen, max(ts) AS last_seen,
    count(*) / (SELECT nullif(count(ip), 0) FROM log_lines) AS ip_proba
FROM log_lines GROUP BY ip"""
