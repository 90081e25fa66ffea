"""DuckDB reference queries for the jobs in ``access``."""

from strayfinder.plans.shared_sql import LOG_LINES, describe_sql

IN_BASELINE = (
    "ts BETWEEN TIMESTAMP '2019-04-16 19:34:42' AND TIMESTAMP '2019-04-17 12:55:14'"
)

_EVENTS = rf"""{LOG_LINES},
events AS MATERIALIZED (
    SELECT *, replace(regexp_replace(replace(request, '"', ''), '\?page=[0-9]+', '', 'g'), 'HTTP/1.1', '') AS kind
    FROM (
        SELECT 'log' AS origin, line_id AS event_id, ts, ip, request, status, size_bytes FROM log_lines
        UNION ALL
        SELECT 'probe', probe_id, ts, ip, request_method, status, size_bytes
        FROM access_probes LEFT JOIN log_times USING (time_text)
    )
)"""


def scored(events_table: str) -> str:
    """Build the ``scored`` CTE, which scores each event against the baseline period of ``events_table``."""
    return f"""
    scored AS (
        SELECT *,
            count(*) FILTER ({IN_BASELINE}) OVER (PARTITION BY ip) AS of_ip,
            count(ip) FILTER ({IN_BASELINE}) OVER () AS with_ip,
            count(ip || status) FILTER ({IN_BASELINE}) OVER (PARTITION BY ip, status) AS of_pair,
            count(ip || status || request) FILTER ({IN_BASELINE}) OVER (PARTITION BY ip, status) AS ip_status_count,
            coalesce(of_ip / nullif(with_ip, 0), 0) AS ip_proba,
            coalesce(of_pair / nullif(of_ip, 0), 0) AS proba_status_given_ip,
            ip_proba < 0.2 AND proba_status_given_ip < 0.2 AS is_rare
        FROM {events_table}
    )"""


ACCESS_LOG_SUMMARY = f"""
WITH {_EVENTS}, sized AS (SELECT status, size_bytes / 1048576 AS size_mb FROM events)
FROM ({describe_sql("sized", ("status", "size_mb"))})"""

ACCESS_LOG_RARE_IPS = f"""
WITH {_EVENTS}
SELECT ip, count(*) AS ip_count, count(*) / (SELECT nullif(count(ip), 0) FROM events) AS ip_proba
FROM events GROUP BY ip HAVING ip_proba < 0.01"""

ACCESS_LOG_REQUEST_RARITY = f"""
WITH {_EVENTS}
SELECT kind AS request_method, count(*) AS count_request_method,
    count(*) / (SELECT nullif(count(request), 0) FROM events) AS proba_request_method
FROM events GROUP BY kind"""

BASELINE_SHARE = f"""
WITH {_EVENTS}
SELECT count(*) AS total_events, count(*) FILTER ({IN_BASELINE}) AS baseline_events,
    count(*) FILTER (ts < '2019-04-16 19:34:42') AS earlier_events,
    count(*) FILTER (ts > '2019-04-17 12:55:14') AS later_events,
    baseline_events / nullif(total_events, 0) AS baseline_share
FROM events"""

BASELINE_IP_SCORES = f"""
WITH {_EVENTS}, {scored("events")}
SELECT origin, event_id, ts, ip, ip_proba FROM scored"""

NEWEST_SCORED_EVENTS = (
    f"{BASELINE_IP_SCORES} ORDER BY ts DESC NULLS LAST, origin, event_id DESC LIMIT 5"
)

STATUS_GIVEN_IP_MODEL = f"""
WITH {LOG_LINES},
baseline AS (
    SELECT *, count(*) OVER () AS total, count(*) OVER (PARTITION BY ip) AS of_ip FROM log_lines WHERE {IN_BASELINE}
)
SELECT ip, status, of_ip / total AS proba_ip, count(*) / total AS proba_ip_status,
    count(*) / of_ip AS proba_status_given_ip, count(request) AS ip_status_count
FROM baseline WHERE ip IS NOT NULL AND status IS NOT NULL GROUP BY ip, status, of_ip, total"""

ACCESS_LOG_RARE_EVENTS = f"""
WITH {_EVENTS}, {scored("events")}
SELECT origin, event_id, ts, ip, status, ip_proba, proba_status_given_ip, ip_status_count FROM scored WHERE is_rare"""

RARITY_SCORE_GRID = f"""
WITH {_EVENTS}, {scored("events")}
SELECT least(coalesce(20 * of_ip // nullif(with_ip, 0), 0), 19)::INT AS ip_cell,
    least(coalesce(20 * of_pair // nullif(of_ip, 0), 0), 19)::INT AS status_cell,
    count(*) AS event_count, count(DISTINCT ip) AS ips
FROM scored GROUP BY ALL"""

RESPONSE_SIZE_OUTLIERS = f"""
WITH {_EVENTS},
sizes AS (
    SELECT origin, event_id, kind AS request_method, size_bytes / 1048576 AS size_mb
    FROM events WHERE request IS NOT NULL AND size_bytes IS NOT NULL
),
fences AS (SELECT request_method, quantile_cont(size_mb, [0.25, 0.75]) AS q FROM sizes GROUP BY request_method)
SELECT sizes.*, q[2] + 3 * (q[2] - q[1]) AS upper_bound
FROM sizes JOIN fences USING (request_method) WHERE size_mb > upper_bound"""

PROBE_DETECTION_REPORT = f"""
WITH {_EVENTS}, {scored("events")},
flags AS (
    SELECT event_id AS probe_id, ip,
        ip IN (SELECT ip FROM ({ACCESS_LOG_RARE_IPS}) WHERE ip IS NOT NULL) AS rare_ip,
        of_ip = 0 AS unseen_ip,
        is_rare AS rare_event,
        event_id IN (SELECT event_id FROM ({RESPONSE_SIZE_OUTLIERS}) WHERE origin = 'probe') AS oversized
    FROM scored WHERE origin = 'probe'
)
SELECT *, rare_ip OR unseen_ip OR rare_event OR oversized AS caught FROM flags"""
