"""DuckDB statements for `service`."""

from cartcast.plans.inputs_sql import USABLE_EVENTS
from cartcast.plans.serving_sql import json_field, strict_json_object

_ENTRIES = """
SELECT * REPLACE (make_timestamp(epoch_us(logged_at)) AS logged_at,
                  if(isfinite(latency_ms), latency_ms, NULL) AS latency_ms)
FROM (SELECT DISTINCT * FROM request_log)
"""

SERVICE_METRICS_JOB = f"""
SELECT replica_id, count(*) AS requests_total, count(*) FILTER (is_error) AS errors_total,
       count(*) FILTER (is_cold_start) AS cold_start_total, count(recent) AS latency_count,
       coalesce(sum(recent), 0) AS latency_sum_ms, coalesce(avg(recent), 0) AS latency_avg_ms,
       coalesce(quantile_cont(recent, 0.5), 0) AS latency_p50_ms,
       coalesce(quantile_cont(recent, 0.95), 0) AS latency_p95_ms
FROM (
    SELECT *, if(count(latency_ms) OVER newest_first <= 5000, latency_ms, NULL) AS recent
    FROM ({_ENTRIES})
    WINDOW newest_first AS (PARTITION BY replica_id ORDER BY logged_at DESC, entry_id DESC)
) GROUP BY replica_id
"""

STREAM_REQUEST_TOTALS = f"""
SELECT * EXCLUDE (latency_sum_ms, latency_avg_ms) FROM ({SERVICE_METRICS_JOB})
"""

METRICS_SERIES = f"""
SELECT replica_id,
       'recommendations_api.' || unnest([
           'requests.total', 'errors.total', 'cold_start.total', 'latency.count',
           'latency.sum_ms', 'latency.avg_ms', 'latency.p50_ms', 'latency.p95_ms']) AS metric,
       unnest([1, 1, 1, 3, 3, 3, 3, 3]) AS metric_type,
       round(unnest([
           requests_total, errors_total, cold_start_total, latency_count,
           latency_sum_ms, latency_avg_ms, latency_p50_ms, latency_p95_ms]), 2) AS metric_value,
       point_time, ['service:recommendations_api'] AS tags
FROM ({SERVICE_METRICS_JOB})
JOIN (SELECT replica_id, floor(epoch(max(logged_at)))::BIGINT AS point_time
      FROM ({_ENTRIES}) GROUP BY replica_id) USING (replica_id)
"""


def _windowed_metrics_sql(interval: str, start_col: str) -> str:
    return f"""
    SELECT time_bucket(INTERVAL {interval}, logged_at) AS {start_col}, count(*) AS requests,
           count(*) FILTER (is_error) AS errors, count(*) FILTER (is_cold_start) AS cold_starts,
           errors / requests AS error_rate, count(latency_ms) AS latency_count,
           coalesce(avg(latency_ms), 0) AS latency_avg_ms,
           coalesce(quantile_cont(latency_ms, 0.5), 0) AS latency_p50_ms,
           coalesce(quantile_cont(latency_ms, 0.95), 0) AS latency_p95_ms
    FROM ({_ENTRIES}) GROUP BY {start_col}
    """


HOURLY_REQUEST_METRICS = _windowed_metrics_sql("1 HOUR", "hour_start")

STREAM_REQUEST_METRICS = f"""
SELECT * EXCLUDE (error_rate, latency_count, latency_avg_ms)
FROM ({_windowed_metrics_sql("5 MINUTE", "window_start")})
"""

RUNNING_REQUEST_METRICS = f"""
WITH counted AS (
    SELECT entry_id, replica_id, latency_ms, count(*) OVER so_far AS requests_total,
           count(*) FILTER (is_error) OVER so_far AS errors_total,
           count(*) FILTER (is_cold_start) OVER so_far AS cold_start_total,
           count(latency_ms) OVER so_far AS latencies
    FROM ({_ENTRIES}) WINDOW so_far AS (PARTITION BY replica_id ORDER BY logged_at, entry_id)
), figures AS (
    SELECT replica_id, latencies, avg(latency_ms) OVER recent AS mean,
           quantile_cont(latency_ms, [0.5, 0.95]) OVER recent AS quantiles
    FROM counted WHERE latency_ms IS NOT NULL
    WINDOW recent AS (PARTITION BY replica_id ORDER BY latencies ROWS 4999 PRECEDING)
)
SELECT entry_id, replica_id, requests_total, errors_total, cold_start_total,
       least(latencies, 5000) AS latency_count, coalesce(mean, 0) AS latency_avg_ms,
       coalesce(quantiles[1], 0) AS latency_p50_ms, coalesce(quantiles[2], 0) AS latency_p95_ms
FROM counted LEFT JOIN figures USING (replica_id, latencies)
"""

COLD_START_BY_COHORT = f"""
SELECT cohort_week, count(*) AS requests, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (is_cold_start) AS cold_starts, cold_starts / requests AS cold_start_rate
FROM ({_ENTRIES}) LEFT JOIN (
    SELECT user_id,
           date_trunc('week', make_timestamp(epoch_us(min(event_time))))::DATE AS cohort_week
    FROM ({USABLE_EVENTS}) GROUP BY user_id
) USING (user_id)
WHERE user_id <> '' AND NOT coalesce(is_error, false) GROUP BY cohort_week
"""

_LOG_OBJECTS = f"SELECT *, {strict_json_object('log_line')} AS doc FROM api_log_lines"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)

INGEST_API_LOGS = f"""
WITH judged AS (
    SELECT line_id, doc, {json_field("timestamp", "VARCHAR")} AS time_text,
           if(regexp_full_match(time_text, '{_TIMESTAMP_PATTERN}'),
              try_cast(time_text AS TIMESTAMPTZ), NULL) AS instant,
           CASE WHEN doc IS NULL THEN 'not_json'
                WHEN coalesce({json_field("event", "VARCHAR")}, '') = '' THEN 'no_event'
                WHEN instant IS NULL THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM ({_LOG_OBJECTS})
)
SELECT * FROM (SELECT line_id, status FROM judged) LEFT JOIN (
    SELECT line_id, make_timestamp(epoch_us(instant)) AS logged_at,
           {json_field("level", "VARCHAR")} AS log_level,
           {json_field("component", "VARCHAR")} AS component,
           {json_field("event", "VARCHAR")} AS event_name,
           {json_field("user_id", "VARCHAR")} AS user_id,
           {json_field("latency_ms", "DOUBLE")} AS latency_ms,
           {json_field("cold_start_flag", "BOOLEAN")} AS cold_start_flag,
           {json_field("count", "BIGINT")} AS item_count,
           {json_field("reason", "VARCHAR")} AS reason,
           {json_field("is_error", "BOOLEAN")} AS is_error,
           {json_field("is_cold_start", "BOOLEAN")} AS is_cold_start
    FROM judged WHERE status = 'ok'
) USING (line_id)
"""

STREAM_LOG_ALERTS = f"""
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (is_error) AS errors, errors / requests AS error_rate,
       error_rate > 0.5 AND requests >= 6 AS breached
FROM ({INGEST_API_LOGS}) WHERE event_name = 'api_request_metric' GROUP BY hour_start
"""

METRICS_LOG_QUERY = f"""
SELECT line_id, row_number() OVER (ORDER BY ingested_at DESC, line_id DESC) AS newest_rank,
       replica_id, make_timestamp(epoch_us(ingested_at)) AS ingested_at,
       {json_field("requests_total", "BIGINT")} AS requests_total,
       {json_field("errors_total", "BIGINT")} AS errors_total,
       {json_field("latency_p50_ms", "DOUBLE")} AS latency_p50_ms,
       {json_field("latency_p95_ms", "DOUBLE")} AS latency_p95_ms
FROM ({_LOG_OBJECTS}) WHERE {json_field("event", "VARCHAR")} = 'api_metrics_snapshot'
"""

SCRAPE_PARSING = r"""
WITH lines AS (
    SELECT scrape_id, generate_subscripts(parts, 1) AS line_no,
           regexp_replace(unnest(parts), '^\s+|\s+\z', '', 'g') AS line
    FROM (SELECT scrape_id, string_split(payload, chr(10)) AS parts FROM metric_scrapes)
), samples AS (
    SELECT scrape_id, line_no, regexp_extract(line, '(?s)^(.*) ', 1) AS name,
           try_cast(regexp_extract(line, ' ([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\z', 1)
                    AS DOUBLE) AS value,
           CASE WHEN NOT contains(name, '{')
                    THEN regexp_extract(name, '^recommendations_api_(.*)', 1)
                WHEN contains(name, 'quantile="0.5"') THEN '{p50'
                WHEN contains(name, 'quantile="0.95"') THEN '{p95' END AS reading
    FROM lines WHERE line NOT LIKE '#%'
)
SELECT s.scrape_id,
       arg_max(value, line_no) FILTER (reading = 'requests_total') AS requests_total,
       arg_max(value, line_no) FILTER (reading = 'errors_total') AS errors_total,
       arg_max(value, line_no) FILTER (reading = 'cold_start_total') AS cold_start_total,
       arg_max(value, line_no) FILTER (reading = 'latency_ms_count') AS latency_count,
       arg_max(value, line_no) FILTER (reading = 'latency_ms_sum') AS latency_sum_ms,
       arg_max(value, line_no) FILTER (reading = 'latency_avg_ms') AS latency_avg_ms,
       arg_max(value, line_no) FILTER (reading = '{p50') AS latency_p50_ms,
       arg_max(value, line_no) FILTER (reading = '{p95') AS latency_p95_ms
FROM metric_scrapes s LEFT JOIN samples ON samples.scrape_id = s.scrape_id AND isfinite(value)
WHERE scrape_format = 'text' GROUP BY s.scrape_id
"""

_PARSED_SCRAPES = (
    f"SELECT * FROM metric_scrapes JOIN ({SCRAPE_PARSING}) USING (scrape_id)"
)

METRICS_SLO_CHECKS = f"""
UNPIVOT (
    SELECT scrape_id,
           requests_total + errors_total + cold_start_total + latency_avg_ms IS NOT NULL
               AS required_metrics,
           coalesce(requests_total, 0) >= 6 AS min_requests,
           coalesce(cold_start_total, 0) >= 1 AS cold_start_seen,
           coalesce(latency_p50_ms, -1) >= 0 AS p50_available,
           coalesce(latency_p95_ms, -1) >= 0 AS p95_available,
           coalesce(latency_p95_ms, -1) >= coalesce(latency_p50_ms, -1) AS p95_gte_p50,
           coalesce(errors_total / nullif(requests_total, 0), 0) <= 0.5 AS error_rate
    FROM ({SCRAPE_PARSING})
) ON COLUMNS(* EXCLUDE (scrape_id)) INTO NAME check_name VALUE passed
"""

SERIES_PAYLOAD_CHECKS = f"""
WITH payloads AS (
    SELECT scrape_id,
           coalesce(json_extract({strict_json_object("payload")}, '$.series[*]'), []) AS entries
    FROM metric_scrapes WHERE scrape_format = 'series'
), checked AS (
    SELECT scrape_id, len(entries)::INT AS series_count,
           list_filter(
               list_transform(['cold_start.total', 'errors.total', 'latency.avg_ms',
                               'latency.p50_ms', 'latency.p95_ms', 'requests.total'],
                              lambda name: 'recommendations_api.' || name),
               lambda name: NOT list_contains(
                   list_transform(entries, lambda e: e ->> 'metric'), name)
           ) AS missing_metrics,
           len(list_filter(entries,
               lambda doc: coalesce({json_field("type", "DOUBLE")}, 0) NOT IN (1, 3)))::INT
               AS bad_types,
           len(list_filter(entries, lambda e: (e ->> '$.points[0].timestamp') IS NULL
                                           OR (e ->> '$.points[0].value') IS NULL))::INT
               AS bad_points
    FROM payloads
)
SELECT *, series_count > 0 AND len(missing_metrics) + bad_types + bad_points = 0 AS passed
FROM checked
"""

COUNTER_DELTAS = f"""
SELECT scrape_id, replica_id, elapsed_seconds, least(requests, errors, cold) < 0 AS restarted,
       if(restarted, requests_total, requests) AS requests_delta,
       if(restarted, errors_total, errors) AS errors_delta,
       if(restarted, cold_start_total, cold) AS cold_start_delta
FROM (
    SELECT *, (epoch_us(scraped_at) - lag(epoch_us(scraped_at)) OVER w) / 1e6 AS elapsed_seconds,
           requests_total - lag(requests_total) OVER w AS requests,
           errors_total - lag(errors_total) OVER w AS errors,
           cold_start_total - lag(cold_start_total) OVER w AS cold
    FROM ({_PARSED_SCRAPES}) WHERE requests_total + errors_total + cold_start_total IS NOT NULL
    WINDOW w AS (PARTITION BY replica_id ORDER BY scraped_at, scrape_id)
) WHERE elapsed_seconds IS NOT NULL
"""


def _request_stats_sql(group_cols: str) -> str:
    return f"""
    SELECT *, 0.95::DOUBLE * (len(x) + 1) AS h, greatest(least(floor(h)::INT, len(x) - 1), 1) AS j,
           list_avg(x) AS avg_ms, list_median(x) AS p50_ms,
           if(len(x) = 1, x[1], x[j] + (h - j) * (x[j + 1] - x[j])) AS p95_ms
    FROM (
        SELECT {group_cols}, count(*) AS requests, count(*) FILTER (status_code = 200) AS ok,
               requests - ok AS errors, sum(cold_start_flag::INT)::BIGINT AS cold_start_responses,
               list(latency_ms ORDER BY latency_ms)
                   FILTER (status_code = 200 AND isfinite(latency_ms)) AS x
        FROM load_test_results GROUP BY {group_cols}
    )
    """


LOAD_TEST_ROUNDS = f"""
SELECT test_id, session_name, round_num, ok, errors,
       coalesce(cold_start_responses, 0) AS cold_starts, p50_ms, p95_ms
FROM ({_request_stats_sql("test_id, session_name, round_num")})
"""

_SESSIONS = f"""
SELECT test_id, session_name, requests, ok, errors, cold_start_responses,
       round(avg_ms, 2) AS client_avg_ms, round(p50_ms, 2) AS client_p50_ms,
       round(p95_ms, 2) AS client_p95_ms
FROM ({_request_stats_sql("test_id, session_name")})
"""


def _boundary_scrapes_sql(phase: str, sort_order: str) -> str:
    return f"""
    SELECT * FROM ({_PARSED_SCRAPES}) WHERE test_phase = '{phase}'
    QUALIFY row_number() OVER (
        PARTITION BY test_id, session_name
        ORDER BY scraped_at {sort_order}, scrape_id {sort_order}) = 1
    AND coalesce(requests_total, errors_total, cold_start_total, latency_count, latency_sum_ms,
                 latency_avg_ms, latency_p50_ms, latency_p95_ms) IS NOT NULL
    """


LOAD_TEST_REPORT = f"""
SELECT * FROM ({_SESSIONS}) LEFT JOIN (
    SELECT test_id, session_name,
           (coalesce(a.requests_total, 0) - coalesce(b.requests_total, 0))::BIGINT
               AS server_requests_delta,
           (coalesce(a.cold_start_total, 0) - coalesce(b.cold_start_total, 0))::BIGINT
               AS server_cold_start_delta,
           if(b.latency_p50_ms IS NULL, NULL, round(a.latency_p50_ms, 2)) AS server_p50_ms_after,
           if(b.latency_p95_ms IS NULL, NULL, round(a.latency_p95_ms, 2)) AS server_p95_ms_after
    FROM ({_boundary_scrapes_sql("before", "ASC")}) b
    JOIN ({_boundary_scrapes_sql("after", "DESC")}) a USING (test_id, session_name)
) USING (test_id, session_name)
"""

LOAD_TEST_COMPARE = f"""
WITH sessions AS ({_SESSIONS})
SELECT test_id, k.client_p50_ms AS known_p50_ms, c.client_p50_ms AS cold_p50_ms,
       round(coalesce(cold_p50_ms, 0) - coalesce(known_p50_ms, 0), 2) AS delta_p50_ms,
       k.client_p95_ms AS known_p95_ms, c.client_p95_ms AS cold_p95_ms,
       round(coalesce(cold_p95_ms, 0) - coalesce(known_p95_ms, 0), 2) AS delta_p95_ms,
       coalesce(k.cold_start_responses = 0 AND c.cold_start_responses = c.ok, false) AS routing_ok
FROM (SELECT DISTINCT test_id FROM sessions)
LEFT JOIN (SELECT * FROM sessions WHERE session_name = 'known_users') k USING (test_id)
LEFT JOIN (SELECT * FROM sessions WHERE session_name = 'cold_start') c USING (test_id)
"""
