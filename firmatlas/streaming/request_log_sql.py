"""DuckDB reference queries for the final results of the request log streams."""

_DISTINCT_ATTEMPTS_SQL = "(SELECT DISTINCT * EXCLUDE (body) FROM responses)"

LOOKUP_HEALTH_SQL = f"""
SELECT endpoint, time_bucket(INTERVAL 5 MINUTE, requested_at) AS window_start, count(*) AS attempts,
       count(*) FILTER (status_code = 200) AS answered, count(*) FILTER (status_code = 429) AS throttled,
       count(*) FILTER (coalesce(status_code, 0) NOT IN (200, 429)) AS failed,
       count(*) FILTER (logged_at > requested_at + INTERVAL 60 SECOND) AS late, avg(latency_ms) AS mean_latency_ms
FROM {_DISTINCT_ATTEMPTS_SQL}
GROUP BY ALL
"""

RATE_LIMIT_BREACHES_SQL = f"""
SELECT runner, date_trunc('second', requested_at) AS second_start, count(*) AS attempts,
       count(*) FILTER (status_code = 429) AS throttled
FROM {_DISTINCT_ATTEMPTS_SQL}
WHERE endpoint = 'search'
GROUP BY ALL
HAVING count(*) > 7
"""

LOOKUP_RUNS_SQL = f"""
WITH marked AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY runner ORDER BY requested_at)
                             + INTERVAL 30 MINUTE AS opens
    FROM {_DISTINCT_ATTEMPTS_SQL}),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY runner ORDER BY requested_at) AS run FROM marked)
SELECT runner, min(requested_at) AS run_start, max(requested_at) AS run_end, count(*) AS attempts,
       count(*) FILTER (status_code = 429) AS throttled,
       count(*) / (nullif(epoch_us(run_end) - epoch_us(run_start), 0) / 1e6) AS requests_per_second
FROM numbered
GROUP BY runner, run
"""

RETRY_MATCHES_SQL = f"""
SELECT t.attempt_id, t.queried_siret, r.attempt_id AS retry_id, r.requested_at AS retried_at
FROM (SELECT * FROM {_DISTINCT_ATTEMPTS_SQL} WHERE status_code = 429) t
LEFT JOIN (SELECT * FROM {_DISTINCT_ATTEMPTS_SQL} WHERE status_code IS DISTINCT FROM 429) r
       ON r.runner = t.runner AND r.endpoint = t.endpoint AND r.queried_siret = t.queried_siret
      AND r.requested_at > t.requested_at AND r.requested_at <= t.requested_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY t.attempt_id ORDER BY r.requested_at, r.attempt_id) = 1
"""
