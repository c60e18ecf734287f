"""DuckDB SQL equivalents of the endpoint jobs."""

from firmatlas.functions.sql_text import extract_digits, strip
from firmatlas.plans.key_batches_sql import SAMPLE_KEYS_SQL
from firmatlas.plans.payloads_sql import PARSED_ATTEMPTS_SQL

_URL = "replace(replace(url_template, '{siret}', siret), '{siren}', left(siret, 9))"

REQUEST_URLS_SQL = f"""
SELECT endpoint, siret, {_URL} AS url
FROM (SELECT DISTINCT {extract_digits("line_text")} AS siret FROM key_lines), endpoints
WHERE length(siret) = 14
"""

FETCH_OUTCOMES_SQL = """
SELECT DISTINCT attempt_id, queried_siret,
       CASE WHEN status_code IS NULL THEN 'network_error' WHEN status_code = 200 THEN 'payload'
            WHEN status_code = 404 THEN 'not_found' WHEN status_code = 429 THEN 'retry' ELSE 'api_error' END AS outcome,
       CASE WHEN status_code = 429
            THEN IF(regexp_full_match(retry_after, '[0-9]{1,9}'), try_cast(retry_after AS INT), 20) END AS wait_seconds
FROM responses
"""

RESPONSE_VERDICTS_SQL = f"""
SELECT attempt_id, endpoint, reason = 'ok' AS ok, coalesce(status_code, 0) AS status, reason
FROM (SELECT *,
             CASE WHEN status_code IS NULL THEN 'request_error: ' || coalesce(error_text, '')
                  WHEN status_code <> 200 THEN 'http_' || status_code
                  WHEN kind <> 'json' THEN IF(length({strip("coalesce(body, '')")}) < 80, 'html_too_short', 'ok')
                  WHEN document IS NULL THEN 'invalid_json'
                  WHEN json(document)::VARCHAR IN ('null', '{{}}', '[]') THEN 'empty_json'
                  WHEN (document -> 'error')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}')
                  THEN 'json_error:' || (document ->> 'error')
                  ELSE 'ok' END AS reason
      FROM ({PARSED_ATTEMPTS_SQL}) JOIN endpoints USING (endpoint))
"""

AVAILABILITY_SQL = f"""
WITH tries AS (
    SELECT endpoint, queried_siret, min(attempt_id) AS attempt_id
    FROM responses WHERE queried_siret IN (SELECT siret FROM ({SAMPLE_KEYS_SQL})) GROUP BY ALL),
first_success AS (
    SELECT endpoint, min(queried_siret) AS siret
    FROM tries JOIN ({RESPONSE_VERDICTS_SQL}) USING (attempt_id, endpoint) WHERE ok GROUP BY endpoint)
SELECT endpoint, url_template, kind, siret IS NOT NULL AS works_without_api_key,
       IF(siret IS NULL, NULL, 200) AS status_code, siret AS sample_siret,
       IF(siret IS NULL, 'no_success_on_samples', 'ok') AS reason, {_URL} AS sample_url
FROM endpoints LEFT JOIN first_success USING (endpoint)
"""
