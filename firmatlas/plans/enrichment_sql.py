"""DuckDB SQL for the enrichment jobs, using results from the request log."""

from firmatlas.plans.key_batches_sql import EXPORTED_KEYS_SQL, KEYED_LINES_SQL
from firmatlas.plans.payloads_sql import PARSED_ATTEMPTS_SQL

SETTLED_SEARCHES_SQL = f"""
SELECT * FROM ({PARSED_ATTEMPTS_SQL}) WHERE endpoint = 'search' AND status_code IS DISTINCT FROM 429
"""

ANSWERS_SQL = f"""
SELECT queried_siret, result, result ->> 'nom_complet' AS nom_complet,
       CASE WHEN status_code IS NULL THEN 'network_error'
            WHEN status_code = 404 THEN 'not_found'
            WHEN status_code <> 200 THEN 'api_error'
            WHEN document IS NULL THEN 'network_error'
            WHEN json_type(document) <> 'OBJECT' THEN 'unknown'
            WHEN result IS NOT NULL THEN 'success'
            WHEN json_type(document, '$.error') = 'VARCHAR' THEN document ->> 'error'
            ELSE 'no_data' END AS outcome
FROM ({SETTLED_SEARCHES_SQL})
QUALIFY row_number() OVER (PARTITION BY queried_siret ORDER BY attempt_id) = 1
"""

LINE_STATUSES_SQL = f"""
SELECT row_no, file_name, queried_siret, coalesce(outcome, 'pending') AS api_status, nom_complet
FROM ({KEYED_LINES_SQL}) LEFT JOIN ({ANSWERS_SQL}) USING (queried_siret)
"""

KEY_RESULTS_SQL = (
    f"SELECT DISTINCT queried_siret, api_status, nom_complet FROM ({LINE_STATUSES_SQL})"
)

LINE_RESULTS_SQL = f"""
SELECT row_no, file_name, queried_siret, IF(result IS NULL, 'no_data', 'success') AS api_status,
       result ->> 'siren' AS siren, nom_complet, result ->> 'activite_principale' AS activite_principale,
       nullif(json_normalize(result -> 'siege')::VARCHAR, 'null') AS siege,
       nullif(json_normalize(result -> 'dirigeants')::VARCHAR, 'null') AS dirigeants,
       nullif(json_normalize(result -> 'finances')::VARCHAR, 'null') AS finances
FROM ({KEYED_LINES_SQL}) JOIN ({ANSWERS_SQL}) USING (queried_siret)
"""

RESUMED_RUNS_SQL = f"""
SELECT file_name, IF(file_no <= 4 OR (file_no = 5 AND line_no <= 200), 1, 2) AS run_no, min(line_no) AS first_line,
       max(line_no) AS last_line, count(*) AS saved, count(result) AS successes
FROM (SELECT *, dense_rank() OVER (ORDER BY file_name) AS file_no FROM ({KEYED_LINES_SQL}))
LEFT JOIN ({ANSWERS_SQL}) USING (queried_siret)
GROUP BY ALL
"""

EXPORTED_KEY_RESULTS_SQL = f"""
SELECT siret, batch_id, coalesce(outcome, 'pending') AS api_status, nom_complet
FROM ({EXPORTED_KEYS_SQL}) LEFT JOIN ({ANSWERS_SQL}) ON siret = queried_siret
"""
