"""DuckDB SQL queries for enrichment progress."""

from firmatlas.plans.enrichment_sql import KEY_RESULTS_SQL
from firmatlas.plans.key_batches_sql import KEYED_LINES_SQL

_LINE_PROGRESS_SQL = f"""
SELECT *, queried_siret IN (SELECT queried_siret FROM responses
                            WHERE endpoint = 'search' AND status_code IS DISTINCT FROM 429) AS processed
FROM ({KEYED_LINES_SQL})
"""

BATCH_PROGRESS_SQL = f"""
SELECT file_name, count(*) AS total_keys, count(*) FILTER (processed) AS processed_keys,
       CASE processed_keys WHEN total_keys THEN 'complete' WHEN 0 THEN 'pending' ELSE 'partial' END AS progress,
       coalesce(min(line_no) FILTER (NOT processed) - 1, total_keys) AS last_index
FROM ({_LINE_PROGRESS_SQL})
GROUP BY file_name
"""

PENDING_KEYS_SQL = f"""
WITH waiting AS (SELECT * FROM ({_LINE_PROGRESS_SQL}) WHERE NOT processed)
SELECT row_no, file_name, queried_siret AS siret, line_no, (line_no - 1) // 200 + 1 AS chunk_no
FROM waiting
WHERE file_name IN (SELECT DISTINCT file_name FROM waiting ORDER BY file_name LIMIT 5)
"""

RETRY_CHUNKS_SQL = f"""
SELECT queried_siret AS siret, api_status, (row_number() OVER sorted - 1) // 200 + 1 AS chunk_no,
       ((row_number() OVER sorted - 1) % 200 + 1)::INT AS line_no
FROM ({KEY_RESULTS_SQL})
WHERE api_status IN ('pending', 'network_error', 'api_error') AND regexp_full_match(queried_siret, '[0-9]{{14}}')
WINDOW sorted AS (ORDER BY queried_siret)
"""
