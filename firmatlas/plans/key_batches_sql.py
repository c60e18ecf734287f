"""DuckDB SQL for the key batch file jobs."""

from firmatlas.functions.sql_text import extract_digits, zero_pad, strip
from firmatlas.plans.leads_sql import LEADS_SQL

KEYED_LINES_SQL = f"""
SELECT row_no, file_name, {strip("line_text")} AS queried_siret,
       row_number() OVER (PARTITION BY file_name ORDER BY row_no) AS line_no
FROM key_lines
"""

EXPORTED_KEYS_SQL = f"""
SELECT siret, (row_number() OVER sorted - 1) // 100000 + 1 AS batch_id,
       (row_number() OVER sorted - 1) % 100000 + 1 AS line_no
FROM (SELECT DISTINCT {zero_pad(extract_digits("siret"), 14)} AS siret FROM ({LEADS_SQL}))
WHERE length(siret) = 14
WINDOW sorted AS (ORDER BY siret)
"""

BATCH_AUDIT_SQL = f"""
WITH lines AS (SELECT *, regexp_full_match(queried_siret, '[0-9]{{14}}') AS valid FROM ({KEYED_LINES_SQL})),
compared AS (
    SELECT *, row_number() OVER (PARTITION BY queried_siret ORDER BY file_name, row_no) AS occurrence,
           lag(queried_siret) OVER (PARTITION BY file_name, valid ORDER BY row_no) AS key_before
    FROM lines)
SELECT file_name, count(*) AS line_count, count(*) FILTER (queried_siret = '') AS blank,
       count(*) FILTER (NOT valid AND queried_siret <> '') AS malformed,
       count(*) FILTER (valid AND occurrence > 1) AS repeated,
       count(*) FILTER (valid AND queried_siret < key_before) AS out_of_order,
       min(queried_siret) FILTER (valid) AS min_key, max(queried_siret) FILTER (valid) AS max_key
FROM compared
GROUP BY file_name
"""

SAMPLE_KEYS_SQL = f"""
SELECT siret, row_number() OVER (ORDER BY siret)::INT AS rank_no
FROM (SELECT DISTINCT {extract_digits("line_text")} AS siret
      FROM key_lines WHERE file_name = (SELECT min(file_name) FROM key_lines))
WHERE length(siret) = 14
QUALIFY rank_no <= 25
"""
