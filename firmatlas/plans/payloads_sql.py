"""DuckDB SQL equivalents of the search payload extraction jobs."""

from firmatlas.functions.sql_text import parse_strict_json

PARSED_ATTEMPTS_SQL = f"""
SELECT *, CASE WHEN status_code = 200 AND json_type(document, '$.results[0]') = 'OBJECT'
               THEN json_extract(document, '$.results[0]') END AS result
FROM (SELECT *, {parse_strict_json("body")} AS document FROM (SELECT DISTINCT * FROM responses))
"""

SEARCH_HITS_SQL = f"SELECT * FROM ({PARSED_ATTEMPTS_SQL}) WHERE endpoint = 'search' AND result IS NOT NULL"

LATEST_RESULTS_SQL = f"""
SELECT json_extract_string(result, '$.siren') AS siren, result
FROM ({SEARCH_HITS_SQL})
WHERE siren IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY siren ORDER BY requested_at DESC, attempt_id DESC) = 1
"""

OFFICERS_SQL = f"""
SELECT siren, officer_no::INT AS officer_no, officer ->> 'nom' AS nom, officer ->> 'prenoms' AS prenoms,
       officer ->> 'annee_de_naissance' AS annee_de_naissance, officer ->> 'qualite' AS qualite,
       officer ->> 'siren' AS officer_siren
FROM (SELECT siren, unnest(officers) AS officer, generate_subscripts(officers, 1) AS officer_no
      FROM (SELECT siren, json_extract(result, '$.dirigeants[*]') AS officers FROM ({LATEST_RESULTS_SQL})))
"""

FINANCIALS_SQL = f"""
WITH years AS MATERIALIZED (
    SELECT siren, try_cast(member.key AS INT) AS fiscal_year, try_cast(member.value ->> 'ca' AS BIGINT) AS revenue,
           CASE WHEN json_type(member.value, '$.resultat_net') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(member.value ->> 'resultat_net' AS BIGINT) END AS profit
    FROM ({LATEST_RESULTS_SQL}), json_each(result, '$.finances') member
    WHERE regexp_full_match(member.key, '[0-9]{{4}}') AND json_type(member.value, '$.ca') IN ('BIGINT', 'UBIGINT'))
SELECT latest.*, latest.revenue / nullif(earlier.revenue, 0) - 1 AS growth
FROM years latest
LEFT JOIN years earlier ON earlier.siren = latest.siren AND earlier.fiscal_year = latest.fiscal_year - 1
QUALIFY row_number() OVER (PARTITION BY latest.siren ORDER BY latest.fiscal_year DESC) = 1
"""

_FIELDS = f"""
SELECT attempt_id, requested_at, member.key AS field_name, member.value,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS kind
FROM ({SEARCH_HITS_SQL}), json_each(result) member
"""

PAYLOAD_FIELDS_SQL = f"""
SELECT attempt_id, field_name, kind AS json_type,
       CASE WHEN kind IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
       CASE WHEN kind = 'number' THEN value::DOUBLE END AS number_value,
       CASE WHEN kind IN ('object', 'array') THEN json_normalize(value)::VARCHAR END AS json_text
FROM ({_FIELDS})
"""

SCHEMA_DRIFT_SQL = f"""
SELECT field_name,
       CASE WHEN kind <> 'number' THEN kind
            WHEN value::DOUBLE = floor(value::DOUBLE) THEN 'integer' ELSE 'fraction' END AS json_type,
       count(*) AS attempts, count(*) / (SELECT count(*) FROM ({SEARCH_HITS_SQL})) AS share,
       min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM ({_FIELDS})
GROUP BY 1, 2
"""

WRONG_HITS_SQL = f"""
SELECT attempt_id, queried_siret, sirens[1] AS first_siren, length(sirens)::INT AS result_count,
       list_position(sirens, left(queried_siret, 9))::INT AS match_position
FROM (SELECT *, [hit ->> 'siren' FOR hit IN json_extract(document, '$.results[*]')] AS sirens FROM ({SEARCH_HITS_SQL}))
WHERE sirens[1] IS DISTINCT FROM left(queried_siret, 9)
"""
