"""DuckDB SQL equivalent of the enriched leads job."""

from firmatlas.plans.conforming_sql import LEAD_RECORDS_SQL
from firmatlas.plans.enrichment_sql import SETTLED_SEARCHES_SQL

ENRICHED_LEADS_SQL = f"""
WITH best AS MATERIALIZED (
    SELECT queried_siret AS siret, requested_at, result FROM ({SETTLED_SEARCHES_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY queried_siret ORDER BY result IS NULL, requested_at DESC, attempt_id DESC) = 1),
years AS MATERIALIZED (
    SELECT siret, try_cast(member.key AS INT) AS year, try_cast(member.value ->> 'ca' AS BIGINT) AS ca
    FROM best, json_each(result, '$.finances') member
    WHERE regexp_full_match(member.key, '[0-9]{{4}}') AND json_type(member.value, '$.ca') IN ('BIGINT', 'UBIGINT')),
latest AS (SELECT siret, max(year) AS fiscal_year, max_by(ca, year) AS revenue FROM years GROUP BY siret)
SELECT siret, pros_company_name AS company_name,
       CASE WHEN requested_at IS NULL THEN 'pending'
            WHEN result IS NULL THEN 'no_data' ELSE 'success' END AS api_status,
       requested_at AS looked_up_at,
       CASE WHEN result IS NOT NULL THEN (result ->> 'siren') IS NOT DISTINCT FROM left(siret, 9) END AS same_company,
       result ->> 'nom_complet' AS official_name,
       (result ->> '$.siege.siret') = siret AS is_head_office,
       CASE WHEN json_type(result, '$.dirigeants') = 'ARRAY'
            THEN json_array_length(result, '$.dirigeants')::INT END AS officers,
       fiscal_year, revenue
FROM ({LEAD_RECORDS_SQL}) LEFT JOIN best USING (siret) LEFT JOIN latest USING (siret)
"""
