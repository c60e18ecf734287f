"""Expected results of the incremental maintenance jobs, fully recomputed in DuckDB SQL."""

from firmatlas.functions.sql_text import zero_pad
from firmatlas.plans.conforming_sql import registration_records_sql
from firmatlas.plans.consolidation_sql import CONSOLIDATED_SQL, consolidated_sql
from firmatlas.plans.enrichment_sql import SETTLED_SEARCHES_SQL
from firmatlas.plans.leads_sql import LEAD_PAIRS_SQL
from firmatlas.plans.sites_sql import LIVE_UNITS_SQL

_TRACKED_ROWS_SQL = f"""
SELECT {zero_pad("siret", 14)} AS siret, row_no, statut_diffusion_etablissement AS diffusion,
       etat_administratif_etablissement AS admin_state, activite_principale_etablissement AS industry_code,
       code_postal_etablissement AS postal_code, date_dernier_traitement_etablissement AS processed_at
FROM establishments WHERE establishments.siret <> ''
"""

LATEST_ESTABLISHMENTS_SQL = f"""
SELECT * FROM ({_TRACKED_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY siret ORDER BY processed_at DESC NULLS LAST, row_no DESC) = 1
"""

SITE_VERSIONS_SQL = f"""
WITH states AS (
    SELECT *, [diffusion, admin_state, industry_code, postal_code] AS tracked
    FROM ({_TRACKED_ROWS_SQL}) WHERE processed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY siret, processed_at ORDER BY row_no DESC) = 1),
changes AS (
    SELECT * FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY siret ORDER BY processed_at))
SELECT siret, (row_number() OVER site)::INT AS version_no, diffusion, admin_state, industry_code, postal_code,
       processed_at AS valid_from, lead(processed_at) OVER site AS valid_to
FROM changes
WINDOW site AS (PARTITION BY siret ORDER BY processed_at)
"""

BEST_LOOKUP_RESULTS_SQL = f"""
SELECT queried_siret, attempt_id, requested_at, IF(result IS NULL, 'no_data', 'success') AS api_status,
       result ->> 'nom_complet' AS nom_complet
FROM ({SETTLED_SEARCHES_SQL})
QUALIFY row_number() OVER (PARTITION BY queried_siret ORDER BY result IS NULL, requested_at DESC, attempt_id DESC) = 1
"""


def _current_leads_sql(condition: str) -> str:
    return f"""
SELECT * EXCLUDE (site_row, unit_row) FROM ({LEAD_PAIRS_SQL})
WHERE unit_row IN (SELECT min(row_no) FROM ({LIVE_UNITS_SQL}) GROUP BY siren)
  AND site_row IN (SELECT first(row_no ORDER BY date_dernier_traitement_etablissement DESC NULLS LAST, row_no DESC)
                   FROM establishments WHERE siret IS NOT NULL AND {condition} GROUP BY siret)
"""


LEAD_CHANGES_SQL = f"""
WITH was AS ({_current_leads_sql("coalesce(date_dernier_traitement_etablissement < '2026-01-01', true)")}),
now AS ({_current_leads_sql("true")})
SELECT siret, IF(siret IN (SELECT siret FROM was), 'update', 'insert') AS change_type, company_name, address
FROM (SELECT * FROM now EXCEPT SELECT * FROM was)
UNION ALL
SELECT siret, 'delete', company_name, address FROM was ANTI JOIN now USING (siret)
"""

_EARLIER_FILINGS_SQL = "(SELECT * FROM registrations WHERE coalesce(date_immatriculation NOT LIKE '2025-12%', true))"

CONSOLIDATED_CHANGES_SQL = f"""
WITH was AS MATERIALIZED ({consolidated_sql(registration_records_sql(_EARLIER_FILINGS_SQL))}),
now AS MATERIALIZED ({CONSOLIDATED_SQL}),
differing AS (
    (SELECT * FROM now EXCEPT ALL SELECT * FROM was) UNION ALL (SELECT * FROM was EXCEPT ALL SELECT * FROM now))
SELECT DISTINCT siret, IF(siret IN (SELECT siret FROM was), 'update', 'insert') AS change_type, company_name,
       industry_code, postal_code, city
FROM now SEMI JOIN differing USING (siret)
"""

DELETIONS_SQL = f"""
WITH sites AS (SELECT {zero_pad("siret", 14)} FROM establishments WHERE statut_diffusion_etablissement = 'P'),
companies AS (SELECT {zero_pad("siren", 9)} FROM legal_units WHERE statut_diffusion_unite_legale = 'P')
SELECT siret, reason, count(*) AS rows_deleted
FROM (SELECT siret,
             CASE WHEN siret IN (FROM sites) THEN 'site' WHEN siren IN (FROM companies) THEN 'company' END AS reason
      FROM ({CONSOLIDATED_SQL}))
WHERE reason IS NOT NULL
GROUP BY ALL
"""
