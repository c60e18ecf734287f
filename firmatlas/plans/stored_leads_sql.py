"""DuckDB SQL queries for the stored lead jobs."""

from firmatlas.functions.sql_text import extract_digits, zero_pad
from firmatlas.plans.conforming_sql import REGISTRATION_RECORDS_SQL, lead_records_sql
from firmatlas.plans.consolidation_sql import consolidated_sql
from firmatlas.plans.maintenance_sql import LATEST_ESTABLISHMENTS_SQL

MERGED_WITH_STORED_LEADS_SQL = f"""
SELECT siret, company_name, siren, industry_code, address, postal_code, city, registration_date, stock_siren,
       pros_company_name, pros_industry_code, pros_staff_size, pros_company_type, pros_address, pros_city,
       pros_postal_code, pros_creation_date, pros_x_lambert_93, pros_y_lambert_93, staff_size_range, company_type,
       x_lambert_93, y_lambert_93, industry_description, department_ref
FROM ({consolidated_sql(REGISTRATION_RECORDS_SQL, lead_records_sql("stored_leads", "row_no"))})
"""

STORED_LEAD_KEYS_SQL = f"""
SELECT siret, printf('siret_batch_%05d.txt', (row_number() OVER sorted - 1) // 100000 + 1) AS file_name,
       (row_number() OVER sorted - 1) % 100000 + 1 AS line_no
FROM (SELECT DISTINCT {zero_pad(extract_digits("siret"), 14)} AS siret FROM stored_leads)
WHERE length(siret) = 14
WINDOW sorted AS (ORDER BY siret)
"""

LEAD_VERDICTS_SQL = f"""
WITH sites AS (
    SELECT latest.*, {zero_pad("e.siren", 9)} AS company
    FROM ({LATEST_ESTABLISHMENTS_SQL}) latest JOIN establishments e USING (row_no)),
live AS (
    SELECT DISTINCT {zero_pad("siren", 9)} AS live_company FROM legal_units
    WHERE statut_diffusion_unite_legale = 'O' AND etat_administratif_unite_legale = 'A')
SELECT l.row_no, l.siret,
       CASE WHEN coalesce(l.siret, '') = '' THEN 'missing_siret'
            WHEN sites.row_no IS NULL THEN 'unknown_site'
            WHEN diffusion IS DISTINCT FROM 'O' THEN 'not_public'
            WHEN admin_state IS DISTINCT FROM 'A' THEN 'not_active'
            WHEN live_company IS NULL THEN 'no_live_company'
            ELSE 'keep' END AS verdict,
       sites.row_no AS site_row_no
FROM stored_leads l
LEFT JOIN sites ON sites.siret = {zero_pad("nullif(l.siret, '')", 14)}
LEFT JOIN live ON live_company = company
"""
