"""DuckDB SQL equivalents of the certificate jobs."""

from firmatlas.functions.sql_text import (
    first,
    normalise_text,
    parse_iso_date,
    zero_pad,
    normalise_postal_code,
)
from firmatlas.plans.conforming_sql import LEAD_RECORDS_SQL
from firmatlas.plans.sites_sql import ACTIVE_SITES_SQL

TERMS_SQL = f"""
SELECT * FROM (
    SELECT * REPLACE ({zero_pad("siret", 14)} AS siret), {parse_iso_date("lien_date_debut")} AS starts,
           {parse_iso_date("lien_date_fin")} AS ends
    FROM certifications WHERE certifications.siret <> '')
WHERE starts <= ends
"""

CERTIFIED_LEADS_SQL = f"""
SELECT siret, pros_company_name AS company_name, count(DISTINCT code_qualification) AS qualifications,
       coalesce(string_agg(DISTINCT domaine, '|' ORDER BY domaine), '') AS domains, min(ends) AS next_expiry,
       {first("telephone")} AS phone, {first("email")} AS email
FROM ({LEAD_RECORDS_SQL}) JOIN ({TERMS_SQL}) USING (siret)
WHERE DATE '2026-01-01' BETWEEN starts AND ends
GROUP BY siret, pros_company_name
"""

PENETRATION_SQL = f"""
SELECT department, left(industry_code, 2) AS division, count(*) AS sites, count(holder) AS certified_sites,
       count(holder) / count(*) AS share
FROM ({ACTIVE_SITES_SQL})
LEFT JOIN (SELECT DISTINCT {zero_pad("siret", 14)} AS holder FROM certifications) ON holder = {zero_pad("siret", 14)}
WHERE department IS NOT NULL AND industry_code IS NOT NULL
GROUP BY ALL
"""

CERTIFIED_PERIODS_SQL = f"""
WITH terms AS MATERIALIZED ({TERMS_SQL}),
openings AS (
    SELECT DISTINCT siret, starts AS period_start FROM terms t
    WHERE NOT EXISTS (SELECT 1 FROM terms o WHERE o.siret = t.siret AND t.starts - 1 BETWEEN o.starts AND o.ends)),
periods AS (
    SELECT t.siret, period_start, max(ends) AS period_end, count(*) AS terms
    FROM terms t ASOF JOIN openings o ON t.siret = o.siret AND t.starts >= o.period_start
    GROUP BY ALL)
SELECT *, (period_start - lag(period_end) OVER (PARTITION BY siret ORDER BY period_start) - 1)::INT AS lapse_days
FROM periods
"""

CERTIFIED_BY_MONTH_SQL = f"""
SELECT domaine, month::DATE AS month_start, count(DISTINCT siret) AS sites
FROM ({TERMS_SQL})
JOIN generate_series(DATE '2020-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) months(month)
  ON month::DATE BETWEEN starts AND ends
WHERE domaine IS NOT NULL
GROUP BY ALL
"""

UNKEYED_MATCHES_SQL = f"""
WITH unkeyed AS (
    SELECT row_no, {normalise_postal_code("code_postal")} AS postal_code, {normalise_text("nom_entreprise")} AS name
    FROM certifications WHERE siret IS NULL OR siret = ''),
leads AS (SELECT siret, pros_postal_code AS postal_code, {normalise_text("pros_company_name")} AS name FROM ({LEAD_RECORDS_SQL})),
-- DuckDB counts edits in bytes, so each pair's letters are first mapped to single bytes.
pairs AS (
    SELECT row_no, siret, u.name AS ours, l.name AS theirs,
           array_to_string(list_distinct(string_split(u.name || l.name, '')), '') AS letters,
           array_to_string([chr(byte::INT) FOR byte IN range(1, 128)], '') AS bytes
    FROM unkeyed u JOIN leads l USING (postal_code)
    WHERE u.name <> '' AND l.name <> '' AND abs(length(u.name) - length(l.name)) <= 2),
closest AS (
    SELECT row_no, siret AS matched_siret,
           levenshtein(translate(ours, letters, bytes), translate(theirs, letters, bytes))::INT AS edit_distance
    FROM pairs WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY edit_distance, siret) = 1)
SELECT row_no, matched_siret, edit_distance FROM unkeyed LEFT JOIN closest USING (row_no)
"""
