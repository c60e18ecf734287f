"""DuckDB SQL queries for source reconciliation."""

from firmatlas.functions.sql_text import (
    normalise_code,
    normalise_text,
    zero_pad,
    normalise_postal_code,
)
from firmatlas.plans import conforming_sql as conformed

_SOURCE_CTES = f"""
r AS ({conformed.REGISTRATION_RECORDS_SQL}), c AS ({conformed.CERTIFICATION_RECORDS_SQL}),
s AS ({conformed.STOCK_RECORDS_SQL}), l AS ({conformed.LEAD_RECORDS_SQL})
"""

SITE_UNIVERSE_SQL = f"""
WITH {_SOURCE_CTES}
SELECT siret, r.siret IS NOT NULL AS in_registrations, c.siret IS NOT NULL AS in_certifications,
       s.siret IS NOT NULL AS in_stock, l.siret IS NOT NULL AS in_leads
FROM r FULL JOIN c USING (siret) FULL JOIN s USING (siret) FULL JOIN l USING (siret)
"""

SOURCE_OVERLAP_SQL = f"SELECT * EXCLUDE (siret), count(*) AS sirets FROM ({SITE_UNIVERSE_SQL}) GROUP BY ALL"

SOURCE_CONFLICTS_SQL = f"WITH {_SOURCE_CTES}" + " UNION ALL ".join(
    f"""
SELECT '{field}' AS field_name, '{source_a}' AS source_a, '{source_b}' AS source_b, count(*) AS compared,
       count(*) FILTER (a <> b) AS differing, count(*) FILTER ({normalise_text("a")} <> {normalise_text("b")}) AS differing_loosely
FROM (SELECT {prefix_a}{field} AS a, {prefix_b}{field} AS b FROM {join_clause} USING (siret))
WHERE a IS NOT NULL AND b IS NOT NULL
"""
    for field in ("company_name", "city", "postal_code")
    for source_a, source_b, prefix_a, prefix_b, join_clause in (
        ("registrations", "certifications", "", "rge_", "r JOIN c"),
        ("registrations", "stock", "", "stock_", "r JOIN s"),
        ("certifications", "stock", "rge_", "stock_", "c JOIN s"),
    )
)

FIELD_PROVENANCE_SQL = f"""
WITH {_SOURCE_CTES},
wide AS (
    SELECT siret,
           [company_name, rge_company_name, stock_company_name, pros_company_name] AS company_name,
           [address, rge_address, stock_address, pros_address] AS address,
           [city, rge_city, stock_city, pros_city, city_ref] AS city,
           [industry_code, NULL, stock_industry_code, pros_industry_code] AS industry_code,
           [r.postal_code, NULL, stock_postal_code, pros_postal_code] AS postal_code,
           [registration_date, NULL, stock_creation_date, pros_creation_date] AS registration_date
    FROM r FULL JOIN c USING (siret) FULL JOIN s USING (siret) FULL JOIN l USING (siret)
    LEFT JOIN ({conformed.POSTAL_LOOKUP_SQL}) p
           ON p.postal_code = coalesce(r.postal_code, stock_postal_code, pros_postal_code)),
offers AS (
    SELECT siret, field_name, unnest(offered) AS value, generate_subscripts(offered, 1) AS place
    FROM wide UNPIVOT (offered FOR field_name IN (COLUMNS(* EXCLUDE (siret))))),
winners AS (
    SELECT field_name, min(place) FILTER (value IS NOT NULL) AS place, min(place) FILTER (value <> '') AS filled_place
    FROM offers GROUP BY siret, field_name)
SELECT field_name, coalesce(['registrations', 'certifications', 'stock', 'leads', 'postal'][place], 'none') AS source,
       count(*) AS sirets, count(*) FILTER (filled_place > place) AS hidden
FROM winners
GROUP BY ALL
"""

COLLAPSE_CONFLICTS_SQL = f"""
SELECT column_name, unnest(measures)
FROM (SELECT {{'filled_keys': count(nullif(COLUMNS(*) >= 1, false)),
              'conflicting_keys': count(nullif(COLUMNS(*) >= 2, false)),
              'lost_values': coalesce(sum(greatest(COLUMNS(*) - 1, 0)), 0)::BIGINT}}
      FROM (SELECT count(DISTINCT COLUMNS(* EXCLUDE (row_no, siret)))
            FROM certifications WHERE siret IS NOT NULL GROUP BY {zero_pad("siret", 14)}))
UNPIVOT (measures FOR column_name IN (COLUMNS(*)))
"""

UNMATCHED_REFERENCES_SQL = f"""
WITH used AS (
    SELECT 'siren' AS check_name, {zero_pad("siren", 9)} AS missing_value FROM establishments
    UNION ALL SELECT 'industry', {normalise_code("activite_principale_etablissement")} FROM establishments
    UNION ALL SELECT 'postal', {normalise_postal_code("code_postal_etablissement")} FROM establishments),
known AS (
    SELECT 'siren' AS check_name, {zero_pad("siren", 9)} AS missing_value FROM legal_units
    UNION SELECT 'industry', {normalise_code("code_naf")} FROM industries
    UNION SELECT 'postal', {normalise_postal_code("code_postal")} FROM postal_a
    UNION SELECT 'postal', {normalise_postal_code("code_postal")} FROM postal_b
    UNION SELECT 'postal', {normalise_postal_code("code_postal")} FROM postal_c)
SELECT check_name, missing_value, count(*) AS row_count
FROM used ANTI JOIN known USING (check_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
"""

REJECTED_ESTABLISHMENTS_SQL = f"""
WITH originals AS (SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM establishments GROUP BY ALL)
SELECT * FROM (
    SELECT row_no, siret,
           CASE WHEN siret IS NULL OR siret = '' THEN 'missing_siret'
                WHEN NOT regexp_full_match(siret, '[0-9]{{1,14}}') THEN 'bad_siret'
                WHEN siren IS NULL OR {zero_pad("siren", 9)} <> left({zero_pad("siret", 14)}, 9) THEN 'siren_mismatch'
                WHEN row_no NOT IN (SELECT row_no FROM originals) THEN 'repeated_row' END AS reason
    FROM establishments)
WHERE reason IS NOT NULL
"""
