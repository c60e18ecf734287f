"""DuckDB SQL equivalents of the lead jobs."""

from firmatlas.functions.sql_text import normalise_postal_code
from firmatlas.plans.sites_sql import LIVE_SITES_SQL, LIVE_UNITS_SQL

LEAD_PAIRS_SQL = f"""
SELECT e.row_no AS site_row, u.row_no AS unit_row, siret,
       coalesce(denomination_unite_legale, enseigne1_etablissement,
                prenom1_unite_legale || ' ' || nom_unite_legale) AS company_name,
       activite_principale_etablissement, tranche_effectifs_etablissement, categorie_entreprise, address,
       libelle_commune_etablissement, code_postal_etablissement, date_creation_unite_legale,
       coordonnee_lambert_abscisse_etablissement, coordonnee_lambert_ordonnee_etablissement
FROM ({LIVE_SITES_SQL}) e JOIN ({LIVE_UNITS_SQL}) u ON e.siren = u.siren
"""

LEADS_SQL = f"SELECT * EXCLUDE (site_row, unit_row) FROM ({LEAD_PAIRS_SQL})"

LABELLED_LEADS_SQL = f"""
SELECT siret, company_name, regexp_replace(activite_principale_etablissement, '[.]', '') AS industry_code,
       tranche_effectifs_etablissement AS staff_size_range, categorie_entreprise AS company_type, address,
       libelle_commune_etablissement AS city, code_postal_etablissement AS zip_code,
       date_creation_unite_legale AS creation_date, coordonnee_lambert_abscisse_etablissement AS x_lambert_93,
       coordonnee_lambert_ordonnee_etablissement AS y_lambert_93, intitule_naf AS industry_description,
       intitule_naf_65 AS industry_group_65, intitule_naf_40 AS industry_sector_40
FROM ({LEADS_SQL}) LEFT JOIN industries ON code_naf = regexp_replace(activite_principale_etablissement, '[.]', '')
"""

TOP_INDUSTRIES_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, industry_description NULLS LAST)::INT AS rank_no,
       industry_description, count(*) AS leads
FROM ({LABELLED_LEADS_SQL})
GROUP BY industry_description
QUALIFY rank_no <= 20
"""

INDUSTRY_LABELS_SQL = (
    f"SELECT DISTINCT industry_description FROM ({LABELLED_LEADS_SQL})"
)

FILLED_COUNTS_SQL = f"""
SELECT * FROM (SELECT count(COLUMNS(*)) FROM (SELECT DISTINCT * FROM ({LEADS_SQL})))
UNPIVOT (non_null_count FOR column_name IN (COLUMNS(*)))
"""

DEPARTMENT_MANIFEST_SQL = f"""
SELECT coalesce(left({normalise_postal_code("code_postal_etablissement")}, 2), 'unknown') AS department, count(*) AS leads,
       count(DISTINCT siret) AS sirets, min(siret) AS min_siret, max(siret) AS max_siret
FROM ({LEADS_SQL})
GROUP BY ALL
"""
