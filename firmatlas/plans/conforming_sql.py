"""DuckDB SQL equivalents of the conformed sources and lookup tables."""

from firmatlas.functions.sql_text import (
    normalise_code,
    first,
    zero_pad,
    normalise_postal_code,
    strip,
)
from firmatlas.plans.leads_sql import LEAD_PAIRS_SQL
from firmatlas.plans.sites_sql import LIVE_SITES_SQL, LIVE_UNITS_SQL


def _first_non_null_by_key_sql(query: str, key: str = "siret") -> str:
    """Return SQL that deduplicates ``query`` by key, taking each column's first non-null value in ``place`` order."""
    aggregates = first(f"COLUMNS(* EXCLUDE ({key}, place))", "place")
    return f"SELECT {key}, {aggregates} FROM ({query}) WHERE {key} IS NOT NULL GROUP BY {key}"


def registration_records_sql(filings: str) -> str:
    """Return SQL for the conformed records of a table or subquery of filings."""
    return _first_non_null_by_key_sql(f"""
SELECT row_no AS place, {zero_pad("siren", 9)} || {zero_pad("nic", 5)} AS siret, denomination AS company_name,
       {zero_pad("siren", 9)} AS siren, {zero_pad("nic", 5)} AS nic, forme_juridique AS legal_form,
       {normalise_code("code_ape")} AS industry_code, secteur_activite AS activity_sector, adresse AS address,
       {normalise_postal_code("code_postal")} AS postal_code, ville AS city, num_dept AS department_code,
       departement AS department_name, region, date_immatriculation AS registration_date,
       date_radiation AS radiation_date, statut AS status, geolocalisation AS geolocation
FROM {filings}
""")


REGISTRATION_RECORDS_SQL = registration_records_sql("registrations")

CERTIFICATION_RECORDS_SQL = _first_non_null_by_key_sql(f"""
SELECT row_no AS place, {zero_pad("siret", 14)} AS siret, nom_entreprise AS rge_company_name, adresse AS rge_address,
       {normalise_postal_code("code_postal")} AS rge_postal_code, commune AS rge_city, latitude AS rge_latitude,
       longitude AS rge_longitude, telephone AS rge_phone, email AS rge_email, site_internet AS rge_website,
       code_qualification AS rge_code_qualification, nom_qualification AS rge_name_qualification,
       url_qualification AS rge_url_qualification, nom_certificat AS rge_certificate_name, domaine AS rge_domain,
       meta_domaine AS rge_meta_domain, organisme AS rge_organism, particulier AS rge_particulier,
       lien_date_debut AS rge_start_date, lien_date_fin AS rge_end_date
FROM certifications
""")

STOCK_RECORDS_SQL = _first_non_null_by_key_sql(f"""
SELECT (e.row_no, u.row_no) AS place, {zero_pad("siret", 14)} AS siret, {zero_pad("e.siren", 9)} AS stock_siren,
       {normalise_code("activite_principale_etablissement")} AS stock_industry_code,
       tranche_effectifs_etablissement AS stock_staff_size,
       {normalise_postal_code("code_postal_etablissement")} AS stock_postal_code, libelle_commune_etablissement AS stock_city,
       address AS stock_address, coordonnee_lambert_abscisse_etablissement AS stock_x_lambert_93,
       coordonnee_lambert_ordonnee_etablissement AS stock_y_lambert_93,
       CASE WHEN u.row_no IS NOT NULL
            THEN {strip("coalesce(denomination_unite_legale, nom_unite_legale, prenom1_unite_legale, '')")}
       END AS stock_company_name,
       categorie_entreprise AS stock_company_type, date_creation_unite_legale::VARCHAR AS stock_creation_date
FROM ({LIVE_SITES_SQL}) e LEFT JOIN ({LIVE_UNITS_SQL}) u ON {zero_pad("e.siren", 9)} = {zero_pad("u.siren", 9)}
""")


def lead_records_sql(leads: str, order_expr: str) -> str:
    """Return SQL for the conformed leads, given a table of leads and the expression that orders its rows."""
    return _first_non_null_by_key_sql(f"""
SELECT {order_expr} AS place, {zero_pad("siret", 14)} AS siret, company_name AS pros_company_name,
       {normalise_code("activite_principale_etablissement")} AS pros_industry_code,
       tranche_effectifs_etablissement AS pros_staff_size, categorie_entreprise AS pros_company_type,
       address AS pros_address, libelle_commune_etablissement AS pros_city,
       {normalise_postal_code("code_postal_etablissement")} AS pros_postal_code,
       date_creation_unite_legale::VARCHAR AS pros_creation_date,
       coordonnee_lambert_abscisse_etablissement AS pros_x_lambert_93,
       coordonnee_lambert_ordonnee_etablissement AS pros_y_lambert_93
FROM {leads}
""")


LEAD_RECORDS_SQL = lead_records_sql(f"({LEAD_PAIRS_SQL})", "(site_row, unit_row)")

POSTAL_LOOKUP_SQL = _first_non_null_by_key_sql(
    f"""
SELECT (list_no, row_no) AS place, {normalise_postal_code("code_postal")} AS postal_code, nom_de_la_commune AS city_ref,
       departement AS department_ref, latitude AS lat_ref, longitude AS lon_ref
FROM (SELECT 1 AS list_no, * FROM postal_a
      UNION ALL BY NAME SELECT 2 AS list_no, * FROM postal_b
      UNION ALL BY NAME SELECT 3 AS list_no, * FROM postal_c)
""",
    "postal_code",
)

INDUSTRY_LOOKUP_SQL = f"""
SELECT {normalise_code("code_naf")} AS industry_code, intitule_naf AS industry_description,
       intitule_naf_65 AS industry_group_65, intitule_naf_40 AS industry_sector_40
FROM industries
"""
