"""DuckDB SQL queries for the shared views of the stock tables."""

from firmatlas.functions.sql_text import (
    normalise_code,
    normalise_postal_code,
    collapse_whitespace,
)

LIVE_SITES_SQL = f"""
SELECT *, {collapse_whitespace('''concat_ws(' ', numero_voie_etablissement, type_voie_etablissement, libelle_voie_etablissement,
                                code_postal_etablissement, libelle_commune_etablissement)''')} AS address
FROM establishments
WHERE statut_diffusion_etablissement = 'O' AND etat_administratif_etablissement = 'A'
"""

LIVE_UNITS_SQL = """
SELECT * FROM legal_units WHERE statut_diffusion_unite_legale = 'O' AND etat_administratif_unite_legale = 'A'
"""

ACTIVE_SITES_SQL = f"""
SELECT *, {normalise_code("activite_principale_etablissement")} AS industry_code,
       left({normalise_postal_code("code_postal_etablissement")}, 2) AS department
FROM ({LIVE_SITES_SQL})
WHERE siret IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY siret ORDER BY row_no) = 1
"""

LOCATED_SITES_SQL = f"""
SELECT *, try_cast(split_part(coordonnee_lambert_abscisse_etablissement, '.', 1) AS BIGINT) AS x,
       try_cast(split_part(coordonnee_lambert_ordonnee_etablissement, '.', 1) AS BIGINT) AS y
FROM ({ACTIVE_SITES_SQL})
WHERE regexp_full_match(coordonnee_lambert_abscisse_etablissement, '[0-9]{{1,7}}([.][0-9]+)?')
  AND regexp_full_match(coordonnee_lambert_ordonnee_etablissement, '[0-9]{{1,7}}([.][0-9]+)?')
"""
