"""DuckDB reference queries for the final results of the filing streams."""

from firmatlas.functions.sql_text import first, zero_pad

MERGED_FILINGS_SQL = f"""
SELECT {zero_pad("siren", 9)} || {zero_pad("nic", 5)} AS siret, count(*) AS filings, {first("denomination")} AS company_name,
       {first("ville")} AS city, {first("date_immatriculation")} AS registration_date,
       {first("date_radiation")} AS radiation_date, {first("statut")} AS status
FROM registrations
WHERE siren IS NOT NULL AND nic IS NOT NULL
GROUP BY 1
"""

NEW_SITES_SQL = f"""
SELECT siret, left(siret, 9) IN (SELECT {zero_pad("siren", 9)} FROM legal_units WHERE siren IS NOT NULL) AS known_company
FROM (SELECT siret FROM ({MERGED_FILINGS_SQL}) EXCEPT SELECT {zero_pad("siret", 14)} FROM establishments)
"""
