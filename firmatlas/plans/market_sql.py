"""DuckDB SQL equivalents of the market reports."""

from firmatlas.functions.sql_text import zero_pad
from firmatlas.plans.conforming_sql import LEAD_RECORDS_SQL, STOCK_RECORDS_SQL
from firmatlas.plans.sites_sql import ACTIVE_SITES_SQL, LIVE_SITES_SQL

DEPARTMENT_INDUSTRIES_SQL = f"""
SELECT department, row_number() OVER (PARTITION BY department ORDER BY sites DESC, industry_code)::INT AS rank_no,
       industry_code, sites,
       (sites / sum(sites) OVER (PARTITION BY department))
           / (sum(sites) OVER (PARTITION BY industry_code) / sum(sites) OVER ()) AS location_quotient
FROM (SELECT department, industry_code, count(*) AS sites FROM ({ACTIVE_SITES_SQL})
      WHERE department IS NOT NULL AND industry_code IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 5
"""

MARKET_CUBE_SQL = f"""
SELECT grouping(department, division, staff_size)::INT AS rolled_up, department, division, staff_size,
       count(*) AS leads, count(DISTINCT left(siret, 9)) AS companies
FROM (SELECT siret, left(pros_postal_code, 2) AS department, left(pros_industry_code, 2) AS division,
             pros_staff_size AS staff_size
      FROM ({LEAD_RECORDS_SQL}))
GROUP BY CUBE (department, division, staff_size)
HAVING count(*) > 0
"""

COMPANY_FOOTPRINT_SQL = f"""
WITH sites AS (SELECT stock_siren AS siren, * FROM ({STOCK_RECORDS_SQL}) WHERE stock_siren IS NOT NULL),
main AS (
    SELECT siren, stock_industry_code AS main_industry, count(*) AS n
    FROM sites WHERE stock_industry_code IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY siren ORDER BY n DESC, main_industry) = 1),
companies AS (
    SELECT siren, first(stock_company_name ORDER BY siret) AS company_name, count(*) AS sites,
           count(DISTINCT left(stock_postal_code, 2)) AS departments
    FROM sites GROUP BY siren)
SELECT companies.*, main_industry, coalesce(n, 0) AS main_industry_sites FROM companies LEFT JOIN main USING (siren)
"""

SHARED_ADDRESSES_SQL = f"""
SELECT lower(address) AS address, count(DISTINCT {zero_pad("siren", 9)}) AS companies,
       count(DISTINCT {zero_pad("siret", 14)}) AS sites
FROM ({LIVE_SITES_SQL})
WHERE siren IS NOT NULL AND siret IS NOT NULL
  AND numero_voie_etablissement IS NOT NULL AND libelle_voie_etablissement IS NOT NULL
GROUP BY 1
HAVING companies >= 3
"""

STRATIFIED_SAMPLE_SQL = f"""
SELECT siret, department, row_number() OVER (stratum ORDER BY sha256(siret))::INT AS draw_no,
       count(*) OVER stratum / least(count(*) OVER stratum, 25) AS weight
FROM (SELECT siret, left(pros_postal_code, 2) AS department FROM ({LEAD_RECORDS_SQL}))
WHERE department IS NOT NULL
WINDOW stratum AS (PARTITION BY department)
QUALIFY draw_no <= 25
"""
