"""DuckDB SQL for a brute-force nearest competitor search."""

from firmatlas.functions.sql_text import zero_pad
from firmatlas.plans.sites_sql import LOCATED_SITES_SQL

NEAREST_COMPETITOR_SQL = f"""
WITH sites AS MATERIALIZED (
    SELECT siret, {zero_pad("siren", 9)} AS company, industry_code, x, y
    FROM ({LOCATED_SITES_SQL}) WHERE siren IS NOT NULL AND industry_code IS NOT NULL),
nearest AS (
    SELECT a.siret, b.siret AS competitor_siret, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS squared
    FROM sites a JOIN sites b ON a.industry_code = b.industry_code AND a.company <> b.company
    WHERE squared <= 5000 * 5000
    QUALIFY row_number() OVER (PARTITION BY a.siret ORDER BY squared, b.siret) = 1)
SELECT siret, competitor_siret, sqrt(squared) AS distance_m FROM sites LEFT JOIN nearest USING (siret)
"""
