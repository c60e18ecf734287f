"""DuckDB SQL equivalent of the ultimate parent job."""

from firmatlas.plans.payloads_sql import OFFICERS_SQL

ULTIMATE_PARENT_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT siren, min(officer_siren) AS parent_siren FROM ({OFFICERS_SQL}) WHERE officer_siren <> siren GROUP BY siren),
descent(siren, top_siren, depth) AS (
    SELECT siren, parent_siren, 1 FROM links WHERE parent_siren NOT IN (SELECT siren FROM links)
    UNION ALL
    SELECT links.siren, top_siren, depth + 1 FROM links JOIN descent ON links.parent_siren = descent.siren)
SELECT siren, parent_siren, top_siren, depth, top_siren IS NULL AS endless FROM links LEFT JOIN descent USING (siren)
"""
