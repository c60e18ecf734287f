"""DuckDB SQL for monthly trade register registrations and deregistrations."""

from firmatlas.functions.sql_text import parse_iso_date
from firmatlas.plans.conforming_sql import REGISTRATION_RECORDS_SQL

REGISTRATION_FLOWS_SQL = f"""
WITH sites AS ({REGISTRATION_RECORDS_SQL}),
events AS (
    SELECT region, {parse_iso_date("registration_date")} AS day, 1 AS change FROM sites
    UNION ALL SELECT region, {parse_iso_date("radiation_date")}, -1 FROM sites),
months AS (
    SELECT region, date_trunc('month', day)::DATE AS month_start, count(*) FILTER (change = 1) AS registered,
           count(*) FILTER (change = -1) AS struck_off
    FROM events WHERE region IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT *, sum(registered - struck_off) OVER (PARTITION BY region ORDER BY month_start)::BIGINT AS running_net
FROM months
"""
