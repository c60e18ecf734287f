"""DuckDB SQL queries for data profiling."""

from firmatlas.plans.consolidation_sql import CONSOLIDATED_SQL

_NULL_COUNTS_SQL = """
SELECT * FROM (SELECT count(*) - count(COLUMNS(*)) FROM records) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
"""

_RECORD_COVERAGE_SQL = """
SELECT count(*) AS row_count, count(DISTINCT [siret]) AS unique_siret,
       count(DISTINCT [industry_code]) AS unique_industry_code, count(DISTINCT [postal_code]) AS unique_postal_code,
       count(rge_company_name) AS rows_with_rge_match
FROM records
"""

COVERAGE_SUMMARY_SQL = f"WITH records AS ({CONSOLIDATED_SQL}) {_RECORD_COVERAGE_SQL}"

CONSOLIDATED_PROFILE_SQL = f"""
WITH records AS MATERIALIZED ({CONSOLIDATED_SQL}),
counted AS (
    SELECT 'summary' AS section, replace(label, 'row_count', 'rows') AS label, n
    FROM ({_RECORD_COVERAGE_SQL}) UNPIVOT (n FOR label IN (COLUMNS(*)))
    UNION ALL SELECT 'nulls', column_name, null_count FROM ({_NULL_COUNTS_SQL})
    UNION ALL SELECT 'duplicate_siret', siret, count(*) FROM records GROUP BY siret HAVING count(*) > 1
    UNION ALL SELECT 'city', city, count(*) FROM records GROUP BY city
    UNION ALL SELECT 'industry_description', industry_description, count(*) FROM records GROUP BY 2
    UNION ALL SELECT 'status', status, count(*) FROM records GROUP BY status)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY n DESC, label NULLS LAST)::INT AS rank_no, label, n
FROM counted
QUALIFY rank_no <= 20 OR section IN ('nulls', 'status')
"""

EMPTIEST_COLUMNS_SQL = f"""
WITH records AS MATERIALIZED ({CONSOLIDATED_SQL})
SELECT column_name, null_count,
       ((100000 * null_count // (SELECT nullif(count(*), 0) FROM records) + 5) // 10) / 100 AS null_pct
FROM ({_NULL_COUNTS_SQL})
ORDER BY null_pct DESC, column_name
LIMIT 20
"""

FIRST_RECORDS_SQL = f"""
SELECT * FROM ({CONSOLIDATED_SQL})
ORDER BY siret, industry_description NULLS FIRST, industry_group_65 NULLS FIRST, industry_sector_40 NULLS FIRST
LIMIT 10
"""

CITY_FREQUENCIES_SQL = (
    f"SELECT city, count(*) AS row_count FROM ({CONSOLIDATED_SQL}) GROUP BY city"
)

REPEATED_SIRETS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, siret NULLS LAST)::INT AS rank_no, siret, count(*) AS row_count
FROM establishments
GROUP BY siret HAVING count(*) > 1
QUALIFY rank_no <= 20
"""

_NON_TEXT_COLUMNS = {
    "registrations": "row_no",
    "certifications": "row_no",
    "establishments": "row_no, date_dernier_traitement_etablissement",
    "legal_units": "row_no, date_creation_unite_legale",
}

RAW_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, column_name, unnest(measures)
FROM (SELECT {{'row_count': count(*), 'null_count': count(*) - count(COLUMNS(*)),
              'token_count': count(CASE WHEN COLUMNS(*) IN ('2A001', '[ND]', 'NA', '') THEN 1 END),
              'max_length': max(length(COLUMNS(*)))::INT}}
      FROM (SELECT * EXCLUDE ({excluded_columns}) FROM {table}))
UNPIVOT (measures FOR column_name IN (COLUMNS(*)))
""" for table, excluded_columns in _NON_TEXT_COLUMNS.items())

FIRST_LEGAL_UNITS_SQL = "SELECT * FROM legal_units ORDER BY row_no LIMIT 5"

TOP_POSTAL_CODES_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, code_postal NULLS LAST)::INT AS rank_no, code_postal,
       count(*) AS row_count
FROM (SELECT CASE WHEN code_postal NOT IN ('2A001', '[ND]', 'NA', '') THEN code_postal END AS code_postal FROM postal_b)
GROUP BY code_postal
QUALIFY rank_no <= 10
"""
