"""DuckDB SQL equivalent of the consolidated table."""

from firmatlas.plans import conforming_sql as conformed


def consolidated_sql(
    registration_records: str, lead_records: str = conformed.LEAD_RECORDS_SQL
) -> str:
    """Return SQL for the consolidated table, given queries for the conformed filings and leads."""
    return f"""
WITH r AS ({registration_records}),
c AS ({conformed.CERTIFICATION_RECORDS_SQL}),
s AS ({conformed.STOCK_RECORDS_SQL}),
l AS ({lead_records}),
universe AS (SELECT siret FROM r UNION SELECT siret FROM c UNION SELECT siret FROM s UNION SELECT siret FROM l),
merged AS (
    SELECT * REPLACE (
               coalesce(company_name, rge_company_name, stock_company_name, pros_company_name) AS company_name,
               coalesce(siren, stock_siren, left(siret, 9)) AS siren,
               coalesce(industry_code, stock_industry_code, pros_industry_code) AS industry_code,
               coalesce(address, rge_address, stock_address, pros_address) AS address,
               coalesce(postal_code, stock_postal_code, pros_postal_code) AS postal_code,
               coalesce(city, rge_city, stock_city, pros_city) AS city,
               coalesce(registration_date, stock_creation_date, pros_creation_date) AS registration_date),
           coalesce(pros_staff_size, stock_staff_size) AS staff_size_range,
           coalesce(pros_company_type, stock_company_type) AS company_type,
           coalesce(stock_x_lambert_93, pros_x_lambert_93) AS x_lambert_93,
           coalesce(stock_y_lambert_93, pros_y_lambert_93) AS y_lambert_93
    FROM universe LEFT JOIN r USING (siret) LEFT JOIN c USING (siret) LEFT JOIN s USING (siret)
                  LEFT JOIN l USING (siret))
SELECT merged.* REPLACE (coalesce(city, city_ref) AS city), i.* EXCLUDE (industry_code), p.* EXCLUDE (postal_code)
FROM merged
LEFT JOIN ({conformed.INDUSTRY_LOOKUP_SQL}) i ON i.industry_code = merged.industry_code
LEFT JOIN ({conformed.POSTAL_LOOKUP_SQL}) p ON p.postal_code = merged.postal_code
"""


CONSOLIDATED_SQL = consolidated_sql(conformed.REGISTRATION_RECORDS_SQL)

CONSOLIDATED_SIZE_SQL = f"SELECT count(*) AS row_count, count(DISTINCT siret) AS unique_siret FROM ({CONSOLIDATED_SQL})"
