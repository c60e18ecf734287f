"""Conform and deduplicate each source to one row per site, and build the lookup tables for consolidation.

When a source has several rows for a site, each column takes its first non-null value in input order.
Identifiers are zero-padded but never cleaned or truncated, so a malformed one remains a distinct key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
)

from firmatlas.functions.codes import (
    compose_siret,
    normalize_industry_code,
    normalize_postal_code,
    pad_nic,
    pad_siren,
    pad_siret,
)
from firmatlas.functions.contacts import format_address, legal_name, person_name
from firmatlas.operators.collapse import first_non_null, first_non_null_by_key
from firmatlas.operators.conform import (
    ColumnSpec,
    conform,
    rename_columns,
    union_sources,
)
from firmatlas.operators.skew import join_lookup
from firmatlas.plans.leads import INDUSTRY_COLUMNS
from firmatlas.plans.sites import filter_live_sites, filter_live_units
from firmatlas.sources.tables import Site, Unit, read_table, read_tables

# Per-source column mappings: consolidated column -> source column, with an optional transform.
REGISTRATION_SPEC: ColumnSpec = {
    "company_name": "denomination",
    "siren": ("siren", pad_siren),
    "nic": ("nic", pad_nic),
    "legal_form": "forme_juridique",
    "industry_code": ("code_ape", normalize_industry_code),
    "activity_sector": "secteur_activite",
    "address": "adresse",
    "postal_code": ("code_postal", normalize_postal_code),
    "city": "ville",
    "department_code": "num_dept",
    "department_name": "departement",
    "region": "region",
    "registration_date": "date_immatriculation",
    "radiation_date": "date_radiation",
    "status": "statut",
    "geolocation": "geolocalisation",
}

CERTIFICATION_SPEC: ColumnSpec = {
    "rge_company_name": "nom_entreprise",
    "rge_address": "adresse",
    "rge_postal_code": ("code_postal", normalize_postal_code),
    "rge_city": "commune",
    "rge_latitude": "latitude",
    "rge_longitude": "longitude",
    "rge_phone": "telephone",
    "rge_email": "email",
    "rge_website": "site_internet",
    "rge_code_qualification": "code_qualification",
    "rge_name_qualification": "nom_qualification",
    "rge_url_qualification": "url_qualification",
    "rge_certificate_name": "nom_certificat",
    "rge_domain": "domaine",
    "rge_meta_domain": "meta_domaine",
    "rge_organism": "organisme",
    "rge_particulier": "particulier",
    "rge_start_date": "lien_date_debut",
    "rge_end_date": "lien_date_fin",
}

STOCK_SPEC: ColumnSpec = {
    "stock_siren": "padded_siren",
    "stock_industry_code": (Site.INDUSTRY, normalize_industry_code),
    "stock_staff_size": Site.STAFF,
    "stock_postal_code": (Site.POSTAL_CODE, normalize_postal_code),
    "stock_city": Site.TOWN,
    "stock_address": "address",
    "stock_x_lambert_93": Site.X,
    "stock_y_lambert_93": Site.Y,
    "stock_company_name": "legal_name",
    "stock_company_type": "legal_category",
    "stock_creation_date": "legal_creation",
}

LEAD_SPEC: ColumnSpec = {
    "pros_company_name": "company_name",
    "pros_industry_code": (Site.INDUSTRY, normalize_industry_code),
    "pros_staff_size": Site.STAFF,
    "pros_company_type": Unit.CATEGORY,
    "pros_address": "address",
    "pros_city": Site.TOWN,
    "pros_postal_code": (Site.POSTAL_CODE, normalize_postal_code),
    "pros_creation_date": Unit.CREATED,
    "pros_x_lambert_93": Site.X,
    "pros_y_lambert_93": Site.Y,
}

POSTAL_SPEC: ColumnSpec = {
    "postal_code": ("code_postal", normalize_postal_code),
    "city_ref": "nom_de_la_commune",
    "department_ref": "departement",
    "lat_ref": "latitude",
    "lon_ref": "longitude",
}

POSTAL_TABLES = ("postal_a", "postal_b", "postal_c")


def conform_filings(registrations: DataFrame) -> DataFrame:
    """Conform the filings that have both a siren and a nic, adding ``siret`` and keeping ``row_no``."""
    keyed_filings = registrations.filter("siren IS NOT NULL AND nic IS NOT NULL")
    return conform(
        keyed_filings,
        REGISTRATION_SPEC,
        keep=["row_no", compose_siret("siren", "nic").alias("siret")],
    )


def build_registration_records(registrations: DataFrame) -> DataFrame:
    """Return one conformed row per site from the trade register filings."""
    return first_non_null_by_key(conform_filings(registrations), "siret")


def build_certification_records(certifications: DataFrame) -> DataFrame:
    """Return one conformed row per site from the certification list, regardless of validity dates."""
    return _conform_and_deduplicate(certifications, CERTIFICATION_SPEC)


def build_registration_and_certification_records(
    registrations: DataFrame, certifications: DataFrame
) -> DataFrame:
    """Combine both sources into one row per site. They share only the key, so one aggregation deduplicates both."""
    certification_rows = _conform_keyed_rows(certifications, CERTIFICATION_SPEC)
    return first_non_null_by_key(
        conform_filings(registrations).unionByName(
            certification_rows, allowMissingColumns=True
        ),
        "siret",
    )


def build_stored_lead_records(stored_leads: DataFrame) -> DataFrame:
    """Return one conformed row per site from a precomputed lead table."""
    return _conform_and_deduplicate(stored_leads, LEAD_SPEC)


def build_stock_records(establishments: DataFrame, legal_units: DataFrame) -> DataFrame:
    """Return one conformed row per live site, including sites whose company is missing or not live."""
    companies = (
        _aggregate_units_by_raw_siren(legal_units)
        .groupBy("padded_siren")
        .agg(*_legal_attribute_aggregates())
    )
    return _conform_and_deduplicate(
        join_lookup(_prepare_site_rows(establishments), companies, "padded_siren"),
        STOCK_SPEC,
    )


def build_lead_records(establishments: DataFrame, legal_units: DataFrame) -> DataFrame:
    """Return one conformed row per lead site.

    Equivalent to deduplicating the lead table, but companies are aggregated to one row before the
    join, so a siren duplicated on both sides does not cause a fan-out.
    """
    companies = _aggregate_units_by_raw_siren(legal_units).select("siren", "lead")
    return _conform_and_deduplicate(
        _add_lead_columns(
            join_lookup(_prepare_site_rows(establishments), companies, "siren", "inner")
        ),
        LEAD_SPEC,
    )


def build_stock_and_lead_records(
    establishments: DataFrame, legal_units: DataFrame
) -> DataFrame:
    """Combine `build_stock_records` and `build_lead_records` using one scan, join and aggregation of the sites.

    The join key is the padded siren for stock records but the raw siren for leads. Each company therefore
    carries a map keyed by its raw siren variants, which differ only in leading zeros (ten entries at most).
    """
    lead_by_raw_siren = map_from_entries(collect_list(struct("siren", "lead"))).alias(
        "spellings"
    )
    companies = (
        _aggregate_units_by_raw_siren(legal_units)
        .groupBy("padded_siren")
        .agg(*_legal_attribute_aggregates(), lead_by_raw_siren)
    )
    joined = join_lookup(_prepare_site_rows(establishments), companies, "padded_siren")
    site_rows = _add_lead_columns(
        joined.withColumn("lead", try_element_at("spellings", "siren"))
    )

    conformed = conform(
        site_rows,
        {"siret": ("siret", pad_siret), **STOCK_SPEC, **LEAD_SPEC},
        keep=["row_no", "lead"],
    )
    masked_lead_columns = {
        name: expr(f"IF(lead IS NULL, NULL, {name})") for name in LEAD_SPEC
    }
    return first_non_null_by_key(
        conformed.withColumns(masked_lead_columns).drop("lead"), "siret"
    )


def postal_lookup(postal_lists: Sequence[DataFrame]) -> DataFrame:
    """Return one row per postal code. For each column, earlier lists take precedence over later ones."""
    keyed_lists = [df.filter("code_postal IS NOT NULL") for df in postal_lists]
    unioned = union_sources(
        [conform(df, POSTAL_SPEC, keep=["row_no"]) for df in keyed_lists]
    )
    return first_non_null_by_key(unioned, "postal_code", ["source_rank", "row_no"])


def industry_lookup(industries: DataFrame) -> DataFrame:
    """Return the industry nomenclature with normalised codes. Duplicate codes are preserved."""
    labels = rename_columns(industries, INDUSTRY_COLUMNS)
    return labels.withColumn("industry_code", normalize_industry_code("industry_code"))


def build_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform the trade register filings and deduplicate them to one row per site."""
    return build_registration_records(read_table(spark, tables_dir, "registrations"))


def build_certifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform the certification list and aggregate each site's qualifications into one row."""
    return build_certification_records(read_table(spark, tables_dir, "certifications"))


def build_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform the stock and deduplicate it to one row per active, publishable site."""
    return build_stock_records(
        *read_tables(spark, tables_dir, "establishments", "legal_units")
    )


def conform_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform the leads and deduplicate them to one row per site."""
    return build_lead_records(
        *read_tables(spark, tables_dir, "establishments", "legal_units")
    )


def build_postal_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the three postal lists into one row per postal code."""
    return postal_lookup(read_tables(spark, tables_dir, *POSTAL_TABLES))


def build_industry_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise the industry nomenclature for lookups."""
    return industry_lookup(read_table(spark, tables_dir, "industries"))


def _conform_keyed_rows(df: DataFrame, spec: ColumnSpec) -> DataFrame:
    return conform(
        df.filter("siret IS NOT NULL"),
        {"siret": ("siret", pad_siret), **spec},
        keep=["row_no"],
    )


def _conform_and_deduplicate(df: DataFrame, spec: ColumnSpec) -> DataFrame:
    return first_non_null_by_key(_conform_keyed_rows(df, spec), "siret")


def _prepare_site_rows(establishments: DataFrame) -> DataFrame:
    derived_columns = {
        "padded_siren": pad_siren("siren"),
        "address": format_address(*Site.ADDRESS),
    }
    return (
        filter_live_sites(establishments)
        .filter("siret IS NOT NULL")
        .withColumns(derived_columns)
    )


def _aggregate_units_by_raw_siren(legal_units: DataFrame) -> DataFrame:
    """Return one row per raw siren, with a ``lead`` struct and each legal attribute paired with its ``row_no``."""
    name_columns = {
        "own_name": coalesce(
            Unit.DENOMINATION, person_name(Unit.FIRST_NAME, Unit.LAST_NAME)
        ),
        "registered_name": legal_name(
            Unit.DENOMINATION, Unit.LAST_NAME, Unit.FIRST_NAME
        ),
    }
    lead_struct = struct(
        min_by(Unit.DENOMINATION, "row_no").alias("first_denomination"),
        *map(first_non_null, ["own_name", Unit.CATEGORY, Unit.CREATED]),
    )
    attribute_sources = {
        "legal_name": "registered_name",
        "legal_category": Unit.CATEGORY,
        "legal_creation": Unit.CREATED,
    }
    first_non_null_aggs = [
        expr(
            f"min(IF({source} IS NULL, NULL, struct(row_no, {source} AS value))) AS {attribute}"
        )
        for attribute, source in attribute_sources.items()
    ]
    units_by_raw_siren = (
        filter_live_units(legal_units)
        .withColumns(name_columns)
        .groupBy("siren")
        .agg(lead_struct.alias("lead"), *first_non_null_aggs)
    )
    return units_by_raw_siren.withColumn("padded_siren", pad_siren("siren"))


def _legal_attribute_aggregates() -> list[Column]:
    return [
        expr(f"min({attribute}).value AS {attribute}")
        for attribute in ("legal_name", "legal_category", "legal_creation")
    ]


def _add_lead_columns(sites: DataFrame) -> DataFrame:
    # A site with a trade name (Site.SIGN) always gets a non-null name when joined to its company's
    # first row. Only a site without one can fall back to a name from a later row.
    company_name = coalesce("lead.first_denomination", Site.SIGN, "lead.own_name")
    return sites.select(
        "*",
        company_name.alias("company_name"),
        f"lead.{Unit.CATEGORY}",
        f"lead.{Unit.CREATED}",
    )
