"""Build the consolidated table, which merges a site's attributes from all sources into a 68-column record."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmatlas.functions.codes import extract_siren
from firmatlas.operators.conform import (
    join_sources,
    pack_struct,
    coalesce_by_precedence,
    unpack_struct,
)
from firmatlas.operators.profiling import compute_key_stats
from firmatlas.operators.skew import join_lookup
from firmatlas.plans import conforming
from firmatlas.plans.leads import INDUSTRY_COLUMNS
from firmatlas.sources.sinks import materialize_if_absent, sink_csv, sink_parquet
from firmatlas.sources.storage import resolve_output_dir, write_report
from firmatlas.sources.tables import read_tables

# Candidate columns for each merged field, highest precedence first. The first non-null value is used,
# so an empty string overrides later candidates. Unprefixed names come from the filings.
COLUMN_PRECEDENCE = {
    "company_name": (
        "company_name",
        "rge_company_name",
        "stock_company_name",
        "pros_company_name",
    ),
    "siren": ("siren", "stock_siren", "siren_of_siret"),
    "industry_code": ("industry_code", "stock_industry_code", "pros_industry_code"),
    "address": ("address", "rge_address", "stock_address", "pros_address"),
    "postal_code": ("postal_code", "stock_postal_code", "pros_postal_code"),
    "city": ("city", "rge_city", "stock_city", "pros_city", "city_ref"),
    "registration_date": (
        "registration_date",
        "stock_creation_date",
        "pros_creation_date",
    ),
    "staff_size_range": ("pros_staff_size", "stock_staff_size"),
    "company_type": ("pros_company_type", "stock_company_type"),
    "x_lambert_93": ("stock_x_lambert_93", "pros_x_lambert_93"),
    "y_lambert_93": ("stock_y_lambert_93", "pros_y_lambert_93"),
}

INDUSTRY_LABELS = [
    name for name in INDUSTRY_COLUMNS.values() if name != "industry_code"
]

CONSOLIDATED_COLUMNS = [
    "siret",
    *conforming.REGISTRATION_SPEC,
    *conforming.CERTIFICATION_SPEC,
    *conforming.STOCK_SPEC,
    *conforming.LEAD_SPEC,
    *(
        field
        for field in COLUMN_PRECEDENCE
        if field not in conforming.REGISTRATION_SPEC
    ),
    *INDUSTRY_LABELS,
    *(name for name in conforming.POSTAL_SPEC if name != "postal_code"),
]


@dataclass(frozen=True)
class ConsolidationSources:
    """Input DataFrames for consolidation. Without ``stored_leads``, the leads are derived from the stock."""

    registrations: DataFrame
    certifications: DataFrame
    establishments: DataFrame
    legal_units: DataFrame
    industries: DataFrame
    postal_lists: list[DataFrame]
    stored_leads: DataFrame | None = None


def read_sources(
    spark: SparkSession, tables_dir: str, with_stored_leads: bool = False
) -> ConsolidationSources:
    """Read the input tables for consolidation. All missing tables are reported in a single error."""
    table_names = [
        "registrations",
        "certifications",
        "establishments",
        "legal_units",
        "industries",
    ]
    table_names += ["stored_leads"] if with_stored_leads else []
    tables = read_tables(spark, tables_dir, *table_names, *conforming.POSTAL_TABLES)
    return ConsolidationSources(
        **dict(zip(table_names, tables, strict=False)),
        postal_lists=tables[len(table_names) :],
    )


def join_source_records(sources: ConsolidationSources) -> DataFrame:
    """Outer-join the sources into one row per site, keeping each source's values in separate columns."""
    source_records = [
        conforming.build_registration_and_certification_records(
            sources.registrations, sources.certifications
        )
    ]
    if sources.stored_leads is None:
        source_records.append(
            conforming.build_stock_and_lead_records(
                sources.establishments, sources.legal_units
            )
        )
    else:
        source_records.append(
            conforming.build_stored_lead_records(sources.stored_leads)
        )
        source_records.append(
            conforming.build_stock_records(sources.establishments, sources.legal_units)
        )
    return join_sources(source_records, "siret")


def add_fallback_columns(
    records: DataFrame, sources: ConsolidationSources
) -> DataFrame:
    """Add the lowest-precedence candidates: the postal lookup columns and the siren extracted from the siret."""
    with_join_key = coalesce_by_precedence(
        records, {"lookup_code": COLUMN_PRECEDENCE["postal_code"]}
    )
    postal_lookup = conforming.postal_lookup(sources.postal_lists).withColumnRenamed(
        "postal_code", "lookup_code"
    )
    with_postal_columns = join_lookup(
        with_join_key, postal_lookup, "lookup_code", spread_by=["siret"]
    )
    return with_postal_columns.withColumn("siren_of_siret", extract_siren("siret"))


def resolve_records(records: DataFrame, sources: ConsolidationSources) -> DataFrame:
    """Resolve the output of `join_source_records` into consolidated records.

    A site gets one record per nomenclature row matching its industry code, or a single record if none match.
    """
    packed = pack_struct(
        records,
        [
            "siret",
            *COLUMN_PRECEDENCE["postal_code"],
            *COLUMN_PRECEDENCE["industry_code"],
        ],
        "_record",
    )
    with_industry_code = coalesce_by_precedence(
        add_fallback_columns(packed, sources),
        {"industry_code": COLUMN_PRECEDENCE["industry_code"]},
    )
    industries = conforming.industry_lookup(sources.industries)
    with_industry_labels = unpack_struct(
        join_lookup(
            with_industry_code, industries, "industry_code", spread_by=["siret"]
        ),
        "_record",
    )
    return coalesce_by_precedence(with_industry_labels, COLUMN_PRECEDENCE).selectExpr(
        *CONSOLIDATED_COLUMNS
    )


def consolidate(sources: ConsolidationSources) -> DataFrame:
    """Return the consolidated records for all sites."""
    return resolve_records(join_source_records(sources), sources)


def write_size_report(consolidated: DataFrame, out_dir: str) -> None:
    """Write the table's row count and distinct site count. They differ if the nomenclature has duplicate codes."""
    key_stats = compute_key_stats(consolidated, "siret").first()
    write_report(
        consolidated.sparkSession,
        f"{out_dir}/consolidated_report.json",
        **key_stats.asDict(),
    )


def write_consolidated_with_report(
    sources: ConsolidationSources, out_dir: str
) -> DataFrame:
    """Store the merged records as ``consolidated.parquet``, and `report_size`."""
    consolidated = sink_parquet(consolidate(sources), f"{out_dir}/consolidated.parquet")
    write_size_report(consolidated, out_dir)
    return consolidated


def read_or_build_consolidated(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the table written by `build_consolidated`, building it first if it does not exist."""
    path = f"{resolve_output_dir(spark, out_dir)}/consolidated.parquet"
    return materialize_if_absent(
        spark, path, lambda: consolidate(read_sources(spark, tables_dir))
    )


def build_consolidated(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all sources, store the records as ``consolidated.parquet``, and report how many there are."""
    return write_consolidated_with_report(
        read_sources(spark, tables_dir), resolve_output_dir(spark, out_dir)
    )


def export_consolidated_csv(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the consolidated records to ``consolidated.csv`` and return the row and distinct site counts."""
    records = consolidate(read_sources(spark, tables_dir))
    return compute_key_stats(
        sink_csv(records, f"{resolve_output_dir(spark, out_dir)}/consolidated.csv"),
        "siret",
    )
