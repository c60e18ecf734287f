"""Jobs for a lead table that was built earlier or externally and may be out of sync with the current stock tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, isnull, lit, when

from firmatlas.functions.codes import pad_siren, pad_siret
from firmatlas.operators.skew import join_lookup
from firmatlas.plans.conforming import LEAD_SPEC
from firmatlas.plans.consolidation import read_sources, write_consolidated_with_report
from firmatlas.plans.key_batches import BATCH_SIZE, export_keys
from firmatlas.plans.maintenance import get_latest_sites
from firmatlas.plans.sites import ACTIVE, PUBLISHABLE, filter_live_units
from firmatlas.sources.commits import KeyedTable
from firmatlas.sources.key_files import BATCH_FILE_NAME, read_key_batches
from firmatlas.sources.readers import scan_parquet
from firmatlas.sources.sinks import sink_parquet
from firmatlas.sources.storage import materialize, resolve_output_dir
from firmatlas.sources.tables import Site, read_tables, table_path

KEEP = "keep"

# Columns that show what the leads contributed to a consolidated record.
LEAD_VIEW_COLUMNS = [
    *(
        "siret",
        "company_name",
        "siren",
        "industry_code",
        "address",
        "postal_code",
        "city",
        "registration_date",
    ),
    "stock_siren",
    *LEAD_SPEC,
    *(
        "staff_size_range",
        "company_type",
        "x_lambert_93",
        "y_lambert_93",
        "industry_description",
        "department_ref",
    ),
]


def consolidate_stored_leads(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all sources with the ``stored_leads`` table, keeping sites that appear only in that table.

    Writes full records, as `build_consolidated` does, and returns the columns that leads can affect.
    """
    sources = read_sources(spark, tables_dir, with_stored_leads=True)
    return write_consolidated_with_report(
        sources, resolve_output_dir(spark, out_dir)
    ).select(*LEAD_VIEW_COLUMNS)


def export_stored_lead_keys(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    leads_path: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Export the sirets of a stored lead table as sorted key files, and return the exported keys.

    Reads ``leads_path`` if given, otherwise ``stored_leads``. The table can be plain Parquet or the keyed
    table maintained by `refresh_leads`. Overwrites any previous export in ``key_batches``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    leads_path = leads_path or table_path(tables_dir, "stored_leads")
    keyed_table = KeyedTable(spark, leads_path, "siret")
    export_keys(
        keyed_table.read() if keyed_table.exists() else scan_parquet(spark, leads_path),
        out_dir,
        batch_size,
    )
    exported_keys = read_key_batches(spark, f"{out_dir}/key_batches")
    return exported_keys.select(
        "siret",
        format_string(BATCH_FILE_NAME, "batch_id").alias("file_name"),
        "line_no",
    )


def add_lead_verdicts(
    leads: DataFrame, establishments: DataFrame, legal_units: DataFrame
) -> DataFrame:
    """Add each lead's ``verdict`` (``keep`` or the first rejection reason) and its site's latest ``site_row_no``."""
    live_companies = (
        filter_live_units(legal_units)
        .select(pad_siren("siren").alias("siren"), lit(True).alias("live"))
        .distinct()
    )
    latest_sites = get_latest_sites(
        establishments.select(
            "siret", "row_no", "siren", Site.DIFFUSION, Site.STATE, Site.PROCESSED_AT
        )
    )
    site_verdict = (
        when(~col(Site.DIFFUSION).eqNullSafe(PUBLISHABLE), "not_public")
        .when(~col(Site.STATE).eqNullSafe(ACTIVE), "not_active")
        .when(isnull("live"), "no_live_company")
        .otherwise(KEEP)
    )
    screened_sites = join_lookup(
        materialize(latest_sites.withColumn("siren", pad_siren("siren"))),
        live_companies,
        "siren",
    ).select(
        col("siret").alias("site"),
        site_verdict.alias("verdict"),
        col("row_no").alias("site_row_no"),
    )

    keyed_leads = leads.withColumn("site", when(col("siret") != "", pad_siret("siret")))
    lead_verdict = when(isnull("site"), "missing_siret").otherwise(
        coalesce("verdict", lit("unknown_site"))
    )
    return join_lookup(keyed_leads, screened_sites, "site").select(
        *leads.columns, lead_verdict.alias("verdict"), "site_row_no"
    )


def screen_stored_leads(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate stored leads against the current stock tables before a campaign, and return each lead's verdict.

    Leads that may still be contacted are written unchanged to ``kept_leads.parquet``. Rejected leads
    are written to ``set_aside_leads.parquet`` with their verdict.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    leads, establishments, legal_units = read_tables(
        spark, tables_dir, "stored_leads", "establishments", "legal_units"
    )
    screened_leads = materialize(add_lead_verdicts(leads, establishments, legal_units))
    is_eligible = col("verdict") == KEEP
    sink_parquet(
        screened_leads.filter(is_eligible).select(*leads.columns),
        f"{out_dir}/kept_leads.parquet",
    )
    sink_parquet(
        screened_leads.filter(~is_eligible).drop("site_row_no"),
        f"{out_dir}/set_aside_leads.parquet",
    )
    return screened_leads.select("row_no", "siret", "verdict", "site_row_no")
