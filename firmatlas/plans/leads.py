"""Sales leads: the active, publishable sites of active, publishable companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from firmatlas.functions.codes import (
    extract_department,
    normalize_postal_code,
    strip_first_dot,
)
from firmatlas.functions.contacts import format_address, lead_name
from firmatlas.operators.conform import rename_columns
from firmatlas.operators.profiling import count_non_nulls
from firmatlas.operators.ranking import descending_rank_order, top_k
from firmatlas.operators.skew import join_lookup, salted_join
from firmatlas.plans.sites import filter_live_sites, filter_live_units
from firmatlas.sources.sinks import (
    materialize_if_absent,
    sink_parquet,
    sink_partitioned,
)
from firmatlas.sources.storage import resolve_output_dir
from firmatlas.sources.tables import Site, Unit, read_table, read_tables

# Lead table columns, mapped to their English names.
LEAD_COLUMNS = {
    "siret": "siret",
    "company_name": "company_name",
    Site.INDUSTRY: "industry_code",
    Site.STAFF: "staff_size_range",
    Unit.CATEGORY: "company_type",
    "address": "address",
    Site.TOWN: "city",
    Site.POSTAL_CODE: "zip_code",
    Unit.CREATED: "creation_date",
    Site.X: "x_lambert_93",
    Site.Y: "y_lambert_93",
}

# Industry classification columns, mapped to their English names.
INDUSTRY_COLUMNS = {
    "code_naf": "industry_code",
    "intitule_naf": "industry_description",
    "intitule_naf_65": "industry_group_65",
    "intitule_naf_40": "industry_sector_40",
}

UNKNOWN_DEPARTMENT = "unknown"


def build_lead_table(establishments: DataFrame, legal_units: DataFrame) -> DataFrame:
    """Join active, publishable sites and companies on the raw siren, producing one lead per matching row pair."""
    joined = salted_join(
        filter_live_sites(establishments), filter_live_units(legal_units), "siren"
    )
    derived_columns = {
        "company_name": lead_name(
            Unit.DENOMINATION, Site.SIGN, Unit.FIRST_NAME, Unit.LAST_NAME
        ),
        "address": format_address(*Site.ADDRESS),
    }
    return joined.withColumns(derived_columns).select(*LEAD_COLUMNS)


def filter_lead_sites(establishments: DataFrame, legal_units: DataFrame) -> DataFrame:
    """Return each site row that qualifies as a lead once, for jobs that need no company columns."""
    companies = filter_live_units(legal_units).select("siren").distinct()
    return join_lookup(
        filter_live_sites(establishments), companies, "siren", "left_semi"
    )


def add_industry_labels(leads: DataFrame, industries: DataFrame) -> DataFrame:
    """Rename the lead columns to English and join the labels of every industry row with a matching code."""
    renamed_leads = rename_columns(leads, LEAD_COLUMNS).withColumn(
        "industry_code", strip_first_dot("industry_code")
    )
    labels = rename_columns(industries, INDUSTRY_COLUMNS)
    return join_lookup(renamed_leads, labels, "industry_code").select(
        *renamed_leads.columns, *labels.columns[1:]
    )


def count_leads_by_industry(
    establishments: DataFrame, legal_units: DataFrame, industries: DataFrame
) -> DataFrame:
    """Count labelled ``leads`` per ``industry_description`` without building the lead table.

    A site row yields one lead per active, publishable row of its company, so companies are
    pre-aggregated to counts before the join.
    """
    company_counts = (
        filter_live_units(legal_units).groupBy("siren").agg(count("*").alias("leads"))
    )
    sites = join_lookup(
        filter_live_sites(establishments), company_counts, "siren", "inner"
    )
    total_leads = F.sum("leads").alias("leads")
    counts_by_code = (
        sites.groupBy(Site.INDUSTRY)
        .agg(total_leads)
        .withColumn("industry_code", strip_first_dot(Site.INDUSTRY))
    )
    labelled_counts = counts_by_code.join(
        rename_columns(industries, INDUSTRY_COLUMNS), "industry_code", "left"
    )
    return labelled_counts.groupBy("industry_description").agg(total_leads)


def read_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the leads as a lazy plan over the stock tables, so that jobs benefit from column pruning."""
    return build_lead_table(
        *read_tables(spark, tables_dir, "establishments", "legal_units")
    )


def build_leads(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lead table to ``leads.parquet`` unless complete output already exists, and return it."""
    path = f"{resolve_output_dir(spark, out_dir)}/leads.parquet"
    return materialize_if_absent(spark, path, lambda: read_leads(spark, tables_dir))


def label_leads(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the stored leads with English column names and industry labels."""
    industries = read_table(spark, tables_dir, "industries")
    return add_industry_labels(build_leads(spark, tables_dir, out_dir), industries)


def top_industries(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` industries by lead count. Unlabelled leads form their own group."""
    counts = count_leads_by_industry(
        *read_tables(spark, tables_dir, "establishments", "legal_units", "industries")
    )
    return top_k(counts, k, descending_rank_order("leads", "industry_description"))


def distinct_industry_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the leads' distinct industry labels, including null if any lead is unlabelled."""
    counts = count_leads_by_industry(
        *read_tables(spark, tables_dir, "establishments", "legal_units", "industries")
    )
    return counts.select("industry_description")


def distinct_non_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the non-null values in each column after deduplicating the leads."""
    return count_non_nulls(read_leads(spark, tables_dir))


def publish_by_department(
    leads: DataFrame, path: str, department: str | None = None
) -> DataFrame:
    """Write leads partitioned by department, and return the full published dataset.

    If ``department`` is given, only that partition is overwritten; it is emptied if it no longer has leads.
    """
    department_code = extract_department(normalize_postal_code(Site.POSTAL_CODE))
    leads_with_department = leads.withColumn(
        "department", coalesce(department_code, lit(UNKNOWN_DEPARTMENT))
    )
    if department is None:
        return sink_partitioned(leads_with_department, path, "department")
    if not (department.isascii() and department.isalnum()):
        raise ValueError(f"Not a department code: {department!r}")
    partition_df = leads_with_department.filter(col("department") == department).drop(
        "department"
    )
    sink_parquet(partition_df.hint("rebalance"), f"{path}/department={department}")
    return leads.sparkSession.read.schema(leads_with_department.schema).parquet(path)


def publish_leads_by_department(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Publish the leads partitioned by department (sales area), and return a manifest of the partitions."""
    path = f"{resolve_output_dir(spark, out_dir)}/leads_by_department"
    published = publish_by_department(read_leads(spark, tables_dir), path, department)
    return (
        published.groupBy("department", "siret")
        .count()
        .groupBy("department")
        .agg(
            F.sum("count").alias("leads"),
            count("siret").alias("sirets"),
            F.min("siret").alias("min_siret"),
            F.max("siret").alias("max_siret"),
        )
    )
