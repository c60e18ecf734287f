"""Market size and composition reports by area, industry and company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    grouping,
    grouping_id,
    sha2,
    struct,
)

from firmatlas.functions.codes import (
    extract_department,
    extract_division,
    pad_siren,
    pad_siret,
    extract_siren,
)
from firmatlas.functions.text import fold
from firmatlas.operators.ranking import descending_rank_order, top_k_per_group
from firmatlas.plans.conforming import build_stock, conform_leads
from firmatlas.plans.sites import get_classified_sites, filter_live_sites
from firmatlas.sources.storage import materialize
from firmatlas.sources.tables import Site, read_table


def top_industries_by_department(
    spark: SparkSession, tables_dir: str, k: int = 5
) -> DataFrame:
    """Rank each department's top ``k`` industries by site count, with their location quotients.

    ``location_quotient`` is the industry's share of the department's sites divided by its national share.
    """
    sites = get_classified_sites(read_table(spark, tables_dir, "establishments"))
    counts = materialize(
        sites.groupBy("department", "industry_code").agg(count("*").alias("sites"))
    )
    department_totals = counts.groupBy("department").agg(
        F.sum("sites").alias("department_sites")
    )
    industry_totals = counts.groupBy("industry_code").agg(
        F.sum("sites").alias("industry_sites")
    )
    national_share = col("industry_sites") / counts.select(F.sum("sites")).scalar()
    return (
        top_k_per_group(
            counts, ["department"], k, descending_rank_order("sites", "industry_code")
        )
        .join(department_totals, "department")
        .join(industry_totals, "industry_code")
        .withColumn(
            "location_quotient", col("sites") / col("department_sites") / national_share
        )
        .select("department", "rank_no", "industry_code", "sites", "location_quotient")
    )


def lead_market_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count leads and companies for every combination of department, division and staff size.

    ``rolled_up`` is the grouping ID, with one bit set per rolled-up dimension. It distinguishes
    subtotals from null dimension values.
    """
    per_company = (
        conform_leads(spark, tables_dir)
        .groupBy(
            extract_department("pros_postal_code").alias("department"),
            extract_division("pros_industry_code").alias("division"),
            col("pros_staff_size").alias("staff_size"),
            extract_siren("siret").alias("siren"),
        )
        .count()
    )
    cube = per_company.cube("department", "division", "staff_size").agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("leads"),
        count_distinct("siren").alias("companies"),
    )
    return cube.select(
        "rolled_up", "department", "division", "staff_size", "leads", "companies"
    )


def company_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate active sites by company: site count, department count, main industry and name."""
    sites = (
        build_stock(spark, tables_dir)
        .filter("stock_siren IS NOT NULL")
        .select(
            col("stock_siren").alias("siren"),
            col("stock_industry_code").alias("industry"),
            extract_department("stock_postal_code").alias("department"),
            struct("siret", "stock_company_name").alias("site"),
        )
    )
    # Use grouping sets to count each company's sites by industry and by department in a single pass.
    grouping_sets = [["siren", "industry"], ["siren", "department"]]
    site_counts = sites.groupingSets(
        grouping_sets, "siren", "industry", "department"
    ).agg(
        (grouping("department") == 1).alias("by_industry"),
        count("*").alias("n"),
        F.min("site").alias("site"),
    )
    companies = site_counts.groupBy("siren").agg(
        expr("min(site).stock_company_name AS company_name"),
        expr("sum(n) FILTER (WHERE by_industry) AS sites"),
        count("department").alias("departments"),
        expr(
            "min(struct(-n AS rarity, industry, n)) FILTER (WHERE industry IS NOT NULL) AS main"
        ),
    )
    return companies.selectExpr(
        "* EXCEPT (main)",
        "main.industry AS main_industry",
        "coalesce(main.n, 0) AS main_industry_sites",
    )


def shared_addresses(
    spark: SparkSession, tables_dir: str, min_companies: int = 3
) -> DataFrame:
    """Find addresses where at least ``min_companies`` companies have an active site (often mail drops)."""
    sites = filter_live_sites(read_table(spark, tables_dir, "establishments"))
    return (
        sites.dropna(subset=["siren", "siret", Site.STREET_NUMBER, Site.STREET_NAME])
        .select(
            fold(concat_ws(" ", *Site.ADDRESS)).alias("address"),
            pad_siren("siren").alias("siren"),
            pad_siret("siret").alias("siret"),
        )
        .groupBy("address")
        .agg(
            count_distinct("siren").alias("companies"),
            count_distinct("siret").alias("sites"),
        )
        .filter(col("companies") >= min_companies)
    )


def stratified_lead_sample(
    spark: SparkSession, tables_dir: str, per_department: int = 25
) -> DataFrame:
    """Sample leads deterministically by department, with weights that sum to each department's lead count."""
    leads = conform_leads(spark, tables_dir).filter("pros_postal_code IS NOT NULL")
    population = materialize(
        leads.select(
            "siret", extract_department("pros_postal_code").alias("department")
        )
    )
    sample = top_k_per_group(
        population, ["department"], per_department, [sha2("siret", 256)], "draw_no"
    )
    stratum_sizes = population.groupBy("department").count()
    return sample.join(stratum_sizes, "department").selectExpr(
        "siret",
        "department",
        "draw_no",
        f"count / least(count, {per_department}) AS weight",
    )
