"""Environmental certificate jobs: holders, validity periods, and fuzzy matching of rows without a siret."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    least,
    lit,
    month,
    sequence,
    sort_array,
    struct,
    year,
)

from firmatlas.functions.codes import extract_division, normalize_postal_code, pad_siret
from firmatlas.functions.text import fold, iso_date
from firmatlas.operators.collapse import first_non_null
from firmatlas.operators.conform import filter_nonempty_key
from firmatlas.operators.fuzzy import similar_names
from firmatlas.operators.intervals import merge_intervals
from firmatlas.operators.skew import join_lookup
from firmatlas.plans.conforming import conform_leads
from firmatlas.plans.sites import get_classified_sites, add_certified_flag
from firmatlas.sources.storage import materialize
from firmatlas.sources.tables import read_table, read_tables


def get_valid_certificate_terms(certifications: DataFrame) -> DataFrame:
    """Return rows with a non-empty ``siret``, zero-padded, and a valid date range from ``starts`` to ``ends``."""
    parsed_columns = {
        "siret": pad_siret("siret"),
        "starts": iso_date("lien_date_debut"),
        "ends": iso_date("lien_date_fin"),
    }
    return (
        filter_nonempty_key(certifications, "siret")
        .withColumns(parsed_columns)
        .filter("starts <= ends")
    )


def certified_leads(
    spark: SparkSession, tables_dir: str, day: str = "2026-01-01"
) -> DataFrame:
    """List the leads that hold a valid certificate on ``day``, with their work domains and contact details."""
    terms = get_valid_certificate_terms(read_table(spark, tables_dir, "certifications"))
    active_terms = terms.filter(
        lit(date.fromisoformat(day)).between(col("starts"), col("ends"))
    )
    holders = active_terms.groupBy("siret").agg(
        count_distinct("code_qualification").alias("qualifications"),
        array_join(sort_array(collect_set("domaine")), "|").alias("domains"),
        F.min("ends").alias("next_expiry"),
        first_non_null("telephone"),
        first_non_null("email"),
    )
    leads = conform_leads(spark, tables_dir).selectExpr(
        "siret", "pros_company_name AS company_name"
    )
    return leads.join(holders, "siret").withColumnRenamed("telephone", "phone")


def certification_penetration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share of active sites that have ever been certified, per department and division."""
    establishments, certifications = read_tables(
        spark, tables_dir, "establishments", "certifications"
    )
    return (
        add_certified_flag(get_classified_sites(establishments), certifications)
        .groupBy("department", extract_division("industry_code").alias("division"))
        .agg(count("*").alias("sites"), count_if("certified").alias("certified_sites"))
        .withColumn("share", expr("certified_sites / sites"))
    )


def certified_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each site's certificate terms into contiguous periods, with the gap in days before each."""
    terms = get_valid_certificate_terms(read_table(spark, tables_dir, "certifications"))
    day_intervals = terms.selectExpr(
        "siret", "unix_date(starts) AS first", "unix_date(ends) AS last"
    )
    return merge_intervals(day_intervals, ["siret"]).selectExpr(
        "siret",
        "date_from_unix_date(first) AS period_start",
        "date_from_unix_date(last) AS period_end",
        "intervals AS terms",
        "gap AS lapse_days",
    )


def certified_sites_by_month(
    spark: SparkSession, tables_dir: str, first_year: int = 2020, last_year: int = 2026
) -> DataFrame:
    """Count the certified sites in each work domain on the first day of every month."""
    terms = get_valid_certificate_terms(
        read_table(spark, tables_dir, "certifications")
    ).filter("domaine IS NOT NULL")
    month_intervals = terms.select(
        "domaine",
        "siret",
        greatest(_month_index(date_sub("starts", 1)) + 1, lit(first_year * 12)).alias(
            "first"
        ),
        least(_month_index(col("ends")), lit(last_year * 12 + 11)).alias("last"),
    ).filter("first <= last")
    # Merging each site's overlapping terms makes the site counts additive, so only the few distinct
    # intervals have to be exploded into months.
    interval_counts = (
        merge_intervals(month_intervals, ["domaine", "siret"])
        .groupBy("domaine", "first", "last")
        .count()
    )
    return (
        interval_counts.select(
            "domaine", "count", explode(sequence("first", "last")).alias("month")
        )
        .groupBy(
            "domaine",
            expr("make_date(month DIV 12, pmod(month, 12) + 1, 1)").alias(
                "month_start"
            ),
        )
        .agg(F.sum("count").alias("sites"))
    )


def match_unkeyed_certifications(
    spark: SparkSession, tables_dir: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each certificate without a siret to the lead with the closest name in the same postal code."""
    unkeyed = (
        read_table(spark, tables_dir, "certifications")
        .filter("siret IS NULL OR siret = ''")
        .select(
            "row_no",
            normalize_postal_code("code_postal").alias("block"),
            fold("nom_entreprise").alias("name"),
        )
    )
    leads = conform_leads(spark, tables_dir).select(
        "siret",
        col("pros_postal_code").alias("block"),
        fold("pros_company_name").alias("name"),
    )
    is_matchable = "block IS NOT NULL AND name <> ''"
    probes = unkeyed.filter(is_matchable).select("block", "name").distinct()
    targets = materialize(
        leads.filter(is_matchable)
        .groupBy("block", "name")
        .agg(F.min("siret").alias("id"))
    )

    candidate_pairs = similar_names(probes, targets, max_edits)
    best_matches = candidate_pairs.groupBy("block", "name").agg(
        F.min(struct("distance", "id")).alias("best")
    )
    return join_lookup(unkeyed, best_matches, ["block", "name"]).selectExpr(
        "row_no", "best.id AS matched_siret", "best.distance AS edit_distance"
    )


def _month_index(day: Column) -> Column:
    return year(day) * 12 + month(day) - 1
