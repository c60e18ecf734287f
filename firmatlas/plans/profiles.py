"""Data profiling jobs for the raw sources and the consolidated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from firmatlas.operators import profiling
from firmatlas.operators.conform import union_all
from firmatlas.operators.ordering import along_groups
from firmatlas.operators.ranking import (
    take_ordered,
    descending_rank_order,
    top_k_per_group,
)
from firmatlas.plans.consolidation import (
    INDUSTRY_LABELS,
    consolidate,
    read_sources,
    write_size_report,
    read_or_build_consolidated,
)
from firmatlas.sources.readers import without_tokens
from firmatlas.sources.storage import materialize, resolve_output_dir
from firmatlas.sources.tables import read_table, read_tables

RAW_SOURCES = ("registrations", "certifications", "establishments", "legal_units")


def build_consolidated_profile(consolidated: DataFrame, k: int = 20) -> DataFrame:
    """Profile a consolidated table as ranked ``(section, rank_no, label, n)`` rows.

    Scans the table twice: once for null counts on all columns and once for value counts on six of them.
    """
    null_counts = materialize(profiling.count_nulls(consolidated))
    profiled_columns = [
        "siret",
        "industry_code",
        "postal_code",
        "city",
        "industry_description",
        "status",
    ]
    # Drop SIRETs that occur once: they dominate the value counts, and the total row count already covers them.
    value_counts = materialize(
        profiling.count_values_by_column(consolidated, profiled_columns).filter(
            "column_name <> 'siret' OR row_count > 1"
        )
    )

    def get_value_counts(*columns: str) -> DataFrame:
        return value_counts.filter(col("column_name").isin(*columns))

    partial_counts = [
        null_counts.filter("column_name = 'rge_company_name'").selectExpr(
            """stack(5, 'rows', row_count, 'unique_siret', row_count, 'unique_industry_code', 0L,
                     'unique_postal_code', 0L, 'rows_with_rge_match', row_count - null_count) AS (label, n)"""
        ),
        get_value_counts("siret").selectExpr(
            "'unique_siret' AS label", "1 - row_count AS n"
        ),
        get_value_counts("industry_code", "postal_code").selectExpr(
            "'unique_' || column_name AS label", "1L AS n"
        ),
    ]
    section_exprs = [
        "replace(column_name, 'siret', 'duplicate_siret') AS section",
        "value AS label",
        "row_count AS n",
    ]
    top_k_candidates = get_value_counts(
        "siret", "city", "industry_description"
    ).selectExpr(*section_exprs)
    sections = [
        union_all(partial_counts)
        .groupBy(lit("summary").alias("section"), "label")
        .agg(F.sum("n").alias("n")),
        null_counts.selectExpr(
            "'nulls' AS section", "column_name AS label", "null_count AS n"
        ),
        top_k_per_group(
            top_k_candidates, ["section"], k, descending_rank_order("n", "label")
        ).drop("rank_no"),
        get_value_counts("status").selectExpr(*section_exprs),
    ]
    entries = union_all(sections).selectExpr(
        "*", "struct(-n, label IS NULL, label) AS standing"
    )
    ranked = along_groups(entries, ["section"], ["standing"], position="rank_no")
    return ranked.selectExpr("section", "int(rank_no) AS rank_no", "label", "n")


def profile_consolidated(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the stored consolidated table: size, coverage, nulls, duplicate SIRETs and most frequent values."""
    return build_consolidated_profile(
        read_or_build_consolidated(spark, tables_dir, out_dir)
    )


def null_profile(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 20
) -> DataFrame:
    """Return the ``k`` consolidated columns with the most nulls, and write a report of row and site counts."""
    out_dir = resolve_output_dir(spark, out_dir)
    consolidated = read_or_build_consolidated(spark, tables_dir, out_dir)
    write_size_report(consolidated, out_dir)
    return profiling.top_null_columns(consolidated, k)


def preview_consolidated(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Return the first ``n`` records of the stored consolidated table, ordered by SIRET."""
    return take_ordered(
        read_or_build_consolidated(spark, tables_dir, out_dir),
        n,
        ["siret", *INDUSTRY_LABELS],
    )


def value_frequencies(
    spark: SparkSession, tables_dir: str, column: str = "city"
) -> DataFrame:
    """Count consolidated records for each value of ``column``, most frequent first.

    Only the source data needed for that column is read and merged.
    """
    counts = profiling.count_values(
        consolidate(read_sources(spark, tables_dir)), column
    )
    return counts.orderBy(descending_rank_order("row_count", column))


def coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the consolidated records, sites, codes and certified records without writing the table."""
    records = consolidate(read_sources(spark, tables_dir))
    non_null_metrics = {"rows_with_rge_match": "rge_company_name"}
    return profiling.summarize_coverage(
        records, ["siret", "industry_code", "postal_code"], non_null_metrics
    )


def duplicate_keys(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Rank the most duplicated raw SIRETs in the establishments table, including nulls and placeholders."""
    return profiling.find_duplicate_keys(
        read_table(spark, tables_dir, "establishments"), "siret", k
    )


def profile_raw_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count nulls and placeholders and find the longest value in every text column of the sources."""
    tables = zip(RAW_SOURCES, read_tables(spark, tables_dir, *RAW_SOURCES), strict=True)
    profiles = [
        profiling.profile_text_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables
    ]
    return union_all(profiles)


def preview_legal_units(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of the legal units table, in ingestion order."""
    return take_ordered(read_table(spark, tables_dir, "legal_units"), n, ["row_no"])


def top_postal_codes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Rank the postal codes that serve the most towns, treating placeholder codes as null."""
    return profiling.top_k_values(
        without_tokens(read_table(spark, tables_dir, "postal_b")), "code_postal", k
    )
