"""Source reconciliation: overlap, conflicts, field provenance, unmatched references and rejected rows."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from firmatlas.functions.codes import (
    normalize_industry_code,
    normalize_postal_code,
    pad_siren,
    pad_siret,
    extract_siren,
)
from firmatlas.functions.text import fold, matches
from firmatlas.operators.conform import join_sources, build_key_spine, union_all
from firmatlas.operators.profiling import count_values
from firmatlas.plans import conforming
from firmatlas.plans.consolidation import (
    COLUMN_PRECEDENCE,
    read_sources,
    join_source_records,
    add_fallback_columns,
)
from firmatlas.plans.leads import filter_lead_sites
from firmatlas.plans.sites import filter_live_sites
from firmatlas.sources.sinks import sink_parquet
from firmatlas.sources.storage import materialize, resolve_output_dir
from firmatlas.sources.tables import Site, read_table, read_tables

# Column name prefix for each source.
SOURCE_PREFIXES = {
    "registrations": "",
    "certifications": "rge_",
    "stock": "stock_",
    "leads": "pros_",
}

COMPARED_SOURCES = ("registrations", "certifications", "stock")
COMPARED_FIELDS = ("company_name", "city", "postal_code")
PROVENANCE_FIELDS = (
    "company_name",
    "address",
    "city",
    "industry_code",
    "postal_code",
    "registration_date",
)

_SITE_TABLES = ("registrations", "certifications", "establishments", "legal_units")


def site_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every site found in any source, with a presence flag per source."""
    registrations, certifications, establishments, legal_units = read_tables(
        spark, tables_dir, *_SITE_TABLES
    )
    padded_siret = pad_siret("siret").alias("siret")
    sources = {
        "registrations": conforming.conform_filings(registrations),
        "certifications": certifications.select(padded_siret),
        "stock": filter_live_sites(establishments).select(padded_siret),
        "leads": filter_lead_sites(establishments, legal_units).select(padded_siret),
    }
    return build_key_spine(sources, "siret")


def source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count sites by the combination of sources they appear in."""
    flag_columns = [f"in_{source}" for source in SOURCE_PREFIXES]
    return (
        site_universe(spark, tables_dir)
        .groupBy(*flag_columns)
        .agg(count("*").alias("sirets"))
    )


def source_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count name, city and postal code mismatches per pair of sources, before and after text normalization."""
    registrations, certifications, establishments, legal_units = read_tables(
        spark, tables_dir, *_SITE_TABLES
    )
    source_records = [
        conforming.build_registration_records(registrations),
        conforming.build_certification_records(certifications),
        conforming.build_stock_records(establishments, legal_units),
    ]
    conflict_aggs = [
        _conflict_counts(field, *pair)
        for field in COMPARED_FIELDS
        for pair in combinations(COMPARED_SOURCES, 2)
    ]
    return (
        join_sources(source_records, "siret")
        .agg(array(*conflict_aggs).alias("tallies"))
        .select(inline("tallies"))
    )


def field_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count which source supplies each merged field, and how often an empty string overrides a non-empty value."""
    sources = read_sources(spark, tables_dir)
    provenance = add_fallback_columns(join_source_records(sources), sources).select(
        inline(array(*map(_field_provenance_struct, PROVENANCE_FIELDS)))
    )
    return provenance.groupBy("field_name", "source").agg(
        count("*").alias("sirets"), count_if("hides_a_value").alias("hidden")
    )


def collapse_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, per column, the distinct values lost when certifications are collapsed to one row per site."""
    certifications = read_table(spark, tables_dir, "certifications")
    value_columns = [
        name for name in certifications.columns if name not in ("row_no", "siret")
    ]
    keyed = certifications.filter("siret IS NOT NULL").withColumn(
        "siret", pad_siret("siret")
    )
    unpivoted = keyed.select("siret", posexplode(array(*value_columns)))
    distinct_counts = (
        unpivoted.filter("col IS NOT NULL")
        .groupBy("siret", "pos")
        .agg(count_distinct("col").alias("values"))
    )
    # Add a zero-count row per column so that all-null columns still appear in the result.
    zero_counts = spark.range(len(value_columns), numPartitions=1).selectExpr(
        "int(id) AS pos", "0L AS values"
    )
    return (
        distinct_counts.drop("siret")
        .unionByName(zero_counts)
        .groupBy(get(lit(value_columns), "pos").alias("column_name"))
        .agg(
            expr("count_if(values >= 1) AS filled_keys"),
            expr("count_if(values >= 2) AS conflicting_keys"),
            expr("sum(greatest(values - 1, 0)) AS lost_values"),
        )
    )


def unmatched_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the establishment sirens, industry codes and postal codes missing from the reference tables."""
    establishments, legal_units, industries, *postal_tables = read_tables(
        spark,
        tables_dir,
        "establishments",
        "legal_units",
        "industries",
        *conforming.POSTAL_TABLES,
    )
    postal_codes = union_all([df.select("code_postal") for df in postal_tables])
    checks = [
        ("siren", pad_siren, "siren", legal_units, "siren"),
        ("industry", normalize_industry_code, Site.INDUSTRY, industries, "code_naf"),
        (
            "postal",
            normalize_postal_code,
            Site.POSTAL_CODE,
            postal_codes,
            "code_postal",
        ),
    ]
    check_results = []
    for check_name, normalize, column, reference_df, reference_column in checks:
        value_counts = count_values(
            establishments.filter(isnotnull(column)).select(
                normalize(column).alias("value")
            ),
            "value",
        )
        reference_values = reference_df.select(
            normalize(reference_column).alias("value")
        ).distinct()
        unmatched = value_counts.join(reference_values, "value", "left_anti")
        check_results.append(
            unmatched.selectExpr(
                f"'{check_name}' AS check_name", "value AS missing_value", "row_count"
            )
        )
    return union_all(check_results)


def quarantine_establishments(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined establishments to separate outputs, and return the rejected rows.

    A row is rejected if it has invalid identifiers or duplicates an earlier row in every column but ``row_no``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    establishments = read_table(spark, tables_dir, "establishments")
    value_columns = [name for name in establishments.columns if name != "row_no"]
    error_reason = _identifier_error_reason()
    deduplicated = (
        establishments.filter(error_reason.isNull())
        .groupBy(*value_columns)
        .agg(F.min("row_no").alias("row_no"))
    )
    accepted = sink_parquet(
        deduplicated.select(*establishments.columns),
        f"{out_dir}/accepted_establishments.parquet",
    )

    # Materialize the small set of rejected row numbers first to avoid shuffling the wide rows again.
    rejected_row_numbers = materialize(
        establishments.select("row_no").join(accepted, "row_no", "left_anti")
    )
    rejected = establishments.join(rejected_row_numbers, "row_no", "left_semi")
    quarantined = rejected.withColumn(
        "reason", coalesce(error_reason, lit("repeated_row"))
    )
    return sink_parquet(
        quarantined, f"{out_dir}/quarantined_establishments.parquet"
    ).select("row_no", "siret", "reason")


def _identifier_error_reason() -> Column:
    return (
        when(expr("siret IS NULL OR siret = ''"), "missing_siret")
        .when(~matches("siret", "[0-9]{1,14}"), "bad_siret")
        .when(
            ~equal_null(pad_siren("siren"), extract_siren(pad_siret("siret"))),
            "siren_mismatch",
        )
    )


def _conflict_counts(field: str, source_a: str, source_b: str) -> Column:
    col_a, col_b = (
        col(SOURCE_PREFIXES[source] + field) for source in (source_a, source_b)
    )
    is_mismatch = col_a != col_b
    return struct(
        lit(field).alias("field_name"),
        lit(source_a).alias("source_a"),
        lit(source_b).alias("source_b"),
        count(is_mismatch).alias("compared"),
        count_if(is_mismatch).alias("differing"),
        count_if(is_mismatch & (fold(col_a) != fold(col_b))).alias("differing_loosely"),
    )


def _field_provenance_struct(field: str) -> Column:
    candidates = COLUMN_PRECEDENCE[field]
    when_clauses = " ".join(
        f"WHEN {column} IS NOT NULL THEN '{_get_column_source(column)}'"
        for column in candidates
    )
    any_non_empty = " OR ".join(f"{column} <> ''" for column in candidates)
    return expr(
        f"""struct('{field}' AS field_name, CASE {when_clauses} ELSE 'none' END AS source,
                   coalesce({", ".join(candidates)}) = '' AND ({any_non_empty}) AS hides_a_value)"""
    )


def _get_column_source(column: str) -> str:
    specs = {
        "registrations": conforming.REGISTRATION_SPEC,
        "certifications": conforming.CERTIFICATION_SPEC,
        "stock": conforming.STOCK_SPEC,
        "leads": conforming.LEAD_SPEC,
        "postal": conforming.POSTAL_SPEC,
    }
    return next(source for source, spec in specs.items() if column in spec)
