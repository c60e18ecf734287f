"""Approximate aggregates from sketches: a single pass, with a shuffle size independent of the table size."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from firmatlas.functions.codes import (
    compose_siret,
    extract_division,
    normalize_industry_code,
    pad_siret,
)
from firmatlas.functions.text import strip
from firmatlas.operators.conform import union_all
from firmatlas.operators.profiling import compute_column_metrics
from firmatlas.plans.key_batches import get_exportable_keys
from firmatlas.plans.leads import filter_lead_sites, read_leads
from firmatlas.sources.sinks import sink_parquet
from firmatlas.sources.storage import resolve_output_dir
from firmatlas.sources.tables import Site, Unit, read_table, read_tables

# Log2 of the sketch sizes, giving standard errors of 0.8% and 0.4% respectively.
DISTINCT_SKETCH_BITS = 14
OVERLAP_SKETCH_BITS = 16

# Sentinel value used in the stock tables when a company's creation date is unknown.
UNKNOWN_CREATION_DATE = "1900-01-01"


def approx_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distinct counts of sites, companies and postal codes, per division and overall."""
    count_columns = {
        "sirets": "siret",
        "sirens": "siren",
        "postal_codes": Site.POSTAL_CODE,
    }
    division = coalesce(
        extract_division(normalize_industry_code(Site.INDUSTRY)), lit("unknown")
    )
    sketch_aggs = [
        hll_sketch_agg(name, DISTINCT_SKETCH_BITS).alias(name) for name in count_columns
    ]
    estimate_aggs = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in count_columns
    ]
    sketches = (
        read_table(spark, tables_dir, "establishments")
        .select(
            division.alias("division"),
            *[
                _hash_for_sketch(column).alias(name)
                for name, column in count_columns.items()
            ],
        )
        .groupBy("division")
        .agg(count("*").alias("rows"), *sketch_aggs)
    )
    # Merge the per-division sketches for the total. The zero row ensures an empty table still has a total.
    rollup_sketches = sketches.withColumn(
        "division", explode(array("division", lit("total")))
    )
    zero_total = spark.range(1, numPartitions=1).selectExpr(
        "'total' AS division", "0L AS rows"
    )
    return (
        rollup_sketches.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("division")
        .agg(F.sum("rows").alias("row_count"), *estimate_aggs)
    )


def build_key_sketches(sources: dict[str, DataFrame]) -> DataFrame:
    """Build one theta ``sketch`` (at most 1 MB) per ``source`` from its ``key`` column."""
    sketch = theta_sketch_agg(_hash_for_sketch("key"), OVERLAP_SKETCH_BITS).alias(
        "sketch"
    )
    return union_all(
        [keys.agg(lit(name).alias("source"), sketch) for name, keys in sources.items()]
    )


def estimate_sketch_overlaps(sketches: DataFrame, source_names: list[str]) -> DataFrame:
    """Estimate the union and intersection sizes for each pair of sources from their sketches."""
    pivoted = sketches.groupBy().pivot("source", source_names).agg(F.max("sketch"))
    pairs = [
        struct(
            lit(a).alias("source_a"),
            lit(b).alias("source_b"),
            theta_sketch_estimate(theta_union(a, b, OVERLAP_SKETCH_BITS)).alias(
                "either_keys"
            ),
            theta_sketch_estimate(theta_intersection(a, b)).alias("both_keys"),
        )
        for a, b in combinations(sorted(source_names), 2)
    ]
    return pivoted.select(inline(array(*pairs))).withColumn(
        "both_keys", least("both_keys", "either_keys")
    )


def approx_source_overlap(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a small sketch of each source's sirets, and use the sketches to estimate pairwise overlap."""
    key_exprs = {
        "establishments": pad_siret("siret"),
        "registrations": compose_siret("siren", "nic"),
        "certifications": pad_siret("siret"),
        "key_lines": strip("line_text"),
    }
    tables = zip(key_exprs, read_tables(spark, tables_dir, *key_exprs), strict=True)
    sketches = build_key_sketches(
        {name: df.select(key_exprs[name].alias("key")) for name, df in tables}
    )
    return estimate_sketch_overlaps(
        sink_parquet(
            sketches, f"{resolve_output_dir(spark, out_dir)}/key_sketches.parquet"
        ),
        list(key_exprs),
    )


def approx_frequent_values(
    spark: SparkSession, tables_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the companies, towns, postal codes and industries that make up at least ``min_share`` of the site rows.

    The count error is under 10% of that threshold, so every value above the threshold is found and
    no value below 80% of it is reported.
    """
    # The sketch's count error is at most 3.5 * row_count / max_items_tracked.
    k = round(2 / min_share)
    max_items_tracked = round(50 / min_share)
    metrics = {
        "row_count": "count(*)",
        "items": f"approx_top_k({{column}}, {k}, {max_items_tracked})",
    }
    columns = ["siren", Site.TOWN, Site.POSTAL_CODE, Site.INDUSTRY]
    return (
        compute_column_metrics(
            read_table(spark, tables_dir, "establishments"), metrics, columns
        )
        .selectExpr(
            "column_name",
            "row_count",
            "inline(items) AS (frequent_value, estimated_rows)",
        )
        .filter(
            isnotnull("frequent_value")
            & (col("estimated_rows") >= 0.9 * min_share * col("row_count"))
        )
        .drop("row_count")
    )


def approx_key_ranges(
    spark: SparkSession, tables_dir: str, runners: int = 16
) -> DataFrame:
    """Estimate range boundaries that split the exported keys about evenly across the lookup runners."""
    keys = get_exportable_keys(
        filter_lead_sites(
            *read_tables(spark, tables_dir, "establishments", "legal_units")
        )
    )
    quantiles = [i / runners for i in range(1, runners)]
    boundaries = keys.agg(
        percentile_approx(col("siret").cast("bigint"), quantiles, 5_000).alias(
            "boundaries"
        )
    )
    return boundaries.select(posexplode("boundaries")).select(
        (col("pos") + 1).alias("cut_no"),
        pad_siret(col("col").cast("string")).alias("boundary"),
    )


def approx_company_age_quantiles(
    spark: SparkSession, tables_dir: str, day: str = "2026-01-01"
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of company age for the leads in each division."""
    valid_leads = read_leads(spark, tables_dir).filter(
        isnotnull(Site.INDUSTRY)
        & (col(Unit.CREATED) > lit(UNKNOWN_CREATION_DATE).cast("date"))
    )
    age_days = datediff(lit(day).cast("date"), Unit.CREATED)
    return (
        valid_leads.groupBy(
            extract_division(normalize_industry_code(Site.INDUSTRY)).alias("division")
        )
        .agg(
            count("*").alias("leads"),
            percentile_approx(age_days, [0.1, 0.5, 0.9], 1_000).alias("days"),
        )
        .selectExpr(
            "division",
            "leads",
            "days[0] AS p10_days",
            "days[1] AS p50_days",
            "days[2] AS p90_days",
        )
    )


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null values so that empty strings, which sketches would skip like nulls, are counted."""
    return when(isnotnull(column), xxhash64(column))
