"""Export the leads' sirets to batch files, and audit and sample those files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from firmatlas.functions.codes import SIRET_WIDTH, clean_siret, is_siret
from firmatlas.functions.text import strip
from firmatlas.operators.conform import filter_key_length
from firmatlas.operators.ordering import along_groups, assign_batches
from firmatlas.operators.ranking import top_k
from firmatlas.plans.leads import filter_lead_sites
from firmatlas.sources.key_files import read_key_batches, sink_key_batches
from firmatlas.sources.storage import resolve_output_dir, write_report
from firmatlas.sources.tables import read_table, read_tables

BATCH_SIZE = 100_000


def add_lookup_key(key_lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with its trimmed value as ``queried_siret``. Blank and duplicate keys are kept."""
    return key_lines.withColumn("queried_siret", strip("line_text")).drop("line_text")


def add_line_numbers(key_lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based position in the file. Unlike ``row_no``, it is stable when files are added."""
    return along_groups(key_lines, ["file_name"], ["row_no"], position="line_no")


def get_valid_keys(key_lines: DataFrame) -> DataFrame:
    """Return the distinct ``siret`` values from lines with exactly 14 digits, without zero-padding."""
    keys = key_lines.select(clean_siret("line_text", pad=False).alias("siret"))
    return filter_key_length(keys, "siret", SIRET_WIDTH).distinct()


def get_exportable_keys(leads: DataFrame) -> DataFrame:
    """Return the leads' distinct ``siret`` values, zero-padded to 14 digits. Longer values are dropped."""
    return filter_key_length(
        leads.select(clean_siret("siret").alias("siret")), "siret", SIRET_WIDTH
    ).distinct()


def export_keys(leads: DataFrame, out_dir: str, batch_size: int = BATCH_SIZE) -> None:
    """Write the leads' keys to ``key_batches`` in sorted batches, and report the key and batch counts."""
    batches = assign_batches(get_exportable_keys(leads), ["siret"], batch_size)
    sink_key_batches(batches, f"{out_dir}/key_batches")
    counts = batches.selectExpr(
        "count(*) AS keys", "count_if(line_no = 1) AS batches"
    ).first()
    write_report(
        leads.sparkSession, f"{out_dir}/key_batches_report.json", **counts.asDict()
    )


def export_key_batches(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Export the leads' sirets as sorted, fixed-size text files, and return the files' contents."""
    out_dir = resolve_output_dir(spark, out_dir)
    export_keys(
        filter_lead_sites(
            *read_tables(spark, tables_dir, "establishments", "legal_units")
        ),
        out_dir,
        batch_size,
    )
    return read_key_batches(spark, f"{out_dir}/key_batches")


def audit_key_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count blank, malformed, duplicate and out-of-order keys per batch file, to avoid wasting lookups on them."""
    lines = add_lookup_key(read_table(spark, tables_dir, "key_lines"))
    lines = lines.withColumn(
        "valid_key", when(is_siret("queried_siret"), col("queried_siret"))
    )
    file_stats = (
        along_groups(
            lines, ["file_name"], ["row_no"], previous={"key_before": "valid_key"}
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            expr("count_if(queried_siret = '') AS blank"),
            count("valid_key").alias("valid"),
            expr("count_if(valid_key < key_before) AS out_of_order"),
            F.min("valid_key").alias("min_key"),
            F.max("valid_key").alias("max_key"),
        )
    )
    # Each key counts as new once, in the first file that contains it. All other occurrences are duplicates.
    first_file_by_key = (
        lines.filter("valid_key IS NOT NULL")
        .groupBy("valid_key")
        .agg(F.min("file_name").alias("file_name"))
    )
    new_key_counts = first_file_by_key.groupBy("file_name").agg(
        count("*").alias("new_keys")
    )
    return file_stats.join(new_key_counts, "file_name", "left").selectExpr(
        "file_name",
        "line_count",
        "blank",
        "line_count - blank - valid AS malformed",
        "valid - coalesce(new_keys, 0) AS repeated",
        "out_of_order",
        "min_key",
        "max_key",
    )


def sample_keys(spark: SparkSession, tables_dir: str, n: int = 25) -> DataFrame:
    """Return the ``n`` smallest valid keys in the first batch file, for probing endpoints."""
    lines = read_table(spark, tables_dir, "key_lines")
    first_file_lines = lines.filter(
        col("file_name") == lines.select(F.min("file_name")).scalar()
    )
    return top_k(get_valid_keys(first_file_lines), n, ["siret"]).select(
        "siret", "rank_no"
    )
