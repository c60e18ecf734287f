"""Track enrichment progress and select the keys to look up in the next run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from firmatlas.functions.codes import is_siret
from firmatlas.operators.lookups import filter_completed_searches
from firmatlas.operators.ordering import along_groups, assign_batches
from firmatlas.operators.ranking import take_ordered
from firmatlas.operators.skew import join_lookup
from firmatlas.plans.enrichment import (
    PENDING,
    add_lookup_results,
    make_log_result_source,
)
from firmatlas.plans.key_batches import add_lookup_key
from firmatlas.sources.storage import materialize
from firmatlas.sources.tables import read_tables

CHUNK_SIZE = 200
RETRYABLE_STATUSES = (PENDING, "network_error", "api_error")


def add_processed_flag(key_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the lookup key to each line, and a ``processed`` flag that is true if a search for it has completed."""
    completed_keys = (
        filter_completed_searches(responses)
        .select("queried_siret")
        .distinct()
        .withColumn("processed", lit(True))
    )
    return join_lookup(
        add_lookup_key(key_lines), completed_keys, "queried_siret"
    ).fillna({"processed": False})


def batch_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of processed lines in each batch file and the offset to resume from."""
    lines = materialize(
        add_processed_flag(
            *read_tables(spark, tables_dir, "key_lines", "responses")
        ).drop("queried_siret")
    )
    first_unprocessed = (
        lines.filter("NOT processed")
        .groupBy("file_name")
        .agg(F.min("row_no").alias("first_open"))
    )
    return (
        join_lookup(lines, first_unprocessed, "file_name")
        .groupBy("file_name")
        .agg(
            count("*").alias("total_keys"),
            count_if("processed").alias("processed_keys"),
            when(bool_and("processed"), "complete")
            .when(bool_or("processed"), "partial")
            .otherwise(PENDING)
            .alias("progress"),
            expr("count_if(first_open IS NULL OR row_no < first_open) AS last_index"),
        )
    )


def pending_keys(
    spark: SparkSession,
    tables_dir: str,
    max_batches: int = 5,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return the unprocessed lines of the first ``max_batches`` incomplete files, with their chunk numbers."""
    lines = materialize(
        add_processed_flag(*read_tables(spark, tables_dir, "key_lines", "responses"))
    )
    incomplete_files = take_ordered(
        lines.filter("NOT processed").select("file_name").distinct(),
        max_batches,
        ["file_name"],
    )
    selected_lines = join_lookup(lines, incomplete_files, "file_name", "left_semi")
    return (
        along_groups(selected_lines, ["file_name"], ["row_no"], position="line_no")
        .filter("NOT processed")
        .selectExpr("row_no", "file_name", "queried_siret AS siret", "line_no")
        .withColumn("chunk_no", expr(f"(line_no - 1) DIV {chunk_size} + 1"))
    )


def assign_retry_chunks(
    spark: SparkSession, tables_dir: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Assign well-formed keys whose lookup is pending or failed to sorted, fixed-size retry chunks."""
    key_lines, responses = read_tables(spark, tables_dir, "key_lines", "responses")
    keys = (
        add_lookup_key(key_lines)
        .filter(is_siret("queried_siret"))
        .select("queried_siret")
        .distinct()
    )
    results = add_lookup_results(
        keys, make_log_result_source(responses, in_steps=False)
    )
    retryable = results.filter(col("api_status").isin(*RETRYABLE_STATUSES))
    # Materialize first because range partitioning reads its input twice.
    retry_queue = materialize(
        retryable.selectExpr("queried_siret AS siret", "api_status")
    )
    return assign_batches(retry_queue, ["siret"], chunk_size).selectExpr(
        "siret", "api_status", "batch_id AS chunk_no", "int(line_no) AS line_no"
    )
