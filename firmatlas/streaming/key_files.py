"""Incrementally enrich key batch files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.functions.text import strip
from firmatlas.operators.lookups import Lookup
from firmatlas.plans.enrichment import (
    ResultSource,
    add_lookup_results,
    get_result_source,
)
from firmatlas.plans.key_batches import add_lookup_key, add_line_numbers
from firmatlas.plans.result_store import LINE_KEY_COLUMNS
from firmatlas.sources.commits import StepLog
from firmatlas.sources.key_files import stream_key_batches
from firmatlas.sources.storage import materialize, resolve_output_dir
from firmatlas.sources.tables import read_table
from firmatlas.streaming.feeds import backfill, process_available_batches


def enrich_incremental(
    key_lines_df: DataFrame, job_dir: str, source: ResultSource
) -> DataFrame:
    """Enrich the key lines that arrived since the last run and return all stored results.

    The stored table also retains the full first result as ``result_json``.
    """
    keyed_df = add_lookup_key(key_lines_df)
    result_log = StepLog(keyed_df.sparkSession, f"{job_dir}/results")

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not result_log.has(batch_id):
            result_log.append(add_lookup_results(batch_df, source), batch_id)

    process_available_batches(keyed_df, job_dir, enrich_batch)
    return result_log.read(
        f"{keyed_df.schema.toDDL()}, api_status string, nom_complet string"
    )


def stream_enrich_key_files(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    lookup: Lookup | None = None,
    key_dir: str | None = None,
    files_per_step: int = 5,
) -> DataFrame:
    """Stream key lines through the lookup, committing each micro-batch, and return one result per line.

    Lines are read from the ``key_lines`` table. If ``key_dir`` is given, they are read from the text
    files in that directory instead, ``files_per_step`` files per micro-batch.
    """
    job_dir = f"{resolve_output_dir(spark, out_dir)}/enriched_key_files"
    source = get_result_source(spark, tables_dir, lookup)
    if key_dir:
        return enrich_incremental(
            stream_key_batches(spark, key_dir, files_per_step), job_dir, source
        )

    key_lines_df = add_line_numbers(read_table(spark, tables_dir, "key_lines"))
    key_lines_df = materialize(key_lines_df.withColumn("line_text", strip("line_text")))
    results_df = backfill(
        key_lines_df,
        "row_no",
        job_dir,
        lambda feed, _: enrich_incremental(
            feed.stream().drop("row_no"), job_dir, source
        ),
        identity=["file_name", "line_no", "line_text"],
    )
    # A late-arriving file shifts the numbers of later rows, so take row_no from the current table.
    enriched_df = add_lookup_key(key_lines_df).join(results_df, LINE_KEY_COLUMNS)
    return enriched_df.select(
        "row_no", "file_name", "queried_siret", "api_status", "nom_complet"
    )
