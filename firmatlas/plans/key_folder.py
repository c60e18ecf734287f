"""Incrementally enrich a growing folder of key files, and report progress."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    when,
)

from firmatlas.operators.lookups import Lookup
from firmatlas.plans.enrichment import (
    PENDING,
    SUCCESS,
    line_results,
    open_line_store,
    get_result_source,
)
from firmatlas.plans.key_batches import add_lookup_key, add_line_numbers
from firmatlas.plans.result_store import ResultStore, RunLimits, get_default_step_size
from firmatlas.sources.key_files import scan_key_batches
from firmatlas.sources.storage import materialize, resolve_output_dir


def enrich_key_folder(
    spark: SparkSession,
    tables_dir: str,
    key_dir: str,
    out_dir: str | None = None,
    lookup: Lookup | None = None,
    max_batches: int | None = None,
    max_lines: int | None = None,
    lines_per_step: int | None = None,
    max_seconds: float = math.inf,
) -> DataFrame:
    """Store the full first search result for every line of the text files in a folder.

    A run's only state is the folder and the results in ``out_dir``. Stored lines are never looked up again,
    regardless of file arrival order. A key with no response is stored as ``no_data``. ``tables_dir`` is
    read only if no ``lookup`` is given. See `RunLimits` and `get_default_step_size` for the per-run limits.
    """
    store = _open_folder_store(spark, resolve_output_dir(spark, out_dir))
    lines = materialize(_read_folder_lines(spark, key_dir))
    enrich_fn = partial(
        line_results,
        source=get_result_source(spark, tables_dir, lookup),
        keep_unanswered=True,
    )
    limits = RunLimits(
        lines_per_step or get_default_step_size(lookup, max_seconds),
        max_batches,
        max_lines,
        max_seconds,
    )
    store.fill(lines, enrich_fn, limits)
    return store.join_to(lines).select(
        "file_name", "line_no", "run_no", "queried_siret", "api_status", "result_json"
    )


def key_folder_progress(spark: SparkSession, key_dir: str, out_dir: str) -> DataFrame:
    """Report, for each key file, how many lines have a stored result and the next line to process.

    Reads only the folder and the output of `enrich_key_folder`, and modifies neither.
    """
    is_stored = isnotnull("run_no")
    first_pending = F.min(when(~is_stored, struct("line_no", "queried_siret")))
    progress = (
        when(bool_and(is_stored), "complete")
        .when(bool_or(is_stored), "partial")
        .otherwise(PENDING)
    )
    lines = _open_folder_store(spark, out_dir).join_to(
        _read_folder_lines(spark, key_dir), "left"
    )
    return lines.groupBy("file_name").agg(
        count("*").alias("total_keys"),
        count_if(is_stored).alias("stored_keys"),
        count_if(col("api_status") == SUCCESS).alias("successes"),
        progress.alias("progress"),
        first_pending.line_no.alias("next_line"),
        first_pending.queried_siret.alias("next_key"),
    )


def _open_folder_store(spark: SparkSession, out_dir: str) -> ResultStore:
    return open_line_store(spark, f"{out_dir}/folder_results")


def _read_folder_lines(spark: SparkSession, key_dir: str) -> DataFrame:
    return add_lookup_key(add_line_numbers(scan_key_batches(spark, key_dir)))
