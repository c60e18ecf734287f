"""Enrichment: look up each key in a search service and keep the first result.

Every job takes a ``lookup`` (see `firmatlas.operators.lookups`). Without one, results come from the
request log. Keys are deduplicated, so each is looked up once per step however many lines contain it.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

from firmatlas.functions.documents import (
    get_json_field,
    with_column_evaluated_once,
    json_text,
    with_parsed_json,
)
from firmatlas.functions.responses import HTTP_OK, classify_search_failure
from firmatlas.operators.collapse import first_row_by_key
from firmatlas.operators.lookups import Lookup, filter_completed_searches
from firmatlas.operators.ranking import top_k
from firmatlas.operators.skew import join_lookup
from firmatlas.operators.widening import expand_json_column
from firmatlas.plans.key_batches import (
    BATCH_SIZE,
    export_keys,
    add_lookup_key,
    add_line_numbers,
)
from firmatlas.plans.leads import build_leads
from firmatlas.plans.result_store import ResultStore, RunLimits, get_default_step_size
from firmatlas.sources.key_files import read_key_batches
from firmatlas.sources.remote import Service, make_remote_lookup
from firmatlas.sources.sinks import sink_parquet_or_csv, sink_partitioned
from firmatlas.sources.storage import (
    is_complete,
    materialize,
    materialize_lazily,
    resolve_output_dir,
)
from firmatlas.sources.tables import read_table

# Search result fields that are extracted into columns: plain text and nested JSON.
TEXT_FIELDS = ("siren", "nom_complet", "activite_principale")
NESTED_FIELDS = ("siege", "dirigeants", "finances")
RESULT_COLUMNS = ("api_status", *TEXT_FIELDS, *NESTED_FIELDS)

PENDING = "pending"
NO_DATA = "no_data"
SUCCESS = "success"

# Maps distinct keys to `extract_first_result` output that covers every one of them with a response.
ResultSource = Callable[[DataFrame], DataFrame]


def extract_first_result(
    responses: DataFrame,
    keep_errors: bool = True,
    text_fields: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """Replace ``status_code`` and ``body`` with ``api_status`` and the first result's text fields.

    The first result is used even if it is for a different company, and is kept in full in ``result_json``.
    With ``keep_errors``, a failure's status gives the reason; otherwise it is ``no_data``.
    """
    result_schema = f"struct<{', '.join(f'{name}: string' for name in text_fields)}>"
    parsed = with_parsed_json(
        responses, when(col("status_code") == HTTP_OK, col("body"))
    )
    failure_status = (
        classify_search_failure("status_code") if keep_errors else lit(NO_DATA)
    )
    return parsed.withColumn(
        "result", get_json_field(".results[0]", result_schema)
    ).select(
        *[
            name
            for name in responses.columns
            if name not in ("status_code", "body", "error_text")
        ],
        when(isnotnull("result"), SUCCESS)
        .otherwise(failure_status)
        .alias("api_status"),
        *[f"result.{name}" for name in text_fields],
        when(isnotnull("result"), get_json_field(".results[0]", "string")).alias(
            "result_json"
        ),
    )


def make_lookup_result_source(lookup: Lookup) -> ResultSource:
    """Return a result source that calls ``lookup`` for each set of keys."""
    return lambda keys: materialize(extract_first_result(lookup(keys)))


def make_log_result_source(responses: DataFrame, in_steps: bool = True) -> ResultSource:
    """Return a result source that serves each key's first completed search from the request log.

    The log is parsed before the shuffle, so response bodies are never shuffled. With ``in_steps``,
    the results are materialized once and reused by every step.
    """
    searches = filter_completed_searches(responses).select(
        "attempt_id", "queried_siret", "status_code", "body"
    )
    first_results = first_row_by_key(
        extract_first_result(searches), ["queried_siret"], ["attempt_id"]
    ).drop("attempt_id")
    if not in_steps:
        # Use a sort-merge join: the planner underestimates the size of parsed text and would
        # broadcast it, and the results are already sorted by the join key.
        return lambda keys: first_results.hint("merge")
    get_materialized_results = materialize_lazily(first_results)
    return lambda keys: get_materialized_results()


def get_result_source(
    spark: SparkSession, tables_dir: str, lookup: Lookup | None, in_steps: bool = True
) -> ResultSource:
    """Return a result source for ``lookup``, falling back to `make_log_result_source` on the ``responses`` table."""
    return (
        make_lookup_result_source(lookup)
        if lookup
        else make_log_result_source(
            read_table(spark, tables_dir, "responses"), in_steps
        )
    )


def add_lookup_results(keys: DataFrame, source: ResultSource) -> DataFrame:
    """Add ``api_status``, ``nom_complet`` and ``result_json`` to each row, joining on ``queried_siret``.

    The status preserves the failure reason, and is ``pending`` for a key with no response.
    """
    results = source(keys.select("queried_siret").distinct())
    joined = join_lookup(
        keys,
        results.select("queried_siret", "api_status", "nom_complet", "result_json"),
        "queried_siret",
    )
    return joined.fillna({"api_status": PENDING})


def line_results(
    lines: DataFrame, source: ResultSource, keep_unanswered: bool
) -> DataFrame:
    """Join `RESULT_COLUMNS` and ``result_json`` to each line by key. All failures are marked ``no_data``.

    A line whose key has no response counts as a failure with ``keep_unanswered``, and is dropped otherwise.
    """
    results = source(lines.select("queried_siret").distinct())
    joined = join_lookup(
        lines, results, "queried_siret", "left" if keep_unanswered else "inner"
    )
    status = when(isnotnull("result_json"), SUCCESS).otherwise(NO_DATA)
    nested_columns = {
        name: json_text(try_variant_get("result", f"$.{name}", "variant"))
        for name in NESTED_FIELDS
    }
    parsed = with_column_evaluated_once(joined, "result", try_parse_json("result_json"))
    return parsed.withColumns({"api_status": status, **nested_columns}).drop("result")


def open_line_store(spark: SparkSession, path: str) -> ResultStore:
    """Open the store for `line_results` output at ``path``."""
    return ResultStore(spark, path, (*RESULT_COLUMNS, "result_json"))


def enrich_keys(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    lookup: Lookup | None = None,
) -> DataFrame:
    """Write one result per distinct key in the batch files, including the reason for any failed lookup.

    The output table also keeps the full first result as ``result_json``.
    """
    keys = (
        add_lookup_key(read_table(spark, tables_dir, "key_lines"))
        .select("queried_siret")
        .distinct()
    )
    results = add_lookup_results(
        keys, get_result_source(spark, tables_dir, lookup, in_steps=False)
    )
    return sink_parquet_or_csv(
        results, f"{resolve_output_dir(spark, out_dir)}/key_results"
    ).drop("result_json")


def lookup_keys_remote(
    spark: SparkSession,
    tables_dir: str,
    service: Service | str,
    out_dir: str | None = None,
) -> DataFrame:
    """Run `enrich_keys` against a live service, given as a URL template or a `Service`."""
    service = Service(service) if isinstance(service, str) else service
    return enrich_keys(spark, tables_dir, out_dir, make_remote_lookup(service))


def enrich_key_batches(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    lookup: Lookup | None = None,
    max_batches: int | None = None,
    lines_per_step: int | None = None,
    max_seconds: float = math.inf,
) -> DataFrame:
    """Store the first search result for every line of the batch files, and return the stored lines.

    Lines that are already stored are skipped, and lines with no response are left for a later run.
    See `RunLimits` and `get_default_step_size` for the per-run limits.
    """
    limits = RunLimits(
        lines_per_step or get_default_step_size(lookup, max_seconds),
        max_batches,
        max_seconds=max_seconds,
    )
    enriched_lines = _enrich_lines(spark, tables_dir, out_dir, lookup, limits)
    return enriched_lines.select(
        "row_no", "file_name", "queried_siret", *RESULT_COLUMNS
    )


def merge_batch_results(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    lookup: Lookup | None = None,
) -> DataFrame:
    """Finish the enrichment and merge all batches into one table, with a column per field found in any result."""
    enriched_lines = _enrich_lines(
        spark, tables_dir, out_dir, lookup, RunLimits(get_default_step_size(lookup))
    )
    return expand_json_column(
        enriched_lines.select(
            "row_no", "file_name", "queried_siret", "api_status", "result_json"
        ),
        "result_json",
    )


def resume_enrichment(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    lookup: Lookup | None = None,
    first_run_files: int = 4,
    first_run_lines: int = 200,
) -> DataFrame:
    """Enrich in two runs, and return counts per file and run, computed from the result store.

    The first run stops after ``first_run_files`` complete files and ``first_run_lines`` lines of the
    next. The second resumes using only the store as its checkpoint. A key with no response is ``no_data``.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/resumed_results"
    enrich_fn = partial(
        line_results,
        source=get_result_source(spark, tables_dir, lookup),
        keep_unanswered=True,
    )
    lines = materialize(
        add_lookup_key(add_line_numbers(read_table(spark, tables_dir, "key_lines")))
    )
    for run_lines in (
        _take_first_lines(lines, first_run_files, first_run_lines),
        lines,
    ):
        open_line_store(spark, path).fill(
            run_lines, enrich_fn, RunLimits(get_default_step_size(lookup))
        )

    return (
        open_line_store(spark, path)
        .join_to(lines)
        .groupBy("file_name", "run_no")
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            count("*").alias("saved"),
            count_if(col("api_status") == SUCCESS).alias("successes"),
        )
    )


def run_leads_export_enrich(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    lookup: Lookup | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Build the leads, export their keys and look them up. A restart skips completed stages."""
    out_dir = resolve_output_dir(spark, out_dir)
    batches_path = f"{out_dir}/key_batches"
    results_path = f"{out_dir}/batch_results"
    leads = build_leads(spark, tables_dir, out_dir)
    if not is_complete(spark, batches_path):
        export_keys(leads, out_dir, batch_size)
    if not is_complete(spark, results_path):
        keys = read_key_batches(spark, batches_path).selectExpr(
            "siret AS queried_siret", "batch_id"
        )
        results = add_lookup_results(
            keys, get_result_source(spark, tables_dir, lookup, in_steps=False)
        )
        sink_partitioned(
            results.withColumnRenamed("queried_siret", "siret"),
            results_path,
            "batch_id",
        )
    reader = spark.read.schema(
        "siret string, api_status string, nom_complet string, batch_id bigint"
    )
    return reader.parquet(results_path).select(
        "siret", "batch_id", "api_status", "nom_complet"
    )


def _enrich_lines(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None,
    lookup: Lookup | None,
    limits: RunLimits,
) -> DataFrame:
    store = open_line_store(spark, f"{resolve_output_dir(spark, out_dir)}/line_results")
    enrich_fn = partial(
        line_results,
        source=get_result_source(spark, tables_dir, lookup),
        keep_unanswered=False,
    )
    lines = materialize(
        add_lookup_key(add_line_numbers(read_table(spark, tables_dir, "key_lines")))
    )
    store.fill(lines, enrich_fn, limits)
    return store.join_to(lines)


def _take_first_lines(
    lines: DataFrame, num_full_files: int, num_extra_lines: int
) -> DataFrame:
    """Return all lines of the first ``num_full_files`` files by name, plus ``num_extra_lines`` lines of the next."""
    files = top_k(
        lines.select("file_name").distinct(), num_full_files + 1, ["file_name"]
    )
    ranked = join_lookup(lines, materialize(files), "file_name", "inner")
    return ranked.filter(
        (col("rank_no") <= num_full_files) | (col("line_no") <= num_extra_lines)
    ).drop("rank_no")
