"""Public endpoint jobs: build request URLs, validate responses, and report availability without an API key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, when

from firmatlas.functions.documents import with_parsed_json
from firmatlas.functions.responses import (
    HTTP_OK,
    classify_fetch,
    render_url,
    validate_response,
    wait_seconds,
)
from firmatlas.operators.collapse import first_row_by_key
from firmatlas.operators.skew import is_broadcastable, join_lookup
from firmatlas.plans.key_batches import sample_keys, get_valid_keys
from firmatlas.sources.sinks import sink_csv, sink_delimited_lines
from firmatlas.sources.storage import resolve_output_dir
from firmatlas.sources.tables import read_table, read_tables


def classify_attempts(attempts: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the attempts at known endpoints, with a ``reason`` column that is ``ok`` or describes the failure."""
    matched_attempts = join_lookup(
        attempts,
        endpoints.select("endpoint", "kind"),
        "endpoint",
        "inner",
        spread_by=["attempt_id"],
    )
    parsed = with_parsed_json(
        matched_attempts,
        when((col("kind") == "json") & (col("status_code") == HTTP_OK), col("body")),
    )
    return parsed.withColumn(
        "reason", validate_response("status_code", "body", "kind", "error_text")
    ).drop("document")


def find_first_successful_key(
    endpoints: DataFrame, keys: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return one row per endpoint, with the smallest key whose first attempt at that endpoint succeeded."""
    sampled_responses = join_lookup(
        responses, keys, "queried_siret", "left_semi", spread_by=["attempt_id"]
    )
    first_attempts = first_row_by_key(
        sampled_responses, ["endpoint", "queried_siret"], ["attempt_id"]
    )
    successes = classify_attempts(first_attempts, endpoints).filter("reason = 'ok'")
    min_successful_keys = successes.groupBy("endpoint").agg(
        F.min("queried_siret").alias("sample_siret")
    )

    has_success = isnotnull("sample_siret")
    return endpoints.join(min_successful_keys, "endpoint", "left").select(
        *endpoints.columns,
        has_success.alias("works_without_api_key"),
        when(has_success, HTTP_OK).alias("status_code"),
        "sample_siret",
        when(has_success, "ok").otherwise("no_success_on_samples").alias("reason"),
        render_url("url_template", "sample_siret").alias("sample_url"),
    )


def render_request_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the request URL for every combination of valid key and endpoint."""
    key_lines, endpoints = read_tables(spark, tables_dir, "key_lines", "endpoints")
    url_templates = endpoints.select("endpoint", "url_template")
    # The cross join is intentional: every key and endpoint pair is an output row.
    requests = get_valid_keys(key_lines).crossJoin(
        broadcast(url_templates) if is_broadcastable(url_templates) else url_templates
    )
    return requests.select(
        "endpoint", "siret", render_url("url_template", "siret").alias("url")
    )


def classify_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each logged request with its outcome and, if it was rate limited, the retry delay."""
    outcomes = read_table(spark, tables_dir, "responses").select(
        "attempt_id",
        "queried_siret",
        classify_fetch("status_code").alias("outcome"),
        wait_seconds("status_code", "retry_after").alias("wait_seconds"),
    )
    return outcomes.distinct()


def validate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each logged response as valid or invalid, with the failure reason."""
    classified = classify_attempts(
        *read_tables(spark, tables_dir, "responses", "endpoints")
    )
    # Deduplicate repeated log entries last, so that response bodies are never shuffled.
    deduplicated = classified.select(
        "attempt_id", "endpoint", "status_code", "reason"
    ).distinct()
    return deduplicated.selectExpr(
        "attempt_id",
        "endpoint",
        "reason = 'ok' AS ok",
        "coalesce(status_code, 0) AS status",
        "reason",
    )


def availability_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which endpoints work without an API key, each with its first successful sample key.

    Writes the full report as CSV, and the working endpoints as both CSV and pipe-delimited text.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    endpoints, responses = read_tables(spark, tables_dir, "endpoints", "responses")
    samples = sample_keys(spark, tables_dir).selectExpr("siret AS queried_siret")
    report = find_first_successful_key(endpoints, samples, responses)
    # Write a single file, since the report has only one row per endpoint and is meant for human review.
    report = sink_csv(
        report.repartition(1).sortWithinPartitions("endpoint"),
        f"{out_dir}/endpoint_report.csv",
    )
    working_endpoints = report.filter("works_without_api_key")
    sink_csv(working_endpoints, f"{out_dir}/working_endpoints.csv")
    sink_delimited_lines(
        working_endpoints, endpoints.columns, "|", f"{out_dir}/working_endpoints.txt"
    )
    return report
