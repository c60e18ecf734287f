"""Build the final prospect list by enriching leads with their API lookup results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, isnotnull, when

from firmatlas.functions.codes import extract_siren
from firmatlas.functions.documents import (
    get_json_field,
    with_column_evaluated_once,
    with_parsed_json,
)
from firmatlas.functions.responses import HTTP_OK
from firmatlas.operators.collapse import last_row_by_key
from firmatlas.operators.lookups import filter_completed_searches
from firmatlas.plans.conforming import build_lead_records
from firmatlas.plans.enrichment import NO_DATA, PENDING, SUCCESS
from firmatlas.plans.maintenance import SEARCH_PRIORITY_ORDER
from firmatlas.plans.payloads import FINANCES_SCHEMA, extract_years_with_revenue
from firmatlas.sources.sinks import sink_parquet
from firmatlas.sources.storage import materialize, resolve_output_dir
from firmatlas.sources.tables import read_tables

_RESULT_SCHEMA = f"""struct<
    siren: string, nom_complet: string, siege: struct<siret: string>, dirigeants: array<variant>, finances: {FINANCES_SCHEMA}
>"""


def summarize_lookups(responses: DataFrame) -> DataFrame:
    """Return the latest successful lookup for each queried ``siret``, or its latest failure if none succeeded."""
    parsed = with_parsed_json(
        filter_completed_searches(responses),
        when(col("status_code") == HTTP_OK, col("body")),
    )
    succeeded = isnotnull("result")
    lookup_results = with_column_evaluated_once(
        parsed, "result", get_json_field(".results[0]", _RESULT_SCHEMA)
    ).select(
        col("queried_siret").alias("siret"),
        when(succeeded, SUCCESS).otherwise(NO_DATA).alias("api_status"),
        "requested_at",
        when(
            succeeded, col("result.siren").eqNullSafe(extract_siren("queried_siret"))
        ).alias("same_company"),
        col("result.nom_complet").alias("official_name"),
        (col("result.siege.siret") == col("queried_siret")).alias("is_head_office"),
        array_size("result.dirigeants").alias("officers"),
        get(extract_years_with_revenue("result.finances"), 0).alias("latest"),
        succeeded.alias("succeeded"),
        "attempt_id",
    )
    best_results = last_row_by_key(
        lookup_results, ["siret"], SEARCH_PRIORITY_ORDER
    ).withColumnRenamed("requested_at", "looked_up_at")
    return best_results.select("*", "latest.fiscal_year", "latest.revenue").drop(
        "latest", "succeeded", "attempt_id"
    )


def build_enriched_leads(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every lead with the official name, head office flag, officer count and revenue from its lookup.

    The first search result is used even if it is a different company; ``same_company`` flags whether it matches.
    ``enriched_leads.parquet`` contains all lead columns; the returned DataFrame keeps only the siret and name of these.
    """
    establishments, legal_units, responses = read_tables(
        spark, tables_dir, "establishments", "legal_units", "responses"
    )
    lookup_results = materialize(summarize_lookups(responses))
    enriched = (
        build_lead_records(establishments, legal_units)
        .join(lookup_results, "siret", "left")
        .fillna({"api_status": PENDING})
    )
    written = sink_parquet(
        enriched, f"{resolve_output_dir(spark, out_dir)}/enriched_leads.parquet"
    )
    return written.select(
        "siret",
        col("pros_company_name").alias("company_name"),
        *lookup_results.columns[1:],
    )
