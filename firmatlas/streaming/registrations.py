"""Streaming jobs that process trade register filings as they are published."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, lit

from firmatlas.functions.codes import pad_siren, pad_siret, extract_siren
from firmatlas.operators.collapse import first_non_null
from firmatlas.operators.skew import join_lookup
from firmatlas.plans.conforming import conform_filings
from firmatlas.sources.commits import StepLog
from firmatlas.sources.storage import (
    materialize_with_count,
    materialize_lazily,
    resolve_output_dir,
)
from firmatlas.sources.tables import read_table, read_tables
from firmatlas.streaming.feeds import (
    ParquetFeed,
    backfill,
    process_available_batches,
    upsert_streaming_aggregate,
)

MERGED_FIELDS = (
    "company_name",
    "city",
    "registration_date",
    "radiation_date",
    "status",
)


def merge_filings(feed: ParquetFeed, folder: str) -> DataFrame:
    """Upsert one record per site, taking each field from the earliest filing where it is not null.

    The state tracks the ``row_no`` of each value, so an earlier filing takes precedence even if it arrives late.
    """
    filings = conform_filings(feed.stream())
    merged_filings = filings.groupBy("siret").agg(
        count("*").alias("filings"), *map(first_non_null, MERGED_FIELDS)
    )
    return upsert_streaming_aggregate(merged_filings, ["siret"], folder)


def announce_new_sites(
    feed: ParquetFeed, folder: str, establishments: DataFrame, legal_units: DataFrame
) -> DataFrame:
    """Append each filed site missing from ``establishments`` to an output table exactly once, and return that table.

    The streaming state tracks the sites already seen, so a micro-batch never reads earlier output.
    The distinct keys of the reference tables are computed once per run.
    """
    new_sites_log = StepLog(feed.spark, f"{folder}/announcements")
    get_reference_sirets = materialize_lazily(
        establishments.select(pad_siret("siret").alias("siret")).distinct()
    )
    get_reference_sirens = materialize_lazily(
        legal_units.select(pad_siren("siren").alias("siren")).distinct()
    )

    def append_new_sites(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its size is known: a small batch then filters the reference keys without a shuffle.
        candidates, row_count = materialize_with_count(
            batch_df.filter("is_new").select(
                "siret", extract_siren("siret").alias("siren")
            )
        )
        if not row_count:
            return
        known_sites = get_reference_sirets().join(candidates, "siret", "left_semi")
        known_companies = get_reference_sirens().join(
            candidates.select("siren").distinct(), "siren", "left_semi"
        )
        flagged_sites = join_lookup(
            candidates, known_companies.withColumn("known", lit(True)), "siren"
        )
        new_sites = flagged_sites.join(known_sites, "siret", "left_anti")
        new_sites_log.append(
            new_sites.selectExpr("siret", "known IS NOT NULL AS known_company"),
            batch_id,
        )

    # In a stream, current_timestamp() is the micro-batch timestamp, even on replay. Unlike dropDuplicates,
    # an aggregation partially aggregates a hot key (a site with very many filings) before the shuffle.
    site_events = conform_filings(feed.stream()).select(
        "siret", current_timestamp().alias("step_time")
    )
    sites = site_events.groupBy("siret").agg(
        (F.min("step_time") == F.max("step_time")).alias("is_new")
    )
    process_available_batches(sites, folder, append_new_sites, "update")
    return new_sites_log.read("siret string, known_company boolean")


def stream_merge_registrations(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the filings into one merged record per site, regardless of arrival order."""
    registrations = read_table(spark, tables_dir, "registrations")
    return backfill(
        registrations,
        "row_no",
        f"{resolve_output_dir(spark, out_dir)}/merged_registrations",
        merge_filings,
    )


def stream_new_registrations(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the filings and emit the sites missing from the establishments table as new leads."""
    registrations, establishments, legal_units = read_tables(
        spark, tables_dir, "registrations", "establishments", "legal_units"
    )
    job = partial(
        announce_new_sites, establishments=establishments, legal_units=legal_units
    )
    identifiers = registrations.select("row_no", "siren", "nic")
    return backfill(
        identifiers,
        "row_no",
        f"{resolve_output_dir(spark, out_dir)}/new_registrations",
        job,
    )
