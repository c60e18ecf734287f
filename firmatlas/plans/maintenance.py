"""Incrementally update stored tables as new batches arrive, without a full rebuild.

The tables are `KeyedTable`s: a small update writes only the affected rows, and commits are atomic, so an
interrupted write leaves the table unchanged. Only the table used by `erase_non_public` is unversioned.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, struct

from firmatlas.functions.codes import pad_siren, pad_siret
from firmatlas.operators.collapse import first_row_by_key, last_row_by_key
from firmatlas.operators.conform import filter_nonempty_key, rename_columns
from firmatlas.operators.deliveries import split_into_batches
from firmatlas.operators.lookups import filter_completed_searches
from firmatlas.operators.merge import diff_snapshots, upsert
from firmatlas.operators.ordering import along_groups
from firmatlas.operators.skew import detect_hot_key_hashes, join_lookup
from firmatlas.plans import conforming
from firmatlas.plans.consolidation import (
    INDUSTRY_LABELS,
    ConsolidationSources,
    consolidate,
    read_sources,
    resolve_records,
)
from firmatlas.plans.enrichment import SUCCESS, extract_first_result
from firmatlas.plans.leads import build_lead_table
from firmatlas.plans.sites import NOT_PUBLISHABLE, filter_live_sites, filter_live_units
from firmatlas.sources.commits import KeyedTable, StepLog
from firmatlas.sources.sinks import materialize_if_absent, sink_parquet
from firmatlas.sources.storage import (
    is_complete,
    materialize,
    materialize_with_count,
    scratch_folder,
    scratch_scope,
    resolve_output_dir,
)
from firmatlas.sources.tables import Site, Unit, read_table, read_tables

# Site columns tracked for change history, mapped to their output names.
TRACKED_COLUMNS = {
    Site.DIFFUSION: "diffusion",
    Site.STATE: "admin_state",
    Site.INDUSTRY: "industry_code",
    Site.POSTAL_CODE: "postal_code",
}

SEARCH_PRIORITY_ORDER = ["succeeded", "requested_at", "attempt_id"]
_SITE_VERSION_ORDER = [Site.PROCESSED_AT, "row_no"]


def get_latest_sites(establishments: DataFrame) -> DataFrame:
    """Return the latest row per padded ``siret``, the batch equivalent of `merge_establishments`."""
    return last_row_by_key(
        _normalize_site_keys(establishments), ["siret"], _SITE_VERSION_ORDER
    )


def merge_establishments(table: KeyedTable, delivery: DataFrame) -> None:
    """Upsert establishments, keeping the latest row per site and ignoring late-arriving older rows."""
    upsert(table, _normalize_site_keys(delivery), _SITE_VERSION_ORDER)


def upsert_establishments(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert establishments in batches into a stored table of each site's latest version."""
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/current_establishments", "siret"
    )
    for delivery in split_into_batches(
        read_table(spark, tables_dir, "establishments"), "row_no", deliveries
    ):
        merge_establishments(table, delivery)
    table.drop_superseded()
    column_mapping = {
        "siret": "siret",
        "row_no": "row_no",
        **TRACKED_COLUMNS,
        Site.PROCESSED_AT: "processed_at",
    }
    return rename_columns(table.read(), column_mapping)


def merge_lookup_results(table: KeyedTable, responses: DataFrame) -> None:
    """Upsert logged searches, keeping each key's latest success, or its latest failure if none succeeded."""
    searches = filter_completed_searches(responses).select(
        "queried_siret", "attempt_id", "requested_at", "status_code", "body"
    )
    results = extract_first_result(
        searches, keep_errors=False, text_fields=["nom_complet"]
    )
    updates = results.drop("result_json").withColumn(
        "succeeded", col("api_status") == SUCCESS
    )
    upsert(table, materialize(updates), SEARCH_PRIORITY_ORDER)


def upsert_lookup_results(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert the request log in batches into a stored table of each key's best result."""
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/best_lookup_results",
        "queried_siret",
    )
    for delivery in split_into_batches(
        read_table(spark, tables_dir, "responses"), "attempt_id", deliveries
    ):
        merge_lookup_results(table, delivery)
    table.drop_superseded()
    return table.read().drop("succeeded")


def build_site_history(establishments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per site and period of unchanged tracked values."""
    tracked = struct(
        *[col(column).alias(name) for column, name in TRACKED_COLUMNS.items()]
    )
    timestamped = _normalize_site_keys(establishments).filter(
        isnotnull(Site.PROCESSED_AT)
    )
    rows = timestamped.select(
        "siret",
        col(Site.PROCESSED_AT).alias("valid_from"),
        "row_no",
        tracked.alias("tracked"),
    )
    states = last_row_by_key(rows, ["siret", "valid_from"], ["row_no"]).drop("row_no")

    has_hot_key = bool(detect_hot_key_hashes(rows, ["siret"]))
    apply_site_window = partial(
        along_groups, keys=["siret"], order=["valid_from"], has_hot_group=has_hot_key
    )
    changes = (
        apply_site_window(states, previous={"before": "tracked"})
        .filter("NOT tracked <=> before")
        .drop("before")
    )
    versions = apply_site_window(
        changes, position="version_no", following={"valid_to": "valid_from"}
    )
    return versions.selectExpr(
        "siret", "int(version_no) AS version_no", "tracked.*", "valid_from", "valid_to"
    )


def establishment_history(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each site's status, industry and postal code history, with each version's validity period."""
    history = build_site_history(read_table(spark, tables_dir, "establishments"))
    return sink_parquet(
        history, f"{resolve_output_dir(spark, out_dir)}/establishment_history.parquet"
    )


def current_leads(establishments: DataFrame, legal_units: DataFrame) -> DataFrame:
    """Build at most one lead per raw SIRET from the site's latest row and its company's first live row."""
    latest = last_row_by_key(
        establishments.filter("siret IS NOT NULL"), ["siret"], _SITE_VERSION_ORDER
    )
    return build_lead_table(
        materialize(filter_live_sites(latest)),
        first_row_by_key(filter_live_units(legal_units), ["siren"]),
    )


def apply_amendments(
    table: KeyedTable, amendments: DataFrame, legal_units: DataFrame
) -> DataFrame:
    """Apply amended site rows to a stored lead table and return the `diff_snapshots` changes.

    The amendments must be newer than all source rows already reflected in the table.
    """
    amended_keys = materialize(amendments.select("siret").distinct())
    old_leads = table.read().join(amended_keys, "siret", "left_semi")
    changes, change_count = materialize_with_count(
        diff_snapshots(old_leads, current_leads(amendments, legal_units), "siret")
    )
    if change_count:
        table.replace(
            changes.select("siret"), changes.filter("new IS NOT NULL").select("new.*")
        )
    return changes


def refresh_leads(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    since: str = "2026-01-01",
) -> DataFrame:
    """Apply amendments processed on or after ``since`` to the stored leads and return the changed leads.

    If the lead table does not exist, it is first initialized from the earlier and undated rows.
    """
    establishments, legal_units = read_tables(
        spark, tables_dir, "establishments", "legal_units"
    )
    is_amendment = col(Site.PROCESSED_AT) >= lit(since).cast("timestamp_ntz")
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/current_leads", "siret"
    )
    if not table.exists():
        table.commit(
            current_leads(
                establishments.filter(~is_amendment | isnull(Site.PROCESSED_AT)),
                legal_units,
            )
        )
    changes = apply_amendments(table, establishments.filter(is_amendment), legal_units)
    return changes.withColumn("lead", coalesce("new", "old")).select(
        "siret", "change_type", "lead.company_name", "lead.address"
    )


def apply_filings(
    table: KeyedTable, delivery: DataFrame, sources: ConsolidationSources
) -> DataFrame:
    """Merge new filings into a stored consolidated table and return the `diff_snapshots` changes.

    Only sites present in ``delivery`` are recomputed. Their filings are re-read from both ``delivery``
    and ``sources.registrations``, because a new row may sort before one already merged. Columns from
    the other sources are reused from the stored record, so the stock tables are never scanned.
    """
    stored = table.read()
    affected_keys = materialize(
        conforming.conform_filings(delivery).select("siret").distinct()
    )
    old_records = materialize(
        stored.join(affected_keys, "siret", "left_semi")
        .drop(*INDUSTRY_LABELS)
        .distinct()
    )

    all_filings = sources.registrations.unionByName(delivery)
    filings = conforming.build_registration_records(all_filings).join(
        affected_keys, "siret", "left_semi"
    )
    other_sources = old_records.select(
        "siret",
        *conforming.CERTIFICATION_SPEC,
        *conforming.STOCK_SPEC,
        *conforming.LEAD_SPEC,
    )
    new_records = materialize(
        resolve_records(filings.join(other_sources, "siret", "left"), sources)
    )

    # Diff without industry labels: a site's records differ only in those, and they derive from its industry code.
    changes, change_count = materialize_with_count(
        diff_snapshots(
            old_records, new_records.drop(*INDUSTRY_LABELS).distinct(), "siret"
        )
    )
    if change_count:
        table.replace(affected_keys, new_records)
    return changes


def refresh_consolidated(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    month: str = "2025-12",
) -> DataFrame:
    """Merge one month's filings into the stored consolidated table and return the changed sites.

    If the table does not exist, it is first initialized from all input except that month's filings.
    """
    sources = read_sources(spark, tables_dir)
    in_month = col("date_immatriculation").startswith(month)
    base_sources = replace(
        sources,
        registrations=sources.registrations.filter(
            ~in_month | isnull("date_immatriculation")
        ),
    )
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/current_consolidated", "siret"
    )
    if not table.exists():
        table.commit(consolidate(base_sources))
    changes = apply_filings(table, sources.registrations.filter(in_month), base_sources)
    new_values = [
        f"new.{name}"
        for name in ("company_name", "industry_code", "postal_code", "city")
    ]
    return changes.select("siret", "change_type", *new_values)


def find_unpublishable_records(
    consolidated: DataFrame, establishments: DataFrame, legal_units: DataFrame
) -> DataFrame:
    """Return the unpublishable sites in a consolidated table, with the ``reason`` and row count for each."""
    sites = establishments.filter(col(Site.DIFFUSION) == NOT_PUBLISHABLE)
    sites = sites.select(
        pad_siret("siret").alias("siret"), lit("site").alias("as_site")
    ).distinct()
    companies = legal_units.filter(col(Unit.DIFFUSION) == NOT_PUBLISHABLE)
    companies = companies.select(
        pad_siren("siren").alias("siren"), lit("company").alias("as_company")
    ).distinct()

    flagged = join_lookup(
        consolidated.select("siret", "siren"), companies, "siren"
    ).join(sites, "siret", "left")
    unpublishable = flagged.selectExpr(
        "siret", "coalesce(as_site, as_company) AS reason"
    ).filter("reason IS NOT NULL")
    return unpublishable.groupBy("siret", "reason").agg(
        count("*").alias("rows_deleted")
    )


def erase_non_public(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hard-delete unpublishable records from the public consolidated table and return the deleted sites.

    Old versions would retain deleted data, so the table is unversioned and overwritten in place.
    Deletions are logged before the write. If an interrupted run leaves the table incomplete, the next
    run rebuilds it, excluding the logged sites.

    Spark cannot overwrite a table it is reading, so the remaining rows of an existing table are staged
    in scratch storage first. A new table is already built in scratch storage and needs no extra copy.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    path = f"{out_dir}/public_consolidated"
    deletion_log = StepLog(spark, f"{out_dir}/deletion_log")
    sources = read_sources(spark, tables_dir)
    is_new = not is_complete(spark, path)
    with scratch_scope():
        stored = materialize_if_absent(
            spark,
            scratch_folder(spark) if is_new else path,
            lambda: consolidate(sources).join(
                deletion_log.read("siret string"), "siret", "left_anti"
            ),
        )
        deletions, deletion_count = materialize_with_count(
            find_unpublishable_records(
                stored, sources.establishments, sources.legal_units
            )
        )
        step_no = deletion_log.next_number()
        if deletion_count:
            deletion_log.append(deletions, step_no)
        if deletion_count or is_new:
            remaining = stored.join(deletions, "siret", "left_anti")
            sink_parquet(remaining if is_new else materialize(remaining), path)
    return deletion_log.read(deletions.schema, [step_no] if deletion_count else [])


def _normalize_site_keys(establishments: DataFrame) -> DataFrame:
    return filter_nonempty_key(establishments, "siret").withColumn(
        "siret", pad_siret("siret")
    )
