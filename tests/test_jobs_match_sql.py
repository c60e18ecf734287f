"""Check that each job with a SQL equivalent returns the same schema and rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firmatlas.plans import (
    certificates,
    certificates_sql,
    conforming,
    conforming_sql,
    consolidation,
    consolidation_sql,
    endpoints,
    endpoints_sql,
    enriched_leads,
    enriched_leads_sql,
    enrichment,
    enrichment_sql,
    filings,
    filings_sql,
    geography,
    geography_sql,
    key_batches,
    key_batches_sql,
    leads,
    leads_sql,
    maintenance,
    maintenance_sql,
    market,
    market_sql,
    networks,
    networks_sql,
    payloads,
    payloads_sql,
    profiles,
    profiles_sql,
    progress,
    progress_sql,
    reconciliation,
    reconciliation_sql,
    stored_leads,
    stored_leads_sql,
)
from firmatlas.session import temporary_settings
from firmatlas.streaming import (
    key_files,
    registrations,
    registrations_sql,
    request_log,
    request_log_sql,
)
from tests.helpers import LARGE_DATA_SETTINGS, assert_matches_sql, sample_tables_dir

SQL_BY_JOB = {
    leads.build_leads: leads_sql.LEADS_SQL,
    leads.label_leads: leads_sql.LABELLED_LEADS_SQL,
    leads.top_industries: leads_sql.TOP_INDUSTRIES_SQL,
    leads.distinct_industry_labels: leads_sql.INDUSTRY_LABELS_SQL,
    leads.distinct_non_null_counts: leads_sql.FILLED_COUNTS_SQL,
    leads.publish_leads_by_department: leads_sql.DEPARTMENT_MANIFEST_SQL,
    conforming.build_registrations: conforming_sql.REGISTRATION_RECORDS_SQL,
    conforming.build_certifications: conforming_sql.CERTIFICATION_RECORDS_SQL,
    conforming.build_stock: conforming_sql.STOCK_RECORDS_SQL,
    conforming.conform_leads: conforming_sql.LEAD_RECORDS_SQL,
    conforming.build_postal_lookup: conforming_sql.POSTAL_LOOKUP_SQL,
    conforming.build_industry_lookup: conforming_sql.INDUSTRY_LOOKUP_SQL,
    consolidation.build_consolidated: consolidation_sql.CONSOLIDATED_SQL,
    consolidation.export_consolidated_csv: consolidation_sql.CONSOLIDATED_SIZE_SQL,
    profiles.profile_consolidated: profiles_sql.CONSOLIDATED_PROFILE_SQL,
    profiles.null_profile: profiles_sql.EMPTIEST_COLUMNS_SQL,
    profiles.preview_consolidated: profiles_sql.FIRST_RECORDS_SQL,
    profiles.value_frequencies: profiles_sql.CITY_FREQUENCIES_SQL,
    profiles.coverage_summary: profiles_sql.COVERAGE_SUMMARY_SQL,
    profiles.duplicate_keys: profiles_sql.REPEATED_SIRETS_SQL,
    profiles.profile_raw_sources: profiles_sql.RAW_PROFILE_SQL,
    profiles.preview_legal_units: profiles_sql.FIRST_LEGAL_UNITS_SQL,
    profiles.top_postal_codes: profiles_sql.TOP_POSTAL_CODES_SQL,
    reconciliation.site_universe: reconciliation_sql.SITE_UNIVERSE_SQL,
    reconciliation.source_overlap: reconciliation_sql.SOURCE_OVERLAP_SQL,
    reconciliation.source_conflicts: reconciliation_sql.SOURCE_CONFLICTS_SQL,
    reconciliation.field_provenance: reconciliation_sql.FIELD_PROVENANCE_SQL,
    reconciliation.collapse_conflicts: reconciliation_sql.COLLAPSE_CONFLICTS_SQL,
    reconciliation.unmatched_references: reconciliation_sql.UNMATCHED_REFERENCES_SQL,
    reconciliation.quarantine_establishments: reconciliation_sql.REJECTED_ESTABLISHMENTS_SQL,
    filings.registration_flows: filings_sql.REGISTRATION_FLOWS_SQL,
    key_batches.export_key_batches: key_batches_sql.EXPORTED_KEYS_SQL,
    key_batches.audit_key_batches: key_batches_sql.BATCH_AUDIT_SQL,
    key_batches.sample_keys: key_batches_sql.SAMPLE_KEYS_SQL,
    enrichment.enrich_keys: enrichment_sql.KEY_RESULTS_SQL,
    enrichment.enrich_key_batches: enrichment_sql.LINE_RESULTS_SQL,
    enrichment.resume_enrichment: enrichment_sql.RESUMED_RUNS_SQL,
    enrichment.run_leads_export_enrich: enrichment_sql.EXPORTED_KEY_RESULTS_SQL,
    progress.batch_progress: progress_sql.BATCH_PROGRESS_SQL,
    progress.pending_keys: progress_sql.PENDING_KEYS_SQL,
    progress.assign_retry_chunks: progress_sql.RETRY_CHUNKS_SQL,
    endpoints.render_request_urls: endpoints_sql.REQUEST_URLS_SQL,
    endpoints.classify_fetches: endpoints_sql.FETCH_OUTCOMES_SQL,
    endpoints.validate_responses: endpoints_sql.RESPONSE_VERDICTS_SQL,
    endpoints.availability_report: endpoints_sql.AVAILABILITY_SQL,
    payloads.company_officers: payloads_sql.OFFICERS_SQL,
    payloads.company_financials: payloads_sql.FINANCIALS_SQL,
    payloads.flatten_payload_fields: payloads_sql.PAYLOAD_FIELDS_SQL,
    payloads.payload_schema_drift: payloads_sql.SCHEMA_DRIFT_SQL,
    payloads.lookup_hit_audit: payloads_sql.WRONG_HITS_SQL,
    market.top_industries_by_department: market_sql.DEPARTMENT_INDUSTRIES_SQL,
    market.lead_market_cube: market_sql.MARKET_CUBE_SQL,
    market.company_footprint: market_sql.COMPANY_FOOTPRINT_SQL,
    market.shared_addresses: market_sql.SHARED_ADDRESSES_SQL,
    market.stratified_lead_sample: market_sql.STRATIFIED_SAMPLE_SQL,
    geography.nearest_competitor: geography_sql.NEAREST_COMPETITOR_SQL,
    certificates.certified_leads: certificates_sql.CERTIFIED_LEADS_SQL,
    certificates.certification_penetration: certificates_sql.PENETRATION_SQL,
    certificates.certified_periods: certificates_sql.CERTIFIED_PERIODS_SQL,
    certificates.certified_sites_by_month: certificates_sql.CERTIFIED_BY_MONTH_SQL,
    certificates.match_unkeyed_certifications: certificates_sql.UNKEYED_MATCHES_SQL,
    networks.ultimate_parent: networks_sql.ULTIMATE_PARENT_SQL,
    maintenance.upsert_establishments: maintenance_sql.LATEST_ESTABLISHMENTS_SQL,
    maintenance.upsert_lookup_results: maintenance_sql.BEST_LOOKUP_RESULTS_SQL,
    maintenance.establishment_history: maintenance_sql.SITE_VERSIONS_SQL,
    maintenance.refresh_leads: maintenance_sql.LEAD_CHANGES_SQL,
    maintenance.refresh_consolidated: maintenance_sql.CONSOLIDATED_CHANGES_SQL,
    maintenance.erase_non_public: maintenance_sql.DELETIONS_SQL,
    key_files.stream_enrich_key_files: enrichment_sql.LINE_STATUSES_SQL,
    registrations.stream_merge_registrations: registrations_sql.MERGED_FILINGS_SQL,
    registrations.stream_new_registrations: registrations_sql.NEW_SITES_SQL,
    request_log.stream_lookup_health: request_log_sql.LOOKUP_HEALTH_SQL,
    request_log.stream_rate_limit_breaches: request_log_sql.RATE_LIMIT_BREACHES_SQL,
    request_log.stream_lookup_runs: request_log_sql.LOOKUP_RUNS_SQL,
    request_log.stream_retry_matches: request_log_sql.RETRY_MATCHES_SQL,
    enriched_leads.build_enriched_leads: enriched_leads_sql.ENRICHED_LEADS_SQL,
    stored_leads.consolidate_stored_leads: stored_leads_sql.MERGED_WITH_STORED_LEADS_SQL,
    stored_leads.export_stored_lead_keys: stored_leads_sql.STORED_LEAD_KEYS_SQL,
    stored_leads.screen_stored_leads: stored_leads_sql.LEAD_VERDICTS_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_tables, empty_tables):
    """Yield a future per selected test. Comparisons run concurrently because each leaves most cores idle."""
    table_dirs = {
        "sample": sample_tables_dir("sf0.01"),
        "odd": odd_tables,
        "empty": empty_tables,
    }

    def compare(job, tables):
        session = spark.newSession()
        with temporary_settings(
            session, LARGE_DATA_SETTINGS if tables == "odd" else {}
        ):
            assert_matches_sql(
                job(session, table_dirs[tables]), table_dirs[tables], SQL_BY_JOB[job]
            )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(request, comparisons, job, tables):
    comparisons[request.node.name].result()
