"""Registry of jobs that run on a tables directory. Each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from firmatlas.models import industry, site_matching, site_scores, territories
from firmatlas.plans import (
    certificates,
    conforming,
    consolidation,
    endpoints,
    enriched_leads,
    enrichment,
    estimates,
    filings,
    geography,
    key_batches,
    key_folder,
    leads,
    maintenance,
    market,
    networks,
    payloads,
    profiles,
    progress,
    reconciliation,
    stored_leads,
)
from firmatlas.streaming import key_files, registrations, request_log

JOBS = (
    leads.build_leads,
    leads.label_leads,
    leads.top_industries,
    leads.distinct_industry_labels,
    leads.distinct_non_null_counts,
    leads.publish_leads_by_department,
    conforming.build_registrations,
    conforming.build_certifications,
    conforming.build_stock,
    conforming.conform_leads,
    conforming.build_postal_lookup,
    conforming.build_industry_lookup,
    consolidation.build_consolidated,
    consolidation.export_consolidated_csv,
    profiles.profile_consolidated,
    profiles.null_profile,
    profiles.preview_consolidated,
    profiles.value_frequencies,
    profiles.coverage_summary,
    profiles.duplicate_keys,
    profiles.profile_raw_sources,
    profiles.preview_legal_units,
    profiles.top_postal_codes,
    reconciliation.site_universe,
    reconciliation.source_overlap,
    reconciliation.source_conflicts,
    reconciliation.field_provenance,
    reconciliation.collapse_conflicts,
    reconciliation.unmatched_references,
    reconciliation.quarantine_establishments,
    filings.scan_delimited,
    filings.validate_delimited_files,
    filings.registration_flows,
    key_batches.export_key_batches,
    key_batches.audit_key_batches,
    key_batches.sample_keys,
    enrichment.enrich_keys,
    enrichment.lookup_keys_remote,
    enrichment.enrich_key_batches,
    enrichment.merge_batch_results,
    enrichment.resume_enrichment,
    enrichment.run_leads_export_enrich,
    enriched_leads.build_enriched_leads,
    key_folder.enrich_key_folder,
    key_folder.key_folder_progress,
    stored_leads.consolidate_stored_leads,
    stored_leads.export_stored_lead_keys,
    stored_leads.screen_stored_leads,
    progress.batch_progress,
    progress.pending_keys,
    progress.assign_retry_chunks,
    endpoints.render_request_urls,
    endpoints.classify_fetches,
    endpoints.validate_responses,
    endpoints.availability_report,
    payloads.company_officers,
    payloads.company_financials,
    payloads.flatten_payload_fields,
    payloads.payload_schema_drift,
    payloads.lookup_hit_audit,
    market.top_industries_by_department,
    market.lead_market_cube,
    market.company_footprint,
    market.shared_addresses,
    market.stratified_lead_sample,
    geography.nearest_competitor,
    geography.business_zones,
    certificates.certified_leads,
    certificates.certification_penetration,
    certificates.certified_periods,
    certificates.certified_sites_by_month,
    certificates.match_unkeyed_certifications,
    networks.company_groups,
    networks.ultimate_parent,
    networks.contact_clusters,
    maintenance.upsert_establishments,
    maintenance.upsert_lookup_results,
    maintenance.establishment_history,
    maintenance.refresh_leads,
    maintenance.refresh_consolidated,
    maintenance.erase_non_public,
    estimates.approx_coverage,
    estimates.approx_source_overlap,
    estimates.approx_frequent_values,
    estimates.approx_key_ranges,
    estimates.approx_company_age_quantiles,
    key_files.stream_enrich_key_files,
    registrations.stream_merge_registrations,
    registrations.stream_new_registrations,
    request_log.stream_lookup_health,
    request_log.stream_rate_limit_breaches,
    request_log.stream_lookup_runs,
    request_log.stream_retry_matches,
    industry.predict_industry,
    site_scores.predict_site_closure,
    site_scores.certification_propensity,
    territories.sales_territories,
    site_matching.learned_site_matching,
)
