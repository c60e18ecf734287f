"""Small test cases with hand-computed expected results. All companies and search results are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from firmatlas.plans import (
    endpoints,
    enriched_leads,
    key_batches,
    maintenance,
    payloads,
    reconciliation,
    stored_leads,
)
from firmatlas.sources.commits import KeyedTable
from firmatlas.sources.tables import Site, Unit, read_table
from tests.helpers import assert_same_rows, read_report, read_output_text, write_tables

ACTIVE_SITE = {Site.DIFFUSION: "O", Site.STATE: "A"}
ACTIVE_UNIT = {Unit.DIFFUSION: "O", Unit.STATE: "A"}


def january_day(day):
    return datetime(2026, 1, day)


def siret(number):
    return f"{number:014d}"


def search(attempt_id, result, queried_siret="", status=200):
    request = {
        "attempt_id": attempt_id,
        "requested_at": january_day(attempt_id),
        "endpoint": "search",
        "queried_siret": queried_siret,
    }
    return {**request, "status_code": status, "body": json.dumps({"results": [result]})}


def test_financials_use_latest_search_and_latest_valid_year(spark, tmp_path):
    responses = [
        search(1, {"siren": "a", "finances": {"2030": {"ca": 1}}}),
        search(
            2,
            {
                "siren": "a",
                "finances": {
                    "2022": {"ca": 80},
                    "2023": {"ca": 100, "resultat_net": -5},
                    "2024": {},
                },
            },
        ),
        search(
            3,
            {
                "siren": "b",
                "finances": {
                    "2020": {"ca": 10},
                    "2022": {"ca": 20, "resultat_net": "3"},
                },
            },
        ),
        search(4, {"siren": "c", "finances": {"2021": {"ca": 0}, "2022": {"ca": 7}}}),
        search(5, {"siren": "d", "finances": {"22": {"ca": 7}, "2022": {"ca": "7"}}}),
    ]
    expected = [
        ("a", 2023, 100, -5, 0.25),
        ("b", 2022, 20, None, None),
        ("c", 2022, 7, None, None),
    ]
    assert_same_rows(
        payloads.company_financials(spark, write_tables(tmp_path, responses=responses)),
        expected,
    )


def test_provenance_counts_empty_values_that_mask_non_empty_values(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        registrations=[
            {"siren": "0", "nic": "1", "denomination": "", "code_postal": "1000"}
        ],
        certifications=[
            {"siret": "1", "nom_entreprise": "REAL"},
            {"siret": "2", "nom_entreprise": ""},
        ],
        postal_a=[{"code_postal": "01000", "nom_de_la_commune": "BOURG"}],
    )
    provenance_df = reconciliation.field_provenance(spark, tables_dir).filter(
        "field_name IN ('company_name', 'city')"
    )
    expected_name_rows = [
        ("company_name", "registrations", 1, 1),
        ("company_name", "certifications", 1, 0),
    ]
    assert_same_rows(
        provenance_df,
        [*expected_name_rows, ("city", "postal", 1, 0), ("city", "none", 1, 0)],
    )


def test_audit_compares_each_key_with_previous_valid_key(spark, tmp_path):
    files = {
        "b": [siret(3), siret(9)],
        "a": [siret(5), " ", "12", f" {siret(3)}", siret(3)],
        "c": ["x"],
    }
    lines = [
        {"file_name": name, "line_text": text} for name in files for text in files[name]
    ]
    expected = [
        ("a", 5, 1, 1, 1, 1, siret(3), siret(5)),
        ("b", 2, 0, 0, 1, 0, siret(3), siret(9)),
    ]
    audit_df = key_batches.audit_key_batches(
        spark, write_tables(tmp_path, key_lines=lines)
    )
    assert_same_rows(audit_df, [*expected, ("c", 1, 0, 1, 0, 0, None, None)])


def test_history_starts_new_version_only_when_tracked_column_changes(spark, tmp_path):
    states = [
        (january_day(4), "A"),
        (january_day(1), "A"),
        (january_day(2), "A"),
        (january_day(3), "A"),
        (january_day(3), None),
        (None, "F"),
    ]
    rows = [
        {"siret": "7", Site.PROCESSED_AT: processed_at, Site.STATE: state}
        for processed_at, state in states
    ]
    history_df = maintenance.establishment_history(
        spark, write_tables(tmp_path, establishments=rows)
    )
    expected = [
        (1, "A", january_day(1), january_day(3)),
        (2, None, january_day(3), january_day(4)),
        (3, "A", january_day(4), None),
    ]
    assert_same_rows(
        history_df.select("version_no", "admin_state", "valid_from", "valid_to"),
        expected,
    )


def test_renders_urls_for_large_endpoint_catalogue(spark, tmp_path):
    catalogue = [
        {"endpoint": str(n), "url_template": f"{n}/{{siren}}"} for n in range(1001)
    ]
    tables_dir = write_tables(
        tmp_path, endpoints=catalogue, key_lines=[{"line_text": "123 456 789 00011"}]
    )
    urls_df = endpoints.render_request_urls(spark, tables_dir).select("url")
    assert_same_rows(urls_df, [(f"{n}/123456789",) for n in range(1001)])


def test_lead_retains_success_status_after_later_failure(spark, tmp_path):
    matching_company = {
        "siren": "0" * 9,
        "nom_complet": "OWN",
        "siege": {"siret": siret(1)},
        "dirigeants": [{}, None],
    }
    responses = [
        search(
            1,
            {**matching_company, "finances": {"2021": {"ca": 5}, "2022": {"ca": None}}},
            siret(1),
        ),
        search(2, {}, siret(1), status=500),
        search(3, {"dirigeants": "none"}, siret(2)),
        search(4, matching_company, siret(3), status=404),
        search(5, matching_company, siret(4), status=429),
    ]
    sites = [
        {**ACTIVE_SITE, "siret": str(number), "siren": "0"} for number in (1, 2, 3, 4)
    ]
    units = [{**ACTIVE_UNIT, "siren": "0"}]
    tables_dir = write_tables(
        tmp_path, establishments=sites, legal_units=units, responses=responses
    )
    expected = [
        (siret(1), "success", january_day(1), True, "OWN", True, 2, 2021, 5),
        (siret(2), "success", january_day(3), False, *[None] * 5),
        (siret(3), "no_data", january_day(4), *[None] * 6),
        (siret(4), "pending", *[None] * 7),
    ]
    assert_same_rows(
        enriched_leads.build_enriched_leads(spark, tables_dir).drop("company_name"),
        expected,
    )


def test_screening_uses_latest_version_of_each_site(spark, tmp_path, out_dir):
    sites = [
        {**ACTIVE_SITE, "siret": "1", "siren": "01"},
        {
            "siret": "2",
            "siren": "1",
            Site.DIFFUSION: "P",
            Site.PROCESSED_AT: january_day(2),
        },
        {**ACTIVE_SITE, "siret": "02", "siren": "1", Site.PROCESSED_AT: january_day(1)},
        {"siret": "3", "siren": "1", Site.DIFFUSION: "O"},
        {**ACTIVE_SITE, "siret": "4"},
        {**ACTIVE_SITE, "siret": "0", "siren": "1"},
    ]
    expected = [
        ("001", "keep", 1),
        ("2", "not_public", 2),
        ("3", "not_active", 4),
        ("4", "no_live_company", 5),
    ]
    expected += [
        (" 1", "unknown_site", None),
        ("", "missing_siret", None),
        (None, "missing_siret", None),
    ]
    leads = [{"siret": key} for key, *_ in expected]
    units = [{**ACTIVE_UNIT, "siren": "1"}, ACTIVE_UNIT]
    tables_dir = write_tables(
        tmp_path, stored_leads=leads, establishments=sites, legal_units=units
    )

    assert_same_rows(
        stored_leads.screen_stored_leads(spark, tables_dir, out_dir).drop("row_no"),
        expected,
    )
    valid_df, rejected_df = (
        spark.read.parquet(f"{out_dir}/{name}_leads.parquet")
        for name in ("kept", "set_aside")
    )
    assert valid_df.count() == 1
    assert_same_rows(
        valid_df.union(rejected_df.drop("verdict")),
        read_table(spark, tables_dir, "stored_leads"),
    )


def test_key_export_from_keyed_table_overwrites_previous_export(
    spark, tmp_path, out_dir
):
    tables_dir = write_tables(
        tmp_path,
        stored_leads=[
            {"siret": key} for key in ("3", "x", "2 1", "03", None, "1" * 15)
        ],
    )
    first_file, second_file = (f"siret_batch_0000{number}.txt" for number in (1, 2))
    exported_df = stored_leads.export_stored_lead_keys(
        spark, tables_dir, out_dir, batch_size=2
    )
    assert_same_rows(
        exported_df,
        [
            (siret(0), first_file, 1),
            (siret(3), first_file, 2),
            (siret(21), second_file, 1),
        ],
    )

    table = KeyedTable(spark, str(tmp_path / "current_leads"), "siret")
    table.commit(spark.range(6).selectExpr("string(id) AS siret"))
    table.replace(spark.sql("SELECT '0' AS siret"), table.read().limit(0))
    stored_leads.export_stored_lead_keys(spark, tables_dir, out_dir, table.path)
    [batch_dir] = Path(out_dir, "key_batches").glob("batch_id=*")
    assert read_output_text(batch_dir) == "".join(
        f"{siret(number)}\n" for number in range(1, 6)
    )
    assert read_report(out_dir, "key_batches") == {"keys": 5, "batches": 1}
    with pytest.raises(FileNotFoundError, match="absent"):
        stored_leads.export_stored_lead_keys(
            spark, tables_dir, out_dir, str(tmp_path / "absent")
        )
