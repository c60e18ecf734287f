"""End-to-end tests from source files to the consolidated table, using a small registry with hand-computed results."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmatlas import cli
from firmatlas.plans import (
    consolidation,
    ingestion,
    leads,
    profiles,
    reconciliation,
    stored_leads,
)
from firmatlas.plans.consolidation_sql import CONSOLIDATED_SIZE_SQL, CONSOLIDATED_SQL
from firmatlas.sources.tables import FILING_HEADERS, Site, Unit, read_table
from tests.helpers import (
    assert_same_rows,
    read_report,
    fetch_sql_rows,
    read_output_text,
    write_tables,
)


def make_legal_unit(number, diffusion="O", denomination=None, last=None, first=None):
    name_fields = {
        Unit.DENOMINATION: denomination,
        Unit.LAST_NAME: last,
        Unit.FIRST_NAME: first,
    }
    return {
        "siren": f"{number:09d}",
        Unit.DIFFUSION: diffusion,
        Unit.STATE: "A",
        **name_fields,
    }


def make_site(siret, industry, postal_code, town, state="A", sign=None):
    site_fields = {
        Site.INDUSTRY: industry,
        Site.POSTAL_CODE: postal_code,
        Site.TOWN: town,
        Site.SIGN: sign,
    }
    return {
        "siret": siret,
        "siren": siret[:9],
        Site.DIFFUSION: "O",
        Site.STATE: state,
        **site_fields,
    }


REGISTRY = {
    "legal_units": [
        make_legal_unit(1, denomination="ALPHA"),
        make_legal_unit(2, last="MARTIN", first="LEA"),
        make_legal_unit(3),
        make_legal_unit(4, "P", "DELTA"),
    ],
    "establishments": [
        make_site("00000000100001", "62.01Z", "75001", "PARIS"),
        make_site("00000000100002", "62.01Z", "75001", "PARIS", state="F"),
        make_site("00000000200001", "43.22A", "01000", "BOURG"),
        make_site("00000000300001", "99.99Z", None, None, sign="CHEZ NOUS"),
        make_site("00000000400001", "62.01Z", "75001", None),
    ],
    "registrations": [
        {"siren": "1", "nic": "1", "ville": "Paris 1er"},
        {"siren": "1", "nic": "1", "ville": "Lyon", "denomination": "Alpha SAS"},
    ],
    "certifications": [
        {"siret": "500001", "nom_entreprise": "ECO", "code_postal": "75001"}
    ],
    "industries": [
        {"code_naf": "6201Z", "intitule_naf": "Programmation"},
        {"code_naf": "4322A", "intitule_naf": "Plomberie"},
    ],
    "postal_a": [{"code_postal": "75001", "nom_de_la_commune": "PARIS 01"}],
    "postal_b": [
        {"code_postal": "75001", "nom_de_la_commune": "PARIS", "departement": "Paris"},
        {
            "code_postal": "1000",
            "nom_de_la_commune": "BOURG EN BRESSE",
            "departement": "Ain",
        },
    ],
}


def test_builds_leads_and_consolidated_records(spark, tmp_path):
    tables_dir = write_tables(tmp_path, **REGISTRY)
    names_df = leads.build_leads(spark, tables_dir).select("company_name")
    assert_same_rows(names_df, [("ALPHA",), ("LEA MARTIN",), ("CHEZ NOUS",)])

    consolidated_df = consolidation.build_consolidated(spark, tables_dir)
    assert len(consolidated_df.columns) == 68
    assert_same_rows(
        consolidated_df.select(
            "siret",
            "company_name",
            "city",
            "postal_code",
            "industry_description",
            "department_ref",
        ),
        [
            (
                "00000000100001",
                "Alpha SAS",
                "Paris 1er",
                "75001",
                "Programmation",
                "Paris",
            ),
            ("00000000200001", "MARTIN", "BOURG", "01000", "Plomberie", "Ain"),
            ("00000000300001", "", None, None, None, None),
            ("00000000400001", None, "PARIS 01", "75001", "Programmation", "Paris"),
            ("00000000500001", "ECO", None, None, None, None),
        ],
    )


def test_consolidates_site_present_only_in_stored_leads(spark, tmp_path, out_dir):
    lead_rows = [
        {"siret": "600001", "company_name": "OLD LEAD", Site.POSTAL_CODE: "1000"}
    ]
    consolidated_df = stored_leads.consolidate_stored_leads(
        spark, write_tables(tmp_path, **REGISTRY, stored_leads=lead_rows), out_dir
    )
    leads_df = consolidated_df.filter("pros_company_name IS NOT NULL")
    expected = [("00000000600001", "000000006", "OLD LEAD", "01000", "BOURG EN BRESSE")]
    assert_same_rows(
        leads_df.select("siret", "siren", "company_name", "pros_postal_code", "city"),
        expected,
    )
    assert len(spark.read.parquet(f"{out_dir}/consolidated.parquet").columns) == 68


def test_error_lists_all_missing_inputs(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="8 input.*registrations.*legal_units.*postal_c"
    ):
        consolidation.export_consolidated_csv(spark, str(tmp_path))


def test_null_profile_reads_stored_table_and_reports_size(
    spark, tmp_path, odd_tables, out_dir
):
    consolidation.build_consolidated(spark, odd_tables, out_dir)
    assert (
        profiles.null_profile(spark, str(tmp_path / "no tables"), out_dir).count() == 20
    )
    assert [tuple(read_report(out_dir, "consolidated").values())] == fetch_sql_rows(
        odd_tables, CONSOLIDATED_SIZE_SQL
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, odd_tables, out_dir
):
    reconciliation.quarantine_establishments(spark, odd_tables, out_dir)
    accepted_df = spark.read.parquet(f"{out_dir}/accepted_establishments.parquet")
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantined_establishments.parquet")
    assert_same_rows(
        accepted_df.unionByName(quarantined_df.drop("reason")),
        read_table(spark, odd_tables, "establishments"),
    )


def test_ingests_source_files_into_tables(spark, tmp_path, out_dir):
    stock_data = {
        "siren": ["2", "1"],
        "statutDiffusionUniteLegale": ["O", "P"],
        "etatAdministratifUniteLegale": ["A", "C"],
        "denominationUniteLegale": ["B", None],
        "nomUniteLegale": [None, "ROY"],
        "prenom1UniteLegale": [None, "JO"],
        "categorieEntreprise": ["PME", None],
        "dateCreationUniteLegale": ["2020-01-31", "never"],
        "sigleUniteLegale": ["not", "wanted"],
    }
    pq.write_table(pa.table(stock_data), tmp_path / "stock.PARQUET")
    header = ";".join(FILING_HEADERS.values())
    (tmp_path / "filings.csv").write_text(
        f'{header}\n"Two\nlines";007;1\n', encoding="utf-8"
    )
    files = {
        "legal_units": "stock.PARQUET",
        "registrations": "filings.csv",
        "csv_lines": "filings.csv",
    }
    paths = {table: str(tmp_path / name) for table, name in files.items()}
    counts_df = ingestion.ingest(spark, out_dir, paths, multi_line=True)

    assert_same_rows(
        counts_df, [("legal_units", 2), ("registrations", 1), ("csv_lines", 3)]
    )
    units_df = read_table(spark, out_dir, "legal_units").selectExpr(
        "row_no", "siren", f"year({Unit.CREATED})"
    )
    assert_same_rows(units_df, [(1, "2", 2020), (2, "1", None)])
    assert read_table(spark, out_dir, "registrations").first()[:5] == (
        1,
        "Two\nlines",
        "007",
        "1",
        None,
    )


def test_ingests_table_in_place(spark, out_dir):
    path = f"{out_dir}/postal_c.parquet"
    spark.sql("SELECT '01000' AS codePostal, 'BOURG' AS nomDeLaCommune").write.parquet(
        path
    )
    ingestion.ingest(spark, out_dir, {"postal_c": path})
    assert_same_rows(spark.read.parquet(path), [(1, "01000", "BOURG")])


def test_ingestion_raises_descriptive_errors(spark, tmp_path, out_dir):
    (tmp_path / "codes.csv").write_text("Code_postal\n01000\n")
    with pytest.raises(
        ValueError, match="lacks columns of postal_b: nom_de_la_commune, departement"
    ):
        ingestion.ingest(spark, out_dir, {"postal_b": str(tmp_path / "codes.csv")})
    with pytest.raises(FileNotFoundError, match="one.csv.*two.csv"):
        ingestion.ingest(
            spark,
            out_dir,
            {
                "postal_a": str(tmp_path / "one.csv"),
                "postal_b": str(tmp_path / "two.csv"),
            },
        )
    with pytest.raises(ValueError, match="got postal_z"):
        ingestion.ingest(spark, out_dir, {"postal_z": str(tmp_path / "codes.csv")})


def test_cli_ingests_file_and_runs_job(spark, tmp_path, capsys):
    (tmp_path / "codes.csv").write_text(
        "Code_postal;Nom_de_la_commune;Departement\n01000;A;Ain\n01000;B;Ain\nNA;C;\n"
    )
    tables_dir = str(tmp_path / "tables")
    output_path = str(tmp_path / "top.csv")
    cli.main(["ingest", tables_dir, f"postal_b={tmp_path}/codes.csv"])
    cli.main(["top_postal_codes", tables_dir, "--k", "1", "--save", output_path])
    assert read_output_text(output_path) == "rank_no,code_postal,row_count\n1,01000,2\n"
    assert "01000" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="exists already"):
        cli.main(["top_postal_codes", tables_dir, "--save", tables_dir])
    with pytest.raises(SystemExit, match="not found.*establishments.*legal_units"):
        cli.main(["build_leads", tables_dir])
