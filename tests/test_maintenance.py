"""Check that incremental updates match a full rebuild despite duplicate, out-of-order or failed batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from firmatlas.operators.deliveries import split_into_batches
from firmatlas.operators.merge import upsert
from firmatlas.plans import maintenance
from firmatlas.plans.consolidation import CONSOLIDATED_COLUMNS
from firmatlas.plans.consolidation_sql import CONSOLIDATED_SQL
from firmatlas.plans.maintenance_sql import DELETIONS_SQL
from firmatlas.sources.commits import KeyedTable, StepLog
from firmatlas.sources.storage import exists
from firmatlas.sources.tables import Site, Unit, read_table, read_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_failing_df,
    get_modification_times,
    sample_tables_dir,
    write_tables,
)


@pytest.mark.parametrize(
    ("merge", "source", "key"),
    [
        (maintenance.merge_establishments, "establishments", "siret"),
        (maintenance.merge_lookup_results, "responses", "queried_siret"),
    ],
)
def test_merge_handles_out_of_order_duplicate_and_failed_batches(
    spark, odd_tables, out_dir, merge, source, key
):
    source_df = read_table(spark, odd_tables, source)
    full_table, incremental_table = (
        KeyedTable(spark, f"{out_dir}/{name}", key) for name in ("at_once", "piecemeal")
    )
    merge(full_table, source_df)

    first_batch, second_batch, third_batch = split_into_batches(
        source_df, source_df.columns[0], 3
    )
    merge(incremental_table, third_batch)
    rows_before_failure = incremental_table.read().collect()
    with pytest.raises(Exception, match="stopped"):
        merge(incremental_table, make_failing_df(first_batch))
    assert_same_rows(incremental_table.read(), rows_before_failure)
    for batch in (first_batch, second_batch, first_batch):
        merge(incremental_table, batch)
    assert_same_rows(incremental_table.read(), full_table.read())


def test_small_changes_are_stored_as_patches_until_compaction(spark, out_dir):
    table = KeyedTable(spark, out_dir, "id")
    expected = dict.fromkeys(range(100), 5)

    def upsert_rows(*rows):
        upsert(
            table,
            spark.createDataFrame(list(rows), "id bigint, version int"),
            ["version"],
        )

    def assert_table_state(versions):
        assert_same_rows(table.read(), expected.items())
        assert table.committed() == versions

    upsert_rows(*expected.items())
    upsert_rows((1, 6), (2, 4), (-1, 1), (-1, 2))
    upsert_rows((1, 7), (-1, 1))
    expected |= {1: 7, -1: 2}
    assert_table_state(versions=[1])

    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(5), make_failing_df(table.read()))
    table.replace(spark.range(2), table.read().limit(0))
    upsert_rows((0, 1))
    expected[0] = 1
    del expected[1]
    assert_table_state(versions=[1])

    upsert_rows(*[(key, 9) for key in range(50, 65)])
    expected |= dict.fromkeys(range(50, 65), 9)
    assert_table_state(versions=[1, 2])


def test_refresh_leads_matches_full_rebuild(spark, any_tables, out_dir):
    maintenance.refresh_leads(spark, any_tables, out_dir)
    rebuilt_df = maintenance.current_leads(
        *read_tables(spark, any_tables, "establishments", "legal_units")
    )
    assert_same_rows(
        KeyedTable(spark, f"{out_dir}/current_leads", "siret").read(), rebuilt_df
    )

    mtimes_before = get_modification_times(out_dir)
    assert maintenance.refresh_leads(spark, any_tables, out_dir).isEmpty()
    assert get_modification_times(out_dir) == mtimes_before


@pytest.mark.parametrize("any_tables", ["sample", "odd"], indirect=True)
def test_refresh_consolidated_matches_full_rebuild(spark, any_tables, out_dir):
    assert not maintenance.refresh_consolidated(spark, any_tables, out_dir).isEmpty()
    stored_df = KeyedTable(spark, f"{out_dir}/current_consolidated", "siret").read()
    assert_matches_sql(stored_df, any_tables, CONSOLIDATED_SQL)

    mtimes_before = get_modification_times(out_dir)
    assert maintenance.refresh_consolidated(spark, any_tables, out_dir).isEmpty()
    assert get_modification_times(out_dir) == mtimes_before


def test_erasure_removes_records_from_all_data_files(spark, out_dir):
    tables_dir = sample_tables_dir("sf0.001")
    assert not maintenance.erase_non_public(spark, tables_dir, out_dir).isEmpty()
    assert maintenance.erase_non_public(spark, tables_dir, out_dir).isEmpty()

    all_files_df = spark.read.parquet(
        f"{out_dir}/public_consolidated", recursiveFileLookup=True
    )
    assert_matches_sql(
        all_files_df,
        tables_dir,
        f"FROM ({CONSOLIDATED_SQL}) ANTI JOIN ({DELETIONS_SQL}) USING (siret)",
    )
    assert_matches_sql(
        StepLog(spark, f"{out_dir}/deletion_log").read().drop("step_no"),
        tables_dir,
        DELETIONS_SQL,
    )


def test_later_erasure_purges_all_files_and_survives_interrupted_write(
    spark, tmp_path, out_dir
):
    def run_erasure(*non_public_sirets):
        sites = [{"siret": siret, Site.DIFFUSION: "P"} for siret in non_public_sirets]
        certificates = [{"siret": siret} for siret in "123"]
        tables_dir = write_tables(
            tmp_path / "tables", certifications=certificates, establishments=sites
        )
        deleted = [
            int(row.siret)
            for row in maintenance.erase_non_public(
                spark, tables_dir, out_dir
            ).collect()
        ]
        files = Path(out_dir, "public_consolidated").rglob("*.parquet")
        return deleted, sorted(
            int(siret)
            for file in files
            for siret in pq.read_table(file)["siret"].to_pylist()
        )

    assert run_erasure() == ([], [1, 2, 3])
    Path(out_dir, "notes.txt").write_text("somebody else's")
    assert run_erasure("2") == ([2], [1, 3])
    Path(out_dir, "public_consolidated/_SUCCESS").unlink()
    assert run_erasure() == ([], [1, 3])
    assert Path(out_dir, "notes.txt").read_text() == "somebody else's"


def test_initial_erasure_writes_records_twice_and_keeps_only_public_output(
    spark, out_dir, monkeypatch
):
    written_paths = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        if spark.read.parquet(path).columns == CONSOLIDATED_COLUMNS:
            written_paths.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    assert not maintenance.erase_non_public(
        spark, sample_tables_dir("sf0.001"), out_dir
    ).isEmpty()
    assert len(written_paths) == 2
    assert [path for path in written_paths if exists(spark, path)] == [
        f"{out_dir}/public_consolidated"
    ]


def test_erasure_handles_null_short_and_duplicate_identifiers(
    spark, tmp_path, out_dir, as_if_large
):
    filing_keys = [
        ("1", "1"),
        ("1", "2"),
        ("2", "1"),
        ("2", "2"),
        ("2", None),
        (None, "1"),
    ]
    tables_dir = write_tables(
        tmp_path / "tables",
        registrations=[
            {"siren": siren, "nic": nic, "code_ape": f"{nic}Z"}
            for siren, nic in filing_keys
        ]
        * 2,
        establishments=[
            {"siret": siret, Site.DIFFUSION: "P"}
            for siret in ("100002", "200001", "", None)
        ]
        * 2,
        legal_units=[
            *(
                {"siren": siren, Unit.DIFFUSION: "P"}
                for siren in ("1", "1", "01", None)
            ),
            {"siren": "2"},
        ],
        industries=[{"code_naf": "1Z"}] * 2,
    )
    expected = [
        ("00000000100001", "company", 2),
        ("00000000100002", "site", 1),
        ("00000000200001", "site", 2),
    ]
    assert_same_rows(maintenance.erase_non_public(spark, tables_dir, out_dir), expected)
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/public_consolidated").select("siret"),
        [("00000000200002",)],
    )

    mtimes_before = get_modification_times(out_dir)
    assert maintenance.erase_non_public(spark, tables_dir, out_dir).isEmpty()
    assert get_modification_times(out_dir) == mtimes_before
