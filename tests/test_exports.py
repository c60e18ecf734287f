"""Tests for the files written by the export jobs."""

from pathlib import Path

import pytest

from firmatlas.plans import endpoints, key_batches, leads
from firmatlas.plans.endpoints_sql import AVAILABILITY_SQL
from firmatlas.plans.key_batches_sql import EXPORTED_KEYS_SQL
from firmatlas.sources.tables import Site
from tests.helpers import (
    assert_same_rows,
    get_modification_times,
    read_report,
    sample_tables_dir,
    fetch_sql_rows,
    read_output_text,
)


def test_key_batches_are_sorted_exactly_sized_and_overwrite_previous_export(
    spark, as_if_large, out_dir
):
    tables_dir = sample_tables_dir("sf0.001")
    key_batches.export_key_batches(spark, tables_dir, out_dir, batch_size=40)
    exported_df = key_batches.export_key_batches(
        spark, tables_dir, out_dir, batch_size=100
    )

    keys = sorted(row[0] for row in fetch_sql_rows(tables_dir, EXPORTED_KEYS_SQL))
    batches = [keys[start : start + 100] for start in range(0, len(keys), 100)]
    assert len(list(Path(out_dir, "key_batches").rglob("part-*"))) == len(batches) > 1
    for batch_id, batch in enumerate(batches, start=1):
        assert read_output_text(
            f"{out_dir}/key_batches/batch_id={batch_id}"
        ) == "".join(f"{key}\n" for key in batch)
    assert_same_rows(
        exported_df,
        [(key, index // 100 + 1, index % 100 + 1) for index, key in enumerate(keys)],
    )
    assert read_report(out_dir, "key_batches") == {
        "keys": len(keys),
        "batches": len(batches),
    }


def test_republishing_department_overwrites_only_its_partition(spark, out_dir):
    def make_leads_df(*rows):
        return spark.createDataFrame(
            list(rows), f"siret string, {Site.POSTAL_CODE} string"
        )

    leads.publish_by_department(
        make_leads_df(("a", "1000"), ("b", "75001"), ("c", None)), out_dir
    )
    paris_mtimes = get_modification_times(f"{out_dir}/department=75")

    published_df = leads.publish_by_department(
        make_leads_df(("d", "01100"), ("e", "75002")), out_dir, "01"
    )
    assert_same_rows(
        published_df.select("siret", "department"),
        [("d", "01"), ("b", "75"), ("c", "unknown")],
    )
    remaining_df = leads.publish_by_department(make_leads_df(), out_dir, "unknown")
    assert_same_rows(remaining_df.select("siret"), [("d",), ("b",)])
    assert get_modification_times(f"{out_dir}/department=75") == paris_mtimes
    with pytest.raises(ValueError, match="Not a department"):
        leads.publish_by_department(make_leads_df(), out_dir, "01/..")


def test_availability_report_writes_all_output_files(spark, any_tables, out_dir):
    endpoints.availability_report(spark, any_tables, out_dir)
    expected = fetch_sql_rows(any_tables, AVAILABILITY_SQL)
    working_endpoints = [row[:3] for row in expected if row[3]]
    assert sorted(
        read_output_text(f"{out_dir}/working_endpoints.txt").splitlines()
    ) == sorted(map("|".join, working_endpoints))
    for name, rows in (
        ("endpoint_report", expected),
        ("working_endpoints", working_endpoints),
    ):
        header, *lines = read_output_text(f"{out_dir}/{name}.csv").splitlines()
        assert header.startswith("endpoint,url_template,kind,works_without_api_key")
        assert len(lines) == len(rows)
