"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from firmatlas.functions.sql_text import normalise_code, zero_pad, strip
from firmatlas.plans import estimates
from firmatlas.plans.key_batches_sql import EXPORTED_KEYS_SQL
from firmatlas.plans.leads_sql import LEADS_SQL
from firmatlas.sources.tables import Site, Unit
from tests.helpers import sample_tables_dir, fetch_sql_rows

INDUSTRY_DIVISION_SQL = f"left({normalise_code(Site.INDUSTRY)}, 2)"


@pytest.fixture(params=["large enough to fill the sketches", "odd", "empty"])
def tables_dir(request, odd_tables, empty_tables):
    return {"odd": odd_tables, "empty": empty_tables}.get(
        request.param
    ) or sample_tables_dir("sf0.1")


def test_distinct_counts(spark, tables_dir):
    exact_sql = f"""
        SELECT coalesce(division, 'total'), count(*), count(DISTINCT siret), count(DISTINCT siren),
               count(DISTINCT {Site.POSTAL_CODE})
        FROM (SELECT *, coalesce({INDUSTRY_DIVISION_SQL}, 'unknown') AS division FROM establishments) GROUP BY ROLLUP (division)"""
    actual = sorted(estimates.approx_coverage(spark, tables_dir).collect())
    for row, expected in zip(
        actual, sorted(fetch_sql_rows(tables_dir, exact_sql)), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_source_overlap_from_stored_sketches(spark, tables_dir, out_dir):
    key_exprs = {
        "certifications": zero_pad("siret", 14),
        "establishments": zero_pad("siret", 14),
        "key_lines": strip("line_text"),
        "registrations": f"{zero_pad('siren', 9)} || {zero_pad('nic', 5)}",
    }
    key_sets = {
        table: set(fetch_sql_rows(tables_dir, f"SELECT {expr} FROM {table}"))
        - {(None,)}
        for table, expr in key_exprs.items()
    }
    actual = sorted(
        estimates.approx_source_overlap(spark, tables_dir, out_dir).collect()
    )
    assert [row[:2] for row in actual] == list(combinations(key_exprs, 2))
    for a, b, approx_union, approx_intersection in actual:
        exact_union = len(key_sets[a] | key_sets[b])
        exact_intersection = len(key_sets[a] & key_sets[b])
        assert abs(approx_union - exact_union) <= 0.03 * exact_union + 2
        assert (
            abs(approx_intersection - exact_intersection)
            <= 0.1 * exact_intersection + 0.005 * exact_union + 2
        )
    sketches = spark.read.parquet(f"{out_dir}/key_sketches.parquet").collect()
    assert [len(row.sketch) <= 2**20 for row in sketches] == [True] * 4


def test_frequent_values(spark, tables_dir):
    [(row_count,)] = fetch_sql_rows(tables_dir, "SELECT count(*) FROM establishments")
    columns = f"siren, {Site.TOWN}, {Site.POSTAL_CODE}, {Site.INDUSTRY}"
    counts_sql = f"SELECT name, value, count(*) FROM (UNPIVOT establishments ON {columns}) GROUP BY ALL"
    exact_counts = {row[:2]: row[2] for row in fetch_sql_rows(tables_dir, counts_sql)}
    approx_counts = {
        row[:2]: row[2]
        for row in estimates.approx_frequent_values(spark, tables_dir).collect()
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.005 * row_count
    } <= approx_counts.keys()
    for value, estimate in approx_counts.items():
        assert exact_counts[value] >= 0.004 * row_count
        assert abs(estimate - exact_counts[value]) <= 0.001 * row_count


def test_key_ranges(spark, tables_dir):
    keys = sorted(row[0] for row in fetch_sql_rows(tables_dir, EXPORTED_KEYS_SQL))
    split_points = sorted(estimates.approx_key_ranges(spark, tables_dir).collect())
    assert [split_no for split_no, _ in split_points] == (
        list(range(1, 16)) if keys else []
    )
    for split_no, boundary in split_points:
        assert (
            abs(keys.index(boundary) + 1 - len(keys) * split_no / 16)
            <= 0.002 * len(keys) + 1
        )


def test_age_quantiles(spark, tables_dir):
    ages_sql = f"""
        SELECT {INDUSTRY_DIVISION_SQL}, list_sort(list(DATE '2026-01-01' - {Unit.CREATED})) FROM ({LEADS_SQL})
        WHERE {Site.INDUSTRY} IS NOT NULL AND {Unit.CREATED} > DATE '1900-01-01' GROUP BY 1"""
    exact_ages = dict(fetch_sql_rows(tables_dir, ages_sql))
    actual = estimates.approx_company_age_quantiles(spark, tables_dir).collect()
    assert {row.division: row.leads for row in actual} == {
        division: len(days) for division, days in exact_ages.items()
    }
    for division, count, *quantiles in actual:
        for probability, age in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            ranks = range(
                bisect_left(exact_ages[division], age) + 1,
                bisect_right(exact_ages[division], age) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )
