"""Tests for parsing messy CSV lines, checked against a character-by-character reference parser."""

from itertools import groupby

from firmatlas.plans import filings
from firmatlas.sources.tables import FILING_HEADERS
from tests.brute_force import parse_csv_line
from tests.helpers import assert_same_rows, fetch_sql_rows, write_tables


def build_expected_results(tables_dir):
    """Return the expected records across all files and the expected validation result for each file."""
    lines = fetch_sql_rows(
        tables_dir, "SELECT file_name, row_no, line_text FROM csv_lines ORDER BY ALL"
    )
    records, validation_results = [], []
    for file_name, rows in groupby(lines, key=lambda line: line[0]):
        (_, _, header), *data_lines = rows
        separator = max(";,\t|", key=header.count)
        columns = parse_csv_line(header.removeprefix("\ufeff"), separator)
        parsed_rows = {
            row_no: parse_csv_line(text, separator)
            for _, row_no, text in data_lines
            if text
        }
        for row_no, fields in parsed_rows.items():
            values_by_column = dict(reversed(list(zip(columns, fields, strict=False))))
            records.append(
                (row_no, file_name, *map(values_by_column.get, FILING_HEADERS.values()))
            )
        short_rows = [
            row_no
            for row_no, fields in parsed_rows.items()
            if len(fields) < len(columns)
        ]
        long_rows = [
            row_no
            for row_no, fields in parsed_rows.items()
            if len(fields) > len(columns)
        ]
        first_ragged_row = min(short_rows + long_rows, default=None)
        validation_results.append(
            (
                file_name,
                separator,
                len(columns),
                len(parsed_rows),
                len(short_rows),
                len(long_rows),
                first_ragged_row,
                first_ragged_row is None,
            )
        )
    return records, validation_results


def test_reads_all_files_into_one_table(spark, any_tables):
    records, _ = build_expected_results(any_tables)
    assert_same_rows(filings.scan_delimited(spark, any_tables), records)


def test_loads_only_files_without_ragged_lines(spark, any_tables, out_dir):
    records, validation_results = build_expected_results(any_tables)
    assert_same_rows(
        filings.validate_delimited_files(spark, any_tables, out_dir), validation_results
    )

    accepted_files = {result[0] for result in validation_results if result[-1]}
    loaded_df = spark.read.parquet(f"{out_dir}/accepted_filings.parquet")
    assert_same_rows(
        loaded_df, [record for record in records if record[1] in accepted_files]
    )
    ragged_counts_df = (
        spark.read.parquet(f"{out_dir}/ragged_lines.parquet")
        .groupBy("file_name")
        .count()
    )
    assert_same_rows(
        ragged_counts_df,
        [
            (result[0], result[4] + result[5])
            for result in validation_results
            if not result[-1]
        ],
    )


def test_preserves_rows_with_malformed_quotes_or_large_fields(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = ["Siren;Nic", '"open;1', 'a"b;"c"d', '"', '"' + '""' * 50_000 + '";9']
    tables_dir = write_tables(
        tmp_path, csv_lines=[{"file_name": "f", "line_text": line} for line in lines]
    )
    records = filings.scan_delimited(spark, tables_dir).orderBy("row_no").collect()
    assert [record.row_no for record in records] == [2, 3, 4, 5]
    assert (records[-1].siren, records[-1].nic) == ('"' * 50_000, "9")
