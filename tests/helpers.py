"""Helpers for building small test tables and comparing results regardless of row order."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from firmatlas.operators.skew import HOT_KEY_ROWS_SETTING
from firmatlas.sources.tables import SCHEMAS, table_path

# Force the large-data code paths: disable automatic broadcast joins and treat a key with only a few rows as hot.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "5",
}

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def sample_tables_dir(scale: str) -> str:
    """Return the directory of the sample tables for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_tables(tables_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, omitted values are null, and ``row_no`` auto-increments."""
    tables_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = [
            {"row_no": row_no, **row}
            for row_no, row in enumerate(tables.get(name, ()), start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
            table_path(str(tables_dir), name),
        )
    return str(tables_dir)


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(tables_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def fetch_sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``tables_dir`` and return its rows."""
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(sql).fetchall()


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, rounding floats to 11 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.11g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Iterable], expected: DataFrame | Iterable[Iterable]
) -> None:
    """Assert that both inputs have the same rows in any order, counting duplicates. Report sample diffs on failure."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected, such as {sorted(unexpected, key=repr)[:3]}; "
            f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
        )


def assert_matches_sql(actual: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the result of a DuckDB query."""
    with connect_duckdb(tables_dir) as connection:
        relation = connection.sql(sql)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types, strict=True)
        ]
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} instead of {expected_dtypes}"
        assert_same_rows(actual, relation.fetchall())


def read_output_text(directory: str | Path) -> str:
    """Return the concatenated text of the part files that Spark wrote to a directory."""
    return "".join(
        part_file.read_bytes().decode()
        for part_file in sorted(Path(directory).glob("part-*"))
    )


def read_report(out_dir: str, name: str) -> dict:
    """Load the metrics from a job's JSON report."""
    return json.loads(Path(out_dir, f"{name}_report.json").read_text())


def get_modification_times(directory: str) -> dict[Path, int]:
    """Return the modification time of each file under a directory, to detect whether a rerun rewrote it."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error containing ``stopped`` when evaluated."""
    return df.where("IF(rand() < 2, raise_error('stopped'), NULL) IS NULL")
