"""Ingest raw source files into the tables that all other jobs read."""

import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from firmatlas.functions.text import quoted
from firmatlas.operators.conform import union_all
from firmatlas.session import run_concurrently
from firmatlas.sources.key_files import scan_key_batches
from firmatlas.sources.readers import in_file_order, is_parquet, scan_lines, scan_table
from firmatlas.sources.sinks import sink_parquet
from firmatlas.sources.storage import exists, materialize, require_inputs
from firmatlas.sources.tables import FILING_HEADERS, SCHEMAS, table_path


def read_delivery(
    spark: SparkSession, table: str, path: str, **csv_options
) -> DataFrame:
    """Read raw Parquet, CSV or text files into a table's schema, with rows numbered in file order.

    Columns are matched by name, ignoring case and underscores; columns outside the schema are
    never read. Values that cannot be cast to the column's type become null.
    """
    if table == "key_lines":
        return scan_key_batches(spark, path)
    if table == "csv_lines":
        return scan_lines(spark, path)

    raw_df = scan_table(spark, path, **csv_options)
    source_columns = {
        _normalize_column_name(name): name for name in reversed(raw_df.columns)
    }
    if table == "registrations":
        source_columns |= {
            _normalize_column_name(name): header
            for name, header in FILING_HEADERS.items()
            if header in raw_df.columns
        }
    fields = [field for field in SCHEMAS[table] if field.name != "row_no"]
    missing = [
        field.name
        for field in fields
        if _normalize_column_name(field.name) not in source_columns
    ]
    if missing:
        raise ValueError(f"{path} lacks columns of {table}: {', '.join(missing)}")

    columns = {
        field: col(quoted(source_columns[_normalize_column_name(field.name)]))
        for field in fields
    }
    typed_df = raw_df.select(
        [
            column.try_cast(field.dataType).alias(field.name)
            for field, column in columns.items()
        ]
    )
    return in_file_order(typed_df) if "row_no" in SCHEMAS[table].names else typed_df


def ingest(
    spark: SparkSession, tables_dir: str, files: Mapping[str, str], **csv_options
) -> DataFrame:
    """Write source files as tables, and return the row count of each.

    ``files`` maps table names to paths. See `firmatlas.sources.readers.scan_csv` for the CSV options.
    """
    unknown_tables = sorted(set(files) - set(SCHEMAS))
    if unknown_tables or not files:
        raise ValueError(
            f"Name one or more of the tables {', '.join(SCHEMAS)}; got {', '.join(unknown_tables) or 'none'}"
        )
    require_inputs(spark, files.values())
    # Only the writes run concurrently. Sources are opened sequentially because a strict read changes a session setting.
    write_tasks = (
        _prepare_table_write(spark, tables_dir, table, path, **csv_options)
        for table, path in files.items()
    )
    counts = []
    for table, written_df in zip(
        files, run_concurrently(spark, write_tasks), strict=True
    ):
        counts.append(
            written_df.agg(
                lit(table).alias("table_name"), count("*").alias("row_count")
            )
        )
    return union_all(counts)


def _prepare_table_write(
    spark: SparkSession, tables_dir: str, table: str, path: str, **csv_options
) -> Callable[[], DataFrame]:
    df = read_delivery(spark, table, path, **csv_options)
    target_path = table_path(tables_dir, table)
    # Materialize the source before overwriting a table: it may be corrupt, or be the target table itself.
    if is_parquet(path) and exists(spark, target_path):
        df = materialize(df)
    return partial(sink_parquet, df, target_path)


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\W_]", "", name).lower()
