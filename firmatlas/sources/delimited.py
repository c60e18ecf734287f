"""Parse CSV files with different separators, quoting and column orders in a single pass.

The input has one row per line: ``row_no``, ``file_name`` and ``line_text``. Each file's layout is
inferred from its header and joined back to its data lines, so parsing scales to any number of files
and a very large file is split across many tasks.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from firmatlas.operators.skew import join_lookup

# Candidate separators, in tie-breaking order.
SEPARATORS = (";", ",", "\t", "|")
BYTE_ORDER_MARK = "\ufeff"


def detect_separator(header: Column | str) -> Column:
    """Return the most frequent separator in a header line."""
    counts = array(
        *[regexp_count(header, lit(re.escape(separator))) for separator in SEPARATORS]
    )
    return get(
        lit(list(SEPARATORS)),
        (array_position(counts, array_max(counts)) - 1).cast("int"),
    )


def split_fields(line: Column | str, separator_col: str = "separator") -> Column:
    """Split a line into fields, preserving their quotes. A misplaced quote is treated as literal text."""
    branches = []
    for separator in SEPARATORS:
        escaped = re.escape(separator)
        field_pattern = rf'{escaped}("(?:[^"]++|"")*+"(?={escaped}|\z)|[^{escaped}]*+)'
        fields = regexp_extract_all(concat(lit(separator), line), lit(field_pattern), 1)
        branches.append(when(col(separator_col) == separator, fields))
    return coalesce(*branches)


def detect_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``header_row``, ``separator``, header ``names`` and ``data_lines`` count."""
    files_df = lines_df.groupBy("file_name").agg(
        F.min("row_no").alias("header_row"),
        min_by("line_text", "row_no").alias("first_line"),
        expr("count_if(line_text <> '') AS filled_lines"),
    )
    return (
        files_df.withColumn(
            "header", regexp_replace("first_line", f"^{BYTE_ORDER_MARK}", "")
        )
        .withColumn("separator", detect_separator("header"))
        .withColumn("fields", split_fields("header"))
        .selectExpr(
            "file_name",
            "header_row",
            "separator",
            f"transform(fields, f -> {_field_value_sql('f')}) AS names",
            "filled_lines - int(first_line <> '') AS data_lines",
        )
    )


def parse_records(
    lines_df: DataFrame, layouts_df: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Parse each data line into a record, with ``headers`` mapping output columns to header names.

    Columns missing from a file or line are null, and fields beyond the header are dropped. The
    input columns are retained, and ``surplus`` is the line's field count minus the header's.
    """
    field_indexes = transform(
        lit(list(headers.values())),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    layouts_df = layouts_df.select(
        "file_name",
        "header_row",
        "separator",
        size("names").alias("width"),
        field_indexes.alias("places"),
    )
    fields_df = (
        join_lookup(
            lines_df.filter("line_text <> ''"), layouts_df, "file_name", "inner"
        )
        .filter("row_no > header_row")
        .withColumn("fields", split_fields("line_text"))
    )
    value_exprs = [
        f"{_field_value_sql(f'get(fields, places[{index}])')} AS {name}"
        for index, name in enumerate(headers)
    ]
    return fields_df.selectExpr(
        "row_no",
        "file_name",
        "line_text",
        "size(fields) - width AS surplus",
        *value_exprs,
    )


def _field_value_sql(field: str) -> str:
    """Build a SQL expression that converts an empty field to null and unquotes a quoted field."""
    return f"""
        CASE WHEN {field} = '' THEN NULL
             WHEN {field} LIKE '"%"' THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
             ELSE {field} END"""
