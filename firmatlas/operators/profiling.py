"""Data quality metrics for any table. Each scans the table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, inline, struct
from pyspark.sql.types import StringType

from firmatlas.functions.text import NULL_TOKENS, quoted
from firmatlas.operators.ranking import take_ordered, descending_rank_order, top_k


def compute_column_metrics(
    df: DataFrame, metrics: Mapping[str, str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row of metrics per ``column_name``, even for an empty table.

    Each metric is a SQL aggregate expression with ``{column}`` as a placeholder for the column.
    """
    struct_exprs = []
    for name in df.columns if columns is None else columns:
        metric_exprs = [
            f"{sql.replace('{column}', quoted(name))} AS {metric}"
            for metric, sql in metrics.items()
        ]
        struct_exprs.append(
            f"struct({_sql_string_literal(name)} AS column_name, {', '.join(metric_exprs)})"
        )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS measured").select(
        inline("measured")
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's ``null_count`` along with the table's ``row_count``."""
    return compute_column_metrics(
        df, {"row_count": "count(*)", "null_count": "count(*) - count({column})"}
    )


def top_null_columns(df: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` columns with the highest null percentage, rounded half up to two decimals."""
    # Use exact integer arithmetic, because floating-point error could round a half the wrong way.
    basis_points_sql = "(20000 * null_count + row_count) DIV nullif(2 * row_count, 0)"
    null_percentages = count_nulls(df).selectExpr(
        "column_name", "null_count", f"({basis_points_sql}) / 100 AS null_pct"
    )
    return take_ordered(
        null_percentages, k, descending_rank_order("null_pct", "column_name")
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return each column's ``non_null_count`` after deduplicating rows."""
    return compute_column_metrics(df.distinct(), {"non_null_count": "count({column})"})


def profile_text_columns(
    df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return the null count, placeholder token count and maximum length of each string column."""
    metrics = {
        "row_count": "count(*)",
        "null_count": "count(*) - count({column})",
        "token_count": f"count_if({{column}} IN ({', '.join(map(_sql_string_literal, null_tokens))}))",
        "max_length": "max(length({column}))",
    }
    return compute_column_metrics(
        df,
        metrics,
        [field.name for field in df.schema if isinstance(field.dataType, StringType)],
    )


def summarize_coverage(
    df: DataFrame,
    distinct_columns: Sequence[str],
    non_null_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row with ``row_count``, ``unique_<column>`` distinct counts and non-null counts.

    Null counts as one distinct value. ``non_null_columns`` maps output names to the columns they count.
    """
    return df.agg(
        count("*").alias("row_count"),
        *[
            count_distinct(struct(quoted(name))).alias(f"unique_{name}")
            for name in distinct_columns
        ],
        *[
            count(quoted(name)).alias(output_col)
            for output_col, name in (non_null_columns or {}).items()
        ],
    )


def compute_key_stats(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the row count and distinct key count."""
    return summarize_coverage(df, [key])


def count_values(df: DataFrame, column: str, count_col: str = "row_count") -> DataFrame:
    """Count the rows for each distinct value, including null."""
    return df.groupBy(quoted(column)).agg(count("*").alias(count_col))


def count_values_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like `count_values`, for several columns of the same type. Returns ``column_name``, ``value`` and ``row_count``."""
    unpivoted = df.unpivot([], list(map(quoted, columns)), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def top_k_values(
    df: DataFrame, column: str, k: int, count_col: str = "row_count"
) -> DataFrame:
    """Return the ``k`` most frequent values, ranked."""
    return top_k(
        count_values(df, column, count_col), k, descending_rank_order(count_col, column)
    )


def find_duplicate_keys(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent duplicate keys, ranked."""
    return top_k(
        count_values(df, key).filter("row_count > 1"),
        k,
        descending_rank_order("row_count", key),
    )


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
