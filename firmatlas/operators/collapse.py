"""Deduplicate to one row per key.

These operators use aggregations rather than window functions. With map-side partial aggregation, even
a hot key holding a third of the table shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from firmatlas.functions.text import quoted


def first_non_null(column: str, order: Sequence[str] = ("row_no",)) -> Column:
    """Return an aggregate for the column's first non-null value by ``order``, aliased to the column name."""
    name = quoted(column)
    return expr(
        f"min_by({name}, IF({name} IS NULL, NULL, {_sort_key(order)})) AS {name}"
    )


def first_non_null_by_key(
    df: DataFrame, key: str, order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return one row per key, taking the first non-null value of each column independently.

    An output row may therefore combine several input rows, and ``''`` counts as non-null. The ``order``
    columns must be unique within a key and are dropped from the result.
    """
    value_cols = [name for name in df.columns if name != key and name not in order]
    return df.groupBy(quoted(key)).agg(
        *[first_non_null(name, order) for name in value_cols]
    )


def first_row_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return the row with the lowest ``order`` values for each key. Nulls sort lowest."""
    return _select_row_by_key(df, keys, order, F.min)


def last_row_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key. Nulls sort lowest."""
    return _select_row_by_key(df, keys, order, F.max)


def _select_row_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys and name not in order]
    deduplicated = df.groupBy(*map(quoted, keys)).agg(
        agg_func(struct(*map(quoted, [*order, *value_cols]))).alias("_row")
    )
    return deduplicated.select(*map(quoted, keys), "_row.*").select(
        *map(quoted, df.columns)
    )


def _sort_key(order: Sequence[str]) -> str:
    return (
        quoted(order[0])
        if len(order) == 1
        else f"struct({', '.join(map(quoted, order))})"
    )
