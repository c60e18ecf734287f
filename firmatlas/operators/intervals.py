"""Merge overlapping or adjacent intervals of days or months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by


def merge_intervals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's integer intervals from ``first`` to ``last``, inclusive.

    Returns the keys with the ``first`` and ``last`` of each contiguous run, the number of merged
    ``intervals``, and the ``gap``: the number of uncovered values since the previous run.

    Intervals with the same start are pre-aggregated before the shuffle, so the window processes at
    most one row per key and calendar day or month, regardless of how many rows the key has.
    """
    intervals_by_start = df.groupBy(*keys, "first").agg(
        F.max("last").alias("last"), count("*").alias("intervals")
    )
    window = Window.partitionBy(*keys).orderBy("first")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_by_start.withColumn("gap", col("first") - previous_max_end - 1)
        .withColumn("run", count_if(col("gap") > 0).over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("intervals").alias("intervals"),
            min_by("gap", "first").alias("gap"),
        )
        .drop("run")
    )
