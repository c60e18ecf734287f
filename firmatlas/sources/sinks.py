"""Output writers. Each overwrites its target path and returns a DataFrame that reads the output back."""

import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from firmatlas.functions.text import quoted
from firmatlas.operators.conform import nested_to_json
from firmatlas.sources.readers import CSV_DIALECT
from firmatlas.sources.storage import is_complete, safe_overwrite_writer

logger = logging.getLogger(__name__)


def sink_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sink_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write a Parquet table partitioned by a column.

    Rebalancing coalesces each small partition into one file and splits skewed partitions across tasks.
    """
    safe_overwrite_writer(df.hint("rebalance", partition_col), path).partitionBy(
        partition_col
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sink_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header so that strings round-trip unchanged and null stays distinct from ``''``.

    Nested columns are serialized as JSON.
    """
    flat_df = nested_to_json(df)
    safe_overwrite_writer(flat_df, path).csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return df.sparkSession.read.schema(flat_df.schema).csv(
        path, multiLine=True, lineSep="\n", **CSV_DIALECT
    )


def sink_parquet_or_csv(df: DataFrame, base_path: str) -> DataFrame:
    """Write ``<base_path>.parquet``, falling back to ``<base_path>.csv`` so that expensive results are not lost."""
    try:
        return sink_parquet(df, f"{base_path}.parquet")
    except (PySparkException, Py4JJavaError, FileExistsError):
        logger.exception("Could not write %s.parquet, writing CSV instead", base_path)
        return sink_csv(df, f"{base_path}.csv")


def sink_delimited_lines(
    df: DataFrame, columns: Sequence[str], separator: str, path: str
) -> DataFrame:
    """Write the columns as delimited text without a header or quoting. Empty input produces an empty file."""
    fields = [coalesce(col(quoted(name)).cast("string"), lit("")) for name in columns]
    safe_overwrite_writer(df.select(concat_ws(separator, *fields)), path).text(path)
    return df.sparkSession.read.text(path)


def materialize_if_absent(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read a Parquet table, building it first unless a complete one already exists.

    Partial output from an interrupted write has no success marker, so it is rebuilt.
    """
    if is_complete(spark, path):
        logger.info("%s is complete, skipping its build", path)
        return spark.read.parquet(path)
    return sink_parquet(build(), path)
