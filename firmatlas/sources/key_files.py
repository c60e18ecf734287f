"""Read and write key batch files: plain text with one key per line, as consumed by lookup runners."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    posexplode,
    regexp_extract,
    split,
    struct,
    when,
)

from firmatlas.operators.ordering import add_row_numbers_by_slice
from firmatlas.sources.storage import (
    file_stream_reader,
    safe_overwrite_writer,
    require_inputs,
)

# File name template, formatted with the batch ID.
BATCH_FILE_NAME = "siret_batch_%05d.txt"


def sink_key_batches(batches_df: DataFrame, path: str) -> None:
    """Overwrite the path with one sorted text file per batch, partitioned as ``batch_id=<n>``."""
    sorted_df = (
        batches_df.select("batch_id", "siret")
        .repartition("batch_id")
        .sortWithinPartitions("batch_id", "siret")
    )
    safe_overwrite_writer(sorted_df, path).option("maxRecordsPerFile", 0).partitionBy(
        "batch_id"
    ).text(path)


def read_key_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `sink_key_batches` as ``siret``, ``batch_id`` and a per-file ``line_no``.

    Files are bounded by the batch size, so each is read whole and numbered without a shuffle.
    """
    require_inputs(spark, [path])
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    lines_df = files_df.select(
        _batch_id_from_path().alias("batch_id"),
        posexplode(split("value", "\n")).alias("place", "siret"),
    )
    return lines_df.filter("siret <> ''").selectExpr(
        "siret", "batch_id", "place + 1L AS line_no"
    )


def scan_key_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of batch files of any size as ``row_no``, ``file_name`` and ``line_text``.

    Accepts exported batches and flat ``*.txt`` files, including hand-edited ones. Blank lines are preserved.
    """
    require_inputs(spark, [path])
    lines_df = spark.read.text(path, recursiveFileLookup=True, pathGlobFilter="*.txt")
    sort_key = struct("file_name", "_metadata.file_path", "_metadata.file_block_start")
    return add_row_numbers_by_slice(
        _select_file_name_and_text(lines_df), sort_key, "row_no"
    ).select("row_no", "file_name", "line_text")


def stream_key_batches(
    spark: SparkSession, path: str, files_per_step: int
) -> DataFrame:
    """Stream a directory of batch files as ``file_name`` and ``line_text``, oldest files first."""
    require_inputs(spark, [path])
    return _select_file_name_and_text(
        file_stream_reader(spark, files_per_step).text(path, pathGlobFilter="*.txt")
    )


def _select_file_name_and_text(lines_df: DataFrame) -> DataFrame:
    exported_name = when(
        _batch_id_from_path().isNotNull(),
        format_string(BATCH_FILE_NAME, _batch_id_from_path()),
    )
    file_name = coalesce(exported_name, "_metadata.file_name")
    return lines_df.select(
        file_name.alias("file_name"), col("value").alias("line_text")
    )


def _batch_id_from_path() -> Column:
    return regexp_extract("_metadata.file_path", r"/batch_id=(\d+)/[^/]+$", 1).try_cast(
        "bigint"
    )
