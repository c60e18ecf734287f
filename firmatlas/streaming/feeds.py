"""Shared utilities for streaming jobs: a Parquet file source, micro-batch processing and backfills.

Each job processes all available files and then stops. The next run resumes from the checkpoint, so a
job can be run on a schedule or triggered when new files arrive.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from firmatlas.operators.deliveries import split_into_batches
from firmatlas.operators.skew import join_lookup
from firmatlas.session import is_local, apply_runtime_settings, temporary_settings
from firmatlas.sources.commits import KeyedTable
from firmatlas.sources.storage import (
    exists,
    file_stream_reader,
    materialize,
    materialize_with_count,
    scratch_scope,
)

# State grows with the number of keys, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

PARTITIONS_SETTING = "spark.firmatlas.streamPartitions"
LOCAL_PARTITIONS = 8


@dataclass(frozen=True)
class ParquetFeed:
    """A landing directory for Parquet files that share a schema, including files in subdirectories."""

    spark: SparkSession
    inbox: str
    schema: StructType
    files_per_step: int = 1_000

    def stream(self) -> DataFrame:
        """Read the files as a stream, with at most ``files_per_step`` files per micro-batch."""
        return (
            file_stream_reader(self.spark, self.files_per_step)
            .schema(self.schema)
            .parquet(self.inbox)
        )


def process_available_batches(
    stream_df: DataFrame,
    job_dir: str,
    batch_handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each micro-batch and its ID until all available files are processed.

    Progress is checkpointed under ``job_dir``. After an interruption, the last micro-batch may be
    replayed. Intermediate tables are deleted at the end of each micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, batch_id)

    spark = stream_df.sparkSession
    apply_runtime_settings(spark)
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
    with temporary_settings(
        spark,
        {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": _get_stream_partitions(spark),
        },
    ):
        query = writer.trigger(availableNow=True).foreachBatch(process_batch).start()
    query.awaitTermination()


def upsert_streaming_aggregate(
    agg_df: DataFrame, keys: Sequence[str], job_dir: str
) -> DataFrame:
    """Upsert a streaming aggregation into a table and return the current row for each key.

    Each micro-batch replaces only the keys that it updated, so replays are idempotent.
    """
    table = KeyedTable(agg_df.sparkSession, f"{job_dir}/totals", "_key")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df, row_count = materialize_with_count(
            batch_df.withColumn("_key", struct(*keys))
        )
        if not table.exists():
            table.commit(updates_df)
        elif row_count:
            table.replace(updates_df.select("_key"), updates_df)
            table.drop_superseded()

    process_available_batches(agg_df, job_dir, upsert_batch, "update")
    return (
        table.read().drop("_key")
        if table.exists()
        else agg_df.sparkSession.createDataFrame([], agg_df.schema)
    )


def backfill(
    source_df: DataFrame,
    sequence_col: str,
    job_dir: str,
    job: Callable[[ParquetFeed, str], DataFrame],
    identity: Sequence[str] = (),
    num_batches: int = 2,
) -> DataFrame:
    """Backfill a streaming job from a static table and return the job's result.

    Rows not yet in the job's landing directory are written there in batches ordered by the integer column
    ``sequence_col``, and the job resumes from its checkpoint after each batch. Rows are matched on the
    ``identity`` key columns, which default to ``sequence_col``. If a landed key now has different content,
    the table was renumbered or rewritten, and `ValueError` is raised before anything is written.
    """
    feed = ParquetFeed(source_df.sparkSession, f"{job_dir}/inbox", source_df.schema)
    if exists(feed.spark, feed.inbox):
        source_df = _find_undelivered_rows(
            source_df, feed, list(identity) or [sequence_col], sequence_col
        )
        if source_df.isEmpty():
            return job(feed, job_dir)
    for batch_df in split_into_batches(source_df, sequence_col, num_batches):
        batch_df.write.parquet(f"{feed.inbox}/backfill-{uuid.uuid4().hex}")
        result_df = job(feed, job_dir)
    return result_df


def _find_undelivered_rows(
    source_df: DataFrame, feed: ParquetFeed, identity: list[str], sequence_col: str
) -> DataFrame:
    row_hash = xxhash64(to_json(struct(*source_df.drop(sequence_col).columns)))
    landed_df = feed.spark.read.schema(feed.schema).parquet(
        feed.inbox, recursiveFileLookup=True
    )
    landed_hashes_df = landed_df.groupBy(*identity).agg(
        F.min(row_hash).alias("_landed")
    )
    new_or_changed_df = materialize(
        join_lookup(source_df, landed_hashes_df, identity).filter(
            ~col("_landed").eqNullSafe(row_hash)
        )
    )
    changed_key = (
        new_or_changed_df.filter("_landed IS NOT NULL").select(*identity).first()
    )
    if changed_key:
        raise ValueError(
            f"{changed_key} is not the row that landed in {feed.inbox}; start over in a new output folder"
        )
    return new_or_changed_df.select(*source_df.columns)


def _get_stream_partitions(spark: SparkSession) -> str:
    """Return the shuffle partition count. The checkpoint pins it, so it must not depend on the initial executor count."""
    shuffle_conf_key = "spark.sql.shuffle.partitions"
    # Every partition commits its own state in every micro-batch, which makes Spark's default slow in local mode.
    default = (
        spark.conf.get(shuffle_conf_key, str(LOCAL_PARTITIONS))
        if is_local(spark)
        else spark.conf.get(shuffle_conf_key)
    )
    return spark.conf.get(PARTITIONS_SETTING, default)
