"""Versioned and append-only tables stored as numbered Parquet directories.

A directory is committed once Spark writes its success marker, and its files are then immutable.
An interrupted job therefore leaves the table unchanged. Each table supports a single writer.
"""

import logging
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from firmatlas.functions.text import quoted
from firmatlas.sources.storage import (
    SUCCESS_MARKER,
    ManagedFolder,
    is_complete,
    writer_with_success_marker,
    glob_paths,
    safe_overwrite_writer,
)

logger = logging.getLogger(__name__)


class _NumberedFolders:
    PREFIX: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder(self, number: int) -> str:
        """Return the path of the directory with the given number."""
        return f"{self.path}/{self.PREFIX}-{number:08d}"

    def has(self, number: int) -> bool:
        """Return whether the directory with the given number is committed."""
        return is_complete(self.spark, self.folder(number))

    def committed(self) -> list[int]:
        """Return the committed directory numbers in ascending order."""
        return self._numbers(f"/{SUCCESS_MARKER}")

    def next_number(self) -> int:
        """Return the number after the highest existing directory, committed or not."""
        return max(self._numbers(""), default=0) + 1

    def _numbers(self, suffix: str) -> list[int]:
        paths = glob_paths(self.spark, f"{self.path}/{self.PREFIX}-*{suffix}")
        return sorted(
            int(match[1])
            for path in paths
            if (match := re.search(rf"/{self.PREFIX}-(\d+){suffix}$", path))
        )


class VersionedTable(_NumberedFolders):
    """A table with one full snapshot per directory. The latest committed snapshot is the current version."""

    PREFIX = "version"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._written: dict[int, ManagedFolder] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.committed())

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.spark.read.parquet(self._current_folder())

    def commit(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame as the next version and return that version."""
        version = self.next_number()
        self._written[version] = ManagedFolder(self.spark, self.folder(version))
        writer_with_success_marker(df).mode("append").parquet(self.folder(version))
        return self.spark.read.schema(df.schema).parquet(self.folder(version))

    def drop_superseded(self) -> list[str]:
        """Delete superseded versions written by this instance and return the paths of those retained.

        Versions from earlier runs may still have readers, so their cleanup is left to the table's owner.
        """
        retained_paths = []
        for version in self.committed()[:-1]:
            if version in self._written:
                self._written.pop(version).remove()
            else:
                retained_paths.append(self.folder(version))
        if retained_paths:
            logger.info(
                "Superseded versions from earlier runs are still stored: %s",
                ", ".join(retained_paths),
            )
        return retained_paths

    def _current_folder(self) -> str:
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"No complete version under {self.path}")
        return self.folder(versions[-1])


class _CompactedFolders(_NumberedFolders):
    PREFIX = "through"


class StepLog(_NumberedFolders):
    """An append-only table with one directory per batch, identified by the ``step_no`` column."""

    PREFIX = "step"
    BUNDLE_SIZE = 16

    def append(
        self,
        df: DataFrame,
        step_no: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Append the DataFrame as batch ``step_no``, which defaults to the next number.

        An already committed batch is skipped, which makes replays idempotent. Returns whether
        the batch was written.
        """
        step_no = self.next_number() if step_no is None else step_no
        if self.has(step_no):
            return False
        batch_df = df.withColumn("step_no", lit(step_no).cast("bigint"))
        if partition_by:
            batch_df = batch_df.hint("rebalance", *partition_by)
        safe_overwrite_writer(batch_df, self.folder(step_no)).partitionBy(
            *partition_by
        ).parquet(self.folder(step_no))
        return True

    def read(
        self, schema: StructType | str | None = None, steps: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the batches in ``steps``, or all batches by default. Reading an empty log requires a schema."""
        if steps is not None:
            return self._read_folders(map(self.folder, steps), schema)
        compacted_paths, uncompacted_steps = self._bundle_and_later_steps()
        return self._read_folders(
            [*compacted_paths, *map(self.folder, uncompacted_steps)], schema
        )

    def bundle(self, schema: StructType | str) -> None:
        """Compact all committed batches into one directory, named after the last batch, to speed up reads.

        This is a no-op until `BUNDLE_SIZE` batches have been committed since the last compaction. Batch directories
        and earlier compactions are retained. Batches numbered below the last one must not be appended afterwards.
        """
        _, uncompacted_steps = self._bundle_and_later_steps()
        if len(uncompacted_steps) >= self.BUNDLE_SIZE:
            compacted_path = self._bundles().folder(uncompacted_steps[-1])
            safe_overwrite_writer(
                self.read(schema).hint("rebalance"), compacted_path
            ).parquet(compacted_path)

    def _bundles(self) -> _CompactedFolders:
        # Spark skips underscore-prefixed paths, so reading the whole log directory returns no duplicates.
        return _CompactedFolders(self.spark, f"{self.path}/_bundles")

    def _bundle_and_later_steps(self) -> tuple[list[str], list[int]]:
        """Return the path of the latest committed compaction, if any, and the batch numbers after it."""
        compactions = self._bundles()
        last_compacted = max(compactions.committed(), default=None)
        if last_compacted is None:
            return [], self.committed()
        return [compactions.folder(last_compacted)], [
            step_no for step_no in self.committed() if step_no > last_compacted
        ]

    def _read_folders(
        self, paths: Iterable[str], schema: StructType | str | None
    ) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", True)
        return (reader if schema is None else reader.schema(schema)).parquet(*paths)


class KeyedTable(VersionedTable):
    """A versioned table that supports upserts and deletes by key without a full rewrite.

    Changes are stored as patches inside the current version and merged on read. Once the patches
    exceed the size or count limit, the next change writes a full snapshot instead. The key must be
    non-null and have few rows per value.
    """

    MAX_PATCHED_SHARE = 0.2
    MAX_PATCHES = 30

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self.key = key

    def read(self) -> DataFrame:
        """Read the current version with its patches applied."""
        base_df = super().read()
        patch_log = self._patches()
        if not patch_log.committed():
            return base_df
        patches_df = patch_log.read()
        latest_steps_df = patches_df.groupBy(self.key).agg(
            F.max("step_no").alias("step_no")
        )
        upserts_df = patches_df.join(
            latest_steps_df, [self.key, "step_no"], "left_semi"
        ).filter("_present")
        return self._replaced(base_df, latest_steps_df, upserts_df)

    def can_patch(self, row_count: int) -> bool:
        """Return whether a change of ``row_count`` rows would be stored as a patch."""
        patch_log = self._patches()
        if len(patch_log.committed()) >= self.MAX_PATCHES:
            return False
        return (
            row_count + patch_log.read("step_no bigint").count()
            <= self.MAX_PATCHED_SHARE * super().read().count()
        )

    def replace(self, keys: DataFrame, upserts_df: DataFrame) -> None:
        """Replace all rows for the distinct ``keys`` with ``upserts_df``, deleting keys that have no new row."""
        if self.can_patch(keys.count()):
            self._patches().append(
                keys.join(
                    upserts_df.withColumn("_present", lit(True)), self.key, "left"
                )
            )
        else:
            self.commit(self._replaced(self.read(), keys, upserts_df))

    def _patches(self) -> StepLog:
        return StepLog(self.spark, f"{self._current_folder()}/_patches")

    def _replaced(
        self, base_df: DataFrame, keys: DataFrame, upserts_df: DataFrame
    ) -> DataFrame:
        columns = list(map(quoted, base_df.columns))
        return (
            base_df.join(keys, self.key, "left_anti")
            .selectExpr(*columns)
            .union(upserts_df.selectExpr(*columns))
        )
