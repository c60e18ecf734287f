"""Shared storage utilities: path checks, safe writers, output directories and intermediate tables."""

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from firmatlas.session import is_local

logger = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

# Name prefixes of the entries in a Spark output directory: data files, checksums, markers and partitions.
_SPARK_OUTPUT = re.compile(r"\.?part-|\.?_SUCCESS|_temporary|\.spark-staging|\w+=")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the success marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def require_inputs(spark: SparkSession, paths: Iterable[str]) -> None:
    """Fail fast with a single error that lists every missing input."""
    missing_paths = [path for path in paths if not exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(
            f"{len(missing_paths)} input(s) not found: {', '.join(missing_paths)}"
        )


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits the success marker used by `is_complete`, even if the cluster disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites previous Spark output at the path.

    Raises `FileExistsError` if the path contains anything else, so a typo cannot delete unrelated files.
    """
    non_spark_entries = [
        name
        for name in list_names(df.sparkSession, path)
        if not _SPARK_OUTPUT.match(name)
    ]
    if non_spark_entries:
        raise FileExistsError(
            f"{path} holds {non_spark_entries[0]}, which is not Spark output"
        )
    return (
        writer_with_success_marker(df)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )


def file_stream_reader(spark: SparkSession, files_per_step: int) -> DataStreamReader:
    """Return a recursive file stream reader limited to ``files_per_step`` files per micro-batch.

    ``maxFileAge`` is raised because Spark otherwise skips files a week older than the newest, as copied files can be.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_step, recursiveFileLookup=True, maxFileAge="36500d"
    )


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach and that outlives them: ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmatlas-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new output path under the shared root."""
    if out_dir:
        return out_dir.rstrip("/")
    default_dir = f"{get_shared_root(spark)}/firmatlas-output-{uuid.uuid4().hex}"
    logger.info("No output folder given, writing to %s", default_dir)
    return default_dir


class ManagedFolder:
    """A directory created by the current run. A run may only delete directories that it created."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._location = _get_filesystem_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self.path = self._file_system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._file_system.deleteOnExit(self._location)


class ScratchScope:
    """Tracks the intermediate tables created in one step of a job. See `scratch_scope`."""

    def __init__(self, parent: "ScratchScope | None"):
        self._outer = parent
        self.folders: list[ManagedFolder] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame in the parent scope so that it outlives this one."""
        return _written(df, _new_scratch_folder(df.sparkSession, self._outer))


_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the scratch directories created inside the ``with`` block when it exits."""
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for folder in scope.folders:
            folder.remove()


def _new_scratch_folder(spark: SparkSession, scope: ScratchScope | None) -> str:
    folder = ManagedFolder(
        spark, f"{get_shared_root(spark)}/firmatlas-scratch-{uuid.uuid4().hex}"
    )
    if scope:
        scope.folders.append(folder)
    else:
        folder.remove_on_exit()
    return folder.path


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the shared root, deleted when the `scratch_scope` (or else the application) exits."""
    return _new_scratch_folder(spark, _current_scope.get())


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to a `scratch_folder` and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it allows
    column pruning downstream and gives the optimizer accurate size statistics.
    """
    return _written(df, scratch_folder(df.sparkSession))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count, which comes from the Parquet footers."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


def materialize_lazily(df: DataFrame) -> Callable[[], DataFrame]:
    """Return a memoized function that materializes the DataFrame on first call, for reuse across a run.

    The table belongs to the scratch scope that is active now, not the one active at the first call.
    """
    scope = _current_scope.get()
    return cache(lambda: _written(df, _new_scratch_folder(df.sparkSession, scope)))


def write_report(spark: SparkSession, path: str, **metrics) -> None:
    """Log a job's metrics and write them to a small JSON file alongside its outputs."""
    report_json = json.dumps(metrics)
    logger.info("%s: %s", path, report_json)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(f"{report_json}\n".encode())
    finally:
        stream.close()
