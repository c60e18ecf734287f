"""Storage for the results of key file lines, which also serves as the checkpoint for resuming a run."""

import logging
import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha1, when

from firmatlas.functions.text import matches
from firmatlas.operators.lookups import Lookup
from firmatlas.operators.ordering import add_global_row_numbers
from firmatlas.operators.ranking import take_ordered
from firmatlas.operators.skew import join_lookup
from firmatlas.sources.commits import StepLog
from firmatlas.sources.storage import materialize, scratch_scope

logger = logging.getLogger(__name__)

# Composite key that identifies a line across runs, even when new files have been added.
LINE_KEY_COLUMNS = ["file_name", "line_no", "queried_siret"]

SMALL_STEP_LINES = 200
BULK_STEP_LINES = 50_000_000
# Steps larger than this are already efficient to read and are not worth compacting.
COMPACTION_STEP_LINES = 100_000


def get_default_step_size(lookup: Lookup | None, max_seconds: float = math.inf) -> int:
    """Return the default lines per step: small for costly lookups or time-limited runs, large for reading a log."""
    return SMALL_STEP_LINES if lookup or max_seconds < math.inf else BULK_STEP_LINES


@dataclass(frozen=True)
class RunLimits:
    """Commit interval and limits for one run.

    A run commits every ``lines_per_step`` lines and starts no new step after ``max_seconds``. It processes
    the first ``max_lines`` pending lines of the first ``max_batches`` incomplete files (all by default).
    """

    lines_per_step: int
    max_batches: int | None = None
    max_lines: int | None = None
    max_seconds: float = math.inf


class ResultStore:
    """Results partitioned by step and key file, with `LINE_KEY_COLUMNS`, ``run_no`` and string result columns.

    A line counts as processed if and only if its result is committed, so interrupting a run at any
    point can neither lose nor duplicate a line.
    """

    def __init__(self, spark: SparkSession, path: str, result_columns: Sequence[str]):
        self._steps = StepLog(spark, path)
        self._types = {
            "file_name": "string",
            "line_no": "bigint",
            "queried_siret": "string",
            "run_no": "int",
        }
        self._types |= dict.fromkeys(result_columns, "string")
        self._schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self._types.items()
        )

    def read(self) -> DataFrame:
        """Read all committed results, including those for lines that have since been edited."""
        return self._steps.read(self._schema)

    def join_to(self, lines: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``lines`` to their stored results."""
        return lines.join(self.read(), LINE_KEY_COLUMNS, how)

    def fill(
        self,
        lines: DataFrame,
        fetch_results: Callable[[DataFrame], DataFrame],
        limits: RunLimits,
    ) -> None:
        """Apply ``fetch_results`` to lines with no stored result and commit the output under a new run number."""
        start_time = time.monotonic()
        with scratch_scope():
            run_no = 1
            if self._steps.committed():
                run_no += self.read().agg(F.max("run_no")).first()[0] or 0
                lines = materialize(self.join_to(lines, "left_anti"))
            if limits.max_batches is not None:
                selected_files = take_ordered(
                    lines.select("file_name").distinct(),
                    limits.max_batches,
                    ["file_name"],
                )
                lines = join_lookup(lines, selected_files, "file_name", "left_semi")

            for step_no, step_lines in enumerate(
                _split_into_steps(lines, limits), start=self._steps.next_number()
            ):
                with scratch_scope():
                    results = fetch_results(step_lines).withColumns(
                        {"run_no": lit(run_no), "batch": _safe_folder_name()}
                    )
                    self._steps.append(
                        results.select(*self._types, "batch"),
                        step_no,
                        partition_by=["batch"],
                    )
                elapsed = time.monotonic() - start_time
                logger.info(
                    "Run %d has stored step %d after %.0f s", run_no, step_no, elapsed
                )
                if elapsed >= limits.max_seconds:
                    break
            if limits.lines_per_step <= COMPACTION_STEP_LINES:
                self._steps.bundle(f"{self._schema}, step_no bigint")


def _safe_folder_name() -> Column:
    """Return ``file_name`` if it is a safe folder name on any file system, otherwise its SHA-1 hash."""
    is_safe = matches("file_name", r"[\w-]{1,100}(?:\.[a-z]{1,10})?")
    return when(is_safe, col("file_name")).otherwise(sha1("file_name"))


def _split_into_steps(lines: DataFrame, limits: RunLimits) -> Iterator[DataFrame]:
    total_count = lines.count()
    target_count = (
        total_count if limits.max_lines is None else min(total_count, limits.max_lines)
    )
    if not target_count:
        return
    if total_count == target_count <= limits.lines_per_step:
        yield lines
        return
    numbered_lines = materialize(
        add_global_row_numbers(lines, ["file_name", "line_no"], "_place")
    )
    for offset in range(0, target_count, limits.lines_per_step):
        yield numbered_lines.filter(
            col("_place").between(
                offset + 1, min(offset + limits.lines_per_step, target_count)
            )
        ).drop("_place")
