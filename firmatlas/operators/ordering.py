"""Exact row numbers and lag/lead values without sorting a whole table or group in a single task.

Rows are split into consecutive slices that are processed independently. A summary with one or two
rows per slice carries counts and values across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from firmatlas.operators.skew import detect_hot_key_hashes, join_lookup
from firmatlas.sources.storage import materialize


def add_row_numbers_by_slice(
    df: DataFrame, slice_key: Column, output_col: str
) -> DataFrame:
    """Add 1-based row numbers, given a sortable slice key. Each slice must be read contiguously and in order by one task."""
    # Materialize both helper columns so the offsets and rows stay consistent across task retries.
    indexed_df = materialize(
        df.withColumns({"_slice": slice_key, "_seen": monotonically_increasing_id()})
    )
    return _apply_slice_offsets(indexed_df, output_col)


def add_row_numbers_by_position(
    df: DataFrame, slice_key: Column, slice_position: Column, output_col: str
) -> DataFrame:
    """Like `add_row_numbers_by_slice`, but use a known ``slice_position`` to avoid materializing the table.

    Positions within a slice must be consecutive and deterministic across reads.
    """
    return _apply_slice_offsets(
        df.withColumns({"_slice": slice_key, "_seen": slice_position}), output_col
    )


def _apply_slice_offsets(indexed_df: DataFrame, output_col: str) -> DataFrame:
    slice_sizes = indexed_df.groupBy("_slice").agg(
        count("*").alias("rows"), F.min("_seen").alias("first_seen")
    )
    # This window is unpartitioned, but it only processes one row per slice.
    rows_before = F.sum("rows").over(Window.orderBy("_slice")) - col("rows")
    offsets = slice_sizes.select(
        "_slice", (rows_before - col("first_seen") + 1).alias("_offset")
    )
    with_offsets = join_lookup(
        indexed_df, materialize(offsets), "_slice", "inner", spread_by=["_seen"]
    )
    return with_offsets.withColumn(output_col, col("_seen") + col("_offset")).drop(
        "_slice", "_seen", "_offset"
    )


def add_global_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based global row numbers, sorted ascending by the ``order`` columns, which must form a unique key."""
    return add_row_numbers_by_slice(
        df.repartitionByRange(*order).sortWithinPartitions(*order),
        spark_partition_id(),
        output_col,
    )


def assign_batches(df: DataFrame, order: Sequence[str], batch_size: int) -> DataFrame:
    """Assign sorted rows to batches of exactly ``batch_size``; only the last batch may be smaller.

    Adds ``batch_id`` and ``line_no``, the position within the batch. Both are 1-based.
    """
    if batch_size < 1:
        raise ValueError(f"A batch must hold at least one row, not {batch_size}")
    batch_columns = {
        "batch_id": expr(f"(_rank - 1) DIV {batch_size} + 1"),
        "line_no": expr(f"pmod(_rank - 1, {batch_size}) + 1"),
    }
    return (
        add_global_row_numbers(df, order, "_rank")
        .withColumns(batch_columns)
        .drop("_rank")
    )


def along_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    position: str | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    has_hot_group: bool | None = None,
) -> DataFrame:
    """Add row numbers and lag/lead values within each group.

    ``position`` names the 1-based row number column. ``previous`` and ``following`` map new columns
    to source columns, from which they take the nearest non-null value before or after the row. The
    ``order`` columns must be unique within a group.

    Uses a regular window unless a group is too large for one task. In that case the table is range
    partitioned by keys and order together, so a hot group spans as many slices as needed. Detecting
    skew scans the table, so pass ``has_hot_group`` if it is already known from a cheaper table.
    """
    previous, following = previous or {}, following or {}
    if has_hot_group is None:
        has_hot_group = bool(detect_hot_key_hashes(df, keys))
    if not has_hot_group:
        return df.withColumns(
            _build_window_columns(keys, order, position, previous, following)
        )

    sliced_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    sliced_df = sliced_df.withColumn("_group", struct(*keys))
    windowed_df = sliced_df.withColumns(
        _build_window_columns(["_slice", *keys], order, position, previous, following)
    )
    carryover_df = materialize(
        _get_slice_boundary_carryover(sliced_df, order, previous, following)
    )

    adjusted_columns = {
        name: coalesce(name, f"_carried.{name}") for name in [*previous, *following]
    }
    if position:
        adjusted_columns[position] = col(position) + coalesce("_carried._rows", lit(0))
    return (
        windowed_df.join(carryover_df, ["_slice", "_group"], "left")
        .withColumns(adjusted_columns)
        .drop("_slice", "_group", "_carried")
    )


def _build_window_columns(
    keys: Sequence[str],
    order: Sequence[str],
    position: str | None,
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> dict[str, Column]:
    asc_window = Window.partitionBy(*keys).orderBy(*order)
    # An unbounded preceding frame in reverse order is linear; an unbounded following frame is quadratic.
    desc_window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    columns = (
        {position: row_number().over(asc_window).cast("bigint")} if position else {}
    )
    for window, column_mapping in ((asc_window, previous), (desc_window, following)):
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        columns.update(
            {
                name: last(source, ignorenulls=True).over(preceding_frame)
                for name, source in column_mapping.items()
            }
        )
    return columns


def _get_slice_boundary_carryover(
    sliced_df: DataFrame,
    order: Sequence[str],
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    """Return the counts and values carried over from other slices into each slice's first and last group.

    The result has at most two rows per slice.
    """
    boundary_groups = sliced_df.groupBy("_slice").agg(
        array(F.min("_group"), F.max("_group")).alias("groups")
    )
    boundary_groups = materialize(
        boundary_groups.select("_slice", explode("groups").alias("_group"))
    )

    def sort_key_if_not_null(source: str) -> Column:
        return when(isnotnull(source), struct(*order))

    partial_aggregates = (
        sliced_df.join(boundary_groups, ["_slice", "_group"], "left_semi")
        .groupBy("_slice", "_group")
        .agg(
            count("*").alias("_rows"),
            *[
                max_by(source, sort_key_if_not_null(source)).alias(name)
                for name, source in previous.items()
            ],
            *[
                min_by(source, sort_key_if_not_null(source)).alias(name)
                for name, source in following.items()
            ],
        )
    )
    carryover_columns = _build_window_columns(
        ["_group"],
        ["_slice"],
        None,
        {name: name for name in previous},
        {name: name for name in following},
    )
    carryover_columns["_rows"] = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy("_slice")
    ) - col("_rows")
    return partial_aggregates.withColumns(carryover_columns).select(
        "_slice", "_group", struct(*carryover_columns).alias("_carried")
    )
