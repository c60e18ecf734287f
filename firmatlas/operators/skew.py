"""Skew-aware joins that broadcast small tables and salt hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from firmatlas.functions.text import quoted
from firmatlas.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.firmatlas.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

# Expected number of sampled rows for a key that is exactly at the hot key threshold.
MIN_HOT_KEY_SAMPLE_COUNT = 100
# Only the most frequent keys are salted. Any other key has at most 0.1% of the rows and is joined normally.
MAX_HOT_KEYS = 1_000
SALTS_PER_PARTITION = 4

# Logical plan nodes that never output more rows than they receive.
_NON_EXPANDING_PLAN_NODES = {
    "Project",
    "Filter",
    "Aggregate",
    "Union",
    "Sort",
    "Window",
    "LocalLimit",
    "GlobalLimit",
}


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame is known to be small enough to broadcast.

    The total size of its stored inputs must be within ``spark.sql.autoBroadcastJoinThreshold``, and no
    plan node may increase the row count. The optimizer's size estimate for derived tables is not used,
    because after parsing or exploding it can be too low by a factor of hundreds.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    return _inputs_fit_broadcast_threshold(df) and _is_non_expanding_plan(plan)


def _inputs_fit_broadcast_threshold(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    inputs = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return (
        sum(
            int(inputs.apply(index).stats().sizeInBytes())
            for index in range(inputs.size())
        )
        <= threshold
    )


def _is_non_expanding_plan(plan) -> bool:
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    return (
        not children
        or plan.nodeName() in _NON_EXPANDING_PLAN_NODES
        and all(map(_is_non_expanding_plan, children))
    )


def detect_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample the keys and return the hashes of those with too many rows for one task.

    The hashes only affect how work is distributed, never query results.
    """
    if _inputs_fit_broadcast_threshold(df):
        return []
    hot_key_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, MIN_HOT_KEY_SAMPLE_COUNT / hot_key_threshold)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=1)
        .groupBy(xxhash64(*keys).alias("hash"))
        .count()
    )
    hot_keys = (
        sample_counts.filter(col("count") >= hot_key_threshold * fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row["hash"] for row in hot_keys.collect()]


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    The lookup is broadcast if it passes `is_broadcastable`. Otherwise hot keys are salted across many
    tasks, and only their lookup rows are replicated for every salt. Adaptive query execution cannot
    handle this skew when the lookup comes directly from an aggregation.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The salt is a hash of the
    ``spread_by`` columns (by default ``row_no`` if present, otherwise all columns), so partitioning
    is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined with how={how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return facts.join(broadcast(lookup), keys, how)
    widened_keys = _cast_keys_to_common_types(facts, lookup, keys)
    hot_key_hashes = detect_hot_key_hashes(facts.select(*widened_keys), keys)
    if not hot_key_hashes:
        return facts.join(lookup, keys, how)

    if spread_by is None:
        spread_by = ["row_no"] if "row_no" in facts.columns else facts.columns
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    salt_count = when(
        xxhash64(*widened_keys).isin(hot_key_hashes), max_salts
    ).otherwise(1)
    salted_facts = facts.withColumn("_salt", _hash_salt(salt_count, spread_by))
    replicated_lookup = lookup.withColumn("_salt", _explode_salts(salt_count))
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str = "row_no"
) -> DataFrame:
    """Inner join two tables, either of which may have hot keys.

    A key's rows are salted on each side where it is hot and replicated for every salt of the other
    side. Both tables need the ``spread_by`` column; the result keeps the one from ``left``.
    """
    if is_broadcastable(right):
        return left.join(broadcast(right.drop(spread_by)), key)
    widened_keys = _cast_keys_to_common_types(left, right, [key])
    hot_hashes_by_side = [
        detect_hot_key_hashes(side.select(*widened_keys), [key])
        for side in (left, right)
    ]
    if not any(hot_hashes_by_side):
        return left.join(right.drop(spread_by), key)

    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    is_hot_left, is_hot_right = (
        xxhash64(*widened_keys).isin(hashes) for hashes in hot_hashes_by_side
    )
    left_salt_count, right_salt_count = (
        when(is_hot_left & is_hot_right, math.isqrt(max_salts))
        .when(is_hot, max_salts)
        .otherwise(1)
        for is_hot in (is_hot_left, is_hot_right)
    )
    left = left.withColumns(
        {
            "_left_part": _hash_salt(left_salt_count, [spread_by]),
            "_right_part": _explode_salts(right_salt_count),
        }
    )
    right = right.withColumns(
        {
            "_left_part": _explode_salts(left_salt_count),
            "_right_part": _hash_salt(right_salt_count, [spread_by]),
        }
    )
    return left.join(right.drop(spread_by), [key, "_left_part", "_right_part"]).drop(
        "_left_part", "_right_part"
    )


def _cast_keys_to_common_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to types common to both sides.

    Both sides identify hot keys by hash, and equal values of different types hash differently.
    """
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return [col(quoted(field.name)).cast(field.dataType) for field in common_schema]


def _hash_salt(salt_count: Column, spread_by: Sequence[str]) -> Column:
    return pmod(xxhash64(*map(quoted, spread_by)), salt_count).cast("int")


def _explode_salts(salt_count: Column) -> Column:
    return explode(sequence(lit(0), salt_count - 1))
