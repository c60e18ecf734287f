"""Test the generic DataFrame operators against built-in windows, joins and hand-computed results."""

import json
import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    first,
    last,
    lit,
    row_number,
    spark_partition_id,
    upper,
    when,
)

from firmatlas.operators import conform, profiling
from firmatlas.operators.collapse import (
    first_non_null_by_key,
    first_row_by_key,
    last_row_by_key,
)
from firmatlas.operators.deliveries import split_into_batches
from firmatlas.operators.intervals import merge_intervals
from firmatlas.operators.ordering import (
    along_groups,
    assign_batches,
    add_global_row_numbers,
)
from firmatlas.operators.skew import detect_hot_key_hashes, join_lookup, salted_join
from firmatlas.operators.widening import expand_json_column
from firmatlas.sources.storage import materialize
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about a third of the rows share one hot key and a sixth have a null key."""
    rng = random.Random(3)
    rows = [
        (
            row_no,
            rng.choice(["hot", "hot", None, *[f"k{rng.randint(0, 400)}"] * 3]),
            rng.choice([None] * 5 + [row_no]),
        )
        for row_no in rng.sample(range(10**12), 900)
    ]
    return materialize(
        spark.createDataFrame(rows, "row_no bigint, key string, value bigint")
    )


def test_deduplicates_by_first_non_null_first_row_and_last_row(spark):
    rows = [
        (3, "a", "y", "q"),
        (1, "a", None, "p"),
        (2, "a", "x", None),
        (5, "b", "z", None),
        (4, "b", "", None),
    ]
    df = spark.createDataFrame(
        rows, "row_no int, key string, `Num. dept.` string, other string"
    ).repartition(3)
    assert_same_rows(
        first_non_null_by_key(df, "key"), [("a", "x", "p"), ("b", "", None)]
    )
    assert_same_rows(
        first_row_by_key(df, ["key"]), [(1, "a", None, "p"), (4, "b", "", None)]
    )
    assert_same_rows(
        last_row_by_key(df, ["key"], ["other", "row_no"]),
        [(3, "a", "y", "q"), (5, "b", "z", None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, as_if_large, how):
    rows = [("hot", 1), ("hot", 2), (None, 3), *[(f"k{i}", i) for i in range(200)]]
    lookup_df = spark.createDataFrame(rows, "key string, label int")
    assert_same_rows(
        join_lookup(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_join_lookup_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), "key").withColumn(
        "task", spark_partition_id()
    )
    partition_ids = [row.task for row in joined_df.collect() if row.key == "hot"]
    assert max(map(partition_ids.count, set(partition_ids))) < 0.6 * len(partition_ids)


def test_salted_join_handles_skew_on_either_side(spark, as_if_large):
    def make_df(value_col, keys):
        return spark.createDataFrame(
            [(n, key, n) for n, key in enumerate(keys)],
            f"row_no int, key string, {value_col} int",
        )

    left_df = make_df("site", [*["left", "both", None] * 60, "right", "cold", "lonely"])
    right_df = make_df(
        "company", [*["right", "both", None] * 60, "left", "cold", "cold"]
    )
    joined_df = salted_join(left_df, right_df, "key")
    assert_same_rows(joined_df, left_df.join(right_df.drop("row_no"), "key"))
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    for key in ("left", "right", "both"):
        partition_ids = [row.task for row in rows if row.key == key]
        assert max(map(partition_ids.count, set(partition_ids))) < 0.6 * len(
            partition_ids
        )


def test_join_lookup_matches_keys_of_different_types(spark, as_if_large):
    facts_df = spark.range(100).selectExpr("id AS row_no", "7L AS key")
    assert (
        join_lookup(facts_df, spark.sql("SELECT 7 AS key"), "key", "inner").count()
        == 100
    )


def test_hot_key_detection_skips_small_tables(skewed):
    assert detect_hot_key_hashes(skewed, ["key"]) == []


def test_join_lookup_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        join_lookup(skewed, skewed, "key", "full")


def test_along_groups_matches_plain_window(skewed, as_if_large):
    # Only the earliest rows have this value, so it must be forward-filled across slices where it is always null.
    df = skewed.withColumn("rare", when(col("row_no") < 5 * 10**10, col("row_no")))
    window = Window.partitionBy("key").orderBy("row_no")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        row_number().over(window),
        last("value", True).over(preceding),
        last("rare", True).over(preceding),
        first("value", True).over(following),
    )
    actual_df = along_groups(
        df,
        ["key"],
        ["row_no"],
        "place",
        {"before": "value", "long_ago": "rare"},
        {"after": "value"},
    )
    assert_same_rows(actual_df, expected_df)


def test_global_row_numbers_are_consecutive_across_slices(skewed, as_if_large):
    numbered_df = add_global_row_numbers(skewed, ["row_no"], "place").select(
        "place", "row_no"
    )
    assert_same_rows(
        numbered_df, enumerate(sorted(row.row_no for row in skewed.collect()), start=1)
    )


def test_assign_batches_leaves_only_last_batch_partial(spark, as_if_large):
    keys_df = spark.createDataFrame([(key,) for key in "ecadb"], "key string")
    assert_same_rows(
        assign_batches(keys_df, ["key"], 2),
        [("a", 1, 1), ("b", 1, 2), ("c", 2, 1), ("d", 2, 2), ("e", 3, 1)],
    )
    with pytest.raises(ValueError, match="at least one"):
        assign_batches(keys_df, ["key"], 0)


@pytest.mark.parametrize("count", [1, 3])
def test_split_into_batches_includes_each_row_exactly_once(skewed, count):
    batches = split_into_batches(skewed, "row_no", count)
    assert [batch.isEmpty() for batch in batches] == [False] * count
    assert_same_rows(conform.union_all(batches), skewed)


def test_merges_overlapping_and_adjacent_intervals(spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, 3),
        ("a", 2, 3),
        ("a", 10, 10),
        ("a", 12, 14),
        ("b", 11, 11),
    ]
    merged_df = merge_intervals(
        spark.createDataFrame(rows, "key string, first int, last int"), ["key"]
    )
    assert_same_rows(
        merged_df, [("a", 1, 10, 4, None), ("a", 12, 14, 1, 1), ("b", 11, 11, 1, None)]
    )


def test_conform_casts_normalises_and_fills_missing_columns(spark):
    df = spark.createDataFrame([(7, "a")], "`Num. dept.` int, name string")
    conformed_df = conform.conform(
        df, {"department": "Num. dept.", "loud": ("name", upper), "absent": "nowhere"}
    )
    assert conformed_df.dtypes == [
        ("department", "string"),
        ("loud", "string"),
        ("absent", "string"),
    ]
    assert_same_rows(conformed_df, [("7", "A", None)])


def test_serializes_nested_columns_to_json(spark):
    df = spark.sql(
        "SELECT 1 AS n, struct(int(NULL) AS a) AS s, array(1) AS l, map('k', 2) AS m, parse_json('[true]') AS v"
    )
    assert_same_rows(
        conform.nested_to_json(df), [(1, '{"a":null}', "[1]", '{"k":2}', "[true]")]
    )


def test_null_counts_as_one_distinct_key(spark):
    keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert_same_rows(profiling.compute_key_stats(keys_df, "key"), [(3, 2)])


def test_top_null_columns_rounds_half_up_and_handles_special_column_names(spark):
    df = spark.range(800).selectExpr(
        "nullif(id, 0) AS `Secteur d'activité`", "id AS `Num. dept.`"
    )
    assert profiling.top_null_columns(df).collect() == [
        ("Secteur d'activité", 1, 0.13),
        ("Num. dept.", 0, 0.0),
    ]


def test_expand_json_column_handles_schema_drift(spark):
    rows = [
        (1, '{"score": 4, "n": 1, "ok": true, "id": "x", "mixed": 1}'),
        (2, '{"score": 5.5, "n": null, "N": {"a": null}, "mixed": "one", "a.b": []}'),
        (3, None),
    ]
    df = spark.createDataFrame(rows, "id int, payload string")
    expanded_df = expand_json_column(df, "payload")
    assert expanded_df.schema.simpleString() == (
        "struct<id:int,N:string,a.b:string,id_2:string,mixed:string,n_2:bigint,ok:boolean,score:double>"
    )
    expected = [
        (1, None, None, "x", "1", 1, True, 4.0),
        (2, '{"a":null}', "[]", None, "one", None, None, 5.5),
    ]
    assert_same_rows(expanded_df, [*expected, (3, *[None] * 7)])


def test_expand_json_column_handles_wide_schema(spark):
    fields = {f"f{i:03d}": i for i in range(600)}
    assert (
        expand_json_column(
            spark.range(1).select(lit(json.dumps(fields)).alias("text")), "text"
        )
        .first()
        .asDict()
        == fields
    )
