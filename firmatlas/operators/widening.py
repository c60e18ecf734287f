"""Expand the top-level fields of a JSON column into typed columns, tolerating schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    explode,
    lit,
    regexp_extract,
    schema_of_variant,
    try_element_at,
    try_parse_json,
    try_variant_get,
)

from firmatlas.functions.documents import json_scalar

# The SQL type for a field whose values all have these variant types. Other fields fall back to string.
_COLUMN_TYPES = (
    ({"BIGINT"}, "bigint"),
    ({"BIGINT", "DECIMAL", "DOUBLE"}, "double"),
    ({"BOOLEAN"}, "boolean"),
)


def expand_json_column(df: DataFrame, column: str) -> DataFrame:
    """Replace a column of JSON objects with one column per observed field, sorted by name.

    Nested values become JSON strings. Names that collide (case-insensitively) get a numeric suffix.
    """
    field_map = try_variant_get(try_parse_json(column), "$", "map<string, variant>")
    variant_type = regexp_extract(schema_of_variant("value"), "^[A-Z]+", 0)
    observed_types = (
        df.select(explode(field_map))
        .groupBy("key")
        .agg(collect_set(variant_type).alias("kinds"))
    )
    types_by_field = {
        row["key"]: set(row["kinds"]) - {"VOID"} for row in observed_types.collect()
    }

    passthrough_columns = [name for name in df.columns if name != column]
    used_names = {name.lower() for name in passthrough_columns}
    field_columns = [
        json_scalar(
            try_element_at("_members", lit(name)), _infer_column_type(variant_types)
        ).alias(_reserve_unique_name(name, used_names))
        for name, variant_types in sorted(types_by_field.items())
    ]
    return df.withColumn("_members", field_map).select(
        *passthrough_columns, *field_columns
    )


def _infer_column_type(variant_types: set[str]) -> str:
    return next(
        (
            sql_type
            for allowed, sql_type in _COLUMN_TYPES
            if variant_types and variant_types <= allowed
        ),
        "string",
    )


def _reserve_unique_name(name: str, used_names: set[str]) -> str:
    candidate, suffix = name, 1
    while not candidate or candidate.lower() in used_names:
        suffix += 1
        candidate = f"{name}_{suffix}"
    used_names.add(candidate.lower())
    return candidate
