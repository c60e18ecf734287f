"""Strict JSON parsing for response bodies, which are often truncated, padded or not JSON at all."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    explode,
    is_variant_null,
    lit,
    schema_of_variant,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from firmatlas.session import apply_runtime_settings

# JSON type names, keyed by the first three letters of the SQL type that Spark infers for a variant value.
JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
}


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, no matter how often it is referenced.

    Catalyst inlines the expression of a regular column into every filter that references it. It
    cannot inline the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def with_parsed_json(df: DataFrame, text: Column | str = "body") -> DataFrame:
    """Parse ``text`` into the ``document`` column, which is null unless the entire string is valid JSON.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is parsed
    as ``[text, sentinel]``, with its own hash as the sentinel: the sentinel is the second element
    only if the text was exactly one value. Read the column with `get_json_field`.
    """
    apply_runtime_settings(df.sparkSession)
    sentinel = xxhash64(text)
    wrapped_json = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_valid = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    parsed_df = with_column_evaluated_once(df, "_sealed", wrapped_json)
    return with_column_evaluated_once(
        parsed_df, "document", when(is_valid, col("_sealed"))
    ).drop("_sealed")


def get_json_field(path: str = "", sql_type: str = "variant") -> Column:
    """Extract the value at a JSON path in ``document``, such as ``.results[0]``, as the given SQL type.

    Return null if the path is missing or the value cannot be cast to that type.
    """
    return try_variant_get("document", f"$[0]{path}", sql_type)


def json_type(variant: Column | str) -> Column:
    """Return a variant's JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_map = create_map(
        *[lit(text) for entry in JSON_TYPES.items() for text in entry]
    )
    return try_element_at(type_map, substring(schema_of_variant(variant), 1, 3))


def json_text(variant: Column | str) -> Column:
    """Serialise a variant as compact JSON; a JSON null becomes a SQL null."""
    return when(~is_variant_null(variant), to_json(variant))


def json_scalar(variant: Column | str, sql_type: str) -> Column:
    """Cast a variant to the given SQL type; return null if the cast fails."""
    return try_variant_get(variant, "$", sql_type)


def json_integer(variant: Column | str) -> Column:
    """Return the value only if it is a JSON integer literal; numeric strings and decimals yield null."""
    return when(schema_of_variant(variant) == "BIGINT", json_scalar(variant, "bigint"))
