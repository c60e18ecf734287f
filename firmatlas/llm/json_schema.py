"""Validate JSON values against JSON Schemas with built-in Spark functions.

The supported keywords are ``type``, ``enum``, ``const``, ``required``, ``properties``,
``additionalProperties``, ``items`` and those in `_LIMIT_KEYWORDS`, at any depth. Keywords in
`_ANNOTATION_KEYWORDS` impose no constraints. Any other keyword is reported as unsupported, so an
unchecked value is never treated as valid.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    arrays_overlap,
    coalesce,
    concat,
    create_map,
    flatten,
    format_string,
    get,
    length,
    lit,
    map_entries,
    map_keys,
    rint,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

# Maps each keyword to the JSON type it applies to and the comparison (on value or length) that signals a violation.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_VALIDATED_KEYWORDS = (
    "type",
    "enum",
    "const",
    "required",
    "properties",
    "additionalProperties",
    "items",
    *_LIMIT_KEYWORDS,
)
_ANNOTATION_KEYWORDS = (
    *("$schema", "$id", "$anchor", "$comment", "$defs", "definitions"),
    *(
        "title",
        "description",
        "default",
        "examples",
        "deprecated",
        "readOnly",
        "writeOnly",
    ),
)
# A keyword whose JSON value matches its pattern uses syntax from an older draft, with different semantics.
_LEGACY_KEYWORD_PATTERNS = {
    "items": r"^\[",
    "exclusiveMinimum": "^[tf]",
    "exclusiveMaximum": "^[tf]",
    "required": "^[tf]",
}
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return get(transform(array(value), body), 0)


def find_schema_violations(value: Column, schema_text: Column) -> Column:
    """An array of texts such as ``$.stops[1].city: type``, each naming a place and the keyword it breaks.

    ``value`` is a variant. The array is empty if the value is valid, or the schema is null or not JSON.
    A place with a rule that cannot be checked gets a text such as ``$.code: unsupported schema keyword pattern``.
    """

    def validate_level(state: Column, _: Column) -> Column:
        return bind_once(
            transform(state.pending, _parse_node),
            lambda nodes: struct(
                flatten(transform(nodes, _get_child_nodes)).alias("pending"),
                concat(state.found, flatten(transform(nodes, _validate_node))).alias(
                    "found"
                ),
            ),
        )

    root = array(_make_node(lit("$"), value, try_parse_json(schema_text)))
    initial_state = struct(
        root.alias("pending"), array().cast("array<string>").alias("found")
    )
    # The number of opening braces is an upper bound on the schema's nesting depth.
    levels = split(coalesce(schema_text, lit("")), r"\{")
    return aggregate(levels, initial_state, validate_level, lambda state: state.found)


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _variant_to_map(variant: Column) -> Column:
    return try_variant_get(variant, "$", "map<string, variant>")


def _parse_node(node: Column) -> Column:
    """Parse a node's schema into a ``rules`` map, and its value into JSON text, ``members`` and ``items``."""
    type_lookup = create_map(
        *[lit(text) for entry in _TYPE_BY_FIRST_CHARACTER.items() for text in entry]
    )
    return bind_once(
        coalesce(to_json(node.value), lit("null")),
        lambda text: struct(
            node.path.alias("path"),
            node.value.alias("value"),
            text.alias("text"),
            coalesce(
                try_element_at(type_lookup, substring(text, 1, 1)), lit("number")
            ).alias("type"),
            _variant_to_map(node.value).alias("members"),
            try_variant_get(node.value, "$", "array<variant>").alias("items"),
            _variant_to_map(node.schema).alias("rules"),
            (~try_variant_get(node.schema, "$", "boolean")).alias("forbidden"),
        ),
    )


def _get_keyword_value(node: Column, keyword: str, sql_type: str = "variant") -> Column:
    return try_variant_get(try_element_at(node.rules, lit(keyword)), "$", sql_type)


def _get_child_nodes(node: Column) -> Column:
    """Return a node for each object member or array item that has a subschema."""

    def make_member_nodes(properties: Column) -> Column:
        def make_member_node(entry: Column) -> Column:
            schema = coalesce(
                try_element_at(properties, entry.key),
                _get_keyword_value(node, "additionalProperties"),
            )
            return _make_node(
                concat(node.path, lit("."), entry.key), entry.value, schema
            )

        return transform(map_entries(node.members), make_member_node)

    def make_item_node(value: Column, index: Column) -> Column:
        return _make_node(
            format_string("%s[%d]", node.path, index),
            value,
            _get_keyword_value(node, "items"),
        )

    member_nodes = bind_once(
        _get_keyword_value(node, "properties", "map<string, variant>"),
        make_member_nodes,
    )
    return F.filter(
        coalesce(member_nodes, transform(node.items, make_item_node), array()),
        lambda child: child.schema.isNotNull(),
    )


def _validate_node(node: Column) -> Column:
    number = try_variant_get(node.value, "$", "double")
    operand_by_type = {
        "number": number,
        "string": length(try_variant_get(node.value, "$", "string")),
        "array": size(node.items),
    }
    allowed_types = coalesce(
        _get_keyword_value(node, "type", "array<string>"),
        array(_get_keyword_value(node, "type", "string")),
    )
    is_integer = (node.type == "number") & (number == rint(number))
    enum_values = transform(
        _get_keyword_value(node, "enum", "array<variant>"),
        lambda enum_value: to_json(enum_value),
    )
    violations = {
        "type": ~arrays_overlap(
            allowed_types,
            array(node.type, when(is_integer, "integer").otherwise(node.type)),
        ),
        "enum": ~array_contains(enum_values, node.text),
        "const": to_json(_get_keyword_value(node, "const")) != node.text,
        "not allowed": node.forbidden,
    }
    for keyword, (json_type, violates_limit) in _LIMIT_KEYWORDS.items():
        violations[keyword] = (node.type == json_type) & violates_limit(
            operand_by_type[json_type], _get_keyword_value(node, keyword, "double")
        )
        if keyword in _LEGACY_KEYWORD_PATTERNS:
            violations[keyword] &= ~_uses_legacy_syntax(node, keyword)
    value_errors = array(
        *[
            when(is_violated, concat(node.path, lit(f": {name}")))
            for name, is_violated in violations.items()
        ]
    )

    missing_keys = array_except(
        _get_keyword_value(node, "required", "array<string>"), map_keys(node.members)
    )
    required_errors = transform(
        missing_keys, lambda name: concat(node.path, lit("."), name, lit(": required"))
    )
    return array_compact(
        concat(
            value_errors,
            coalesce(required_errors, array()),
            coalesce(_find_unsupported_keywords(node), array()),
        )
    )


def _uses_legacy_syntax(node: Column, keyword: str) -> Column:
    return to_json(_get_keyword_value(node, keyword)).rlike(
        _LEGACY_KEYWORD_PATTERNS[keyword]
    )


def _find_unsupported_keywords(node: Column) -> Column:
    unknown_keywords = F.filter(
        map_keys(node.rules),
        lambda keyword: ~keyword.isin(*_VALIDATED_KEYWORDS, *_ANNOTATION_KEYWORDS),
    )
    legacy_keywords = array(
        *[
            when(_uses_legacy_syntax(node, keyword), keyword)
            for keyword in _LEGACY_KEYWORD_PATTERNS
        ]
    )
    return transform(
        concat(unknown_keywords, legacy_keywords),
        lambda keyword: concat(
            node.path, lit(": unsupported schema keyword "), keyword
        ),
    )
