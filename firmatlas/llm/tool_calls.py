"""Format tool-calling conversations using only built-in Spark functions.

Each message has ``conv_id``, ``turn``, ``role`` and ``text``. Tool calls are listed as JSON in
``tool_calls``, and a tool result references its call through ``tool_call_id``::

    [{"id": "b", "name": "book", "arguments": {"seats": 2}, "depends_on": ["a"]}, {"id": "a", ...}]

``name`` and ``arguments`` may also be nested under ``function``, and the arguments may be a JSON-encoded string.

Turns are already ordered, so topologically sorting a conversation's calls only requires sorting the calls
of each message, within its row; a dependency on a later turn is an error. All shuffles are keyed by
message or call, never by conversation alone, so a conversation can be arbitrarily large.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    parse_json,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from firmatlas.functions.documents import (
    get_json_field,
    with_column_evaluated_once,
    with_parsed_json,
)
from firmatlas.llm.json_schema import bind_once, find_schema_violations
from firmatlas.operators.skew import join_lookup
from firmatlas.sources.storage import materialize

_CALL_KEY = ["conversation", "id"]
_MESSAGE_KEY = ["conversation", "place"]


def format_tool_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per message, with each tool result merged into its matching call.

    ``tools`` has a ``name`` and a JSON Schema in ``parameters``. The output has ``conv_id``, ``turn``,
    ``role``, ``n_calls``, the sorted ``problems`` and ``message_json``. The JSON is canonical: keys are
    sorted recursively, there is no whitespace, and calls come after their dependencies.

    Invalid messages are kept, with their errors in ``problems``. A call error is the call ID plus one of ``no id``,
    ``repeated id`` (only the first call with that ID gets a result), ``no result``, ``result before call``,
    ``unknown tool``, ``invalid arguments``, a `find_schema_violations` message, ``unknown dependency``,
    ``later dependency`` or ``cycle`` (these calls sort last). A message error is ``invalid tool_calls``,
    or ``unlinked result`` if its ID matches no call or was already used by an earlier result.

    Duplicate rows are removed. Null is a valid conversation ID, role or text, and null turns sort first.
    Messages in the same turn are ordered by hash, and independent calls keep their input order.
    If a tool name is duplicated, its maximum schema string is used. Other columns are ignored.
    """
    content = struct("role", "text", "tool_calls", "tool_call_id")
    # Wrap the keys in structs for null-safe joins: null struct fields compare equal.
    keyed = messages.select(
        struct("conv_id").alias("conversation"),
        struct("turn", xxhash64(to_json(content)).alias("tie")).alias("place"),
        *("role", "text", "tool_calls"),
        col("tool_call_id").alias("id"),
    )
    parsed = with_parsed_json(keyed, "tool_calls").withColumn(
        "listed", get_json_field(sql_type="array<variant>")
    )

    calls = materialize(_validate_calls(_explode_ordered_calls(parsed), tools))
    first_call = F.min(struct("place", "step")).alias("first_call")
    call_ids = materialize(
        calls.filter("id IS NOT NULL").groupBy(*_CALL_KEY).agg(first_call)
    )
    results = (
        keyed.filter("id IS NOT NULL")
        .groupBy(*_CALL_KEY)
        .agg(F.min(struct("place", "text")).alias("result"))
    )
    # Both sides are unique on the join key, so there is no skew, and the build side has only narrow rows.
    links = materialize(call_ids.hint("shuffle_hash").join(results, _CALL_KEY, "left"))

    message_errors = _build_error_array(
        {
            "invalid tool_calls": col("tool_calls").isNotNull()
            & col("listed").isNull(),
            "unlinked result": col("id").isNotNull(),
        }
    )
    message_parts = [
        parsed.select(*_MESSAGE_KEY, "role", "text", message_errors.alias("problems")),
        links.filter("result IS NOT NULL").select(
            "conversation", "result.place", lit(True).alias("moved")
        ),
        _join_call_links(calls, links),
        _find_broken_dependencies(calls, call_ids),
    ]
    return _aggregate_by_message(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), message_parts)
    )


def _build_error_array(conditions: dict[str, Column]) -> Column:
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def _prefix_with_call_id(errors: Column) -> Column:
    return transform(errors, lambda error: concat_ws(": ", "id", error))


def _explode_ordered_calls(parsed: DataFrame) -> DataFrame:
    """Return one row per call, where ``step`` is its position in the message's topological order."""

    def parse_call(call: Column) -> Column:
        def get_call_field(name: str, sql_type: str) -> Column:
            top_level, nested = (
                try_variant_get(call, path, sql_type)
                for path in (f"$.{name}", f"$.function.{name}")
            )
            return coalesce(top_level, nested).alias(name)

        dependencies = coalesce(
            array_compact(try_variant_get(call, "$.depends_on", "array<string>")),
            array(),
        )
        return struct(
            try_variant_get(call, "$.id", "string").alias("id"),
            get_call_field("name", "string"),
            # Casting to string serializes an object as JSON and unquotes a JSON string.
            get_call_field("arguments", "string"),
            sort_array(array_distinct(dependencies)).alias("depends_on"),
        )

    with_calls = with_column_evaluated_once(
        parsed.filter("tool_calls IS NOT NULL"),
        "calls",
        transform("listed", parse_call),
    )
    exploded = with_calls.select(
        *_MESSAGE_KEY, posexplode(_topological_sort(col("calls"))).alias("step", "call")
    )
    return exploded.select(*_MESSAGE_KEY, "step", "call.*").distinct()


def _topological_sort(calls: Column) -> Column:
    """Sort an array of calls level by level with Kahn's algorithm, flagging calls blocked by a cycle as ``stuck``."""

    def make_state(sorted_calls: Column, pending_calls: Column) -> Column:
        return struct(sorted_calls.alias("placed"), pending_calls.alias("waiting"))

    def is_blocked(entry: Column) -> Column:
        return size(entry.needs) > 0

    def init_state(ids: Column) -> Column:
        entries = transform(
            calls,
            lambda call: call.withField("needs", array_intersect(call.depends_on, ids)),
        )
        return make_state(F.slice(entries, 1, 0), entries)

    def remove_dependencies(entries: Column, ids: Column) -> Column:
        return transform(
            entries,
            lambda entry: entry.withField("needs", array_except(entry.needs, ids)),
        )

    def process_level(state: Column, _: Column) -> Column:
        def append_ready(ready: Column) -> Column:
            pending_calls = bind_once(
                ready.id,
                lambda ids: remove_dependencies(
                    F.filter(state.waiting, is_blocked), ids
                ),
            )
            return make_state(concat(state.placed, ready), pending_calls)

        return bind_once(
            F.filter(state.waiting, lambda entry: ~is_blocked(entry)), append_ready
        )

    def finish(state: Column) -> Column:
        entries = concat(state.placed, state.waiting)
        return transform(
            entries,
            lambda entry: entry.withField("stuck", is_blocked(entry)).dropFields(
                "needs"
            ),
        )

    return aggregate(calls, bind_once(calls.id, init_state), process_level, finish)


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Convert ``arguments`` to canonical JSON and record per-call validation errors in ``problems``."""
    schemas = tools.groupBy("name").agg(
        F.max("parameters").alias("parameters"), lit(True).alias("known")
    )
    with_schemas = join_lookup(
        calls, materialize(schemas), "name", spread_by=[*_MESSAGE_KEY, "step"]
    )
    parsed = with_parsed_json(with_schemas.fillna({"arguments": "{}"}), "arguments")
    is_json = col("document").isNotNull()
    errors = concat(
        _build_error_array(
            {
                "no id": col("id").isNull(),
                "cycle": col("stuck"),
                "unknown tool": col("known").isNull(),
                "invalid arguments": ~is_json,
            }
        ),
        when(
            is_json, find_schema_violations(get_json_field(), col("parameters"))
        ).otherwise(array()),
    )
    arguments = to_json(
        when(is_json, get_json_field()).otherwise(col("arguments").cast("variant"))
    )
    return parsed.select(
        *_MESSAGE_KEY,
        "step",
        "id",
        "name",
        "depends_on",
        arguments.alias("arguments"),
        errors.alias("problems"),
    )


def _join_call_links(calls: DataFrame, links: DataFrame) -> DataFrame:
    is_first = struct("place", "step") == col("first_call")
    has_result = col("result").isNotNull()
    errors = _build_error_array(
        {
            "repeated id": ~is_first,
            "no result": is_first & ~has_result,
            "result before call": is_first
            & has_result
            & (struct("result.place.turn") < struct("place.turn")),
        }
    )
    call = struct(
        "step",
        "id",
        "name",
        "arguments",
        "depends_on",
        when(is_first, col("result.text")).alias("result"),
    )
    return join_lookup(calls, links, _CALL_KEY, spread_by=["place", "step"]).select(
        *_MESSAGE_KEY,
        call.alias("call"),
        _prefix_with_call_id(concat("problems", errors)).alias("problems"),
    )


def _find_broken_dependencies(calls: DataFrame, call_ids: DataFrame) -> DataFrame:
    dependencies = calls.select(
        *_MESSAGE_KEY, "id", explode("depends_on").alias("needed")
    )
    errors = _build_error_array(
        {
            "unknown dependency": col("first_call").isNull(),
            "later dependency": col("first_call.place") > col("place"),
        }
    )
    joined = join_lookup(
        dependencies,
        call_ids.withColumnRenamed("id", "needed"),
        ["conversation", "needed"],
    )
    return joined.select(
        *_MESSAGE_KEY, _prefix_with_call_id(errors).alias("problems")
    ).filter("size(problems) > 0")


def _aggregate_by_message(message_parts: DataFrame) -> DataFrame:
    """Merge partial rows into one row per message. Collected arrays are bounded by the message's call count."""
    aggregated = message_parts.groupBy(*_MESSAGE_KEY).agg(
        *[F.max(name).alias(name) for name in ("role", "text", "moved")],
        sort_array(collect_list("call")).alias("calls"),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
    )
    calls = transform(
        "calls",
        lambda call: call.dropFields("step").withField(
            "arguments", parse_json(call.arguments)
        ),
    )
    base_message = struct("role", col("text").alias("content"))
    # Variants store object keys in sorted order.
    with_calls = to_variant_object(base_message.withField("tool_calls", calls))
    message = when(size("calls") > 0, with_calls).otherwise(
        to_variant_object(base_message)
    )
    return aggregated.filter("moved IS NULL").select(
        "conversation.conv_id",
        "place.turn",
        "role",
        size("calls").cast("bigint").alias("n_calls"),
        "problems",
        to_json(message).alias("message_json"),
    )
