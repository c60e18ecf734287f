"""Tests for linking, ordering, validating and serialising tool calls. All chats and tools are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, parse_json, sort_array

from firmatlas.llm.json_schema import find_schema_violations
from firmatlas.llm.tool_calls import format_tool_chats
from tests.llm.helpers import make_df

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string, tool_calls string, tool_call_id string"
TOOLS = [
    ("find", '{"type": "object", "required": ["city"]}'),
    ("free", None),
    ("free", None),
    (None, "{}"),
]
CHAINED_CALL_IDS = [f"c{i}" for i in range(60)]
LONG_TEXT = 'é"\n' * 300_000


def make_tool_call(call_id, *depends_on, name="free", **extra_fields):
    return {"id": call_id, "name": name, "depends_on": depends_on, **extra_fields}


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, json.dumps(calls)


def make_tool_responses(conv_id, turn, *call_ids):
    return [
        (conv_id, turn, "tool", f"{call_id} at {turn}", None, call_id)
        for call_id in call_ids
    ]


@pytest.fixture(scope="module")
def chats(spark):
    """Map each conversation id to its (problems, message_json) pairs in turn order."""
    chained_calls = [
        make_tool_call(call_id, *CHAINED_CALL_IDS[:i][-2:])
        for i, call_id in enumerate(CHAINED_CALL_IDS)
    ]
    random.Random(0).shuffle(chained_calls)
    nested_call = {
        "id": "a",
        "function": {
            "name": "find",
            "arguments": '{"z": [1, {"b": null, "a": "é"}], "city": "Oslo"}',
        },
    }
    rows = [
        *[
            (1, 0, "user", "Hi"),
            make_assistant_message(1, 1, make_tool_call("b", "a"), nested_call),
            *make_tool_responses(1, 2, "a", "b"),
        ]
        * 2,
        *[
            make_assistant_message(2, 0, *chained_calls),
            *make_tool_responses(2, 1, *CHAINED_CALL_IDS),
        ],
        *[
            make_assistant_message(
                3,
                0,
                make_tool_call("a", "b"),
                make_tool_call("b", "a"),
                make_tool_call("c", "a"),
                make_tool_call("d"),
            ),
            *make_tool_responses(3, 1, *"abcd"),
        ],
        *[
            make_assistant_message(4, 0, make_tool_call("a", "b", "x")),
            make_assistant_message(4, 2, make_tool_call("b", "a")),
            *make_tool_responses(4, 1, "a", "b"),
        ],
        *[
            make_assistant_message(5, 0, make_tool_call("a"), make_tool_call("b")),
            make_assistant_message(5, 3, make_tool_call("a")),
            *make_tool_responses(5, 1, "a"),
            *make_tool_responses(5, 2, "a"),
        ],
        make_assistant_message(
            6,
            0,
            make_tool_call("a", name="find"),
            make_tool_call("b", name="lost"),
            make_tool_call("c", arguments="{} x"),
            make_tool_call(None),
        ),
        *make_tool_responses(6, 1, *"abc"),
        *[
            (7, 0, "assistant", LONG_TEXT, "[{"),
            (7, 1, "assistant", "", "[]"),
            (7, 2, "assistant", "", "[5]"),
        ],
        *[
            (None,),
            (None,),
            make_assistant_message(None, 1, make_tool_call("a")),
            *make_tool_responses(None, 2, "a"),
        ],
    ]
    formatted_df = format_tool_chats(
        make_df(spark, rows, MESSAGE_SCHEMA),
        make_df(spark, TOOLS, "name string, parameters string"),
    )
    messages_by_conv_id = {}
    for row in sorted(formatted_df.collect(), key=lambda row: row.turn or 0):
        messages_by_conv_id.setdefault(row.conv_id, []).append(
            (row.problems, row.message_json)
        )
    return messages_by_conv_id


def get_tool_call_values(message, field="id"):
    return [call[field] for call in json.loads(message[1])["tool_calls"]]


def test_merges_results_into_calls_and_deduplicates_rows(chats):
    assert chats[1] == [
        ([], '{"content":"Hi","role":"user"}'),
        (
            [],
            '{"content":null,"role":"assistant","tool_calls":['
            '{"arguments":{"city":"Oslo","z":[1,{"a":"é","b":null}]},'
            '"depends_on":[],"id":"a","name":"find","result":"a at 2"},'
            '{"arguments":{},"depends_on":["a"],"id":"b","name":"free","result":"b at 2"}]}',
        ),
    ]


def test_all_json_is_canonical(chats):
    for _, text in (message for messages in chats.values() for message in messages):
        assert text == json.dumps(
            json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )


def test_long_dependency_chain_is_topologically_sorted(chats):
    [message] = chats[2]
    assert message[0] == [] and get_tool_call_values(message) == CHAINED_CALL_IDS


def test_calls_in_or_downstream_of_a_cycle_are_sorted_last(chats):
    [message] = chats[3]
    assert message[0] == ["a: cycle", "b: cycle", "c: cycle"] and get_tool_call_values(
        message
    ) == list("dabc")


def test_dependencies_and_results_must_follow_turn_order(chats):
    expected = [
        ["a: later dependency", "a: unknown dependency"],
        ["b: result before call"],
    ]
    assert [problems for problems, _ in chats[4]] == expected


def test_duplicate_id_links_first_call_to_first_result(chats):
    assert [problems for problems, _ in chats[5]] == [
        ["b: no result"],
        ["unlinked result"],
        ["a: repeated id"],
    ]
    assert get_tool_call_values(chats[5][0], "result") + get_tool_call_values(
        chats[5][2], "result"
    ) == ["a at 1", None, None]


def test_invalid_calls_are_retained_and_reported(chats):
    [message] = chats[6]
    assert message[0] == [
        "a: $.city: required",
        "b: unknown tool",
        "c: invalid arguments",
        "no id",
    ]
    assert get_tool_call_values(message, "arguments") == [{}, {}, "{} x", {}]
    assert [problems for problems, _ in chats[7]] == [
        ["invalid tool_calls"],
        [],
        ["no id", "unknown tool"],
    ]
    assert json.loads(chats[7][0][1])["content"] == LONG_TEXT


def test_null_keys_and_fields_are_treated_as_regular_values(chats):
    null_message, message = chats[None]
    assert null_message == (
        [],
        '{"content":null,"role":null}',
    ) and get_tool_call_values(message, "result") == ["a at 2"]


def test_empty_input_returns_no_rows_and_plan_uses_no_python_udfs(spark, capsys):
    formatted_df = format_tool_chats(
        make_df(spark, [], MESSAGE_SCHEMA),
        make_df(spark, [], "name string, parameters string"),
    )
    formatted_df.explain()
    assert formatted_df.isEmpty() and not re.search(
        "Python|Arrow|Pandas", capsys.readouterr().out
    )


def test_validates_schema_keywords_at_any_depth(spark):
    stop_schema = {
        "properties": {"city": {"type": "string"}},
        "required": ["city"],
        "additionalProperties": False,
    }
    cases = [
        ({"type": "integer"}, 2.0, []),
        ({"type": "integer"}, 2.5, ["$: type"]),
        ({"type": "number"}, "2", ["$: type"]),
        ({"type": "integer", "minimum": 5}, True, ["$: type"]),
        ({"type": ["string", "null"]}, None, []),
        ({"type": "string"}, None, ["$: type"]),
        ({"enum": [1, "a", None, {"x": 1, "y": 2}]}, {"y": 2, "x": 1}, []),
        ({"enum": [1, "a", None]}, "1", ["$: enum"]),
        ({"const": "a"}, "b", ["$: const"]),
        ({"minimum": 1, "exclusiveMaximum": 1}, 1, ["$: exclusiveMaximum"]),
        ({"maxLength": 1, "maximum": 1}, "22", ["$: maxLength"]),
        (
            {"minItems": 3, "items": {"type": "boolean"}},
            [True, None],
            ["$: minItems", "$[1]: type"],
        ),
        ({"required": ["a"]}, [], []),
        (
            {"required": ["a"], "properties": {"a": {"type": "string"}}},
            {"a": None},
            ["$.a: type"],
        ),
        ({"additionalProperties": {"type": "array"}}, {"a.b": {}}, ["$.a.b: type"]),
        (
            {"properties": {"stops": {"items": stop_schema}}},
            {"stops": [{"city": "Oslo"}, {"city": 1}, {"town": "Bern"}], "other": 1},
            [
                "$.stops[1].city: type",
                "$.stops[2].city: required",
                "$.stops[2].town: not allowed",
            ],
        ),
    ]
    df = make_df(
        spark,
        [(json.dumps(s), json.dumps(v)) for s, v, _ in cases],
        "schema string, value string",
    )
    violations_df = df.select(
        sort_array(find_schema_violations(parse_json("value"), col("schema")))
    )
    assert [violations for (violations,) in violations_df.collect()] == [
        expected for *_, expected in cases
    ]


def test_reports_unsupported_schema_keywords(spark):
    unsupported = "{}: unsupported schema keyword {}".format
    cases = [
        *[
            ({name: [{"type": "string"}]}, 1, [unsupported("$", name)])
            for name in ("anyOf", "oneOf", "allOf")
        ],
        (
            {"properties": {"code": {"pattern": "^a$"}}},
            {"code": "b"},
            [unsupported("$.code", "pattern")],
        ),
        (
            {"items": {"$ref": "#/$defs/a"}, "$defs": {"a": False}},
            [1],
            [unsupported("$[0]", "$ref")],
        ),
        (
            {"maximum": 1, "multipleOf": 2},
            3,
            ["$: maximum", unsupported("$", "multipleOf")],
        ),
        ({"items": [{"type": "string"}]}, [1], [unsupported("$", "items")]),
        (
            {"maximum": 9, "exclusiveMaximum": True},
            5,
            [unsupported("$", "exclusiveMaximum")],
        ),
        ({"properties": {"code": {"pattern": "^a$"}}}, {}, []),
        (
            {
                "title": "t",
                "properties": {"pattern": {"description": "d", "default": {"not": 1}}},
            },
            {"pattern": 1},
            [],
        ),
    ]
    df = make_df(
        spark,
        [(json.dumps(s), json.dumps(v)) for s, v, _ in cases],
        "schema string, value string",
    )
    violations_df = df.select(
        sort_array(find_schema_violations(parse_json("value"), col("schema")))
    )
    assert [violations for (violations,) in violations_df.collect()] == [
        expected for *_, expected in cases
    ]
