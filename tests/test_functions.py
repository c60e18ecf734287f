"""Edge-case tests for column functions. The malformed response bodies and contact details are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from firmatlas.functions import codes, contacts, responses, text
from firmatlas.functions.documents import get_json_field, with_parsed_json
from firmatlas.plans.enrichment import extract_first_result

EXAMPLES = {
    codes.normalize_postal_code: {
        "1000": "01000",
        "75 001": "75001",
        "2a-004": "2A004",
        "[ND]": "000ND",
        "": "00000",
        "123456": "123456",
        "é٣": "00000",
        None: None,
    },
    codes.normalize_industry_code: {
        "62.01z": "6201Z",
        "..": "",
        "ß_1": "1",
        None: None,
    },
    codes.pad_siren: {
        "7": "000000007",
        "": "000000000",
        "1234567890": "1234567890",
        "😀": "00000000😀",
        None: None,
    },
    codes.compose_siret: {
        ("1", "1"): "00000000100001",
        ("1", None): None,
        (None, "1"): None,
    },
    codes.clean_siret: {
        "123 456 789 00012": "12345678900012",
        "42": "00000000000042",
        "abc": "0" * 14,
        "1" * 15: "1" * 15,
    },
    codes.is_siret: {
        "1" * 14: True,
        "1" * 14 + "\n": False,
        "1" * 13: False,
        "٣" * 14: False,
    },
    codes.strip_first_dot: {
        "62.01z": "6201z",
        "6.2.0": "62.0",
        "a\n.b": "a\nb",
        "62": "62",
    },
    text.strip: {" \t a b \x85": "a b", "\x1fa": "\x1fa", " ": ""},
    text.squeeze: {" a b \n c\t": "a b c", "a  b": "a b"},
    text.fold: {" ÉCO  Toit": "éco toit"},
    text.words: {"L'Été-2 (SARL)": ["l", "ete", "2", "sarl"], None: []},
    text.null_if_token: {
        "NA": None,
        "na": "na",
        "": None,
        " ": " ",
        "2A001": None,
        "[ND]": None,
    },
    text.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-1-1": None,
        "2025-01-01 ": None,
    },
    contacts.format_address: {
        ("12", None, " DU  PORT", "01000", "BOURG"): "12 DU PORT 01000 BOURG",
        (None,) * 5: "",
    },
    contacts.lead_name: {
        ("", "SIGN", "LEA", "MARTIN"): "",
        (None, "SIGN", "LEA", "MARTIN"): "SIGN",
        (None, None, "LEA", "MARTIN"): "LEA MARTIN",
        (None, None, None, "MARTIN"): None,
    },
    contacts.legal_name: {
        (None, " MARTIN ", "LEA"): "MARTIN",
        (None, None, "LEA"): "LEA",
        (None, None, None): "",
    },
    contacts.usable_phone: {
        "00.11.22.33.44": "0011223344",
        "00 00 00 00 00": None,
        "+33 0 11 22 33 44": None,
    },
    contacts.usable_email: {" A@Firm.example ": "a@firm.example", "none": None},
    responses.render_url: {
        (
            "{siren}/{siret}/{siren}?$1",
            "12345678900012",
        ): "123456789/12345678900012/123456789?$1"
    },
}


@pytest.mark.parametrize("function", EXAMPLES)
def test_column_function_returns_expected_values(spark, function):
    input_rows = [
        args if isinstance(args, tuple) else (args,) for args in EXAMPLES[function]
    ]
    df = spark.createDataFrame(
        input_rows, ", ".join(f"c{index} string" for index in range(len(input_rows[0])))
    )
    assert [row[0] for row in df.select(function(*df.columns)).collect()] == list(
        EXAMPLES[function].values()
    )


def test_strip_and_squeeze_use_same_whitespace_characters(spark):
    characters_df = spark.createDataFrame(
        [(chr(code),) for code in range(1, 0x3100)], "c string"
    )
    for function in (text.strip, text.squeeze):
        assert (
            "".join(
                row.c for row in characters_df.filter(function("c") == "").collect()
            )
            == text.WHITE_SPACE
        )


def test_parses_only_strictly_valid_json(spark):
    valid_cases = {'{"a": 1}': "1", ' {"a": 1}\n': "1", '{"a": 1, "a": 2}': "2"}
    invalid_bodies = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},0]',
        '{"a": 1}{"a": 1}',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        "",
    ]
    bodies_df = spark.createDataFrame(
        [(body,) for body in [*valid_cases, *invalid_bodies, None]], "body string"
    )
    parsed_df = with_parsed_json(bodies_df).filter("document IS NOT NULL")
    assert (
        dict(parsed_df.select("body", get_json_field(".a", "string")).collect())
        == valid_cases
    )


def test_search_statuses(spark):
    cases = [
        (200, '{"results": [{"nom_complet": "A"}, {"nom_complet": "B"}]}', "success"),
        (200, '{"results": [{}], "error": "ignored"}', "success"),
        (200, '{"results": []}', "no_data"),
        (200, '{"results": null, "error": 3}', "no_data"),
        (200, '{"error": "index_busy"}', "index_busy"),
        (200, "[]", "unknown"),
        (200, "null", "unknown"),
        (200, '{"results": [', "network_error"),
        (200, None, "network_error"),
        (None, None, "network_error"),
        (404, '{"results": [{"nom_complet": "A"}]}', "not_found"),
        (503, None, "api_error"),
    ]
    responses_df = spark.createDataFrame(
        cases, "status_code int, body string, expected string"
    )
    rows_with_errors = extract_first_result(responses_df).collect()
    assert [row.api_status for row in rows_with_errors] == [
        expected for _, _, expected in cases
    ]
    assert [row.nom_complet for row in rows_with_errors] == ["A"] + [None] * 11
    rows_without_errors = extract_first_result(
        responses_df, keep_errors=False
    ).collect()
    assert [row.api_status for row in rows_without_errors] == ["success"] * 2 + [
        "no_data"
    ] * 10


def test_response_validation(spark):
    cases = [
        (None, None, "json", "request_error: timed out"),
        (401, "{}", "json", "http_401"),
        (200, "{bad", "json", "invalid_json"),
        (200, None, "json", "invalid_json"),
        *[(200, body, "json", "empty_json") for body in ("null", "{ }", "\n[]")],
        (200, '{"error": "x"}', "json", "json_error:x"),
        (200, '{"error": "false"}', "json", "json_error:false"),
        (200, '{"error": {"z": 1, "a": 2}}', "json", 'json_error:{"z":1,"a":2}'),
        *[
            (200, body, "json", "ok")
            for body in (
                '{"error": false}',
                '{"error": 0e0}',
                '{"error": [ ]}',
                "0",
                '""',
            )
        ],
        (200, f" {'x' * 79} ", "html", "html_too_short"),
        (200, "x" * 80, "html", "ok"),
    ]
    attempts_df = with_parsed_json(
        spark.createDataFrame(
            cases, "status int, body string, kind string, expected string"
        )
    )
    results_df = attempts_df.select(
        responses.validate_response("status", "body", "kind", lit("timed out"))
    )
    assert [row[0] for row in results_df.collect()] == [case[-1] for case in cases]
