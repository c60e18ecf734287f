"""Column expressions that build request URLs for remote registry services and classify their responses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    equal_null,
    get_json_object,
    isnull,
    length,
    lit,
    replace,
    to_json,
    when,
)

from firmatlas.functions.codes import extract_siren
from firmatlas.functions.documents import get_json_field, json_type
from firmatlas.functions.text import as_column, matches, strip

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_TOO_MANY_REQUESTS = 429

DEFAULT_WAIT_SECONDS = 20
RETRY_AFTER_PATTERN = "[0-9]{1,9}"
MIN_PAGE_LENGTH = 80

# JSON-serialised values of the "error" field that indicate no error.
NO_ERROR_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def render_url(template: Column | str, siret: Column | str) -> Column:
    """Substitute every ``{siret}`` and ``{siren}`` placeholder in a URL template."""
    return replace(
        replace(template, lit("{siret}"), siret), lit("{siren}"), extract_siren(siret)
    )


def is_throttled(status: Column | str = "status_code") -> Column:
    """Check whether the request was rate-limited (HTTP 429). Never returns null."""
    return equal_null(status, lit(HTTP_TOO_MANY_REQUESTS))


def classify_fetch(status: Column | str) -> Column:
    """Classify a request's outcome by HTTP status; a null status means the request raised an error."""
    status = as_column(status)
    return (
        when(status.isNull(), "network_error")
        .when(status == HTTP_OK, "payload")
        .when(status == HTTP_NOT_FOUND, "not_found")
        .when(status == HTTP_TOO_MANY_REQUESTS, "retry")
        .otherwise("api_error")
    )


def wait_seconds(status: Column | str, retry_after: Column | str) -> Column:
    """Return the retry delay in seconds for throttled requests, and null for all others."""
    retry_after_seconds = when(
        matches(retry_after, RETRY_AFTER_PATTERN),
        as_column(retry_after).try_cast("int"),
    )
    return when(
        is_throttled(status), coalesce(retry_after_seconds, lit(DEFAULT_WAIT_SECONDS))
    )


def classify_search_failure(status: Column | str) -> Column:
    """Classify why a search returned no result. Expects the parsed body in the ``document`` column."""
    return (
        when(~equal_null(status, lit(HTTP_OK)), classify_fetch(status))
        .when(isnull("document"), "network_error")
        .when(isnull(get_json_field("", "struct<error: variant>")), "unknown")
        .when(
            json_type(get_json_field(".error")) == "string",
            get_json_field(".error", "string"),
        )
        .otherwise("no_data")
    )


def validate_response(
    status: Column | str, body: Column | str, kind: Column | str, error: Column | str
) -> Column:
    """Return ``ok`` for a valid response, otherwise the reason for the first failed check.

    When ``kind`` is ``json``, the parsed body is read from the ``document`` column.
    """
    status = as_column(status)
    page_length = length(strip(coalesce(body, lit(""))))
    return (
        when(status.isNull(), concat(lit("request_error: "), coalesce(error, lit(""))))
        .when(status != HTTP_OK, concat(lit("http_"), status.cast("string")))
        .when(as_column(kind) == "json", _validate_json_body(body))
        .when(page_length < MIN_PAGE_LENGTH, "html_too_short")
        .otherwise("ok")
    )


def _validate_json_body(body: Column | str) -> Column:
    error = get_json_field(".error")
    # Variants sort object keys, so extract structured errors from the raw body to preserve key order.
    error_text = when(
        json_type(error) == "string", get_json_field(".error", "string")
    ).otherwise(get_json_object(body, "$.error"))
    return (
        when(isnull("document"), "invalid_json")
        .when(matches(body, r"\s*+(?:null|\{\s*+\}|\[\s*+\])\s*+"), "empty_json")
        .when(
            ~to_json(error).isin(*NO_ERROR_VALUES),
            concat(lit("json_error:"), error_text),
        )
        .otherwise("ok")
    )
