"""Extract tables from the search API's JSON responses.

Response bodies are parsed before any shuffle, so only the fields a job needs are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    equal_null,
    explode,
    from_json,
    inline,
    map_entries,
    max_by,
    nullifzero,
    parse_json,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from firmatlas.functions.codes import extract_siren
from firmatlas.functions.documents import (
    get_json_field,
    with_column_evaluated_once,
    json_integer,
    json_scalar,
    json_type,
    with_parsed_json,
)
from firmatlas.functions.responses import HTTP_OK
from firmatlas.functions.text import matches
from firmatlas.operators.lookups import SEARCH_ENDPOINT
from firmatlas.sources.storage import materialize
from firmatlas.sources.tables import read_table

FINANCES_SCHEMA = "map<string, struct<ca: variant, resultat_net: variant>>"


def parse_search_hits(responses: DataFrame, schema: str) -> DataFrame:
    """Return successful searches with the first ``result`` parsed as ``schema``, a SQL struct or map type."""
    ok_responses = responses.filter(
        (col("endpoint") == SEARCH_ENDPOINT) & (col("status_code") == HTTP_OK)
    )
    parsed = with_column_evaluated_once(
        with_parsed_json(ok_responses), "result", get_json_field(".results[0]", schema)
    )
    return parsed.filter("result IS NOT NULL")


def get_latest_per_company(hits: DataFrame, value: Column) -> DataFrame:
    """Return ``value`` from the latest search hit for each non-null ``result.siren``."""
    company_values = hits.filter("result.siren IS NOT NULL").select(
        "result.siren",
        value.alias("value"),
        struct("requested_at", "attempt_id").alias("recency"),
    )
    return company_values.groupBy("siren").agg(
        max_by("value", "recency").alias("value")
    )


def get_current_officers(responses: DataFrame) -> DataFrame:
    """Return one row per officer in each company's latest search hit."""
    officer_schema = "struct<nom: string, prenoms: string, annee_de_naissance: string, qualite: string, siren: string>"
    hits = parse_search_hits(
        responses, f"struct<siren: string, dirigeants: array<{officer_schema}>>"
    )
    latest_officers = get_latest_per_company(hits, col("result.dirigeants"))
    return latest_officers.select(
        "siren", posexplode("value").alias("place", "officer")
    ).selectExpr(
        "siren",
        "place + 1 AS officer_no",
        "officer.nom",
        "officer.prenoms",
        "officer.annee_de_naissance",
        "officer.qualite",
        "officer.siren AS officer_siren",
    )


def company_officers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each company's current officers from its latest search hit."""
    return get_current_officers(read_table(spark, tables_dir, "responses"))


def extract_years_with_revenue(finances_col: str) -> Column:
    """Convert a `FINANCES_SCHEMA` map to an array of ``(fiscal_year, revenue, profit)`` structs, latest first.

    Entries without a valid year or revenue are dropped.
    """
    years = transform(
        map_entries(finances_col),
        lambda entry: struct(
            when(matches(entry.key, "[0-9]{4}"), entry.key.try_cast("int")).alias(
                "fiscal_year"
            ),
            json_integer(entry.value.ca).alias("revenue"),
            json_integer(entry.value.resultat_net).alias("profit"),
        ),
    )
    valid_years = F.filter(
        years, lambda year: year.fiscal_year.isNotNull() & year.revenue.isNotNull()
    )
    return sort_array(valid_years, asc=False)


def company_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each company's latest revenue, profit and year-over-year revenue growth."""
    schema = f"struct<siren: string, finances: {FINANCES_SCHEMA}>"
    latest_two_years = F.slice(extract_years_with_revenue("result.finances"), 1, 2)
    return (
        get_latest_per_company(
            parse_search_hits(read_table(spark, tables_dir, "responses"), schema),
            latest_two_years,
        )
        .selectExpr("siren", "get(value, 0) AS latest", "get(value, 1) AS before")
        .filter("latest IS NOT NULL")
        .selectExpr(
            "siren",
            "latest.*",
            "IF(before.fiscal_year = latest.fiscal_year - 1, try_divide(latest.revenue, before.revenue) - 1, NULL)"
            " AS growth",
        )
    )


def flatten_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten each search's first result into one row per field with its type and value, without a fixed schema."""
    hits = parse_search_hits(
        read_table(spark, tables_dir, "responses"), "struct<siren: variant>"
    )
    # Deduplicate before exploding, so a request logged twice is dropped once rather than once per field.
    results = hits.select(
        "attempt_id", get_json_field(".results[0]", "string").alias("text")
    ).distinct()
    field_map = json_scalar(parse_json("text"), "map<string, variant>")
    fields = results.select(
        "attempt_id", explode(field_map).alias("field_name", "value")
    )
    value_type = col("json_type")
    return fields.withColumn("json_type", json_type("value")).select(
        "attempt_id",
        "field_name",
        "json_type",
        when(
            value_type.isin("string", "boolean"), json_scalar("value", "string")
        ).alias("text_value"),
        when(value_type == "number", json_scalar("value", "double")).alias(
            "number_value"
        ),
        when(value_type.isin("object", "array"), to_json("value")).alias("json_text"),
    )


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each field and type in the search results, with its frequency and when it was first and last seen."""
    hits = parse_search_hits(
        read_table(spark, tables_dir, "responses"), "map<string, variant>"
    )
    inferred_schema = transform(
        map_entries("result"),
        lambda entry: struct(
            entry.key.alias("field_name"),
            _infer_drift_type(entry.value).alias("json_type"),
        ),
    )
    # There are few distinct schemas, so pre-aggregate by schema before exploding into fields.
    schema_counts = materialize(
        hits.select(
            "attempt_id", "requested_at", to_json(inferred_schema).alias("layout")
        )
        .distinct()
        .groupBy("layout")
        .agg(
            count("*").alias("attempts"),
            F.min("requested_at").alias("first"),
            F.max("requested_at").alias("last"),
        )
    )
    grouped_fields = schema_counts.select(
        "*",
        inline(
            from_json("layout", "array<struct<field_name: string, json_type: string>>")
        ),
    ).groupBy("field_name", "json_type")
    field_stats = grouped_fields.agg(
        F.sum("attempts").alias("attempts"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    share = col("attempts") / schema_counts.select(F.sum("attempts")).scalar()
    return field_stats.select(
        "field_name",
        "json_type",
        "attempts",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def lookup_hit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find searches whose first result is not the queried company, with that company's position in the results."""
    hits = parse_search_hits(
        read_table(spark, tables_dir, "responses"), "struct<siren: string>"
    )
    queried_siren = extract_siren("queried_siret")
    mismatches = hits.filter(~equal_null("result.siren", queried_siren))
    with_results = mismatches.withColumn(
        "results", get_json_field(".results", "array<struct<siren: string>>")
    )
    return with_results.select(
        "attempt_id",
        "queried_siret",
        col("result.siren").alias("first_siren"),
        size("results").alias("result_count"),
        nullifzero(array_position("results.siren", queried_siren))
        .cast("int")
        .alias("match_position"),
    ).distinct()


def _infer_drift_type(value: Column) -> Column:
    """Return the JSON type, splitting numbers into integers and fractions, which need different column types."""
    value_type = json_type(value)
    is_integer = json_scalar(value, "double") % 1 == 0
    return (
        when(value_type != "number", value_type)
        .when(is_integer, "integer")
        .otherwise("fraction")
    )
