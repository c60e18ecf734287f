"""Test the physical plan properties that determine how the jobs scale to large data."""

import re

import pytest
from pyspark.sql.functions import expr

from firmatlas.operators.skew import HOT_KEY_ROWS_SETTING, is_broadcastable
from firmatlas.plans import (
    conforming,
    consolidation,
    endpoints,
    enrichment,
    leads,
    market,
    payloads,
    profiles,
)
from firmatlas.plans.key_batches import add_lookup_key
from firmatlas.session import temporary_settings
from firmatlas.sources.tables import Site, read_tables
from tests.helpers import sample_tables_dir


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that gets a job's physical plan.

    The broadcast threshold is lowered to simulate large inputs, so only the two small reference tables qualify.
    """

    def explain(job):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "400k",
            "spark.sql.maxMetadataStringLength": "5000",
        }
        with temporary_settings(spark, settings):
            job(spark, sample_tables_dir("sf0.1")).explain()
        return capsys.readouterr().out

    return explain


def consolidated(spark, tables_dir):
    return consolidation.consolidate(consolidation.read_sources(spark, tables_dir))


def test_report_prunes_columns_and_pushes_down_filters(plan_of):
    [scan] = [
        line
        for line in plan_of(leads.top_industries).splitlines()
        if "establishments.parquet" in line
    ]
    assert f"EqualTo({Site.DIFFUSION},O)" in scan and f"EqualTo({Site.STATE},A)" in scan
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])
    assert columns == ["siren", Site.DIFFUSION, Site.STATE, Site.INDUSTRY]


def test_consolidation_scans_each_source_once(plan_of):
    scanned_tables = re.findall(r"/(\w+)\.parquet", plan_of(consolidated))
    assert len(scanned_tables) == len(set(scanned_tables)) == 8


def test_consolidation_prunes_unused_columns(plan_of):
    plan = plan_of(
        lambda spark, tables_dir: consolidated(spark, tables_dir).select(
            "siret", "rge_email"
        )
    )
    [scan] = [line for line in plan.splitlines() if "certifications.parquet" in line]
    assert re.findall(r"(\w+):", scan.partition("ReadSchema:")[2]) == [
        "row_no",
        "siret",
        "email",
    ]


def test_source_is_partially_aggregated_before_single_shuffle(plan_of):
    _, pre_shuffle_plan = plan_of(conforming.build_certifications).split("Exchange")
    assert "partial_min_by" in pre_shuffle_plan


@pytest.mark.parametrize(
    "job",
    [
        payloads.company_officers,
        payloads.lookup_hit_audit,
        endpoints.validate_responses,
    ],
)
def test_response_body_is_parsed_once(plan_of, job):
    assert plan_of(job).count("parseJson") == 1


def test_limits_apply_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(profiles.preview_legal_units)
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(market.stratified_lead_sample)
    )


def test_endpoint_catalogue_is_broadcast_only_when_small(
    spark, plan_of, as_if_large, capsys
):
    assert "BroadcastExchange" in plan_of(endpoints.render_request_urls)
    endpoints.render_request_urls(spark, sample_tables_dir("sf0.1")).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("in_steps", [True, False])
def test_enrichment_avoids_broadcast_on_size_estimate_and_salts_hot_keys(
    spark, plan_of, in_steps
):
    def enrich_skewed_keys(spark, tables_dir):
        key_lines_df, responses_df = read_tables(
            spark, tables_dir, "key_lines", "responses"
        )
        assert not is_broadcastable(enrichment.extract_first_result(responses_df))
        # Create two hot keys by making a third of the lines blank and another third all zeros.
        skewed_df = key_lines_df.withColumn(
            "line_text",
            expr("elt(int(pmod(row_no, 3)) + 1, line_text, '', repeat('0', 14))"),
        )
        result_source = enrichment.make_log_result_source(responses_df, in_steps)
        return enrichment.line_results(
            add_lookup_key(skewed_df.union(skewed_df)),
            result_source,
            keep_unanswered=True,
        )

    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: "5000"}):
        plan = plan_of(enrich_skewed_keys)
    assert "Broadcast" not in plan and "_salt" in plan
    assert re.search(r" IN \(-?\d+,-?\d+\)", plan)


@pytest.mark.parametrize(
    "job", [consolidated, leads.read_leads, market.lead_market_cube]
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(plan_of, job):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(job)
    )
