"""Test model quality on held-out companies, train/test leakage and inference with reloaded models."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from firmatlas.functions.sql_text import zero_pad
from firmatlas.models import industry, site_scores, territories
from firmatlas.plans.conforming_sql import REGISTRATION_RECORDS_SQL
from firmatlas.plans.sites_sql import ACTIVE_SITES_SQL, LOCATED_SITES_SQL
from firmatlas.sources.tables import Site, table_path
from tests.helpers import (
    assert_same_rows,
    read_report,
    sample_tables_dir,
    fetch_sql_rows,
    write_tables,
)

SPLIT_SQL = "IF(siret[9] IN ('0', '1'), 'test', 'train')"


def read_sample_rows(table):
    return pq.read_table(table_path(sample_tables_dir("sf0.01"), table)).to_pylist()


def is_held_out(siret):
    return (siret or "")[8:9] in ("0", "1")


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_certification_propensity_meets_auc_threshold(spark, out_dir):
    scored_df = site_scores.certification_propensity(
        spark, sample_tables_dir("sf0.01"), out_dir
    )
    test = scored_df.where("split = 'test'").toPandas()
    auc = compute_roc_auc(test.certified, test.score)
    assert auc >= 0.8
    assert read_report(out_dir, "propensity")["test_area_under_curve"] == pytest.approx(
        auc
    )


def test_industry_model_beats_baseline_and_ignores_case_and_padding(spark, out_dir):
    predictions = industry.predict_industry(
        spark, sample_tables_dir("sf0.01"), out_dir
    ).toPandas()
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    [(majority_class, _)] = Counter(train.division).most_common(1)
    accuracy = (test.division == test.predicted_division).mean()
    baseline = (test.division == majority_class).mean()
    assert accuracy >= baseline + 0.1
    assert read_report(out_dir, "industry") == pytest.approx(
        {"test_accuracy": accuracy, "baseline_accuracy": baseline}
    )
    assert set(predictions.predicted_division) <= set(train.division)

    names = [
        row["denomination"]
        for row in read_sample_rows("registrations")
        if row["denomination"]
    ]
    name_variants = [
        (name, variant)
        for name in names
        for variant in (name.upper(), f" {name.lower()} ")
    ]
    filings_df = spark.createDataFrame(
        name_variants, "name string, company_name string"
    )
    variant_predictions_df = industry.DivisionModel(
        spark, f"{out_dir}/industry_model"
    ).predict(filings_df)
    assert variant_predictions_df.select(
        "name", "predicted_division"
    ).distinct().count() == len(set(names))


def test_held_out_labels_do_not_leak_into_industry_model(spark, tmp_path):
    def make_filing(siren, name, industry_code):
        return {
            "siren": siren,
            "nic": "1",
            "denomination": name,
            "code_ape": industry_code,
        }

    train = [
        make_filing("12", "Toit Roy", "43.91B"),
        make_filing("13", "Pain Roy", "10.71C"),
    ]
    held_out = [make_filing(f"{i}0", "Toit Neuf", "68.20B") for i in range(1, 9)]
    predictions_df = industry.predict_industry(
        spark, write_tables(tmp_path, registrations=train + held_out)
    )
    assert_same_rows(
        predictions_df.where("split = 'test'").select("predicted_division"),
        [("43",)] * 8,
    )


def test_industry_model_keeps_rare_tokens_in_large_vocabulary(spark, out_dir):
    companies_df = spark.range(40_000).selectExpr(
        "concat('w', id) AS company_name", "string(10 + id % 2) AS division"
    )
    predictions_df = industry.DivisionModel.train(companies_df, out_dir).predict(
        companies_df
    )
    assert predictions_df.where("division = predicted_division").count() == 40_000


def test_territories_assign_sites_to_nearest_centroid(spark, any_tables):
    result_df = territories.sales_territories(spark, any_tables)
    assert_same_rows(
        result_df.select("siret", "x", "y"),
        fetch_sql_rows(any_tables, f"SELECT siret, x, y FROM ({LOCATED_SITES_SQL})"),
    )
    sites = result_df.toPandas()
    centroids = sites[["territory", "centre_x", "centre_y"]].drop_duplicates()
    assert centroids.territory.is_unique and centroids.territory.between(1, 20).all()

    assigned_sq_dist = (sites.x - sites.centre_x) ** 2 + (sites.y - sites.centre_y) ** 2
    for centroid in centroids.itertuples():
        assert (
            assigned_sq_dist
            <= (sites.x - centroid.centre_x) ** 2 + (sites.y - centroid.centre_y) ** 2
        ).all()
    assert assigned_sq_dist.sum() <= 0.07 * np.sum(
        (sites.x - sites.x.mean()) ** 2 + (sites.y - sites.y.mean()) ** 2
    )


LABELLED_ROWS_SQL = {
    site_scores.predict_site_closure: f"""
        SELECT siret, {SPLIT_SQL}, state = 'F'
        FROM (SELECT siret, first({Site.STATE} ORDER BY row_no) AS state FROM establishments GROUP BY siret)
        WHERE siret IS NOT NULL AND state IN ('A', 'F')""",
    site_scores.certification_propensity: f"""
        SELECT siret, {SPLIT_SQL}, coalesce({zero_pad("siret", 14)} IN (SELECT {zero_pad("siret", 14)} FROM certifications), false)
        FROM ({ACTIVE_SITES_SQL})""",
    industry.predict_industry: f"""
        SELECT siret, IF(length(industry_code) >= 2, {SPLIT_SQL}, 'unlabelled'),
               IF(length(industry_code) >= 2, left(industry_code, 2), NULL)
        FROM ({REGISTRATION_RECORDS_SQL}) WHERE company_name IS NOT NULL""",
}


@pytest.mark.parametrize("any_tables", ["odd", "empty"], indirect=True)
@pytest.mark.parametrize("job", LABELLED_ROWS_SQL)
def test_every_edge_case_row_gets_a_prediction(spark, any_tables, job):
    rows = job(spark, any_tables).collect()
    assert_same_rows(
        [row[:3] for row in rows], fetch_sql_rows(any_tables, LABELLED_ROWS_SQL[job])
    )
    assert None not in [row[3] for row in rows]


def test_industry_model_trains_on_single_row_with_empty_name(spark, tmp_path):
    filings = [
        {"siren": "2", "nic": "1", "denomination": "", "code_ape": "43.22A"},
        {"siren": "3", "nic": "1", "denomination": "X"},
    ]
    predictions_df = industry.predict_industry(
        spark, write_tables(tmp_path, registrations=filings)
    )
    assert_same_rows(
        predictions_df.drop("siret"),
        [("train", "43", "43"), ("unlabelled", None, "43")],
    )
