"""Closure risk and certification propensity scores that rank sites for the sales team."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from firmatlas.functions.codes import (
    extract_division,
    normalize_industry_code,
    pad_siren,
)
from firmatlas.models.scoring import (
    TEST,
    TRAIN,
    area_under_curve,
    split_of,
    train_scorer,
    with_score,
)
from firmatlas.operators.collapse import first_row_by_key
from firmatlas.operators.skew import join_lookup
from firmatlas.plans.sites import (
    ACTIVE,
    CLOSED,
    get_unique_active_sites,
    add_certified_flag,
)
from firmatlas.sources.storage import materialize, resolve_output_dir, write_report
from firmatlas.sources.tables import Site, read_table, read_tables

UNKNOWN = "unknown"


def site_features() -> list[Column]:
    """Return the ``division`` and ``staff`` size feature columns for the establishments table."""
    return [
        coalesce(
            extract_division(normalize_industry_code(Site.INDUSTRY)), lit(UNKNOWN)
        ).alias("division"),
        coalesce(Site.STAFF, lit(UNKNOWN)).alias("staff"),
    ]


def closure_features(establishments: DataFrame) -> DataFrame:
    """Return each site's first row with its ``state``, `site_features` and ``network`` size bucket.

    Network size counts all of a company's sites regardless of state, to avoid target leakage.
    """
    site_rows = establishments.filter("siret IS NOT NULL").select(
        "siret",
        "row_no",
        pad_siren("siren").alias("siren"),
        col(Site.STATE).alias("state"),
        *site_features(),
    )
    sites = materialize(first_row_by_key(site_rows, ["siret"]))
    size_bucket = (
        "string(IF(count < 4, count, bigint(power(2, floor(log2(count)))))) AS network"
    )
    network_sizes = sites.groupBy("siren").count().selectExpr("siren", size_bucket)
    return join_lookup(sites, network_sizes, "siren").fillna({"network": UNKNOWN})


def predict_site_closure(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score how likely each site is to be closed, based on its industry, staff size and company size."""
    sites = closure_features(read_table(spark, tables_dir, "establishments"))
    labelled = sites.filter(col("state").isin(ACTIVE, CLOSED)).withColumn(
        "closed", col("state") == CLOSED
    )
    feature_cols = ["division", "staff", "network"]
    return _train_and_score(
        labelled,
        feature_cols,
        "closed",
        f"{resolve_output_dir(spark, out_dir)}/closure",
    )


def certification_propensity(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each active site by its similarity to certified sites in industry and staff size."""
    establishments, certifications = read_tables(
        spark, tables_dir, "establishments", "certifications"
    )
    labelled = add_certified_flag(
        get_unique_active_sites(establishments, *site_features()), certifications
    )
    return _train_and_score(
        labelled,
        ["division", "staff"],
        "certified",
        f"{resolve_output_dir(spark, out_dir)}/propensity",
    )


def _train_and_score(
    labelled: DataFrame, feature_cols: list[str], label_col: str, path_prefix: str
) -> DataFrame:
    """Fit a model on the training split and score all sites. Saves the model and its test AUC."""
    sites = materialize(
        labelled.select(
            "siret", split_of("siret").alias("split"), label_col, *feature_cols
        )
    )
    model = train_scorer(sites.filter(col("split") == TRAIN), feature_cols, label_col)
    model.write().overwrite().save(f"{path_prefix}_model")
    scored = with_score(sites, model).select("siret", "split", label_col, "score")
    test_auc = area_under_curve(scored.filter(col("split") == TEST), label_col)
    write_report(
        sites.sparkSession, f"{path_prefix}_report.json", test_area_under_curve=test_auc
    )
    return scored
