"""Shared views of the stock tables (establishments and legal units)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, regexp_extract

from firmatlas.functions.codes import (
    extract_department,
    normalize_industry_code,
    normalize_postal_code,
    pad_siret,
)
from firmatlas.operators.collapse import first_row_by_key
from firmatlas.sources.tables import Site, Unit

PUBLISHABLE = "O"
NOT_PUBLISHABLE = "P"
ACTIVE = "A"
CLOSED = "F"


def filter_active_public(
    df: DataFrame, diffusion_column: str, state_column: str
) -> DataFrame:
    """Keep active, publishable rows. Rows with a null in either status column are dropped."""
    return df.filter(
        (col(diffusion_column) == PUBLISHABLE) & (col(state_column) == ACTIVE)
    )


def filter_live_sites(establishments: DataFrame) -> DataFrame:
    """Keep active, publishable establishments."""
    return filter_active_public(establishments, Site.DIFFUSION, Site.STATE)


def filter_live_units(legal_units: DataFrame) -> DataFrame:
    """Keep active, publishable legal units with a non-null siren."""
    return filter_active_public(legal_units, Unit.DIFFUSION, Unit.STATE).filter(
        "siren IS NOT NULL"
    )


def get_unique_active_sites(
    establishments: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the first active, publishable row per raw ``siret``, projecting to ``columns`` before the shuffle."""
    active_sites = (
        filter_live_sites(establishments)
        .filter("siret IS NOT NULL")
        .select("siret", "row_no", *columns)
    )
    return first_row_by_key(active_sites, ["siret"]).drop("row_no")


def get_classified_sites(establishments: DataFrame) -> DataFrame:
    """Return the active sites that have both a ``department`` and an ``industry_code``."""
    return get_unique_active_sites(
        establishments,
        extract_department(normalize_postal_code(Site.POSTAL_CODE)).alias("department"),
        normalize_industry_code(Site.INDUSTRY).alias("industry_code"),
    ).dropna()


def get_geolocated_sites(
    establishments: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the active sites with well-formed Lambert coordinates, as ``x`` and ``y`` in whole metres."""
    sites = get_unique_active_sites(
        establishments,
        _parse_whole_metres(Site.X).alias("x"),
        _parse_whole_metres(Site.Y).alias("y"),
        *columns
    )
    return sites.dropna(subset=["x", "y"])


def add_certified_flag(sites: DataFrame, certifications: DataFrame) -> DataFrame:
    """Add a ``certified`` flag for sites that have ever held a certificate. Expects one row per raw siret."""
    certified_sirets = (
        certifications.filter("siret IS NOT NULL")
        .select(pad_siret("siret").alias("padded"))
        .distinct()
    )
    joined = sites.join(certified_sirets, pad_siret("siret") == col("padded"), "left")
    return joined.withColumn("certified", isnotnull("padded")).drop("padded")


def _parse_whole_metres(coordinate_column: str) -> Column:
    return regexp_extract(
        coordinate_column, r"\A([0-9]{1,7})(?:\.[0-9]+)?\z", 1
    ).try_cast("bigint")
