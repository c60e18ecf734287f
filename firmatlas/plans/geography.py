"""Spatial analysis of active sites, using Lambert coordinates in metres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr

from firmatlas.functions.codes import normalize_industry_code, pad_siren
from firmatlas.operators.components import connected_components
from firmatlas.operators.nearest import find_nearest_with_different_owner
from firmatlas.plans.sites import get_geolocated_sites
from firmatlas.sources.storage import materialize
from firmatlas.sources.tables import Site, read_table

# Cell IDs are in column-major order. The stride exceeds any coordinate, so IDs sort by (x, y)
# and neighbour offsets never wrap from the top of one column to the bottom of the next.
_GRID_COLUMN_STRIDE = 100_000_000
# Offsets to the neighbours above and to the right. Edges are undirected, so the other four are covered by symmetry.
_NEIGHBOUR_CELL_OFFSETS = (
    1,
    _GRID_COLUMN_STRIDE - 1,
    _GRID_COLUMN_STRIDE,
    _GRID_COLUMN_STRIDE + 1,
)


def nearest_competitor(
    spark: SparkSession, tables_dir: str, radius_m: int = 5_000
) -> DataFrame:
    """For each active site, find the nearest site of another company in the same industry."""
    sites = get_geolocated_sites(
        read_table(spark, tables_dir, "establishments"),
        normalize_industry_code(Site.INDUSTRY).alias("kind"),
        pad_siren("siren").alias("owner"),
    )
    nearest = find_nearest_with_different_owner(
        sites.dropna().withColumnRenamed("siret", "id"), radius_m
    )
    return nearest.toDF("siret", "competitor_siret", "distance_m")


def business_zones(
    spark: SparkSession, tables_dir: str, cell_m: int = 1_000, min_sites: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_sites`` active sites into zones, keyed by their lowest cell."""
    sites = get_geolocated_sites(read_table(spark, tables_dir, "establishments"))
    cell_counts = sites.groupBy(
        expr(f"(x DIV {cell_m}) * {_GRID_COLUMN_STRIDE} + y DIV {cell_m}").alias("node")
    ).count()
    dense_cells = materialize(cell_counts.filter(col("count") >= min_sites))

    neighbours = explode(
        array(*[col("node") + offset for offset in _NEIGHBOUR_CELL_OFFSETS])
    )
    edges = dense_cells.select(col("node").alias("a"), neighbours.alias("b")).join(
        dense_cells.selectExpr("node AS b"), "b"
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min("node").alias("first"),
            count("*").alias("cells"),
            F.sum("count").alias("sites"),
        )
        .selectExpr(
            f"int(first DIV {_GRID_COLUMN_STRIDE}) AS cell_x",
            f"int(pmod(first, {_GRID_COLUMN_STRIDE})) AS cell_y",
            "cells",
            "sites",
        )
    )
