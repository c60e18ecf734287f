"""Cluster active sites into compact sales territories with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    greatest,
    lit,
    stddev_pop,
    try_element_at,
)

from firmatlas.plans.sites import get_geolocated_sites
from firmatlas.sources.storage import materialize
from firmatlas.sources.tables import read_table

# Resolution of the pre-aggregation grid, in cells per standard deviation of the site coordinates.
CELLS_PER_STDDEV = 64


def fit_territory_centres(
    sites: DataFrame, num_clusters: int
) -> list[tuple[float, float]]:
    """Return up to ``num_clusters`` cluster centres for the ``x`` and ``y`` coordinates, sorted west to east.

    K-means runs on the weighted centroids of a fine grid. Cells are much smaller than a territory, so
    this barely affects the centres and makes the cost per iteration independent of the number of sites.
    """
    max_stddev = sites.agg(greatest(stddev_pop("x"), stddev_pop("y"))).first()[0] or 0.0
    cell_size = max(1, round(max_stddev / CELLS_PER_STDDEV))
    cells = sites.groupBy(expr(f"x DIV {cell_size}"), expr(f"y DIV {cell_size}")).agg(
        array(avg("x"), avg("y")).alias("centroid"), count("*").alias("weight")
    )
    cells = materialize(cells.select("centroid", "weight").orderBy("centroid"))

    first_cells = cells.take(num_clusters + 1)
    if len(first_cells) <= num_clusters:
        centres = [row["centroid"] for row in first_cells]
    else:
        kmeans = KMeans(
            k=num_clusters, weightCol="weight", maxIter=30, tol=cell_size, seed=1
        )
        centres = kmeans.fit(
            cells.withColumn("features", array_to_vector("centroid"))
        ).clusterCenters()
    return sorted({(float(x), float(y)) for x, y in centres})


def with_territory(sites: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """Add the 1-based index (``territory``) and coordinates (``centre_x``, ``centre_y``) of the nearest centre."""
    distances_sql = ", ".join(
        f"(x - {cx!r}D) * (x - {cx!r}D) + (y - {cy!r}D) * (y - {cy!r}D)"
        for cx, cy in centres
    )
    xs, ys = (
        lit([centre[axis] for centre in centres]).cast("array<double>")
        for axis in (0, 1)
    )
    return (
        sites.withColumn(
            "distances", expr(f"CAST(array({distances_sql}) AS ARRAY<DOUBLE>)")
        )
        .withColumn(
            "territory", array_position("distances", array_min("distances")).cast("int")
        )
        .withColumns(
            {
                "centre_x": try_element_at(xs, "territory"),
                "centre_y": try_element_at(ys, "territory"),
            }
        )
        .drop("distances")
    )


def sales_territories(
    spark: SparkSession, tables_dir: str, territories: int = 20
) -> DataFrame:
    """Fit territory centres on all geolocated active sites and assign each site to the nearest one."""
    sites = materialize(
        get_geolocated_sites(read_table(spark, tables_dir, "establishments"))
    )
    return with_territory(sites, fit_territory_centres(sites, territories))
