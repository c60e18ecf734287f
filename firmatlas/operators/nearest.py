"""Exact nearest-neighbour search on an adaptive grid that subdivides only dense cells.

A coarse search over neighbours in sort order gives each point an upper bound on its search distance.
The point then probes the cells within that bound. Sparse cells are scanned in full. Dense cells are
sampled, which may tighten the bound, and then subdivided; only the subcells still within the bound
are probed next. The number of comparisons per probe is therefore limited by the cell capacity,
whether the density comes from a city centre, a single address or one company's network.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from firmatlas.functions.documents import with_column_evaluated_once
from firmatlas.operators.conform import union_all
from firmatlas.operators.ranking import top_k_per_group
from firmatlas.operators.skew import join_lookup
from firmatlas.sources.storage import materialize, materialize_with_count

CELL_CAPACITY = 128
SPLIT_FACTOR = 8
# Cells of this size are not subdivided. Coordinates are integers, so each holds at most 400 locations.
MIN_CELL_SIZE = 20
# The coarse search sorts locations by successively smaller cells to preserve spatial locality.
# Its window is partitioned by the largest cell, so a partition holds at most about a million locations.
COARSE_SEARCH_CELL_SIZES = (1024, 256, 64, 16, 1)

_LOCATION_KEY = ["kind", "x", "y"]
_CELL_KEY = ["kind", "cell_x", "cell_y"]


def find_nearest_with_different_owner(points: DataFrame, radius: int) -> DataFrame:
    """Find each point's nearest neighbour with the same ``kind`` and a different ``owner``.

    ``points`` must have a unique ``id``, a ``kind``, an ``owner`` and integer coordinates ``x`` and
    ``y``, all non-null. Returns ``id``, ``nearest_id`` and ``distance``; the last two are null if
    there is no match within the radius. Ties are broken by the smallest id.
    """
    points = materialize(
        points.selectExpr("id", "kind", "owner", "bigint(x) AS x", "bigint(y) AS y")
    )
    locations = materialize(_deduplicate_locations(points))
    nearest = _search_grid(
        _with_search_bound(locations, radius).filter("second_id IS NULL"),
        locations,
        radius,
    )
    shared_locations = locations.filter("second_id IS NOT NULL").select(
        *_LOCATION_KEY, struct("id", "owner", "second_id").alias("here")
    )

    joined = join_lookup(
        points,
        nearest.unionByName(shared_locations, allowMissingColumns=True),
        _LOCATION_KEY,
        spread_by=["id"],
    )
    return joined.selectExpr(
        "id",
        "coalesce(best.id, IF(here.owner <> owner, here.id, here.second_id)) AS nearest_id",
        "IF(here IS NULL, sqrt(best.squared), 0D) AS distance",
    )


def _deduplicate_locations(points: DataFrame) -> DataFrame:
    """Return one row per location and kind, with its smallest ``id`` and another owner's smallest as ``second_id``.

    No other point at the location can be selected as a nearest neighbour.
    """
    owners = points.groupBy(*_LOCATION_KEY, "owner").agg(F.min("id").alias("id"))
    return (
        top_k_per_group(owners, _LOCATION_KEY, 2, ["id"])
        .groupBy(*_LOCATION_KEY)
        .agg(
            F.min("id").alias("id"),
            min_by("owner", "id").alias("owner"),
            expr("max(IF(rank_no = 2, id, NULL)) AS second_id"),
        )
    )


def _with_search_bound(locations: DataFrame, radius: int) -> DataFrame:
    """Add ``reach``, the squared search bound: the distance to another owner's nearby point, capped at the radius."""
    cell_indices = [
        expr(f"{axis} DIV {cell_size}")
        for cell_size in COARSE_SEARCH_CELL_SIZES
        for axis in "xy"
    ]
    window = Window.partitionBy("kind", *cell_indices[:2]).orderBy(*cell_indices[2:])
    candidate_bounds = []
    for offset in (-2, -1, 1, 2):
        other_x, other_y, other_owner = (
            lead(name, offset).over(window) for name in ("x", "y", "owner")
        )
        candidate_bounds.append(
            when(
                other_owner != col("owner"),
                _squared_distance(other_x - col("x"), other_y - col("y")),
            )
        )
    return locations.withColumn("reach", least(lit(radius * radius), *candidate_bounds))


def _search_grid(
    query_points: DataFrame, locations: DataFrame, radius: int
) -> DataFrame:
    """Return the ``best`` match (squared distance, id) for each query point that has one within the radius."""
    cell_size = MIN_CELL_SIZE
    while cell_size < 2 * radius:
        cell_size *= SPLIT_FACTOR
    probes = _probes(query_points.select(*_LOCATION_KEY, "owner", "reach"), cell_size)

    candidate_dfs = []
    while True:
        locations = locations.withColumns(
            {f"cell_{axis}": expr(f"floor({axis} / {cell_size})") for axis in "xy"}
        )
        over_capacity = (col("count") > CELL_CAPACITY) & lit(cell_size > MIN_CELL_SIZE)
        dense_cells, dense_cell_count = materialize_with_count(
            locations.groupBy(*_CELL_KEY).count().filter(over_capacity).drop("count")
        )
        sparse_cells = _build_full_cells(
            join_lookup(
                locations, dense_cells, _CELL_KEY, "left_anti", spread_by=["id"]
            )
        )
        if not dense_cell_count:
            candidate_dfs.append(_probe_cells(probes, sparse_cells))
            break

        locations = materialize(
            join_lookup(
                locations, dense_cells, _CELL_KEY, "left_semi", spread_by=["id"]
            )
        )
        candidates = materialize(
            _probe_cells(
                probes, sparse_cells.unionByName(_build_sampled_cells(locations))
            )
        )
        candidate_dfs.append(candidates)
        # Each window partition has one row per dense cell probed by a single query point.
        search_bound = least(
            "reach", F.min("best.squared").over(Window.partitionBy(*_LOCATION_KEY))
        )
        cell_size //= SPLIT_FACTOR
        probes = _probes(
            candidates.filter("crowded")
            .withColumn("reach", search_bound)
            .drop("crowded", "best"),
            cell_size,
        )

    within_bound = union_all(candidate_dfs).filter(col("best.squared") <= col("reach"))
    return within_bound.groupBy(*_LOCATION_KEY).agg(F.min("best").alias("best"))


def _probes(query_points: DataFrame, cell_size: int) -> DataFrame:
    """Return one row per query point and cell within its search bound.

    A query point that already has a cell is expanded only to that cell's subcells.
    """
    axis_distances = []
    for axis in "xy":
        cell_col = f"cell_{axis}"
        first, last = (
            f"floor(({axis} {sign} ceil(sqrt(reach))) / {cell_size})" for sign in "-+"
        )
        if cell_col in query_points.columns:
            first = f"greatest({first}, {cell_col} * {SPLIT_FACTOR})"
            last = f"least({last}, ({cell_col} + 1) * {SPLIT_FACTOR} - 1)"
            query_points = query_points.filter(f"{first} <= {last}")
        query_points = query_points.withColumn(
            cell_col, expr(f"explode(sequence({first}, {last}))")
        )
        axis_distances.append(
            expr(
                f"greatest({cell_col} * {cell_size} - {axis}, {axis} - ({cell_col} + 1) * {cell_size} + 1, 0)"
            )
        )
    return materialize(
        query_points.filter(_squared_distance(*axis_distances) <= col("reach"))
    )


def _cell_member_struct() -> Column:
    return struct("x", "y", "owner", "id", "second_id")


def _build_full_cells(locations: DataFrame) -> DataFrame:
    """Collect all members of each cell. The locations must belong to sparse cells."""
    return locations.groupBy(*_CELL_KEY).agg(
        collect_list(_cell_member_struct()).alias("members"),
        lit(False).alias("crowded"),
    )


def _build_sampled_cells(locations: DataFrame) -> DataFrame:
    """Sample three members from each dense cell.

    The samples are the smallest owner, the largest owner and a location shared by two owners, if any.
    For any given owner, if the cell contains a different owner then so do the samples.
    """
    samples = array(
        min_by(_cell_member_struct(), "owner"),
        max_by(_cell_member_struct(), "owner"),
        max_by(_cell_member_struct(), isnotnull("second_id")),
    )
    return locations.groupBy(*_CELL_KEY).agg(
        samples.alias("members"), lit(True).alias("crowded")
    )


def _probe_cells(probes: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the ``best`` match with a different owner in each probe's cell, dropping probes with no match.

    Matches must be within the search bound unless the cell is dense.
    """
    squared_distance_sql = "(m.x - x) * (m.x - x) + (m.y - y) * (m.y - y)"
    best_match_sql = f"""
        array_min(transform(
            filter(members, m -> (crowded OR {squared_distance_sql} <= reach) AND (m.owner <> owner OR m.second_id IS NOT NULL)),
            m -> struct({squared_distance_sql} AS squared, IF(m.owner <> owner, m.id, m.second_id) AS id)))"""
    joined = join_lookup(probes, cells, _CELL_KEY, "inner", spread_by=["x", "y"])
    return (
        with_column_evaluated_once(joined, "best", expr(best_match_sql))
        .drop("members")
        .filter("best IS NOT NULL")
    )


def _squared_distance(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy
