"""Find root ancestors by pointer doubling, which resolves a chain of n edges in log2(n) joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from firmatlas.operators.conform import union_all
from firmatlas.operators.skew import join_lookup
from firmatlas.sources.storage import materialize


def find_root_ancestors(edges: DataFrame) -> DataFrame:
    """Add ``top`` and ``depth`` to an edge list with one ``parent`` per ``node``.

    ``top`` is the root ancestor and ``depth`` is the number of edges to it. Both are null for a node
    that is part of a cycle or leads into one.
    """
    unresolved = materialize(
        edges.selectExpr(
            "node", "parent", "parent AS reached", "1L AS steps", "false AS at_top"
        )
    )
    resolved: list[DataFrame] = []
    while True:
        next_hops = union_all([*resolved, unresolved]).selectExpr(
            "node AS reached", "struct(reached, steps, at_top) AS next"
        )
        doubled = join_lookup(
            unresolved, next_hops, "reached", spread_by=["node"]
        ).selectExpr(
            "node",
            "parent",
            "coalesce(next.reached, reached) AS reached",
            "steps + coalesce(next.steps, 0) AS steps",
            "coalesce(next.at_top, true) AS at_top",
        )
        doubled = materialize(doubled)
        resolved.append(doubled.filter("at_top"))
        unresolved = doubled.filter("NOT at_top")
        # Depths are contiguous, so if an iteration resolves no nodes, no later iteration will.
        num_resolved, num_processed = doubled.agg(
            count_if("at_top"), count("*")
        ).first()
        if num_resolved in (0, num_processed):
            return union_all([*resolved, unresolved]).selectExpr(
                "node",
                "parent",
                "IF(at_top, reached, NULL) AS top",
                "IF(at_top, steps, NULL) AS depth",
            )
