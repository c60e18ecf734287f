"""Top-k reports. Ties are always broken, so results do not depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from firmatlas.functions.text import quoted


def descending_rank_order(metric_col: str, label_col: str) -> list[Column]:
    """Return the sort order for a ranking: metric descending, then label ascending with nulls last."""
    return [desc(quoted(metric_col)), asc_nulls_last(quoted(label_col))]


def take_ordered(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows by ``order``. Each task keeps only its top ``n``, avoiding a full sort."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """Like `take_ordered`, with each row's rank in a leading ``rank_no`` column."""
    # The window is unpartitioned, but it only processes the k rows left after the limit.
    return take_ordered(df, k, order).select(
        row_number().over(Window.orderBy(*order)).alias("rank_no"), "*"
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    order: Sequence[Column | str],
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ranks.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so each task
    shuffles at most ``k`` rows for a hot group.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= k)
