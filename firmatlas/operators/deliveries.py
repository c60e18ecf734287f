"""Split a table into consecutive batches for incremental loading."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def split_into_batches(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split the rows into ``num_batches`` disjoint DataFrames by equal-width ranges of an integer column.

    The boundaries depend only on the column's minimum and maximum, so reruns are deterministic.
    Each batch is a range filter that is pushed down to the scan.
    """
    min_value, max_value = df.agg(F.min(arrival_column), F.max(arrival_column)).first()
    if min_value is None:
        return [df] * num_batches
    boundaries = [
        min_value + (max_value - min_value + 1) * index // num_batches
        for index in range(num_batches + 1)
    ]
    return [
        df.filter(col(arrival_column).between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    ]
