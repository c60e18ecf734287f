"""Conform heterogeneous sources to a common schema and resolve their values by precedence."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, to_json
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from firmatlas.functions.text import quoted

# Maps each output column to its source column and an optional normalisation function.
ColumnSpec = Mapping[str, str | tuple[str, Callable[[Column], Column]]]


def conform(
    df: DataFrame, spec: ColumnSpec, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Select, cast to string, normalise and rename columns. Missing source columns become null."""
    existing_columns = set(df.columns)
    columns = []
    for target, rule in spec.items():
        source, normalize = (rule, None) if isinstance(rule, str) else rule
        cast_sql = f"CAST({quoted(source) if source in existing_columns else 'NULL'} AS STRING)"
        columns.append(
            normalize(expr(cast_sql)).alias(target)
            if normalize
            else expr(f"{cast_sql} AS {quoted(target)}")
        )
    return df.select(*keep, *columns)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Select and rename only the mapped columns, in mapping order."""
    return df.selectExpr(
        *[f"{quoted(old)} AS {quoted(new)}" for old, new in new_names.items()]
    )


def filter_nonempty_key(df: DataFrame, key: str) -> DataFrame:
    """Drop the rows whose key is null or ``''``."""
    return df.filter(f"{quoted(key)} <> ''")


def filter_key_length(df: DataFrame, key: str, length: int) -> DataFrame:
    """Keep the rows whose key has exactly ``length`` characters."""
    return df.filter(F.length(quoted(key)) == length)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_sources(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union sources and record each one's priority (its list index) in ``source_rank``."""
    return union_all(
        [df.withColumn("source_rank", lit(rank)) for rank, df in enumerate(dfs)]
    )


def build_key_spine(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return the distinct non-empty keys across all sources, with an ``in_<source>`` flag for each source."""
    keys = filter_nonempty_key(
        union_sources([df.select(key) for df in sources.values()]), key
    )
    flags = [
        bool_or(col("source_rank") == rank).alias(f"in_{name}")
        for rank, name in enumerate(sources)
    ]
    return keys.groupBy(key).agg(*flags)


def join_sources(sources: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join the sources into one wide row per key. Each source must have at most one row per key.

    List the largest source last, so it keeps the partitioning from its own aggregation and only
    the smaller sources are reshuffled.
    """
    return reduce(lambda joined, source: joined.join(source, key, "full"), sources)


def pack_struct(df: DataFrame, keep: Sequence[str], name: str) -> DataFrame:
    """Pack all columns except ``keep`` into a struct, which a join copies as a unit instead of field by field."""
    packed_columns = [quoted(column) for column in df.columns if column not in keep]
    return df.selectExpr(
        *map(quoted, keep), f"struct({', '.join(packed_columns)}) AS {quoted(name)}"
    )


def unpack_struct(df: DataFrame, name: str) -> DataFrame:
    """Expand a struct created by `pack_struct` back into top-level columns."""
    return df.selectExpr(
        *[
            f"{quoted(column)}.*" if column == name else quoted(column)
            for column in df.columns
        ]
    )


def coalesce_by_precedence(
    df: DataFrame, rules: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Set each field to the first non-null value among its candidate columns."""
    return df.withColumns(
        {
            field: coalesce(*map(quoted, candidates))
            for field, candidates in rules.items()
        }
    )


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialise struct, array, map and variant columns to JSON strings for flat file formats."""
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StructType, ArrayType, MapType, VariantType))
    ]
    return df.withColumns(
        {
            name: to_json(quoted(name), {"ignoreNullFields": "false"})
            for name in nested_columns
        }
    )
