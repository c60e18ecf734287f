"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmatlas.llm.tables import SCHEMAS
from tests.helpers import SPARK_TYPES, assert_same_rows, sample_tables_dir

# Column names that the operators use internally.
CLASHING_NAMES = (
    "a b block bucket budget calls cell component component_id count document draw epoch found id kept label matches"
    " n_tokens n_words node origin part place problems rejected result row score size sketch start statistics"
    " text_hash threshold tokens weight"
).split()


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing values with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = "documents"
) -> DataFrame:
    """Build a DataFrame from rows, adding a dummy column for each of the `CLASHING_NAMES` not in the schema."""
    df = spark.createDataFrame(make_arrow_table(rows, schema))
    return df.withColumns(
        {name: lit("junk") for name in CLASHING_NAMES if name not in df.columns}
    )


def write_corpus(tables_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, ()), name), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[tuple]:
    """Read a sample table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{sample_tables_dir(scale)}/{table}.parquet"
        ).to_pylist()
    ]


def random_words(count: int, seed: int) -> list[str]:
    """Generate random words, so that texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    """Return `random_words` joined with spaces."""
    return " ".join(random_words(count, seed))


def min_reachable_nodes(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    min_node = {node: node for node in nodes}
    while any(min_node[src] != min_node[dst] for src, dst in edges):
        for src, dst in edges:
            min_node[src] = min_node[dst] = min(min_node[src], min_node[dst])
    return min_node


def assert_leading_columns_match_sql(
    actual: DataFrame, tables_dir: str, sql: str
) -> None:
    """Assert that a DataFrame's leading columns match the result of a DuckDB query in names, types and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        relation = connection.sql(sql)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types, strict=True)
        ]
        assert actual.dtypes[: len(expected_dtypes)] == expected_dtypes
        assert_same_rows(actual.select(*relation.columns), relation.fetchall())
