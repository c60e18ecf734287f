"""Schemas and reader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.session import apply_runtime_settings
from firmatlas.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table. It is expected to have at least the columns in `SCHEMAS`, with the same or wider types."""
    apply_runtime_settings(spark)
    return spark.read.parquet(table_path(tables_dir, name))
