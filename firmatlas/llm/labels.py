"""Label cleaning and train/test splitting for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32


def in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of ``folds``. The split is deterministic."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == fold


def clean_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``doc_id`` and ``label`` row per document labelled 0 or 1, dropping documents with both.

    Null ids, null labels and other values are ignored.
    """
    int_labels = labels.select("doc_id", col(label_column).cast("int").alias("value"))
    return (
        int_labels.filter("doc_id IS NOT NULL AND value IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("value").alias("label"), F.max("value").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
