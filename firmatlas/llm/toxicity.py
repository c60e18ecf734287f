"""Detect toxic documents with a CNN classifier and per-language thresholds.

The model is trained on a bounded sample of labelled documents. Scoring is a map over full texts,
and the thresholds are calibrated on score histograms of all labelled documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from firmatlas.llm import text_cnn
from firmatlas.llm.labels import clean_binary_labels
from firmatlas.llm.minhash import ShingleSets
from firmatlas.llm.tasks import CachedBroadcast, map_text_chunks, iter_text_chunks
from firmatlas.llm.text_cnn import TextCnn
from firmatlas.operators.skew import join_lookup
from firmatlas.sources.storage import materialize

MAX_EXAMPLES = 12_000
MAX_EXAMPLE_BYTES = 32 << 20

DEFAULT_THRESHOLD = 0.3
THRESHOLD_STEPS = 100
MIN_CALIBRATION_ROWS = 20

_DEDUP_SHINGLE_WORDS = 5


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> TextCnn:
    """Train on a sample of the distinct full texts whose ``doc_id`` has a valid label (see `clean_binary_labels`).

    Texts are sampled by hash, so the sample is independent of partitioning. It is capped at
    ``max_examples`` texts and ``max_example_bytes`` bytes. Null texts are treated as empty. Unless the
    sample contains both toxic and clean examples, the model scores every text as 0.
    """
    text = coalesce("text", lit(""))
    texts = docs.select(
        "doc_id",
        text.alias("text"),
        xxhash64(text).alias("draw"),
        octet_length(text).alias("size"),
    )
    sample_keys = (
        texts.drop("text")
        .filter(col("size") <= max_example_bytes)
        .join(clean_binary_labels(labels, label_col), "doc_id")
        .groupBy("draw")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("size").alias("size"),
            F.max("label").alias("label"),
        )
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    sample_keys = sample_keys.filter(
        np.cumsum(sample_keys["size"].to_numpy()) <= max_example_bytes
    )
    broadcast_keys = broadcast(docs.sparkSession.createDataFrame(sample_keys))
    sample = (
        texts.join(broadcast_keys, ["draw", "doc_id", "size"])
        .select("draw", "label", "text")
        .distinct()
    )
    return text_cnn.train(*_deduplicate_sample(sample.toArrow().sort_by("draw")))


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``lang`` and a ``score`` between 0 and 1 for every row, including duplicates.

    The score depends only on the full ``text``. Null is treated as empty, and other columns are ignored.
    """
    return docs.select(
        "doc_id", "lang", _toxicity_score_column(docs, model).alias("score")
    )


def calibrate_thresholds(
    scores: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    min_rows: int = MIN_CALIBRATION_ROWS,
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that misclassifies the fewest labelled `score_toxicity` rows.

    Ties go to the threshold closest to `DEFAULT_THRESHOLD`. Null languages and languages with fewer
    than ``min_rows`` rows in either class are omitted.
    """
    labelled = scores.select("doc_id", "lang", "score").join(
        clean_binary_labels(labels, label_col), "doc_id"
    )
    histogram = (
        labelled.filter("lang IS NOT NULL")
        .groupBy("lang", floor(col("score") * THRESHOLD_STEPS).alias("bin"))
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )
    languages = histogram.groupBy("lang").agg(
        collect_list(struct("bin", "toxic", "clean")).alias("bins"),
        least(F.sum("toxic"), F.sum("clean")).alias("rarer_class"),
    )

    def evaluate_threshold(step: Column) -> Column:
        errors = aggregate(
            "bins",
            lit(0).cast("bigint"),
            lambda acc, b: acc + when(b.bin < step, b.toxic).otherwise(b.clean),
        )
        threshold = step / THRESHOLD_STEPS
        return struct(
            errors, F.abs(threshold - DEFAULT_THRESHOLD), threshold.alias("threshold")
        )

    best = array_min(
        transform(sequence(lit(1), lit(THRESHOLD_STEPS - 1)), evaluate_threshold)
    )
    return materialize(
        languages.filter(col("rarer_class") >= min_rows).select(
            "lang", best.threshold.alias("threshold")
        )
    )


def apply_thresholds(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each row's ``threshold`` (default `DEFAULT_THRESHOLD`) and set ``rejected`` to ``score >= threshold``."""
    base_scores = scores.drop("threshold", "rejected")
    joined = join_lookup(base_scores, thresholds, "lang", spread_by=["doc_id"]).fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return joined.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(docs: DataFrame, model: TextCnn, thresholds: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that score below their language's threshold, preserving all columns."""
    scored = docs.select(
        struct("*").alias("row"),
        "doc_id",
        "lang",
        _toxicity_score_column(docs, model).alias("score"),
    )
    return apply_thresholds(scored, thresholds).filter("NOT rejected").select("row.*")


def _toxicity_score_column(docs: DataFrame, model: TextCnn) -> Column:
    broadcast_model = CachedBroadcast(docs.sparkSession, model)
    return map_text_chunks(
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)), "double"
    )


def _deduplicate_sample(sample: pa.Table) -> tuple[list[bytes], np.ndarray]:
    """Return the sample's texts and labels, dropping near-duplicates of earlier texts with the same label.

    Otherwise, the model would learn to treat every benign word in a heavily duplicated toxic text as toxic.
    """
    texts, labels, seen = [], [], set()
    label_iter = iter(sample["label"].to_pylist())
    for chunk in iter_text_chunks(sample["text"]):
        for text, shingles in zip(
            chunk, ShingleSets(chunk, _DEDUP_SHINGLE_WORDS).each(), strict=True
        ):
            label = next(label_iter)
            fingerprints = {
                (label, shingle) for shingle in [*shingles[:1], *shingles[-1:]]
            }
            if seen.isdisjoint(fingerprints):
                texts.append(text)
                labels.append(label)
            seen |= fingerprints
    return texts, np.array(labels, np.int64)
