"""Pipeline that turns raw documents into token shards for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the output
of the previous stage. All stages but the last return rows of ``docs`` with their columns unchanged. Null
text is treated as empty, and empty input yields empty output; see each operator for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.llm import toxicity
from firmatlas.llm.decontamination import drop_contaminated
from firmatlas.llm.jobs import export_tokens, is_toxicity_held_out
from firmatlas.llm.mixing import MixTarget, mix_documents
from firmatlas.llm.near_duplicates import drop_near_duplicates
from firmatlas.llm.tables import read_corpus_table
from firmatlas.sources.storage import scratch_scope, resolve_output_dir

# Upsampling would reintroduce duplicates after deduplication, so the mix only downsamples large sources.
# The output is as large as the weights allow, which leaves a balanced corpus intact. The budget sets its minimum
# size; without it, one tiny source would force all others to be downsampled to its scale.
MIX_TARGET = MixTarget(entropy=0.98, max_epochs=1.0, budget=0.85, grow=True)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the corpus labels and per-language thresholds."""
    corpus = read_corpus_table(spark, sf_dir, "documents")
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_toxicity_held_out())
    model = toxicity.fit_classifier(corpus, labels)
    thresholds = toxicity.calibrate_thresholds(
        toxicity.score_toxicity(corpus, model), labels
    )
    return toxicity.drop_toxic(docs, model, thresholds)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linked by an 80% overlap of 5-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that the source weights match `MIX_TARGET`."""
    return mix_documents(docs, MIX_TARGET)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token shards and return each document's position in them."""
    return export_tokens(docs, out_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each result is written as Parquet under the stage name in a new output directory; the shards go to ``tokens``.
    """
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage_kwargs = {"out_dir": output_root} if stage is write_tokens else {}
        with scratch_scope():
            stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
                f"{output_root}/{stage_name}"
            )
        docs = spark.read.parquet(f"{output_root}/{stage_name}")
    return docs
