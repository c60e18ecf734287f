"""Jobs that each apply one operator to a table in a corpus directory and return row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
)

from firmatlas.llm import quality, toxicity
from firmatlas.llm.decontamination import find_contamination
from firmatlas.llm.labels import in_fold
from firmatlas.llm.licence_templates import BASE_TEMPLATES
from firmatlas.llm.licences import find_licences
from firmatlas.llm.main_text import (
    extract_main_text,
    fit_block_tree,
    build_labelled_blocks,
    load_labelled_pages,
)
from firmatlas.llm.mixing import plan_mix
from firmatlas.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from firmatlas.llm.similar_vectors import group_similar_vectors
from firmatlas.llm.tables import read_corpus_table
from firmatlas.llm.token_shards import (
    read_token_shards,
    resolve_tokenizer_path,
    write_token_shards,
)
from firmatlas.sources.storage import materialize, resolve_output_dir

POSITIVE_SCORE_THRESHOLD = 0.3
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, item count and hash, and spans."""
    docs, benchmark = (
        read_corpus_table(spark, tables_dir, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        to_json("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% of them from training."""
    docs, labels = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, folds=5)
    statistics = materialize(quality.compute_document_statistics(docs))
    model = quality.fit_discriminant(statistics, labels.filter(~held_out))
    return quality.score_quality(statistics, model).select(
        *_prediction_columns(held_out)
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of every document, holding out 25% of them from training and calibration.

    ``predicted`` uses a global threshold, while ``rejected`` uses the threshold for the document's language.
    """
    docs, labels = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    held_out = is_toxicity_held_out()
    train_labels = labels.filter(~held_out)
    scores = materialize(
        toxicity.score_toxicity(docs, toxicity.fit_classifier(docs, train_labels))
    )
    classified = toxicity.apply_thresholds(
        scores, toxicity.calibrate_thresholds(scores, train_labels)
    )
    return classified.select(*_prediction_columns(held_out), "threshold", "rejected")


def is_toxicity_held_out() -> Column:
    """Return whether a document's toxicity label belongs to the test set."""
    return in_fold(2, folds=4)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document the smallest id in its connected component of near-duplicates.

    Two documents are linked if their 4-word shingles have a Jaccard similarity of at least 0.8.
    """
    return group_near_duplicates(
        read_corpus_table(spark, tables_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix in which no source dominates, with one row per document occurrence."""
    return plan_mix(read_corpus_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    tree = fit_block_tree(build_labelled_blocks(spark, load_labelled_pages()))
    texts = extract_main_text(read_corpus_table(spark, tables_dir, "pages"), tree)
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and the smallest id in its connected component.

    Embeddings are linked using a cosine similarity threshold of 0.95.
    """
    return group_similar_vectors(read_corpus_table(spark, tables_dir, "embeddings"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the licences that each document names or quotes, and the highest match score.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only the three most common licence names.
    """

    def join_labels(matches_column: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_column}.label")), ",")

    base_names = [template.name for template in BASE_TEMPLATES]
    licence_matches = find_licences(read_corpus_table(spark, tables_dir, "documents"))
    return licence_matches.withColumn(
        "base", F.filter("matches", lambda match: match.template.isin(base_names))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def token_index(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token ids of all documents to ``tokens`` in the output directory. See `export_tokens`."""
    return export_tokens(read_corpus_table(spark, tables_dir, "documents"), out_dir)


def export_tokens(docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write token shards, read them back, and return each document's start offset, token count and checksum."""
    tokens_dir = f"{resolve_output_dir(docs.sparkSession, out_dir)}/tokens"
    write_token_shards(
        docs, tokens_dir, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    )
    stored_tokens = read_token_shards(docs.sparkSession, tokens_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _prediction_columns(held_out: Column) -> list[Column | str]:
    predicted = (col("score") >= POSITIVE_SCORE_THRESHOLD).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
