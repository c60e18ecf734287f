"""Predict a company's industry division from its name, for registrations without an industry code."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    length,
    lit,
    log,
    map_from_entries,
    size,
    sort_array,
    struct,
    try_element_at,
    upper,
    when,
    zip_with,
)

from firmatlas.functions.codes import extract_division
from firmatlas.functions.text import words
from firmatlas.models.scoring import TEST, TRAIN, split_of
from firmatlas.operators.ranking import descending_rank_order
from firmatlas.operators.skew import join_lookup
from firmatlas.plans.conforming import build_registrations
from firmatlas.sources.sinks import sink_parquet
from firmatlas.sources.storage import (
    materialize,
    materialize_with_count,
    resolve_output_dir,
    write_report,
)


class DivisionModel:
    """A persisted complement naive Bayes model (Rennie et al., 2003), which handles class imbalance well.

    The model is stored as two tables: ``divisions``, and ``weights``, with one row per vocabulary word and
    one weight per division. This lets the vocabulary scale with the data.
    """

    def __init__(self, spark: SparkSession, path: str):
        divisions = spark.read.parquet(f"{path}/divisions").orderBy(
            *descending_rank_order("companies", "division")
        )
        # Division codes have two characters, so collecting is safe. The most frequent sorts first and wins ties.
        self.divisions = [row["division"] for row in divisions.collect()]
        self._weights = spark.read.parquet(f"{path}/weights")

    @classmethod
    def train(cls, companies: DataFrame, path: str) -> "DivisionModel":
        """Train a model to predict ``division`` from ``company_name`` and save it. Requires at least one row."""
        tokenized = companies.select("division", _distinct_words().alias("words"))
        division_counts = tokenized.groupBy("division").agg(
            count("*").alias("companies"), F.sum(size("words")).alias("uses")
        )
        divisions = (
            sink_parquet(division_counts, f"{path}/divisions")
            .orderBy(*descending_rank_order("companies", "division"))
            .collect()
        )
        total_words = sum(row["uses"] for row in divisions)

        word_counts = (
            tokenized.select("division", explode("words").alias("word"))
            .groupBy("word", "division")
            .count()
        )
        by_division = map_from_entries(collect_list(struct("division", "count"))).alias(
            "by_division"
        )
        vocabulary, vocab_size = materialize_with_count(
            word_counts.groupBy("word").agg(F.sum("count").alias("uses"), by_division)
        )

        def compute_weight(division: Column, complement_total: Column) -> Column:
            complement_count = col("uses") - coalesce(
                try_element_at("by_division", division), lit(0)
            )
            return log((complement_total + vocab_size) / (complement_count + 1))

        division_codes = lit([row["division"] for row in divisions])
        complement_totals = lit([float(total_words - row["uses"]) for row in divisions])
        sink_parquet(
            vocabulary.select(
                "word",
                zip_with(division_codes, complement_totals, compute_weight).alias(
                    "weights"
                ),
            ),
            f"{path}/weights",
        )
        return cls(companies.sparkSession, path)

    def predict(self, companies: DataFrame) -> DataFrame:
        """Add the ``predicted_division`` of each ``company_name``; it is null only for a null name."""
        name_words = (
            companies.select("company_name")
            .distinct()
            .withColumn("word", explode(_distinct_words()))
        )
        # Sort so that the floating-point sums do not depend on row order.
        weights = sort_array(collect_list("weights"))
        totals = aggregate(
            weights, array_repeat(lit(0.0), len(self.divisions)), _add_arrays
        )
        scored = (
            join_lookup(name_words, self._weights, "word", "inner")
            .groupBy("company_name")
            .agg(totals.alias("totals"))
        )
        best_division = element_at(
            lit(self.divisions),
            array_position("totals", array_max("totals")).cast("int"),
        )
        predictions = scored.select(
            "company_name", best_division.alias("predicted_division")
        )
        return join_lookup(companies, predictions, "company_name").select(
            *companies.columns, "predicted_division"
        )


def predict_industry(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a division classifier on company names and predict a division for every registration with a name.

    Saves the model and reports its accuracy on the test split alongside that of a
    majority-class baseline.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    division = when(length("industry_code") >= 2, extract_division("industry_code"))
    split = when(division.isNull(), "unlabelled").otherwise(split_of("siret"))
    registrations = build_registrations(spark, tables_dir).filter(
        "company_name IS NOT NULL"
    )
    companies = materialize(
        registrations.select(
            "siret", split.alias("split"), division.alias("division"), "company_name"
        )
    )

    train = companies.filter(col("split") == TRAIN)
    if train.isEmpty():
        return companies.drop("company_name").withColumn(
            "predicted_division", lit(None).cast("string")
        )
    model = DivisionModel.train(train, f"{out_dir}/industry_model")

    predictions = materialize(model.predict(companies).drop("company_name"))
    majority_class = model.divisions[0]
    accuracy = predictions.filter(col("split") == TEST).agg(
        avg((col("division") == col("predicted_division")).cast("int")).alias(
            "test_accuracy"
        ),
        avg((col("division") == majority_class).cast("int")).alias("baseline_accuracy"),
    )
    write_report(spark, f"{out_dir}/industry_report.json", **accuracy.first().asDict())
    return predictions


def _distinct_words() -> Column:
    # Append an empty token so that every name has at least one in-vocabulary word.
    return array_distinct(array_append(words(upper("company_name")), ""))


def _add_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)
