"""Score document quality using regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over the features from `compute_text_statistics`. Spark aggregates
the moments of all labelled rows, so only a few hundred numbers are collected to the driver. Each
covariance is shrunk toward the pooled covariance and a scaled identity matrix (Friedman, "Regularized
discriminant analysis", 1989) and factorised once; scoring is then one small matrix product per class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from firmatlas.llm.arrays import matrix_to_list_array, sigmoid
from firmatlas.llm.labels import clean_binary_labels
from firmatlas.llm.tasks import map_text_chunks
from firmatlas.llm.text_statistics import STATISTICS, compute_text_statistics

POOLED_SHRINKAGE = 0.2
SPHERICAL_SHRINKAGE = 0.02
# Keeps the covariance invertible when all labelled rows are identical.
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution, stored as its mean and the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Create a Gaussian from a mean and covariance, factorising the covariance once."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log-density of each row, omitting the constant that depends only on the dimension."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - 0.5 * squared_mahalanobis


@dataclass(frozen=True)
class DiscriminantModel:
    """Class-conditional distributions of poor and good documents, with the prior log-odds of the good class."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row."""
        return sigmoid(
            self.prior_log_odds
            + self.good.log_density(features)
            - self.poor.log_density(features)
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` of each row's full ``text``. Null text is treated as empty."""
    statistics = map_text_chunks(
        lambda texts: matrix_to_list_array(compute_text_statistics(texts)),
        "array<double>",
    )
    return docs.select("doc_id", statistics.alias("statistics"))


def fit_discriminant(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooled_shrinkage: float = POOLED_SHRINKAGE,
    spherical_shrinkage: float = SPHERICAL_SHRINKAGE,
) -> DiscriminantModel:
    """Fit the model on all rows from `compute_document_statistics` whose ``doc_id`` has a valid label.

    See `clean_binary_labels` for which labels are valid. If either class has no rows, the classes cannot
    be separated and every score is the smoothed fraction of good rows, or 0.5 if there are no labels.
    """
    labelled = statistics.select("doc_id", "statistics").join(
        clean_binary_labels(labels, label_col), "doc_id"
    )
    sums = (
        labelled.mapInArrow(_accumulate_moments, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
    )
    moments = _zero_moments()
    for flat_idx, total in sums.collect():
        moments.flat[flat_idx] = total

    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    identity = np.eye(len(STATISTICS))
    if not counts.all():
        standard_normal = Gaussian.of(np.zeros(len(STATISTICS)), identity)
        return DiscriminantModel(standard_normal, standard_normal, prior_log_odds)

    means = moments[:, 0, 1:] / counts[:, None]
    scatters = moments[:, 1:, 1:] - np.einsum("k,ki,kj->kij", counts, means, means)
    pooled_cov = scatters.sum(axis=0) / counts.sum()
    gaussians = []
    for mean, scatter, count in zip(means, scatters, counts, strict=True):
        shrunk_cov = (
            1 - pooled_shrinkage
        ) * scatter / count + pooled_shrinkage * pooled_cov
        ridge = (
            spherical_shrinkage * np.diag(shrunk_cov).mean() + MIN_VARIANCE
        ) * identity
        gaussians.append(
            Gaussian.of(mean, (1 - spherical_shrinkage) * shrunk_cov + ridge)
        )
    return DiscriminantModel(*gaussians, prior_log_odds)


def score_quality(statistics: DataFrame, model: DiscriminantModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] per row of `compute_document_statistics`, including duplicates."""

    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_as_matrix(rows)))

    return statistics.select(
        "doc_id", arrow_udf(score, "double")("statistics").alias("score")
    )


def _as_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), len(STATISTICS))


def _zero_moments() -> np.ndarray:
    return np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))


def _accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum ``(1, x)(1, x)'`` per class over one partition, giving the count, feature sums and cross-products."""
    moments = _zero_moments()
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), _as_matrix(batch["statistics"])]
        )
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})
