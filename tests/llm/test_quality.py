"""Tests for the discriminant quality classifier against the reference formula and held-out labels."""

import zlib

import numpy as np
import pytest

from firmatlas.llm import quality
from firmatlas.llm.jobs import quality_scores
from firmatlas.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.helpers import make_df, random_text, read_sample_rows, write_corpus


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    true_labels = {doc_id: label for doc_id, label, _ in read_sample_rows("labels")}
    labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in true_labels.items()
    ]
    documents = [
        *read_sample_rows("documents"),
        (-1, None),
        (-2, ""),
        (-3, "!" * 1_000_000),
        (-4, random_text(100_000, 1)),
    ]
    result = quality_scores(
        spark, write_corpus(tmp_path, documents=documents, labels=labels)
    )
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]

    rows = result.collect()
    assert len(rows) == len(documents)
    for row in rows:
        assert 0 <= row.score <= 1
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= 0.3,
        )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        >= 0.97
    )


def test_scores_match_qda_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(90) % 3 > 0
    points = rng.normal(size=(90, len(STATISTICS))) * np.where(labels, 1, 1.5)[:, None]
    statistics = make_df(
        spark, enumerate(points.tolist()), "doc_id bigint, statistics array<double>"
    ).repartition(3)
    # Document 0 has conflicting labels and document 1 a duplicate label. The other extra rows are invalid or unmatched.
    extra_labels = [(0, 1), (1, 1), (2, None), (3, 7), (None, 1), (999, 1)]
    model = quality.fit_discriminant(
        statistics,
        make_df(spark, [*enumerate(map(int, labels)), *extra_labels], "labels"),
    )

    points_by_class = [points[1:][labels[1:] == label] for label in (False, True)]
    pooled_cov = (
        sum(np.cov(rows.T, bias=True) * len(rows) for rows in points_by_class) / 89
    )
    joint_densities = []
    for rows in points_by_class:
        blended_cov = 0.8 * np.cov(rows.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.98 * blended_cov + (
            0.02 * np.trace(blended_cov) / len(blended_cov) + 1e-4
        ) * np.eye(len(blended_cov))
        centred = points - rows.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        joint_densities.append(
            (len(rows) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    scores = [
        row.score for row in sorted(quality.score_quality(statistics, model).collect())
    ]
    assert scores == pytest.approx(joint_densities[1] / sum(joint_densities), abs=1e-9)


def test_statistics_include_end_of_long_text():
    prose = random_text(50_000, seed=2).encode()
    clean_stats, spam_stats = compute_text_statistics([prose, prose + b" $$$" * 5_000])
    symbols_index = list(STATISTICS).index("symbols")
    assert spam_stats[symbols_index] > clean_stats[symbols_index] + 1


@pytest.mark.parametrize(
    ("documents", "labels", "expected"),
    [
        ([], [], []),
        ([(1, "a"), (1, "a"), (None, None)], [], [0.5] * 3),
        ([(1, "a"), (2, "b")], [(1, 1)], [2 / 3] * 2),
    ],
    ids=["no documents", "no labels", "one class"],
)
def test_scores_fall_back_to_prior_with_fewer_than_two_classes(
    spark, documents, labels, expected
):
    statistics = quality.compute_document_statistics(make_df(spark, documents))
    model = quality.fit_discriminant(statistics, make_df(spark, labels, "labels"))
    assert [
        row.score for row in quality.score_quality(statistics, model).collect()
    ] == pytest.approx(expected)
