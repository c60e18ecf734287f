"""Tests for the toxicity classifier's gradients, held-out accuracy and thresholds. The insults are synthetic."""

import copy
import zlib

import numpy as np
import pytest

from firmatlas.llm import text_cnn, toxicity
from firmatlas.llm.jobs import toxicity_scores
from tests.helpers import assert_same_rows
from tests.llm.helpers import make_df, random_text, read_sample_rows, write_corpus

INSULT = "you blorfish snarkwit"
EXAMPLES = [
    (n, f"{random_text(20, n)} {INSULT * (n % 4 == 0)} you {random_text(9, -n)}")
    for n in range(1, 81)
]
LABELS = [(n, None, int(INSULT in text)) for n, text in EXAMPLES]


@pytest.fixture(scope="module")
def model():
    return text_cnn.train(
        [text.encode() for _, text in EXAMPLES],
        np.array([label for *_, label in LABELS]),
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    true_labels = {
        doc_id: label for doc_id, _, label in read_sample_rows("labels", "sf0.1")
    }
    documents = [
        row for row in read_sample_rows("documents", "sf0.1") if row[0] in true_labels
    ] + [(-1, None), (-2, "")]
    held_out_ids = {
        doc_id for doc_id, *_ in documents if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    labels = [
        (doc_id, None, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in true_labels.items()
    ]
    result = toxicity_scores(
        spark, write_corpus(tmp_path, documents=documents, labels=labels)
    )
    assert result.dtypes[:4] == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]

    rows = result.collect()
    assert len(rows) == len(documents)
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for column in ("predicted", "rejected"):
        positive_rates = [
            np.mean(
                [
                    r[column]
                    for r in rows
                    if r.held_out and true_labels.get(r.doc_id) == label
                ]
            )
            for label in (0, 1)
        ]
        assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.88


def test_gradients_match_finite_differences(model):
    model = copy.deepcopy(model)
    model.table, model.filters = model.table.astype(float), model.filters.astype(float)
    model.output_weights /= 10
    texts = [text.encode() for _, text in EXAMPLES[:4]]
    labels = np.array([1, 0, 1, 0])

    def estimate_gradient(parameter, index):
        losses = []
        for delta in (1e-6, -2e-6):
            parameter[index] += delta
            scores = model.probabilities(texts)
            losses.append(-np.log(np.where(labels, scores, 1 - scores)).mean())
        parameter[index] += 1e-6
        return pytest.approx((losses[0] - losses[1]) / 2e-6, rel=1e-3, abs=1e-7)

    gradients, row_indices, embedding_gradients = text_cnn.compute_gradients(
        model, texts, labels
    )
    parameters = [
        model.filters,
        model.filter_biases,
        model.output_weights,
        model.output_bias,
    ]
    for parameter, gradient, index in zip(
        parameters, gradients, [(14, 9), 3, (1, 7), ()], strict=True
    ):
        assert gradient[index] == estimate_gradient(parameter, index)
    table_gradient = np.zeros(model.table.shape)
    np.add.at(table_gradient, row_indices, embedding_gradients)
    max_index = np.unravel_index(np.abs(table_gradient).argmax(), table_gradient.shape)
    assert table_gradient[max_index] == estimate_gradient(model.table, max_index)


def test_wide_filters_learn_word_order():
    texts = [
        f"so {'dog bites man' if n % 2 else 'man bites dog'} {random_text(2, n)}".encode()
        for n in range(300)
    ]
    labels = np.arange(300) % 2
    scores = text_cnn.train(texts[:200], labels[:200], steps=600).probabilities(
        texts[200:]
    )
    assert np.mean((scores > 0.5) == labels[200:]) >= 0.95


def test_score_uses_full_text_and_is_independent_of_batch(model):
    long_text = random_text(30_000, seed=0)
    texts = [
        text.encode()
        for text in (
            "",
            INSULT,
            "you",
            long_text,
            f"{long_text} {INSULT}",
            "blorfisher snarkwits",
        )
    ]
    batch_scores = model.probabilities(texts)
    assert batch_scores == pytest.approx(
        [model.probabilities([text])[0] for text in texts]
    )
    assert (batch_scores >= 0.3).tolist() == [False, True, False, False, True, True]


def test_training_sample_respects_count_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(text_cnn, "train", lambda texts, labels: texts)
    docs = make_df(spark, EXAMPLES * 2)
    labels = make_df(spark, LABELS * 2, "labels")
    assert len(set(toxicity.fit_classifier(docs, labels, max_examples=7))) == 7
    assert (
        700
        < sum(map(len, toxicity.fit_classifier(docs, labels, max_example_bytes=1000)))
        <= 1000
    )


def test_calibrates_thresholds_per_language(spark):
    cases = {
        "high": (0.555, 0.9),
        "low": (0.01, 0.125),
        "easy": (0.0, 1.0),
        None: (0.6, 0.9),
        "rare": (0.6, 0.9),
    }
    rows = [
        (lang, class_scores[n % 2], n % 2)
        for lang, class_scores in cases.items()
        for n in range(6 if lang == "rare" else 40)
    ]
    scores = make_df(
        spark,
        [(n, *row[:2]) for n, row in enumerate(rows)],
        "doc_id bigint, lang string, score double",
    )
    thresholds = toxicity.calibrate_thresholds(
        scores, make_df(spark, [(n, None, r[2]) for n, r in enumerate(rows)], "labels")
    )
    applied_thresholds = (
        toxicity.apply_thresholds(scores, thresholds)
        .select("lang", "threshold")
        .distinct()
    )
    assert_same_rows(
        applied_thresholds,
        [("high", 0.56), ("low", 0.12), ("easy", 0.3), (None, 0.3), ("rare", 0.3)],
    )


def test_drop_toxic_preserves_clean_rows(spark, model):
    clean_rows = [(1, None), (1, None), (None, "fine", "en"), (2, INSULT, "lenient")]
    thresholds = spark.sql("SELECT 'lenient' AS lang, 2D AS threshold")
    filtered_df = toxicity.drop_toxic(
        make_df(spark, [*clean_rows, (3, INSULT, "en"), (4, INSULT.upper())]),
        model,
        thresholds,
    )
    assert_same_rows(filtered_df, make_df(spark, clean_rows))


def test_scores_are_zero_without_toxic_examples():
    for texts in ([], [b"fine"]):
        assert text_cnn.train(texts, np.zeros(len(texts), int)).probabilities(
            [b"", b"fine"]
        ).tolist() == [0, 0]


def test_training_handles_examples_without_words():
    assert (
        0
        <= text_cnn.train([b"", b"..."], np.array([1, 0]), steps=3).probabilities(
            [b"a"]
        )[0]
        <= 1
    )
