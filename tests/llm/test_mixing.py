"""Tests that source mixing meets its entropy targets and token budgets."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from firmatlas.llm.jobs import source_mix
from firmatlas.llm.mixing import (
    MixTarget,
    count_tokens,
    mix_documents,
    plan_mix,
    compute_source_weights,
)
from tests.helpers import assert_same_rows, sample_tables_dir
from tests.llm.helpers import make_df

TOKEN_COUNTS = {"web": 900_000, "books": 80_000, "code": 15_000, None: 5_000}


def compute_mixing_weights(spark, target):
    weights = compute_source_weights(
        make_df(spark, TOKEN_COUNTS.items(), "source string, n_tokens bigint"), target
    ).toPandas()
    unnormalized = weights.tokens**weights.exponent
    assert weights.weight.tolist() == pytest.approx(
        (unnormalized / unnormalized.sum()).tolist()
    )
    return weights


def test_exponent_meets_entropy_target(spark):
    weights = compute_mixing_weights(
        spark, MixTarget(entropy=0.7, max_epochs=100)
    ).weight
    assert -(weights * np.log(weights)).sum() / np.log(4) == pytest.approx(
        0.7, abs=1e-7
    )


def test_max_epochs_takes_precedence_over_entropy_target(spark):
    weights = compute_mixing_weights(
        spark, MixTarget(entropy=1, max_epochs=3, budget=0.5)
    )
    assert (weights.weight * 500_000 / weights.tokens).max() == pytest.approx(
        3, abs=1e-6
    )


def test_mix_is_unchanged_when_entropy_target_is_already_met(spark):
    weights = compute_mixing_weights(spark, MixTarget(entropy=0.1))
    assert (
        set(weights.exponent) == {1}
        and weights.budget.tolist() == weights.tokens.tolist()
    )


def test_budgets_are_filled_with_full_epochs_then_permuted_blocks(spark):
    sources = ["web"] * 400 + ["books"] * 60 + [None] * 30
    docs = make_df(
        spark, [(n, None, None, source, 10 + n % 7) for n, source in enumerate(sources)]
    ).repartition(3)
    plan = (
        plan_mix(docs, MixTarget(entropy=0.95), col("n_chars"))
        .toPandas()
        .fillna({"source": "none"})
    )
    total_tokens = sum(10 + n % 7 for n in range(len(sources)))

    for source, source_plan in plan.sort_values("token_offset").groupby("source"):
        assert (
            source_plan.token_offset.tolist()
            == (source_plan.n_tokens.cumsum() - source_plan.n_tokens).tolist()
        )
        assert source_plan.n_tokens.sum() == pytest.approx(
            source_plan.weight.iloc[0] * total_tokens, abs=9
        )
        assert (
            source_plan.progress.is_monotonic_increasing
            and source_plan.progress.between(0, 1).all()
        )
        *full_epochs, last_epoch = [
            epoch.doc_id.tolist() for _, epoch in source_plan.groupby("epoch")
        ]
        doc_ids = [
            n
            for n, doc_source in enumerate(sources)
            if (doc_source or "none") == source
        ]
        assert all(sorted(epoch) == doc_ids != epoch for epoch in full_epochs) and len(
            set(last_epoch)
        ) == len(last_epoch)
        assert (
            len({tuple(epoch) for epoch in full_epochs})
            == len(full_epochs)
            == {"web": 0, "books": 2, "none": 3}[source]
        )


def test_count_tokens_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " a\tb\n", None, "x"),
        (3, "a", None, "y"),
        (None, "a"),
        (4, "word " * 200_000),
    ]
    expected = [
        (1, None, 1),
        (2, None, 1),
        (3, "x", 3),
        (None, None, 2),
        (4, None, 200_001),
    ]
    assert_same_rows(count_tokens(make_df(spark, rows * 2)), expected)


def test_mix_documents_upsamples_rows_according_to_plan(spark):
    large_source = [(n, "a b", None, "large") for n in range(10)]
    small_source = [(None, "a b", "en"), (11, "c d", "de")]
    mixed_df = mix_documents(
        make_df(spark, large_source + small_source),
        MixTarget(entropy=1, max_epochs=5, budget=5 / 3),
    )
    assert_same_rows(mixed_df, make_df(spark, large_source + 5 * small_source))


def test_job_uses_no_python_udfs(spark, capsys):
    plan = source_mix(spark, sample_tables_dir("sf0.001"))
    plan.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert plan.select("source").distinct().count() == 20


@pytest.mark.parametrize(
    "options", [{"entropy": 1.5}, {"budget": 0}, {"budget": 5, "max_epochs": 4}]
)
def test_invalid_target_raises_value_error(options):
    with pytest.raises(ValueError):
        MixTarget(**options)
