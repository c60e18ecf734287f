"""Tests for near-duplicate grouping against brute-force results. All texts are synthetic."""

import random

import numpy as np
import pytest

from firmatlas.llm import near_duplicates
from firmatlas.llm.jobs import near_duplicate_groups
from firmatlas.llm.jobs_sql import NEAR_DUPLICATE_GROUPS_SQL
from firmatlas.llm.minhash import OnePermutationHasher, ShingleSets
from firmatlas.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_leading_columns_match_sql,
    make_df,
    random_text,
    random_words,
    read_sample_rows,
    min_reachable_nodes,
    write_corpus,
)


def test_job_matches_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    words = random_words(400, seed=1)
    passage = random_text(60, seed=2)
    texts = [
        None,
        "",
        " \n",
        " \n",
        "One",
        "one\t",
        "one two",
        "É",
        "é",
        "a a a a a a",
        "a a a a",
        "a, b c d",
        "a b c d",
    ]
    # Sharing 40 of 50 shingles exactly meets the Jaccard threshold; 39 of 49 falls just below it.
    texts += [
        random_text(count, seed) for count, seed in [(43, 3), (53, 3), (42, 4), (52, 4)]
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{passage} {random_text(rng.randint(3, 25), seed)}" for seed in range(100, 160)
    ]
    texts += [text for _, text, *_ in read_sample_rows("documents", "sf0.001")]
    rng.shuffle(texts)
    tables_dir = write_corpus(tmp_path, documents=enumerate(texts, start=-50))
    assert_leading_columns_match_sql(
        near_duplicate_groups(spark, tables_dir), tables_dir, NEAR_DUPLICATE_GROUPS_SQL
    )


def test_finds_pairs_not_involving_the_centre_of_an_oversized_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", 16)
    rng = random.Random(2)
    vocabulary = random_words(21, seed=5)
    sets = dict(enumerate(set(rng.sample(vocabulary, 17)) for _ in range(100)))
    edges = [
        (a, b)
        for a in sets
        for b in range(a)
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    groups = min_reachable_nodes(sets, edges)
    assert 20 < len(set(groups.values())) < 90

    bucket_rows = [(doc_id, " ".join(words)) for doc_id, words in sets.items()]
    long_text = random_text(100_000, seed=6)
    retained_rows = [
        (200, None),
        (201, None),
        (202, "twice", "de"),
        (203, "the longer text"),
        (204, long_text),
        (None, "twice"),
    ]
    duplicate_rows = [
        (200, None),
        (202, "twice", "fr"),
        (203, "shorter"),
        (205, f"{long_text} more"),
        (206, "TWICE"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, bucket_rows + duplicate_rows + retained_rows),
        SimilarityConfig(1, 80, bands=12, rows_per_band=1),
    )
    assert_same_rows(
        deduplicated_df,
        make_df(
            spark,
            [row for row in bucket_rows if groups[row[0]] == row[0]] + retained_rows,
        ),
    )


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    hasher = OnePermutationHasher(40, 5)
    match_rates = []
    for trial in range(40):
        words = [f"w{trial}x{i}" for i in range(size // 3 * 4)]
        sets = ShingleSets(
            [" ".join(part).encode() for part in (words[:size], [], words[-size:])],
            shingle_words=1,
        )
        left, empty, right = hasher.signatures(sets)
        assert set(left) <= set(sets.each()[0]) and not empty.any()
        match_rates.append(np.mean(left == right))
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.03)
