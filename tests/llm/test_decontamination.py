"""Tests for detecting benchmark passages anywhere in a document and mapping them to offsets. The benchmark is synthetic."""

import pytest

from firmatlas.llm.decontamination import drop_contaminated, find_contamination
from firmatlas.llm.jobs import benchmark_contamination
from firmatlas.llm.jobs_sql import CONTAMINATION_SQL
from firmatlas.sources.storage import materialize
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_leading_columns_match_sql,
    make_df,
    random_text,
    read_sample_rows,
    write_corpus,
)

QUESTION = "Which café in the old town opens first on a Sunday in winter?"
BENCHMARK = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (2, "Blue whale"),
    (None, "nameless"),
    (3, None),
    (4, "?!"),
]
DOCUMENTS = [
    (
        1,
        "😀 Über: WHICH café, in the old-town\nopens first on a... holiday; a blue  whale.",
    ),
    (2, "Which café in the old town opens first on"),
    (3, "blue whales and a skyblue whale"),
    (4, "nameless blue whale"),
    (5, None),
    (6, ""),
    (7, QUESTION.replace("é", "É")),
]


def collect_sorted_rows(df):
    return sorted((row.asDict(recursive=True) for row in df.collect()), key=repr)


def test_job_matches_reference_sql(spark, tmp_path):
    documents = DOCUMENTS + [
        (100 + doc_id, text)
        for doc_id, text, *_ in read_sample_rows("documents", "sf0.001")
    ]
    tables_dir = write_corpus(
        tmp_path,
        documents=documents,
        benchmark=BENCHMARK + read_sample_rows("benchmark", "sf0.001"),
    )
    result = benchmark_contamination(spark, tables_dir)
    assert_leading_columns_match_sql(result, tables_dir, CONTAMINATION_SQL)
    assert result.filter("contaminated AND doc_id >= 100").count() > 0


def test_span_offsets_refer_to_original_text(spark):
    [row] = find_contamination(
        make_df(spark, DOCUMENTS[:1]), make_df(spark, BENCHMARK, "benchmark")
    ).collect()
    passages = [
        (
            span.first_word,
            span.n_words,
            DOCUMENTS[0][1][span.start_char : span.end_char],
        )
        for span in row.spans
    ]
    assert passages == [
        (2, 10, "WHICH café, in the old-town\nopens first on a"),
        (14, 2, "blue  whale"),
    ]
    assert (row.n_words, row.n_hit, row.item_ids) == (16, 12, ["10", "2", "9"])


def test_sharded_benchmark_matches_unsharded_result(spark):
    docs = make_df(spark, DOCUMENTS)
    benchmark = make_df(spark, BENCHMARK, "benchmark")
    assert collect_sorted_rows(
        find_contamination(docs, benchmark, automaton_text_bytes=75)
    ) == collect_sorted_rows(find_contamination(docs, benchmark))


def test_question_and_answer_columns_are_matched_separately(spark):
    benchmark = make_df(
        spark,
        [(1, "largest animal", "blue whale")],
        "item_id bigint, question string, answer string",
    )
    docs = make_df(spark, [(1, "the blue whale"), (2, "animal blue")])
    assert_same_rows(
        find_contamination(docs, benchmark, ["question", "answer"]).select(
            "doc_id", "n_hit"
        ),
        [(1, 2), (2, 0)],
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    long_text = random_text(200_000, seed=1)
    docs = make_df(
        spark,
        [
            *DOCUMENTS,
            DOCUMENTS[1],
            (None, "no id"),
            (8, long_text),
            (9, f"{long_text} blue whale"),
        ],
    )
    clean_docs = drop_contaminated(docs, make_df(spark, BENCHMARK, "benchmark"))
    assert_same_rows(
        clean_docs, docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 4, 7, 9)")
    )


@pytest.mark.parametrize(("documents", "benchmark"), [([], BENCHMARK), (DOCUMENTS, [])])
def test_empty_tables(spark, documents, benchmark):
    result = find_contamination(
        make_df(spark, documents), make_df(spark, benchmark, "benchmark")
    )
    assert [row.n_hit for row in result.collect()] == [0] * len(documents)


def test_sharded_benchmark_materializes_only_hits_and_matches_unsharded_result(
    spark, as_if_large, monkeypatch
):
    benchmark = make_df(
        spark, [(1, "a b c"), (2, "c d"), (3, "f"), (4, "never seen")], "benchmark"
    )
    docs = make_df(
        spark,
        [
            *[(n, "A b c d e f") for n in range(30)],
            (30, "clean"),
            (31, None),
            (None, "c d"),
        ],
    )
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("firmatlas.llm.decontamination.materialize", materialize_spy)
    sharded_rows = (
        find_contamination(docs, benchmark, automaton_text_bytes=1)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        sharded_rows == find_contamination(docs, benchmark).orderBy("doc_id").collect()
    )
    assert (
        sharded_rows[1].n_hit,
        sharded_rows[1].item_ids,
        len(sharded_rows[1].spans),
    ) == (5, ["1", "2", "3"], 2)
    assert sorted(df.count() for df in materialized_dfs) == [1, 1, 2, 2]
