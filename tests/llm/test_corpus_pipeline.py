"""End-to-end pipeline tests on a synthetic corpus with injected toxic, duplicate and contaminated documents."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.helpers import make_df, random_text, write_corpus


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, out_dir):
    clean = [
        (n, random_text(80, n), "en", "large" if n % 4 else "small") for n in range(160)
    ] + [(160, None), (161, "")]
    toxic = [
        (n, f"{random_text(40, n)} blorfish snarkwit", "en", "large")
        for n in range(200, 230)
    ]
    near_duplicates = [
        (300, clean[0][1].upper().replace("É", "é"), "de", "small"),
        (301, f"{clean[1][1]} and more", None, None),
    ]
    benchmark_text = random_text(15, seed=999)
    contaminated = [(400, f"{random_text(50, 400)} {benchmark_text}.", "en", "small")]
    labels = [(row[0], None, int(row in toxic)) for row in clean[:100] + toxic[:25]]
    documents = clean + clean[:3] + toxic + near_duplicates + contaminated
    tables_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, benchmark_text)]
    )

    index = corpus_pipeline.run(spark, tables_dir, out_dir).orderBy("start").collect()
    stage_outputs = [
        pq.read_table(f"{out_dir}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        for table in stage_outputs
    )
    *filtered_ids, mixed_ids = [
        sorted(table["doc_id"].to_pylist()) for table in stage_outputs
    ]
    for actual_ids, expected in zip(
        filtered_ids,
        [
            clean + clean[:3] + near_duplicates + contaminated,
            clean + contaminated,
            clean,
        ],
        strict=True,
    ):
        assert actual_ids == sorted(row[0] for row in expected)

    assert len(set(mixed_ids)) == len(mixed_ids) and 130 < len(mixed_ids) < 142
    assert (
        len([n for n in mixed_ids if n % 4 == 0]) / 40
        > len([n for n in mixed_ids if n % 4]) / 120
    )
    assert [row.doc_id for row in index] == mixed_ids
    assert index[-1].start == sum(row.n_tokens for row in index[:-1])


@pytest.mark.parametrize(
    "sizes, kept",
    [
        ({"a": 50, "b": 47, None: 44}, {"a": 50, "b": 47, None: 44}),
        ({"a": 30}, {"a": 30}),
        ({"a": 60, "b": 40}, {"a": 56, "b": 40}),
        ({"a": 99, "b": 1}, {"a": 84, "b": 1}),
    ],
)
def test_mix_sources_downsamples_only_as_needed_for_reweighting(
    spark, tmp_path, sizes, kept
):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = make_df(
        spark, [(n, "word " * 9, "en", source) for n, source in enumerate(sources)]
    )
    mixed_rows = corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect()
    assert len({row.doc_id for row in mixed_rows}) == len(mixed_rows)
    assert {
        source: sum(row.source == source for row in mixed_rows) for source in sizes
    } == kept


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
