"""Tests for enrichment with custom lookups, interruptions and restarts. All responses are synthetic."""

import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmatlas.operators.lookups import make_fetch_lookup, make_replay_lookup
from firmatlas.plans import enrichment, key_folder
from firmatlas.plans.enrichment_sql import (
    ANSWERS_SQL,
    EXPORTED_KEY_RESULTS_SQL,
    LINE_RESULTS_SQL,
)
from firmatlas.sources.tables import read_table
from firmatlas.streaming.key_files import stream_enrich_key_files
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_modification_times,
    sample_tables_dir,
    fetch_sql_rows,
    write_tables,
)


class RecordingLookup:
    """Fake lookup that succeeds for every key, records each step's keys and can interrupt the run at a given step."""

    def __init__(self, stop_at_step=None):
        self.steps = []
        self.stop_at_step = stop_at_step

    def __call__(self, keys):
        if len(self.steps) + 1 == self.stop_at_step:
            raise InterruptedError
        self.steps.append("".join(sorted(row.queried_siret for row in keys.collect())))
        return keys.selectExpr(
            "*",
            "200 AS status_code",
            """'{"results": [{}]}' AS body""",
            "string(NULL) AS error_text",
        )


@pytest.fixture
def three_files(tmp_path):
    files = {"1.txt": "abc", "2.txt": "deff", "3.txt": "g"}
    return write_tables(
        tmp_path,
        key_lines=[
            {"file_name": f, "line_text": key} for f in files for key in files[f]
        ],
    )


def get_stored_keys(results_df):
    return "".join(row.queried_siret for row in results_df.orderBy("row_no").collect())


def test_failed_lookups_are_recorded_and_throttled_keys_stay_pending(
    spark, three_files
):
    def fetch(key):
        if key == "a":
            raise TimeoutError("no answer")
        return {"b": 404, "c": 429, "d": 500}.get(key, 200), json.dumps(
            {"results": [{"nom_complet": key.upper()}]}
        )

    results_df = enrichment.enrich_keys(
        spark, three_files, lookup=make_fetch_lookup(fetch, partitions=2)
    )
    statuses = {
        "a": "network_error",
        "b": "not_found",
        "c": "pending",
        "d": "api_error",
    }
    failures = [(key, status, None) for key, status in statuses.items()]
    assert_same_rows(
        results_df, failures + [(key, "success", key.upper()) for key in "efg"]
    )


def test_interrupted_run_resumes_without_lost_or_duplicate_lines(
    spark, three_files, out_dir
):
    first_lookup = RecordingLookup(stop_at_step=3)
    second_lookup = RecordingLookup()
    third_lookup = RecordingLookup()
    with pytest.raises(InterruptedError):
        enrichment.enrich_key_batches(
            spark, three_files, out_dir, first_lookup, lines_per_step=2
        )
    assert (
        get_stored_keys(
            enrichment.enrich_key_batches(spark, three_files, out_dir, second_lookup)
        )
        == "abcdeffg"
    )

    mtimes_before = get_modification_times(out_dir)
    assert (
        get_stored_keys(
            enrichment.enrich_key_batches(spark, three_files, out_dir, third_lookup)
        )
        == "abcdeffg"
    )
    assert get_modification_times(out_dir) == mtimes_before
    assert (first_lookup.steps, second_lookup.steps, third_lookup.steps) == (
        ["ab", "cd"],
        ["efg"],
        [],
    )


def test_run_respects_time_and_batch_limits(spark, three_files, out_dir):
    def run(**limits):
        return get_stored_keys(
            enrichment.enrich_key_batches(
                spark, three_files, out_dir, RecordingLookup(), **limits
            )
        )

    assert run(lines_per_step=1, max_seconds=0) == "a"
    assert run(max_batches=1) == "abc"
    assert run(max_batches=1) == "abcdeff"
    assert {folder.name for folder in Path(out_dir).rglob("batch=*")} == {
        "batch=1.txt",
        "batch=2.txt",
    }


@pytest.mark.parametrize(
    "job",
    [
        enrichment.enrich_key_batches,
        stream_enrich_key_files,
        enrichment.resume_enrichment,
    ],
)
def test_late_file_that_sorts_first_only_looks_up_new_keys(
    spark, tmp_path, out_dir, job
):
    files = {"1.txt": "ab", "2.txt": "cd", "3.txt": "ef"}
    for available_files in (["2.txt", "3.txt"], list(files)):
        lookup = RecordingLookup()
        lines = [
            {"file_name": name, "line_text": key}
            for name in available_files
            for key in files[name]
        ]
        results_df = job(
            spark,
            write_tables(tmp_path / str(len(available_files)), key_lines=lines),
            out_dir,
            lookup,
        )
    assert "".join(lookup.steps) == "ab"

    stored_rows = [
        row
        for part in Path(out_dir).rglob("step-*/**/*.parquet")
        for row in pq.read_table(part).to_pylist()
    ]
    assert sorted(
        (row["queried_siret"], row["result_json"]) for row in stored_rows
    ) == [(key, "{}") for key in "abcdef"]
    if job is not enrichment.resume_enrichment:
        assert_same_rows(
            results_df.select("row_no", "queried_siret"), enumerate("abcdef", start=1)
        )


def test_default_step_size_is_bounded_with_custom_lookup_or_time_budget(
    spark, tmp_path, out_dir
):
    assert (
        0
        < enrichment.enrich_key_batches(
            spark, sample_tables_dir("sf0.01"), max_seconds=0
        ).count()
        <= 200
    )

    tables_dir = write_tables(
        tmp_path,
        key_lines=[{"file_name": "f", "line_text": str(n)} for n in range(300)],
    )
    with pytest.raises(InterruptedError):
        enrichment.enrich_key_batches(
            spark, tables_dir, out_dir, RecordingLookup(stop_at_step=2)
        )
    assert (
        enrichment.open_line_store(spark, f"{out_dir}/line_results").read().count()
        == 200
    )


def test_run_resumes_from_compacted_steps(spark, tmp_path, out_dir, monkeypatch):
    monkeypatch.setattr("firmatlas.sources.commits.StepLog.BUNDLE_SIZE", 2)
    tables_dir = write_tables(
        tmp_path, key_lines=[{"file_name": "f", "line_text": str(n)} for n in range(4)]
    )
    with pytest.raises(InterruptedError):
        enrichment.enrich_key_batches(
            spark,
            tables_dir,
            out_dir,
            RecordingLookup(stop_at_step=3),
            lines_per_step=1,
        )
    enrichment.enrich_key_batches(
        spark, tables_dir, out_dir, RecordingLookup(), lines_per_step=1
    )
    stored_df = enrichment.open_line_store(spark, f"{out_dir}/line_results").read()
    assert_same_rows(
        stored_df.select("queried_siret", "run_no"),
        [("0", 1), ("1", 1), ("2", 2), ("3", 2)],
    )
    assert len(stored_df.inputFiles()) == 1


def test_enriches_folder_incrementally_and_reports_progress_without_input_tables(
    spark, tmp_path, out_dir
):
    key_dir = tmp_path / "keys"
    lookup = RecordingLookup()
    enrich = partial(
        key_folder.enrich_key_folder,
        spark,
        str(tmp_path / "no tables"),
        str(key_dir),
        out_dir,
        lookup,
    )
    key_dir.mkdir()
    (key_dir / "2.txt").write_text("c\n\n")
    (key_dir / "3.txt").write_text("d\n c \ne")
    enrich(lines_per_step=3, max_seconds=0)
    (key_dir / "1.txt").write_text("a\nd\n")

    mtimes_before = get_modification_times(out_dir)
    expected_progress = [
        ("1.txt", 2, 0, 0, "pending", 1, "a"),
        ("2.txt", 2, 2, 2, "complete", None, None),
    ]
    expected_progress.append(("3.txt", 3, 1, 1, "partial", 2, "c"))
    assert_same_rows(
        key_folder.key_folder_progress(spark, str(key_dir), out_dir), expected_progress
    )
    assert get_modification_times(out_dir) == mtimes_before

    key_runs = [(row.queried_siret, row.run_no) for row in sorted(enrich().collect())]
    assert key_runs == [
        ("a", 2),
        ("d", 2),
        ("c", 1),
        ("", 1),
        ("d", 1),
        ("c", 2),
        ("e", 2),
    ]
    assert lookup.steps == ["cd", "acde"]


def test_stores_results_for_arbitrary_file_names(spark, tmp_path):
    names = ["été 😀.txt", "x" * 400, "..", "_hidden", "a:b[1]*", "x._COPYING_"]
    tables_dir = write_tables(
        tmp_path, key_lines=[{"file_name": name, "line_text": "a"} for name in names]
    )
    stored_df = enrichment.enrich_key_batches(
        spark, tables_dir, lookup=RecordingLookup()
    )
    assert_same_rows(stored_df.select("file_name"), [(name,) for name in names])


def test_uncommitted_step_is_reprocessed(spark, three_files, out_dir):
    enrichment.enrich_key_batches(
        spark, three_files, out_dir, RecordingLookup(), lines_per_step=4
    )
    Path(out_dir, "line_results/step-00000002/_SUCCESS").unlink()
    retry_lookup = RecordingLookup()
    assert (
        get_stored_keys(
            enrichment.enrich_key_batches(spark, three_files, out_dir, retry_lookup)
        )
        == "abcdeffg"
    )
    assert retry_lookup.steps == ["efg"]


def test_pending_lines_are_backfilled_once_responses_are_logged(
    spark, odd_tables, out_dir
):
    early_responses_df = read_table(spark, odd_tables, "responses").filter(
        "attempt_id < 500"
    )
    partial_count = enrichment.enrich_key_batches(
        spark, odd_tables, out_dir, make_replay_lookup(early_responses_df)
    ).count()
    complete_df = enrichment.enrich_key_batches(spark, odd_tables, out_dir)
    assert 0 < partial_count < complete_df.count()
    assert_matches_sql(complete_df, odd_tables, LINE_RESULTS_SQL)


def test_second_run_resumes_mid_file(spark, three_files, out_dir):
    lookup = RecordingLookup()
    expected = [
        ("1.txt", 1, 1, 3, 3, 3),
        ("2.txt", 1, 1, 2, 2, 2),
        ("2.txt", 2, 3, 4, 2, 2),
        ("3.txt", 2, 1, 1, 1, 1),
    ]
    for _ in range(2):
        runs_df = enrichment.resume_enrichment(
            spark, three_files, out_dir, lookup, first_run_files=1, first_run_lines=2
        )
        assert_same_rows(runs_df, expected)
    assert lookup.steps == ["abcde", "fg"]


def test_pipeline_skips_completed_stages(spark, tmp_path, odd_tables, out_dir):
    with pytest.raises(InterruptedError):
        enrichment.run_leads_export_enrich(
            spark, odd_tables, out_dir, RecordingLookup(stop_at_step=1)
        )
    mtimes_before = get_modification_times(out_dir)

    assert_matches_sql(
        enrichment.run_leads_export_enrich(spark, odd_tables, out_dir),
        odd_tables,
        EXPORTED_KEY_RESULTS_SQL,
    )
    assert mtimes_before.items() < get_modification_times(out_dir).items()
    without_inputs_df = enrichment.run_leads_export_enrich(
        spark, str(tmp_path / "no tables"), out_dir
    )
    assert_matches_sql(without_inputs_df, odd_tables, EXPORTED_KEY_RESULTS_SQL)


def test_merged_batches_preserve_all_result_fields(spark):
    tables_dir = sample_tables_dir("sf0.01")
    results_by_siret = dict(
        fetch_sql_rows(tables_dir, f"SELECT queried_siret, result FROM ({ANSWERS_SQL})")
    )
    merged_df = enrichment.merge_batch_results(spark, tables_dir)
    assert_same_rows(
        merged_df.select("row_no"),
        fetch_sql_rows(tables_dir, f"SELECT row_no FROM ({LINE_RESULTS_SQL})"),
    )
    for row in merged_df.collect():
        expected = json.loads(results_by_siret[row.queried_siret] or "{}")
        for field in {*expected, *merged_df.columns[4:]}:
            is_nested = isinstance(expected.get(field), (dict, list))
            assert (
                json.loads(row[field]) if is_nested else row[field]
            ) == expected.get(field)
