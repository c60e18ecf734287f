"""Test readers and writers on real files, and table recovery after interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from firmatlas.session import temporary_settings
from firmatlas.sources import sinks
from firmatlas.sources.commits import StepLog, VersionedTable
from firmatlas.sources.key_files import scan_key_batches, sink_key_batches
from firmatlas.sources.storage import (
    ManagedFolder,
    exists,
    materialize,
    materialize_lazily,
    scratch_scope,
    get_shared_root,
)
from tests.helpers import assert_same_rows, make_failing_df, read_output_text


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_scratch_scope_deletes_intermediates_but_keeps_result_and_run_scoped_tables(
    spark,
):
    def files_exist(df):
        return all(exists(spark, file) for file in df.inputFiles())

    get_run_scoped_df = materialize_lazily(spark.range(2))
    with scratch_scope() as scope:
        intermediate_df = materialize(get_run_scoped_df())
        result_df = scope.keep(intermediate_df)
    assert list(
        map(files_exist, [intermediate_df, result_df, get_run_scoped_df()])
    ) == [False, True, True]


def test_scan_key_batches_reads_flat_and_exported_layouts(spark, tmp_path):
    write(tmp_path / "flat/siret_batch_00002.txt", "c\n")
    write(tmp_path / "flat/siret_batch_00001.txt", " b \r\n\na")
    write(tmp_path / "flat/notes.md", "not keys\n")
    first, second, tenth = (
        f"siret_batch_{batch_id:05d}.txt" for batch_id in (1, 2, 10)
    )
    expected_flat_rows = [
        (1, first, " b "),
        (2, first, ""),
        (3, first, "a"),
        (4, second, "c"),
    ]
    assert_same_rows(
        scan_key_batches(spark, str(tmp_path / "flat")), expected_flat_rows
    )

    export_dir = str(tmp_path / "exported")
    sink_key_batches(
        spark.createDataFrame(
            [(10, "c"), (2, "b"), (2, "a")], "batch_id bigint, siret string"
        ),
        export_dir,
    )
    assert_same_rows(
        scan_key_batches(spark, export_dir),
        [(1, second, "a"), (2, second, "b"), (3, tenth, "c")],
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, out_dir):
    values = [
        None,
        "",
        " a ",
        "007",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "#",
        "😀",
        "x" * 9_000,
    ]
    values += ["a\nb", "a\r\nb", "\r", "\t"]
    df = spark.createDataFrame(
        [(a, b) for a in values for b in values], "a string, b string"
    )
    assert_same_rows(sinks.sink_csv(df, out_dir), df)
    assert '"a""b"' in read_output_text(out_dir)


def test_falls_back_to_csv_when_parquet_write_fails(spark, out_dir):
    df = spark.sql("SELECT 'a' AS key, array(1, 2) AS nested")
    with temporary_settings(spark, {"spark.sql.parquet.compression.codec": "lzo"}):
        assert_same_rows(sinks.sink_parquet_or_csv(df, out_dir), [("a", "[1,2]")])
    assert read_output_text(f"{out_dir}.csv") == 'key,nested\na,"[1,2]"\n'


def test_delimited_lines_have_no_header_or_quoting(spark, out_dir):
    df = spark.createDataFrame([('a "b"', None, "c")], "x string, y string, z string")
    sinks.sink_delimited_lines(df, df.columns, "|", out_dir)
    assert read_output_text(out_dir) == 'a "b"||c\n'
    sinks.sink_delimited_lines(df.filter("false"), df.columns, "|", out_dir)
    assert [part.stat().st_size for part in Path(out_dir).glob("part-*")] == [0]


def test_sink_refuses_to_overwrite_non_spark_output(spark, tmp_path):
    notes_path = write(tmp_path / "work/notes.txt", "keep me")
    for path in (notes_path, str(tmp_path / "work"), str(tmp_path)):
        with pytest.raises(FileExistsError, match="not Spark output"):
            sinks.sink_parquet(spark.range(1), path)
    assert Path(notes_path).read_text() == "keep me"


def test_materialize_if_absent_skips_build_only_with_success_marker(spark, out_dir):
    spark.range(1).write.parquet(out_dir)
    assert sinks.materialize_if_absent(spark, out_dir, pytest.fail).count() == 1
    Path(out_dir, "_SUCCESS").unlink()
    assert (
        sinks.materialize_if_absent(spark, out_dir, lambda: spark.range(5)).count() == 5
    )


def test_failed_commit_preserves_previous_version(spark, out_dir):
    table = VersionedTable(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.commit(make_failing_df(spark.range(9)))
    assert VersionedTable(spark, out_dir).read().count() == 3
    assert (
        VersionedTable(spark, out_dir).commit(spark.range(4)).count()
        == table.read().count()
        == 4
    )


def test_drop_superseded_keeps_versions_from_earlier_runs(spark, out_dir):
    VersionedTable(spark, out_dir).commit(spark.range(1))
    table = VersionedTable(spark, out_dir)
    table.commit(spark.range(2))
    table.commit(spark.range(3))
    assert table.drop_superseded() == [table.folder(1)]
    assert table.committed() == [1, 3]
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, out_dir)


def test_step_log_ignores_failed_and_replayed_steps(spark, out_dir):
    log = StepLog(spark, out_dir)
    assert log.read("id bigint").count() == 0
    assert log.append(spark.range(1), 0)
    with pytest.raises(Exception, match="stopped"):
        log.append(make_failing_df(spark.range(9)), 1)
    assert_same_rows(log.read(), [(0, 0)])
    assert log.append(spark.range(7, 8), 1)
    assert not log.append(spark.range(7, 8), 1)
    assert_same_rows(log.read(), [(0, 0), (7, 1)])


def test_step_log_compaction_reduces_folders_read_without_duplicating_rows(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(StepLog, "BUNDLE_SIZE", 3)
    log = StepLog(spark, out_dir)
    step_numbers = [step_no for step_no in range(1, 14) if step_no != 3]
    # Simulate an interrupted run that left one step and one bundle uncommitted.
    for uncommitted_dir in (log.folder(3), f"{out_dir}/_bundles/through-00000007"):
        spark.range(5).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(uncommitted_dir)
    for step_no in step_numbers:
        log.append(spark.range(step_no, step_no + 1), step_no)
        log.bundle("id bigint, step_no bigint")

    expected = [(step_no, step_no) for step_no in step_numbers]
    assert_same_rows(log.read(), expected)
    assert_same_rows(
        spark.read.parquet(out_dir, recursiveFileLookup=True).filter("step_no > 0"),
        expected,
    )
    assert_same_rows(log.read(steps=[2]), [(2, 2)])
    scanned_dirs = {path.split("/")[-2] for path in log.read().inputFiles()}
    assert scanned_dirs == {"through-00000013"}

    log.append(spark.range(14, 15))
    log.bundle("id bigint, step_no bigint")
    assert_same_rows(log.read(), [*expected, (14, 14)])
    assert {path.split("/")[-2] for path in log.read().inputFiles()} == {
        "through-00000013",
        "step-00000014",
    }


def test_commits_succeed_when_cluster_disables_success_markers(spark, out_dir):
    log = StepLog(spark, f"{out_dir}/log")
    table = VersionedTable(spark, f"{out_dir}/table")
    with temporary_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        log.append(spark.range(1))
        table.commit(spark.range(1))
    assert log.committed() == table.committed() == [1]


def test_materialize_writes_under_shared_root(spark):
    tokens_df = materialize(spark.range(5).select(expr("uuid() AS token")))
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in tokens_df.inputFiles()
    )
    assert_same_rows(tokens_df, tokens_df.select("token"))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=fake_context))
