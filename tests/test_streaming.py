"""Test that streaming results match batch results with out-of-order input, restarts and micro-batch replays."""

import os
import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from firmatlas.operators.lookups import make_replay_lookup
from firmatlas.operators.skew import join_lookup
from firmatlas.plans.enrichment import make_lookup_result_source
from firmatlas.plans.enrichment_sql import LINE_STATUSES_SQL
from firmatlas.sources.tables import SCHEMAS, read_table, read_tables, table_path
from firmatlas.streaming import (
    key_files,
    registrations,
    registrations_sql,
    request_log,
    request_log_sql,
)
from firmatlas.streaming.feeds import ParquetFeed
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_modification_times,
    write_tables,
)

NOON = datetime(2026, 1, 10, 12)


def write_input_file(feed, rows):
    input_dir = Path(feed.inbox)
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(feed.schema)),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def run_with_interruption(spark, tables_dir, table, job, job_dir):
    """Stream a table's shuffled rows in three files, simulating a crash before the second micro-batch commits."""
    rows = pq.read_table(table_path(tables_dir, table)).to_pylist()
    random.Random(2).shuffle(rows)
    feed = ParquetFeed(spark, f"{job_dir}/inbox", SCHEMAS[table], files_per_step=1)
    write_input_file(feed, rows[0::3])
    write_input_file(feed, rows[1::3])
    job(feed, job_dir)
    for commit_file in Path(job_dir, "checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    write_input_file(feed, rows[2::3])
    return job(feed, job_dir)


def make_attempt(attempt_id, offset_minutes):
    timestamp = NOON + timedelta(minutes=offset_minutes)
    return {
        "attempt_id": attempt_id,
        "requested_at": timestamp,
        "logged_at": timestamp,
        "runner": "r",
        "endpoint": "search",
    }


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (request_log.monitor_health, "responses", request_log_sql.LOOKUP_HEALTH_SQL),
        (
            request_log.monitor_rate_limit,
            "responses",
            request_log_sql.RATE_LIMIT_BREACHES_SQL,
        ),
        (request_log.monitor_runs, "responses", request_log_sql.LOOKUP_RUNS_SQL),
        (request_log.monitor_retries, "responses", request_log_sql.RETRY_MATCHES_SQL),
        (
            registrations.merge_filings,
            "registrations",
            registrations_sql.MERGED_FILINGS_SQL,
        ),
    ],
    ids=["health", "rate_limit", "runs", "retries", "filings"],
)
def test_stream_matches_batch_after_restart(
    spark, odd_tables, out_dir, job, table, sql
):
    result_df = run_with_interruption(spark, odd_tables, table, job, out_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, odd_tables, sql)


def test_new_sites_are_emitted_exactly_once(spark, odd_tables, out_dir):
    establishments_df, legal_units_df = read_tables(
        spark, odd_tables, "establishments", "legal_units"
    )
    job = partial(
        registrations.announce_new_sites,
        establishments=establishments_df,
        legal_units=legal_units_df,
    )
    new_sites_df = run_with_interruption(
        spark, odd_tables, "registrations", job, out_dir
    )
    assert_matches_sql(new_sites_df, odd_tables, registrations_sql.NEW_SITES_SQL)


def test_replayed_micro_batch_does_not_repeat_lookups(spark, odd_tables, out_dir):
    lookup_calls = []

    def lookup_spy(keys_df):
        lookup_calls.append(keys_df)
        return make_replay_lookup(read_table(spark, odd_tables, "responses"))(keys_df)

    def run_enrichment(feed, job_dir):
        return key_files.enrich_incremental(
            feed.stream(), job_dir, make_lookup_result_source(lookup_spy)
        )

    results_df = run_with_interruption(
        spark, odd_tables, "key_lines", run_enrichment, out_dir
    )
    assert_matches_sql(results_df, odd_tables, LINE_STATUSES_SQL)
    assert len(lookup_calls) == 3


def test_text_files_are_enriched_incrementally(spark, tmp_path, out_dir):
    tables_dir = write_tables(
        tmp_path,
        responses=[{**make_attempt(1, 0), "queried_siret": "a", "status_code": 404}],
    )
    key_dir = tmp_path / "keys"
    key_dir.mkdir()
    for file_name, text in (("1.txt", " a\n\n"), ("2.txt", "a\n")):
        (key_dir / file_name).write_text(text)
        results_df = key_files.stream_enrich_key_files(
            spark, tables_dir, out_dir, key_dir=str(key_dir)
        )
    expected = [
        ("1.txt", "a", "not_found"),
        ("1.txt", "", "pending"),
        ("2.txt", "a", "not_found"),
    ]
    assert_same_rows(results_df.drop("nom_complet"), expected)


def test_late_row_merges_two_runs(spark, out_dir):
    feed = ParquetFeed(spark, f"{out_dir}/inbox", SCHEMAS["responses"])
    write_input_file(feed, [make_attempt(1, 0), make_attempt(3, 60)])
    assert request_log.monitor_runs(feed, out_dir).count() == 2
    write_input_file(feed, [make_attempt(2, 30)])
    assert_same_rows(
        request_log.monitor_runs(feed, out_dir),
        [("r", NOON, NOON + timedelta(hours=1), 3, 0, 3 / 3600)],
    )


def test_file_with_old_modification_time_is_processed(spark, out_dir):
    feed = ParquetFeed(spark, f"{out_dir}/inbox", SCHEMAS["responses"])
    write_input_file(feed, [make_attempt(1, 0)])
    request_log.monitor_health(feed, out_dir)
    write_input_file(feed, [make_attempt(2, 0)])
    os.utime(f"{feed.inbox}/1.parquet", (1e9, 1e9))
    assert request_log.monitor_health(feed, out_dir).first().attempts == 2


def test_max_delay_drops_only_rows_older_than_watermark(spark, out_dir):
    feed = ParquetFeed(spark, f"{out_dir}/inbox", SCHEMAS["responses"])
    late_rows = [make_attempt(4, 1), make_attempt(5, 550), make_attempt(2, 600)]
    for rows in (
        [make_attempt(1, 0), make_attempt(2, 600)],
        [make_attempt(3, 601)],
        late_rows,
    ):
        write_input_file(feed, rows)
        windows_df = request_log.monitor_health(feed, out_dir, max_delay="1 hour")
    expected = [
        (NOON + timedelta(minutes=start), attempts)
        for start, attempts in [(0, 1), (550, 1), (600, 2)]
    ]
    assert_same_rows(windows_df.select("window_start", "attempts"), expected)


def test_backfill_ingests_only_new_rows(spark, tmp_path, odd_tables, out_dir):
    filings = pq.read_table(table_path(odd_tables, "registrations")).to_pylist()
    registrations.stream_merge_registrations(
        spark, write_tables(tmp_path, registrations=filings[:50]), out_dir
    )
    registrations.stream_merge_registrations(spark, odd_tables, out_dir)
    job_dir = f"{out_dir}/merged_registrations"
    assert spark.read.parquet(
        f"{job_dir}/inbox", recursiveFileLookup=True
    ).count() == len(filings)
    mtimes_before = get_modification_times(f"{job_dir}/totals")

    rerun_df = registrations.stream_merge_registrations(spark, odd_tables, out_dir)
    assert (
        mtimes_before and get_modification_times(f"{job_dir}/totals") == mtimes_before
    )
    assert_matches_sql(rerun_df, odd_tables, registrations_sql.MERGED_FILINGS_SQL)
    # Expect one state store directory per shuffle partition, even though the session has only two cores.
    assert len(list(Path(job_dir, "checkpoint/state/0").glob("[0-9]*"))) == 4

    renumbered_dir = write_tables(
        tmp_path / "renumbered",
        registrations=[{**filings[0], "denomination": "ANOTHER"}],
    )
    with pytest.raises(ValueError, match="not the row that landed"):
        registrations.stream_merge_registrations(spark, renumbered_dir, out_dir)


def test_history_files_read_per_micro_batch_stay_bounded(spark, out_dir, monkeypatch):
    input_file_counts = []

    def join_lookup_spy(history_df, *args, **kwargs):
        input_file_counts.append(len(history_df.inputFiles()))
        return join_lookup(history_df, *args, **kwargs)

    monkeypatch.setattr(request_log, "join_lookup", join_lookup_spy)
    feed = ParquetFeed(
        spark, f"{out_dir}/inbox", SCHEMAS["responses"], files_per_step=1
    )
    for day in range(5):
        # Each day's first request retries the previous day's last request.
        retry = make_attempt(2 * day, day * 1440 - 719)
        throttled = make_attempt(2 * day + 1, day * 1440 + 719)
        write_input_file(
            feed,
            [
                {**retry, "queried_siret": "a"},
                {**throttled, "queried_siret": "a", "status_code": 429},
            ],
        )
    matches_df = request_log.monitor_retries(feed, out_dir)
    assert_same_rows(
        matches_df.select("attempt_id", "retry_id"),
        [(1, 2), (3, 4), (5, 6), (7, 8), (9, None)],
    )
    assert len(input_file_counts) == 5 and max(input_file_counts) <= 3
