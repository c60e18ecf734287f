"""Streaming jobs that monitor the lookup runners through their request log.

The log contains duplicate rows, and some rows arrive days late. By default there is no watermark:
every late row is counted and state is never evicted. Long-running deployments should pass ``max_delay``,
such as ``"3 days"``, to drop rows that arrive later than that and keep the state bounded.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    make_dt_interval,
    struct,
    to_date,
    try_divide,
    when,
    window,
)

from firmatlas.functions.responses import HTTP_OK, is_throttled
from firmatlas.operators.lookups import SEARCH_ENDPOINT
from firmatlas.operators.ordering import along_groups
from firmatlas.operators.skew import join_lookup
from firmatlas.sources.commits import StepLog
from firmatlas.sources.storage import exists, materialize, resolve_output_dir
from firmatlas.sources.tables import read_table
from firmatlas.streaming.feeds import (
    ParquetFeed,
    backfill,
    process_available_batches,
    upsert_streaming_aggregate,
)

HEALTH_WINDOW = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(seconds=60)
RUN_SESSION_GAP = timedelta(minutes=30)
RETRY_WINDOW = timedelta(minutes=10)
MAX_REQUESTS_PER_SECOND = 7

_REQUEST_KEY_COLUMNS = ["runner", "endpoint", "queried_siret"]


def monitor_health(
    feed: ParquetFeed, folder: str, max_delay: str | None = None
) -> DataFrame:
    """Maintain outcome counts and mean latency per endpoint and five-minute window."""
    window_metrics = _count_attempts_per_window(
        feed.stream().select(
            "attempt_id",
            "requested_at",
            "endpoint",
            "status_code",
            "latency_ms",
            (
                col("logged_at") > col("requested_at") + _to_interval(WATERMARK_DELAY)
            ).alias("is_late"),
        ),
        "endpoint",
        HEALTH_WINDOW,
        max_delay,
        answered=count_if(col("status_code") == HTTP_OK),
        late=count_if("is_late"),
        mean_latency_ms=avg("latency_ms"),
    )
    return upsert_streaming_aggregate(
        window_metrics, ["endpoint", "window_start"], folder
    ).selectExpr(
        "endpoint",
        "window_start",
        "attempts",
        "answered",
        "throttled",
        "attempts - answered - throttled AS failed",
        "late",
        "mean_latency_ms",
    )


def monitor_rate_limit(
    feed: ParquetFeed, folder: str, max_delay: str | None = None
) -> DataFrame:
    """Record the one-second windows in which a runner exceeded the search rate limit."""
    searches = feed.stream().filter(col("endpoint") == SEARCH_ENDPOINT)
    attempts = searches.select("attempt_id", "requested_at", "runner", "status_code")
    counts_per_second = _count_attempts_per_window(
        attempts, "runner", timedelta(seconds=1), max_delay
    )
    # Counts only increase, so a stored breach never has to be retracted.
    breaches = counts_per_second.filter(col("attempts") > MAX_REQUESTS_PER_SECOND)
    breaches = breaches.withColumnRenamed("window_start", "second_start")
    return upsert_streaming_aggregate(breaches, ["runner", "second_start"], folder)


def monitor_runs(
    feed: ParquetFeed, folder: str, max_delay: str | None = None
) -> DataFrame:
    """Sessionize each runner's requests, starting a new session after a gap of more than 30 minutes.

    The stream aggregates tumbling windows as long as the session gap, so no window can contain two
    sessions and a busy runner's state is spread across many keys. Sessions are derived from the stored
    windows, so a late row that bridges a gap merges the two adjacent sessions.
    """
    attempts = feed.stream().select(
        "attempt_id", "requested_at", "runner", "status_code"
    )
    time_bounds = {"first": F.min("requested_at"), "last": F.max("requested_at")}
    window_counts = _count_attempts_per_window(
        attempts, "runner", RUN_SESSION_GAP, max_delay, **time_bounds
    )
    stored_windows = upsert_streaming_aggregate(
        window_counts, ["runner", "window_start"], folder
    )

    window_spec = Window.partitionBy("runner").orderBy("window_start")
    is_session_start = col("first") > lag("last").over(window_spec) + _to_interval(
        RUN_SESSION_GAP
    )
    duration_seconds = (
        (col("run_end") - col("run_start")).cast("decimal(24, 6)").cast("double")
    )
    return (
        stored_windows.withColumn("opens_a_run", is_session_start)
        .withColumn("run", count_if("opens_a_run").over(window_spec))
        .groupBy("runner", "run")
        .agg(
            F.min("first").alias("run_start"),
            F.max("last").alias("run_end"),
            F.sum("attempts").alias("attempts"),
            F.sum("throttled").alias("throttled"),
        )
        .withColumn("requests_per_second", try_divide("attempts", duration_seconds))
        .drop("run")
    )


def monitor_retries(feed: ParquetFeed, folder: str) -> DataFrame:
    """Match each throttled request to its retry: the next unthrottled attempt within ten minutes.

    Each micro-batch writes its attempts partitioned by day, then matches them against stored attempts with
    the same request key in the relevant partitions. A later batch can only improve a match by finding an
    earlier retry, so the earliest stored match is correct whether the request or its retry arrived first.
    """
    attempts = feed.stream().select(
        "attempt_id",
        *_REQUEST_KEY_COLUMNS,
        "requested_at",
        is_throttled().alias("throttled"),
    )
    matches_log = StepLog(feed.spark, f"{folder}/pairings")

    def append_retry_matches(batch_df: DataFrame, batch_id: int) -> None:
        if matches_log.has(batch_id):
            return
        new_attempts = materialize(batch_df.distinct())
        # A replayed batch may write its attempts twice. This is harmless, as they are deduplicated before matching.
        attempts_by_day = new_attempts.withColumn("day", to_date("requested_at")).hint(
            "rebalance", "day"
        )
        attempts_by_day.write.mode("append").partitionBy("day").parquet(
            f"{folder}/attempts"
        )
        candidates = _read_candidate_attempts(new_attempts, f"{folder}/attempts")
        related_attempts = join_lookup(
            candidates,
            new_attempts.select(*_REQUEST_KEY_COLUMNS).distinct(),
            _REQUEST_KEY_COLUMNS,
            "left_semi",
            spread_by=["attempt_id"],
        )
        matches_log.append(
            match_next_retries(materialize(related_attempts.distinct())), batch_id
        )

    process_available_batches(attempts, folder, append_retry_matches)
    stored_matches = matches_log.read(
        "attempt_id bigint, queried_siret string, retry struct<requested_at: timestamp_ntz, attempt_id: bigint>"
    )
    earliest_retries = stored_matches.groupBy("attempt_id", "queried_siret").agg(
        F.min("retry").alias("retry")
    )
    return earliest_retries.selectExpr(
        "attempt_id",
        "queried_siret",
        "retry.attempt_id AS retry_id",
        "retry.requested_at AS retried_at",
    )


def _read_candidate_attempts(new_attempts: DataFrame, path: str) -> DataFrame:
    """Read stored attempts from only the day partitions that could contain a match for a new attempt."""
    date_bounds = [
        to_date(col("requested_at") + _to_interval(sign * RETRY_WINDOW))
        for sign in (-1, 1)
    ]
    days = (
        new_attempts.select(explode(array(*date_bounds).cast("array<string>")))
        .distinct()
        .collect()
    )
    partition_dirs = [f"{path}/day={day}" for (day,) in days]
    spark = new_attempts.sparkSession
    return spark.read.schema(new_attempts.schema).parquet(
        *[folder for folder in partition_dirs if exists(spark, folder)]
    )


def match_next_retries(attempts: DataFrame) -> DataFrame:
    """Return each ``throttled`` attempt with its ``retry``, or null if it has none. The input must be deduplicated.

    Uses a single pass in time order, because a self-join would be quadratic on a hot key.
    """
    marked_attempts = attempts.withColumn(
        "settled", when(~col("throttled"), struct("requested_at", "attempt_id"))
    )
    # Unthrottled attempts sort first on timestamp ties, so only strictly later ones can match.
    with_next = along_groups(
        marked_attempts,
        _REQUEST_KEY_COLUMNS,
        ["requested_at", "throttled", "attempt_id"],
        following={"next": "settled"},
    )
    in_retry_window = col("next.requested_at") <= col("requested_at") + _to_interval(
        RETRY_WINDOW
    )
    return with_next.filter("throttled").select(
        "attempt_id", "queried_siret", when(in_retry_window, col("next")).alias("retry")
    )


def stream_lookup_health(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Stream the request log into latency, throttling and failure metrics per endpoint and five-minute window."""
    job = partial(monitor_health, max_delay=max_delay)
    return _backfill_log(
        spark, tables_dir, f"{resolve_output_dir(spark, out_dir)}/lookup_health", job
    )


def stream_rate_limit_breaches(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Stream the request log and return the seconds in which a runner exceeded the search rate limit."""
    job = partial(monitor_rate_limit, max_delay=max_delay)
    return _backfill_log(
        spark,
        tables_dir,
        f"{resolve_output_dir(spark, out_dir)}/rate_limit_breaches",
        job,
    )


def stream_lookup_runs(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Stream the request log into sessions per runner, with the throughput of each session."""
    job = partial(monitor_runs, max_delay=max_delay)
    return _backfill_log(
        spark, tables_dir, f"{resolve_output_dir(spark, out_dir)}/lookup_runs", job
    )


def stream_retry_matches(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the request log and match each throttled request to its retry within the retry window, if any."""
    return _backfill_log(
        spark,
        tables_dir,
        f"{resolve_output_dir(spark, out_dir)}/retry_matches",
        monitor_retries,
    )


def _backfill_log(
    spark: SparkSession,
    tables_dir: str,
    folder: str,
    job: Callable[[ParquetFeed, str], DataFrame],
) -> DataFrame:
    request_log = read_table(spark, tables_dir, "responses").drop(
        "body", "error_text", "retry_after"
    )
    return backfill(request_log, "attempt_id", folder, job)


def _count_attempts_per_window(
    attempts: DataFrame,
    key: str,
    window_duration: timedelta,
    max_delay: str | None,
    **extra_aggs: Column,
) -> DataFrame:
    """Count distinct ``attempts`` and ``throttled`` attempts per key and ``window_start``."""
    # Watermarks need a TIMESTAMP column, and the log's TIMESTAMP_NTZ values are UTC regardless of the session time zone.
    since_epoch = "(requested_at - TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    event_time = expr(f"timestamp_seconds(CAST({since_epoch} AS DECIMAL(24, 6)))")
    events = _deduplicate_within_batches(attempts).withColumn("instant", event_time)
    if max_delay:
        events = events.withWatermark("instant", max_delay)
    window_counts = (
        events.dropDuplicates(["attempt_id", "instant"])
        .groupBy(
            key, window("instant", f"{window_duration.total_seconds():.0f} seconds")
        )
        .agg(
            count("*").alias("attempts"),
            count_if(is_throttled()).alias("throttled"),
            *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
        )
    )
    window_start = expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds(window.start))"
    )
    return window_counts.select(
        key, window_start.alias("window_start"), "attempts", "throttled", *extra_aggs
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch. Streaming deduplication drops the rest, but only after shuffling them to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def _to_interval(duration: timedelta) -> Column:
    return make_dt_interval(secs=lit(int(duration.total_seconds())))
