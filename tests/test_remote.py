"""Test the remote lookup in real time against a fake service that logs request timestamps."""

import io
import json
import time
import urllib.error
import urllib.request
from pathlib import Path

import pytest

from firmatlas.operators.lookups import LookupAborted
from firmatlas.plans.enrichment import enrich_key_batches, lookup_keys_remote
from firmatlas.sources import remote
from firmatlas.sources.remote import ServiceResponse, Service, http_get
from tests.helpers import write_tables


@pytest.fixture
def look_up(spark, tmp_path):
    """Return a function that runs the lookup job with scripted HTTP status codes for each key.

    The function returns each key's final API status and the requests made.
    """
    request_log_path = str(tmp_path / "requests.txt")

    def run(status_codes_by_key, **settings):
        def send(url):
            key = url.rpartition("=")[2]
            with open(request_log_path, "a") as log_file:
                log_file.write(json.dumps([time.time(), key]) + "\n")
            # Requests for a key may come from different tasks, whose only shared state is the log file.
            previous_attempts = (
                Path(request_log_path).read_text().count(json.dumps(key)) - 1
            )
            status = next(
                iter(status_codes_by_key.get(key, [])[previous_attempts:]), 200
            )
            if status is None:
                raise ConnectionError("reset")
            return ServiceResponse(status, '{"results": [{}]}', "1")

        tables_dir = write_tables(
            tmp_path,
            key_lines=[
                {"file_name": "f", "line_text": key} for key in status_codes_by_key
            ],
        )
        results_df = lookup_keys_remote(
            spark,
            tables_dir,
            Service("https://a.example/?q={siret}", send=send, **settings),
        )
        requests = sorted(
            map(json.loads, Path(request_log_path).read_text().splitlines())
        )
        return (
            dict(results_df.select("queried_siret", "api_status").collect()),
            requests,
        )

    return run


def test_workers_respect_global_rate_limit(look_up):
    statuses, requests = look_up({f"key{i}": [] for i in range(20)})
    assert set(statuses.values()) == {"success"}
    timestamps = [timestamp for timestamp, _ in requests]
    assert len(timestamps) == 20
    assert all(
        eighth - first > 1
        for first, eighth in zip(timestamps, timestamps[7:], strict=False)
    )


def test_throttled_worker_pauses_all_workers(look_up):
    status_codes_by_key = {f"key{i}": [429] if i == 7 else [] for i in range(24)}
    statuses, requests = look_up(status_codes_by_key, requests_per_second=10, workers=3)
    assert set(statuses.values()) == {"success"}
    throttled_at = next(timestamp for timestamp, key in requests if key == "key7")
    assert not [
        timestamp
        for timestamp, _ in requests
        if throttled_at + 0.25 < timestamp < throttled_at + 0.99
    ]


def test_retries_transient_failures_up_to_max_tries(look_up):
    status_codes_by_key = {
        "flaky": [503, None],
        "down": [500] * 9,
        "cut": [None] * 9,
        "gone": [404],
        "busy": [502, 502, 429],
        "a b": [],
    }
    statuses, requests = look_up(
        status_codes_by_key,
        requests_per_second=200,
        max_tries=3,
        first_backoff_seconds=0.01,
    )
    assert statuses == {
        "flaky": "success",
        "down": "api_error",
        "cut": "network_error",
        "gone": "not_found",
        "busy": "pending",
        "a b": "success",
    }
    assert sorted(key for _, key in requests) == sorted(
        ["flaky", "down", "cut", "busy"] * 3 + ["gone", "a%20b"]
    )


def test_backs_off_between_steps_and_retries_only_unresolved_keys(look_up):
    sleep_durations = []
    fake_clock = {"now": lambda: 0.0, "sleep": sleep_durations.append}
    status_codes_by_key = {"a": [503], "b": [429], "c": []}
    statuses, requests = look_up(
        status_codes_by_key,
        requests_per_second=1.25,
        workers=1,
        first_backoff_seconds=7,
        **fake_clock,
    )
    assert set(statuses.values()) == {"success"}
    assert [key for _, key in requests] == list("abcab")
    assert sleep_durations == [0.8, 1, 0.8, 7, 0.8, 0.8]


def test_unwritable_scratch_folder_fails_job_without_output(
    spark, tmp_path, out_dir, monkeypatch
):
    (tmp_path / "not_a_folder").touch()
    monkeypatch.setattr(
        remote,
        "scratch_folder",
        lambda _: (tmp_path / "not_a_folder" / "answers").as_uri(),
    )
    tables_dir = write_tables(
        tmp_path, key_lines=[{"file_name": "f", "line_text": "a"}]
    )
    service_config = Service(
        "https://a.example/?q={siret}",
        workers=1,
        send=lambda _: ServiceResponse(200, "{}"),
    )
    with pytest.raises(Exception, match="not_a_folder"):
        enrich_key_batches(
            spark, tables_dir, out_dir, remote.make_remote_lookup(service_config)
        )
    assert not Path(out_dir).exists()


def test_aborted_lookup_fails_job_without_output(spark, tmp_path, out_dir):
    def abort(_):
        raise LookupAborted("stop")

    tables_dir = write_tables(
        tmp_path, key_lines=[{"file_name": "f", "line_text": "a"}]
    )
    service_config = Service("https://a.example/?q={siret}", workers=1, send=abort)
    with pytest.raises(Exception, match="LookupAborted"):
        enrich_key_batches(
            spark, tables_dir, out_dir, remote.make_remote_lookup(service_config)
        )
    assert not Path(out_dir).exists()


def test_http_get_returns_response_on_http_error(monkeypatch):
    def raise_http_429(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            {"Retry-After": "5"},
            io.BytesIO(b"wait"),
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_429)
    assert http_get("https://a.example/") == ServiceResponse(429, "wait", "5")
