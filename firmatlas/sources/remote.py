"""Distributed, rate-limited key lookups against a remote search service.

Tasks never retry requests themselves. Keys are sent in batches sized to one second's quota, and the
driver sleeps between batches, for longer if the service sends ``Retry-After``. To retry, it anti-joins
the keys with the stored final responses and resends the remainder.
"""

import math
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from firmatlas.functions.codes import SIREN_WIDTH
from firmatlas.functions.responses import (
    HTTP_TOO_MANY_REQUESTS,
    is_throttled,
    wait_seconds,
)
from firmatlas.operators.conform import union_all
from firmatlas.operators.lookups import RESPONSE_SCHEMA, Lookup, make_fetch_lookup
from firmatlas.operators.ordering import assign_batches
from firmatlas.sources.commits import StepLog
from firmatlas.sources.storage import (
    materialize,
    materialize_with_count,
    scratch_folder,
    scratch_scope,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTTP status codes that indicate a retryable server error.
TRANSIENT_STATUSES = (500, 502, 503, 504)
TIMEOUT_SECONDS = 30
# Batches are tiny, so the responses of this many are written together to avoid small files.
STEPS_PER_FOLDER = 50


class ServiceResponse(NamedTuple):
    """An HTTP response from the service."""

    status: int
    body: str | None
    retry_after: str | None = None


def http_get(url: str) -> ServiceResponse:
    """Send a GET request and return the response regardless of status. Only connection failures raise."""
    request = urllib.request.Request(url, headers={"User-Agent": "firmatlas"})
    try:
        response = urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return ServiceResponse(
            response.status,
            response.read().decode(errors="replace"),
            response.headers.get("Retry-After"),
        )


@dataclass(frozen=True)
class Service:
    """Endpoint, rate limit and retry settings for a remote service.

    ``requests_per_second`` is the total across all ``workers``, including retries. The default leaves
    headroom for clock skew under a limit of seven. Disable speculative execution for jobs that use it.
    """

    url_template: str
    requests_per_second: float = 6.0
    workers: int = 5
    max_tries: int = 8
    first_backoff_seconds: float = 2.0
    send: Callable[[str], ServiceResponse] = http_get
    now: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep

    @property
    def keys_per_step(self) -> int:
        """The maximum number of requests per batch."""
        return max(1, math.floor(self.requests_per_second))


def make_remote_lookup(service: Service) -> Lookup:
    """Build a lookup backed by a remote service. A key throttled on its last attempt stays pending."""

    def lookup(keys: DataFrame) -> DataFrame:
        response_log = StepLog(keys.sparkSession, scratch_folder(keys.sparkSession))
        schema = f"{RESPONSE_SCHEMA}, try_no int"
        is_transient = isnull("status_code") | col("status_code").isin(
            *TRANSIENT_STATUSES
        )
        is_final = ~is_throttled() & (
            ~is_transient | (col("try_no") == service.max_tries)
        )
        pending_df = keys.select("queried_siret")
        for attempt in range(1, service.max_tries + 1):
            logged_df = response_log.read(schema)
            pending_df, pending_count = materialize_with_count(
                pending_df.join(
                    logged_df.filter(is_final), "queried_siret", "left_anti"
                )
            )
            if not pending_count:
                break
            if not logged_df.filter(
                is_transient & (col("try_no") == attempt - 1)
            ).isEmpty():
                service.sleep(service.first_backoff_seconds * 2 ** (attempt - 2))
            batches_df = materialize(
                assign_batches(pending_df, ["queried_siret"], service.keys_per_step)
            )
            for batch_ids in batched(
                range(1, math.ceil(pending_count / service.keys_per_step) + 1),
                STEPS_PER_FOLDER,
            ):
                with scratch_scope():
                    responses_df = union_all(
                        [
                            _fetch_batch(
                                service, batches_df.filter(col("batch_id") == batch_id)
                            )
                            for batch_id in batch_ids
                        ]
                    )
                    response_log.append(
                        responses_df.withColumn("try_no", lit(attempt)).hint(
                            "rebalance"
                        )
                    )
        return response_log.read(schema).filter(is_final).drop("try_no")

    return lookup


def _fetch_batch(service: Service, keys: DataFrame) -> DataFrame:
    """Send one request per key in the batch, then sleep until the rate limit allows the next batch."""
    fetch = partial(_fetch, service.url_template, service.send)
    responses_df = make_fetch_lookup(fetch, service.workers, keep_throttled=True)(keys)
    finished_at = service.now()
    retry_after_seconds = (
        responses_df.agg(F.max(wait_seconds("status_code", "body"))).first()[0] or 0
    )
    delay_seconds = max(
        retry_after_seconds, service.keys_per_step / service.requests_per_second
    )
    service.sleep(max(0.0, finished_at + delay_seconds - service.now()))
    return responses_df


def _fetch(
    url: str, send: Callable[[str], ServiceResponse], key: str
) -> tuple[int, str | None]:
    """Request one key and return the status and body. If throttled, ``Retry-After`` replaces the body."""
    for placeholder, value in (("{siret}", key), ("{siren}", key[:SIREN_WIDTH])):
        url = url.replace(placeholder, urllib.parse.quote(value, safe=""))
    response = send(url)
    return response.status, (
        response.retry_after
        if response.status == HTTP_TOO_MANY_REQUESTS
        else response.body
    )
