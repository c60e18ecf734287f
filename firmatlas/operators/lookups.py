"""Lookup strategies that get one response per key from a search service.

A lookup takes a DataFrame of distinct ``queried_siret`` values and returns at most one row per key,
matching ``RESPONSE_SCHEMA``. Keys with no response row remain pending.
"""

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firmatlas.functions.responses import is_throttled
from firmatlas.operators.collapse import first_row_by_key
from firmatlas.operators.skew import join_lookup
from firmatlas.sources.storage import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEARCH_ENDPOINT = "search"

RESPONSE_COLUMNS = ["queried_siret", "status_code", "body", "error_text"]
RESPONSE_SCHEMA = (
    "queried_siret string, status_code int, body string, error_text string"
)

Lookup = Callable[[DataFrame], DataFrame]
Fetch = Callable[[str], tuple[int, str | None]]


class LookupAborted(Exception):
    """Raised on a fatal job-level error that is unrelated to the key being looked up."""


def filter_completed_searches(responses: DataFrame) -> DataFrame:
    """Return the logged searches that succeeded or failed, excluding throttled ones, which will be retried."""
    return responses.where((col("endpoint") == SEARCH_ENDPOINT) & ~is_throttled())


def make_replay_lookup(responses: DataFrame) -> Lookup:
    """Create a lookup that replays each key's first completed search from a request log."""

    def lookup(keys: DataFrame) -> DataFrame:
        searches = filter_completed_searches(responses).select(
            "attempt_id", *RESPONSE_COLUMNS
        )
        matched_searches = join_lookup(
            searches, keys, "queried_siret", "left_semi", spread_by=["attempt_id"]
        )
        return first_row_by_key(
            matched_searches, ["queried_siret"], ["attempt_id"]
        ).drop("attempt_id")

    return lookup


def make_fetch_lookup(
    fetch: Fetch, partitions: int, keep_throttled: bool = False
) -> Lookup:
    """Create a lookup that calls ``fetch(key)`` for a status and body, across ``partitions`` tasks.

    Exceptions from ``fetch`` become rows with a null status, except `LookupAborted`, which fails the
    task. Responses are materialized before use, so a key is refetched only if its task is retried;
    ``fetch`` must tolerate that. Throttled responses are dropped unless ``keep_throttled`` is set.
    """

    def fetch_response(key: str) -> tuple:
        try:
            status, body = fetch(key)
        except LookupAborted:
            raise
        except Exception as error:
            return key, None, None, f"{type(error).__name__}: {error}"
        return key, status, body, None

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                map(fetch_response, batch["queried_siret"]),
                columns=RESPONSE_COLUMNS,
                dtype=object,
            )

    def lookup(keys: DataFrame) -> DataFrame:
        partitioned_keys = keys.select("queried_siret").repartition(
            partitions, "queried_siret"
        )
        responses = partitioned_keys.mapInPandas(fetch_batches, RESPONSE_SCHEMA)
        return materialize(
            responses if keep_throttled else responses.where(~is_throttled())
        )

    return lookup
