"""Detect benchmark contamination in documents using an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: lower-cased words delimited by single spaces.
Every word n-gram (window) of an item is a pattern in one automaton, so each document is scanned once
regardless of the number of items. Matches are then mapped back to word and character offsets in the
original text. No shuffle is needed as long as the benchmark fits in a single automaton.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from firmatlas.llm.tasks import CachedBroadcast, to_utf8_bytes
from firmatlas.llm.words import ALPHANUMERIC_TABLE, split_words
from firmatlas.operators.skew import join_lookup
from firmatlas.sources.storage import materialize

WINDOW_WORDS = 10
# In each Python worker, an automaton uses about 500 times as much memory as its source text.
AUTOMATON_TEXT_BYTES = 500_000

_SCAN_RESULT_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "spans array<struct<first_word: bigint, n_words: bigint, start_char: bigint, end_char: bigint>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """For each row of ``docs``, find the spans of ``text`` that match an n-gram of a benchmark item.

    ``text_columns`` lists the benchmark's text columns, such as question and answer. An n-gram is
    ``window_words`` consecutive words from one of these columns, or the whole text if it is shorter.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by a match), ``item_ids`` (distinct,
    sorted as strings) and ``spans``. A span is a maximal run of matched words and covers the characters
    ``text[start_char:end_char]``.

    Null and empty texts have no words, in both documents and items. An item with a null ``item_id`` still
    matches but is omitted from ``item_ids``. Duplicate items count once, duplicate documents each produce
    a row, and other columns are ignored.
    """
    scanned = _scan_documents(
        docs.select("doc_id", "text"),
        benchmark,
        text_columns,
        window_words,
        automaton_text_bytes,
    )
    return scanned.select("row.doc_id", "found.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` in which `find_contamination` finds no match, preserving all columns."""
    scanned = _scan_documents(
        docs, benchmark, text_columns, window_words, automaton_text_bytes
    )
    return scanned.where("found.n_hit = 0").select("row.*")


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str],
    window_words: int,
    automaton_text_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its scan result in ``found``.

    A benchmark too large for one automaton is processed in batches, with the same result. Each batch except
    the last adds a pass over the documents that materializes only the matches, so the corpus is never copied.
    """
    rows = docs.select("doc_id", struct("*").alias("row"))
    scan_input = rows.withColumn(
        "found", lit(None).cast(StructType.fromDDL(_SCAN_RESULT_SCHEMA))
    )
    batches = _split_benchmark(benchmark, text_columns, automaton_text_bytes)
    matchers = (
        CachedBroadcast(docs.sparkSession, WindowMatcher(items, window_words))
        for items in batches
    )
    matcher, match_dfs = next(matchers), []
    for next_matcher in matchers:
        match_dfs.append(materialize(_find_matches(scan_input, matcher)))
        matcher = next_matcher
    if match_dfs:
        scan_input = join_lookup(
            rows.withColumn("digest", _text_digest()),
            _merge_matches(match_dfs),
            "digest",
            spread_by=["doc_id"],
        )
    return scan_input.select("row", _accumulate_matches(matcher).alias("found"))


def _text_digest() -> Column:
    return unhex(sha2("row.text", 256))


def _find_matches(scan_input: DataFrame, matcher: "Shared[WindowMatcher]") -> DataFrame:
    """Return ``digest``, ``item_ids`` and ``spans`` for each distinct text with at least one match."""
    matched = scan_input.withColumn("found", _accumulate_matches(matcher)).where(
        "found.n_hit > 0"
    )
    return matched.select(
        _text_digest().alias("digest"), "found.item_ids", "found.spans"
    ).distinct()


def _merge_matches(match_dfs: list[DataFrame]) -> DataFrame:
    """Merge the matches from all batches into one ``found`` struct per text.

    Each text has at most one row per batch. The merged spans may overlap.
    """
    aggregations = [
        flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans")
    ]
    return materialize(
        reduce(DataFrame.union, match_dfs)
        .groupBy("digest")
        .agg(struct(*aggregations).alias("found"))
    )


def _split_benchmark(
    benchmark: DataFrame, text_columns: Sequence[str], max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield at least one batch of (item id, text) pairs. Only a single-text batch can exceed ``max_bytes``."""
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*text_columns)).alias("text")
    )
    batch, batch_bytes = [], 0
    for item_id, text in texts.where("text <> ''").toLocalIterator():
        encoded = text.encode()
        if batch and batch_bytes + len(encoded) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append((item_id, encoded))
        batch_bytes += len(encoded)
    yield batch


def _accumulate_matches(matcher: "Shared[WindowMatcher]") -> Column:
    schema = StructType.fromDDL(_SCAN_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def scan(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    matcher.value.scan,
                    to_utf8_bytes(texts),
                    previous_results.to_pylist(),
                )
            ),
            arrow_type,
        )

    return arrow_udf(scan, schema)("row.text", "found")


class WindowMatcher:
    """Matches texts against the n-grams of a batch of benchmark items. The automaton is built lazily."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        self._items = items
        self._window_words = window_words

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in self._items:
            words = split_words(text)
            size = min(self._window_words, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                item_ids_by_ngram[
                    _join_normalised_words(words[start : start + size]), size
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for (pattern, size), item_ids in item_ids_by_ngram.items():
            automaton.add_word(pattern, (size, frozenset(item_ids - {None})))
        automaton.make_automaton()
        return automaton

    def scan(self, text: bytes, previous_result: dict | None) -> dict:
        """Scan one text and merge its matches with the ``item_ids`` and ``spans`` from previous scans."""
        words = split_words(text)
        result = {"n_words": len(words), "n_hit": 0, "item_ids": [], "spans": []} | (
            previous_result or {}
        )
        matches = (
            list(self._automaton.iter(_join_normalised_words(words)))
            if len(self._automaton)
            else []
        )
        if not matches and not previous_result:
            return result

        separator_offsets = np.cumsum([len(word) + 1 for word in words])
        match_ends = (
            np.searchsorted(
                separator_offsets, [end_offset for end_offset, _ in matches]
            )
            + 1
        )
        match_mask = np.zeros(len(words), bool)
        for end, (_, (size, _)) in zip(match_ends.tolist(), matches, strict=True):
            match_mask[end - size : end] = True
        for span in result["spans"]:
            match_mask[span["first_word"] : span["first_word"] + span["n_words"]] = True
        item_ids = set(result["item_ids"]).union(
            *{matched_ids for _, (_, matched_ids) in matches}
        )
        return result | {
            "n_hit": int(match_mask.sum()),
            "item_ids": sorted(item_ids),
            "spans": _build_spans(text, match_mask),
        }


def _join_normalised_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match, decoding each byte as one character."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one (start, end) row per run of true values. The end is exclusive."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _build_spans(text: bytes, match_mask: np.ndarray) -> list[dict]:
    data = np.frombuffer(text.translate(ALPHANUMERIC_TABLE), np.uint8)
    leading_bytes = data[data & 0xC0 != 0x80]
    word_offsets = _find_true_runs(leading_bytes != ord(" ")).tolist()
    return [
        {
            "first_word": start,
            "n_words": end - start,
            "start_char": word_offsets[start][0],
            "end_char": word_offsets[end - 1][1],
        }
        for start, end in _find_true_runs(match_mask).tolist()
    ]
