"""Write and read the token ids of a corpus as Re-Pair compressed shards.

The output directory holds two Parquet tables, so that Spark's commit protocol handles executor failures.

``shards``
    One row per chunk of consecutive documents with about `SHARD_BYTES` of text: their ``doc_ids``
    and ``doc_lengths``, and the grammar (``n_terminals``, ``rules``, ``expansion_lengths``, ``sequence``).
    Binary columns are encoded with `re_pair.pack_bits`. ``part`` is the id of the range partition that
    one task wrote, and ``offset`` is the shard's token offset within that partition.
``parts``
    One row per partition with ``part_start``, its global token offset. This table is written last.
"""

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from firmatlas.llm.arrays import sizes_to_offsets
from firmatlas.llm.re_pair import Grammar, compress, pack_bits, unpack_bits
from firmatlas.llm.tasks import CachedBroadcast, iter_text_chunks
from firmatlas.llm.tokenizing import TextEncoder
from firmatlas.operators.skew import join_lookup
from firmatlas.sources.storage import writer_with_success_marker

SHARD_BYTES = 1 << 20

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "min_doc_id": pa.int64(),
        "max_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.binary(),
        "n_terminals": pa.int64(),
        "rules": pa.binary(),
        "expansion_lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Rows are large and already compressed. Small row groups let readers skip the shards they don't need.
_SHARD_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each full ``text``, append ``end_id`` and write the ids to a new directory, ordered by ``doc_id``.

    The tokenizer file is read on the driver and broadcast to the executors. A null or empty text yields
    only ``end_id``. Rows are not deduplicated: null ``doc_id`` values sort first, and ties are broken by
    a hash of the text. Empty input produces empty tables. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = CachedBroadcast(
        spark, TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = {"part": TaskContext.get().partitionId(), "offset": 0}
        for doc_ids, texts in _iter_document_chunks(batches, shard_bytes):
            token_ids, doc_lengths = encoder.value.encode(texts)
            shard = _encode_shard(
                doc_ids,
                np.insert(token_ids, np.cumsum(doc_lengths), end_id),
                doc_lengths + 1,
            )
            yield pa.RecordBatch.from_pylist([position | shard], _SHARD_SCHEMA)
            position["offset"] += shard["n_tokens"]

    # The hash spreads a skewed doc_id across partitions and makes the order of its rows deterministic.
    sort_keys = "doc_id", xxhash64("text")
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_docs.mapInArrow(encode_partition, from_arrow_schema(_SHARD_SCHEMA))
    writer_with_success_marker(shards).options(**_SHARD_WRITE_OPTIONS).parquet(
        f"{output_dir}/shards"
    )

    partition_sizes = (
        _read_raw_shards(spark, output_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    # An unpartitioned window is safe here because there is only one row per write task.
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    writer_with_success_marker(
        partition_sizes.select("part", part_start.alias("part_start"))
    ).parquet(f"{output_dir}/parts")


def read_token_shards(
    spark: SparkSession, tokens_dir: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``doc_id_range`` is given, only documents in
    that inclusive range are returned: other shards are skipped, and other documents are not decoded.
    """
    shards = _read_raw_shards(spark, tokens_dir)
    if doc_id_range:
        shards = shards.where(
            (col("max_doc_id") >= doc_id_range[0])
            & (col("min_doc_id") <= doc_id_range[1])
        )
    partition_offsets = spark.read.schema("part int, part_start bigint").parquet(
        f"{tokens_dir}/parts"
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield _decode_shard(
                    batch.slice(row_index, 1).to_pylist()[0], doc_id_range
                )

    return join_lookup(
        shards, partition_offsets, "part", "inner", ["offset"]
    ).mapInArrow(decode_partition, from_arrow_schema(_DOCUMENT_SCHEMA))


def _read_raw_shards(spark: SparkSession, tokens_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
        f"{tokens_dir}/shards"
    )


def _iter_document_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[list, list[bytes]]]:
    """Yield the document ids and texts of consecutive rows, ending each chunk once it reaches ``chunk_bytes``."""
    doc_ids, texts, buffered_bytes = [], [], 0
    for batch in batches:
        batch_texts = (
            text for chunk in iter_text_chunks(batch["text"]) for text in chunk
        )
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch_texts, strict=True):
            doc_ids.append(doc_id)
            texts.append(text)
            buffered_bytes += len(text) + 1
            if buffered_bytes >= chunk_bytes:
                yield doc_ids, texts
                doc_ids, texts, buffered_bytes = [], [], 0
    if texts:
        yield doc_ids, texts


def _encode_shard(
    doc_ids: list[int | None], token_ids: np.ndarray, doc_lengths: np.ndarray
) -> dict:
    grammar = compress(token_ids)
    return {
        "n_tokens": len(token_ids),
        "min_doc_id": next((doc_id for doc_id in doc_ids if doc_id is not None), None),
        "max_doc_id": doc_ids[-1],
        "doc_ids": doc_ids,
        "doc_lengths": pack_bits(doc_lengths),
        "n_terminals": grammar.n_terminals,
        "rules": pack_bits(grammar.rules),
        "expansion_lengths": pack_bits(grammar.expansion_lengths),
        "sequence": pack_bits(grammar.sequence),
    }


def _decode_shard(shard: dict, doc_id_range: tuple[int, int] | None) -> pa.RecordBatch:
    rules, expansion_lengths, sequence = (
        unpack_bits(shard[name]) for name in ("rules", "expansion_lengths", "sequence")
    )
    grammar = Grammar(
        shard["n_terminals"], rules.reshape(-1, 2), expansion_lengths, sequence
    )
    doc_ids = shard["doc_ids"]
    first, end = 0, len(doc_ids)
    if doc_id_range:
        first = bisect_left(doc_ids, doc_id_range[0], lo=doc_ids.count(None))
        end = bisect_right(doc_ids, doc_id_range[1], lo=first)

    offsets = sizes_to_offsets(unpack_bits(shard["doc_lengths"]))[first : end + 1]
    token_ids = grammar.decode(offsets[0], offsets[-1])
    doc_token_bytes = [
        token_ids[low:high].tobytes()
        for low, high in pairwise((offsets - offsets[0]).tolist())
    ]
    global_offsets = shard["part_start"] + shard["offset"] + offsets[:-1]
    return pa.record_batch(
        [doc_ids[first:end], global_offsets, np.diff(offsets), doc_token_bytes],
        _DOCUMENT_SCHEMA,
    )
