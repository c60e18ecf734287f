"""Helpers for Python UDFs: size-bounded text chunking and broadcast models cached per worker."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 1 << 19


class CachedBroadcast[T]:
    """A broadcast object that is deserialized once per Python worker, so its caches persist across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        self._cell = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> T:
        """Return this worker's copy, deserializing it on first access."""
        cache = self._cell.value
        if "unpacked" not in cache:
            cache["unpacked"] = pickle.loads(cache.pop("packed"))
        return cache["unpacked"]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield chunks of consecutive texts, ending each once it reaches ``chunk_bytes``. Texts are never split."""
    start = buffered_bytes = 0
    for end, size in enumerate(
        pc.binary_length(texts).fill_null(0).to_pylist(), start=1
    ):
        buffered_bytes += size
        if buffered_bytes >= chunk_bytes or end == len(texts):
            yield to_utf8_bytes(texts[start:end])
            start, buffered_bytes = end, 0


def map_text_chunks(
    kernel: Callable[[list[bytes]], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``kernel`` to chunks of a text column as an Arrow UDF. It must return one value per text."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(apply_kernel, result_type)(text)
