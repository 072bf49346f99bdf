"""Helpers for tasks that process Arrow batches of text in bounded memory."""

import ctypes
import platform
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from roadlake.llm.rows import text_or_empty


def release_memory() -> None:
    """Release freed memory to the OS. Otherwise a reused worker stays at its peak memory footprint."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the zero-based offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, given in elements rather than bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. Texts are never split; an oversized one gets its own slice."""
    offsets, start = get_byte_buffer(texts)[1], 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying ``chunk_slices`` to a text column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch[column], max_bytes)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, ending each batch at the first key change after ``min_rows`` rows."""
    buffer, n_buffered, last_key = [], 0, None
    for batch in filter(len, batches):
        keys, offset = batch[key].to_numpy(), 0
        for start in run_starts(keys)[int(keys[0] == last_key) :].tolist():
            if n_buffered + start - offset >= min_rows:
                yield pa.concat_batches([*buffer, batch[offset:start]])
                buffer, n_buffered, offset = [], 0, start
        buffer.append(batch[offset:])
        n_buffered = n_buffered + len(batch) - offset
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return uniformly distributed 64-bit hashes of unsigned 64-bit values, using the SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Return a getter that evaluates ``factory(*args)`` once per Python worker and caches the result across tasks.

    The arguments are broadcast, so they must be plain data of a bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_bytes: int = 1 << 22
) -> Column:
    """Apply ``func`` to the text column as an Arrow UDF, in size-bounded chunks of whole texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)]
        )
        release_memory()
        return results

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF a second time for a filter.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(text_or_empty())
