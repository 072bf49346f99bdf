"""Read and write a corpus as a single Huffman-encoded stream of token ids.

A token folder contains ``code.json``, which stores the code length of every id, and ``frames``, a Parquet dataset
in which each row is a run of consecutive whole documents:

- ``start``, ``end``: the frame's token offsets in the stream;
- ``doc_ids``, ``doc_tokens``: its document ids and their token counts;
- ``bits``: the encoded token ids;
- ``checkpoints``: the bit offset of each block of 256 ids, so blocks can be decoded independently.

``code.json`` is written last and serves as the completion marker.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, asc_nulls_last, col, inline, lit, xxhash64

from roadlake.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    chunk_batches,
    cache_per_worker,
    chunk_slices,
)
from roadlake.llm.huffman import HuffmanCode, code_lengths
from roadlake.llm.rows import text_or_empty
from roadlake.llm.tokenizing import CHUNK_BYTES, shared_encoder
from roadlake.sources.files import create_json, read_json
from roadlake.workspace import materialize

MAX_CODE_BITS = 18

_FRAME_BYTES = 1 << 20
_DOCUMENT_FIELDS = "doc_ids array<long>, doc_tokens array<long>"
_RAW_FRAME_SCHEMA = f"part int, start long, end long, {_DOCUMENT_FIELDS}, ids binary, symbols array<long>, counts array<long>"
_ENCODED_FRAME_SCHEMA = (
    f"start long, end long, {_DOCUMENT_FIELDS}, bits binary, checkpoints array<long>"
)
# By default Parquet checks the page size only every 100 rows, which is too infrequent for rows this large.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_raw_frames(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Build frames of raw token ids and their counts. ``start`` and ``end`` are offsets within partition ``part``."""
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_batches(batches):
        for batch in chunk_batches(batches, "text", CHUNK_BYTES):
            ids, doc_tokens = get_encoder().encode(batch["text"])
            offsets = lengths_to_offsets(doc_tokens)
            for frame in chunk_slices(to_binary_array(ids, offsets), _FRAME_BYTES):
                yield batch["doc_id"][frame], doc_tokens[frame], ids[
                    offsets[frame.start] : offsets[frame.stop]
                ]

    def build_frames(batches):
        start = 0
        for doc_ids, doc_tokens, ids in tokenize_batches(batches):
            counts = np.bincount(ids)
            symbols = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "start": [start],
                    "end": [start + len(ids)],
                    "doc_ids": _to_single_list_array(doc_ids),
                    "doc_tokens": _to_single_list_array(doc_tokens),
                    "ids": [ids.tobytes()],
                    "symbols": _to_single_list_array(symbols),
                    "counts": _to_single_list_array(counts[symbols]),
                }
            )
            start += len(ids)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    return (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_frames, _RAW_FRAME_SCHEMA)
    )


def _collect_token_counts(frames: DataFrame) -> np.ndarray:
    """Return the frequency of each token id. Collects at most one row per vocabulary entry to the driver."""
    totals = (
        frames.select(inline(arrays_zip("symbols", "counts")))
        .groupBy("symbols")
        .sum("counts")
        .toArrow()
    )
    symbols, sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(symbols.max(initial=0) + 1, np.int64)
    counts[symbols] = sums
    return counts


def _collect_partition_offsets(frames: DataFrame) -> dict[int, int]:
    """Return each partition's start offset in the token stream. Collects one row per partition to the driver."""
    sizes = dict(sorted(frames.groupBy("part").agg(F.max("end")).collect()))
    return dict(zip(sizes, accumulate(sizes.values(), initial=0), strict=False))


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    max_code_bits: int = MAX_CODE_BITS,
) -> None:
    """Tokenize documents and write them to a new token folder in ``doc_id`` order, each terminated by ``end_id``.

    Null or empty text produces only ``end_id``. Null document ids sort last, ties are broken by text hash, and
    duplicate rows are preserved. Empty input produces a folder with no frames.
    """
    spark = docs.sparkSession
    frames = materialize(
        _build_raw_frames(docs, tokenizer_path, end_id), _LARGE_ROW_PARQUET_OPTIONS
    )
    lengths = code_lengths(_collect_token_counts(frames), max_code_bits).tolist()
    get_codec = cache_per_worker(spark, HuffmanCode, lengths)
    get_partition_offsets = cache_per_worker(
        spark, dict, _collect_partition_offsets(frames)
    )

    def encode_frames(batches):
        for frame in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            partition_id, start, end, ids = (
                frame[name][0].as_py() for name in ("part", "start", "end", "ids")
            )
            bits, checkpoints = get_codec().encode(
                np.frombuffer(ids, f"u{len(ids) // (end - start)}")
            )
            yield pa.record_batch(
                {
                    "start": [get_partition_offsets()[partition_id] + start],
                    "end": [get_partition_offsets()[partition_id] + end],
                    "doc_ids": frame["doc_ids"],
                    "doc_tokens": frame["doc_tokens"],
                    "bits": [bits],
                    "checkpoints": _to_single_list_array(checkpoints),
                }
            )

    encoded_frames = (
        frames.drop("symbols", "counts")
        .mapInArrow(encode_frames, _ENCODED_FRAME_SCHEMA)
        .sortWithinPartitions("start")
    )
    encoded_frames.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
        f"{folder}/frames", compression="none"
    )
    create_json(spark, f"{folder}/code.json", {"end_id": end_id, "lengths": lengths})


def read_tokens(
    spark: SparkSession,
    folder: str,
    start_offset: int = 0,
    end_offset: int = (1 << 63) - 1,
) -> DataFrame:
    """Read the documents that overlap the token range ``[start_offset, end_offset)``; all of them by default.

    Returns ``doc_id``, ``start`` (token offset in the stream), ``n_tokens`` and ``ids`` (little-endian
    uint32). Only the required frames are read, and only the required blocks are decoded.
    """
    get_codec = cache_per_worker(
        spark, HuffmanCode, read_json(spark, f"{folder}/code.json")["lengths"]
    )

    def decode_frames(batches):
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            frame_start = frame["start"].as_py()
            offsets = lengths_to_offsets(frame["doc_tokens"].values.to_numpy())
            doc_indices = np.flatnonzero(
                (frame_start + offsets[1:] > start_offset)
                & (frame_start + offsets[:-1] < end_offset)
            )
            offsets = offsets[doc_indices[0] : doc_indices[-1] + 2]
            ids = get_codec().decode(
                frame["bits"].as_py(),
                frame["checkpoints"].values.to_numpy(),
                offsets[0],
                offsets[-1],
            )
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values.take(doc_indices),
                    "start": frame_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), offsets - offsets[0]
                    ),
                }
            )

    frames = spark.read.schema(_ENCODED_FRAME_SCHEMA).parquet(f"{folder}/frames")
    overlapping_frames = frames.where(
        (col("end") > start_offset)
        & (col("start") < end_offset)
        & lit(start_offset < end_offset)
    )
    return overlapping_frames.mapInArrow(
        decode_frames, "doc_id long, start long, n_tokens long, ids binary"
    )
