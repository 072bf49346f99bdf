"""Pack documents into training sequences using hierarchical best-fit-decreasing bin packing.

Each task packs a bounded random shard of the pieces, longest first, each into the fullest sequence it fits in.
Nearly full sequences are final. Underfilled sequences become single items at the next level, where those from
several tasks are combined and packed in the same way.
"""

from bisect import bisect_left, insort
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from roadlake.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    chunk_batches,
    segment_positions,
    release_memory,
)
from roadlake.llm.rows import row_struct, text_or_empty
from roadlake.llm.tokenizing import shared_encoder
from roadlake.workspace import materialize, materialize_with_count

SEQUENCE_TOKENS = 2048
ITEMS_PER_TASK = 25_000

_FILL_RATIO_THRESHOLD = 0.98
_FAN_IN = 16
_CHUNK_BYTES = 2 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split only those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text produces one piece containing only the EOS token. Duplicate
    documents each get their own pieces.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path, eos_id)

    def tokenize_and_split(batches):
        for batch in chunk_batches(batches, "text", _CHUNK_BYTES):
            token_ids, n_tokens = get_encoder().encode(batch["text"])
            release_memory()
            doc_idx, piece_idx = segment_positions(-(-n_tokens // capacity))
            lengths = np.minimum(capacity, n_tokens[doc_idx] - piece_idx * capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        token_ids.astype("<u4"), lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bin_ids, offsets = [], []
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    for item_idx, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} cannot be packed into sequences of {capacity}"
            )
        best_idx = bisect_left(free_sizes, length)
        if best_idx == len(free_sizes):
            bin_id, free_size = item_idx, capacity
        else:
            free_size = free_sizes[best_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_idx], bins_by_free_size[free_size]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_size)
        if free_size - length not in bins_by_free_size:
            insort(free_sizes, free_size - length)
        bins_by_free_size.setdefault(free_size - length, []).append(bin_id)
    return bin_ids, offsets


def _pack_shards(items: DataFrame, n_shards: int, capacity: int) -> DataFrame:
    """Pack shards independently; return each ``item`` with its ``bin`` (first item's id), ``offset`` and ``fill``."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = shard["item"].to_numpy()
        lengths = shard["length"].to_numpy()
        bin_ids, offsets = best_fit(lengths.tolist(), capacity)
        fill = np.bincount(bin_ids, lengths).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bin_ids],
                "offset": offsets,
                "fill": fill[bin_ids],
            }
        )

    sharded = items.withColumn(
        "share", pmod(xxhash64("item", lit(n_shards)), lit(n_shards))
    )
    return materialize(
        sharded.groupBy("share").applyInArrow(
            pack_shard, "item long, bin long, offset long, fill long"
        )
    )


def _place(
    items: DataFrame, n_shards: int, capacity: int, items_per_task: int
) -> DataFrame:
    """Assign each ``item`` its final ``bin`` and ``offset``, recursively repacking underfilled bins.

    Recursion stops when the underfilled bins cannot be combined into fewer shards. Each shard leaves at most one bin
    that is no more than half full, so another level could save at most one sequence per shard.
    """
    packed = _pack_shards(items, n_shards, capacity)
    is_underfilled_bin = (col("offset") == 0) & (
        col("fill") < _FILL_RATIO_THRESHOLD * capacity
    )
    underfilled = packed.where(is_underfilled_bin).select(
        "item", col("fill").alias("length")
    )
    n_next_shards = (
        max(ceil(n_shards / _FAN_IN), ceil(underfilled.count() / items_per_task))
        if n_shards > 1
        else 1
    )
    if n_next_shards >= n_shards:
        return packed.drop("fill")
    repacked = _place(underfilled, n_next_shards, capacity, items_per_task).toDF(
        "bin", "upper_bin", "shift"
    )
    return packed.join(repacked, "bin", "left").select(
        "item",
        coalesce("upper_bin", "bin").alias("bin"),
        (col("offset") + coalesce("shift", lit(0))).alias("offset"),
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    items_per_task: int = ITEMS_PER_TASK,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, filling each sequence contiguously from offset 0.

    Existing columns with those names are overwritten; all others are preserved. Tied and duplicate rows are separate
    pieces, placed in their stored order. A ``length`` that is null or not between 1 and ``capacity`` raises an error.
    """
    indexed, n_pieces = materialize_with_count(
        pieces.select(monotonically_increasing_id().alias("item"), row_struct())
    )
    items = indexed.select("item", col("row.length").cast("long").alias("length"))
    assignments = _place(
        items, max(1, ceil(n_pieces / items_per_task)), capacity, items_per_task
    )
    packed_row = (
        col("row")
        .withField("sequence_id", col("bin"))
        .withField("offset", col("offset"))
    )
    return (
        indexed.join(assignments, "item")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per ``sequence_id``, with ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    lineage_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", token_ids.alias("ids"), *lineage_cols)
    )
