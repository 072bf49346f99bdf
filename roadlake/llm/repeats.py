"""Exact substring deduplication using suffix arrays over a partitioned corpus.

A corpus-wide suffix array would not fit in one task, so suffixes are partitioned by content. Texts are split into
overlapping *segments* whose windows share an *anchor*, a hash that is the same for identical windows. Segments with
a unique anchor contain no repeats and are filtered out using only their metadata. Identical segments are
deduplicated into one *variant*. Only then are the bytes fetched and each anchor's variants compared in a suffix array.

A skewed anchor with too many variants, such as one at the boundary of a frequently quoted passage, is split. Its
variants are processed again as individual windows, each with its own anchor.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    first,
    inline,
    least,
    lit,
    struct,
    substring,
    transform,
)
from xxhash import xxh3_64_intdigest

from roadlake.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    chunk_batches,
    get_byte_buffer,
    rebatch_by_key,
)
from roadlake.llm.repeat_growth import grow_to_maximal
from roadlake.llm.rows import (
    ROW_KEY,
    let,
    join_one_doc_per_result,
    row_key,
    text_or_empty,
    join_results,
)
from roadlake.llm.suffix_array import (
    EnhancedSuffixArray,
    split_into_segments,
    may_have_repeated_window,
    merge_spans,
)
from roadlake.operators.joins import Lookup, join_salted
from roadlake.workspace import materialize

MIN_REPEAT_BYTES = 200
VARIANTS_PER_ARRAY = 2000

_CHUNK_BYTES = 1 << 20
_VARIANTS_PER_BATCH = 500
_VARIANT_KEY = ["anchor", "variant"]
_SEGMENT_SCHEMA = "id_key long, text_key long, copies int, at int, size int, anchor long, variant long, weight int"
_MATCH_SCHEMA = "anchor long, variant long, start long, end long, group_id long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"

# Callback that yields spans from a suffix array as arrays of segment index, start, end and group id.
_SpanReporter = Callable[[EnhancedSuffixArray], Iterator[tuple[np.ndarray, ...]]]


def _covered_spans(array: EnhancedSuffixArray) -> Iterator[tuple[np.ndarray, ...]]:
    segment_indices, starts, ends = array.covered()
    yield segment_indices, starts, ends, np.zeros(len(segment_indices), np.int64)


def _maximal_repeat_occurrences(
    array: EnhancedSuffixArray,
) -> Iterator[tuple[np.ndarray, ...]]:
    for occurrences, length in array.maximal_repeats():
        segment_indices = array.owners[occurrences]
        offset = array.starts[occurrences.start]
        starts = array.starts[occurrences] - array.bounds[segment_indices]
        group_ids = np.full(
            len(segment_indices),
            xxh3_64_intdigest(array.data[offset : offset + length]),
            np.uint64,
        )
        yield segment_indices, starts, starts + length, group_ids.view(np.int64)


def _segment_batches(min_bytes: int, anchor_bytes: int, batches):
    for texts in chunk_batches(batches, "data", _CHUNK_BYTES):
        data, offsets = get_byte_buffer(texts["data"])
        text_indices, starts, ends, anchors = split_into_segments(
            data, offsets, min_bytes, anchor_bytes
        )
        raw_bytes = data.tobytes()
        variant_hashes = []
        may_self_repeat = []
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            segment = raw_bytes[start:end]
            variant_hashes.append(xxh3_64_intdigest(segment))
            may_self_repeat.append(may_have_repeated_window(segment, min_bytes))
        yield pa.record_batch(
            {
                **{
                    name: texts[name].take(text_indices)
                    for name in (*ROW_KEY, "copies")
                },
                "at": (starts - offsets[text_indices]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "variant": np.array(variant_hashes, np.uint64).view(np.int64),
                "weight": texts["copies"].to_numpy()[text_indices]
                + np.array(may_self_repeat, np.int32),
            }
        )


def _scan_variants(min_bytes: int, report: _SpanReporter, batches):
    for variants in rebatch_by_key(batches, "anchor", _VARIANTS_PER_BATCH):
        array = EnhancedSuffixArray(
            variants["data"], variants["copies"].to_numpy(), min_bytes
        )
        for variant_indices, *span_cols in report(array):
            key_cols = variants.select(_VARIANT_KEY).take(variant_indices).columns
            yield pa.record_batch(
                [*key_cols, *span_cols], [*_VARIANT_KEY, "start", "end", "group_id"]
            )


@dataclass(frozen=True)
class _RepeatSearch:
    min_bytes: int
    anchor_bytes: int
    variants_per_array: int
    report: _SpanReporter

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Return the segments whose anchor is not unique."""
        segments = materialize(
            texts.mapInArrow(
                partial(_segment_batches, self.min_bytes, self.anchor_bytes),
                _SEGMENT_SCHEMA,
            )
        )
        weights = segments.groupBy("anchor").agg(F.sum("weight").alias("weight"))
        shared_anchors = materialize(weights.where(col("weight") > 1))
        return materialize(
            join_salted(
                segments.drop("weight"),
                shared_anchors.drop("weight"),
                ["anchor"],
                "left_semi",
                shared_anchors,
            )
        )

    def spans(
        self, texts: DataFrame, fetch_data: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the spans that ``report`` finds in ``texts`` (``ROW_KEY``, ``copies``, ``data``).

        ``fetch_data`` adds the ``data`` column to a DataFrame keyed by ``ROW_KEY``.
        """
        candidates = self._candidates(texts)
        variants = materialize(
            candidates.groupBy(*_VARIANT_KEY).agg(
                *[first(name).alias(name) for name in (*ROW_KEY, "at", "size")],
                least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
                count("*").alias("n_places"),
            )
        )
        can_split = lit(self.anchor_bytes < self.min_bytes)
        skewed_anchors = (
            variants.groupBy("anchor")
            .count()
            .where(can_split & (col("count") > self.variants_per_array))
        )
        skew_lookup = Lookup.of(
            skewed_anchors.select("anchor", lit(True).alias("is_crowded"))
        )
        variant_data = _with_bytes(skew_lookup.attach(variants, ["anchor"]), fetch_data)

        sorted_variants = (
            variant_data.where(col("is_crowded").isNull())
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        matches = sorted_variants.mapInArrow(
            partial(_scan_variants, self.min_bytes, self.report), _MATCH_SCHEMA
        )
        if skew_lookup.n_rows:
            skewed_variants = (
                variant_data.where("is_crowded")
                .select(*_VARIANT_KEY, "copies", "data")
                .toDF(*ROW_KEY, "copies", "data")
            )
            window_search = replace(self, anchor_bytes=self.min_bytes)
            matches = matches.union(
                window_search.spans(
                    skewed_variants.repartition(*ROW_KEY),
                    lambda keys: keys.join(skewed_variants, ROW_KEY),
                )
            )
        joined = join_salted(
            candidates,
            materialize(matches),
            _VARIANT_KEY,
            "inner",
            variants.select(*_VARIANT_KEY, "n_places"),
        )
        return joined.select(
            *ROW_KEY,
            *[(col("at") + col(name)).alias(name) for name in ("start", "end")],
            "group_id",
        )


def _with_bytes(
    variants: DataFrame, fetch_data: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add each variant's ``data``, sliced from one of the texts that contain it."""

    def slice_variants(data: Column) -> Column:
        def add_data(variant: Column) -> Column:
            return variant.withField(
                "data", substring(data, variant["at"] + 1, variant["size"])
            )

        return transform("variants", add_data)

    variant_struct = struct(*_VARIANT_KEY, "copies", "is_crowded", "at", "size")
    by_text = materialize(
        variants.groupBy(*ROW_KEY).agg(collect_list(variant_struct).alias("variants"))
    )
    return materialize(
        fetch_data(by_text)
        .select(inline(let(col("data"), slice_variants)))
        .drop("at", "size")
    )


def _text_as_binary() -> Column:
    return text_or_empty().cast("binary").alias("data")


def _find_repeats(
    docs: DataFrame, min_bytes: int, variants_per_array: int, report: _SpanReporter
) -> DataFrame:
    if min_bytes < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    search = _RepeatSearch(
        min_bytes, max(min_bytes // 3, 8), variants_per_array, report
    )
    texts = docs.select(*row_key(), lit(1).alias("copies"), _text_as_binary())
    return search.spans(
        texts, lambda keys: join_one_doc_per_result(docs, [_text_as_binary()], keys)
    )


def repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    variants_per_array: int = VARIANTS_PER_ARRAY,
) -> DataFrame:
    """Find maximal repeats of at least ``min_bytes`` bytes.

    Returns one row per occurrence with ``group_id``, ``doc_id``, ``start`` and ``end``. All occurrences in a group
    have identical UTF-8 bytes, and the match cannot be extended in either direction for the whole group. The groups
    cover exactly the bytes that ``remove_repeats`` removes. Each group lists all its occurrences, except within
    long runs of a short pattern. A repeat that only bridges two reported, more frequent repeats may be omitted.

    Texts that are null, empty or shorter than ``min_bytes`` have no occurrences. Each duplicate document gets its
    own occurrences.
    """
    seeds = materialize(
        _find_repeats(
            docs, min_bytes, variants_per_array, _maximal_repeat_occurrences
        ).distinct()
    )
    texts = materialize(
        join_one_doc_per_result(
            docs, [_text_as_binary()], seeds.select(*ROW_KEY).distinct()
        )
    )
    occurrences = materialize(grow_to_maximal(seeds, texts))
    return join_results(docs, ["doc_id"], occurrences, "inner").select(
        "group_id", "doc_id", "start", "end"
    )


def _remove_spans(batches):
    for docs in chunk_batches(batches, "data", 4 * _CHUNK_BYTES):
        data, offsets = get_byte_buffer(docs["data"])
        doc_indices = np.repeat(
            np.arange(len(docs)), docs["spans"].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            positions.to_numpy() + offsets[doc_indices]
            for positions in docs["spans"].flatten().flatten()
        )
        doc_indices, starts, ends = merge_spans(doc_indices, starts, ends)
        run_lengths = np.diff(
            np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        n_removed = np.bincount(doc_indices, ends - starts, len(docs)).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_indices], ends - offsets[doc_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    np.searchsorted(doc_indices, np.arange(len(docs) + 1)), spans
                ),
                "kept": to_binary_array(
                    data[keep_mask], lengths_to_offsets(np.diff(offsets) - n_removed)
                ),
            }
        )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    variants_per_array: int = VARIANTS_PER_ARRAY,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the input.

    Returns each document's ``doc_id``, ``n_bytes``, maximal ``removed`` spans and ``kept`` bytes. ``kept`` is binary
    because a span boundary may fall inside a UTF-8 character. All occurrences are removed, including overlapping
    ones and those within a single document. Matches never cross document boundaries. Nothing is removed from texts
    that are null, empty or shorter than ``min_bytes``. Duplicate rows count as repeats of each other, and each gets
    its own output row.
    """
    spans = _find_repeats(docs, min_bytes, variants_per_array, _covered_spans)
    by_text = materialize(
        spans.groupBy(*ROW_KEY).agg(collect_set(struct("start", "end")).alias("spans"))
    )
    docs_with_spans = join_results(
        docs, [col("doc_id").cast("long"), _text_as_binary()], by_text
    ).drop(*ROW_KEY)
    return docs_with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary"
    )
