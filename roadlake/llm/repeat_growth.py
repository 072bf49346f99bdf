"""Extend repeats found within segments to maximal repeats over the full texts.

A long passage is detected as a chain of overlapping groups whose occurrences have the same relative offsets. These
chains are merged using positions alone. Each group is then extended in both directions by the bytes common to all
its occurrences. Those bytes are the common prefix of the lexicographically smallest and largest contexts, so a
group of any size aggregates to just four values.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    struct,
    xxhash64,
)

from roadlake.llm.rows import ROW_KEY
from roadlake.operators.joins import join_back, join_salted
from roadlake.workspace import materialize

_OCCURRENCE_KEY = [*ROW_KEY, "start", "end"]
_FIRST_REACH, _REACH_FACTOR = 256, 8
_CHUNK_BYTES = 1 << 20
_CONTEXT_TYPE = pa.struct(
    [("group_id", pa.int64()), ("before", pa.binary()), ("after", pa.binary())]
)


def _with_first_occurrence(occurrences: DataFrame) -> DataFrame:
    """Add the group's ``size`` and the location of its ``first`` occurrence to each row."""
    groups = occurrences.groupBy("group_id").agg(
        F.min(struct(*_OCCURRENCE_KEY)).alias("first"), count("*").alias("size")
    )
    return join_back(occurrences, materialize(groups), ["group_id"], "size")


def _extend_occurrences(occurrences: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend occurrences by their group's ``left`` and ``right`` byte counts, dropping groups not in ``extensions``."""
    extensions = materialize(extensions)
    joined = join_salted(
        occurrences,
        extensions,
        ["group_id"],
        "inner",
        extensions.select("group_id", "size"),
    )
    new_bounds = {"start": col("start") - col("left"), "end": col("end") + col("right")}
    return materialize(joined.withColumns(new_bounds).drop("size", "left", "right"))


def _merge_chains(occurrences: DataFrame) -> DataFrame:
    """Merge each chain of aligned, overlapping groups into its first group, extended to the end of the chain.

    Aligned groups share a ``shape``, a hash of their row keys and relative offsets. They all occur in the same
    text, so its length bounds the size of the window partition.
    """
    shape_hash = bit_xor(xxhash64(*ROW_KEY, col("start") - col("first.start"))).alias(
        "shape"
    )
    group_shapes = (
        _with_first_occurrence(occurrences)
        .groupBy("group_id", "size", "first")
        .agg(shape_hash)
    )
    groups = group_shapes.select(
        "group_id", "size", "shape", "first.start", "first.end"
    )
    shape_window = Window.partitionBy("shape").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        shape_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = groups.withColumn(
        "begins", prev_max_end.isNull() | (col("start") > prev_max_end)
    )
    chained = flagged.withColumn("chain", count_if("begins").over(shape_window))
    right_extension = F.max("end").over(Window.partitionBy("shape", "chain")) - col(
        "end"
    )
    chain_heads = chained.withColumns({"left": lit(0), "right": right_extension}).where(
        "begins"
    )
    return _extend_occurrences(
        occurrences, chain_heads.select("group_id", "size", "left", "right")
    )


def _extract_contexts(reach: int, batches):
    """Yield up to ``reach`` bytes of context on each side of every occurrence, with the left context reversed."""

    def iter_contexts(text: pa.StructScalar) -> Iterator[tuple]:
        data = text["data"].as_py()
        occurrence_fields = (
            field.to_pylist() for field in text["places"].values.flatten()
        )
        for group_id, start, end in zip(*occurrence_fields, strict=True):
            yield group_id, data[max(start - reach, 0) : start][::-1], data[
                end : end + reach
            ]

    rows = (
        row
        for batch in batches
        for text in batch.to_struct_array()
        for row in iter_contexts(text)
    )
    while chunk := list(islice(rows, 1 + _CHUNK_BYTES // reach)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _CONTEXT_TYPE))


def _common_prefix_length(context_col: str) -> Column:
    """Return an aggregate expression for the length of the longest common prefix of ``context_col``."""

    def compute_prefix_lengths(
        min_contexts: pa.Array, max_contexts: pa.Array
    ) -> pa.Array:
        pairs = zip(min_contexts.to_pylist(), max_contexts.to_pylist(), strict=True)
        return pa.array([len(commonprefix(pair)) for pair in pairs], pa.int64())

    return arrow_udf(compute_prefix_lengths, "long")(
        F.min(context_col), F.max(context_col)
    )


def _compute_extensions(
    occurrences: DataFrame, texts: DataFrame, reach: int
) -> DataFrame:
    """Compute each group's extension, up to ``reach`` bytes per side. ``is_open`` means it may extend further."""
    by_text = occurrences.groupBy(*ROW_KEY).agg(
        collect_list(struct("group_id", "start", "end")).alias("places")
    )
    joined = by_text.join(texts, ROW_KEY).select("data", "places")
    contexts = joined.mapInArrow(
        partial(_extract_contexts, reach), "group_id long, before binary, after binary"
    )
    extensions = contexts.groupBy("group_id").agg(
        count("*").alias("size"),
        _common_prefix_length("before").alias("left"),
        _common_prefix_length("after").alias("right"),
    )
    return extensions.withColumn("is_open", greatest("left", "right") == reach)


def grow_to_maximal(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend materialized occurrences (``group_id``, ``ROW_KEY``, ``start``, ``end``) to maximal repeats.

    ``texts`` must have one row of ``data`` per ``ROW_KEY``. Groups that extend to the same repeat are deduplicated.
    """
    pending = _merge_chains(occurrences)
    reach = _FIRST_REACH
    finished = []
    while not pending.isEmpty():
        extended = _extend_occurrences(
            pending, _compute_extensions(pending, texts, reach)
        )
        finished.append(extended.where(~col("is_open")).drop("is_open"))
        pending = extended.where("is_open").drop("is_open")
        reach = reach * _REACH_FACTOR
    maximal = _with_first_occurrence(reduce(DataFrame.unionByName, finished, pending))
    return maximal.select(
        xxhash64("first").alias("group_id"), *_OCCURRENCE_KEY
    ).distinct()
