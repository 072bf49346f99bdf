"""Approximate profiling in bounded memory, for tables where exact profiling is too expensive."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from roadlake.operators.histograms import grouping_label
from roadlake.operators.profile import QUARTILES, unpivot_numeric

# 2**14 registers give a standard error of 0.8% in about 8 KB.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch with m counters overestimates a count by at most 3.5 / m of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def approx_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact count, min and max, and quartiles within ``rank_error``, per group and column."""
    estimates = percentile_approx(
        "value", list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        unpivot_numeric(df, columns, group_cols)
        .groupBy(*group_cols, "column_name")
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            *[estimates[i].alias(name) for i, name in enumerate(QUARTILES)],
            F.max("value").alias("max_value"),
        )
    )


def distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Compute ``n_rows`` and mergeable HyperLogLog sketches per group; ``columns`` maps input to output names."""
    sketches = [
        hll_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
        for column, name in columns.items()
    ]
    return df.groupBy(*group_cols).agg(count("*").alias("n_rows"), *sketches)


def roll_up_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate distinct counts at every rollup level, using only the output of ``distinct_sketches``."""
    sketch_cols = [name for name, dtype in sketches.dtypes if dtype == "binary"]
    aggs = [
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *[
            coalesce(hll_sketch_estimate(hll_union_agg(name)), lit(0)).alias(name)
            for name in sketch_cols
        ],
    ]
    grouped = sketches.groupingSets(
        [group_cols[: depth + 1] for depth in range(len(group_cols))], *group_cols
    )
    # Unlike a rollup, a global aggregate returns a row even for empty input.
    grand_total = sketches.agg(lit("all").alias("grouped_by"), *aggs)
    all_levels = grouped.agg(
        grouping_label(group_cols).alias("grouped_by"), *aggs
    ).unionByName(grand_total, allowMissingColumns=True)
    return all_levels.select("grouped_by", *group_cols, "n_rows", *sketch_cols)


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values in at least ``min_share`` of the non-null rows, with ``approx_rows`` and the exact ``n_total``.

    There are no false negatives, and no value with a share below ``min_share / 2`` is returned.
    The count error is at most ``min_share / 4`` of ``n_total``.
    """
    n_counters = math.ceil(4 * _FREQUENT_ITEMS_ERROR / min_share)
    n_candidates = math.ceil(2 / min_share)
    sketch = col("sketch")
    # Merge the per-task sketches in two stages so that no single task receives them all.
    partial_sketches = (
        df.where(col(column).isNotNull())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col(column), lit(n_counters)
            ).alias("sketch"),
            count("*").alias("n_total"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would yield an unreadable sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", sketch, lit(n_counters)).alias("sketch"),
        F.sum("n_total").alias("n_total"),
    )
    return (
        merged.select(
            "n_total",
            inline(call_function("approx_top_k_estimate", sketch, lit(n_candidates))),
        )
        .where(col("count") >= 0.75 * min_share * col("n_total"))
        .select(col("item").alias(column), col("count").alias("approx_rows"), "n_total")
    )
