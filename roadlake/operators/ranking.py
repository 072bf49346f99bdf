"""Ranks, modes and running totals that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.internal import InternalFunction

from roadlake.operators.joins import Lookup, rows_per_task
from roadlake.workspace import materialize, materialize_with_count

Order = Sequence[Column | str]


def top_k_rows(
    df: DataFrame,
    order_by: Order,
    k: int,
    rank_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows overall or per group, numbered from 1 in ``rank_col``.

    For ``k`` up to 1,000, Spark keeps only that many rows per group in each task before the shuffle, so a
    skewed group costs no more than any other.
    """
    if not group_cols:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def collect_k_smallest(value_col: str, k: int) -> Column:
    """Collect the ``k`` smallest values into a sorted array, buffering at most ``k`` values."""
    return sort_array(InternalFunction.collect_top_k(col(value_col), k, True))


def most_frequent(
    value_col: str, count_col: str = "n_rows", null_can_win: bool = True
) -> Column:
    """Compute the mode from value counts, breaking ties by smallest value with nulls last."""
    is_null = col(value_col).isNull()
    negated_count = -col(count_col)
    sort_keys = (negated_count, is_null) if null_can_win else (is_null, negated_count)
    return min_by(value_col, struct(*sort_keys, value_col))


def with_ordered_id(df: DataFrame, order_by: Order, id_col: str) -> DataFrame:
    """Add unique IDs that increase in the given order, possibly with gaps, and materialize the result.

    Numeric IDs allow hash aggregation, whereas the minimum of a string column needs sort aggregation.
    """
    return materialize(
        df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id())
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows; a weight of 1 gives a zero-based rank.

    The ordering must have no ties within a group. A DataFrame too large for one task is range-partitioned;
    each partition is summed independently and then offset by the totals of the preceding partitions.
    """

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], sort_cols: Order
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    materialized, n_rows = materialize_with_count(df)
    if n_rows <= rows_per_task(df):
        return materialized.withColumn(
            output_col, sum_preceding(weight, group_cols, order_by)
        )

    keys = [*group_cols, "_range"]
    partitioned = materialize(
        materialized.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals = partitioned.groupBy(*keys).agg(F.sum(weight).alias("_total"))
    offsets = Lookup.of(
        totals.select(
            *keys, sum_preceding(col("_total"), group_cols, ["_range"]).alias("_shift")
        )
    )
    prefix_sum = col("_shift") + sum_preceding(weight, keys, order_by)
    return (
        offsets.attach(partitioned, keys)
        .withColumn(output_col, prefix_sum)
        .drop("_range", "_shift")
    )
