"""General-purpose DataFrame helpers."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
)

from roadlake.schema import ddl


def empty_frame(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(dtype).alias(name) for name, dtype in types.items()]
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[tuple], types: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, this needs no Python worker."""
    rows_json = json.dumps([dict(zip(types, row, strict=True)) for row in rows])
    return spark.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{ddl(types)}>>"))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_index_in_partition() -> Column:
    """Return the 0-based row index within a partition. Add it as a column to reuse it: each use has its own counter."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def count_scan_partitions(scan_df: DataFrame) -> int:
    """Return a scan's partition count. Do not call this on a plan with a shuffle, as that triggers execution."""
    return scan_df.rdd.getNumPartitions()


def repartition_if_small(df: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are unchanged.

    A stream's size is unknown, so it is estimated from ``scan_df``, a batch scan of the same source.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if 4 * count_scan_partitions(df if scan_df is None else scan_df) <= n_cores
        else df
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters use it.

    Predicate pushdown inlines an expression into every filter, but cannot push past a generator.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def split_by_validity(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid) DataFrames. Rows where the condition is null are invalid."""
    is_valid = coalesce(condition, lit(False))
    return df.where(is_valid), df.where(~is_valid)


def stringify(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving nulls."""
    return df.select(*[df[name].cast("string").alias(name) for name in df.columns])
