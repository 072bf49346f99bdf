"""Exact data profiling: table shape, missing values and column statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from roadlake.functions.numbers import null_if_not_finite
from roadlake.operators.encode import category_counts
from roadlake.operators.groups import group_counts
from roadlake.operators.joins import Lookup
from roadlake.operators.ranking import top_k_rows, with_exclusive_prefix_sum
from roadlake.workspace import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the row count, column count and column names."""
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        lit(",".join(df.columns)).alias("column_names"),
    )


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with their ``row_no``."""
    return top_k_rows(df, [order_by], n, "row_no").select("row_no", *df.columns)


def null_profile(df: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``n_missing`` (null, NaN or infinite values) for each column."""

    def build_null_stats(name: str, dtype: str) -> Column:
        value = (
            null_if_not_finite(col(name)) if dtype in ("float", "double") else col(name)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_missing"),
        )

    column_stats = array(*[build_null_stats(name, dtype) for name, dtype in df.dtypes])
    return df.agg(column_stats.alias("columns")).select(inline("columns"))


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value``, keeping only finite values."""
    numeric_df = df.select(*by, *[col(name).cast("double") for name in columns])
    unpivoted_df = numeric_df.unpivot(list(by), list(columns), "column_name", "value")
    return unpivoted_df.where(null_if_not_finite(col("value")).isNotNull())


def describe_numeric(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quantiles per non-empty column.

    Spark's ``percentile`` collects all of a column's values in one task. This instead derives each distinct
    value's rank range from a distributed prefix sum.
    """
    value = col("value")
    n_rows = col("n_rows")
    n_values = col("n_values")
    counts = group_counts(unpivot_numeric(df, columns), ["column_name", "value"])
    ranked_df = with_exclusive_prefix_sum(
        counts, ["column_name"], ["value"], n_rows, "first_rank"
    )
    means = ranked_df.groupBy("column_name").agg(
        F.sum(n_rows).alias("n_values"),
        (F.sum(value * n_rows) / F.sum(n_rows)).alias("mean_value"),
    )

    def interpolate_quantile(probability: float) -> Column:
        rank = (n_values - 1) * probability
        lower, upper = (
            F.max(when(col("first_rank") <= bound, value))
            for bound in (floor(rank), ceil(rank))
        )
        return lower + (upper - lower) * (rank - floor(rank))

    variance = try_divide(
        F.sum(n_rows * (value - col("mean_value")) ** 2), n_values - 1
    )
    return (
        Lookup.of(means)
        .attach(ranked_df, ["column_name"])
        .groupBy(*means.columns)
        .agg(
            sqrt(variance).alias("std_value"),
            F.min(value).alias("min_value"),
            *[
                interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ],
            F.max(value).alias("max_value"),
        )
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, distinct count and mode (ties broken by smallest value) per non-empty column."""
    counts = materialize(
        category_counts(df, columns).where(col("category").isNotNull())
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_values"), count("*").alias("n_distinct")
    )
    modes = top_k_rows(
        counts, [desc("n_rows"), "category"], 1, "place", ["column_name"]
    )
    return totals.join(modes, "column_name").select(
        *totals.columns,
        col("category").alias("top_value"),
        col("n_rows").alias("top_count"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``null_profile`` of all columns, plus numeric or categorical statistics for ``columns``."""
    dtypes = dict(df.dtypes)
    string_cols = [name for name in columns if dtypes[name] == "string"]
    numeric_cols = [name for name in columns if name not in string_cols]
    # Spark cannot unpivot zero columns, so use an empty placeholder column when either list is empty.
    empty_df = df.limit(0).select(lit(None).cast("string").alias("blank"))
    numeric_stats = (
        describe_numeric(df, numeric_cols)
        if numeric_cols
        else describe_numeric(empty_df, ["blank"])
    )
    categorical_stats = (
        describe_categorical(df, string_cols)
        if string_cols
        else describe_categorical(empty_df, ["blank"])
    )
    return (
        null_profile(df)
        .join(numeric_stats.drop("n_values"), "column_name", "left")
        .join(categorical_stats.drop("n_values"), "column_name", "left")
        .withColumn(
            "n_distinct",
            when(col("column_name").isin(string_cols), coalesce("n_distinct", lit(0))),
        )
    )
