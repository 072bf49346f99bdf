"""Counts, means and modes, overall or per group.

Group statistics are aggregated and joined back, because a window would shuffle a whole group to one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from roadlake.functions.numbers import null_if_not_finite
from roadlake.functions.text import null_if_empty
from roadlake.operators.joins import Lookup
from roadlake.operators.ranking import most_frequent


def group_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key combination as ``n_rows``, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows"))


def column_means(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``mean_<column>`` over finite values, overall or per group."""
    return df.groupBy(*by).agg(
        *[avg(null_if_not_finite(col(name))).alias(f"mean_{name}") for name in columns]
    )


def with_group_mean(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add the group's ``mean_<column>`` to each row. Rows with a null key form their own group."""
    return Lookup.of(column_means(df, columns, by)).attach(df, by)


def group_mode(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute ``mode_<column>`` and its frequency, ``mode_rows``, per group. The mode may be null."""
    counts = group_counts(df, [*by, column]).groupBy(*by)
    return counts.agg(
        most_frequent(column).alias(f"mode_{column}"),
        F.max("n_rows").alias("mode_rows"),
    )


def global_mode(df: DataFrame, column: str, default: str) -> DataFrame:
    """Return one row with a string column's ``mode_<column>``, or ``default`` if the mode is null or empty."""
    mode_col = f"mode_{column}"
    mode_df = group_mode(df, column, [])
    return mode_df.select(
        coalesce(null_if_empty(col(mode_col)), lit(default)).alias(mode_col)
    )
