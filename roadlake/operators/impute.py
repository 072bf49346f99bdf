"""Missing value imputation with a constant, mean or mode."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from roadlake.functions.numbers import null_if_not_finite
from roadlake.operators.groups import (
    column_means,
    global_mode,
    group_mode,
    with_group_mean,
)
from roadlake.operators.joins import left_join_lookup

# Fallback for a categorical column whose mode is itself missing.
UNKNOWN = "Unknown"


def impute_constants(rows: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with a constant per column. A value of ``None`` leaves the column unchanged."""
    return rows.withColumns(
        {name: coalesce(name, lit(value)) for name, value in values.items()}
    )


def impute_group_mean(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Replace null, NaN and infinite values with their group's mean."""
    imputed_cols = {
        name: coalesce(null_if_not_finite(col(name)), f"mean_{name}")
        for name in columns
    }
    return (
        with_group_mean(rows, columns, by)
        .withColumns(imputed_cols)
        .select(*rows.columns)
    )


def impute_global_mean(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite values with their column's mean."""
    means = dict(zip(columns, column_means(rows, columns).first()))
    return impute_constants(
        rows.withColumns({name: null_if_not_finite(col(name)) for name in columns}),
        means,
    )


def impute_group_mode(rows: DataFrame, column: str, by: str) -> DataFrame:
    """Fill nulls with their group's mode. Rows with a null group key are unchanged."""
    with_mode = left_join_lookup(rows, group_mode(rows, column, [by]), by)
    return with_mode.withColumn(column, coalesce(column, f"mode_{column}")).select(
        *rows.columns
    )


def impute_global_mode(
    rows: DataFrame, column: str, default: str = UNKNOWN
) -> DataFrame:
    """Fill a string column's nulls with its ``global_mode``. No nulls remain, as required for a partition key."""
    return impute_constants(
        rows, {column: global_mode(rows, column, default).first()[0]}
    )
