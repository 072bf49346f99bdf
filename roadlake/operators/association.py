"""Pairwise correlation and association measures, computed for all column pairs in one scan."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    least,
    lit,
    sqrt,
    stack,
    stddev_pop,
    try_divide,
    when,
)

from roadlake.functions.numbers import null_if_not_finite
from roadlake.functions.text import text_array
from roadlake.operators.groups import group_counts
from roadlake.operators.joins import Lookup
from roadlake.workspace import materialize

Pairs = Sequence[tuple[str, str]]


def _explode_column_pairs(df: DataFrame, pairs: Pairs) -> DataFrame:
    """Emit the pair index and both values for each row and column pair where neither value is null."""
    stack_args = [
        expr for i, (a, b) in enumerate(pairs) for expr in (lit(i), col(a), col(b))
    ]
    values = df.select(stack(lit(len(pairs)), *stack_args).alias("pair", "a", "b"))
    return values.where(col("a").isNotNull() & col("b").isNotNull())


def _with_all_pairs(
    metrics: DataFrame, pairs: Pairs, count_columns: Sequence[str]
) -> DataFrame:
    """Replace pair indices with column names and add missing pairs with ``count_columns`` set to 0."""
    feature_a, feature_b = (
        text_array(names)[col("id").cast("int")] for names in zip(*pairs)
    )
    pair_names = metrics.sparkSession.range(0, len(pairs), numPartitions=1).select(
        col("id").cast("int").alias("pair"),
        feature_a.alias("feature_a"),
        feature_b.alias("feature_b"),
    )
    return (
        pair_names.join(metrics, "pair", "left")
        .drop("pair")
        .fillna(0, list(count_columns))
    )


def feature_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlation over rows where both values are finite; null if a column is constant."""
    pairs = list(combinations(sorted(columns), 2))
    numeric_df = df.select(
        *[null_if_not_finite(col(name).cast("double")).alias(name) for name in columns]
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # Avoid ``corr``, which raises on a constant column in ANSI mode.
    coefficient = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    metrics = (
        _explode_column_pairs(numeric_df, pairs)
        .groupBy("pair")
        .agg(
            count("*").alias("n_rows"),
            when(both_vary, coefficient).alias("correlation"),
        )
    )
    return _with_all_pairs(metrics, pairs, ["n_rows"])


def _marginal_counts(cells: DataFrame, side: str, other_side: str) -> Lookup:
    """Return the marginal count and the minimum co-occurring ``other_side`` value for each value of ``side``."""
    aggs = [
        F.sum("n_rows").alias(f"n_{side}"),
        F.min(other_side).alias(f"first_{other_side}"),
    ]
    return Lookup.of(cells.groupBy("pair", side).agg(*aggs))


def _chi_square() -> Column:
    """Build the chi-square aggregate over the non-empty cells of a contingency table.

    Each empty cell contributes its expected count. These sum to the total minus the non-empty cells' expected counts.
    """
    n_a, n_b, n_total = (
        col(name).cast("decimal(18,0)") for name in ("n_a", "n_b", "n_total")
    )
    expected = (n_a * n_b).cast("double") / n_total
    empty_cell_term = (n_total * n_total - F.sum(n_a * n_b)).cast("double") / n_total
    return F.sum((col("n_rows") - expected) ** 2 / expected) + empty_cell_term


def category_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V for each column pair over rows where neither is null."""
    pairs = list(combinations(sorted(columns), 2))
    categories = df.select(*[col(name).cast("string") for name in columns])
    cells = materialize(
        group_counts(_explode_column_pairs(categories, pairs), ["pair", "a", "b"])
    )
    with_marginals = _marginal_counts(cells, "a", "b").attach(
        _marginal_counts(cells, "b", "a").attach(cells, ["pair", "b"]), ["pair", "a"]
    )
    # Small enough to broadcast: one row per column pair.
    totals = broadcast(cells.groupBy("pair").agg(F.sum("n_rows").alias("n_total")))
    pair_stats = (
        with_marginals.join(totals, "pair")
        .groupBy("pair", "n_total")
        .agg(
            count_if(col("b") == col("first_b")).alias("n_values_a"),
            count_if(col("a") == col("first_a")).alias("n_values_b"),
            _chi_square().alias("statistic"),
        )
    )
    min_dof = least("n_values_a", "n_values_b") - 1
    cramers_v = sqrt(
        least(try_divide(col("statistic") / col("n_total"), min_dof), lit(1.0))
    )
    metrics = pair_stats.select(
        "pair",
        col("n_total").alias("n_rows"),
        "n_values_a",
        "n_values_b",
        when(min_dof > 0, col("statistic")).alias("chi_square"),
        when(min_dof > 0, cramers_v).alias("cramers_v"),
    )
    return _with_all_pairs(metrics, pairs, ["n_rows", "n_values_a", "n_values_b"])
