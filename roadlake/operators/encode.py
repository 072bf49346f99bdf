"""Indexing and one-hot encoding of categorical columns.

The index is a table, so it supports columns of any cardinality. Only one-hot encoding embeds the categories
in the query plan, since each encoded row already has a slot for every category.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    nullif,
    when,
)

from roadlake.functions.text import text_array
from roadlake.operators.groups import group_counts
from roadlake.operators.joins import Lookup
from roadlake.operators.ranking import with_exclusive_prefix_sum

# At 8 bytes per slot, this is already 8 MB per encoded row.
MAX_ONE_HOT_SLOTS = 1 << 20

Vocabulary = Mapping[str, Sequence[str]]


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` per ``column_name`` and ``category``, including null, for several string columns at once."""
    values = df.select(*columns).unpivot([], list(columns), "column_name", "category")
    return group_counts(values, ["column_name", "category"])


def build_category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based indices to each column's categories by descending frequency, breaking ties by value.

    Each column also gets a final row with a null category, whose index is used for null and unseen values.
    """
    null_categories = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(text_array(columns)), lit(None).cast("string"), lit(0)
    )
    counts = category_counts(df, columns).union(null_categories)
    totals = counts.groupBy("column_name", "category").agg(
        F.sum("n_rows").alias("n_rows")
    )
    order = [col("category").isNull(), desc("n_rows"), "category"]
    ranked = with_exclusive_prefix_sum(
        totals, ["column_name"], order, lit(1), "category_index"
    )
    return ranked.select(
        "column_name", col("category_index").cast("int"), "category", "n_rows"
    )


def with_category_indices(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``<column>_index`` for every column in an index from ``build_category_index``."""
    lookup = Lookup.of(index)
    null_indices = lookup.table.where(col("category").isNull()).select(
        "column_name", "category_index"
    )
    for name, null_index in null_indices.collect():
        index_col = f"{name}_index"
        column_lookup = lookup.where(col("column_name") == name).select(
            col("category").alias(name), col("category_index").alias(index_col)
        )
        df = column_lookup.attach(df, [name]).withColumn(
            index_col, coalesce(index_col, lit(null_index))
        )
    return df


def collect_vocabulary(counts: DataFrame, columns: Sequence[str]) -> Vocabulary:
    """Collect each column's categories in index order from ``category_counts`` or ``build_category_index``."""
    selected = counts.where(
        col("column_name").isin(*columns) & col("category").isNotNull()
    )
    rows = (
        selected.select("column_name", "category", "n_rows")
        .limit(MAX_ONE_HOT_SLOTS + 1)
        .collect()
    )
    if len(rows) > MAX_ONE_HOT_SLOTS:
        raise ValueError(
            f"over {MAX_ONE_HOT_SLOTS} categories are too many to one-hot encode; index them"
        )
    rows.sort(key=lambda row: (-row["n_rows"], row["category"]))
    return {
        name: [row["category"] for row in rows if row["column_name"] == name]
        for name in columns
    }


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> Vocabulary:
    """Collect each column's categories in one scan, ordered by descending frequency and then by value."""
    return collect_vocabulary(category_counts(df, columns), columns)


def category_index_of(value: Column, categories: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in ``categories``, or ``len(categories)`` if it is null or unseen."""
    position = nullif(array_position(text_array(categories), value), lit(0))
    return coalesce(position - 1, lit(len(categories))).cast("int")


def one_hot_encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``<column>_ohe``, an array with 1.0 at the category's index; null and unseen values are all zeros."""

    def encode_column(name: str) -> Column:
        width = len(vocabulary[name])
        index = category_index_of(col(name), vocabulary[name])
        zeros = array_repeat(lit(0.0), width)
        # Every one-hot vector is a slice of the same constant array, which has a single 1.0 in the middle.
        return F.slice(concat(zeros, array(lit(1.0)), zeros), width + 1 - index, width)

    return df.withColumns({f"{name}_ohe": encode_column(name) for name in vocabulary})


def count_unseen(vocabulary: Vocabulary) -> Column:
    """Count the non-null, out-of-vocabulary values in each row."""
    is_unseen = [
        ~array_contains(text_array(categories), col(name))
        for name, categories in vocabulary.items()
    ]
    return sum(when(cond, 1).otherwise(0) for cond in is_unseen)
