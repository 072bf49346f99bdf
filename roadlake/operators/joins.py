"""Joins that handle skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from roadlake.workspace import materialize_head, materialize

BROADCAST_LIMIT_SETTING = "spark.roadlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK_SETTING = "spark.roadlake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

_ROW_OVERHEAD_BYTES = 64
# Any key beyond this limit holds under 1/10,000 of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000
_STREAMING_SALT_BUCKETS = 16
_SHARES, _SALT = "_shares", "_salt"


def rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows a group may have before it is split across tasks."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, matching ``groupBy`` semantics. The left side's key columns are kept."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        [col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()],
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def _join_with_salt_buckets(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Salt the left side, replicate the right per salt, and join. Both must carry each key's salt bucket count."""
    salted_df = left.withColumn(_SALT, spark_partition_id() % col(_SHARES)).drop(
        _SHARES
    )
    replicated_df = right.withColumn(
        _SALT, explode(sequence(lit(0), col(_SHARES) - 1))
    ).drop(_SHARES)
    return join_null_safe(salted_df, replicated_df, [*keys, _SALT], how).drop(_SALT)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe join, salting only keys too large for one task, in proportion to their row count.

    ``key_counts`` holds some or all join keys followed by their row count in ``left``. It is computed if omitted.
    """
    key_counts = (
        left.groupBy(*keys).agg(count("*").alias("_size"))
        if key_counts is None
        else key_counts
    )
    *counted_keys, count_col = key_counts.columns
    skewed_counts = key_counts.where(col(count_col) > rows_per_task(left)).orderBy(
        desc(count_col)
    )
    n_buckets = ceil(col(count_col) / rows_per_task(left)).cast("int")
    hot_keys, n_hot_keys = materialize_head(
        skewed_counts.select(*counted_keys, n_buckets.alias(_SHARES)), _MAX_HOT_KEYS
    )
    if n_hot_keys == 0:
        return join_null_safe(left, right, keys, how)
    left, right = (
        join_null_safe(side, broadcast(hot_keys), counted_keys, "left").fillna(
            {_SHARES: 1}
        )
        for side in (left, right)
    )
    return _join_with_salt_buckets(left, right, keys, how)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size, broadcast only if it is within the broadcast limit."""

    table: DataFrame
    n_rows: int
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize the DataFrame and measure its size in the same pass."""
        observation = Observation()
        row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
        table = materialize(
            df.observe(
                observation, count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
            )
        )
        limit = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        metrics = observation.get
        return cls(table, metrics["rows"], (metrics["bytes"] or 0) <= limit)

    def _part(self, subset_df: DataFrame) -> "Lookup":
        return (
            replace(self, table=subset_df)
            if self.fits_broadcast
            else Lookup.of(subset_df)
        )

    def where(self, condition: Column) -> "Lookup":
        """Filter rows, re-measuring the size only if the full table is too large to broadcast."""
        return self._part(self.table.where(condition))

    def select(self, *columns: Column | str) -> "Lookup":
        """Select columns, re-measuring the size only if the full table is too large to broadcast."""
        return self._part(self.table.select(*columns))

    def attach(
        self, df: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the lookup table to a batch or streaming DataFrame with null-safe equality.

        If it is too large to broadcast, hot keys are salted. Streams salt every key, as hot keys cannot be detected.
        """
        if self.fits_broadcast:
            return join_null_safe(df, broadcast(self.table), keys, how)
        if df.isStreaming:
            df, table = (
                side.withColumn(_SHARES, lit(_STREAMING_SALT_BUCKETS))
                for side in (df, self.table)
            )
            return _join_with_salt_buckets(df, table, keys, how)
        return join_salted(df, self.table, keys, how)


def left_join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join a lookup table with one row per key. Null keys never match, and all input rows are kept."""
    return Lookup.of(lookup_df.where(col(key).isNotNull())).attach(df, [key])


def join_back(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Join group-level columns back to their rows, where there may be nearly as many groups as rows.

    ``groups`` has one row per key, and its ``count_col`` holds the row count used to salt hot keys.
    It is read twice, so it should be materialized.
    """
    return join_salted(df, groups, keys, "left", groups.select(*keys, count_col))


def join_small_left(small_df: DataFrame, large_df: DataFrame, key: str) -> DataFrame:
    """Perform a left join where the left side is usually much smaller than the right.

    Spark cannot broadcast the left side of a left join, and would shuffle all of the right. A semi join prefilters
    the right side, broadcasting the materialized keys if they fit and otherwise shuffling no more than a plain join.
    """
    small_df = materialize(small_df)
    return small_df.join(
        large_df.join(small_df.select(key), key, "left_semi"), key, "left"
    )
