"""Skew-aware join and ranking operators return the same rows under either execution strategy."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from roadlake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    left_join_lookup,
    join_back,
    join_salted,
)
from roadlake.operators.profile import describe_numeric
from roadlake.operators.ranking import top_k_rows, with_exclusive_prefix_sum
from tests.helpers import (
    assert_same_rows,
    make_df,
    physical_plan,
    collect_rows,
    with_settings,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return 800 rows in 8 partitions, with a null key in 90% of the rows."""
    return spark.range(0, 800, numPartitions=8).withColumn(
        "key", when(col("id") % 10 == 0, col("id"))
    )


def max_partition_rows(df):
    return max(Counter(collect_rows(df.select(spark_partition_id()))).values())


def test_small_lookup_is_broadcast(skewed):
    joined_df = Lookup.of(skewed.groupBy("key").count()).attach(skewed, ["key"])
    assert "BroadcastHashJoin" in physical_plan(
        joined_df
    ) and "Exchange hashpartitioning" not in physical_plan(joined_df)
    assert Counter(row[-1] for row in collect_rows(joined_df)) == {720: 720, 1: 80}


def test_broadcast_limit_accounts_for_row_width(spark):
    with with_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        wide_lookup = Lookup.of(
            spark.range(3).withColumn("texts", array(repeat(lit("x"), 5000)))
        )
        assert wide_lookup.n_rows == 3 and not wide_lookup.fits_broadcast
        assert (
            wide_lookup.select("id").fits_broadcast
            and wide_lookup.where(col("id") == 1).fits_broadcast
        )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, counts_df: Lookup.of(counts_df).attach(df, ["key"]),
        lambda df, counts_df: join_back(df, counts_df, ["key"], "count"),
    ],
    ids=["lookup", "join_back"],
)
def test_hot_key_is_salted_when_lookup_cannot_be_broadcast(
    spark, skewed, as_if_huge, join
):
    with with_settings(spark, NO_COALESCE_SETTINGS):
        joined_df = join(skewed, skewed.groupBy("key").count()).where(col("count") > 0)
        assert re.search("SortMergeJoin .*_salt", physical_plan(joined_df))
        assert Counter(row[-1] for row in collect_rows(joined_df)) == {720: 720, 1: 80}
        assert max_partition_rows(joined_df) < 400


def test_salted_join_does_not_read_hot_keys_from_files(skewed, as_if_huge):
    joined_df = join_salted(skewed, skewed.groupBy("key").count(), ["key"])
    assert Counter(row[-1] for row in collect_rows(joined_df)) == {720: 720, 1: 80}
    assert "_salt" in physical_plan(joined_df) and not joined_df.inputFiles()


def test_left_join_lookup_does_not_match_null_keys(skewed):
    joined_df = left_join_lookup(skewed, skewed.groupBy("key").count(), "key")
    assert Counter(row[-1] for row in collect_rows(joined_df)) == {None: 720, 1: 80}


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_df = top_k_rows(skewed, [desc("id")], 2, "place", ["key"])
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    assert_same_rows(
        top_df.where(col("key").isNull()), [(799, None, 1), (798, None, 2)]
    )


def test_prefix_sums_accumulate_across_range_partitions(spark, skewed, as_if_huge):
    with with_settings(spark, NO_COALESCE_SETTINGS):
        totals_df = with_exclusive_prefix_sum(
            skewed, ["key"], [desc("id")], col("id"), "before"
        )
        assert max_partition_rows(totals_df.where(col("before") >= 0)) < 400
        null_key_ids = [row_id for row_id in range(800) if row_id % 10]
        expected = [
            (row_id, None, sum(null_key_ids[i + 1 :]))
            for i, row_id in enumerate(null_key_ids)
        ]
        assert_same_rows(
            totals_df, expected + [(row_id, row_id, 0) for row_id in range(0, 800, 10)]
        )


def test_quartiles_are_exact_across_range_partitions(spark, as_if_huge):
    rng = random.Random(4)
    values = [rng.choice([7.0, rng.gauss(0, 9), rng.gauss(0, 9)]) for _ in range(1002)]
    df = make_df(
        spark, {"x": "double"}, [(value,) for value in [*values, None, np.nan, np.inf]]
    )
    with with_settings(spark, NO_COALESCE_SETTINGS):
        actual = collect_rows(describe_numeric(df, ["x"]))
    expected_stats = [
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    ]
    assert_same_rows(actual, [("x", 1002, *map(float, expected_stats))])
