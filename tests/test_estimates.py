"""Sketches and samples match the exact results within their stated error bounds."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from roadlake.jobs.quality import summarize_distinct
from roadlake.operators.sampling import sample_by_key
from roadlake.operators.sketches import approx_quartiles, frequent_values
from roadlake.plans import profiling
from roadlake.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.helpers import (
    make_accidents_df,
    assert_same_rows,
    collect_rows,
    shared_data_dir,
)


def test_approx_quartiles_are_input_values_within_rank_error(spark):
    rng = random.Random(8)
    groups = {
        "75": [rng.expovariate(1) for _ in range(30_000)],
        None: [1.0, 1.0, 2.0],
        "01": [5.0],
    }
    rows = [
        {"dep": dep, "lat": lat}
        for dep, values in groups.items()
        for lat in [*values, math.nan, math.inf, None]
    ]
    actual = collect_rows(
        approx_quartiles(
            make_accidents_df(spark, rows).repartition(5), ["lat", "lon"], ["dep"]
        )
    )
    assert len(actual) == len(groups)
    for dep, column, n_values, min_value, *quartiles, max_value in actual:
        values = np.array(groups[dep])
        assert (column, n_values, min_value, max_value) == (
            "lat",
            len(values),
            values.min(),
            values.max(),
        )
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in values
            assert (values < quartile).mean() <= probability + 0.01 and (
                values <= quartile
            ).mean() >= probability - 0.01


def test_distinct_counts_are_within_five_percent_at_every_rollup_level(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        {
            "an": rng.choice([2015, 2016, None]),
            "dep": rng.choice(["75", "75", "01", None]),
            "num_acc": str(rng.randrange(40_000)),
            "adr": rng.choice(
                [None, f"rue {rng.randrange(900)}", f"RUE {rng.randrange(900)} "]
            ),
        }
        for _ in range(60_000)
    ]
    rows.append({"an": 5, "dep": "2A", "num_acc": None, "adr": None})
    groups = defaultdict(list)
    for row in rows:
        for group_key in (
            ("an,dep", row["an"], row["dep"]),
            ("an", row["an"], None),
            ("all", None, None),
        ):
            groups[group_key].append(row)
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(
            summarize_distinct(make_accidents_df(spark, rows), f"{tmp_path}/s")
        )
    }
    assert actual.keys() == groups.keys()
    for group_key, (n_rows, *estimates) in actual.items():
        assert n_rows == len(groups[group_key])
        for column, estimate in zip(("num_acc", "adr"), estimates):
            assert estimate == pytest.approx(
                len({row[column] for row in groups[group_key]} - {None}), rel=0.05
            )


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_size(spark):
    n_total = 400_000
    counts = {"hot": 130_000, "just enough": 400, "in between": 300, "too rare": 199}
    value_expr, start = col("id").cast("string"), 0
    for name, count in counts.items():
        value_expr = when(col("id").between(start, start + count - 1), name).otherwise(
            value_expr
        )
        start += count
    df = spark.range(n_total).repartition(7).select(value_expr.alias("value"))
    actual = {
        name: (estimate, total)
        for name, estimate, total in collect_rows(frequent_values(df, "value", 0.001))
    }
    assert (
        {"hot", "just enough"} <= actual.keys() <= {"hot", "just enough", "in between"}
    )
    for name, (estimate, total) in actual.items():
        assert total == n_total and abs(estimate - counts[name]) <= 0.00025 * n_total


def test_frequent_addresses_ignore_case_surrounding_spaces_and_blanks(spark, tmp_path):
    addresses = [" RUE É ", "rue é", "rue  é", "\true é", "  ", None]
    data_dir = write_tables(
        tmp_path,
        {"accidents": [dict(num_acc=str(i), adr=a) for i, a in enumerate(addresses)]},
    )
    expected = [("rue é", 2, 4), ("rue  é", 1, 4), ("\true é", 1, 4)]
    assert_same_rows(profiling.approx_frequent_addresses(spark, data_dir), expected)
    assert frequent_values(make_accidents_df(spark, [{}]), "adr", 0.001).isEmpty()


def test_sample_preserves_class_year_and_department_proportions(spark):
    data_dir = shared_data_dir("sf0.01")
    accidents_df = read_table(spark, data_dir, "accidents")
    sample_df = profiling.sample_for_prototyping(spark, data_dir)
    assert sample_df.exceptAll(accidents_df).isEmpty()
    for column in ("lum", "an", "dep"):
        sample_counts = Counter(collect_rows(sample_df.select(column)))
        for value, n_rows in Counter(collect_rows(accidents_df.select(column))).items():
            assert abs(sample_counts[value] - 0.1 * n_rows) <= 1 + 1.5 * math.sqrt(
                n_rows
            )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, fraction, seed):
        return set(collect_rows(sample_by_key(df, "id", fraction, seed)))

    df = spark.range(2000)
    assert (
        collect_sample(df, 0.1, 1)
        == collect_sample(df.repartition(5), 0.1, 1)
        != collect_sample(df, 0.1, 2)
    )
    assert (
        set()
        == collect_sample(df, 0, 1)
        < collect_sample(df, 0.1, 1)
        < collect_sample(df, 0.3, 1)
    )
    assert len(collect_sample(df, 1, 1)) == 2000
    with pytest.raises(ValueError, match="fraction"):
        sample_by_key(df, "id", 10, 1)
