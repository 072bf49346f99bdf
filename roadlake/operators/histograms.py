"""Aggregations for histograms, pie charts and crosstabs.

Each aggregates the accidents first, then adds empty buckets and shares to the much smaller result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    grouping,
    lit,
    map_from_entries,
    map_keys,
    nullif,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from roadlake.functions.clock import prefix_hour
from roadlake.functions.text import null_if_empty
from roadlake.operators.encode import category_counts
from roadlake.operators.frames import union_by_name
from roadlake.operators.groups import group_counts
from roadlake.operators.ranking import top_k_rows
from roadlake.operators.records import (
    accident_date,
    accident_hour,
    has_severity,
    is_fatal,
)
from roadlake.schema import FIRST_YEAR, LAST_YEAR
from roadlake.workspace import materialize


def grouping_label(columns: Sequence[str]) -> Column:
    """Label a cube or rollup row with its grouping columns, or ``all`` for the grand total."""
    label = concat_ws(",", *[when(grouping(name) == 0, name) for name in columns])
    return coalesce(null_if_empty(label), lit("all"))


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)


def _severity_counts() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        count_if(has_severity()).alias("n_labelled"),
        count_if(is_fatal()).alias("n_fatal"),
    ]


def _rate_among_labelled(name: str) -> Column:
    return try_divide(F.sum(name), F.sum("n_labelled"))


def histogram(df: DataFrame, column: str, interval: float = 1) -> DataFrame:
    """Compute ``n_rows`` per non-empty ``bucket``, keyed by its lower bound. Missing values are excluded."""
    non_null_df = df.select(column).dropna()
    return group_counts(
        non_null_df.select((floor(col(column) / interval) * interval).alias("bucket")),
        ["bucket"],
    )


def top_terms(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return each string column's ``k`` most frequent values, their shares, and the other and missing counts."""
    counts = materialize(category_counts(df, columns))
    is_present = col("category").isNotNull()
    totals = counts.groupBy("column_name").agg(
        F.sum(when(is_present, col("n_rows"))).alias("n_present"),
        F.sum("n_rows").alias("n_all"),
    )
    top_df = top_k_rows(
        counts.where(is_present),
        [desc("n_rows"), "category"],
        k,
        "term_rank",
        ["column_name"],
    )
    n_top_rows = F.sum("n_rows").over(Window.partitionBy("column_name"))
    return top_df.join(totals, "column_name").select(
        "column_name",
        "term_rank",
        col("category").alias("term"),
        "n_rows",
        (col("n_rows") / col("n_present")).alias("share"),
        (col("n_present") - n_top_rows).alias("n_other"),
        (col("n_all") - col("n_present")).alias("n_missing"),
    )


def department_year_histogram(
    accidents: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count accidents per department and year, including empty years, with the year-over-year change.

    Accidents outside the year range are counted in an additional row with a null year.
    """
    # Sentinel for the null year, chosen so that it is never the previous year of one in the range.
    sentinel_year = first_year - 2
    bucket = when(col("an").between(first_year, last_year), col("an")).otherwise(
        sentinel_year
    )
    by_department = (
        group_counts(accidents.select("dep", bucket.alias("bucket")), ["dep", "bucket"])
        .groupBy("dep")
        .agg(
            map_from_entries(collect_list(struct("bucket", "n_rows"))).alias("by_year"),
            F.sum("n_rows").alias("n_all"),
        )
    )
    buckets = array_union(
        sequence(lit(first_year), lit(last_year)), map_keys("by_year")
    )
    n_rows = coalesce(try_element_at("by_year", "bucket"), lit(0))
    return by_department.withColumn("bucket", explode(buckets)).select(
        "dep",
        nullif("bucket", lit(sentinel_year)).alias("an"),
        n_rows.alias("n_rows"),
        (n_rows / col("n_all")).alias("share"),
        (n_rows / try_element_at("by_year", col("bucket") - 1) - 1).alias(
            "change_rate"
        ),
    )


def weekday_hour_histogram(accidents: DataFrame) -> DataFrame:
    """Count total and fatal accidents per weekday (Monday is 1) and hour, with a null row for undated ones."""
    hours_per_week = 7 * 24
    slot = coalesce(
        weekday(accident_date()) * 24 + accident_hour(), lit(hours_per_week)
    )
    counts = (
        accidents.select(slot.alias("slot"), "grav")
        .groupBy("slot")
        .agg(*_severity_counts())
    )
    all_slots = accidents.sparkSession.range(
        0, hours_per_week + 1, numPartitions=1
    ).toDF("slot")
    hour_of_week = nullif("slot", lit(hours_per_week))
    return (
        union_by_name([counts, all_slots])
        .groupBy(
            (hour_of_week / 24 + 1).cast("int").alias("week_day"),
            (hour_of_week % 24).cast("int").alias("hour"),
        )
        .agg(
            _sum_or_zero("n_rows"),
            _sum_or_zero("n_fatal"),
            _rate_among_labelled("n_fatal").alias("fatal_share"),
        )
    )


def severity_by_conditions(
    accidents: DataFrame, conditions: Sequence[str]
) -> DataFrame:
    """Compute counts, fatal share and mean severity over a cube of the condition columns."""
    base_counts = accidents.groupBy(*conditions).agg(
        *_severity_counts(), F.sum(when(has_severity(), col("grav"))).alias("sum_grav")
    )
    measures = [
        *[_sum_or_zero(name) for name in ("n_rows", "n_labelled", "n_fatal")],
        _rate_among_labelled("n_fatal").alias("fatal_share"),
        _rate_among_labelled("sum_grav").alias("mean_grav"),
    ]
    cube_df = base_counts.cube(*conditions).agg(
        *measures, grouping_label(conditions).alias("grouped_by")
    )
    return cube_df.select("grouped_by", *cube_df.columns[:-1])


def compare_hour_rules(accidents: DataFrame) -> DataFrame:
    """Count accidents by parsed hour and two-character time prefix, and flag whether the two agree."""
    by_hour = group_counts(accidents, ["hrmn"]).groupBy(
        accident_hour().alias("hour"), prefix_hour(col("hrmn")).alias("prefix_hour")
    )
    return by_hour.agg(_sum_or_zero("n_rows")).withColumn(
        "agree", col("hour").eqNullSafe(col("prefix_hour"))
    )
