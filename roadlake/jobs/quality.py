"""Data quality jobs: profiling, validation, summaries and sampling."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from roadlake.jobs.checks import require_equal_counts
from roadlake.operators.frames import (
    split_by_validity,
    stringify,
    with_column_no_pushdown,
)
from roadlake.operators.histograms import histogram
from roadlake.operators.profile import describe, preview
from roadlake.operators.records import broken_rules, with_hour
from roadlake.operators.sampling import sample_by_key
from roadlake.operators.sketches import distinct_sketches, roll_up_sketches
from roadlake.schema import KEY_COLUMNS, PARTITION_COLUMNS
from roadlake.sources import files
from roadlake.sources.delimited import read_cleaned
from roadlake.sources.editions import OutputKind, new_edition
from roadlake.sources.zones import replace_table
from roadlake.workspace import materialize

log = logging.getLogger(__name__)


def explore(
    spark: SparkSession,
    source: DataFrame | str,
    report: str,
    key_columns: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Profile the cleaned file, save a report, and return the column statistics.

    ``report.json`` also contains the shape, five sample rows, hourly accident counts and any missing key columns.
    """
    df = read_cleaned(spark, source)
    missing_columns = [name for name in key_columns if name not in df.columns]
    if missing_columns:
        log.warning(
            "the input lacks the key columns %s, which are skipped",
            ", ".join(missing_columns),
        )
    present_columns = [name for name in key_columns if name not in missing_columns]
    stats_df = materialize(describe(df, present_columns))
    hourly_counts = (
        histogram(with_hour(df), "hour").collect() if "hrmn" in df.columns else []
    )
    column_stats = [row.asDict() for row in stats_df.collect()]
    summary = {
        "n_rows": column_stats[0]["n_rows"],
        "columns": df.columns,
        "absent_key_columns": missing_columns,
        "statistics": column_stats,
        "sample_rows": [
            row.asDict() for row in stringify(preview(df, df.columns[0])).collect()
        ],
        "accidents_per_hour": dict(sorted(hourly_counts)),
    }
    with new_edition(spark, report, OutputKind.REPORT) as folder:
        files.create_json(spark, f"{folder}/report.json", summary)
    return stats_df


def validate(df: DataFrame, passed_path: str, quarantine_path: str) -> DataFrame:
    """Write rows within their documented ranges; quarantine and return invalid rows with their ``broken_rules``."""
    checked_df = with_column_no_pushdown(
        df, "broken_rules", broken_rules(with_severity="grav" in df.columns)
    )
    valid_df, invalid_df = split_by_validity(checked_df, size("broken_rules") == 0)
    n_passed = replace_table(valid_df.drop("broken_rules"), passed_path).count()
    quarantined_df = replace_table(invalid_df, quarantine_path)
    n_failed = quarantined_df.count()
    require_equal_counts(n_input=df.count(), n_passed_and_failed=n_passed + n_failed)
    log.info("%d rows passed and %d failed", n_passed, n_failed)
    return quarantined_df


def summarize_distinct(typed_df: DataFrame, folder: str) -> DataFrame:
    """Save cardinality sketches per year and department, and return approximate distinct accidents and addresses."""
    sketches = distinct_sketches(
        typed_df,
        PARTITION_COLUMNS,
        {"num_acc": "approx_accidents", "adr": "approx_addresses"},
    )
    return roll_up_sketches(replace_table(sketches, folder), PARTITION_COLUMNS)


def save_sample(
    df: DataFrame, folder: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Save and return a deterministic sample of the accidents."""
    return replace_table(sample_by_key(df, "num_acc", fraction, seed), folder)
