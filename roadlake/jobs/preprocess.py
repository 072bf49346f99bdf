"""Build the processed zone from the raw zone, and save statistics for downstream jobs."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadlake.jobs.checks import require_equal_counts
from roadlake.operators.encode import (
    Vocabulary,
    build_category_index,
    one_hot_encode,
    collect_vocabulary,
)
from roadlake.operators.fill_values import (
    CONSTANT_FILLS,
    FillValues,
    zone_sums_and_categories,
)
from roadlake.operators.records import restore_types, with_hour
from roadlake.schema import ONE_HOT_FIELDS, PARTITION_COLUMNS, PROCESSED_TYPES
from roadlake.sources.editions import OutputKind, current_edition_path
from roadlake.sources.zones import (
    read_raw_zone,
    replace_table,
    replacement_edition,
    write_partitioned,
)

log = logging.getLogger(__name__)

INDEXED_FIELDS = (*ONE_HOT_FIELDS, "dep", "gps", "com")


class PreprocessReport(NamedTuple):
    """Counts of rows read from the raw zone and written to the processed zone."""

    n_loaded: int
    n_written: int


def with_features(filled: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Convert imputed records to the processed schema, adding year and hour and one-hot encoding five columns."""
    return (
        one_hot_encode(with_hour(filled), vocabulary)
        .withColumn("year", filled["an"])
        .select(*PROCESSED_TYPES)
    )


def build_processed_zone(
    spark: SparkSession,
    raw: str,
    processed: str,
    constants: Mapping[str, str] = CONSTANT_FILLS,
) -> PreprocessReport:
    """Rebuild the processed zone by casting, imputing and encoding the raw zone's records.

    The first scan computes all statistics; the second writes the rows with a single shuffle.
    """
    typed_df = restore_types(read_raw_zone(spark, raw))
    sums, categories = zone_sums_and_categories(typed_df, ONE_HOT_FIELDS)
    fill_values = FillValues.from_sums(sums)
    filled = fill_values.apply(typed_df, constants=constants)
    add_features = partial(
        with_features, vocabulary=collect_vocabulary(categories, ONE_HOT_FIELDS)
    )
    with replacement_edition(typed_df, processed, OutputKind.PROCESSED_ZONE) as folder:
        n_written = write_partitioned(
            filled, folder, PARTITION_COLUMNS, widen=add_features
        )
        report = PreprocessReport(fill_values.n_rows, n_written)
        require_equal_counts(**report._asdict())
    log.info("%s", report)
    return report


def save_fill_values(spark: SparkSession, raw: str, folder: str) -> DataFrame:
    """Compute imputation values from the raw zone, save them, and return a summary report."""
    fill_values = FillValues.learn(restore_types(read_raw_zone(spark, raw)))
    fill_values.save(folder)
    return fill_values.report()


def save_category_index(
    accidents_df: DataFrame, folder: str, columns: Sequence[str] = INDEXED_FIELDS
) -> DataFrame:
    """Fit and save an index for each categorical column, and return the saved table."""
    return replace_table(build_category_index(accidents_df, columns), folder)


def load_vocabulary(
    spark: SparkSession, folder: str, columns: Sequence[str] = ONE_HOT_FIELDS
) -> Vocabulary:
    """Load the one-hot encoding vocabulary from an index written by ``save_category_index``."""
    return collect_vocabulary(
        spark.read.parquet(current_edition_path(spark, folder)), columns
    )
