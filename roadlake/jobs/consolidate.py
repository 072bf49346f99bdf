"""Consolidate the downloaded yearly files into a single CSV dataset."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from roadlake.operators.frames import empty_frame
from roadlake.operators.groups import group_counts
from roadlake.operators.yearly_files import FILE_PATTERN
from roadlake.schema import SOURCE_NAMES
from roadlake.sources.delimited import (
    read_delimited,
    read_mixed_delimited,
    write_delimited,
)
from roadlake.sources.editions import OutputKind, current_edition_path, new_edition

log = logging.getLogger(__name__)

_COLUMN_REPORT_TYPES = {
    "column_name": "string",
    "n_files": "bigint",
    "n_rows": "bigint",
    "n_filled": "bigint",
}


class ConsolidationReport(NamedTuple):
    """Counts of accepted and rejected data lines."""

    n_kept: int
    n_rejected: int


def quarantine_lines(rejected_df: DataFrame, quarantine: str) -> DataFrame:
    """Write the rejected ``lines`` and their ``counts`` by file and reason, and return the written lines."""
    spark = rejected_df.sparkSession
    reader = rejected_df.sparkSession.read.schema(rejected_df.schema)
    with new_edition(spark, quarantine, OutputKind.QUARANTINED_LINES) as folder:
        rejected_df.write.parquet(f"{folder}/lines")
        group_counts(
            reader.parquet(f"{folder}/lines"), ["file_name", "reason"]
        ).write.json(f"{folder}/counts")
    return reader.parquet(f"{current_edition_path(spark, quarantine)}/lines")


def consolidate_files(
    spark: SparkSession,
    downloads: str,
    cleaned: str,
    quarantine: str,
    pattern: str = FILE_PATTERN,
    mend_addresses: bool = False,
) -> ConsolidationReport:
    """Write the valid lines from all yearly files as one 16-column CSV and quarantine the rest.

    With ``mend_addresses``, lines with too many fields are kept and the extra fields treated as part of the address.
    """
    valid_df, rejected_df = read_mixed_delimited(spark, downloads, pattern).clean(
        mend_addresses
    )
    n_kept = write_delimited(valid_df.withColumnsRenamed(SOURCE_NAMES), cleaned)
    report = ConsolidationReport(
        n_kept, quarantine_lines(rejected_df, quarantine).count()
    )
    log.info("%s", report)
    return report


def combine_files(
    spark: SparkSession, downloads: str, combined: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Write all well-formed lines as one CSV with the union of the files' columns, and return column statistics."""
    yearly_files = read_mixed_delimited(spark, downloads, pattern)
    n_files_by_column = yearly_files.header_names()
    if not n_files_by_column:
        log.warning("no file in %s is named %s", downloads, pattern)
        return empty_frame(spark, _COLUMN_REPORT_TYPES)
    write_delimited(yearly_files.stack(list(n_files_by_column)), combined)

    positional_names = [f"c{position}" for position in range(len(n_files_by_column))]
    combined_df = read_delimited(
        spark, combined, positional_names, lineSep="\n", multiLine=False
    )
    stats = [
        struct(
            lit(name),
            lit(n_files_by_column[name]).cast("long"),
            count("*"),
            count(column),
        )
        for name, column in zip(n_files_by_column, combined_df.columns)
    ]
    return (
        combined_df.agg(array(*stats).alias("columns"))
        .select(inline("columns"))
        .toDF(*_COLUMN_REPORT_TYPES)
    )
