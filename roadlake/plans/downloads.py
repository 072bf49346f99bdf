"""Queries on the yearly CSV files, whose lines are stored in the ``yearly_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from roadlake.jobs.consolidate import combine_files, consolidate_files, quarantine_lines
from roadlake.operators.yearly_files import YearlyFiles
from roadlake.schema import FIELDS, SOURCE_NAMES
from roadlake.sources.delimited import (
    read_cleaned,
    read_delimited,
    write_delimited,
    write_line_files,
)
from roadlake.sources.tables import read_table
from roadlake.workspace import scratch_path


def _read_yearly_files(spark: SparkSession, data_dir: str) -> YearlyFiles:
    return YearlyFiles.from_numbered_lines(read_table(spark, data_dir, "yearly_lines"))


def _create_download_folder(spark: SparkSession, data_dir: str) -> str:
    download_dir = scratch_path(spark, "downloads")
    write_line_files(read_table(spark, data_dir, "yearly_lines"), download_dir)
    return download_dir


def consolidate_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate yearly files with different delimiters and schemas into one cleaned 16-column CSV."""
    out_dir = scratch_path(spark, "consolidated")
    consolidate_files(
        spark,
        _create_download_folder(spark, data_dir),
        f"{out_dir}/cleaned.csv",
        f"{out_dir}/quarantine",
    )
    return read_delimited(
        spark, f"{out_dir}/cleaned.csv", FIELDS, lineSep="\n", multiLine=False
    )


def combine_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yearly files, keeping all columns, and report completeness per column."""
    return combine_files(
        spark, _create_download_folder(spark, data_dir), scratch_path(spark, "combined")
    )


def detect_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's delimiter, missing and extra columns, and malformed lines for review before loading."""
    return _read_yearly_files(spark, data_dir).layout_report()


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines rejected during cleaning, with their position, rejection reason and raw text."""
    _, rejected_df = _read_yearly_files(spark, data_dir).clean()
    return quarantine_lines(rejected_df, scratch_path(spark, "quarantine"))


def repair_split_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover accident records from lines with an unquoted delimiter in the address."""
    return _read_yearly_files(spark, data_dir).repair_split_addresses()


def conform_columns_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all well-formed lines to the schema, mapping by position when the header has too many columns."""
    return _read_yearly_files(spark, data_dir).conform_columns()


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accidents to a Latin-1 CSV and read them back as typed records."""
    path = f"{scratch_path(spark, 'cleaned')}.csv"
    write_delimited(
        read_table(spark, data_dir, "accidents").withColumnsRenamed(SOURCE_NAMES), path
    )
    return read_cleaned(spark, path)
