"""Queries on the curated table, which is initialized from the cleaned file and updated with corrections."""

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnan,
    lit,
    when,
)

from roadlake.functions.geo import is_valid_point
from roadlake.functions.text import to_latin1_characters
from roadlake.jobs.curate import CuratedTable
from roadlake.jobs.serve import export_changes
from roadlake.operators.documents import document_changes
from roadlake.operators.frames import union_by_name
from roadlake.operators.merge import curated_reports
from roadlake.operators.records import restore_types
from roadlake.operators.yearly_files import YearlyFiles
from roadlake.plans.common import read_topic_messages
from roadlake.schema import CLEANED_TYPES
from roadlake.sources.tables import read_table
from roadlake.workspace import scratch_path

# Exclusive ``sent_at`` cutoffs for the twice-daily incremental loads. A final load merges the remaining messages.
LOAD_TIMES = (
    datetime(2021, 3, 1, 12, tzinfo=UTC),
    datetime(2021, 3, 2, 0, tzinfo=UTC),
    datetime(2021, 3, 2, 12, tzinfo=UTC),
)
REISSUED_YEARS = (2019, 2020)


def _create_curated_table(spark: SparkSession, data_dir: str) -> CuratedTable:
    table = CuratedTable(spark, scratch_path(spark, "curated"))
    table.load_accidents(read_table(spark, data_dir, "accidents"))
    return table


def upsert_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected accidents from the topic and return the curated table."""
    table = _create_curated_table(spark, data_dir)
    table.merge_messages(read_topic_messages(spark, data_dir))
    return table.read().select(*CLEANED_TYPES, "origin")


def curated_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all incremental loads, then use time travel to compute per-department metrics for each table version."""
    table = _create_curated_table(spark, data_dir)
    for start, end in pairwise([None, *LOAD_TIMES, None]):
        messages = read_topic_messages(spark, data_dir)
        messages = messages.where(col("sent_at") >= start) if start else messages
        table.merge_messages(messages.where(col("sent_at") < end) if end else messages)
    return (
        union_by_name(
            table.read(version).withColumn("version_no", lit(version))
            for version in table.versions()
        )
        .groupBy("version_no", "dep")
        .agg(
            count("*").alias("n_rows"),
            count("sent_at").alias("n_from_messages"),
            count_if(is_valid_point()).alias("n_valid_point"),
            avg(when(is_valid_point(), col("lat"))).alias("centre_lat"),
        )
    )


def replace_reissued_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the reissued years with data from the yearly files and return counts per partition."""
    table = _create_curated_table(spark, data_dir)
    lines = read_table(spark, data_dir, "yearly_lines")
    latin1_lines = lines.withColumn("line_text", to_latin1_characters(col("line_text")))
    cleaned_df, _ = YearlyFiles.from_numbered_lines(latin1_lines).clean()
    table.replace_years(restore_types(cleaned_df), REISSUED_YEARS)
    return (
        table.read()
        .groupBy("an", "dep")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("num_acc").alias("n_accidents"),
            F.min("num_acc").alias("first_num_acc"),
            count_if(col("lat").isNotNull() & ~isnan("lat")).alias("n_with_lat"),
        )
    )


def reindex_changed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the minimal set of actions needed to update the search index after merging the topic."""
    reports = curated_reports(read_topic_messages(spark, data_dir))
    changes = document_changes(read_table(spark, data_dir, "accidents"), reports)
    return export_changes(changes, scratch_path(spark, "reindex"))
