"""Input readers and setup helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from roadlake.jobs.preprocess import build_processed_zone
from roadlake.operators.fill_values import FillValues
from roadlake.operators.frames import repartition_if_small
from roadlake.operators.records import restore_types
from roadlake.schema import FIELDS
from roadlake.sources.tables import read_table, table_path
from roadlake.sources.topics import FolderTopic
from roadlake.workspace import scratch_path


def message_topic(data_dir: str) -> FolderTopic:
    """Return a topic backed by the ``topic_messages`` table."""
    return FolderTopic(table_path(data_dir, "topic_messages"))


def read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``topic_messages``, repartitioning small inputs to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "topic_messages"))


def read_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accident fields from the raw zone and cast them to their schema types."""
    return restore_types(read_table(spark, data_dir, "raw_zone").select(*FIELDS))


def read_imputed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and impute the typed raw zone, adding imputation sources and the original ``dep`` as ``unfilled_dep``."""
    typed_df = read_typed_records(spark, data_dir)
    return FillValues.learn(typed_df).apply(
        typed_df.withColumn("unfilled_dep", typed_df["dep"]), with_sources=True
    )


def materialize_processed_zone(spark: SparkSession, data_dir: str) -> str:
    """Build a processed zone from the raw zone and return its path."""
    processed_path = scratch_path(spark, "processed")
    build_processed_zone(spark, table_path(data_dir, "raw_zone"), processed_path)
    return processed_path
