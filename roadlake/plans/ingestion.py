"""Queries on ingestion from the cleaned file through the topic into the raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    inline,
)

from roadlake.functions.numbers import parse_number
from roadlake.jobs import ingest
from roadlake.operators import audit
from roadlake.operators.messages import decode_json
from roadlake.plans.common import message_topic, read_topic_messages
from roadlake.schema import FIELD_TYPES, FIELDS, SOURCE_NAMES, ddl
from roadlake.sources.editions import OutputKind, new_edition
from roadlake.sources.tables import read_table
from roadlake.sources.topics import FolderTopic
from roadlake.sources.zones import write_partitioned
from roadlake.streaming.landing import RawZoneLoader
from roadlake.workspace import scratch_path


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all accidents to a topic and read back each JSON payload with its parsed fields."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    ingest.publish_accidents(spark, read_table(spark, data_dir, "accidents"), topic)
    message = from_json(
        "payload",
        ddl({SOURCE_NAMES[name]: dtype for name, dtype in FIELD_TYPES.items()}),
    )
    n_null_keys = sum(col(name).isNull().cast("int") for name in FIELDS)
    parsed_df = (
        topic.read(spark)
        .select(inline(array(message)), "payload")
        .toDF(*FIELDS, "payload")
    )
    return parsed_df.select(*FIELDS, n_null_keys.alias("n_null_keys"), "payload")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the parseable messages into a fixed schema with string accident fields."""
    return decode_json(read_topic_messages(spark, data_dir)).drop("payload")


def land_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume and normalize the topic's messages and land them in the raw zone, partitioned by year."""
    loader = RawZoneLoader(spark, message_topic(data_dir), scratch_path(spark, "raw"))
    loader.land()
    return loader.landed()


def reload_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the raw zone with a full reload of the topic and return counts per year."""
    raw_path = scratch_path(spark, "raw")
    existing_df = read_table(spark, data_dir, "raw_zone").select(
        *FIELDS, col("folder_year").alias("year")
    )
    with new_edition(spark, raw_path, OutputKind.RAW_ZONE) as edition_dir:
        write_partitioned(existing_df, edition_dir, ["year"])
    loader = RawZoneLoader(spark, message_topic(data_dir), raw_path)
    loader.reload()
    return (
        loader.landed()
        .groupBy("year")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("num_acc").alias("n_accidents"),
            count_if(col("hrmn") == "0000").alias("n_default_time"),
            count_if(col("com") == "0000").alias("n_default_com"),
        )
    )


def ingest_cleaned_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and land all accidents, then return the raw zone with numeric coordinates."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    raw_path = scratch_path(spark, "raw")
    ingest.ingest(spark, read_table(spark, data_dir, "accidents"), topic, raw_path)
    landed_df = RawZoneLoader(spark, topic, raw_path).landed().select(*FIELDS, "year")
    return landed_df.withColumns(
        {axis: parse_number(col(axis)) for axis in ("lat", "lon")}
    )


def audit_topic_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and late, duplicate and malformed messages per topic partition."""
    return audit.audit_topic_delivery(read_table(spark, data_dir, "topic_messages"))


def audit_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic and report batch row counts, offsets and durations in seconds per topic partition."""
    return ingest.land_and_audit(
        spark, message_topic(data_dir), scratch_path(spark, "raw")
    )


def audit_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's total rows, rows in the wrong partition, and rows passing or failing coordinate checks."""
    return audit.audit_raw_files(read_table(spark, data_dir, "raw_zone"))


def reconcile_topic_with_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each accident as file-only, topic-only, unchanged or changed."""
    accidents = read_table(spark, data_dir, "accidents")
    messages = read_topic_messages(spark, data_dir)
    return audit.reconcile_topic_with_file(accidents, messages)


def repair_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw zone and write each accident to its correct year partition."""
    return ingest.repair_raw_zone(
        spark, read_table(spark, data_dir, "raw_zone"), scratch_path(spark, "repaired")
    )
