"""Ingest the cleaned file into the raw zone through a topic, and repair the raw zone."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadlake.jobs.checks import require_equal_counts
from roadlake.operators.audit import audit_batch_log
from roadlake.operators.merge import deduplicate_raw_records
from roadlake.operators.messages import encode_json
from roadlake.sources.delimited import read_cleaned
from roadlake.sources.editions import OutputKind
from roadlake.sources.topics import Topic
from roadlake.sources.zones import (
    read_partitioned,
    read_raw_zone,
    replacement_edition,
    write_partitioned,
)
from roadlake.streaming.landing import RawZoneLoader, copy_checkpoint

log = logging.getLogger(__name__)


class IngestReport(NamedTuple):
    """Row counts at each stage after an ingestion run."""

    n_source: int
    n_published: int
    n_landed: int


def publish_accidents(
    spark: SparkSession, source: DataFrame | str, topic: Topic
) -> int:
    """Publish cleaned rows not yet in the topic as JSON messages, and return the number delivered.

    The topic itself tracks what has been sent, so a run interrupted at any point is safe to retry.
    """
    payloads_df = encode_json(read_cleaned(spark, source))
    if not topic.is_empty(spark):
        payloads_df = payloads_df.exceptAll(topic.read(spark).select("payload"))
    n_delivered = topic.send(payloads_df)
    log.info("delivered %d messages to %s", n_delivered, topic)
    return n_delivered


def land_and_check(accidents_df: DataFrame, topic: Topic, raw: str) -> IngestReport:
    """Land the topic in the raw zone and reconcile row counts. The topic must contain only these accidents."""
    spark = accidents_df.sparkSession
    loader = RawZoneLoader(spark, topic, raw)
    loader.land()
    report = IngestReport(
        accidents_df.count(), topic.read(spark).count(), loader.landed().count()
    )
    require_equal_counts(**report._asdict())
    log.info("%s", report)
    return report


def ingest(
    spark: SparkSession, source: DataFrame | str, topic: Topic, raw: str
) -> IngestReport:
    """Publish the cleaned rows to a dedicated topic and land them. An interrupted run is safe to retry."""
    accidents_df = read_cleaned(spark, source)
    publish_accidents(spark, accidents_df, topic)
    return land_and_check(accidents_df, topic, raw)


def land_and_audit(
    spark: SparkSession, topic: Topic, raw: str, rows_per_file: int = 5000
) -> DataFrame:
    """Land new messages and report consumer progress and throughput per partition from the batch log."""
    loader = RawZoneLoader(spark, topic, raw, rows_per_file)
    loader.land()
    return audit_batch_log(loader.batch_log())


def repair_raw_zone(
    spark: SparkSession, raw: DataFrame | str, repaired: str
) -> DataFrame:
    """Deduplicate raw zone records, rewrite them to the correct year partitions, and return the result.

    ``raw`` and ``repaired`` may be the same path: existing files are left intact and a new edition is added.
    """
    deduplicated_df = deduplicate_raw_records(
        read_raw_zone(spark, raw) if isinstance(raw, str) else raw
    )
    with replacement_edition(deduplicated_df, repaired, OutputKind.RAW_ZONE) as folder:
        log.info("kept %d rows", write_partitioned(deduplicated_df, folder, ["year"]))
        if isinstance(raw, str):
            copy_checkpoint(spark, raw, folder)
    return read_partitioned(spark, repaired, dict(deduplicated_df.dtypes))
