"""Streaming metrics for the topic and the raw zone.

All metrics are built from sums, minima and maxima, so Spark can partially aggregate them before the shuffle
and the results do not depend on batch boundaries or order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    octet_length,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from roadlake.functions.geo import is_valid_point
from roadlake.operators.fill_values import department_statistics, zone_sums
from roadlake.operators.messages import decode_normalized_messages, parse_messages
from roadlake.operators.records import restore_types, with_hour
from roadlake.schema import RAW_TYPES
from roadlake.sources.editions import current_edition_path, edition_id
from roadlake.sources.topics import Topic
from roadlake.sources.zones import stream_parquet
from roadlake.streaming.sinks import KeyedStore, drain_stream, keep_aggregate

_SECOND_US = 1_000_000
_MINUTE_US = 60 * _SECOND_US
_DAY_US = 24 * 60 * _MINUTE_US


def _start_of_period(time: str, period_us: int) -> Column:
    return unix_micros(time) - pmod(unix_micros(time), lit(period_us))


def throughput(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Count messages, bytes, unreadable payloads and records missing coordinates per minute of send time."""
    messages = restore_types(parse_messages(topic.stream(spark), ["lat", "lon"]))
    minute_counts = messages.groupBy(
        timestamp_micros(_start_of_period("sent_at", _MINUTE_US)).alias("window_start")
    ).agg(
        count("*").alias("n_messages"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("n_bytes"),
        count_if(~col("is_readable")).alias("n_unreadable"),
        count_if(
            col("is_readable") & (col("lat").isNull() | col("lon").isNull())
        ).alias("n_no_point"),
    )
    return keep_aggregate(minute_counts, ["window_start"], folder)


def _merge_close_spans(
    spans: DataFrame, group_keys: Sequence[str], gap_us: int
) -> DataFrame:
    """Merge consecutive disjoint spans within each group when they are at most ``gap_us`` apart."""
    window_spec = Window.partitionBy(*group_keys).orderBy("first_sent")
    idle_us = unix_micros("first_sent") - lag(unix_micros("last_sent")).over(
        window_spec
    )
    return (
        spans.withColumn("follows_pause", idle_us > gap_us)
        .withColumn("session", count_if("follows_pause").over(window_spec))
        .groupBy(*group_keys, "session")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("n_messages").alias("n_messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        .drop("session")
    )


def load_sessions(
    spark: SparkSession, topic: Topic, folder: str, idle_seconds: int = 5
) -> DataFrame:
    """Sessionize the messages of each topic partition. A gap longer than ``idle_seconds`` ends a session.

    A session window would shuffle a whole topic partition to one task. Instead, the state holds time buckets
    of ``idle_seconds``, which are too short to contain a session gap, and the buckets are merged afterwards.
    A late message only updates its bucket, which may merge two sessions.
    """
    gap_us = idle_seconds * _SECOND_US
    buckets = (
        topic.stream(spark)
        .groupBy("topic_partition", _start_of_period("sent_at", gap_us).alias("slot"))
        .agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            count("*").alias("n_messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    stored_buckets = keep_aggregate(buckets, ["topic_partition", "slot"], folder)
    keys = ["topic_partition", "day"]
    day = col("day")
    daily_sessions = _merge_close_spans(
        stored_buckets.withColumn("day", _start_of_period("first_sent", _DAY_US)),
        keys,
        gap_us,
    )
    # Only sessions adjacent to midnight (at most two per day) need to be merged across days.
    is_interior = (unix_micros("first_sent") > day + gap_us) & (
        unix_micros("last_sent") < day + _DAY_US - gap_us
    )
    return _merge_close_spans(
        daily_sessions.withColumn("day", when(is_interior, day)), keys, gap_us
    ).drop("day")


def dashboard_counts(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Count readable messages and valid points per department and hour, and compute the points' centroid."""
    counts = (
        with_hour(
            decode_normalized_messages(
                topic.stream(spark), ["dep", "hrmn", "lat", "lon"]
            )
        )
        .groupBy("dep", "hour")
        .agg(
            count("*").alias("n_messages"),
            count_if(is_valid_point()).alias("n_valid_point"),
            *[
                avg(when(is_valid_point(), col(axis))).alias(f"centre_{axis}")
                for axis in ("lat", "lon")
            ],
        )
    )
    return keep_aggregate(counts, ["dep", "hour"], folder, state_grows=False)


def update_imputation_statistics(
    spark: SparkSession, raw: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Incrementally update and return a raw zone's ``department_statistics``, reading only new files.

    Reloading a zone rewrites existing rows to new files, so each edition is aggregated from scratch.
    """
    folder = f"{folder}/of-edition-{edition_id(spark, raw)}"
    sums = zone_sums(
        restore_types(
            stream_parquet(
                spark, current_edition_path(spark, raw), RAW_TYPES, files_per_batch
            )
        )
    )
    store = KeyedStore(
        spark, f"{folder}/rows", dict(department_statistics(sums).dtypes), ["dep"]
    )

    def upsert_statistics(all_sums: DataFrame, batch_id: int) -> None:
        store.upsert(department_statistics(all_sums), batch_id)

    # Use complete output: finding the most frequent zone needs all counts, including those a batch did not change.
    drain_stream(
        sums.writeStream.outputMode("complete").foreachBatch(upsert_statistics),
        f"{folder}/checkpoint",
    )
    return store.read()
