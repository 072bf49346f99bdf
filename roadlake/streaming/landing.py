"""Ingest a topic into the raw zone, routing unreadable messages to a dead-letter folder.

Tasks write each micro-batch directly to its partitions in the zone, and a log entry then marks it as committed.
A batch replayed after a failure skips whatever earlier attempts already wrote, so each message is written
exactly once.
"""

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, lit, pmod, when, xxhash64

from roadlake.functions.text import digest
from roadlake.operators.frames import empty_frame
from roadlake.operators.messages import (
    DEAD_LETTER_TYPES,
    dead_letters,
    decode_json,
    mark_readable,
    parse_messages,
)
from roadlake.operators.records import normalize_records
from roadlake.schema import MESSAGE_ID, MESSAGE_TYPES, RAW_TYPES, ddl
from roadlake.session import with_session_defaults
from roadlake.sources import files
from roadlake.sources.editions import (
    OutputKind,
    adding_to,
    current_edition_path,
    new_edition,
)
from roadlake.sources.topics import Topic
from roadlake.sources.zones import read_partitioned, read_raw_zone, write_partitioned
from roadlake.streaming.sinks import (
    TASKS_COMMIT,
    append_stream,
    drain_stream,
    write_batch,
)
from roadlake.workspace import materialize

log = logging.getLogger(__name__)

_ID_TYPES = {name: MESSAGE_TYPES[name] for name in MESSAGE_ID}
LANDED_TYPES = _ID_TYPES | {"year": "int"} | RAW_TYPES
_PROGRESS = "topic_partition: int, n_readable: bigint, n_unreadable: bigint, first_offset: bigint, last_offset: bigint"
_LOG_TYPES = {
    "batch_id": "bigint",
    "seconds": "double",
    "partitions": f"array<struct<{_PROGRESS}>>",
}
# Store the checkpoint, batch log and dead letters in a hidden folder inside the zone so they stay with its data.
_STATE = "_landing"
# Skip cache compression: a batch is cached only until written, and compressing it takes a third as long as parsing.
_BRIEF_CACHE = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
# Number of salt buckets for partially deduplicating a payload before its remaining copies reach a single task.
_REPEAT_LANES = 64


class BatchReport(NamedTuple):
    """Message counts and processing time for one micro-batch."""

    batch_id: int
    n_readable: int
    n_unreadable: int
    seconds: float


def _get_partition_progress(batch: DataFrame) -> list[dict]:
    """Return the message counts and offset range for each topic partition in a batch."""
    progress_df = batch.groupBy("topic_partition").agg(
        count_if("is_readable").alias("n_readable"),
        count_if(~col("is_readable")).alias("n_unreadable"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    return [row.asDict() for row in progress_df.collect()]


def _route_messages(
    messages: DataFrame, write_readable: Callable[[DataFrame, int], None], folder: str
) -> list[BatchReport]:
    """Route available messages by ``is_readable`` to ``write_readable`` or ``<folder>/unreadable``; log each batch."""
    spark, reports = messages.sparkSession, []

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        log_path = f"{folder}/log/{batch_id}.json"
        start_time = time.perf_counter()
        if files.exists(spark, log_path):
            return
        batch.persist()
        try:
            write_readable(batch.where("is_readable"), batch_id)
            write_batch(
                dead_letters(batch), f"{folder}/unreadable", batch_id, MESSAGE_ID
            )
            partitions = _get_partition_progress(batch)
        finally:
            batch.unpersist()
        seconds = time.perf_counter() - start_time
        files.create_json(
            spark,
            log_path,
            {"batch_id": batch_id, "seconds": seconds, "partitions": partitions},
        )
        counts = (
            sum(partition[name] for partition in partitions)
            for name in ("n_readable", "n_unreadable")
        )
        reports.append(BatchReport(batch_id, *counts, seconds))
        log.info("%s", reports[-1])

    drain_stream(
        with_session_defaults(messages, _BRIEF_CACHE).writeStream.foreachBatch(
            process_batch
        ),
        f"{folder}/checkpoint",
    )
    return reports


def _exclude_landed_rows(df: DataFrame, zone_path: str, batch_id: int) -> DataFrame:
    """Drop rows that an earlier attempt at this batch already wrote to the zone."""
    spark = df.sparkSession
    start_marker = f"{zone_path}/{_STATE}/begun/{batch_id}.json"
    if not files.exists(spark, start_marker):
        files.create_json(spark, start_marker, batch_id)
        return df
    folders = [
        f"{zone_path}/{year}/batch={batch_id}"
        for year in files.list_names(spark, zone_path)
    ]
    landed = spark.read.schema(ddl(_ID_TYPES)).parquet(
        *[folder for folder in folders if files.exists(spark, folder)]
    )
    return materialize(df.join(landed, list(MESSAGE_ID), "left_anti"))


def _read_output(spark: SparkSession, folder: str, types: dict[str, str]) -> DataFrame:
    return (
        read_partitioned(spark, folder, types)
        if files.exists(spark, folder)
        else empty_frame(spark, types)
    )


class RawZoneLoader:
    """Ingests a topic into the raw zone at ``raw``.

    ``rows_per_file`` caps the rows in each file (0 means no limit). ``defaults`` is passed to ``normalize_records``.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        raw: str,
        rows_per_file: int = 0,
        defaults: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._topic = topic
        self._raw = raw
        self._options = TASKS_COMMIT | {"maxRecordsPerFile": rows_per_file}
        self._defaults = defaults

    def _append_by_year(
        self, zone_path: str, readable: DataFrame, batch_id: int
    ) -> None:
        df = _exclude_landed_rows(
            normalize_records(readable, self._defaults).select(*LANDED_TYPES),
            zone_path,
            batch_id,
        )
        df = df.withColumn("batch", lit(batch_id))
        write_partitioned(
            df, zone_path, ["year", "batch"], options=self._options, few_partitions=True
        )

    def _land_in(self, zone_path: str) -> list[BatchReport]:
        parsed = parse_messages(self._topic.stream(self._spark))
        # Keep the payload only for dead letters, which halves a batch's memory usage.
        parsed = parsed.withColumn("payload", when(~col("is_readable"), col("payload")))
        return _route_messages(
            parsed, partial(self._append_by_year, zone_path), f"{zone_path}/{_STATE}"
        )

    def land(self) -> list[BatchReport]:
        """Append all new messages to the zone, partitioned by year, then stop."""
        with adding_to(self._spark, self._raw, OutputKind.RAW_ZONE):
            return self._land_in(current_edition_path(self._spark, self._raw))

    def reload(self) -> list[BatchReport]:
        """Replace the zone with a full reload of the topic. Later ``land`` calls resume from that point."""
        with new_edition(self._spark, self._raw, OutputKind.RAW_ZONE) as zone_path:
            return self._land_in(zone_path)

    def batch_log(self) -> DataFrame:
        """Return counts, offsets and total batch duration per batch and topic partition since the last reload."""
        folder = f"{current_edition_path(self._spark, self._raw)}/{_STATE}/log"
        paths = [folder] if files.exists(self._spark, folder) else []
        entries = self._spark.read.schema(ddl(_LOG_TYPES)).json(paths, multiLine=True)
        return entries.select("batch_id", "seconds", inline("partitions"))

    def landed(self) -> DataFrame:
        """Return the rows in the zone with their source message IDs."""
        stored_types = {
            name: dtype for name, dtype in LANDED_TYPES.items() if name != "year"
        }
        raw_df = read_raw_zone(self._spark, self._raw, stored_types)
        return raw_df.withColumnRenamed("folder_year", "year").select(*LANDED_TYPES)

    def unreadable(self) -> DataFrame:
        """Return the messages dead-lettered since the last reload."""
        zone_path = current_edition_path(self._spark, self._raw)
        return _read_output(
            self._spark, f"{zone_path}/{_STATE}/unreadable", DEAD_LETTER_TYPES
        )


def copy_checkpoint(spark: SparkSession, raw: str, folder: str) -> None:
    """Copy a raw zone's checkpoint to its rewritten copy, so that ingestion resumes there from the same offsets."""
    checkpoint = f"{current_edition_path(spark, raw)}/{_STATE}/checkpoint"
    if files.exists(spark, checkpoint):
        files.copy_folder(spark, checkpoint, f"{folder}/{_STATE}/checkpoint")


def quarantine_messages(
    spark: SparkSession, topic: Topic, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Route new messages, unchanged, to the ``readable`` or ``unreadable`` folder; return both outputs in full."""

    def write_readable(df: DataFrame, batch_id: int) -> None:
        write_batch(
            df.select(*MESSAGE_TYPES), f"{folder}/readable", batch_id, MESSAGE_ID
        )

    _route_messages(mark_readable(topic.stream(spark)), write_readable, folder)
    return (
        _read_output(spark, f"{folder}/readable", MESSAGE_TYPES),
        _read_output(spark, f"{folder}/unreadable", DEAD_LETTER_TYPES),
    )


def drop_repeats(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Deduplicate readable messages by payload, append each first occurrence, and return the full output.

    There is no watermark, so state never expires. It stores digests rather than payloads.
    """
    salt = pmod(xxhash64(*MESSAGE_ID), lit(_REPEAT_LANES))
    deduplicated = (
        topic.stream(spark)
        .where(col("payload").isNotNull())
        .withColumns({"digest": digest(col("payload")), "lane": salt})
        .dropDuplicates(["digest", "lane"])
        .dropDuplicates(["digest"])
    )
    decoded = decode_json(deduplicated, ["num_acc"]).select(
        "payload", "num_acc", "sent_at"
    )
    return append_stream(decoded, folder, state_grows=True)
