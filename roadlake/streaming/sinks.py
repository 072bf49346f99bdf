"""Idempotent streaming sinks and helpers that run a stream until all available data is processed."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from roadlake.operators.frames import empty_frame
from roadlake.operators.joins import join_null_safe
from roadlake.schema import ddl
from roadlake.session import with_session_defaults
from roadlake.sources import files
from roadlake.workspace import materialize

log = logging.getLogger(__name__)

SNAPSHOT_EVERY = 32
# Each task commits its own files, so a later job cannot commit the pending output of an interrupted one.
TASKS_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

_COMPLETE = "_complete.json"
# Spark's default state store keeps all state on the heap, which is unsuitable for unbounded state.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_writer(stream: DataFrame, state_grows: bool = False) -> DataStreamWriter:
    """Return the stream's writer, using RocksDB if ``state_grows`` and the session configures no state store."""
    return with_session_defaults(
        stream,
        (
            {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB}
            if state_grows
            else {}
        ),
    ).writeStream


def drain_stream(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data available since the checkpoint, then stop. Return immediately if there is none."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    for progress in query.recentProgress:
        log.info(
            "batch %d: %d rows in %d ms",
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
        )


def append_stream(
    stream: DataFrame, folder: str, state_grows: bool = False
) -> DataFrame:
    """Append the stream's available rows to ``<folder>/rows`` exactly once and return all rows stored there."""
    writer = (
        stream_writer(stream, state_grows)
        .format("parquet")
        .option("path", f"{folder}/rows")
    )
    drain_stream(writer, f"{folder}/checkpoint")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/rows")


def write_batch(
    batch_df: DataFrame, folder: str, batch_id: int, keys: Sequence[str]
) -> None:
    """Write a micro-batch directly to ``<folder>/batch=<id>``, then mark it as complete.

    A replay appends only rows whose ``keys`` were not written by an earlier attempt.
    """
    spark = batch_df.sparkSession
    path = f"{folder}/batch={batch_id}"
    if files.exists(spark, f"{path}/{_COMPLETE}"):
        # A replayed batch must still be evaluated, or the streaming state would not advance.
        batch_df.write.format("noop").mode("append").save()
        return
    if files.list_names(spark, path):
        existing_keys = spark.read.schema(batch_df.schema).parquet(path).select(*keys)
        batch_df = materialize(
            join_null_safe(batch_df, existing_keys, keys, "left_anti")
        )
    batch_df.write.options(**TASKS_COMMIT).mode("append").parquet(path)
    files.create_json(spark, f"{path}/{_COMPLETE}", batch_id)


class KeyedStore:
    """A merge-on-read store with one current row per key. Each batch writes only the rows it changes.

    Every ``SNAPSHOT_EVERY`` batches a full snapshot is written instead. Reads start from the latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        types: dict[str, str],
        keys: Sequence[str],
    ):
        self._spark = spark
        self._folder = folder
        self._types = types
        self._keys = keys

    def _changes(self, before: int | None) -> tuple[DataFrame, int]:
        """Return the rows of completed batches from the latest snapshot onwards, and the number of batches."""
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in files.list_names(self._spark, self._folder)
        )
        paths = []
        for batch_id in reversed(batch_ids):
            path = f"{self._folder}/batch={batch_id}"
            if (before is None or batch_id < before) and files.exists(
                self._spark, f"{path}/{_COMPLETE}"
            ):
                paths.append(path)
                if batch_id % SNAPSHOT_EVERY == 0:
                    break
        types = self._types | {"batch": "bigint"}
        if not paths:
            return empty_frame(self._spark, types), 0
        return self._spark.read.schema(ddl(types)).option(
            "basePath", self._folder
        ).parquet(*paths), len(paths)

    def _latest(self, changes: DataFrame) -> DataFrame:
        latest = changes.groupBy(*self._keys).agg(
            max_by(struct(*self._types), "batch").alias("row")
        )
        return latest.select("row.*")

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, using only batches with an ID below ``before`` if it is given."""
        changes, n_batches = self._changes(before)
        return self._latest(changes) if n_batches > 1 else changes.drop("batch")

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch containing one row per changed key. Replaying a batch is idempotent."""
        batch_df = batch_df.select(*self._types)
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            batch_df = self._latest(
                self._changes(batch_id)[0].union(
                    batch_df.withColumn("batch", lit(batch_id))
                )
            )
        write_batch(batch_df, self._folder, batch_id, self._keys)


def keep_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], folder: str, state_grows: bool = True
) -> DataFrame:
    """Upsert each available batch of a streaming aggregation into a ``KeyedStore`` and return the stored rows.

    No watermark is set, so late messages are never dropped.
    """
    store = KeyedStore(
        aggregate_df.sparkSession, f"{folder}/rows", dict(aggregate_df.dtypes), keys
    )
    writer = (
        stream_writer(aggregate_df, state_grows)
        .outputMode("update")
        .foreachBatch(store.upsert)
    )
    drain_stream(writer, f"{folder}/checkpoint")
    return store.read()
