"""Streaming hotspot alerts for geohash cells with multiple distinct accidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    current_timestamp,
    get,
    lit,
    sort_array,
    struct,
)

from roadlake.functions.geo import geohash, is_located
from roadlake.operators.messages import decode_typed_messages
from roadlake.operators.ranking import top_k_rows
from roadlake.sources.topics import Topic
from roadlake.streaming.sinks import KeyedStore, drain_stream, stream_writer

CELL_TYPES = {
    "cell": "string",
    "n_accidents": "bigint",
    "first_sent": "timestamp",
    "alert_at": "timestamp",
    "earliest": "array<struct<sent_at: timestamp, num_acc: string>>",
}


def _compute_cell_updates(
    cells: DataFrame, cell_accidents: DataFrame, threshold: int
) -> DataFrame:
    """Compute the updated state of each cell that has new or changed accidents.

    An accident's ``sent_at`` can only decrease, so a cell's earliest accidents are always among its previous
    earliest accidents and those in the current batch.
    """
    updated_cells = (
        cell_accidents.groupBy("cell")
        .agg(count_if("is_new").alias("n_new"))
        .join(cells, "cell", "left")
        .select(
            "cell",
            (col("n_new") + coalesce("n_accidents", lit(0))).alias("n_accidents"),
            "earliest",
        )
    )
    batch_earliest = (
        top_k_rows(cell_accidents, ["sent_at", "num_acc"], threshold, "place", ["cell"])
        .groupBy("cell")
        .agg(collect_list(struct("sent_at", "num_acc")).alias("fresh"))
    )
    unchanged = F.filter(
        "earliest", lambda entry: ~array_contains("fresh.num_acc", entry["num_acc"])
    )
    earliest = F.slice(
        sort_array(concat("fresh", coalesce(unchanged, array()))), 1, threshold
    )
    timestamps = {
        "first_sent": get("earliest.sent_at", 0),
        "alert_at": get("earliest.sent_at", threshold - 1),
    }
    return (
        updated_cells.join(batch_earliest, "cell")
        .withColumn("earliest", earliest)
        .withColumns(timestamps)
    )


def hotspot_alerts(
    spark: SparkSession, topic: Topic, folder: str, length: int = 6, threshold: int = 5
) -> DataFrame:
    """Return each geohash cell's distinct accident count and when its first and ``threshold``-th were reported.

    Streaming state is keyed by cell and accident, which spreads a hot cell across tasks and keeps each
    cell's row small.
    """
    reports = decode_typed_messages(topic.stream(spark), ["num_acc", "lat", "lon"])
    # In a stream, current_timestamp() is the micro-batch timestamp, so a key is new if it has appeared in only one batch.
    cell_accidents = (
        reports.where(col("num_acc").isNotNull() & is_located())
        .withColumns(
            {
                "cell": geohash(col("lat"), col("lon"), length),
                "batch_time": current_timestamp(),
            }
        )
        .groupBy("cell", "num_acc")
        .agg(
            F.min("sent_at").alias("sent_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    store = KeyedStore(spark, f"{folder}/rows", CELL_TYPES, ["cell"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            store.upsert(
                _compute_cell_updates(store.read(before=batch_id), batch_df, threshold),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    writer = (
        stream_writer(cell_accidents, state_grows=True)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    drain_stream(writer, f"{folder}/checkpoint")
    return store.read().drop("earliest")
