"""Maintain the latest search document for each accident from the stream of reports and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from roadlake.functions.geo import is_valid_point
from roadlake.operators.documents import SEARCHED_FIELDS
from roadlake.operators.messages import decode_normalized_messages, get_latest_reports
from roadlake.operators.records import accident_hour
from roadlake.schema import MESSAGE_ORDER
from roadlake.sources.topics import Topic
from roadlake.streaming.sinks import keep_aggregate


def index_documents(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Upsert or delete the document for each accident in a batch, and return all non-deleted documents.

    If an accident's latest message has no valid coordinates, it stays in state as a tombstone, so that an
    older, late-arriving message cannot restore the deleted document.
    """
    fields = ["num_acc", *SEARCHED_FIELDS]
    reports = decode_normalized_messages(topic.stream(spark), fields).select(
        *MESSAGE_ORDER, *fields
    )
    documents = get_latest_reports(reports).select(
        col("num_acc").alias("doc_id"),
        "sent_at",
        *[name for name in SEARCHED_FIELDS if name not in ("lat", "lon")],
        accident_hour().alias("hour"),
        col("lat").alias("location_lat"),
        col("lon").alias("location_lon"),
        coalesce(~is_valid_point(), lit(True)).alias("is_deleted"),
    )
    return (
        keep_aggregate(documents, ["doc_id"], folder)
        .where(~col("is_deleted"))
        .drop("is_deleted")
    )
