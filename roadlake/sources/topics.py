"""Message topics backed by Kafka or by a folder. Both expose the same schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, spark_partition_id

from roadlake.operators.frames import row_index_in_partition, repartition_if_small
from roadlake.schema import MESSAGE_TYPES, ddl
from roadlake.session import bind_to_session, clone_session
from roadlake.sources import files
from roadlake.sources.zones import stream_parquet
from roadlake.workspace import observe_row_count

# Decoding is far more expensive than reading, so use small row groups to spread it across more tasks.
_ROW_GROUP_BYTES = 2 << 20
# Keep input splits small: decoded messages are several times their stored size and stay in memory during a shuffle.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed message log, for replays and for running without a broker."""

    path: str
    files_per_batch: int = 10_000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return spark.read.schema(ddl(MESSAGE_TYPES)).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest one not covered by the query's checkpoint."""
        messages = stream_parquet(
            clone_session(spark, _SMALL_SPLIT_SETTINGS),
            self.path,
            MESSAGE_TYPES,
            self.files_per_batch,
        )
        return repartition_if_small(bind_to_session(messages, spark), self.read(spark))

    def is_empty(self, spark: SparkSession) -> bool:
        """Return whether the topic has no messages."""
        return not files.exists(spark, self.path) or self.read(spark).isEmpty()

    def send(self, payloads: DataFrame) -> int:
        """Append messages, using one topic partition per Spark task, and return the number sent."""
        spark = payloads.sparkSession
        last_offset = (
            -1
            if self.is_empty(spark)
            else self.read(spark).agg(F.max("msg_offset")).first()[0]
        )
        messages, get_sent_count = observe_row_count(
            payloads.select(
                spark_partition_id().alias("topic_partition"),
                (row_index_in_partition() + last_offset + 1).alias("msg_offset"),
                current_timestamp().alias("sent_at"),
                "payload",
            )
        )
        messages.write.option("parquet.block.size", _ROW_GROUP_BYTES).mode(
            "append"
        ).parquet(self.path)
        return get_sent_count()


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka`` package.

    ``client_options`` are passed through as Kafka client properties, such as ``group.id`` or ``sasl.mechanism``.
    """

    servers: str
    name: str
    messages_per_batch: int = 50_000_000
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _client(self, **defaults: str) -> dict[str, str]:
        options = {"bootstrap.servers": self.servers, **defaults, **self.client_options}
        return {f"kafka.{name}": value for name, value in options.items()}

    def _load(self, reader) -> DataFrame:
        options = self._client() | {
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return from_kafka_records(reader.format("kafka").options(**options).load())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained by the topic."""
        return self._load(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest one not covered by the query's checkpoint."""
        return self._load(
            spark.readStream.option("maxOffsetsPerTrigger", self.messages_per_batch)
        )

    def is_empty(self, spark: SparkSession) -> bool:
        """Return whether the topic has no messages. The topic must exist."""
        return self.read(spark).isEmpty()

    def send(self, payloads: DataFrame) -> int:
        """Send unkeyed messages and return the number sent. An unacknowledged message fails the job."""
        options = self._client(acks="all") | {"topic": self.name}
        messages, get_sent_count = observe_row_count(
            payloads.select(col("payload").alias("value"))
        )
        messages.write.format("kafka").options(**options).save()
        return get_sent_count()


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records.select(
        col("partition").alias("topic_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        col("value").cast("string").alias("payload"),
    )


def open_topic(address: str) -> Topic:
    """Open ``kafka://<servers>/<name>?<client option>=<value>&...`` as a Kafka topic, anything else as a folder."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address)
    return KafkaTopic(
        url.netloc, url.path.strip("/"), client_options=dict(parse_qsl(url.query))
    )
