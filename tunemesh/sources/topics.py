"""Message topics backed by Kafka or by a directory of Parquet files.

Both backends accept rows with `msg_key` and `msg_value` and return them with broker metadata columns.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from tunemesh.operators.ordering import ROW_BITS
from tunemesh.schemas import MESSAGE_SCHEMA
from tunemesh.sources.filesystem import escape_glob
from tunemesh.sources.stored import StoredTable

FEATURE_TOPIC = "track_features"
AUDIO_TOPIC = "audio_files"
RECOMMENDATION_TOPIC = "recommendations"
# Maximum time a producer may block waiting for the broker.
MAX_BLOCK_MS = 120_000
KAFKA_PREFIX = "kafka://"


class FolderTopic:
    """A topic backed by a table. Each write task maps to one topic partition, so publishing needs no shuffle."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.name = name
        self.table = StoredTable(
            spark, f"{folder}/{name}", f"{MESSAGE_SCHEMA}, msg_key binary"
        )

    def publish(self, messages: DataFrame) -> None:
        """Atomically append messages after those already published. Offsets increase but are not contiguous."""
        batch_id = self.table.next_batch()
        records = messages.select(
            (
                monotonically_increasing_id() % (1 << ROW_BITS) + (batch_id << ROW_BITS)
            ).alias("msg_offset"),
            spark_partition_id().alias("msg_partition"),
            lit(self.name).alias("topic"),
            convert_timezone(None, lit("UTC"), localtimestamp()).alias("appended_at"),
            "msg_value",
            "msg_key",
        )
        self.table.append(records, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def stream(self, **options) -> DataFrame:
        reader = self.table.spark.readStream.schema(self.table.schema).options(
            **options
        )
        return reader.parquet(f"{escape_glob(self.table.folder.path)}/batch=*")


@dataclass
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Delivery is at-least-once: a retried task resends its messages with the same keys.
    `settings` holds Kafka client properties, such as `group.id`, `max.request.size` or `sasl.mechanism`.
    """

    spark: SparkSession
    servers: str
    name: str
    settings: dict[str, str] = field(default_factory=dict, repr=False)

    def _client_options(self) -> dict[str, str]:
        return {
            f"kafka.{name}": value
            for name, value in (
                {"bootstrap.servers": self.servers} | self.settings
            ).items()
        }

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.save(
            format="kafka", mode="append", topic=self.name, **self._client_options()
        )

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self, **options) -> DataFrame:
        return self._load(self.spark.readStream, **options)

    def _load(self, reader, **options) -> DataFrame:
        options |= self._client_options() | {
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return from_kafka_records(reader.load(format="kafka", **options))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message table schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        "topic",
        convert_timezone(
            None, lit("UTC"), col("timestamp").cast("timestamp_ntz")
        ).alias("appended_at"),
        col("value").alias("msg_value"),
        col("key").alias("msg_key"),
    )


def open_topic(
    spark: SparkSession, broker: str, name: str, options: Iterable[str] = ()
) -> FolderTopic | KafkaTopic:
    """Open a topic on `broker`, which is either `kafka://host:port[,host:port]` or a directory.

    `options` are Kafka client properties given as `name=value`. If a name repeats, its last value is used.
    """
    pairs = [option.split("=", 1) for option in options]
    if any(len(pair) != 2 for pair in pairs):
        raise ValueError("broker options must be given as name=value")
    if str(broker).startswith(KAFKA_PREFIX):
        return KafkaTopic(spark, broker.removeprefix(KAFKA_PREFIX), name, dict(pairs))
    return FolderTopic(spark, broker, name)
