"""Kafka-backed topics with the same interface as file-backed topics.

Requires Spark's ``spark-sql-kafka-0-10`` package. The conversions between Kafka rows and topic
records are tested; reading from and writing to a broker are not.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, struct

from tallyrail.model import TOPICS
from tallyrail.plans.hot_keys import get_shuffle_partitions
from tallyrail.sources.topics import STEP_BYTES_PER_PARTITION

# Record ids pack the offset (high bits) and partition (low bits), so they increase per partition.
_MAX_PARTITIONS = 2**16
_HEADERS = ("origin_id", "addressee")

# Typical record size. The Kafka source limits micro-batches by record count rather than bytes.
_RECORD_BYTES = 500


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return get(matches, 0)["value"].cast("string")

    return df.select(
        (col("offset") * _MAX_PARTITIONS + col("partition")).alias("record_id"),
        "topic",
        col("partition").alias("partition_no"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("appended_at"),
        get_header("origin_id").try_cast("bigint").alias("origin_id"),
        get_header("addressee").alias("addressee"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink.

    Brokers order records by arrival, so all records for a key must be sent by the same task.
    """
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _HEADERS
        if name in messages.columns
    ]
    sorted_df = messages.repartition("topic", "record_key").sortWithinPartitions(
        "origin_id"
    )
    return sorted_df.select(
        "topic",
        col("record_key").alias("key"),
        col("payload").alias("value"),
        array(*headers).alias("headers"),
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on the Kafka cluster with the given bootstrap ``servers``."""

    spark: SparkSession
    servers: str

    def read(self, topic: str | None = None) -> DataFrame:
        """Read the records of one topic, or of all topics if none is given."""
        return from_kafka(
            self.spark.read.format("kafka").options(**self._source(topic)).load()
        )

    def stream(self, topic: str, step_bytes: int | None = None) -> DataFrame:
        """Stream a topic from the earliest offsets in micro-batches of about ``step_bytes``."""
        step_bytes = step_bytes or STEP_BYTES_PER_PARTITION * get_shuffle_partitions(
            self.spark
        )
        reader = self.spark.readStream.format("kafka").options(**self._source(topic))
        return from_kafka(
            reader.load(maxOffsetsPerTrigger=step_bytes // _RECORD_BYTES + 1)
        )

    def publish(
        self, messages: DataFrame, appended_at: Column, skip_sent: bool = False
    ) -> None:
        """Publish messages at least once. Kafka assigns timestamps and consumers deduplicate."""
        writer = to_kafka(messages).write.format("kafka").mode("append")
        writer.option("kafka.bootstrap.servers", self.servers).save()

    def _source(self, topic: str | None) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic or ",".join(TOPICS),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
