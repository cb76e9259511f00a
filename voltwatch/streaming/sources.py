"""The raw message stream: Kafka in production, a folder of files in tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_KEY = ["topic", "topic_partition", "msg_offset"]
PAYLOAD_SCHEMA = "msg_offset bigint, topic string, topic_partition int, broker_ts timestamp, value string"


def message_stream(spark: SparkSession, path: str | None = None, kafka: dict | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw messages as (msg_offset, topic, topic_partition, broker_ts, value).

    With ``kafka`` options (``kafka.bootstrap.servers``, ``subscribe`` with a
    comma-separated topic list, ``startingOffsets``...) the stream reads the
    brokers; otherwise ``path`` (a folder or glob of Parquet files with the
    payload schema) is read as a file stream, of which a micro-batch takes up
    to ``max_files_per_trigger`` files.  An offset is unique only within its
    topic and partition; see ``message_id``.
    """
    if kafka:
        raw = spark.readStream.format("kafka").options(**kafka).load()
        return raw.select(F.col("offset").alias("msg_offset"), "topic",
                          F.col("partition").alias("topic_partition"),
                          F.col("timestamp").alias("broker_ts"), F.col("value").cast("string"))
    if not path:
        raise ValueError("give a message path or kafka options")
    files = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        files = files.option("maxFilesPerTrigger", max_files_per_trigger)
    return files.parquet(path)


def message_id() -> Column:
    """One number for a message's topic, partition and offset, which together identify it."""
    return F.xxhash64(*MESSAGE_KEY)


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching the table file ``<dir>/<name>.parquet`` for a file stream."""
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"
