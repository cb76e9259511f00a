"""Continuous decoding of the raw message stream.

Each micro-batch writes its decoded frames and its rejects into new folders
named after the batch id and the attempt.  Structured Streaming replays a
batch with the same id after a failure; readers keep one row per topic,
partition and offset, so a restart from the checkpoint neither loses nor duplicates rows,
and nothing already written is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from voltwatch.sources.decode import decode_frames, rejected_messages
from voltwatch.streaming.sources import MESSAGE_KEY


def write_decoded_batch(batch: DataFrame, epoch_id: int, out_dir: str) -> None:
    """Decoded frames and rejects of one micro-batch, by batch id."""
    root = out_dir.rstrip("/")
    attempt = f"epoch={epoch_id}/attempt={uuid.uuid4().hex}"
    decode_frames(batch, MESSAGE_KEY).write.mode("error").parquet(f"{root}/frames/{attempt}")
    rejected_messages(batch, MESSAGE_KEY).write.mode("error").parquet(f"{root}/rejects/{attempt}")


def start_decode_stream(messages: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None):
    """Starts decoding ``messages`` into ``out_dir``; ``trigger`` defaults to
    two-second micro-batches."""
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: write_decoded_batch(df, epoch, out_dir)))
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def read_decoded(spark: SparkSession, out_dir: str) -> DataFrame:
    """All decoded frames written so far, one row per message."""
    return (spark.read.parquet(f"{out_dir.rstrip('/')}/frames").drop("epoch", "attempt")
            .dropDuplicates(MESSAGE_KEY))
