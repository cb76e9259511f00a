"""Decoding of the raw message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltwatch.sources.decode import decode_frames, rejected_messages
from voltwatch.sources.tables import frame_payloads


def frame_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded frames of every JSON-object message (selected fields shown)."""
    frames = decode_frames(frame_payloads(spark, tables_dir))
    return frames.select("msg_offset", "vin", "vehiclefactory", "ctime", "soc", "current",
                         "batterymaxvoltage", "cellvoltages", "probetemperatures", "sochigh")


def frame_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages set aside by the decoder, with offset and reason."""
    return rejected_messages(frame_payloads(spark, tables_dir))
