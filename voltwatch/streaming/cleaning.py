"""Streaming frame cleaning with the last accepted frame as keyed state.

Messages are decoded, grouped by vehicle and folded with
``applyInPandasWithState``: the state is one small JSON document per
vehicle (the last accepted, repaired frame), kept in the checkpointed state
store, so restarts resume where they stopped.  Within a micro-batch a
vehicle's frames are folded in time order.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from voltwatch.operators.cleaning import CLEAN_SCHEMA, FOLD_COLUMNS, fold_group
from voltwatch.operators.frames import with_routing
from voltwatch.session import run_folder, ship_with_tasks
from voltwatch.sources.decode import decode_frames
from voltwatch.streaming.sources import MESSAGE_KEY, message_id, message_stream, table_glob

STATE = "state string"


def _fold(key, batches, state):
    prev = state.get[0] if state.exists else None
    pdf = pd.concat(list(batches), ignore_index=True)
    cleaned, last = fold_group(pdf, prev)
    if last is not None:
        state.update((json.dumps(last),))
    cols = [c.split()[0] for c in CLEAN_SCHEMA.split(", ")]
    yield pd.DataFrame(cleaned, columns=cols)


def cleaned_stream(messages: DataFrame) -> DataFrame:
    """The cleaned frames of a raw message stream."""
    ship_with_tasks()
    frames = with_routing(decode_frames(messages, MESSAGE_KEY).withColumn("seq", message_id()))
    frames = frames.where(F.col("vin").isNotNull() & F.col("ctime").isNotNull()).select(*FOLD_COLUMNS)
    return frames.groupBy("vin").applyInPandasWithState(
        _fold, CLEAN_SCHEMA, STATE, "append", GroupStateTimeout.NoTimeout)


def clean_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs streaming cleaning over the message table until drained and
    returns the cleaned frames it wrote."""
    out = run_folder(spark, "clean-stream")
    messages = message_stream(spark, table_glob(tables_dir, "frame_payloads"))
    query = (cleaned_stream(messages).writeStream.format("parquet")
             .option("checkpointLocation", f"{out}/checkpoint").option("path", f"{out}/frames")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{out}/frames")
