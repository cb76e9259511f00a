"""Landing of raw messages in the day-partitioned frame table that batch jobs read.

A table folder holds ``commits`` (frames by day, one folder for each attempt at
a micro-batch), ``rejects`` and ``log``.  A micro-batch counts once its entry in
``log`` names the folder of a finished attempt, so readers see all of it or
nothing, and a repeated one changes nothing.  A message that is delivered again
with the same text is the same frame.  It keeps its smallest offset: if that
comes later, the new row is stored with the old one's key in ``replaced``, which
readers leave out.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltwatch.functions.clock import LOCAL_OFFSET_SECONDS
from voltwatch.session import checkpoint_root, run_folder
from voltwatch.sources import sinks
from voltwatch.sources.decode import decode_frames, parse_messages, rejected_messages
from voltwatch.streaming.sources import MESSAGE_KEY, message_id, message_stream, table_glob

#: What identifies a message's text: a vehicle's texts with the same hash and clock are the same.
TEXT = ["vin", "ctime", "text_key"]
PLACE = ["msg_offset", "topic", "topic_partition"]


def local_day(seconds: Column) -> Column:
    """The day of an instant on the fleet's clock, as yyyyMMdd."""
    return F.date_format(F.date_from_unix_date(F.floor((seconds + LOCAL_OFFSET_SECONDS) / 86400).cast("int")), "yyyyMMdd")


def landed(messages: DataFrame) -> DataFrame:
    """Decoded frames of messages with a vin: every frame field, the message key, ``seq`` and the day they belong to.

    That is the day of the frame's clock, or of the message's arrival if the clock is invalid.
    """
    keyed = messages.withColumn("text_key", F.xxhash64("value"))
    frames = decode_frames(keyed, [*MESSAGE_KEY, "broker_ts", "text_key"]).where(F.col("vin").isNotNull())
    arrival = F.unix_seconds("broker_ts")
    return frames.withColumns({"seq": message_id(), "clocked": F.col("ctime").isNotNull(),
                               "yyyymmdd": local_day(F.coalesce("ctime", arrival))})


def _entries(spark: SparkSession, table: str) -> dict[int, dict]:
    """The log: what each finished micro-batch has written."""
    if not sinks.path_exists(spark, f"{table}/log"):
        return {}
    rows = spark.read.text(f"{table}/log").collect()  # a line for each micro-batch since the last compaction
    entries = {e["epoch"]: e for e in (json.loads(r.value) for r in rows)}
    start = max((e["epoch"] for e in entries.values() if e.get("whole")), default=None)
    return {k: e for k, e in entries.items() if start is None or k >= start}


def read_landed(spark: SparkSession, table: str) -> DataFrame | None:
    """The frames landed so far, each once; None if there are none.  Filters on ``yyyymmdd`` read only those days."""
    entries = _entries(spark, table).values()
    folders = [e["folder"] for e in entries if e["rows"]]
    if not folders:
        return None
    rows = spark.read.option("basePath", f"{table}/commits").option("mergeSchema", "false").parquet(
        *[f"{table}/commits/attempt={f}" for f in folders]).withColumn("yyyymmdd", F.col("yyyymmdd").cast("string"))
    replaced = [f"{table}/replaced/attempt={e['folder']}" for e in entries if e["replaced"]]
    if replaced:
        old = spark.read.parquet(*replaced).select(*PLACE)
        rows = rows.join(old, PLACE, "left_anti")
    return rows.drop("attempt")


def land_batch(batch: DataFrame, epoch: int, table: str) -> int:
    """Land one micro-batch; returns the number of frames written (0 if it is in the log already)."""
    spark = batch.sparkSession
    checkpoint_root(spark)
    if sinks.path_exists(spark, f"{table}/log/{epoch:012d}"):
        return 0
    folder = f"{epoch:012d}-{uuid.uuid4().hex[:12]}"
    no_vin = parse_messages(batch).where("_reject is null and _raw.vin is null").select(*MESSAGE_KEY, F.lit("no vin").alias("reason"), "value")
    rejected_messages(batch, MESSAGE_KEY).unionByName(no_vin).write.parquet(f"{table}/rejects/attempt={folder}")
    first = F.row_number().over(Window.partitionBy(*TEXT).orderBy(*PLACE))
    fresh = landed(batch).withColumn("_nth", first).where("_nth = 1").drop("_nth").checkpoint(eager=True)
    known = read_landed(spark, table)
    old = None
    if known is not None:
        # A text has the same clock each time, so only the days of this batch can hold it; without a clock, any day can.
        days = [r[0] for r in fresh.where("clocked").select("yyyymmdd").distinct().collect()]
        known = known.where((F.col("clocked") & F.col("yyyymmdd").isin(days)) | ~F.col("clocked")).select(
            *TEXT, F.struct(*PLACE).alias("_known"))
        same = [fresh[c].eqNullSafe(known[c]) for c in TEXT]
        met = fresh.join(known, same, "left").select(*[fresh[c] for c in fresh.columns], "_known").checkpoint(eager=True)
        old = met.where(F.col("_known") > F.struct(*PLACE)).select("_known.*")
        fresh = met.where(F.col("_known").isNull() | (F.col("_known") > F.struct(*PLACE))).drop("_known")
    n_old = old.count() if old is not None else 0
    if n_old:
        old.write.parquet(f"{table}/replaced/attempt={folder}")
    count = fresh.count()
    if count:
        fresh.repartition("yyyymmdd", F.pmod(F.xxhash64("vin"), F.lit(8))).write.partitionBy("clocked", "yyyymmdd").parquet(
            f"{table}/commits/attempt={folder}")
    sinks.write_once(spark, f"{table}/log/{epoch:012d}", json.dumps(
        {"epoch": epoch, "folder": folder, "rows": count, "replaced": n_old}))
    return count


def compact(spark: SparkSession, table: str) -> None:
    """Write all frames landed so far as one commit, which replaces those before it; run it while no batch is landing."""
    entries, rows = _entries(spark, table), read_landed(spark, table)
    if rows is None:
        return
    last = max(entries)
    folder = f"{last:012d}-whole-{uuid.uuid4().hex[:12]}"
    rows.repartition("yyyymmdd", F.pmod(F.xxhash64("vin"), F.lit(8))).write.partitionBy("clocked", "yyyymmdd").parquet(
        f"{table}/commits/attempt={folder}")
    sinks.write_once(spark, f"{table}/log/{last:012d}-whole", json.dumps(
        {"epoch": last, "folder": folder, "rows": 1, "replaced": 0, "whole": True}))


def start_ingest(messages: DataFrame, table: str, trigger: dict | None = None):
    """Start landing a message stream in ``table``; ``trigger`` defaults to one-minute batches."""
    writer = messages.writeStream.option("checkpointLocation", f"{table}/checkpoint")
    return writer.foreachBatch(lambda batch, epoch: land_batch(batch, epoch, table)).trigger(
        **(trigger or {"processingTime": "1 minute"})).start()


def frame_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when each frame of the stored messages lands: offset, vehicle, maker, clock and day."""
    table = f"{run_folder(spark, 'ingest')}/frames"
    start_ingest(message_stream(spark, table_glob(tables_dir, "frame_payloads")), table, {"availableNow": True}).awaitTermination()
    rows = read_landed(spark, table)
    if rows is None:
        rows = landed(spark.read.parquet(f"{tables_dir}/frame_payloads.parquet").limit(0))
    return rows.select("msg_offset", "vin", "vehiclefactory", "ctime", "yyyymmdd")
