"""Live alarms and landed frames against the batch results over the same messages."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from voltwatch.plans import alarms as batch
from voltwatch.streaming import alarms as live
from voltwatch.streaming import ingest
from voltwatch.streaming.history import release
from voltwatch.streaming.sources import PAYLOAD_SCHEMA, message_stream

MIDNIGHT = dt.datetime(2021, 6, 2, tzinfo=dt.timezone(dt.timedelta(hours=8)))


def message(offset, vin, maker, at, arrives=None, **fields):
    """A made-up frame message ``at`` seconds after midnight that arrives one second later, or when told."""
    clock = MIDNIGHT + dt.timedelta(seconds=at)
    arrival = MIDNIGHT + dt.timedelta(seconds=at + 1 if arrives is None else arrives)
    frame = {"vin": vin, "vehicleFactory": maker, "year": clock.year - 2000, "month": clock.month, "day": clock.day, "hours": clock.hour,
             "minutes": clock.minute, "seconds": clock.second, "cellCount": 4, "cellVoltages": [3600, 3610, 3620, 3630],
             "probeTemperatures": [60, 61], "batteryMaxVoltage": 3630, "batteryMinVoltage": 3600, "soc": 60, "current": 0,
             "totalVoltage": 350000, "maxTemperature": 21, "temperature": 20, "insulationResistance": 9000} | fields
    return offset, "frames", offset % 2, arrival, json.dumps(frame)


def parts(df):
    return sorted(tuple(r) for r in df.select("vin", "alarm_type", "level", "start_time", "last_alarm_time").collect())


def batch_result(spark, messages, small_dir, folder):
    """Alarms of the batch job over the messages as a frame table, numbered by arrival."""
    order = Window.orderBy("broker_ts", "topic", "topic_partition", "msg_offset")
    first = messages.withColumn("seq", F.row_number().over(order).cast("long"))
    first = first.withColumn("nth", F.row_number().over(Window.partitionBy("value").orderBy("seq"))).where("nth = 1")
    frames = ingest.landed(first).drop("seq").join(first.select("msg_offset", "topic", "topic_partition", "seq"),
                                                   ["msg_offset", "topic", "topic_partition"])
    frames = frames.where(F.col("ctime") <= F.unix_seconds("broker_ts") + 86400)
    frames.write.parquet(f"{folder}/frames.parquet")
    for name in ("places", "ocv_curve"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    return parts(batch.confirmed_alarms(spark, folder))


def live_result(spark, pieces, small_dir, store, wait):
    """Alarms of the live job, started anew for each piece of the messages."""
    for i, piece in enumerate([*pieces, None]):
        if piece is None:  # a message from much later, so that no frame waits any more
            piece = spark.createDataFrame([(0, "end", 0, dt.datetime(2030, 1, 1), "{}")], PAYLOAD_SCHEMA)
        piece.coalesce(1).write.parquet(f"{store}/inbox/{i}")
        stream = message_stream(spark, f"{store}/inbox/*")
        for query in live.start_live_alarms(spark, small_dir, store, stream, wait, {"availableNow": True}, read_at=F.col("broker_ts")):
            query.awaitTermination()
    found = spark.read.parquet(f"{store}/alarms")
    assert len(found.columns) == 53 and found.select("uuid").distinct().count() == found.count()
    return parts(found)


def test_live_alarms_over_midnight_restarts_and_late_frames(spark, small_dir, scratch_dir):
    low = {"soc": 2, "socLow": 1}
    rows = [
        message(1, "A", "1", -5, **low), message(2, "A", "1", 5, **low),  # a pair across midnight
        message(3, "B", "3", -40, **low), message(4, "B", "3", -8, **low), message(5, "B", "3", -24, arrives=3, **low),  # one comes late
        message(6, "C", "5", -7200, soc=20), message(7, "C", "5", 600, soc=39, batteryMaxVoltage=3000, batteryMinVoltage=2990),  # a rest
        message(8, "C", "5", 610, soc=38), message(9, "A", "1", 5, arrives=30, **low), message(10, "A", "1", 15, arrives=31, **low),
    ]
    rows.sort(key=lambda r: r[3])
    messages = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    cut = [spark.createDataFrame(rows[i:i + 3], PAYLOAD_SCHEMA) for i in range(0, len(rows), 3)]
    want = batch_result(spark, messages, small_dir, scratch_dir)
    assert {"socLow", "socHigh"} <= {w[1] for w in want} and sum(w[0] == "B" for w in want) == 1
    assert live_result(spark, cut, small_dir, f"{scratch_dir}/live", 60) == want


def test_live_alarms_equal_batch_alarms_of_stored_messages(spark, small_dir, medium_dir, scratch_dir):
    messages = spark.read.parquet(f"{medium_dir}/frame_payloads.parquet")
    want = batch_result(spark, messages, medium_dir, scratch_dir)
    assert parts(live.live_alarm_stream(spark, medium_dir)) == want and want


def test_frames_too_late_or_ahead_are_set_aside():
    new = {"waiting": [], "last": None, "turn": 0, "rn": 0, "valid": None, "second": None, "texts": []}
    row = lambda ctime, arrival, key: {"ctime": ctime, "arrival": arrival, "read": 1000 * arrival, "msg_offset": key, "topic": "t", "topic_partition": 0, "text_key": key,
                                       "ruled": True, "invalid": False, "soc": key, "totalvoltage": 1, "maxtemperature": 1, "badness": 0, "frame": ""}
    assert release(new, [row(100, 101, 1), row(90, 102, 2)], 110_000, 10) == []
    out = release(new, [], 111_000, 10)
    assert [(r["soc"], r["turn"], r.get("prev_soc"), r.get("dt")) for r in out] == [(2, 1, None, None), (1, 2, 2, 10)]
    late = release(new, [row(95, 120, 3), row(100, 121, 1), row(10**6, 122, 4)], 200_000, 10)
    assert sorted((r["soc"], r["aside"]) for r in late) == [(3, "later frame already judged"), (4, "clock ahead of arrival")]
    assert new["waiting"] == []


def test_each_live_step_runs_once_for_messages_that_need_not_wait(spark, small_dir, scratch_dir):
    low = {"soc": 2, "socLow": 1}
    rows = [message(i, vin, "1", 10 * i, **low) for i, vin in enumerate("AABB")]
    spark.createDataFrame(rows, PAYLOAD_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/inbox")
    stream, now, seen = message_stream(spark, f"{scratch_dir}/inbox"), {"availableNow": True}, {}
    live.ordered_frames(stream, 0).writeStream.foreachBatch(lambda batch, n: seen.update({n: batch.count()})).option(
        "checkpointLocation", f"{scratch_dir}/order").trigger(**now).start().awaitTermination()
    assert seen[0] == 4  # released by the micro-batch that read them, not kept for the next one
    second = live.start_live_alarms(spark, small_dir, f"{scratch_dir}/live", stream, 0, now)[1]
    second.awaitTermination()
    assert parts(spark.read.parquet(f"{scratch_dir}/live/alarms"))
    runs = sum(p["stateOperators"][0]["numRowsUpdated"] for p in second.recentProgress)
    candidates = spark.read.parquet(f"{scratch_dir}/live/ordered").select("vin").distinct().count()
    assert runs == candidates  # each vehicle's one alarm type is judged once


@pytest.mark.parametrize("pieces", [1, 4])
def test_landing_gives_one_table_whatever_the_batches(spark, medium_dir, scratch_dir, pieces):
    messages = spark.read.parquet(f"{medium_dir}/frame_payloads.parquet")
    # Deliveries in reverse order of their offsets, so that a smaller offset replaces a larger one.
    number = F.floor(F.percent_rank().over(Window.orderBy(F.desc("msg_offset"))) * 0.999 * pieces)
    numbered = messages.withColumn("n", number).cache()
    table = f"{scratch_dir}/frames"
    for n in range(pieces):
        part = numbered.where(F.col("n") == n).drop("n")
        ingest.land_batch(part, n, table)
        assert ingest.land_batch(part, n, table) == 0
        if n == 2:
            ingest.compact(spark, table)
    key = ["msg_offset", "vin", "vehiclefactory", "ctime", "yyyymmdd"]
    got = sorted(map(tuple, ingest.read_landed(spark, table).select(key).collect()), key=str)
    first = messages.groupBy("value").agg(F.min_by(F.struct("*"), "msg_offset").alias("m")).select("m.*")
    assert got == sorted(map(tuple, ingest.landed(first).select(key).collect()), key=str) and got
    rejects = spark.read.parquet(f"{table}/rejects")
    assert rejects.count() + ingest.landed(messages).count() == messages.count()
    if pieces == 1:
        assert sorted(map(tuple, ingest.frame_ingest(spark, medium_dir).collect()), key=str) == got
