"""Job-level behaviour: storage steps, reruns, decoding and streams."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from voltwatch.plans import decode, trips
from voltwatch.sources import sinks
from voltwatch.sources.decode import decode_frames, rejected_messages


def test_trip_job_rerun_adds_nothing_and_replaces_carry_over(spark, small_dir, scratch_dir):
    store = os.path.join(scratch_dir, "trips")
    first = trips.run_trip_job(spark, small_dir, store)
    stored = spark.read.parquet(f"{store}/trips")
    n = stored.count()
    assert first["trips_written"] == n == trips.trip_split(spark, small_dir).count()
    carry_v1 = sinks.read_pointer(spark, f"{store}/carry/CURRENT")
    second = trips.run_trip_job(spark, small_dir, store)
    assert second["trips_written"] == 0
    assert spark.read.parquet(f"{store}/trips").count() == n
    assert sinks.read_pointer(spark, f"{store}/carry/CURRENT") != carry_v1
    serving = sinks.read_current(spark, f"{store}/serving")
    assert serving.count() == n
    numeric = [f.name for f in serving.schema.fields if f.dataType.typeName() in ("integer", "long", "double")]
    assert serving.where(" OR ".join(f"{c} IS NULL" for c in numeric)).count() == 0


def test_trip_carry_over_keeps_every_frame_column(spark, small_dir):
    carried = trips.trip_carry_over(spark, small_dir)
    frame_cols = set(spark.read.parquet(os.path.join(small_dir, "frames.parquet")).columns)
    assert set(carried.columns) == frame_cols
    assert carried.count() == carried.select("seq").distinct().count()


def test_decoder_reads_loose_json_and_sets_aside_junk(spark):
    # Made-up messages for the test: loose typing, junk and a truncated object.
    rows = [(1, "{vin:'V1', vehicleFactory:\"05\", soc:\"42\", cellVoltages:'[3300,3301]', "
                "probeTemperatures:[60,61], socHigh:3, insulation:true, year:21, month:6, day:1, "
                "hours:0, minutes:0, seconds:0}"),
            (2, "heartbeat 12"),
            (3, '{"vin":"V2","soc":1'),
            (4, '{"vin":"V3","cellVoltages":"[]","soc":4.5,"socHigh":false}')]
    msgs = spark.createDataFrame(rows, "msg_offset long, value string")
    got = {r.msg_offset: r for r in decode_frames(msgs).collect()}
    assert set(got) == {1, 4}
    a = got[1]
    assert (a.vin, a.vehiclefactory, a.soc, a.cellvoltages, a.probetemperatures, a.sochigh, a.insulation) == \
        ("V1", "05", 42, [3300, 3301], [60, 61], 3, 1)
    assert a.ctime == 1622476800
    b = got[4]
    assert b.cellvoltages is None and b.soc is None and b.sochigh == 0
    rejected = {r.msg_offset: r.reason for r in rejected_messages(msgs).collect()}
    assert rejected == {2: "not a JSON object", 3: "malformed JSON"}


def test_frame_decode_covers_every_message(spark, small_dir):
    total = spark.read.parquet(os.path.join(small_dir, "frame_payloads.parquet")).count()
    assert decode.frame_decode(spark, small_dir).count() + decode.frame_rejects(spark, small_dir).count() == total


def test_alarm_job_replay_adds_nothing(spark, small_dir, scratch_dir):
    from voltwatch.plans import alarms
    target = os.path.join(scratch_dir, "alarms")
    n = alarms.run_alarm_job(spark, small_dir, target)
    assert n == alarms.confirmed_alarms(spark, small_dir).count()
    assert alarms.run_alarm_job(spark, small_dir, target) == 0
    stored = spark.read.parquet(target)
    assert stored.count() == n and stored.select("uuid").distinct().count() == n


def test_decode_stream_restart_neither_loses_nor_duplicates(spark, small_dir, scratch_dir):
    from voltwatch.streaming.decode import read_decoded, start_decode_stream
    from voltwatch.streaming.sources import message_stream, table_glob
    out, ck = os.path.join(scratch_dir, "decoded"), os.path.join(scratch_dir, "ck")
    for _ in range(2):
        query = start_decode_stream(message_stream(spark, table_glob(small_dir, "frame_payloads")),
                                    out, ck, {"availableNow": True})
        query.awaitTermination()
    decoded = read_decoded(spark, out)
    assert decoded.count() == decode.frame_decode(spark, small_dir).count()
    assert decoded.select("msg_offset").distinct().count() == decoded.count()


def test_trip_summary_adds_up_to_trips(spark, small_dir):
    summary = trips.trip_summary_by_day(spark, small_dir)
    total = summary.agg(F.sum("trips")).first()[0] or 0
    assert total == trips.trip_split(spark, small_dir).count()
