"""Identity of stream messages, array fields of messages, carried trips and stored keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from voltwatch.plans import trips
from voltwatch.sources import sinks
from voltwatch.sources.decode import decode_frames
from voltwatch.streaming.decode import read_decoded, write_decoded_batch
from voltwatch.streaming.ingest import landed
from voltwatch.streaming.sources import PAYLOAD_SCHEMA


def test_equal_offsets_of_two_partitions_are_two_messages(spark, scratch_dir):
    # Made-up messages: two partitions of one topic number their messages alike.
    rows = [(7, "frames", part, None, f'{{"vin": "V{part}", "soc": {part}}}') for part in (0, 1)]
    messages = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    for _ in range(2):  # the second attempt repeats the batch
        write_decoded_batch(messages, 0, scratch_dir)
    assert {r.vin for r in read_decoded(spark, scratch_dir).collect()} == {"V0", "V1"}
    frames = landed(messages)
    assert frames.dropDuplicates(["seq"]).count() == 2


def test_empty_array_differs_from_its_text(spark):
    # Made-up messages with every way to send an array.
    values = ['{"cellVoltages": []}', '{"cellVoltages": "[]"}', '{"cellVoltages": null}', "{'cellVoltages': [1,2]}",
              '{"cellVoltages": "[3,4]"}', '{"vin": "V"}']
    messages = spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")
    got = {r.msg_offset: r.cellvoltages for r in decode_frames(messages).collect()}
    assert got == {0: [], 1: None, 2: None, 3: [1, 2], 4: [3, 4], 5: None}


def test_rerun_of_an_older_range_keeps_later_open_trips(spark, small_dir, scratch_dir):
    days = [("20210601", "20210602"), ("20210602", "20210603"), ("20210603", "20210604")]

    def run(name, order):
        for i in order:
            trips.run_trip_job(spark, small_dir, os.path.join(scratch_dir, name), *days[i])
        store = os.path.join(scratch_dir, name)
        stored = {tuple(r) for r in spark.read.parquet(f"{store}/trips").select("vin", "start_time", "end_time").collect()}
        return stored, {r.seq for r in sinks.read_current(spark, f"{store}/carry").select("seq").collect()}

    once = run("once", [0, 1, 2])
    assert run("rerun", [0, 1, 0, 2]) == once


def test_daily_runs_go_on_after_a_run_without_an_end(spark, small_dir, scratch_dir):
    early = os.path.join(scratch_dir, "early")
    for name in ("frames", "trip_carry"):
        table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        table.where(F.col("yyyymmdd") < "20210603").write.parquet(f"{early}/{name}.parquet")

    def carried(name, runs):
        for tables, *days in runs:
            trips.run_trip_job(spark, tables, os.path.join(scratch_dir, name), *days)
        return {r.seq for r in sinks.read_current(spark, os.path.join(scratch_dir, name, "carry")).select("seq").collect()}

    later = [(small_dir, "20210603", "20210604"), (small_dir, "20210604", "20210605")]
    assert carried("open", [(early, None, None), *later]) == carried("daily", [(early, None, "20210603"), *later])


def test_only_keys_that_are_not_stored_are_new(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k long, t string")
    stored = rows.where(F.col("k") < 3).union(rows.where("k = 1"))
    assert [r.k for r in sinks.not_stored(rows, stored, ["k", "t"]).collect()] == [3]
