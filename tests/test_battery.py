"""Battery reports and alarm summaries on small frames and on the table folders."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from voltwatch.plans import alarms, battery
from voltwatch.sources.tables import TableSet

CLOCK = {"year": 21, "month": 6, "day": 3, "hours": 0, "minutes": 0, "seconds": 0}


def _tables(spark, rows):
    schema = "seq long, vin string, chargestatus long, soc long, current long, cellvoltages array<long>, " \
             + ", ".join(f"{c} long" for c in CLOCK)
    names = [c.split()[0] for c in schema.split(", ")]
    return TableSet("unused", {"frames": spark.createDataFrame([tuple({**CLOCK, **r}.get(n) for n in names) for r in rows], schema)})


def test_capacity_is_charge_over_gain(spark):
    rows = [{"seq": i, "vin": "V", "chargestatus": s, "soc": soc, "current": -50000, "minutes": m}
            for i, (s, soc, m) in enumerate([(1, 40, 0), (1, 42, 6), (3, 42, 7), (4, 50, 20), (1, 51, 30)])]
    got = battery.battery_capacity(spark, _tables(spark, rows)).orderBy("start_seq").collect()
    assert [(r.start_seq, r.frames, r.charge_ah, r.soc_gain, r.capacity_ah) for r in got] == [
        (0, 2, 5.0, 2, 250.0), (3, 1, 0.0, 0, None), (4, 1, 0.0, 0, None)]


def test_weak_cells_rank_by_gap_to_the_median(spark):
    rows = [{"seq": i, "vin": "V", "cellvoltages": c} for i, c in enumerate(
        [[3300, 3310, 3250, 3305], [3300, 0, 3300, 3300], [4800, 3300], [3300, None], [3300], [], None])]
    got = battery.weak_cells(spark, _tables(spark, rows)).orderBy("cell").collect()
    assert [(r.cell, r.mean_gap, r.weakness, r.times_lowest) for r in got] == [
        (1, -2.5, 2, 0), (2, 7.5, 4, 0), (3, -52.5, 1, 1), (4, 2.5, 3, 0)]


def test_weak_cells_sort_once_for_each_frame(spark):
    rows = [{"seq": 1, "vin": "V", "cellvoltages": [3300, 3310]}]
    plan = battery.weak_cells(spark, _tables(spark, rows))._jdf.queryExecution().optimizedPlan().toString()
    for_each_cell, for_each_frame = plan.split("Generate ")
    assert "sort" not in for_each_cell and "sort" in for_each_frame


def test_episodes_hold_every_confirmed_alarm(spark, data_root, monkeypatch):
    places = {c: F.lit(c) for c in ("province", "city", "area", "region")}
    made = spark.createDataFrame([(i, "x", "V", t, 1 + i % 3) for i, t in enumerate([0, 500, 1099, 1699])],
                                 "seq long, alarm_type string, vin string, start_time long, level int").withColumns(places)
    with monkeypatch.context() as patch:
        patch.setattr(alarms, "confirmed_alarms", lambda *_: made)
        got = alarms.alarm_episodes(spark, "").orderBy("start_time").collect()
    assert [(r.start_time, r.end_time, r.alarms, r.max_level, r.city) for r in got] == [(0, 1099, 3, 3, "city"), (1699, 1699, 1, 1, "city")]
    base = os.path.join(data_root, "sf0.001")
    assert alarms.alarm_episodes(spark, base).agg(F.sum("alarms")).first()[0] == alarms.confirmed_alarms(spark, base).count()


def test_messages_raise_every_catalogue_name_once(spark, tmp_path):
    def message(second, maker="9", **more):  # made-up vehicle messages
        return json.dumps({"vin": "V", "vehicleFactory": maker, **CLOCK, "seconds": second, **more})

    texts = [message(0, tempLineFall=True, level=2), message(0, tempLineFall=True, level=2), message(10, tempLineFall="1", level=7),
             message(20, socNotBalance="true"), message(30, tempLineFall=2), message(0, "5", socHigh=True), "{", None]
    tables = TableSet("unused", {"frame_payloads": spark.createDataFrame(list(enumerate(texts)), "msg_offset long, value string")})
    got = alarms.device_message_alarms(spark, tables).orderBy("msg_offset").collect()
    assert [(r.msg_offset, r.alarm_type, r.level, r.start_time - r.last_alarm_time) for r in got] == [
        (2, "tempLineFall", 1, 10), (3, "socNotBalance", 1, 0)]
    store = str(tmp_path / "alarms")
    assert alarms.run_message_alarm_job(spark, tables, store) == 2
    assert alarms.run_message_alarm_job(spark, tables, store) == 0
