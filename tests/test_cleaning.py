"""Frame cleaning: repairs worked out by hand, and blocks and streams against one plain fold."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from voltwatch.operators.cleaning import clean_vehicle
from voltwatch.operators.frames import with_event_time, with_routing
from voltwatch.plans.cleaning import clean_frames
from voltwatch.plans.common import CLOCK
from voltwatch.sources.decode import decode_frames
from voltwatch.sources.tables import frame_payloads, frames
from voltwatch.streaming import cleaning as stream_cleaning
from voltwatch.streaming.sources import MESSAGE_KEY, message_id

CLEANED = ["seq", "soc", "insulationresistance", "cellvoltages", "probetemperatures", "tavg"]


def _frame(seq: int, factory: int = 1, **values) -> dict:
    return {"vin": "V", "seq": seq, "ctime": 10 * seq, "factory": factory, "year": 21, "soc": 50,
            "insulationresistance": 50000, "cellvoltages": [3300, 3310], "probetemperatures": [60, 62]} | values


def _cleaned(frames: list[dict], column: str) -> dict:
    return {r["seq"]: r[column] for r in clean_vehicle(frames, None)[0]}


def test_a_charge_of_zero_is_held_after_more_than_ten_percent():
    frames = [_frame(1, soc=0), _frame(2, soc=11), _frame(3, soc=0), _frame(4, soc=10), _frame(5, soc=0)]
    assert _cleaned(frames, "soc") == {1: 0, 2: 11, 3: 11, 4: 10, 5: 0}


def test_cells_above_four_volts_take_the_ones_before():
    frames = [_frame(1, cellvoltages=[3300, 4001]), _frame(2), _frame(3, cellvoltages=[3300, 4001]),
              _frame(4, cellvoltages=[3300, 4000])]
    assert _cleaned(frames, "cellvoltages") == {2: [3300, 3310], 3: [3300, 3310], 4: [3300, 4000]}


def test_low_insulation_is_held_while_cells_look_healthy():
    weak = {"insulationresistance": 39999}
    frames = [_frame(1, **weak), _frame(2), _frame(3, **weak), _frame(4, insulationresistance=40000),
              _frame(5, cellvoltages=[2500, 3300], **weak), _frame(6, cellvoltages=[2500, 3299], **weak),
              _frame(7, cellvoltages=[2501, 3900], **weak)]
    # 5: cells 800 mV apart and one at 2500 mV, so the low value is believed; 6 and 7 hold what 5 has.
    assert _cleaned(frames, "insulationresistance") == {2: 50000, 3: 50000, 4: 40000, 5: 39999, 6: 39999, 7: 39999}
    frames = [_frame(1), _frame(2, cellvoltages=[2500, 3299], **weak), _frame(3, cellvoltages=[2501, 3900], **weak)]
    assert _cleaned(frames, "insulationresistance") == {1: 50000, 2: 50000, 3: 50000}


def test_maker_five_probes_are_held_unless_the_pack_looks_faulty():
    hot = {"probetemperatures": [60, 77]}
    frames = [_frame(1, 5), _frame(2, 5, probetemperatures=[60, 76]), _frame(3, 5, probetemperatures=[60, 91]),
              _frame(4, 5, probetemperatures=[120, 127])]
    assert _cleaned(frames, "probetemperatures") == {1: [60, 62], 2: [60, 76], 3: [60, 76], 4: [60, 76]}
    wide, leaking = {"cellvoltages": [3000, 3400]}, {"insulationresistance": 3305}  # 500 Ohm per volt
    for faulty in (wide, leaking):
        assert _cleaned([_frame(1, 5), _frame(2, 5, **hot, **faulty)], "probetemperatures")[2] == [60, 77]
    assert _cleaned([_frame(1, 5), _frame(2, 5, **hot, insulationresistance=3306)], "probetemperatures")[2] == [60, 62]


def test_cleaning_fold_holds_implausible_probe_jumps():
    cells = [3300, 3310, 3320]
    rows = [{"vin": "V", "seq": i, "ctime": 10 * i, "factory": 1, "year": 21, "soc": 50,
             "insulationresistance": 50000, "cellvoltages": cells, "probetemperatures": [p]}
            for i, p in enumerate([60, 80, 81, 70])]
    out, last = clean_vehicle(rows, None)
    assert [r["probetemperatures"] for r in out] == [[60], [60], [60], [70]]
    assert last["seq"] == 3


def test_cleaning_fold_drops_frames_without_usable_history():
    rows = [{"vin": "V", "seq": 1, "ctime": 0, "factory": 5, "year": 21, "soc": 50,
             "insulationresistance": 50000, "cellvoltages": [0, 3300], "probetemperatures": [60]},
            {"vin": "V", "seq": 2, "ctime": 10, "factory": 5, "year": 21, "soc": 50,
             "insulationresistance": 50000, "cellvoltages": [3300, 3301], "probetemperatures": [60]},
            {"vin": "V", "seq": 3, "ctime": 20, "factory": 5, "year": 20, "soc": 50,
             "insulationresistance": 50000, "cellvoltages": [3300, 3301], "probetemperatures": [60]}]
    out, _ = clean_vehicle(rows, None)
    assert [r["seq"] for r in out] == [2]


def _routed(spark, tables_dir):
    return with_event_time(with_routing(frames(spark, tables_dir).select(
        "seq", "vin", "vehiclefactory", *CLOCK, "soc", "insulationresistance", "cellvoltages", "probetemperatures")))


def test_blocks_and_later_runs_equal_one_fold(spark, small_dir, scratch_dir):
    rows = _routed(spark, small_dir)
    whole = clean_frames(rows, os.path.join(scratch_dir, "whole"), tasks=1)
    expected = sorted(whole.select(*CLEANED).collect())
    assert expected
    blocks = clean_frames(rows, os.path.join(scratch_dir, "blocks"), tasks=40)
    assert sorted(blocks.select(*CLEANED).collect()) == expected
    noon = rows.agg(F.expr("percentile(ctime, 0.5)").cast("long")).first()[0]
    first = clean_frames(rows.where(F.col("ctime") < noon), os.path.join(scratch_dir, "first"), tasks=40)
    state = spark.read.parquet(os.path.join(scratch_dir, "first", "state"))
    second = clean_frames(rows.where(F.col("ctime") >= noon), os.path.join(scratch_dir, "second"), state=state, tasks=40)
    assert sorted(first.union(second).select(*CLEANED).collect()) == expected
    states = [{r.vin: r.state for r in spark.read.parquet(os.path.join(scratch_dir, run, "state")).collect()}
              for run in ("whole", "blocks", "second")]
    assert states[0] == states[1] == states[2]


def test_clean_stream_equals_the_batch_fold(spark, small_dir, scratch_dir):
    streamed = stream_cleaning.clean_stream(spark, small_dir)
    decoded = decode_frames(frame_payloads(spark, small_dir), MESSAGE_KEY).withColumn("seq", message_id())
    batch = clean_frames(with_routing(decoded), os.path.join(scratch_dir, "batch"))
    assert batch.count() > 0
    assert sorted(streamed.select(*CLEANED).collect()) == sorted(batch.select(*CLEANED).collect())
