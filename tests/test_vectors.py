"""Hand-derived vectors for the rules, on small rows built by each test."""

from __future__ import annotations

from pyspark.sql import functions as F

from voltwatch.functions.arrays import ascending, quantile_at
from voltwatch.functions.clock import event_time
from voltwatch.operators import debounce as db
from voltwatch.operators import sensor_faults as sf
from voltwatch.operators.soc import interpolate, soc_estimate
from voltwatch.operators.trips import assign_trips, trip_end_rows


def test_event_time_vectors(spark):
    rows = [(22, 1, 19, 22, 47, 56), (22, 2, 17, 2, 2, 2), (21, 13, 1, 0, 0, 0), (21, 2, 30, 0, 0, 0),
            (21, 6, 1, 0, 0, 60), (21, 6, 1, 24, 0, 0), (None, 6, 1, 0, 0, 0), (-1, 6, 1, 0, 0, 0)]
    df = spark.createDataFrame(rows, "year long, month long, day long, hours long, minutes long, seconds long")
    got = [r[0] for r in df.select(event_time()).collect()]
    assert got == [1642603676, 1645034522, None, None, None, None, None, None]


def test_quartiles_interpolate_at_zero_based_positions(spark):
    df = spark.createDataFrame([([10, 1, 25, 11, 24, 13, 54, 4, 42, -3],), ([5],), (None,)], "a array<bigint>")
    got = df.select(quantile_at("a", 0.25), quantile_at("a", 0.75)).collect()
    assert (got[0][0], got[0][1]) == (5.5, 24.75)
    assert got[1][0] is None and got[2][0] is None


def test_ascending_puts_nulls_last(spark):
    df = spark.createDataFrame([([3, None, 1],), ([2, 1],), ([],), (None,)], "a array<bigint>")
    assert [r[0] for r in df.select(ascending("a")).collect()] == [[1, 3, None], [1, 2], [], None]


def _flags(spark, values, column):
    df = spark.createDataFrame([(v,) for v in values], "a array<bigint>")
    return [r[0] for r in df.select(column(F.col("a"))).collect()]


def test_sensor_fault_vectors(spark):
    assert _flags(spark, [[3300, 0, 3300], [1500, 0, 1500], [], None, [3300, 3301]],
                  sf.voltage_wire_lost) == [True, False, True, True, False]
    assert _flags(spark, [[25, 0, 25], [24, 0, 24]], sf.probe_wire_lost) == [True, False]
    assert _flags(spark, [[3600, 4800], [3601, 4800], [4800], [], None],
                  sf.voltage_reading_invalid) == [True, False, True, False, False]
    assert _flags(spark, [[125, 165], [126, 165]], sf.probe_reading_invalid) == [True, False]
    assert _flags(spark, [[3300, 3600, 3000, 3300], [3600, 3000, 3300, 3600], [], None],
                  sf.adjacent_cell_fault) == [True, False, False, False]


# One calibration row (the 19-20 C region of a curve) plus a colder one.
CURVE = [(15, [4100 - 20 * i for i in range(21)]),
         (20, [4190, 4090, 4040, 4010, 3947 + 46, 3947, 3900, 3850, 3800, 3750, 3700, 3650,
               3611, 3600, 3580, 3560, 3540, 3520, 3500, 3480, 3460])]


def test_soc_estimate_interpolates_between_points(spark):
    df = spark.createDataFrame([(19, 3956), (19, 5000), (19, 1000), (None, 3956)], "t long, v long")
    got = [r[0] for r in df.select(soc_estimate(CURVE, F.col("t"), F.col("v"))).collect()]
    assert abs(got[0] - (75 + 5 * 9 / 46)) < 1e-9
    assert got[1] == 100.0 and got[2] == 0.0 and got[3] is None


def test_interpolate_descending_points(spark):
    df = spark.createDataFrame([([300, 200, 100], 250), ([300, 200, 100], 100), ([300, 200, 100], 300)],
                               "p array<bigint>, v long")
    got = [r[0] for r in df.select(interpolate(F.col("p"), F.col("v"))).collect()]
    assert got == [75.0, 0.0, 100.0]


def _candidates(spark, times, levels=None, alarm="monomerBatteryUnderVoltage"):
    levels = levels or [1] * len(times)
    rows = [(i + 1, alarm, "V1", t, lv) for i, (t, lv) in enumerate(zip(times, levels))]
    return spark.createDataFrame(rows, "seq long, alarm_type string, vin string, ctime long, level int")


def test_pairs_confirm_every_second_candidate_of_a_run(spark):
    got = db.debounce_pairs(_candidates(spark, [0, 10, 15, 40, 59, 79])).orderBy("ctime").collect()
    assert [(r.ctime, r.last_alarm_time) for r in got] == [(10, 0), (59, 40)]
    assert db.debounce_pairs(_candidates(spark, [0, 20])).count() == 0


def test_accumulate_confirms_exact_sums_only(spark):
    ones = db.debounce_accumulate(_candidates(spark, [0, 5, 10, 15, 20], alarm="abnormalVoltageData"))
    assert [(r.ctime, r.level) for r in ones.collect()] == [(20, 5)]
    twos = db.debounce_accumulate(_candidates(spark, [0, 5, 10, 15, 20], [2] * 5, "abnormalVoltageData"))
    assert twos.count() == 0
    mixed = db.debounce_accumulate(_candidates(spark, [0, 5, 10, 15, 20, 25], [2, 3, 4, 1, 5, 1],
                                               "abnormalVoltageData")).orderBy("ctime")
    assert [r.ctime for r in mixed.collect()] == [5, 15, 20]


def _trip_rows(spark, times, states):
    rows = [(i + 1, "V1", t, s, 1000, 50, 3700, [3300, 3301]) for i, (t, s) in enumerate(zip(times, states))]
    return spark.createDataFrame(rows, "seq long, vin string, ctime long, chargestatus long, current long, "
                                       "soc long, voltage long, cellvoltages array<bigint>")


def test_despike_uses_original_states(spark):
    got = assign_trips(_trip_rows(spark, [1, 2, 3, 4, 5], [3, 3, 1, 3, 3])).orderBy("ctime").collect()
    assert [r.charge_state for r in got] == [2, 2, 2, 2, 2]
    got = assign_trips(_trip_rows(spark, [1, 2, 3, 4, 5], [1, 3, 1, 3, 1])).orderBy("ctime").collect()
    assert [r.charge_state for r in got] == [1, 1, 2, 1, 1]


def test_trip_ends_at_gap_frame_and_last_frame(spark):
    assigned = assign_trips(_trip_rows(spark, [1000, 1010, 1020, 2000, 2010, 2020], [3] * 6))
    ends = sorted((r.end_time, r.prev_end) for r in trip_end_rows(assigned).collect())
    assert ends == [(2000, 0), (2020, 2000)]
    by_time = {r.ctime: r.end_time for r in assigned.collect()}
    assert by_time == {1000: 2000, 1010: 2000, 1020: 2000, 2000: 2000, 2010: 2020, 2020: 2020}


def test_stream_confirmation_matches_the_run_rules():
    from voltwatch.streaming.confirm import confirm_run

    def rows(times, levels=None):
        levels = levels or [1] * len(times)
        return [{"seq": i, "alarm_type": "x", "vin": "V", "ctime": t, "level": lv}
                for i, (t, lv) in enumerate(zip(times, levels))]

    out, st = confirm_run(rows([0, 10, 15, 40]), None, "monomerBatteryUnderVoltage")
    assert [(r["ctime"], r["last_alarm_time"]) for r in out] == [(10, 0)]
    out, _ = confirm_run(rows([59, 79]), st, "monomerBatteryUnderVoltage")
    assert [(r["ctime"], r["last_alarm_time"]) for r in out] == [(59, 40)]
    out, _ = confirm_run(rows([0, 5, 10, 15, 20, 25], [2, 3, 4, 1, 5, 1]), None, "abnormalVoltageData")
    assert [r["ctime"] for r in out] == [5, 15, 20]
    out, _ = confirm_run(rows([0, 5, 10, 15, 20], [2] * 5), None, "abnormalVoltageData")
    assert out == []
    out, _ = confirm_run(rows([0, 100]), None, "socHigh")
    assert [r["ctime"] for r in out] == [0, 100]
