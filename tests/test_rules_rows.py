"""Maker rules on invented frames: thresholds at their edges and gates."""

from __future__ import annotations

from pyspark.sql import functions as F

from voltwatch.operators import frame_rules as fr
from voltwatch.operators import history as hx
from voltwatch.operators.sensor_faults import with_sensor_checks
from voltwatch.plans import rules
from voltwatch.plans.common import CLOCK
from voltwatch.sources.tables import TableSet

HEALTHY = [3300, 3301, 3302, 3303]


def _frames(spark, rows):
    schema = ("seq long, vin string, cellvoltages array<bigint>, probetemperatures array<bigint>, "
              "batteryminvoltage long, batterymaxvoltage long, monomerbatteryundervoltage boolean")
    df = spark.createDataFrame(rows, schema).withColumn("monomerbatteryovervoltage", F.lit(None).cast("boolean"))
    return with_sensor_checks(df)


def test_f1_undervoltage_edges_and_closed_gate(spark):
    rows = [(1, "V", HEALTHY, [60, 61], 2200, 3400, None), (2, "V", HEALTHY, [60, 61], 2201, 3400, None),
            (3, "V", HEALTHY, [60, 61], 2500, 3400, None), (4, "V", HEALTHY, [60, 61], 2501, 3400, None),
            (5, "V", None, [60, 61], 2000, 3400, True), (6, "V", None, [60, 61], 2000, 3400, None),
            (7, "V", HEALTHY, [60, 61], None, 3400, True)]
    got = {r.seq: r.lv for r in _frames(spark, rows).select("seq", fr.f1_cell_undervoltage().alias("lv")).collect()}
    assert got == {1: 3, 2: 2, 3: 1, 4: 0, 5: 1, 6: 0, 7: 0}


def test_f5_overvoltage_edges(spark):
    rows = [(1, "V", HEALTHY, [60], 2600, 4220, None), (2, "V", HEALTHY, [60], 2600, 4221, None),
            (3, "V", HEALTHY, [60], 2600, 4241, None), (4, "V", HEALTHY, [60], 2600, 4701, None)]
    got = {r.seq: r.lv for r in _frames(spark, rows).select("seq", fr.f5_cell_overvoltage().alias("lv")).collect()}
    assert got == {1: 0, 2: 1, 3: 3, 4: 0}


def _history(spark, vmax_values, badness=None):
    rows = []
    for i, vmax in enumerate(vmax_values):
        r = 10 if badness and badness[i] else 100000
        rows.append((i + 1, "V", 1000 + 10 * i, 50, 0, 300000, 40, vmax, 3000, 25, r,
                     None, None, None, None, None, None))
    schema = ("seq long, vin string, ctime long, soc long, current long, totalvoltage long, "
              "maxtemperature long, batterymaxvoltage long, batteryminvoltage long, temperature long, "
              "insulationresistance long, socjump boolean, sochigh boolean, batteryhightemperature boolean, "
              "insulation boolean, longitude long, latitude long")
    df = spark.createDataFrame(rows, schema).withColumns({"volt_ok": F.lit(True), "temp_ok": F.lit(True)})
    return hx.vehicle_history(df, tasks=10)


def test_collection_fault_counts_within_blocks_of_twenty(spark):
    first = [65534] * 10 + [3500] * 20
    got = {r.rn: r.lv for r in _history(spark, first).select("rn", hx.collection_fault().alias("lv")).collect()
           if r.lv}
    assert got == {6: 1, 9: 2}
    late = [3500] * 17 + [65534] * 8 + [3500] * 5
    assert not [r for r in _history(spark, late).select(hx.collection_fault().alias("lv")).collect() if r.lv]


def test_insulation_pairs_fire_on_odd_frames(spark):
    bad = [False, True, True, True, True, False, False]
    hist = _history(spark, [3500] * 7, bad).withColumn("_bad", hx.insulation_badness())
    got = sorted(r.rn for r in hist.select("rn", hx.insulation_pairs().alias("lv")).collect() if r.lv)
    assert got == [3, 5]
    only_34 = [False, False, True, True, False, False]
    hist = _history(spark, [3500] * 6, only_34).withColumn("_bad", hx.insulation_badness())
    assert not [r for r in hist.select(hx.insulation_pairs().alias("lv")).collect() if r.lv]


def _sorts_outside_explode(report, spark):
    """How often a report's plan sorts an array anywhere but in explode, which works it out once for each frame."""
    row = {"seq": 1, "vin": "V", "vehiclefactory": "5", "cellvoltages": HEALTHY, "probetemperatures": [60, 61]}
    numbers = ["batterymaxvoltage", "batteryminvoltage", "maxtemperature", "mintemperature", *CLOCK]
    schema = "seq long, vin string, vehiclefactory string, cellvoltages array<long>, probetemperatures array<long>, " + ", ".join(
        f"{n} long" for n in numbers)
    tables = TableSet("unused", {"frames": spark.createDataFrame([(*row.values(), *[1 for _ in numbers])], schema)})
    plan = report(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    return sum(line.count("sort_array(") + line.count("array_sort(") for line in plan.splitlines() if "Generate " not in line)


def test_outliers_sort_readings_once(spark):
    assert _sorts_outside_explode(rules.cell_voltage_outlier, spark) == 0
    assert _sorts_outside_explode(rules.outlier_candidates, spark) == 0


def test_both_outlier_checks_read_the_frames_once(spark, small_dir):
    plan = rules.outlier_candidates(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
