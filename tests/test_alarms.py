"""The alarm job's pieces agree with each other on the table folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from voltwatch.functions.catalogue import ACCUMULATED_TYPES, IMMEDIATE_TYPES
from voltwatch.operators.frames import with_event_time
from voltwatch.operators.frames import with_event_time
from voltwatch.plans import alarms, history, rules
from voltwatch.plans.common import CLOCK
from voltwatch.sources.tables import frames

COLS = ["seq", "alarm_type", "vin", "ctime", "level"]


def _rows(df, cols=COLS):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_candidates_are_the_union_of_the_profiles(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    clocks = with_event_time(frames(spark, base).select("seq", *CLOCK)).select("seq", "ctime").dropDuplicates(["seq"])
    device = rules.device_flag_alarms(spark, base).join(clocks, "seq")
    union = rules.f1_rules(spark, base).unionByName(history.f5_rules(spark, base)).unionByName(
        device.select(*COLS))
    assert _rows(alarms.alarm_candidates(spark, base)) == _rows(union)


def test_confirmed_alarms_follow_their_confirmation_style(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    confirmed = alarms.confirmed_alarms(spark, base)
    pairs = alarms.debounce_pairs(spark, base)
    immediate = alarms.immediate_alarms(spark, base)
    got = _rows(confirmed.where(~F.col("alarm_type").isin(*ACCUMULATED_TYPES)),
                ["seq", "alarm_type", "level", "last_alarm_time"])
    want = sorted(_rows(pairs, ["seq", "alarm_type", "level", "last_alarm_time"])
                  + _rows(immediate.withColumn("last_alarm_time", F.col("ctime")),
                          ["seq", "alarm_type", "level", "last_alarm_time"]))
    assert got == want
    assert confirmed.where(F.col("alarm_type").isin(*IMMEDIATE_TYPES)).count() == immediate.count()


def test_daily_alarm_counts_add_up_to_confirmed_alarms(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    counts = alarms.alarm_counts_by_day(spark, base)
    total = counts.agg(F.sum("alarms")).first()[0] or 0
    assert total == alarms.confirmed_alarms(spark, base).count()
    assert counts.where(F.col("vehicles") > F.col("alarms")).count() == 0


def _typed(df):
    return sorted((r["seq"], r["alarm_type"], r["level"]) for r in df.select("seq", "alarm_type", "level").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_maker_rule_sets_are_the_union_of_their_rules(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    routing = rules.factory_routing(spark, base)
    faults = [rules.voltage_wire_lost, rules.probe_wire_lost, rules.voltage_reading_invalid,
              rules.probe_reading_invalid, rules.adjacent_cell_fault]

    def of(profile, jobs):
        parts = [j(spark, base).select("seq", "alarm_type", "level") for j in jobs]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.join(routing.where(F.col("profile") == profile).select("seq"), "seq", "left_semi")

    f1_jobs = faults + [rules.f1_cell_undervoltage, rules.f1_cell_overvoltage, rules.f1_pack_undervoltage,
                        rules.f1_pack_overvoltage, rules.f1_cell_spread, rules.f1_high_temperature,
                        rules.f1_soc_low, rules.f1_insulation]
    assert _typed(rules.f1_rules(spark, base)) == _typed(of("f1", f1_jobs))

    f5_jobs = faults + [rules.f5_cell_undervoltage, rules.f5_cell_overvoltage, rules.f5_pack_undervoltage,
                        rules.f5_pack_overvoltage, rules.f5_cell_spread, rules.f5_factory_inspection,
                        history.f5_soc_jump, history.f5_soc_overstated, history.f5_soc_imbalance,
                        history.f5_temperature_surge, history.f5_water_ingress,
                        history.f5_collection_fault, history.f5_insulation]
    flags = (frames(spark, base).select("seq", "soclow", "temperaturedifferential").dropDuplicates(["seq"]))
    flag_rows = (flags.where(F.coalesce("soclow", F.lit(False))).select("seq", F.lit("socLow").alias("alarm_type"),
                                                                       F.lit(1).alias("level"))
                 .unionByName(flags.where(F.coalesce("temperaturedifferential", F.lit(False))).select(
                     "seq", F.lit("temperatureDifferential").alias("alarm_type"), F.lit(1).alias("level"))))
    # No cross-frame rule can replace these vehicle flags where the clock is invalid.
    clockless = with_event_time(frames(spark, base)).where(F.col("ctime").isNull()).dropDuplicates(["seq"])
    for flag, kind in (("socjump", "socJump"), ("sochigh", "socHigh"), ("batteryhightemperature", "batteryHighTemperature")):
        flag_rows = flag_rows.unionByName(clockless.where(F.col(flag)).select("seq", F.lit(kind).alias("alarm_type"), F.lit(1).alias("level")))
    f5_all = of("f5", f5_jobs).unionByName(
        flag_rows.join(routing.where(F.col("profile") == "f5").select("seq"), "seq", "left_semi"))
    assert _typed(history.f5_rules(spark, base)) == _typed(f5_all)


def test_health_score_adds_up_to_the_clocked_candidates(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    score = alarms.vehicle_health_score(spark, base)
    cand = alarms.alarm_candidates(spark, base).where(F.col("ctime").isNotNull())
    totals = score.agg(F.sum("sensor_faults"), F.sum("graded_alarms"), F.sum("score")).first()
    assert (totals[0] or 0) + (totals[1] or 0) == cand.count()
    assert (totals[2] or 0) == (cand.agg(F.sum("level")).first()[0] or 0)
