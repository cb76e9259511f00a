"""Maker-5 reports that need the vehicle's previous frames.

The single-frame rules and sensor checks are evaluated before the history
shuffle, so only integer levels and a dozen scalar columns move between
tasks, never the sensor arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.functions.codes import PROFILE_F5
from voltwatch.operators import frame_rules as fr
from voltwatch.operators import history as hx
from voltwatch.operators import sensor_faults as sf
from voltwatch.operators.candidates import fan_out
from voltwatch.operators.frames import one_per_frame, with_event_time
from voltwatch.operators.soc import load_curve, soc_estimate as estimate
from voltwatch.plans.common import CLOCK, SQL_F5_HISTORY, checked_frames, routed_frames, sql_soc_estimate
from voltwatch.sources.tables import frames, ocv_curve


def single_levels() -> dict:
    """The level that each single-frame rule gives a maker-5 frame."""
    levels = {f"lv_{t}": lv for t, lv in sf.sensor_fault_levels().items()}
    levels.update({f"lv_{t}": lv for t, lv in fr.f5_single_levels().items()})
    for col, alarm in fr.F5_PASS_THROUGH_FLAGS.items():
        levels[f"lv_{alarm}"] = F.when(fr.flag(col), F.lit(1)).otherwise(F.lit(0))
    return levels


def f5_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maker-5 frames with the clock, sensor gates and single-frame levels."""
    checked = checked_frames(spark, tables_dir, [PROFILE_F5], clock=True)
    return f5_levels(checked)


def f5_levels(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The narrow maker-5 rule input: history columns, gates and the
    single-frame levels (no sensor arrays), plus the ``keep`` columns."""
    return checked.select(*(keep or []), *hx.HISTORY_INPUTS, "volt_ok", "temp_ok",
                          *[c.cast("int").alias(n) for n, c in single_levels().items()])


def f5_history(spark: SparkSession, tables_dir: str, curve=None,
               prepared: DataFrame | None = None) -> DataFrame:
    """Clocked maker-5 frames in vehicle order with every cross-frame rule.

    ``prepared`` may hold ``f5_frames`` already written to the checkpoint
    folder (by a job that also needs them elsewhere)."""
    curve = curve if curve is not None else load_curve(ocv_curve(spark, tables_dir))
    source = prepared if prepared is not None else f5_frames(spark, tables_dir)
    hist = hx.vehicle_history(source.where(F.col("ctime").isNotNull()), checkpoint=prepared is None)
    return hx.with_history_rules(hist, curve)


def previous_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clocked maker-5 frame (from the second on) with its predecessor."""
    cols = ["seq", "vin", "ctime", "soc", "totalvoltage", "maxtemperature",
            "batterymaxvoltage", "insulationresistance"]
    base = checked_frames(spark, tables_dir, [PROFILE_F5], columns=["seq", "vin", *cols[3:]],
                          clock=True)
    hist = hx.vehicle_history(base.where(F.col("ctime").isNotNull()).select(*cols))
    return hist.where(F.col("rn") >= 2).select(
        "seq", "vin", "rn", "dt", "prev_seq", "prev_soc", "prev_totalvoltage", "prev_maxtemperature")


def soc_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge estimated from the highest cell voltage and temperature."""
    curve = load_curve(ocv_curve(spark, tables_dir))
    df = frames(spark, tables_dir).select("seq", "vin", "maxtemperature", "batterymaxvoltage")
    df = df.where(F.col("maxtemperature").isNotNull() & F.col("batterymaxvoltage").isNotNull())
    out = df.select("seq", "vin", estimate(curve, F.col("maxtemperature"),
                                           F.col("batterymaxvoltage")).alias("soc_est"))
    return one_per_frame(out)


def rule_frames(spark: SparkSession, tables_dir: str, alarm_type: str) -> DataFrame:
    """Clocked maker-5 frames with the inputs of one cross-frame rule.

    Only a rule that asks whether readings can be trusted needs the sensor arrays.
    """
    inputs = hx.RULE_INPUTS[alarm_type]
    gates = {"volt_ok", "temp_ok"}
    if gates & set(inputs):
        checked = checked_frames(spark, tables_dir, [PROFILE_F5], clock=True)
    else:
        checked = with_event_time(routed_frames(spark, tables_dir, [*inputs, *CLOCK], [PROFILE_F5]))
    return checked.where(F.col("ctime").isNotNull()).select("seq", "vin", "ctime", *inputs)


def _history_rule(spark, tables_dir, alarm_type: str, extra: list[str]) -> DataFrame:
    curve = load_curve(ocv_curve(spark, tables_dir))
    hist = hx.with_history_rules(hx.vehicle_history(rule_frames(spark, tables_dir, alarm_type)), curve)
    out = hist.where(F.col(f"lv_{alarm_type}") > 0).select(
        "seq", "vin", F.lit(alarm_type).alias("alarm_type"),
        F.col(f"lv_{alarm_type}").cast("int").alias("level"), *extra)
    return out


def f5_soc_jump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history_rule(spark, tables_dir, "socJump", ["soc_jump_value", "soc_jump_time"])


def f5_soc_overstated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history_rule(spark, tables_dir, "socHigh", ["soc_high_value", "soc_high_time"])


def f5_soc_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history_rule(spark, tables_dir, "socNotBalance", ["soc_diff_value", "soc_notbalance_time"])


def f5_temperature_surge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history_rule(spark, tables_dir, "batteryHighTemperature", ["temperature_diff"])


def f5_water_ingress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history_rule(spark, tables_dir, "electricBoxWithWater", ["total_voltage_drop_rate"])


def f5_collection_fault(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history_rule(spark, tables_dir, "abnormalCollect", ["rn"])


def f5_insulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history_rule(spark, tables_dir, "insulation", ["rn"])


SINGLE_TYPES = [*sf.SENSOR_FAULT_TYPES.values(), *fr.F5_SINGLE_TYPES,
                *fr.F5_PASS_THROUGH_FLAGS.values()]

# Diagnostics the cross-frame rules record on the frame when they fire.
DIAGNOSTICS = ["soc_jump_value", "soc_jump_time", "soc_high_value", "soc_high_time",
               "soc_diff_value", "soc_notbalance_time", "temperature_diff",
               "total_voltage_drop_rate"]


def f5_candidates(spark: SparkSession, tables_dir: str, curve=None,
                  with_diagnostics: bool = False, extra: list[str] | None = None,
                  prepared: DataFrame | None = None) -> DataFrame:
    """All maker-5 candidates (seq, vin, ctime, alarm_type, level).

    Clocked frames go through the vehicle history and get every rule;
    frames with an invalid clock cannot be placed in a history and get the
    single-frame rules, and the vehicle flags that cross-frame rules replace.
    """
    hist = f5_history(spark, tables_dir, curve, prepared)
    keep = ["seq", "vin", "ctime", *(extra or []), *(DIAGNOSTICS if with_diagnostics else [])]
    clocked = fan_out(hist, {t: F.col(f"lv_{t}") for t in [*SINGLE_TYPES, *hx.HISTORY_TYPES]}, keep)
    source = prepared if prepared is not None else f5_frames(spark, tables_dir)
    unclocked = source.where(F.col("ctime").isNull())
    if with_diagnostics:
        unclocked = unclocked.withColumns(
            {d: F.lit(None).cast(hist.schema[d].dataType) for d in DIAGNOSTICS})
    # No cross-frame rule can replace these vehicle flags where there is no history.
    flags = {t: F.when(fr.flag(t.lower()), 1).otherwise(0) for t in ("socJump", "socHigh", "batteryHighTemperature")}
    unclocked = fan_out(unclocked, {t: F.col(f"lv_{t}") for t in SINGLE_TYPES} | flags, keep)
    return clocked.unionByName(unclocked)


def f5_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maker-5 alarm candidate per frame."""
    out = f5_candidates(spark, tables_dir).select("seq", "alarm_type", "vin", "ctime", "level")
    return one_per_frame(out, ["seq", "alarm_type"])


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) of the history reports, for cross-checks.

PREVIOUS_FRAME_SQL = f"""WITH {SQL_F5_HISTORY}
SELECT seq, vin, rn, dt, prev_seq, prev_soc, prev_totalvoltage, prev_maxtemperature FROM hd WHERE rn >= 2"""

SOC_ESTIMATE_SQL = f"""WITH fr AS (SELECT DISTINCT ON (seq) * FROM frames
                      WHERE maxtemperature IS NOT NULL AND batterymaxvoltage IS NOT NULL)
SELECT seq, vin, {sql_soc_estimate('maxtemperature', 'batterymaxvoltage')} AS soc_est FROM fr"""

F5_SOC_JUMP_SQL = f"""WITH {SQL_F5_HISTORY},
r AS (SELECT *, COALESCE(rn >= 2 AND abs(soc - prev_soc) >= 8 AND abs(current) > 30000
                         AND dt > 0 AND dt < 30, false) AS fired FROM hd)
SELECT seq, vin, 'socJump' AS alarm_type, CASE WHEN fired THEN 2 ELSE 1 END AS level,
  CASE WHEN fired THEN CAST(abs(soc - prev_soc) AS DOUBLE) END AS soc_jump_value,
  CASE WHEN fired THEN dt END AS soc_jump_time
FROM r WHERE fired OR COALESCE(socjump, false)"""

F5_SOC_OVERSTATED_SQL = f"""WITH {SQL_F5_HISTORY},
e AS (SELECT *, soc - ({sql_soc_estimate('maxtemperature', 'batterymaxvoltage')}) AS e,
        (dt // 1800) * 0.25 AS s,
        COALESCE(rn >= 2 AND current = 0 AND soc <= 40 AND dt BETWEEN 3600 AND 86400, false) AS base
      FROM hd),
r AS (SELECT *, base AND COALESCE(e - s >= 10, false) AS strong,
        base AND NOT COALESCE(e - s >= 10, false) AND COALESCE(e >= 10, false) AS weak FROM e)
SELECT seq, vin, 'socHigh' AS alarm_type, CASE WHEN strong THEN 2 ELSE 1 END AS level,
  CASE WHEN strong THEN e - s WHEN weak THEN e END AS soc_high_value,
  CASE WHEN strong OR weak THEN dt END AS soc_high_time
FROM r WHERE strong OR weak OR COALESCE(sochigh, false)"""

F5_SOC_IMBALANCE_SQL = f"""WITH {SQL_F5_HISTORY},
d AS (SELECT *, ({sql_soc_estimate('temperature', 'batterymaxvoltage')})
              - ({sql_soc_estimate('temperature', 'batteryminvoltage')}) AS d FROM hd)
SELECT seq, vin, 'socNotBalance' AS alarm_type, 1 AS level, d AS soc_diff_value, dt AS soc_notbalance_time
FROM d WHERE rn >= 2 AND current = 0 AND dt BETWEEN 3600 AND 86400 AND d >= 10"""

F5_TEMPERATURE_SURGE_SQL = f"""WITH {SQL_F5_HISTORY},
b AS (SELECT *, abs(maxtemperature - prev_maxtemperature) AS d,
        COALESCE(rn >= 2 AND temp_ok AND batterymaxvoltage - batteryminvoltage >= 400 AND opv <= 500
                 AND maxtemperature IS NOT NULL AND prev_maxtemperature IS NOT NULL, false) AS base FROM hd),
r AS (SELECT *, CASE WHEN NOT base THEN 0 WHEN d > 30 OR maxtemperature = 87 THEN 3 WHEN d > 20 THEN 2
                     WHEN d >= 15 THEN 1 ELSE 0 END AS rule FROM b)
SELECT seq, vin, 'batteryHighTemperature' AS alarm_type,
  CASE WHEN rule > 0 THEN rule ELSE 1 END AS level, CASE WHEN rule > 0 THEN d END AS temperature_diff
FROM r WHERE rule > 0 OR COALESCE(batteryhightemperature, false)"""

F5_WATER_INGRESS_SQL = f"""WITH {SQL_F5_HISTORY},
r AS (SELECT *, (totalvoltage - prev_totalvoltage) / 1000.0 / dt AS rate FROM hd)
SELECT seq, vin, 'electricBoxWithWater' AS alarm_type, 1 AS level, rate AS total_voltage_drop_rate FROM r
WHERE rn >= 2 AND volt_ok AND totalvoltage BETWEEN 100000 AND 500000
  AND prev_totalvoltage BETWEEN 100000 AND 500000 AND opv < 500 AND dt > 0 AND dt <= 15 AND rate > 0.05"""

F5_COLLECTION_FAULT_SQL = f"""WITH {SQL_F5_HISTORY},
v AS (SELECT *, max(CASE WHEN NOT COALESCE(batterymaxvoltage >= 65534, false) THEN rn END)
                  OVER (PARTITION BY vin ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lv,
        CASE WHEN rn >= 2 THEN ((rn - 2) // 20) * 20 + 2 ELSE 1 END AS bs FROM hd),
k AS (SELECT *, rn - greatest(COALESCE(lv, 0), bs - 1) AS k FROM v)
SELECT seq, vin, 'abnormalCollect' AS alarm_type, CASE WHEN k = 5 THEN 1 ELSE 2 END AS level, rn
FROM k WHERE k IN (5, 8)"""

F5_INSULATION_SQL = f"""WITH {SQL_F5_HISTORY},
b AS (SELECT *, CASE
        WHEN insulationresistance > 0 AND totalvoltage <= 1000000 AND opv < 100 THEN 3
        WHEN insulationresistance > 0 AND totalvoltage <= 1000000 AND opv < 500 THEN 2
        WHEN insulationresistance > 0 AND totalvoltage > 1000000 AND insulationresistance < 35 THEN 3
        WHEN insulationresistance > 0 AND totalvoltage > 1000000 AND insulationresistance < 175 THEN 2
        ELSE 0 END AS bad FROM hd),
p AS (SELECT *, lag(bad) OVER (PARTITION BY vin ORDER BY rn) AS prev_bad FROM b)
SELECT seq, vin, 'insulation' AS alarm_type,
  CASE WHEN rn >= 3 AND rn % 2 = 1 AND bad > 0 AND COALESCE(prev_bad, 0) > 0 THEN bad ELSE 1 END AS level, rn
FROM p WHERE (rn >= 3 AND rn % 2 = 1 AND bad > 0 AND COALESCE(prev_bad, 0) > 0)
   OR (rn = 1 AND COALESCE(insulation, false))"""
