"""Per-frame reports: routing, sensor checks and single-frame alarm rules.

Each job prunes the 83-column frame table to the columns it reads, filters
to the makers it concerns before any rule runs, and de-duplicates re-loaded
frames on its narrow result, so the only shuffle is of the rows it emits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.functions import arrays as arr
from voltwatch.functions.clock import day_label_midnight, event_time as clock_time, label_date
from voltwatch.functions.codes import PROFILE_F1, PROFILE_F5, charge_state as charge_code
from voltwatch.operators import frame_rules as fr
from voltwatch.operators import sensor_faults as sf
from voltwatch.operators.candidates import device_flag_levels, fan_out
from voltwatch.operators.frames import one_per_frame, with_event_time
from voltwatch.plans.common import CLOCK, SQL_CHECKED, SQL_EVENT_TIME, SQL_ROUTED, checked_frames, routed_frames
from voltwatch.sources.tables import frames, watch_vins

MAKERS_WITH_RULES = [PROFILE_F1, PROFILE_F5]


def _rule_rows(df: DataFrame, alarm_type: str, level: Column, extra: dict | None = None) -> DataFrame:
    out = df.select("seq", "vin", F.lit(alarm_type).alias("alarm_type"),
                    level.cast("int").alias("level"), *[c.alias(n) for n, c in (extra or {}).items()])
    return one_per_frame(out.where(F.col("level") > 0))


# ------------------------------------------------------- routing and gates

def factory_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each frame's maker code and the rule profile that judges it."""
    return one_per_frame(routed_frames(spark, tables_dir, []).select("seq", "vin", "factory", "profile"))


def sensor_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a maker-1/5 frame's voltage and temperature readings are usable."""
    df = checked_frames(spark, tables_dir, MAKERS_WITH_RULES, columns=["seq", "vin"])
    return one_per_frame(df.select("seq", "vin", "volt_ok", "temp_ok"))


def _sensor_fault(spark, tables_dir, flag_col: str) -> DataFrame:
    df = checked_frames(spark, tables_dir, MAKERS_WITH_RULES, columns=["seq", "vin"])
    return _rule_rows(df, sf.SENSOR_FAULT_TYPES[flag_col],
                      F.when(F.col(flag_col), F.lit(sf.SENSOR_FAULT_LEVEL)).otherwise(F.lit(0)))


def voltage_wire_lost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames with a lost cell-voltage sense wire."""
    return _sensor_fault(spark, tables_dir, "f_voltage_wire_lost")


def probe_wire_lost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames with a lost temperature-probe wire."""
    return _sensor_fault(spark, tables_dir, "f_probe_wire_lost")


def voltage_reading_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames with invalid cell-voltage readings."""
    return _sensor_fault(spark, tables_dir, "f_voltage_reading_invalid")


def probe_reading_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames with invalid probe readings."""
    return _sensor_fault(spark, tables_dir, "f_probe_reading_invalid")


def adjacent_cell_fault(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames whose highest cell sits next to a cell low by almost the spread."""
    return _sensor_fault(spark, tables_dir, "f_adjacent_cell_fault")


# ----------------------------------------------------------------- maker 1

def _f1(spark, tables_dir, alarm_type: str, level: Column) -> DataFrame:
    return _rule_rows(checked_frames(spark, tables_dir, [PROFILE_F1]), alarm_type, level)


def f1_cell_undervoltage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f1(spark, tables_dir, "monomerBatteryUnderVoltage", fr.f1_cell_undervoltage())


def f1_cell_overvoltage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f1(spark, tables_dir, "monomerBatteryOverVoltage", fr.f1_cell_overvoltage())


def f1_pack_undervoltage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f1(spark, tables_dir, "deviceTypeUnderVoltage", fr.f1_pack_undervoltage())


def f1_pack_overvoltage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f1(spark, tables_dir, "deviceTypeOverVoltage", fr.f1_pack_overvoltage())


def f1_cell_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f1(spark, tables_dir, "batteryConsistencyPoor", fr.f1_cell_spread())


def f1_high_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f1(spark, tables_dir, "batteryHighTemperature", fr.f1_high_temperature())


def f1_soc_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f1(spark, tables_dir, "socLow", fr.f1_soc_low())


def f1_insulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f1(spark, tables_dir, "insulation", fr.f1_insulation())


def f1_mute_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maker-1 frames raising flags that maker 1 never alarms on."""
    df = routed_frames(spark, tables_dir, fr.F1_MUTED_FLAGS, [PROFILE_F1])
    out = df.select("seq", "vin", fr.f1_muted_count().cast("int").alias("muted"))
    return one_per_frame(out.where(F.col("muted") > 0))


def f1_candidates(checked: DataFrame) -> DataFrame:
    """All maker-1 candidates of checked, clocked frames."""
    levels = {**sf.sensor_fault_levels(), **fr.f1_levels()}
    return fan_out(checked, levels, ["seq", "vin", "ctime"])


def f1_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maker-1 alarm candidate per frame: sensor faults and thresholds."""
    checked = checked_frames(spark, tables_dir, [PROFILE_F1], clock=True)
    out = f1_candidates(checked).select("seq", "alarm_type", "vin", "ctime", "level")
    return one_per_frame(out, ["seq", "alarm_type"])


# ------------------------------------------------- maker 5, single frame

def _f5(spark, tables_dir, alarm_type: str, level: Column) -> DataFrame:
    return _rule_rows(checked_frames(spark, tables_dir, [PROFILE_F5]), alarm_type, level)


def f5_cell_undervoltage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f5(spark, tables_dir, "monomerBatteryUnderVoltage", fr.f5_cell_undervoltage())


def f5_cell_overvoltage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f5(spark, tables_dir, "monomerBatteryOverVoltage", fr.f5_cell_overvoltage())


def f5_pack_undervoltage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f5(spark, tables_dir, "deviceTypeUnderVoltage", fr.f5_pack_undervoltage())


def f5_pack_overvoltage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f5(spark, tables_dir, "deviceTypeOverVoltage", fr.f5_pack_overvoltage())


def f5_cell_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f5(spark, tables_dir, "batteryConsistencyPoor", fr.f5_cell_spread())


def f5_factory_inspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _f5(spark, tables_dir, "outFactorySafetyInspection", fr.f5_factory_inspection())


OUTLIER_COLUMNS = ["cellvoltages", "probetemperatures", "batterymaxvoltage", "batteryminvoltage", "maxtemperature", "mintemperature"]


def _outlier(spark, tables_dir, alarm_type: str, outliers) -> DataFrame:
    df = routed_frames(spark, tables_dir, OUTLIER_COLUMNS, [PROFILE_F5])
    return _rule_rows(outliers(df), alarm_type, F.lit(1), {"upper": F.col("upper"), "lower": F.col("lower")})


def outlier_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both outlier checks as clocked candidates (seq, vin, alarm_type,
    level, ctime), read from the frames in one pass.  Copies of re-loaded
    frames stay; confirmation, which shuffles its input anyway, drops them."""
    df, levels = fr.with_outlier_levels(routed_frames(spark, tables_dir, [*OUTLIER_COLUMNS, *CLOCK], [PROFILE_F5]))
    # With so few types, a filter on the rows is faster than ``fan_out``, whose lambda keeps the checks from being compiled.
    each = F.array(*[F.struct(F.lit(kind).alias("alarm_type"), level.alias("level")) for kind, level in levels.items()])
    found = df.select("seq", "vin", *CLOCK, F.inline(each)).where("level > 0")
    return with_event_time(found).select("seq", "vin", "alarm_type", "level", "ctime")


def cell_voltage_outlier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maker-5 frames whose summary cell extremes fall outside the 1.5-IQR
    fence of their own cell array."""
    return _outlier(spark, tables_dir, "abnormalVoltageData", fr.cell_voltage_outliers)


def probe_temperature_outlier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maker-5 frames whose summary temperatures fall outside the 1.5-IQR
    fence of their probe readings."""
    return _outlier(spark, tables_dir, "abnormalTemperatureData", fr.probe_temperature_outliers)


def voltage_jump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maker-5 frames whose lowest cell collapses below 2000 mV."""
    df = routed_frames(spark, tables_dir, ["batterymaxvoltage", "batteryminvoltage"], [PROFILE_F5])
    return _rule_rows(df, "voltageJump", fr.voltage_jump())


# ------------------------------------------------------- device flags

def device_flag_candidates(routed: DataFrame) -> DataFrame:
    """Device-profile frames: one candidate per raised catalogue flag."""
    return fan_out(routed.where(F.col("profile") == "device"), device_flag_levels(),
                   ["seq", "vin", *(["ctime"] if "ctime" in routed.columns else [])])


def device_flag_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makers without own rules: their raised flags at the reported level."""
    from voltwatch.plans.common import FLAGS
    df = routed_frames(spark, tables_dir, [*FLAGS, "level"])
    out = device_flag_candidates(df).select("seq", "alarm_type", "vin", "level")
    return one_per_frame(out, ["seq", "alarm_type"])


# -------------------------------------------------- array statistics

def cell_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremes read from the sensor arrays themselves."""
    df = frames(spark, tables_dir).select(
        "seq", "vin",
        arr.extreme_or_zero("cellvoltages").alias("cell_max"),
        arr.extreme_or_zero("cellvoltages", largest=False).alias("cell_min"),
        arr.extreme_or_zero("probetemperatures").alias("probe_max"),
        arr.extreme_or_zero("probetemperatures", largest=False).alias("probe_min"))
    return one_per_frame(df)


def cell_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and third quartile of cell voltages and probe temperatures (C)."""
    sorted_ = frames(spark, tables_dir).select(
        "seq", "vin", F.explode(F.array(F.struct(
            arr.ascending("cellvoltages").alias("c"), arr.ascending("probetemperatures").alias("p")))).alias("_s"))
    df = sorted_.select(
        "seq", "vin",
        arr.quantile_at("_s.c", 0.25, presorted=True).alias("cell_q1"),
        arr.quantile_at("_s.c", 0.75, presorted=True).alias("cell_q3"),
        arr.quantile_at("_s.p", 0.25, shift=-40, presorted=True).alias("temp_q1"),
        arr.quantile_at("_s.p", 0.75, shift=-40, presorted=True).alias("temp_q3"))
    return one_per_frame(df)


def pack_summary_columns() -> dict[str, Column]:
    """Pack summary fields recomputed from the sensor arrays."""
    cells, probes = F.col("cellvoltages"), F.col("probetemperatures")
    has_cells = F.size(cells) > 0
    has_probes = F.size(probes) > 0
    return {
        "vmax": F.when(has_cells, F.array_max(cells)),
        "vmin": F.when(has_cells, F.array_min(cells)),
        "n": F.when(has_cells, F.size(cells).cast("long")),
        "v_total": F.when(has_cells, arr.array_total(cells)),
        "probe_count": F.when(has_probes, F.size(probes).cast("long")),
        "tmax": F.when(has_probes, F.array_max(probes) - 40),
        "tmin": F.when(has_probes, F.array_min(probes) - 40),
        "tavg": F.when(has_probes, arr.truncated_mean(probes) - 40),
    }


def recompute_pack_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary fields that agree with the sensor readings."""
    df = frames(spark, tables_dir).select("seq", "vin", "cellvoltages", "probetemperatures")
    return one_per_frame(df.select("seq", "vin", *[c.alias(n) for n, c in pack_summary_columns().items()]))


def saturated_probe_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maker-5 frames except those whose hottest probe is saturated (87 C)."""
    df = routed_frames(spark, tables_dir, ["probetemperatures"], [PROFILE_F5])
    keep = ~F.array_max(F.col("probetemperatures")).eqNullSafe(127)
    return one_per_frame(df.where(keep).select("seq", "vin"))


# ------------------------------------------------------ filters and clock

def keep_years(spark: SparkSession, tables_dir: str, years: tuple[int, ...] = (21,)) -> DataFrame:
    """Frames whose two-digit clock year is allowed."""
    df = frames(spark, tables_dir).select("seq", "vin", "year")
    return one_per_frame(df.where(F.col("year").isin(*years)))


def watchlist_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames of watched vehicles, matched on vin and maker.

    The watch list grows with the fleet, not with the frames, so it is
    de-duplicated and joined as a broadcast left-semi join when small; the
    planner falls back to a shuffle join when it is not.
    """
    watch = watch_vins(spark, tables_dir).select(
        "vin", F.col("vehicle_factory").cast("int").alias("factory")).distinct()
    df = with_event_time(routed_frames(spark, tables_dir, ["year", "month", "day", "hours",
                                                           "minutes", "seconds"]))
    hit = df.join(watch, ["vin", "factory"], "left_semi")
    return one_per_frame(hit.select("seq", "vin", "factory", "ctime"))


def factory_frame_preview(spark: SparkSession, tables_dir: str, day: str = "20210603",
                          factory: int = 5, n: int = 1000) -> DataFrame:
    """A bounded preview: the first ``n`` frames (by seq) of one maker on one day.

    The day filter is pushed to the scan; the top-n is a partial then final
    take-ordered, so no task holds more than ``n`` rows per partition.
    """
    df = routed_frames(spark, tables_dir, ["year", "month", "day", "hours", "minutes", "seconds",
                                           "soc", "current", "yyyymmdd"])
    df = df.where((F.col("yyyymmdd") == day) & (F.col("factory") == factory))
    df = one_per_frame(with_event_time(df).select("seq", "vin", "ctime", "soc", "current"))
    return df.orderBy("seq").limit(n)


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each frame's clock as epoch seconds at UTC+8 (null when invalid)."""
    df = frames(spark, tables_dir).select("seq", "vin", clock_time().alias("ctime"))
    return one_per_frame(df)


def day_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local midnight and yyyy-MM-dd text of every day label."""
    labels = frames(spark, tables_dir).select("yyyymmdd").distinct()
    return labels.select("yyyymmdd", day_label_midnight("yyyymmdd").alias("midnight"),
                         label_date("yyyymmdd").cast("string").alias("day_text"))


def charge_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charging (1) or not (2) per frame."""
    df = frames(spark, tables_dir).select("seq", "vin", charge_code().alias("state"))
    return one_per_frame(df)


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) of the per-frame reports, for cross-checks.


FACTORY_ROUTING_SQL = f"WITH {SQL_ROUTED} SELECT seq, vin, factory, profile FROM prof"

SENSOR_GATES_SQL = f"WITH {SQL_CHECKED} SELECT seq, vin, volt_ok, temp_ok FROM gated"


def _fault_sql(flag: str, alarm_type: str) -> str:
    return (f"WITH {SQL_CHECKED} SELECT seq, vin, '{alarm_type}' AS alarm_type, 2 AS level "
            f"FROM gated WHERE {flag}")


VOLTAGE_WIRE_LOST_SQL = _fault_sql("c_vwire", "voltageLineFall")
PROBE_WIRE_LOST_SQL = _fault_sql("c_pwire", "tempLineFall")
VOLTAGE_READING_INVALID_SQL = _fault_sql("c_vbad", "abnormalVoltage")
PROBE_READING_INVALID_SQL = _fault_sql("c_pbad", "abnormalTemperature")
ADJACENT_CELL_FAULT_SQL = _fault_sql("c_adj", "isAdjacentMonomerAbnormal")


def _gated_sql(profile: str, alarm_type: str, level_sql: str) -> str:
    return (f"WITH {SQL_CHECKED}, lv AS (SELECT seq, vin, '{alarm_type}' AS alarm_type, "
            f"CAST({level_sql} AS INTEGER) AS level FROM gated WHERE profile = '{profile}') "
            f"SELECT * FROM lv WHERE level > 0")


def _sql_f1(gate: str, ladder: str, flag_col: str) -> str:
    return (f"CASE WHEN {gate} THEN COALESCE({ladder}, 0) "
            f"WHEN COALESCE({flag_col}, false) THEN 1 ELSE 0 END")


F1_CELL_UNDERVOLTAGE_SQL = _gated_sql("f1", "monomerBatteryUnderVoltage", _sql_f1(
    "volt_ok", "CASE WHEN batteryminvoltage <= 2200 THEN 3 WHEN batteryminvoltage <= 2400 THEN 2 "
    "WHEN batteryminvoltage <= 2500 THEN 1 ELSE 0 END", "monomerbatteryundervoltage"))
F1_CELL_OVERVOLTAGE_SQL = _gated_sql("f1", "monomerBatteryOverVoltage", _sql_f1(
    "volt_ok", "CASE WHEN batterymaxvoltage >= 3750 THEN 3 WHEN batterymaxvoltage >= 3700 THEN 2 "
    "WHEN batterymaxvoltage >= 3680 THEN 1 ELSE 0 END", "monomerbatteryovervoltage"))
F1_PACK_UNDERVOLTAGE_SQL = _gated_sql("f1", "deviceTypeUnderVoltage", _sql_f1(
    "volt_ok", "CASE WHEN totalvoltage >= batteryminvoltage * cellcount THEN "
    "CASE WHEN totalvoltage <= 2000 * cellcount THEN 3 WHEN totalvoltage <= 2300 * cellcount THEN 2 "
    "WHEN totalvoltage <= 2500 * cellcount THEN 1 ELSE 0 END ELSE 0 END", "devicetypeundervoltage"))
F1_PACK_OVERVOLTAGE_SQL = _gated_sql("f1", "deviceTypeOverVoltage", _sql_f1(
    "volt_ok", "CASE WHEN totalvoltage >= 3750 * cellcount THEN 3 WHEN totalvoltage >= 3700 * cellcount "
    "THEN 2 WHEN totalvoltage >= 3660 * cellcount THEN 1 ELSE 0 END", "devicetypeovervoltage"))
F1_CELL_SPREAD_SQL = _gated_sql("f1", "batteryConsistencyPoor", _sql_f1(
    "volt_ok", "CASE WHEN batterymaxvoltage - batteryminvoltage >= 1000 THEN 3 "
    "WHEN batterymaxvoltage - batteryminvoltage >= 800 THEN 2 "
    "WHEN batterymaxvoltage - batteryminvoltage >= 600 THEN 1 ELSE 0 END", "batteryconsistencypoor"))
F1_HIGH_TEMPERATURE_SQL = _gated_sql("f1", "batteryHighTemperature", _sql_f1(
    "temp_ok", "CASE WHEN maxtemperature BETWEEN 61 AND 200 THEN 3 WHEN maxtemperature = 60 THEN 2 "
    "WHEN maxtemperature BETWEEN 55 AND 59 THEN 1 ELSE 0 END", "batteryhightemperature"))
F1_SOC_LOW_SQL = _gated_sql("f1", "socLow", "CASE WHEN soc > 0 AND soc < 2 THEN 1 ELSE 0 END")
F1_INSULATION_SQL = _gated_sql(
    "f1", "insulation", "CASE WHEN insulationresistance > 0 AND insulationresistance <= 40 THEN 2 "
    "WHEN insulationresistance > 40 AND insulationresistance <= 100 THEN 1 ELSE 0 END")
F1_MUTE_FLAGS_SQL = f"""WITH {SQL_ROUTED}
SELECT seq, vin, CAST(COALESCE(sochigh, false)::INT + COALESCE(socjump, false)::INT
  + COALESCE(temperaturedifferential, false)::INT AS INTEGER) AS muted
FROM prof WHERE profile = 'f1' AND COALESCE(sochigh, false) OR profile = 'f1' AND COALESCE(socjump, false)
   OR profile = 'f1' AND COALESCE(temperaturedifferential, false)"""


def _sql_f5(gate: str, rule: str, flag_col: str | None) -> str:
    fallback = f"CASE WHEN COALESCE({flag_col}, false) THEN 1 ELSE 0 END" if flag_col else "0"
    return f"CASE WHEN {gate} AND COALESCE({rule}, 0) > 0 THEN {rule} ELSE {fallback} END"


F5_CELL_UNDERVOLTAGE_SQL = _gated_sql("f5", "monomerBatteryUnderVoltage", _sql_f5(
    "volt_ok AND batteryminvoltage IS NOT NULL AND temperature IS NOT NULL",
    "CASE WHEN temperature > 0 THEN CASE WHEN batteryminvoltage < 2000 THEN 3 WHEN batteryminvoltage < 2450 "
    "THEN 2 WHEN batteryminvoltage < 2600 THEN 1 ELSE 0 END ELSE CASE WHEN batteryminvoltage < 2000 THEN 3 "
    "WHEN batteryminvoltage < 2250 THEN 2 WHEN batteryminvoltage < 2400 THEN 1 ELSE 0 END END",
    "monomerbatteryundervoltage"))
F5_CELL_OVERVOLTAGE_SQL = _gated_sql("f5", "monomerBatteryOverVoltage", _sql_f5(
    "volt_ok AND batterymaxvoltage <= 4700",
    "CASE WHEN batterymaxvoltage > 4240 THEN 3 WHEN batterymaxvoltage > 4230 THEN 2 "
    "WHEN batterymaxvoltage > 4220 THEN 1 ELSE 0 END", "monomerbatteryovervoltage"))
F5_PACK_UNDERVOLTAGE_SQL = _gated_sql("f5", "deviceTypeUnderVoltage", _sql_f5(
    "volt_ok AND totalvoltage >= batteryminvoltage * cellcount AND temperature IS NOT NULL",
    "CASE WHEN temperature > 0 THEN CASE WHEN totalvoltage < 204000 THEN 3 WHEN totalvoltage < 249900 THEN 2 "
    "WHEN totalvoltage < 265200 THEN 1 ELSE 0 END ELSE CASE WHEN totalvoltage < 204000 THEN 3 "
    "WHEN totalvoltage < 229500 THEN 2 WHEN totalvoltage < 244800 THEN 1 ELSE 0 END END",
    "devicetypeundervoltage"))
F5_PACK_OVERVOLTAGE_SQL = _gated_sql("f5", "deviceTypeOverVoltage", _sql_f5(
    "volt_ok AND totalvoltage <= 500000",
    "CASE WHEN totalvoltage > 432500 THEN 3 WHEN totalvoltage > 431500 THEN 2 "
    "WHEN totalvoltage > 430400 THEN 1 ELSE 0 END", "devicetypeovervoltage"))
F5_CELL_SPREAD_SQL = _gated_sql("f5", "batteryConsistencyPoor", _sql_f5(
    "volt_ok AND current IS NOT NULL",
    "CASE WHEN batterymaxvoltage - batteryminvoltage > 600 THEN 3 "
    "WHEN batterymaxvoltage - batteryminvoltage > 500 THEN 2 "
    "WHEN batterymaxvoltage - batteryminvoltage > 400 THEN 1 ELSE 0 END", "batteryconsistencypoor"))
F5_FACTORY_INSPECTION_SQL = _gated_sql("f5", "outFactorySafetyInspection", _sql_f5(
    "volt_ok",
    "CASE WHEN (batterymaxvoltage - batteryminvoltage > 60 AND abs(current) <= 2000) "
    "OR (batterymaxvoltage - batteryminvoltage > 90 AND abs(current) > 2000) THEN 2 ELSE 0 END", None))

VOLTAGE_JUMP_SQL = f"""WITH {SQL_ROUTED}
SELECT seq, vin, 'voltageJump' AS alarm_type, 1 AS level FROM prof
WHERE profile = 'f5' AND batteryminvoltage < 2000 AND batterymaxvoltage IS NOT NULL"""

SQL_QUARTILE = """(list_sort({a})[CAST(floor({f} * (len({a}) - 1)) AS INTEGER) + 1]
  + ({f} * (len({a}) - 1) - floor({f} * (len({a}) - 1)))
  * (COALESCE(list_sort({a})[CAST(floor({f} * (len({a}) - 1)) AS INTEGER) + 2],
              list_sort({a})[CAST(floor({f} * (len({a}) - 1)) AS INTEGER) + 1])
     - list_sort({a})[CAST(floor({f} * (len({a}) - 1)) AS INTEGER) + 1]))"""


def _q(a: str, f: float) -> str:
    return f"CASE WHEN len({a}) >= 2 THEN " + SQL_QUARTILE.format(a=a, f=repr(f)) + " END"


CELL_QUARTILES_SQL = f"""WITH fr AS (SELECT DISTINCT ON (seq) * FROM frames),
t AS (SELECT *, list_transform(probetemperatures, lambda v: v - 40) AS temps FROM fr)
SELECT seq, vin, CAST({_q('cellvoltages', 0.25)} AS DOUBLE) AS cell_q1,
  CAST({_q('cellvoltages', 0.75)} AS DOUBLE) AS cell_q3,
  CAST({_q('temps', 0.25)} AS DOUBLE) AS temp_q1, CAST({_q('temps', 0.75)} AS DOUBLE) AS temp_q3
FROM t"""


def _outlier_sql(values: str, vmax: str, vmin: str, alarm_type: str) -> str:
    return f"""WITH {SQL_ROUTED},
t AS (SELECT *, {values} AS vals FROM prof WHERE profile = 'f5'),
q AS (SELECT *, CAST({_q('vals', 0.25)} AS DOUBLE) AS q1, CAST({_q('vals', 0.75)} AS DOUBLE) AS q3 FROM t),
fence AS (SELECT *, q3 + 1.5 * (q3 - q1) AS upper, q1 - 1.5 * (q3 - q1) AS lower FROM q)
SELECT seq, vin, '{alarm_type}' AS alarm_type, 1 AS level, upper, lower FROM fence
WHERE len(vals) >= 2 AND {vmax} IS NOT NULL AND {vmin} IS NOT NULL
  AND ({vmax} > upper OR {vmax} < lower OR {vmin} > upper OR {vmin} < lower)"""


CELL_VOLTAGE_OUTLIER_SQL = _outlier_sql("cellvoltages", "batterymaxvoltage", "batteryminvoltage",
                                        "abnormalVoltageData")
PROBE_TEMPERATURE_OUTLIER_SQL = _outlier_sql("list_transform(probetemperatures, lambda v: v - 40)",
                                             "maxtemperature", "mintemperature", "abnormalTemperatureData")

CELL_EXTREMES_SQL = """WITH fr AS (SELECT DISTINCT ON (seq) * FROM frames)
SELECT seq, vin,
  CASE WHEN cellvoltages IS NOT NULL THEN COALESCE(list_max(cellvoltages), 0) END AS cell_max,
  CASE WHEN cellvoltages IS NOT NULL THEN COALESCE(list_min(cellvoltages), 0) END AS cell_min,
  CASE WHEN probetemperatures IS NOT NULL THEN COALESCE(list_max(probetemperatures), 0) END AS probe_max,
  CASE WHEN probetemperatures IS NOT NULL THEN COALESCE(list_min(probetemperatures), 0) END AS probe_min
FROM fr"""

RECOMPUTE_PACK_SUMMARY_SQL = """WITH fr AS (SELECT DISTINCT ON (seq) * FROM frames)
SELECT seq, vin,
  CASE WHEN len(cellvoltages) > 0 THEN list_max(cellvoltages) END AS vmax,
  CASE WHEN len(cellvoltages) > 0 THEN list_min(cellvoltages) END AS vmin,
  CASE WHEN len(cellvoltages) > 0 THEN CAST(len(cellvoltages) AS BIGINT) END AS n,
  CASE WHEN len(cellvoltages) > 0 THEN CAST(list_sum(cellvoltages) AS BIGINT) END AS v_total,
  CASE WHEN len(probetemperatures) > 0 THEN CAST(len(probetemperatures) AS BIGINT) END AS probe_count,
  CASE WHEN len(probetemperatures) > 0 THEN list_max(probetemperatures) - 40 END AS tmax,
  CASE WHEN len(probetemperatures) > 0 THEN list_min(probetemperatures) - 40 END AS tmin,
  CASE WHEN len(probetemperatures) > 0
       THEN CAST(list_sum(probetemperatures) // len(probetemperatures) AS BIGINT) - 40 END AS tavg
FROM fr"""

SATURATED_PROBE_FILTER_SQL = f"""WITH {SQL_ROUTED}
SELECT seq, vin FROM prof
WHERE profile = 'f5' AND (list_max(probetemperatures) IS NULL OR list_max(probetemperatures) <> 127)"""

KEEP_YEARS_SQL = "SELECT DISTINCT ON (seq) seq, vin, year FROM frames WHERE year IN (21)"

WATCHLIST_FRAMES_SQL = f"""WITH {SQL_ROUTED}
SELECT p.seq, p.vin, p.factory, p.ctime FROM prof p
WHERE EXISTS (SELECT 1 FROM watch_vins w WHERE w.vin = p.vin AND w.vehicle_factory = p.factory)"""

FACTORY_FRAME_PREVIEW_SQL = f"""WITH {SQL_ROUTED}
SELECT seq, vin, ctime, soc, current FROM prof
WHERE yyyymmdd = '20210603' AND factory = 5 ORDER BY seq LIMIT 1000"""

EVENT_TIME_SQL = f"SELECT DISTINCT ON (seq) seq, vin, {SQL_EVENT_TIME} AS ctime FROM frames"

DAY_BOUNDS_SQL = """WITH d AS (SELECT DISTINCT yyyymmdd FROM frames),
p AS (SELECT yyyymmdd, CASE WHEN regexp_full_match(yyyymmdd, '[0-9]{8}')
                            THEN TRY_CAST(strptime(yyyymmdd, '%Y%m%d') AS DATE) END AS dt FROM d)
SELECT yyyymmdd,
  CASE WHEN dt IS NOT NULL AND strftime(dt, '%Y%m%d') = yyyymmdd
       THEN CAST(epoch(CAST(dt AS TIMESTAMP)) AS BIGINT) - 28800 END AS midnight,
  CASE WHEN dt IS NOT NULL AND strftime(dt, '%Y%m%d') = yyyymmdd THEN strftime(dt, '%Y-%m-%d') END AS day_text
FROM p"""

CHARGE_STATE_SQL = """SELECT DISTINCT ON (seq) seq, vin,
  CAST(CASE WHEN chargestatus IN (1, 4) THEN 1 WHEN chargestatus IS NOT NULL THEN 2 END AS INTEGER) AS state
FROM frames"""

DEVICE_FLAG_ALARMS_SQL = f"""WITH {SQL_ROUTED},
d AS (SELECT seq, vin, CAST(CASE WHEN level BETWEEN 1 AND 3 THEN level ELSE 1 END AS INTEGER) AS lv,
        batteryhightemperature, batteryconsistencypoor, monomerbatteryundervoltage,
        monomerbatteryovervoltage, devicetypeundervoltage, devicetypeovervoltage, insulation,
        soclow, sochigh, socjump, temperaturedifferential
      FROM prof WHERE profile = 'device'),
u AS (
  SELECT seq, vin, 'batteryHighTemperature' AS alarm_type, lv, batteryhightemperature AS f FROM d UNION ALL
  SELECT seq, vin, 'batteryConsistencyPoor', lv, batteryconsistencypoor FROM d UNION ALL
  SELECT seq, vin, 'monomerBatteryUnderVoltage', lv, monomerbatteryundervoltage FROM d UNION ALL
  SELECT seq, vin, 'monomerBatteryOverVoltage', lv, monomerbatteryovervoltage FROM d UNION ALL
  SELECT seq, vin, 'deviceTypeUnderVoltage', lv, devicetypeundervoltage FROM d UNION ALL
  SELECT seq, vin, 'deviceTypeOverVoltage', lv, devicetypeovervoltage FROM d UNION ALL
  SELECT seq, vin, 'insulation', lv, insulation FROM d UNION ALL
  SELECT seq, vin, 'socLow', lv, soclow FROM d UNION ALL
  SELECT seq, vin, 'socHigh', lv, sochigh FROM d UNION ALL
  SELECT seq, vin, 'socJump', lv, socjump FROM d UNION ALL
  SELECT seq, vin, 'temperatureDifferential', lv, temperaturedifferential FROM d)
SELECT seq, alarm_type, vin, lv AS level FROM u WHERE COALESCE(f, false)"""
