"""Single-frame threshold rules of the two makers with their own rule sets.

Maker 1 rules replace the vehicle's own flag whenever the sensor gate is
open; when it is closed, the flag is reported at level 1.  Maker 5 rules
report their own level when they fire and otherwise fall back to the flag.
Each function returns a level Column (0 = no alarm) over the raw frame
columns plus ``volt_ok`` / ``temp_ok`` from the sensor checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.functions.arrays import ascending, quantile_at



def flag(name: str) -> Column:
    """A vehicle flag with null read as false.  Tables store booleans;
    decoded messages may carry a level instead, where any level counts."""
    return F.coalesce(F.col(name).cast("boolean"), F.lit(False))


def ladder(*steps: tuple[Column, int]) -> Column:
    """First matching (condition, level); 0 when none matches or input is null."""
    expr = None
    for cond, level in steps:
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return F.coalesce(expr.otherwise(F.lit(0)), F.lit(0))


def gated_or_flag(gate: Column, rule: Column, flag_name: str) -> Column:
    """Maker 1: the rule's level when the gate is open, else the flag at 1."""
    return F.when(gate, rule).otherwise(F.when(flag(flag_name), F.lit(1)).otherwise(F.lit(0)))


def rule_or_flag(rule: Column, flag_name: str | None) -> Column:
    """Maker 5: the rule's level when it fires, else the flag at level 1."""
    fallback = F.when(flag(flag_name), F.lit(1)).otherwise(F.lit(0)) if flag_name else F.lit(0)
    return F.when(F.coalesce(rule, F.lit(0)) > 0, rule).otherwise(fallback)


# ---------------------------------------------------------------- maker 1

def f1_cell_undervoltage() -> Column:
    return gated_or_flag(F.col("volt_ok"), ladder((F.col("batteryminvoltage") <= 2200, 3), (F.col("batteryminvoltage") <= 2400, 2), (F.col("batteryminvoltage") <= 2500, 1)),
                         "monomerbatteryundervoltage")


def f1_cell_overvoltage() -> Column:
    return gated_or_flag(F.col("volt_ok"), ladder((F.col("batterymaxvoltage") >= 3750, 3), (F.col("batterymaxvoltage") >= 3700, 2), (F.col("batterymaxvoltage") >= 3680, 1)),
                         "monomerbatteryovervoltage")


def f1_pack_undervoltage() -> Column:
    plausible = F.col("totalvoltage") >= F.col("batteryminvoltage") * F.col("cellcount")
    rule = ladder((plausible & (F.col("totalvoltage") <= F.col("cellcount") * 2000), 3),
                  (plausible & (F.col("totalvoltage") <= F.col("cellcount") * 2300), 2),
                  (plausible & (F.col("totalvoltage") <= F.col("cellcount") * 2500), 1))
    return gated_or_flag(F.col("volt_ok"), rule, "devicetypeundervoltage")


def f1_pack_overvoltage() -> Column:
    rule = ladder((F.col("totalvoltage") >= F.col("cellcount") * 3750, 3), (F.col("totalvoltage") >= F.col("cellcount") * 3700, 2),
                  (F.col("totalvoltage") >= F.col("cellcount") * 3660, 1))
    return gated_or_flag(F.col("volt_ok"), rule, "devicetypeovervoltage")


def f1_cell_spread() -> Column:
    spread = F.col("batterymaxvoltage") - F.col("batteryminvoltage")
    return gated_or_flag(F.col("volt_ok"), ladder((spread >= 1000, 3), (spread >= 800, 2), (spread >= 600, 1)),
                         "batteryconsistencypoor")


def f1_high_temperature() -> Column:
    rule = ladder((F.col("maxtemperature").between(61, 200), 3), (F.col("maxtemperature") == 60, 2), (F.col("maxtemperature").between(55, 59), 1))
    return gated_or_flag(F.col("temp_ok"), rule, "batteryhightemperature")


def f1_soc_low() -> Column:
    """Ignores the vehicle's own low-charge flag."""
    return ladder(((F.col("soc") > 0) & (F.col("soc") < 2), 1))


def f1_insulation() -> Column:
    """Ignores the vehicle's own insulation flag; R in kOhm as reported."""
    return ladder(((F.col("insulationresistance") > 0) & (F.col("insulationresistance") <= 40), 2), ((F.col("insulationresistance") > 40) & (F.col("insulationresistance") <= 100), 1))


# Maker-1 flags that never raise an alarm.
F1_MUTED_FLAGS = ["sochigh", "socjump", "temperaturedifferential"]


def f1_muted_count() -> Column:
    """How many of the muted flags a frame raises."""
    total = F.lit(0)
    for name in F1_MUTED_FLAGS:
        total = total + flag(name).cast("int")
    return total


def f1_levels() -> dict[str, Column]:
    """Alarm type -> level of every maker-1 threshold rule."""
    return {
        "monomerBatteryUnderVoltage": f1_cell_undervoltage(),
        "monomerBatteryOverVoltage": f1_cell_overvoltage(),
        "deviceTypeUnderVoltage": f1_pack_undervoltage(),
        "deviceTypeOverVoltage": f1_pack_overvoltage(),
        "batteryConsistencyPoor": f1_cell_spread(),
        "batteryHighTemperature": f1_high_temperature(),
        "socLow": f1_soc_low(),
        "insulation": f1_insulation(),
    }


# ---------------------------------------------------------------- maker 5

def _gated(gate: Column, level: Column) -> Column:
    return F.when(gate, level).otherwise(F.lit(0))


def f5_cell_undervoltage() -> Column:
    warm = ladder((F.col("batteryminvoltage") < 2000, 3), (F.col("batteryminvoltage") < 2450, 2), (F.col("batteryminvoltage") < 2600, 1))
    cold = ladder((F.col("batteryminvoltage") < 2000, 3), (F.col("batteryminvoltage") < 2250, 2), (F.col("batteryminvoltage") < 2400, 1))
    rule = F.when(F.col("temperature") > 0, warm).when(F.col("temperature") <= 0, cold).otherwise(F.lit(0))
    return rule_or_flag(_gated(F.col("volt_ok") & F.col("batteryminvoltage").isNotNull(), rule), "monomerbatteryundervoltage")


def f5_cell_overvoltage() -> Column:
    rule = ladder((F.col("batterymaxvoltage") > 4240, 3), (F.col("batterymaxvoltage") > 4230, 2), (F.col("batterymaxvoltage") > 4220, 1))
    return rule_or_flag(_gated(F.col("volt_ok") & (F.col("batterymaxvoltage") <= 4700), rule), "monomerbatteryovervoltage")


def f5_pack_undervoltage() -> Column:
    warm = ladder((F.col("totalvoltage") < 204000, 3), (F.col("totalvoltage") < 249900, 2), (F.col("totalvoltage") < 265200, 1))
    cold = ladder((F.col("totalvoltage") < 204000, 3), (F.col("totalvoltage") < 229500, 2), (F.col("totalvoltage") < 244800, 1))
    rule = F.when(F.col("temperature") > 0, warm).when(F.col("temperature") <= 0, cold).otherwise(F.lit(0))
    gate = F.col("volt_ok") & F.coalesce(F.col("totalvoltage") >= F.col("batteryminvoltage") * F.col("cellcount"), F.lit(False))
    return rule_or_flag(_gated(gate, rule), "devicetypeundervoltage")


def f5_pack_overvoltage() -> Column:
    rule = ladder((F.col("totalvoltage") > 432500, 3), (F.col("totalvoltage") > 431500, 2), (F.col("totalvoltage") > 430400, 1))
    return rule_or_flag(_gated(F.col("volt_ok") & (F.col("totalvoltage") <= 500000), rule), "devicetypeovervoltage")


def f5_cell_spread() -> Column:
    spread = F.col("batterymaxvoltage") - F.col("batteryminvoltage")
    rule = ladder((spread > 600, 3), (spread > 500, 2), (spread > 400, 1))
    return rule_or_flag(_gated(F.col("volt_ok") & F.col("current").isNotNull(), rule), "batteryconsistencypoor")


def f5_factory_inspection() -> Column:
    spread = F.col("batterymaxvoltage") - F.col("batteryminvoltage")
    amps = F.abs(F.col("current"))
    rule = ladder((((spread > 60) & (amps <= 2000)) | ((spread > 90) & (amps > 2000)), 2))
    return rule_or_flag(_gated(F.col("volt_ok"), rule), None)


# Alarm types of the maker-5 single-frame rules.
F5_SINGLE_TYPES = ["monomerBatteryUnderVoltage", "monomerBatteryOverVoltage", "deviceTypeUnderVoltage",
                   "deviceTypeOverVoltage", "batteryConsistencyPoor", "outFactorySafetyInspection"]


def f5_single_levels() -> dict[str, Column]:
    """Alarm type -> level of every maker-5 single-frame rule."""
    return {
        "monomerBatteryUnderVoltage": f5_cell_undervoltage(),
        "monomerBatteryOverVoltage": f5_cell_overvoltage(),
        "deviceTypeUnderVoltage": f5_pack_undervoltage(),
        "deviceTypeOverVoltage": f5_pack_overvoltage(),
        "batteryConsistencyPoor": f5_cell_spread(),
        "outFactorySafetyInspection": f5_factory_inspection(),
    }


# Maker-5 flags that pass through at level 1 with no rule of their own.
F5_PASS_THROUGH_FLAGS = {"soclow": "socLow", "temperaturedifferential": "temperatureDifferential"}


# ------------------------------------------------- outlier and jump checks

def fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """(upper, lower) 1.5-IQR fences of readings with these quartiles."""
    return q3 + F.lit(1.5) * (q3 - q1), q1 - F.lit(1.5) * (q3 - q1)


def iqr_fences(values: Column, shift: int = 0) -> tuple[Column, Column]:
    """(upper, lower) 1.5-IQR fences of one frame's ascending readings, each
    reading shifted by ``shift`` first."""
    return fences(quantile_at(values, 0.25, shift=shift, presorted=True),
                  quantile_at(values, 0.75, shift=shift, presorted=True))


def outside(x: Column, upper: Column, lower: Column) -> Column:
    return (x > upper) | (x < lower)


def with_outlier_levels(frames: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``frames`` ready for both outlier checks in one pass, and the level that each check gives a frame."""
    # As in ``outliers``, explode keeps work from being repeated: first the sorting, then the quartiles.
    once = frames.select("*", F.explode(F.array(F.struct(
        ascending("cellvoltages").alias("cells"), ascending("probetemperatures").alias("probes")))).alias("_sorted"))
    quartiles = [quantile_at(F.col(f"_sorted.{name}"), at, shift=shift, presorted=True).alias(f"{name}_{q}")
                 for name, shift in (("cells", 0), ("probes", -40)) for q, at in (("q1", 0.25), ("q3", 0.75))]
    once = once.select("*", F.explode(F.array(F.struct(*quartiles))).alias("_quartiles")).drop("_sorted")

    def level(name: str, highest: str, lowest: str) -> Column:
        upper, lower = fences(F.col(f"_quartiles.{name}_q1"), F.col(f"_quartiles.{name}_q3"))
        return ladder((F.col(highest).isNotNull() & F.col(lowest).isNotNull() & (
            outside(F.col(highest), upper, lower) | outside(F.col(lowest), upper, lower)), 1))

    return once, {"abnormalVoltageData": level("cells", "batterymaxvoltage", "batteryminvoltage"),
                  "abnormalTemperatureData": level("probes", "maxtemperature", "mintemperature")}


def outliers(frames: DataFrame, readings: str, highest: str, lowest: str, shift: int = 0) -> DataFrame:
    """The frames whose summary values ``highest`` or ``lowest`` lie outside the
    IQR fences of their own ``readings``, with these fences, ``upper`` and ``lower``."""
    able = frames.where((F.size(readings) >= 2) & F.col(highest).isNotNull() & F.col(lowest).isNotNull())
    # A filter doesn't move below explode, so each frame's readings are sorted once.
    once = able.select("*", F.explode(F.array(ascending(readings))).alias("_sorted"))
    upper, lower = iqr_fences(F.col("_sorted"), shift)
    return once.where(outside(F.col(highest), upper, lower) | outside(F.col(lowest), upper, lower)).withColumns(
        {"upper": upper, "lower": lower}).drop("_sorted")


def cell_voltage_outliers(frames: DataFrame) -> DataFrame:
    """Frames with summary extremes outside the cells' fences."""
    return outliers(frames, "cellvoltages", "batterymaxvoltage", "batteryminvoltage")


def probe_temperature_outliers(frames: DataFrame) -> DataFrame:
    """Frames with summary temperatures outside the probes' fences."""
    return outliers(frames, "probetemperatures", "maxtemperature", "mintemperature", shift=-40)


def voltage_jump() -> Column:
    """Lowest cell below 2000 mV while the highest is reported."""
    return ladder(((F.col("batteryminvoltage") < 2000) & F.col("batterymaxvoltage").isNotNull(), 1))
