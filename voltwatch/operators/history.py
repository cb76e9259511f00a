"""Maker-5 rules that compare a frame with the vehicle's previous frames.

All of them read the same ordered history: each vehicle's frames with a
valid clock, ordered by (ctime, seq), numbered from 1 (``rn``).  The history
is built once with the block-split windows of ``sequence`` and every rule is
a column over it, so the whole rule set costs one shuffle of a narrow
projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.functions.arrays import idiv
from voltwatch.operators.frame_rules import flag, ladder
from voltwatch.operators.sequence import arrange, drop_blocks, with_neighbours, with_running
from voltwatch.operators.soc import curve_table, soc_estimate

KEY = ["vin"]
ORDER = ["ctime", "seq"]

# The invalid marker of the reported highest cell voltage.
INVALID_VMAX = 65534
# Collection faults are counted inside blocks of this many frames, from rn 2.
COLLECTION_BLOCK = 20

# Columns the cross-frame rules read from a frame.
HISTORY_INPUTS = [
    "seq", "vin", "ctime", "soc", "current", "totalvoltage", "maxtemperature",
    "batterymaxvoltage", "batteryminvoltage", "temperature", "insulationresistance",
    "socjump", "sochigh", "batteryhightemperature", "insulation", "longitude", "latitude",
]


# What each cross-frame rule reads of a frame besides seq, vin and ctime.
RULE_INPUTS = {
    "socJump": ["soc", "current", "socjump"],
    "socHigh": ["soc", "current", "maxtemperature", "batterymaxvoltage", "sochigh"],
    "socNotBalance": ["current", "temperature", "batterymaxvoltage", "batteryminvoltage"],
    "batteryHighTemperature": ["maxtemperature", "batterymaxvoltage", "batteryminvoltage", "totalvoltage",
                               "insulationresistance", "batteryhightemperature", "temp_ok"],
    "electricBoxWithWater": ["totalvoltage", "insulationresistance", "volt_ok"],
    "abnormalCollect": ["batterymaxvoltage"],
    "insulation": ["totalvoltage", "insulationresistance", "insulation"],
}


def ohms_per_volt() -> Column:
    """Insulation resistance per volt of pack voltage, in 64-bit arithmetic;
    null when the pack voltage is 0 or missing."""
    v = F.col("totalvoltage")
    return F.when(v != 0, F.col("insulationresistance").cast("long") * 1000 / (v / F.lit(1000.0)))


def insulation_badness() -> Column:
    """3 or 2 for a frame with weak insulation for its pack voltage, else 0."""
    r, v, opv = F.col("insulationresistance"), F.col("totalvoltage"), ohms_per_volt()
    low_v = ladder(((r > 0) & (v <= 1_000_000) & (opv < 100), 3),
                   ((r > 0) & (v <= 1_000_000) & (opv < 500), 2),
                   ((r > 0) & (v > 1_000_000) & (r < 35), 3),
                   ((r > 0) & (v > 1_000_000) & (r < 175), 2))
    return low_v


def vehicle_history(frames: DataFrame, tasks: int | None = None, checkpoint: bool = True) -> DataFrame:
    """Each frame with ``rn``, ``dt`` and the previous frame's values.

    ``frames`` must carry ``ctime`` (non-null) and the columns that the rules
    asked for read (``RULE_INPUTS``); the others' are null in the result.
    Repeated copies of a frame are kept once.
    """
    arranged = arrange(frames, KEY, ORDER, tasks, checkpoint=checkpoint)
    previous = {"prev_ctime": "ctime", "prev_seq": "seq", "prev_soc": "soc", "prev_totalvoltage": "totalvoltage",
                "prev_maxtemperature": "maxtemperature"}
    neighbours = {name: (c, -1) for name, c in previous.items() if c in frames.columns}
    if {"totalvoltage", "insulationresistance"} <= set(frames.columns):
        neighbours["prev_badness"] = (insulation_badness(), -1)
    scanned = with_neighbours(arranged, KEY, ORDER, neighbours)
    if "batterymaxvoltage" in frames.columns:
        invalid = F.coalesce(F.col("batterymaxvoltage") >= INVALID_VMAX, F.lit(False))
        scanned = with_running(scanned, KEY, ORDER, {"last_valid_rn": ("last", F.when(~invalid, F.col("rn")))})
    flags = {"socjump", "sochigh", "batteryhightemperature", "insulation", "volt_ok", "temp_ok"}
    unread = {*previous, "prev_badness", "last_valid_rn", *(c for inputs in RULE_INPUTS.values() for c in inputs)} - set(scanned.columns)
    scanned = scanned.withColumns({c: F.lit(None).cast("boolean" if c in flags else "long") for c in sorted(unread)})
    return drop_blocks(scanned).withColumn(
        "dt", F.when(F.col("rn") >= 2, F.col("ctime") - F.col("prev_ctime")))


def _fired(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def soc_jump() -> tuple[Column, Column, Column]:
    """(level, soc_jump_value, soc_jump_time): charge jumps by 8 points or
    more within 30 s under more than 30 A."""
    d_soc = F.abs(F.col("soc") - F.col("prev_soc"))
    fired = _fired((F.col("rn") >= 2) & (d_soc >= 8) & (F.abs(F.col("current")) > 30000)
                   & (F.col("dt") > 0) & (F.col("dt") < 30))
    level = F.when(fired, F.lit(2)).when(flag("socjump"), F.lit(1)).otherwise(F.lit(0))
    return level, F.when(fired, d_soc.cast("double")), F.when(fired, F.col("dt"))


def _after_rest() -> Column:
    return (F.col("rn") >= 2) & (F.col("current") == 0) & F.col("dt").between(3600, 86400)


def soc_overstated() -> tuple[Column, Column, Column]:
    """(level, soc_high_value, soc_high_time): after a rest of 1 h to 1 day,
    reported charge exceeds the voltage-based estimate by 10 points.
    Reads the staged columns ``_e`` (soc minus estimate) and ``_s``."""
    e, s = F.col("_e"), F.col("_s")
    base = _fired(_after_rest() & (F.col("soc") <= 40))
    strong = base & _fired(e - s >= 10)
    weak = base & ~strong & _fired(e >= 10)
    level = (F.when(strong, F.lit(2)).when(weak, F.lit(1))
             .when(flag("sochigh"), F.lit(1)).otherwise(F.lit(0)))
    value = F.when(strong, e - s).when(weak, e)
    return level, value, F.when(strong | weak, F.col("dt"))


def soc_imbalance() -> tuple[Column, Column, Column]:
    """(level, soc_diff_value, soc_notbalance_time): after a rest, the charge
    estimated from the highest and the lowest cell differs by 10 points.
    Reads the staged column ``_d`` (difference of the two estimates)."""
    d = F.col("_d")
    fired = _fired(_after_rest() & (d >= 10))
    return F.when(fired, F.lit(1)).otherwise(F.lit(0)), F.when(fired, d), F.when(fired, F.col("dt"))


def temperature_surge() -> tuple[Column, Column]:
    """(level, temperature_diff): the hottest reading jumps while the cell
    spread is wide and the insulation weak."""
    d = F.abs(F.col("maxtemperature") - F.col("prev_maxtemperature"))
    base = _fired((F.col("rn") >= 2) & F.col("temp_ok")
                  & (F.col("batterymaxvoltage") - F.col("batteryminvoltage") >= 400)
                  & (F.col("_opv") <= 500)
                  & F.col("maxtemperature").isNotNull() & F.col("prev_maxtemperature").isNotNull())
    rule = F.when(~base, F.lit(0)).otherwise(
        ladder(((d > 30) | (F.col("maxtemperature") == 87), 3), (d > 20, 2), (d >= 15, 1)))
    level = F.when(rule > 0, rule).when(flag("batteryhightemperature"), F.lit(1)).otherwise(F.lit(0))
    return level, F.when(rule > 0, d)


def water_ingress() -> tuple[Column, Column]:
    """(level, total_voltage_drop_rate): pack voltage rising faster than
    0.05 V/s within 15 s while insulation is weak."""
    v, pv = F.col("totalvoltage"), F.col("prev_totalvoltage")
    rate = (v - pv) / F.lit(1000.0) / F.col("dt")
    fired = _fired((F.col("rn") >= 2) & F.col("volt_ok")
                   & v.between(100000, 500000) & pv.between(100000, 500000)
                   & (F.col("_opv") < 500) & (F.col("dt") > 0) & (F.col("dt") <= 15)
                   & (rate > 0.05))
    return F.when(fired, F.lit(1)).otherwise(F.lit(0)), F.when(fired, rate)


def collection_fault() -> Column:
    """Level 1 on the 5th and 2 on the 8th consecutive frame whose highest
    cell voltage sits at the invalid marker, counted within blocks of 20
    frames from rn 2."""
    rn = F.col("rn")
    block_start = F.when(rn >= 2, idiv(rn - 2, F.lit(COLLECTION_BLOCK).cast("long")) * COLLECTION_BLOCK + 2
                         ).otherwise(F.lit(1))
    run = rn - F.greatest(F.coalesce(F.col("last_valid_rn"), F.lit(0)), block_start - 1)
    return ladder((run == 5, 1), (run == 8, 2))


def insulation_pairs() -> Column:
    """Insulation judged on fixed pairs (rn 2-3, 4-5, ...): both frames bad
    alarms at the later frame's badness; frame 1 keeps the vehicle flag."""
    rn = F.col("rn")
    bad = F.col("_bad")
    paired = (rn >= 3) & (rn % 2 == 1) & (bad > 0) & (F.coalesce(F.col("prev_badness"), F.lit(0)) > 0)
    return (F.when(paired, bad)
            .when((rn == 1) & flag("insulation"), F.lit(1))
            .otherwise(F.lit(0)))


def with_history_rules(history: DataFrame, curve) -> DataFrame:
    """Adds a level column ``lv_<type>`` per cross-frame rule and the rule
    diagnostics (null unless the rule fired).

    The charge estimates and the resistance ratio are staged as columns
    first, so each curve lookup runs once per frame.
    """
    table = F.col("_curve")
    # Curve lookups walk the calibration arrays; they are needed only after
    # a rest with no current, so other frames skip them.
    rested = F.coalesce(_after_rest(), F.lit(False))
    staged = history.withColumn("_curve", curve_table(curve)).withColumns({
        "_est_hi_tmax": F.when(rested & (F.col("soc") <= 40), soc_estimate(
            curve, F.col("maxtemperature"), F.col("batterymaxvoltage"), table)),
        "_est_hi_tavg": F.when(rested, soc_estimate(
            curve, F.col("temperature"), F.col("batterymaxvoltage"), table)),
        "_est_lo_tavg": F.when(rested, soc_estimate(
            curve, F.col("temperature"), F.col("batteryminvoltage"), table)),
        "_opv": ohms_per_volt(),
        "_bad": insulation_badness(),
    }).withColumns({
        "_e": F.col("soc") - F.col("_est_hi_tmax"),
        "_s": idiv(F.col("dt"), F.lit(1800).cast("long")) * F.lit(0.25),
        "_d": F.col("_est_hi_tavg") - F.col("_est_lo_tavg"),
    })
    jump_l, jump_v, jump_t = soc_jump()
    high_l, high_v, high_t = soc_overstated()
    bal_l, bal_v, bal_t = soc_imbalance()
    surge_l, surge_d = temperature_surge()
    water_l, water_r = water_ingress()
    return staged.withColumns({
        "lv_socJump": jump_l, "soc_jump_value": jump_v, "soc_jump_time": jump_t,
        "lv_socHigh": high_l, "soc_high_value": high_v, "soc_high_time": high_t,
        "lv_socNotBalance": bal_l, "soc_diff_value": bal_v, "soc_notbalance_time": bal_t,
        "lv_batteryHighTemperature": surge_l, "temperature_diff": surge_d,
        "lv_electricBoxWithWater": water_l, "total_voltage_drop_rate": water_r,
        "lv_abnormalCollect": collection_fault(),
        "lv_insulation": insulation_pairs(),
    }).drop("_curve", "_est_hi_tmax", "_est_hi_tavg", "_est_lo_tavg", "_opv", "_bad", "_e", "_s", "_d")


HISTORY_TYPES = ["socJump", "socHigh", "socNotBalance", "batteryHighTemperature",
                 "electricBoxWithWater", "abnormalCollect", "insulation"]
