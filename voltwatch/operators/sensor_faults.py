"""Sensor faults: lost sense wires, invalid readings and swapped wires.

Each detector is a boolean Column that is never null.  Together they decide
whether a frame's voltage and temperature readings can be trusted by the
threshold rules (the sensor gates).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.functions.arrays import array_total, col_of, idiv, truncated_mean

CELLS = "cellvoltages"
PROBES = "probetemperatures"

# Alarm types raised by the detectors, all at level 2.
VOLTAGE_WIRE_LOST = "voltageLineFall"
PROBE_WIRE_LOST = "tempLineFall"
VOLTAGE_READING_INVALID = "abnormalVoltage"
PROBE_READING_INVALID = "abnormalTemperature"
ADJACENT_CELL_FAULT = "isAdjacentMonomerAbnormal"
SENSOR_FAULT_LEVEL = 2

PROBE_OFFSET = 40


def _nz(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def wire_lost(values: Column | str, plausible_mean: int, offset: int = 0) -> Column:
    """Missing, empty or all-zero array; or a zero among readings whose
    non-zero truncated mean (minus ``offset``) is at least ``plausible_mean``.

    Native array functions decide the common cases; the element-wise sum
    (an interpreted lambda) runs only for arrays that contain a zero.
    """
    a = col_of(values)
    all_zero = (F.array_max(a) == 0) & (F.array_min(a) == 0)
    live = F.size(F.array_remove(a, 0))
    mean_ok = F.when(F.array_contains(a, 0) & (live > 0),
                     idiv(array_total(a), live.cast("long")) - offset >= plausible_mean)
    return a.isNull() | (F.size(a) == 0) | _nz(all_zero) | _nz(mean_ok)


def reading_invalid(values: Column | str, invalid_from: int, healthy_max_mean: int) -> Column:
    """Some reading at or above ``invalid_from``, and either all are, or the
    truncated mean of the valid readings is at most ``healthy_max_mean``.

    The lambda that averages the valid readings runs only when the largest
    reading is invalid and the smallest is not.
    """
    a = col_of(values)
    some_bad = F.array_max(a) >= invalid_from
    all_bad = F.array_min(a) >= invalid_from
    valid_mean = truncated_mean(F.filter(a, lambda x: x < invalid_from))
    mixed = F.when(some_bad & ~all_bad, valid_mean <= healthy_max_mean)
    return _nz(some_bad & all_bad) | _nz(mixed)


def voltage_wire_lost(cells: Column | str = CELLS) -> Column:
    """Lost cell-voltage sense wire (mean of the live cells >= 2000 mV)."""
    return wire_lost(cells, 2000)


def probe_wire_lost(probes: Column | str = PROBES) -> Column:
    """Lost temperature probe (mean of the live probes >= -15 degrees C)."""
    return wire_lost(probes, -15, offset=PROBE_OFFSET)


def voltage_reading_invalid(cells: Column | str = CELLS) -> Column:
    """Cell readings of 4800 mV or more not explained by a healthy rest."""
    return reading_invalid(cells, 4800, 3600)


def probe_reading_invalid(probes: Column | str = PROBES) -> Column:
    """Raw probe readings of 165 or more not explained by a healthy rest."""
    return reading_invalid(probes, 165, 125)


def adjacent_cell_fault(cells: Column | str = CELLS, hi: Column | None = None,
                        lo: Column | None = None, last_hi: Column | None = None) -> Column:
    """A shared or swapped sense wire.

    With hi and lo the extremes, the last cell holding hi has a neighbour x
    that is low by at least 95 % of the spread, while the other cells sit
    near the midpoint of hi and x (within 100 mV of their truncated mean).
    ``hi``, ``lo`` and ``last_hi`` may be passed as precomputed columns.
    """
    a = col_of(cells)
    hi = F.array_max(a) if hi is None else hi
    lo = F.array_min(a) if lo is None else lo
    last_hi = (F.size(a) - F.array_position(F.reverse(a), hi)) if last_hi is None else last_hi

    def neighbour_fits(x: Column) -> Column:
        rest = F.filter(a, lambda c: (c != hi) & (c != x))
        return _nz((hi - x >= F.lit(0.95) * (hi - lo))
                   & (F.size(rest) > 0)
                   & (F.abs(idiv(hi + x, F.lit(2).cast("long")) - truncated_mean(rest)) <= 100))

    before = F.get(a, (last_hi - 1).cast("int"))
    after = F.get(a, (last_hi + 1).cast("int"))
    shape = (F.size(a) > 0) & (hi >= 3000) & (lo <= 3400) & (hi - lo > 300)
    # The neighbour test walks the array; it runs only for frames whose
    # spread already has the right shape.
    return _nz(F.when(_nz(shape), neighbour_fits(before) | neighbour_fits(after)))


def with_sensor_checks(frames: DataFrame) -> DataFrame:
    """Adds the five detector flags and the gates ``volt_ok`` / ``temp_ok``.

    Work is staged in separate projections (array extremes, then detectors,
    then gates) so each array lambda is evaluated once per frame and the
    rules that read the gates refer to a column, not to a copy of the
    detector expressions.
    """
    cells = F.col(CELLS)
    stats = frames.withColumns({
        "_hi": F.array_max(cells),
        "_lo": F.array_min(cells),
    }).withColumn("_last_hi", F.when(
        (F.col("_hi") - F.col("_lo") > 300),
        F.size(cells) - F.array_position(F.reverse(cells), F.col("_hi"))))
    checked = stats.withColumns({
        "f_voltage_wire_lost": voltage_wire_lost(),
        "f_probe_wire_lost": probe_wire_lost(),
        "f_voltage_reading_invalid": voltage_reading_invalid(),
        "f_probe_reading_invalid": probe_reading_invalid(),
        "f_adjacent_cell_fault": adjacent_cell_fault(
            cells, F.col("_hi"), F.col("_lo"), F.col("_last_hi")),
    }).drop("_hi", "_lo", "_last_hi")
    return checked.withColumns({
        "volt_ok": ~(F.col("f_voltage_wire_lost") | F.col("f_voltage_reading_invalid")
                     | F.col("f_adjacent_cell_fault")),
        "temp_ok": ~(F.col("f_probe_wire_lost") | F.col("f_probe_reading_invalid")),
    })


# Detector flag column -> alarm type.
SENSOR_FAULT_TYPES = {
    "f_voltage_wire_lost": VOLTAGE_WIRE_LOST,
    "f_probe_wire_lost": PROBE_WIRE_LOST,
    "f_voltage_reading_invalid": VOLTAGE_READING_INVALID,
    "f_probe_reading_invalid": PROBE_READING_INVALID,
    "f_adjacent_cell_fault": ADJACENT_CELL_FAULT,
}


def sensor_fault_levels() -> dict[str, Column]:
    """Alarm type -> level (2 when the detector fires, else 0)."""
    return {alarm: F.when(F.col(flag), F.lit(SENSOR_FAULT_LEVEL)).otherwise(F.lit(0))
            for flag, alarm in SENSOR_FAULT_TYPES.items()}
