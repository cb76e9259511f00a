"""State-of-charge estimate from the open-circuit-voltage (OCV) curve.

The curve is a calibration table: for each temperature, cell voltages at
100 %, 95 %, ..., 0 % charge, strictly descending.  It does not grow with the
fleet, so it is read once (after checking its size) and compiled into a
single native CASE expression: no join and no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Temperatures outside this range use the nearest end of the curve.
CURVE_MIN_TEMP = -30
CURVE_MAX_TEMP = 55
MAX_CURVE_ROWS = 10_000


def load_curve(curve: DataFrame, max_rows: int = MAX_CURVE_ROWS) -> list[tuple[int, list[int]]]:
    """The curve rows (temp_c, mv), ascending by temperature, size-checked."""
    rows = curve.select("temp_c", "mv").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"OCV curve has more than {max_rows} rows; it is meant to be a small table")
    if not rows:
        raise ValueError("OCV curve is empty")
    return sorted((int(r["temp_c"]), [int(v) for v in r["mv"]]) for r in rows)


def curve_table(curve_rows: list[tuple[int, list[int]]]) -> Column:
    """The curve as one array-of-arrays literal, coldest row first."""
    return F.expr("array(" + ", ".join(
        "array(" + ", ".join(f"{v}L" for v in mv) + ")" for _, mv in curve_rows) + ")")


def curve_points(curve_rows: list[tuple[int, list[int]]], temp: Column,
                 table: Column | None = None) -> Column:
    """The voltage points of the curve row nearest to ``temp`` (clamped).

    The row index is the number of midpoints between neighbouring curve
    temperatures that ``temp`` exceeds, so a temperature exactly halfway
    takes the colder row.  ``table`` may be a column already holding
    ``curve_table(curve_rows)``, so several lookups share one literal.
    """
    t = F.least(F.greatest(temp, F.lit(CURVE_MIN_TEMP)), F.lit(CURVE_MAX_TEMP))
    mids = [(t0 + t1) / 2.0 for (t0, _), (t1, _) in zip(curve_rows, curve_rows[1:])]
    mids_sql = ("array(" + ", ".join(f"CAST({m!r} AS DOUBLE)" for m in mids) + ")") if mids \
        else "CAST(array() AS array<double>)"
    index = F.size(F.filter(F.expr(mids_sql), lambda m: t > m))
    return F.get(curve_table(curve_rows) if table is None else table, index)


def interpolate(points: Column, volt: Column) -> Column:
    """Charge in percent for ``volt`` on descending ``points`` (100 % first).

    At or below the last point 0, at or above the first 100, else linear
    between the first point at or below ``volt`` and the one before it.
    """
    n = F.size(points)
    step = F.lit(100.0) / (n - 1)
    j = F.size(F.filter(points, lambda x: x > volt))
    at_j = F.get(points, j)
    before_j = F.get(points, j - 1)
    inside = (F.lit(100.0) - step * j) + step * (volt - at_j) / (before_j - at_j)
    return (F.when(volt.isNull() | points.isNull(), F.lit(None).cast("double"))
            .when(volt <= F.get(points, n - 1), F.lit(0.0))
            .when(volt >= F.get(points, 0), F.lit(100.0))
            .otherwise(inside))


def soc_estimate(curve_rows: list[tuple[int, list[int]]], temp: Column, volt: Column,
                 table: Column | None = None) -> Column:
    """Estimated charge (%) of a cell at ``volt`` mV and ``temp`` degrees C."""
    return F.when(temp.isNotNull() & volt.isNotNull(),
                  interpolate(curve_points(curve_rows, temp, table), volt))
