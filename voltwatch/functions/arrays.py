"""Statistics of one frame's sensor arrays, as native array expressions.

Cell voltages are in mV; probe temperatures are degrees C plus 40, with 0
meaning a lost wire.  Everything here runs inside the JVM; no Python touches
a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero; null when b is 0 or null."""
    return F.when(b != 0, F.call_function("div", a, b))


def array_total(a: Column | str) -> Column:
    """Sum of the values as a 64-bit integer (0 for an empty array)."""
    return F.aggregate(col_of(a), F.lit(0).cast("long"), lambda acc, x: acc + x)


def truncated_mean(a: Column | str) -> Column:
    """Integer mean truncated toward zero; null for a null or empty array."""
    arr = col_of(a)
    return idiv(array_total(arr), F.size(arr).cast("long"))


def extreme_or_zero(a: Column | str, largest: bool = True) -> Column:
    """Largest (or smallest) value; 0 for an empty array, null for null."""
    arr = col_of(a)
    ext = F.array_max(arr) if largest else F.array_min(arr)
    return F.when(arr.isNotNull(), F.coalesce(ext, F.lit(0).cast("long")))


def ascending(a: Column | str) -> Column:
    """The values in ascending order, nulls last.

    ``sort_array`` sorts plain numbers, many times faster than the comparison
    function of ``array_sort``, if an array can't hold nulls; so only those that
    do, which are rare, are sorted the other way.
    """
    arr = col_of(a)
    full = F.array_compact(arr)
    return F.when(F.size(full) < F.size(arr), F.array_sort(arr)).otherwise(F.sort_array(full))


def quantile_at(a: Column | str, fraction: float, shift: int = 0, presorted: bool = False) -> Column:
    """Linear interpolation at 0-based position fraction * (n - 1) of the
    sorted values (each shifted by ``shift``); null below two values.
    Pass an already sorted array with ``presorted`` to sort only once."""
    arr = col_of(a)
    srt = arr if presorted else ascending(arr)
    n = F.size(arr)
    p = F.lit(fraction) * (n - 1)
    i = F.floor(p).cast("int")
    lo = F.get(srt, i) + shift
    hi = F.coalesce(F.get(srt, i + 1) + shift, lo)
    return F.when(n >= 2, lo + (p - i) * (hi - lo))


def sensor_array_text(a: Column | str) -> Column:
    """Integers as compact JSON text, ``[3300,3301]``; null stays null."""
    return F.to_json(col_of(a))


def parse_sensor_array(text: Column | str) -> Column:
    """``[1,2]`` text to integers; null, or text of two characters or fewer,
    gives null."""
    t = col_of(text)
    return F.when(F.length(F.trim(t)) > 2, F.from_json(F.trim(t), "array<bigint>"))
