"""Frame clocks: wall-clock parts to epoch seconds, and day labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vehicles report local wall-clock time; the fleet's clock is UTC+8.
LOCAL_OFFSET = "+08:00"
LOCAL_OFFSET_SECONDS = 8 * 3600


def event_time(year: Column | str = "year", month: Column | str = "month",
               day: Column | str = "day", hours: Column | str = "hours",
               minutes: Column | str = "minutes", seconds: Column | str = "seconds",
               offset: str = LOCAL_OFFSET) -> Column:
    """Epoch seconds of the two-digit-year local clock, null when invalid.

    Every part is range-checked first, so nothing rolls over: month 13,
    hour 24 or second 60 give null rather than a later time.  Impossible
    dates such as 30 February give null through ``try_make_timestamp``.
    """
    y, mo, d, h, mi, s = (F.col(c) if isinstance(c, str) else c
                          for c in (year, month, day, hours, minutes, seconds))
    valid = (y.between(0, 7999) & mo.between(1, 12) & d.between(1, 31)
             & h.between(0, 23) & mi.between(0, 59) & s.between(0, 59))
    stamp = F.try_make_timestamp(
        (y + 2000).cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"),
        mi.cast("int"), s.cast("decimal(16,6)"), F.lit(offset))
    return F.when(valid, F.unix_seconds(stamp))


def day_label_midnight(label: Column | str = "yyyymmdd") -> Column:
    """Epoch seconds of local midnight of a ``yyyyMMdd`` label, else null."""
    date = label_date(label)
    return F.unix_date(date).cast("long") * 86400 - LOCAL_OFFSET_SECONDS


def label_date(label: Column | str = "yyyymmdd") -> Column:
    """The date of an eight-digit ``yyyyMMdd`` label, null if not a real date."""
    col = F.col(label) if isinstance(label, str) else label
    ok = col.rlike(r"^[0-9]{8}$")
    return F.when(ok, F.try_make_timestamp_ntz(
        F.substring(col, 1, 4).cast("int"), F.substring(col, 5, 2).cast("int"),
        F.substring(col, 7, 2).cast("int"), F.lit(0), F.lit(0),
        F.lit(0).cast("decimal(16,6)")).cast("date"))


def local_day_text(epoch_seconds: Column | str) -> Column:
    """``yyyy-MM-dd`` of an epoch-seconds instant on the local clock."""
    col = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    days = F.floor((col + LOCAL_OFFSET_SECONDS) / 86400).cast("int")
    return F.date_from_unix_date(days).cast("string")


def label_as_day_text(label: Column | str = "yyyymmdd") -> Column:
    """A ``yyyyMMdd`` label rewritten as ``yyyy-MM-dd`` text (no validation)."""
    col = F.col(label) if isinstance(label, str) else label
    return F.concat_ws("-", F.substring(col, 1, 4), F.substring(col, 5, 2),
                       F.substring(col, 7, 2))
