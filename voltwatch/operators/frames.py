"""Common preparation of frame rows: routing, clock and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwatch.functions.clock import event_time
from voltwatch.functions.codes import factory_code, rule_profile

CLOCK_COLUMNS = ["year", "month", "day", "hours", "minutes", "seconds"]


def with_routing(frames: DataFrame) -> DataFrame:
    """Adds ``factory`` (maker code as int) and ``profile`` (rule set)."""
    return (frames.withColumn("factory", factory_code("vehiclefactory"))
            .withColumn("profile", rule_profile("factory")))


def with_event_time(frames: DataFrame, name: str = "ctime") -> DataFrame:
    """Adds the frame time in epoch seconds, null for an invalid clock."""
    return frames.withColumn(name, event_time())


def one_per_frame(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drops repeated output rows of a re-loaded frame.

    Rows stored twice carry the same ``seq`` and identical content, so any
    result computed from them is identical too.  De-duplicating the (narrow)
    result instead of the 83-column input shuffles only what a job emits.
    """
    return rows.dropDuplicates(keys or ["seq"])


def profile_frames(frames: DataFrame, profiles: list[str]) -> DataFrame:
    """Frames routed to one of the given rule profiles."""
    return with_routing(frames).where(F.col("profile").isin(*profiles))
