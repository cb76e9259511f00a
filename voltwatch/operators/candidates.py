"""Alarm candidates: one row per (frame, alarm type) that a frame raises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.functions.catalogue import FLAG_ALARMS
from voltwatch.operators.frame_rules import flag


def fan_out(frames: DataFrame, levels: dict[str, Column], keep: list[str | Column]) -> DataFrame:
    """One row per frame and alarm type whose level is above 0.

    All levels go into one array of (type, level) structs that is filtered
    and inlined, so the fan-out is a single generator with no extra shuffle.
    """
    arr = F.array(*[F.struct(F.lit(t).alias("alarm_type"), lv.cast("int").alias("level"))
                    for t, lv in levels.items()])
    return frames.select(*keep, F.inline(F.filter(arr, lambda x: x["level"] > 0)))


def device_level() -> Column:
    """The frame's own alarm level when it is 1-3, else 1."""
    lv = F.col("level")
    return F.when(lv.between(1, 3), lv.cast("int")).otherwise(F.lit(1))


def device_flag_levels() -> dict[str, Column]:
    """For makers without rules: each raised catalogue flag at the frame's level."""
    return {alarm: F.when(flag(col), device_level()).otherwise(F.lit(0))
            for col, alarm in FLAG_ALARMS.items()}
