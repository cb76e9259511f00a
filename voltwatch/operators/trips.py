"""Charging and discharging trips from a vehicle's frames.

A trip ends at a state change, at a gap of 600 s or more within one state,
or at the vehicle's last frame; every frame belongs to the first end at or
after its time.  Trips whose end lies within 600 s of the newest frame
(the horizon) may still grow, so their frames are carried to the next run
instead of being reported.

Everything runs on the block-split sequence windows; the trip metrics are a
plain grouped aggregation with map-side partial aggregation, so a long trip
does not concentrate in one task either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.functions.clock import local_day_text
from voltwatch.functions.codes import charge_state
from voltwatch.operators.sequence import arrange, derive, drop_blocks, with_neighbours, with_running

KEY = ["vin"]
ORDER = ["ctime", "seq"]
TRIP_GAP_SECONDS = 600


def trip_input(rows: DataFrame) -> DataFrame:
    """Rows that can take part in trips: a vin and a positive clock."""
    return rows.where(F.col("vin").isNotNull() & F.col("ctime").isNotNull() & (F.col("ctime") > 0))


def with_despiked_state(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Arranges rows per vehicle and adds ``state`` (raw charge state) and
    ``charge_state``: a frame whose two neighbours agree with each other,
    and differ from its own non-null state, takes their state.  ``tasks`` is
    the number of tasks to spread the rows over."""
    seq = arrange(rows.withColumn("state", charge_state("chargestatus")), KEY, ORDER, tasks)
    seq = with_neighbours(seq, KEY, ORDER, {
        "_prev_state": ("state", -1), "_next_state": ("state", 1), "_next_rn": ("rn", 1)})
    both = (F.col("rn") > 1) & F.col("_next_rn").isNotNull()
    spike = (both & F.col("_prev_state").isNotNull() & (F.col("_prev_state") == F.col("_next_state"))
             & F.col("state").isNotNull() & (F.col("state") != F.col("_prev_state")))
    return derive(seq, {"charge_state": F.when(spike, F.col("_prev_state")).otherwise(F.col("state"))},
                  drop=["_prev_state", "_next_state"])


def with_trip_ends(seq: DataFrame, gap: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Adds ``is_end``, ``end_time`` (the first end at or after the frame)
    and ``prev_end`` (the end before, 0 for the first) per frame."""
    cs = F.col("charge_state")
    seq = with_neighbours(seq, KEY, ORDER, {"_next_cs": (cs, 1)})
    seq = with_running(seq, KEY, ORDER, {
        "_prev_1": ("last_before", F.when(cs == 1, F.col("ctime"))),
        "_prev_2": ("last_before", F.when(cs == 2, F.col("ctime"))),
        "_prev_n": ("last_before", F.when(cs.isNull(), F.col("ctime"))),
    })
    prev_same = (F.when(cs == 1, F.col("_prev_1")).when(cs == 2, F.col("_prev_2"))
                 .when(cs.isNull(), F.col("_prev_n")))
    last = F.col("_next_rn").isNull()
    change = cs.isNotNull() & F.col("_next_cs").isNotNull() & (cs != F.col("_next_cs"))
    long_gap = F.coalesce(F.col("ctime") - prev_same >= gap, F.lit(False))
    seq = derive(seq, {"is_end": last | F.coalesce(change, F.lit(False)) | long_gap})
    ends = F.when(F.col("is_end"), F.col("ctime"))
    seq = with_running(seq, KEY, ORDER, {
        "_tie_end": ("last", ends), "_next_end": ("first", ends), "_prev_end": ("last_before", ends),
    })
    end_time = F.when(F.col("_tie_end") == F.col("ctime"), F.col("ctime")).otherwise(F.col("_next_end"))
    return seq.withColumns({
        "end_time": end_time,
        "prev_end": F.coalesce(F.col("_prev_end"), F.lit(0).cast("long")),
    }).drop("_next_cs", "_prev_1", "_prev_2", "_prev_n", "_tie_end", "_next_end", "_prev_end", "_next_rn")


def assign_trips(rows: DataFrame, gap: int = TRIP_GAP_SECONDS, tasks: int | None = None) -> DataFrame:
    """Each usable row with its despiked state, trip end and end flag."""
    return drop_blocks(with_trip_ends(with_despiked_state(trip_input(rows), tasks), gap))


def trip_end_rows(assigned: DataFrame) -> DataFrame:
    """One row per distinct (vin, end_time) with the previous end time.

    Several frames can end a trip at the same instant; the first of them in
    (ctime, seq) order carries the end that came before that instant.
    """
    ends = assigned.where(F.col("is_end"))
    return (ends.groupBy("vin", F.col("ctime").alias("end_time"))
            .agg(F.min_by("prev_end", "rn").alias("prev_end")))


def cell_values() -> dict[str, Column]:
    """What trips need of a frame's cell readings: whether there are any, and their spread."""
    cells = F.col("cellvoltages")
    return {"has_cells": cells.isNotNull(),
            "spread": F.when(F.size(cells) > 0, F.array_max(cells) - F.array_min(cells)).otherwise(F.lit(0).cast("long"))}


def trip_metrics(assigned: DataFrame, horizon: int | F.Column, gap: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Metrics of finished trips (horizon - end_time > gap), from frames
    with cell readings (see ``cell_values``).  First and last values come from min/max of
    (ctime, value) pairs, so ties in ctime pick the smallest/largest value.
    """
    h = horizon if isinstance(horizon, F.Column) else F.lit(horizon)
    done = assigned.where((h - F.col("end_time") > gap) & F.col("has_cells"))
    agg = done.groupBy("vin", "charge_state", "end_time").agg(
        F.min("ctime").alias("start_time"),
        F.avg("current").alias("avg_curr"),
        F.max("current").alias("max_curr"),
        F.min("current").alias("min_curr"),
        F.max(F.struct(F.col("ctime"), F.col("soc"))).alias("_last_soc"),
        F.min(F.struct(F.col("ctime"), F.col("soc"))).alias("_first_soc"),
        F.max(F.struct(F.col("ctime"), F.col("voltage"))).alias("_last_volt"),
        F.max(F.struct(F.col("ctime"), F.col("spread"))).alias("_last_spread"),
    )
    trips = agg.select(
        "vin", F.col("charge_state").cast("int").alias("charge_state"), "start_time", "end_time",
        (F.col("end_time") - F.col("start_time")).alias("duration"),
        "avg_curr", "max_curr", "min_curr",
        (F.col("_last_soc.soc") - F.col("_first_soc.soc")).alias("soc_diff"),
        F.col("_last_volt.voltage").alias("end_volt"),
        F.col("_last_spread.spread").alias("end_volt_diff"),
        local_day_text("start_time").alias("day_of_year"))
    return trips.where(F.col("duration") > 0)


def unfinished_seqs(assigned: DataFrame, horizon: int | F.Column, gap: int = TRIP_GAP_SECONDS) -> DataFrame:
    """seq of every row whose trip may still grow (horizon - end_time <= gap)."""
    h = horizon if isinstance(horizon, F.Column) else F.lit(horizon)
    return assigned.where(h - F.col("end_time") <= gap).select("seq").distinct()
