"""Frame cleaning jobs."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltwatch.operators import cleaning as cl
from voltwatch.operators.cleaning import fold_group
from voltwatch.operators.frames import with_event_time, with_routing
from voltwatch.operators.sequence import BLOCK, is_one_block, split
from voltwatch.plans.common import CLOCK, SQL_EVENT_TIME
from voltwatch.session import run_folder, ship_with_tasks
from voltwatch.sources.tables import frames


def fill_sensor_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost cell and probe arrays replaced by the latest earlier usable ones."""
    df = with_event_time(frames(spark, tables_dir).select(
        "seq", "vin", *CLOCK, "cellvoltages", "probetemperatures"))
    out = cl.fill_sensor_arrays(df.where(F.col("vin").isNotNull()))
    return out.select("seq", "vin", "cellvoltages", "probetemperatures")


FILL_SENSOR_ARRAYS_SQL = f"""
with clocked as (
  select distinct seq, vin, {SQL_EVENT_TIME} as ctime, cellvoltages, probetemperatures from frames
), marked as (
  select *, case when len(cellvoltages) > 0 and list_min(cellvoltages) <> 0 and list_max(cellvoltages) <> 0 then cellvoltages end as cells,
         case when len(probetemperatures) > 0 and list_max(probetemperatures) <> 0 then probetemperatures end as probes
  from clocked where ctime is not null
), filled as (
  select seq, vin, last_value(cells ignore nulls) over w as cellvoltages, last_value(probes ignore nulls) over w as probetemperatures
  from marked window w as (partition by vin order by ctime, seq rows between unbounded preceding and current row)
)
select * from filled where cellvoltages is not null and probetemperatures is not null
"""


def _fold_blocks(rows: DataFrame, entries: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """Folds each block of a vehicle's frames from the frame accepted before it.

    ``entries`` holds that frame as ``state``; blocks without one start empty.
    Gives the cleaned frames and, for each block, a row without ``seq`` that
    says from which state it started and with which it ended.
    """
    ship_with_tasks()
    schema = f"{cl.CLEAN_SCHEMA}, {BLOCK} int, _entry string, _state string"
    columns = [c.split()[0] for c in schema.split(", ")]

    def fold(key: tuple, frames: pd.DataFrame, carried: pd.DataFrame) -> pd.DataFrame:
        entry = carried["state"].iloc[0] if len(carried) else None
        cleaned, last = fold_group(frames, entry, years)
        end = {"vin": key[0], "_entry": entry, "_state": json.dumps(last) if last else None}
        block = dict.fromkeys(columns) | {BLOCK: int(key[1])}  # pandas would make missing values numbers
        return pd.DataFrame([block | row for row in (*cleaned, end)], dtype=object)

    return rows.groupBy("vin", BLOCK).cogroup(entries.groupBy("vin", BLOCK)).applyInPandas(fold, schema)


def clean_frames(frames_df: DataFrame, out_dir: str, years: tuple[int, ...] = (21,),
                 state: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Runs the cleaning fold in time order for every vehicle.

    Vehicles with far more frames than others are cut into blocks, and all
    blocks are folded at once, the later ones as if nothing came before them.
    A block whose predecessor ended in another state than the block started
    from is folded again from that state, until all states meet.  As the last
    accepted frame soon depends on recent frames only, that mostly takes one
    repetition; it can't take more than there are blocks of one vehicle.

    ``state`` holds the last accepted frame of each vehicle from an earlier
    run.  Cleaned rows go to ``out_dir/frames`` and the final state to
    ``out_dir/state``; ``out_dir`` must not hold them yet.
    """
    spark = frames_df.sparkSession
    df = frames_df.where(F.col("ctime").isNotNull() & F.col("vin").isNotNull()).select(*cl.FOLD_COLUMNS)
    rows = split(df, cl.KEY, cl.ORDER, tasks)
    state = state if state is not None else spark.createDataFrame([], cl.STATE_SCHEMA)
    folded = _fold_blocks(rows, state.withColumn(BLOCK, F.lit(0)), years).checkpoint(eager=True)
    earlier = F.lag("_state").over(Window.partitionBy("vin").orderBy(BLOCK))
    while not is_one_block(rows):
        ends = folded.where(F.col("seq").isNull()).withColumn("state", earlier)
        # Only vehicles that are cut have later blocks, fewer than twice the tasks in all.
        stale = ends.where((F.col(BLOCK) > 0) & ~F.col("state").eqNullSafe(F.col("_entry"))).select(
            "vin", BLOCK, "state").checkpoint(eager=True)
        if stale.isEmpty():
            break
        blocks = F.broadcast(stale.select("vin", BLOCK))
        again = _fold_blocks(rows.join(blocks, ["vin", BLOCK], "left_semi"), stale, years).checkpoint(eager=True)
        folded = folded.join(blocks, ["vin", BLOCK], "left_anti").unionByName(again)

    out = out_dir.rstrip("/")
    folded.where(F.col("seq").isNotNull()).drop(BLOCK, "_entry", "_state").write.mode("error").parquet(f"{out}/frames")
    (folded.where(F.col("seq").isNull()).groupBy("vin").agg(F.max_by("_state", BLOCK).alias("state"))
     .where(F.col("state").isNotNull()).write.mode("error").parquet(f"{out}/state"))
    return spark.read.parquet(f"{out}/frames")


def frame_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's frames repaired in time order from the last accepted
    repaired frame, with recomputed pack summaries."""
    df = with_routing(frames(spark, tables_dir).select(
        "seq", "vin", "vehiclefactory", *CLOCK, "soc", "insulationresistance",
        "cellvoltages", "probetemperatures"))
    return clean_frames(with_event_time(df), run_folder(spark, "frame-cleaning"))
