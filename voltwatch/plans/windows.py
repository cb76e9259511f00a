"""Per-vehicle window reports over clocked frames.

Each report uses the block-split sequence windows, so per-vehicle order is
exact while a vehicle with a huge history still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.functions.arrays import array_total, idiv
from voltwatch.operators.frames import with_event_time
from voltwatch.operators.sequence import arrange, drop_blocks, with_neighbours, with_running
from voltwatch.plans.common import CLOCK, SQL_EVENT_TIME
from voltwatch.sources.tables import frames

KEY = ["vin"]
ORDER = ["ctime", "seq"]


def clocked_frames(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Frames with a valid clock, reduced to ``columns`` plus seq, vin, ctime."""
    df = with_event_time(frames(spark, tables_dir).select("seq", "vin", *CLOCK, *columns))
    return df.where(F.col("ctime").isNotNull() & F.col("vin").isNotNull()).select(
        "seq", "vin", "ctime", *columns)


def frame_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous charge level (0 for the first frame) and the level two frames ahead."""
    seq = arrange(clocked_frames(spark, tables_dir, ["soc"]), KEY, ORDER)
    out = with_neighbours(seq, KEY, ORDER, {"prev_soc": ("soc", -1), "soc_ahead2": ("soc", 2)})
    return drop_blocks(out).select(
        "seq", "vin", F.when(F.col("rn") == 1, F.lit(0).cast("long")).otherwise(F.col("prev_soc")).alias("prev_soc"),
        "soc_ahead2")


def rolling_frame_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current statistics over each frame and the vehicle's next two frames."""
    seq = arrange(clocked_frames(spark, tables_dir, ["current"]), KEY, ORDER)
    out = drop_blocks(with_neighbours(seq, KEY, ORDER, {"_c1": ("current", 1), "_c2": ("current", 2)}))
    currents = F.filter(F.array("current", "_c1", "_c2"), lambda x: x.isNotNull())
    staged = out.select("seq", "vin", currents.alias("currents"))
    has = F.size("currents") > 0
    return staged.select(
        "seq", "vin", "currents",
        F.when(has, idiv(array_total("currents"), F.size("currents").cast("long"))).alias("cur_mean"),
        F.when(has, F.array_min("currents")).alias("cur_min"),
        F.when(has, F.array_max("currents")).alias("cur_max"),
        F.when(has, array_total("currents")).alias("cur_sum"))


RUNNING_HORIZON = 300


def running_window_300s(spark: SparkSession, tables_dir: str, horizon: int = RUNNING_HORIZON) -> DataFrame:
    """Frames, and their summed current, at or before 300 s after each frame.

    Each frame also emits a probe row at ctime + horizon that sorts after the
    real frames of that instant; running counts and sums over the combined
    sequence, read on the probe rows, give the answer without a range join.
    """
    real = clocked_frames(spark, tables_dir, ["current"]).dropDuplicates(["seq"])
    rows = real.select("vin", "seq", F.col("ctime").alias("_t"), F.lit(0).alias("_probe"),
                       "current")
    probes = real.select("vin", "seq", (F.col("ctime") + horizon).alias("_t"),
                         F.lit(1).alias("_probe"), F.lit(None).cast("long").alias("current"))
    order = ["_t", "_probe", "seq"]
    seq = arrange(rows.unionByName(probes), KEY, order, distinct=False)
    run = with_running(seq, KEY, order, {
        "n_frames": ("sum", (F.col("_probe") == 0).cast("long")),
        "_n_cur": ("sum", F.col("current").isNotNull().cast("long")),
        "sum_current": ("sum", F.col("current")),
    })
    return drop_blocks(run).where(F.col("_probe") == 1).select(
        "seq", "vin", "n_frames",
        F.when(F.col("_n_cur") > 0, F.col("sum_current")).alias("sum_current"))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) of the window reports, for cross-checks.

_CLOCKED_CTE = f"""fr AS (SELECT DISTINCT ON (seq) *, {SQL_EVENT_TIME} AS ctime FROM frames),
c AS (SELECT * FROM fr WHERE ctime IS NOT NULL AND vin IS NOT NULL)"""

FRAME_OFFSETS_SQL = f"""WITH {_CLOCKED_CTE}
SELECT seq, vin,
  CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(soc) OVER w END AS prev_soc,
  lead(soc, 2) OVER w AS soc_ahead2
FROM c WINDOW w AS (PARTITION BY vin ORDER BY ctime, seq)"""

ROLLING_FRAME_STATS_SQL = f"""WITH {_CLOCKED_CTE},
l AS (SELECT seq, vin, list_filter([current, lead(current, 1) OVER w, lead(current, 2) OVER w],
                                   lambda x: x IS NOT NULL) AS currents
      FROM c WINDOW w AS (PARTITION BY vin ORDER BY ctime, seq))
SELECT seq, vin, currents,
  CASE WHEN len(currents) > 0 THEN CAST(list_sum(currents) // len(currents) AS BIGINT) END AS cur_mean,
  CASE WHEN len(currents) > 0 THEN list_min(currents) END AS cur_min,
  CASE WHEN len(currents) > 0 THEN list_max(currents) END AS cur_max,
  CASE WHEN len(currents) > 0 THEN CAST(list_sum(currents) AS BIGINT) END AS cur_sum
FROM l"""

RUNNING_WINDOW_300S_SQL = f"""WITH {_CLOCKED_CTE}
SELECT seq, vin, count(*) OVER w AS n_frames, CAST(sum(current) OVER w AS BIGINT) AS sum_current
FROM c WINDOW w AS (PARTITION BY vin ORDER BY ctime RANGE BETWEEN UNBOUNDED PRECEDING AND 300 FOLLOWING)"""
