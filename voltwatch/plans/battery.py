"""Reports on how battery packs age: usable capacity and weak cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltwatch.functions.codes import CHARGING, charge_state
from voltwatch.operators.frames import one_per_frame, with_event_time
from voltwatch.operators.sequence import arrange, with_neighbours, with_running
from voltwatch.plans.common import CLOCK, SQL_ROUTED
from voltwatch.sources.tables import frames

KEY = ["vin"]
ORDER = ["ctime", "seq"]
RUN_GAP_SECONDS = 600
# Cell readings in mV outside this range are lost wires or invalid.
CELL_RANGE = (1, 4799)


def battery_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable capacity from every charging run: charge taken in against the
    rise in state of charge.

    A run is a sequence of charging frames less than ten minutes apart.
    Current is taken to change evenly between two frames.
    """
    rows = with_event_time(frames(spark, tables_dir).select("seq", "vin", *CLOCK, "chargestatus", "soc", "current"))
    rows = rows.dropna(subset=["ctime", "chargestatus", "soc", "current"]).select(
        "seq", "vin", "ctime", "soc", "current", (charge_state() == CHARGING).alias("charging"))
    near = with_neighbours(arrange(rows, KEY, ORDER), KEY, ORDER, {
        "before": ("ctime", -1), "charging_before": ("charging", -1),
        "after": ("ctime", 1), "charging_after": ("charging", 1), "current_after": ("current", 1)})
    goes_on = F.col("charging_before") & (F.col("ctime") - F.col("before") < RUN_GAP_SECONDS)
    opens = F.col("charging") & ~F.coalesce(goes_on, F.lit(False))
    runs = with_running(near, KEY, ORDER, {"run": ("last", F.when(opens, F.col("rn")))}).where("charging")
    step = F.when(F.col("charging_after") & (F.col("after") - F.col("ctime") < RUN_GAP_SECONDS),
                  -(F.col("current") + F.col("current_after")) * (F.col("after") - F.col("ctime")))
    found = runs.groupBy("vin", "run").agg(
        F.min_by("seq", "rn").alias("start_seq"), F.min("ctime").alias("start_time"), F.max("ctime").alias("end_time"),
        F.count("*").alias("frames"),
        # Two currents in mA are added, and seconds become hours.
        (F.coalesce(F.sum(step), F.lit(0)) / F.lit(2 * 1000 * 3600.0)).alias("charge_ah"),
        (F.max_by("soc", "rn") - F.min_by("soc", "rn")).alias("soc_gain"))
    return found.select("start_seq", "vin", "start_time", "end_time", "frames", "charge_ah", "soc_gain",
                        F.when(F.col("soc_gain") > 0, 100 * F.col("charge_ah") / F.col("soc_gain")).alias("capacity_ah"))


def weak_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells of each vehicle's pack, ranked by how far they stay below
    the frame's median cell; frames with an unusable reading are ignored."""
    cells = F.col("cellvoltages")
    usable = (F.size(cells) >= 2) & (F.size(F.array_compact(cells)) == F.size(cells)) \
        & (F.array_min(cells) >= CELL_RANGE[0]) & (F.array_max(cells) <= CELL_RANGE[1])
    # Usable readings fit in 16 bits, which keeps the shuffle that drops copies small.
    rows = one_per_frame(frames(spark, tables_dir).select("seq", "vin", "cellvoltages").where(usable)
                         .select("seq", "vin", cells.cast("array<short>").alias("cellvoltages")))
    ordered, n = F.sort_array(cells), F.size(cells)
    middle = F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))
    # A frame's own figures have a select of their own: beside posexplode, they would be worked out for every cell.
    whole = rows.select("vin", "cellvoltages", F.array_min(cells).alias("lowest"), middle.alias("middle"))
    each = whole.select("vin", "lowest", "middle", F.posexplode(cells).alias("position", "mv"))
    # The gap is summed in half millivolts, as whole numbers.
    found = each.groupBy("vin", (F.col("position") + 1).alias("cell")).agg(
        F.count("*").alias("frames"), F.count_if(F.col("mv") == F.col("lowest")).alias("times_lowest"),
        (F.sum(2 * F.col("mv") - F.col("middle")) / (2.0 * F.count("*"))).alias("mean_gap"))
    return found.withColumn("weakness", F.row_number().over(Window.partitionBy("vin").orderBy("mean_gap", "cell")))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB), for cross-checks.

BATTERY_CAPACITY_SQL = f"""WITH {SQL_ROUTED},
c AS (SELECT seq, vin, ctime, soc, current, chargestatus IN (1, 4) AS charging FROM prof
      WHERE ctime IS NOT NULL AND chargestatus IS NOT NULL AND soc IS NOT NULL AND current IS NOT NULL),
n AS (SELECT *, lag(current) OVER w AS before, ctime - lag(ctime) OVER w AS dt,
        COALESCE(charging AND lag(charging) OVER w AND ctime - lag(ctime) OVER w < 600, false) AS goes_on
      FROM c WINDOW w AS (PARTITION BY vin ORDER BY ctime, seq)),
r AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY vin ORDER BY ctime, seq) AS run FROM n),
g AS (SELECT first(seq ORDER BY ctime, seq) AS start_seq, vin, min(ctime) AS start_time, max(ctime) AS end_time,
        count(*) AS frames,
        CAST(sum(CASE WHEN goes_on THEN -(before + current) * dt ELSE 0 END) AS DOUBLE) / 7200000 AS charge_ah,
        last(soc ORDER BY ctime, seq) - first(soc ORDER BY ctime, seq) AS soc_gain
      FROM r WHERE charging GROUP BY vin, run)
SELECT *, CASE WHEN soc_gain > 0 THEN 100 * charge_ah / soc_gain END AS capacity_ah FROM g"""

WEAK_CELLS_SQL = """WITH f AS MATERIALIZED (SELECT DISTINCT ON (seq) seq, vin, cellvoltages AS c FROM frames),
e AS MATERIALIZED (SELECT seq, vin, unnest(c) AS mv, generate_subscripts(c, 1) AS cell FROM f),
m AS (SELECT seq, min(mv) AS lowest, median(mv) AS middle FROM e GROUP BY seq
      HAVING count(*) >= 2 AND count(*) = count(*) FILTER (mv BETWEEN 1 AND 4799)),
g AS (SELECT vin, CAST(cell AS INT) AS cell, count(*) AS frames, count(*) FILTER (mv = lowest) AS times_lowest,
        sum(mv - middle) / count(*) AS mean_gap FROM e JOIN m USING (seq) GROUP BY vin, cell)
SELECT *, CAST(row_number() OVER (PARTITION BY vin ORDER BY mean_gap, cell) AS INT) AS weakness FROM g"""
