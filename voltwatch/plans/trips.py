"""The trip job: charging and discharging trips with carry-over between runs.

A run reads the frames of a day range plus the frames carried over from the
previous run, reports finished trips, and carries the frames of unfinished
trips to the next run.  ``run_trip_job`` performs the storage steps; the
report functions return the same results as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.operators import trips as tr
from voltwatch.operators.frames import with_event_time
from voltwatch.plans.common import CLOCK, SQL_EVENT_TIME
from voltwatch.sources import sinks
from voltwatch.sources.tables import frames, scan_days, trip_carry

TRIP_COLUMNS = ["seq", "vin", *CLOCK, "chargestatus", "current", "soc", "voltage"]
TRIP_KEY = ["vin", "charge_state", "end_time"]


def _narrow(raw: DataFrame) -> DataFrame:
    """What trips need of raw frames, with ctime; cell readings become two small values
    here, so that the ordered windows don't sort arrays."""
    return with_event_time(raw.select(*TRIP_COLUMNS, *[c.alias(n) for n, c in tr.cell_values().items()]))


def trip_rows(spark: SparkSession, tables_dir: str, start_day: str | None = None,
              end_day: str | None = None, carried: DataFrame | None = None) -> DataFrame:
    """Frames of the day range plus carried-over frames, with ctime."""
    cols = [*TRIP_COLUMNS, "cellvoltages"]
    carried = trip_carry(spark, tables_dir) if carried is None else carried
    rows = scan_days(frames(spark, tables_dir), start_day, end_day).select(*cols)
    return _narrow(rows.unionByName(carried.select(*cols)))


def horizon_of(rows: DataFrame) -> int | None:
    """Newest usable frame time of the input (one number)."""
    return tr.trip_input(rows).agg(F.max("ctime")).first()[0]


def _assigned(spark, tables_dir, start_day=None, end_day=None):
    rows = trip_rows(spark, tables_dir, start_day, end_day)
    return rows, tr.assign_trips(rows)


def charge_state_despike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge state per frame with single-frame spikes removed."""
    rows = with_event_time(frames(spark, tables_dir).select("seq", "vin", *CLOCK, "chargestatus"))
    out = tr.with_despiked_state(tr.trip_input(rows))
    return out.select("seq", "vin", F.col("charge_state").cast("int"))


def trip_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times at which each vehicle's trips end, with the previous end."""
    rows = with_event_time(frames(spark, tables_dir).select("seq", "vin", *CLOCK, "chargestatus"))
    return tr.trip_end_rows(tr.assign_trips(rows))


def trip_split(spark: SparkSession, tables_dir: str, start_day: str | None = None,
               end_day: str | None = None) -> DataFrame:
    """Finished trips of the day range (plus carried frames) with metrics."""
    rows, assigned = _assigned(spark, tables_dir, start_day, end_day)
    horizon = horizon_of(rows)
    if horizon is None:
        return tr.trip_metrics(assigned.limit(0), 0)
    return tr.trip_metrics(assigned, horizon)


def trip_carry_over(spark: SparkSession, tables_dir: str, start_day: str | None = None,
                    end_day: str | None = None) -> DataFrame:
    """Raw rows (all frame columns) of trips not finished at the horizon."""
    rows, assigned = _assigned(spark, tables_dir, start_day, end_day)
    horizon = horizon_of(rows)
    full = scan_days(frames(spark, tables_dir), start_day, end_day).unionByName(trip_carry(spark, tables_dir))
    if horizon is None:
        return full.limit(0)
    keep = tr.unfinished_seqs(assigned, horizon)
    out = full.join(keep, "seq", "left_semi").dropDuplicates(["seq"])
    first = ["seq", "vin", "yyyymmdd"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def trip_serving_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored trip with numeric nulls as 0, as loaded into serving."""
    return sinks.numeric_nulls_to_zero(trip_split(spark, tables_dir))


def run_trip_job(spark: SparkSession, tables_dir: str, store_dir: str,
                 start_day: str | None = None, end_day: str | None = None,
                 serving_jdbc: dict | None = None) -> dict:
    """One scheduled run of the trip job.

    1. reads the day range and the carry-over version it read before, or
       for a new range the current version (the table in ``tables_dir``
       for the first run);
    2. appends finished trips to ``<store>/trips`` (partitioned by
       day_of_year), skipping trips already stored, so a rerun adds nothing;
    3. writes the unfinished trips' raw frames as a new carry-over version
       and switches to it atomically, unless a run has read later days;
    4. reloads the serving copy of all trips, numeric nulls as 0.
    """
    store = store_dir.rstrip("/")
    # A rerun of a range reads the carry-over that range read the first
    # time, recorded in a manifest per range; a new range reads the current
    # version (or, for the very first run, the carried table of the folder).
    manifest = f"{store}/runs/{start_day or 'start'}-{end_day or 'end'}"
    if sinks.read_text(spark, manifest) is None:
        current = (sinks.read_pointer(spark, f"{store}/carry/CURRENT") or "").strip() or "table"
        sinks.write_once(spark, manifest, current)
    used = sinks.read_text(spark, manifest).strip()
    if used == "table":
        carried = trip_carry(spark, tables_dir)
    else:
        carried = spark.read.parquet(f"{store}/carry/{used}")
    raw = scan_days(frames(spark, tables_dir), start_day, end_day).unionByName(carried)
    rows = _narrow(raw)
    assigned = tr.assign_trips(rows)
    horizon = horizon_of(rows)
    written = 0
    if horizon is not None:
        written = sinks.append_new(tr.trip_metrics(assigned, horizon), f"{store}/trips",
                                   TRIP_KEY, ["day_of_year"])
        keep = tr.unfinished_seqs(assigned, horizon)
        # Only the newest days read may set what the next run carries over: a rerun
        # of an older range leaves the trips alone that later ranges left open.
        last = scan_days(frames(spark, tables_dir), start_day, end_day).agg(F.max("yyyymmdd")).first()[0] or ""
        if last >= (sinks.read_pointer(spark, f"{store}/carry/LAST_DAY") or "").strip():
            sinks.replace_versioned(raw.join(keep, "seq", "left_semi").dropDuplicates(["seq"]), f"{store}/carry")
            sinks.write_pointer(spark, f"{store}/carry/LAST_DAY", last)
    stored = spark.read.parquet(f"{store}/trips") if sinks.path_exists(spark, f"{store}/trips") else None
    if stored is not None:
        sinks.reload_table(sinks.numeric_nulls_to_zero(stored), f"{store}/serving", serving_jdbc)
    return {"trips_written": written, "horizon": horizon}


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) of the trip reports, for cross-checks.

_DESPIKED_CTE = f"""fr AS (SELECT DISTINCT ON (seq) *, {SQL_EVENT_TIME} AS ctime FROM {{source}}),
c AS (SELECT *, CASE WHEN chargestatus IN (1, 4) THEN 1 WHEN chargestatus IS NOT NULL THEN 2 END AS state
      FROM fr WHERE vin IS NOT NULL AND ctime > 0),
n AS (SELECT *, lag(state) OVER w AS ps, lead(state) OVER w AS ns,
        row_number() OVER w AS rn, count(*) OVER (PARTITION BY vin) AS cnt
      FROM c WINDOW w AS (PARTITION BY vin ORDER BY ctime, seq)),
d AS (SELECT *, CASE WHEN rn > 1 AND rn < cnt AND ps IS NOT NULL AND ps = ns AND state IS NOT NULL
                          AND state <> ps THEN ps ELSE state END AS charge_state FROM n),
e AS (SELECT *, lead(charge_state) OVER w AS next_cs,
        lag(ctime) OVER (PARTITION BY vin, COALESCE(charge_state, -1) ORDER BY ctime, seq) AS prev_same
      FROM d WINDOW w AS (PARTITION BY vin ORDER BY ctime, seq)),
ends AS (SELECT *, (rn = cnt OR COALESCE(charge_state <> next_cs, false)
                    OR COALESCE(ctime - prev_same >= 600, false)) AS is_end FROM e)"""

CHARGE_STATE_DESPIKE_SQL = ("WITH " + _DESPIKED_CTE.format(source="frames")
                            + " SELECT seq, vin, CAST(charge_state AS INTEGER) AS charge_state FROM d")

TRIP_ENDS_SQL = ("WITH " + _DESPIKED_CTE.format(source="frames") + """,
de AS (SELECT DISTINCT vin, ctime AS end_time FROM ends WHERE is_end)
SELECT vin, end_time, COALESCE(lag(end_time) OVER (PARTITION BY vin ORDER BY end_time), 0) AS prev_end FROM de""")

TRIP_SPLIT_SQL = ("WITH src AS (SELECT * FROM frames UNION ALL SELECT * FROM trip_carry), "
                  + _DESPIKED_CTE.format(source="src") + """,
a AS (SELECT *, min(CASE WHEN is_end THEN ctime END)
                  OVER (PARTITION BY vin ORDER BY ctime RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS end_time,
        CASE WHEN len(cellvoltages) > 0 THEN list_max(cellvoltages) - list_min(cellvoltages) ELSE 0 END AS spread
      FROM ends),
hz AS (SELECT max(ctime) AS horizon FROM a),
t AS (SELECT a.* FROM a, hz WHERE horizon - end_time > 600 AND cellvoltages IS NOT NULL),
g AS (SELECT *, min(ctime) OVER k AS t0, max(ctime) OVER k AS t1 FROM t
      WINDOW k AS (PARTITION BY vin, charge_state, end_time)),
m AS (SELECT vin, charge_state, end_time, min(ctime) AS start_time, avg(current) AS avg_curr,
        max(current) AS max_curr, min(current) AS min_curr,
        max(soc) FILTER (WHERE ctime = t1) AS last_soc,
        CASE WHEN count(*) FILTER (WHERE ctime = t0 AND soc IS NULL) > 0 THEN NULL
             ELSE min(soc) FILTER (WHERE ctime = t0) END AS first_soc,
        max(voltage) FILTER (WHERE ctime = t1) AS end_volt,
        max(spread) FILTER (WHERE ctime = t1) AS end_volt_diff
      FROM g GROUP BY vin, charge_state, end_time)
SELECT vin, CAST(charge_state AS INTEGER) AS charge_state, start_time, end_time,
  end_time - start_time AS duration, avg_curr, max_curr, min_curr, last_soc - first_soc AS soc_diff,
  end_volt, end_volt_diff, strftime(to_timestamp(start_time + 28800) AT TIME ZONE 'UTC', '%Y-%m-%d') AS day_of_year
FROM m WHERE end_time - start_time > 0""")


def trip_summary_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished trips per local start day and charge state: count, total
    and mean duration, mean current and mean charge change."""
    trips_df = trip_split(spark, tables_dir)
    return trips_df.groupBy("day_of_year", "charge_state").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("duration").alias("total_duration"),
        F.avg("duration").alias("avg_duration"), F.avg("avg_curr").alias("avg_current"),
        F.avg("soc_diff").alias("avg_soc_diff"))
