"""Frame loading shared by the jobs: prune, route, clock and check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.operators.frames import with_event_time, with_routing
from voltwatch.operators.sensor_faults import with_sensor_checks
from voltwatch.sources.tables import frames

CLOCK = ["year", "month", "day", "hours", "minutes", "seconds"]
SENSORS = ["cellvoltages", "probetemperatures"]
SUMMARY = ["batterymaxvoltage", "batteryminvoltage", "totalvoltage", "cellcount",
           "maxtemperature", "mintemperature", "temperature", "current",
           "insulationresistance", "soc", "level"]
FLAGS = ["batteryhightemperature", "batteryconsistencypoor", "monomerbatteryundervoltage",
         "monomerbatteryovervoltage", "devicetypeundervoltage", "devicetypeovervoltage",
         "insulation", "soclow", "sochigh", "socjump", "temperaturedifferential"]
RULE_COLUMNS = ["seq", "vin", "vehiclefactory", *CLOCK, *SENSORS, *SUMMARY, *FLAGS,
                "longitude", "latitude"]


def routed_frames(spark: SparkSession, tables_dir: str, columns: list[str],
                  profiles: list[str] | None = None) -> DataFrame:
    """Frames reduced to ``columns`` (plus routing), optionally of some profiles."""
    wanted = list(dict.fromkeys(["seq", "vin", "vehiclefactory", *columns]))
    df = with_routing(frames(spark, tables_dir).select(*wanted))
    if profiles:
        df = df.where(F.col("profile").isin(*profiles))
    return df


def checked_frames(spark: SparkSession, tables_dir: str, profiles: list[str],
                   columns: list[str] | None = None, clock: bool = False) -> DataFrame:
    """Routed frames of ``profiles`` with the sensor checks and gates."""
    cols = list(columns or RULE_COLUMNS)
    for c in SENSORS:
        if c not in cols:
            cols.append(c)
    if clock:
        cols += [c for c in CLOCK if c not in cols]
    df = with_sensor_checks(routed_frames(spark, tables_dir, cols, profiles))
    return with_event_time(df) if clock else df


# ------------------------------------------------------------------------
# DuckDB fragments for the reference SQL of the reports.  Each report's SQL
# sits beside its job and is written independently of the Spark code, over
# the tables registered as views under their own names.

SQL_EVENT_TIME = """
CASE WHEN year BETWEEN 0 AND 7999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
      AND hours BETWEEN 0 AND 23 AND minutes BETWEEN 0 AND 59 AND seconds BETWEEN 0 AND 59
 THEN CASE WHEN day <= dayofmonth(last_day(make_date(CAST(2000 + year AS INTEGER), CAST(month AS INTEGER), 1)))
      THEN CAST(epoch(make_timestamp(2000 + year, month, day, hours, minutes, seconds)) AS BIGINT) - 28800
      END
END"""

SQL_ROUTED = f"""
fr AS (SELECT DISTINCT ON (seq) * FROM frames),
routed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(vehiclefactory), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(vehiclefactory) AS INTEGER) END AS factory,
    {SQL_EVENT_TIME} AS ctime
  FROM fr),
prof AS (
  SELECT *, CASE WHEN factory = 1 THEN 'f1' WHEN factory = 5 THEN 'f5'
                 WHEN factory IN (2, 6) THEN 'dropped' ELSE 'device' END AS profile
  FROM routed)"""

SQL_CHECKED = f"""{SQL_ROUTED},
stats AS (
  SELECT *, list_max(cellvoltages) AS hi, list_min(cellvoltages) AS lo,
    len(cellvoltages) - list_position(list_reverse(cellvoltages), list_max(cellvoltages)) AS last_hi
  FROM prof WHERE profile IN ('f1', 'f5')),
nb AS (
  SELECT *, CASE WHEN last_hi >= 1 THEN cellvoltages[last_hi] END AS x_before,
            cellvoltages[last_hi + 2] AS x_after
  FROM stats),
checks AS (
  SELECT *,
    (cellvoltages IS NULL OR len(cellvoltages) = 0
      OR len(list_filter(cellvoltages, lambda v: v <> 0)) = 0
      OR COALESCE(list_contains(cellvoltages, 0)
         AND list_sum(list_filter(cellvoltages, lambda v: v <> 0))
             // len(list_filter(cellvoltages, lambda v: v <> 0)) >= 2000, false)) AS c_vwire,
    (probetemperatures IS NULL OR len(probetemperatures) = 0
      OR len(list_filter(probetemperatures, lambda v: v <> 0)) = 0
      OR COALESCE(list_contains(probetemperatures, 0)
         AND list_sum(list_filter(probetemperatures, lambda v: v <> 0))
             // len(list_filter(probetemperatures, lambda v: v <> 0)) - 40 >= -15, false)) AS c_pwire,
    COALESCE(len(list_filter(cellvoltages, lambda v: v >= 4800)) > 0
      AND (len(list_filter(cellvoltages, lambda v: v < 4800)) = 0
           OR list_sum(list_filter(cellvoltages, lambda v: v < 4800))
              // len(list_filter(cellvoltages, lambda v: v < 4800)) <= 3600), false) AS c_vbad,
    COALESCE(len(list_filter(probetemperatures, lambda v: v >= 165)) > 0
      AND (len(list_filter(probetemperatures, lambda v: v < 165)) = 0
           OR list_sum(list_filter(probetemperatures, lambda v: v < 165))
              // len(list_filter(probetemperatures, lambda v: v < 165)) <= 125), false) AS c_pbad,
    COALESCE(len(cellvoltages) > 0 AND hi >= 3000 AND lo <= 3400 AND hi - lo > 300 AND (
      COALESCE(hi - x_before >= 0.95::DOUBLE * (hi - lo)
        AND len(list_filter(cellvoltages, lambda v: v <> hi AND v <> x_before)) > 0
        AND abs((hi + x_before) // 2
                - list_sum(list_filter(cellvoltages, lambda v: v <> hi AND v <> x_before))
                  // len(list_filter(cellvoltages, lambda v: v <> hi AND v <> x_before))) <= 100, false)
      OR COALESCE(hi - x_after >= 0.95::DOUBLE * (hi - lo)
        AND len(list_filter(cellvoltages, lambda v: v <> hi AND v <> x_after)) > 0
        AND abs((hi + x_after) // 2
                - list_sum(list_filter(cellvoltages, lambda v: v <> hi AND v <> x_after))
                  // len(list_filter(cellvoltages, lambda v: v <> hi AND v <> x_after))) <= 100, false)),
      false) AS c_adj
  FROM nb),
gated AS (
  SELECT *, NOT (c_vwire OR c_vbad OR c_adj) AS volt_ok, NOT (c_pwire OR c_pbad) AS temp_ok
  FROM checks)"""

# Maker-5 clocked frames in vehicle order, with the previous frame's values.
SQL_F5_HISTORY = f"""{SQL_CHECKED},
h AS (
  SELECT *, row_number() OVER w AS rn, lag(ctime) OVER w AS prev_ctime, lag(seq) OVER w AS prev_seq,
    lag(soc) OVER w AS prev_soc, lag(totalvoltage) OVER w AS prev_totalvoltage,
    lag(maxtemperature) OVER w AS prev_maxtemperature
  FROM gated WHERE profile = 'f5' AND ctime IS NOT NULL
  WINDOW w AS (PARTITION BY vin ORDER BY ctime, seq)),
hd AS (SELECT *, ctime - prev_ctime AS dt,
         CASE WHEN totalvoltage <> 0
              THEN CAST(insulationresistance AS BIGINT) * 1000 / (totalvoltage / 1000.0) END AS opv
       FROM h)"""


def sql_soc_estimate(temp: str, volt: str) -> str:
    """DuckDB expression: charge estimate from the nearest curve row."""
    pts = (f"(SELECT c.mv FROM ocv_curve c ORDER BY abs(c.temp_c - least(greatest({temp}, -30), 55)), "
           f"c.temp_c LIMIT 1)")
    j = f"len(list_filter({pts}, lambda x: x > {volt}))"
    step = f"(100.0 / (len({pts}) - 1))"
    return (f"CASE WHEN {temp} IS NULL OR {volt} IS NULL THEN NULL "
            f"WHEN {volt} <= {pts}[len({pts})] THEN 0.0 WHEN {volt} >= {pts}[1] THEN 100.0 "
            f"ELSE (100.0 - {step} * {j}) + {step} * ({volt} - {pts}[{j} + 1]) "
            f"/ ({pts}[{j}] - {pts}[{j} + 1]) END")
