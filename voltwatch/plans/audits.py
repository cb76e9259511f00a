"""Audits of the frame tables and their serving copy; fleet summaries.

Audits only report: each returns both counts and an action or reason, and
nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.functions.clock import label_as_day_text
from voltwatch.operators.frames import with_event_time
from voltwatch.plans.common import CLOCK, SQL_EVENT_TIME
from voltwatch.sources.tables import frames, frames_mirror, scan_days


def daily_frame_counts(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Rows stored under each day label (or one label)."""
    df = frames(spark, tables_dir).select("yyyymmdd")
    if day is not None:
        df = df.where(F.col("yyyymmdd") == day)
    return df.groupBy("yyyymmdd").agg(F.count(F.lit(1)).alias("rows"))


def day_range_scan(spark: SparkSession, tables_dir: str, start_day: str = "20210602",
                   end_day: str = "20210604") -> DataFrame:
    """Frames stored under a half-open range of day labels, all columns."""
    df = scan_days(frames(spark, tables_dir), start_day, end_day)
    first = ["seq", "vin", "yyyymmdd"]
    return df.select(*first, *[c for c in df.columns if c not in first])


def fleet_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle with its frame count and first and last frame time."""
    df = with_event_time(frames(spark, tables_dir).select("vin", *CLOCK))
    return (df.where(F.col("vin").isNotNull()).groupBy("vin")
            .agg(F.count(F.lit(1)).alias("frames"), F.min("ctime").alias("first_ctime"),
                 F.max("ctime").alias("last_ctime")))


def count_reconcile(spark: SparkSession, tables_dir: str, cutoff: str | None = None) -> DataFrame:
    """Rows per day in the frame table against its serving copy.

    'keep' when equal, 'drop' when the copy has the day but the source count
    differs or is missing, 'copy' when only the source has the day.  The
    cutoff (a yyyymmdd label) limits only the source side.
    """
    src = frames(spark, tables_dir).select("yyyymmdd")
    if cutoff is not None:
        src = src.where(F.col("yyyymmdd") <= cutoff)
    source = (src.groupBy(label_as_day_text("yyyymmdd").alias("day"))
              .agg(F.count(F.lit(1)).alias("source_count")))
    target = (frames_mirror(spark, tables_dir).groupBy(F.col("day_of_year").alias("day"))
              .agg(F.count(F.lit(1)).alias("target_count")))
    both = source.join(target, source["day"].eqNullSafe(target["day"]), "full_outer").select(
        F.coalesce(source["day"], target["day"]).alias("day"), "source_count", "target_count")
    action = (F.when(F.col("target_count").isNull(), F.lit("copy"))
              .when(F.col("source_count").isNull() | (F.col("source_count") != F.col("target_count")),
                    F.lit("drop"))
              .otherwise(F.lit("keep")))
    return both.withColumn("action", action)


def invalid_day_labels(spark: SparkSession, tables_dir: str, years: tuple[int, ...] = (2021, 2022)) -> DataFrame:
    """Day labels of the serving copy that cannot be a day of the given years."""
    labels = (frames_mirror(spark, tables_dir).where(F.col("day_of_year").isNotNull())
              .groupBy("day_of_year").agg(F.count(F.lit(1)).alias("rows")))
    parts = F.split(F.col("day_of_year"), "-")
    num = lambda i: F.when(F.get(parts, i).rlike(r"^[+-]?[0-9]+$"), F.get(parts, i).try_cast("long"))
    valid = ((F.size(parts) == 3) & num(0).isin(*years) & num(1).between(1, 12) & num(2).between(1, 31))
    return labels.where(~F.coalesce(valid, F.lit(False)))


def fleet_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct vehicles of the frame table."""
    return frames(spark, tables_dir).select("vin").where(F.col("vin").isNotNull()).distinct()


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) of the audits, for cross-checks.

DAILY_FRAME_COUNTS_SQL = "SELECT yyyymmdd, count(*) AS rows FROM frames GROUP BY yyyymmdd"

DAY_RANGE_SCAN_SQL = ("SELECT seq, vin, yyyymmdd FROM frames "
                      "WHERE yyyymmdd >= '20210602' AND yyyymmdd < '20210604'")

FLEET_ROSTER_SQL = f"""WITH c AS (SELECT vin, {SQL_EVENT_TIME} AS ctime FROM frames WHERE vin IS NOT NULL)
SELECT vin, count(*) AS frames, min(ctime) AS first_ctime, max(ctime) AS last_ctime FROM c GROUP BY vin"""

COUNT_RECONCILE_SQL = """WITH s AS (
  SELECT substr(yyyymmdd, 1, 4) || '-' || substr(yyyymmdd, 5, 2) || '-' || substr(yyyymmdd, 7, 2) AS day,
         count(*) AS source_count FROM frames GROUP BY 1),
t AS (SELECT day_of_year AS day, count(*) AS target_count FROM frames_mirror GROUP BY 1)
SELECT COALESCE(s.day, t.day) AS day, source_count, target_count,
  CASE WHEN target_count IS NULL THEN 'copy'
       WHEN source_count IS NULL OR source_count <> target_count THEN 'drop' ELSE 'keep' END AS action
FROM s FULL OUTER JOIN t ON s.day IS NOT DISTINCT FROM t.day"""

INVALID_DAY_LABELS_SQL = """WITH l AS (SELECT day_of_year, count(*) AS rows FROM frames_mirror
                WHERE day_of_year IS NOT NULL GROUP BY day_of_year),
p AS (SELECT *, string_split(day_of_year, '-') AS parts FROM l),
v AS (SELECT *, len(parts) = 3
        AND COALESCE(regexp_full_match(parts[1], '[+-]?[0-9]+') AND TRY_CAST(parts[1] AS BIGINT) IN (2021, 2022), false)
        AND COALESCE(regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) BETWEEN 1 AND 12, false)
        AND COALESCE(regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS BIGINT) BETWEEN 1 AND 31, false)
        AS ok FROM p)
SELECT day_of_year, rows FROM v WHERE NOT ok"""
