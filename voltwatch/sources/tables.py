"""Readers for the tables a deployment keeps in one folder of Parquet files.

Each reader returns a lazy DataFrame; column pruning and filters written by
the caller reach the Parquet scan, so a job that needs three columns of the
83-column frame table reads three columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class TableSet:
    """A folder of tables in which some tables are replaced by DataFrames.

    Jobs accept a TableSet wherever they accept a folder; the streaming jobs
    use it to run a batch job over the frames one micro-batch touched while
    reading the gazetteer and the calibration curve from the folder.
    """

    def __init__(self, base_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.base_dir = base_dir
        self.overrides = dict(overrides or {})

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(spark, self.base_dir, name)


def read_table(spark: SparkSession, base_dir: "str | TableSet", name: str) -> DataFrame:
    """The table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    if isinstance(base_dir, TableSet):
        return base_dir.table(spark, name)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily telemetry table: one row per stored frame, 83 columns."""
    return read_table(spark, base_dir, "frames")


def trip_carry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw frames of trips the previous trip run left unfinished."""
    return read_table(spark, base_dir, "trip_carry")


def frame_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw JSON messages as read from the message stream."""
    return read_table(spark, base_dir, "frame_payloads")


def frames_mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    """The narrow serving copy of the frame table that audits compare with."""
    return read_table(spark, base_dir, "frames_mirror")


def places(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gazetteer: place_id, province, city, area, lat, lon, region."""
    return read_table(spark, base_dir, "places")


def ocv_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open-circuit-voltage calibration: temp_c and 21 descending mV points."""
    return read_table(spark, base_dir, "ocv_curve")


def app_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the consumer's text logs: file, line_no, line."""
    return read_table(spark, base_dir, "app_log")


def watch_vins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles under observation: vin, vehicle_factory, reason."""
    return read_table(spark, base_dir, "watch_vins")


def day_label_between(start_day: str | None, end_day: str | None,
                      column: str = "yyyymmdd") -> Column:
    """Half-open range of day labels, compared as text.

    Written on the bare partition column so that a day-partitioned table is
    pruned to the selected directories and a flat table gets a pushed filter.
    """
    cond = F.lit(True)
    if start_day is not None:
        cond = cond & (F.col(column) >= F.lit(start_day))
    if end_day is not None:
        cond = cond & (F.col(column) < F.lit(end_day))
    return cond


def scan_days(table: DataFrame, start_day: str | None = None,
              end_day: str | None = None, one_day: str | None = None) -> DataFrame:
    """Rows stored under a half-open range of day labels, or under one day."""
    if one_day is not None:
        return table.where(F.col("yyyymmdd") == F.lit(one_day))
    return table.where(day_label_between(start_day, end_day))


# Column layout of a gazetteer delivered as a headerless CSV file.
GAZETTEER_SCHEMA = "province string, city string, area string, lat double, lon double, region string"


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """A headerless six-column gazetteer CSV, numbered with a stable
    ``place_id`` (file order) so that distance ties resolve the same way on
    every run."""
    raw = spark.read.csv(path, schema=GAZETTEER_SCHEMA, header=False)
    return raw.withColumn("place_id", F.monotonically_increasing_id()).select(
        "place_id", "province", "city", "area", "lat", "lon", "region")


def read_delimited(spark: SparkSession, path: str, names: list[str], sep: str = ",") -> DataFrame:
    """Text lines split on ``sep`` into string columns named ``names``."""
    schema = ", ".join(f"`{n}` string" for n in names)
    return spark.read.csv(path, schema=schema, sep=sep, header=False)
