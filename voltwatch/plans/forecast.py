"""Forecast of the vehicles that will raise a confirmed alarm on the next day.

The model is learned again for every day, from earlier days only.  It needs no
job for each day: all that it learns are counts of vehicle-days by level of a
few signs, so the running totals over the days are the models of all days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltwatch.plans.alarms import confirmed_alarms
from voltwatch.session import checkpoint_root
from voltwatch.sources.tables import frames

#: Every sign has the levels 0 to 4.
LEVELS = 5
#: Vehicle-days at the fleet's rate that are added to each level's own, so that rare levels stay near that rate.
PRIOR_DAYS = 10
#: Weight of each sign's evidence; below 1, as the signs partly say the same.
WEIGHT = 0.6


def alarm_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each vehicle and day its alarms, whether the next day has one, and
    the chance of that as seen on the day itself."""
    return forecast(vehicle_days(spark, tables_dir))


def vehicle_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames and confirmed alarms of each vehicle and day label."""
    sent = frames(spark, tables_dir).select("seq", "vin", "yyyymmdd").distinct()
    raised = confirmed_alarms(spark, tables_dir).groupBy("seq").agg(F.count("*").alias("alarms"))
    return sent.join(raised, "seq", "left").groupBy("vin", "yyyymmdd").agg(
        F.count("*").alias("frames"), F.coalesce(F.sum("alarms"), F.lit(0)).cast("long").alias("alarms"))


def forecast(days: DataFrame) -> DataFrame:
    """Adds ``next_alarm`` and ``score`` to rows of vehicle, day, frames and alarms.

    ``next_alarm`` is 0 for a vehicle that sends nothing on the next day, and null on
    the last day of all.  ``score`` is null on the first day, which has none to learn from.
    """
    checkpoint_root(days.sparkSession)
    days = days.checkpoint()
    in_order = Window.orderBy("yyyymmdd")  # over tables with one row for each day
    calendar = days.groupBy("yyyymmdd").agg(F.avg("frames").alias("usual")).select(
        "yyyymmdd", "usual", F.lead("yyyymmdd").over(in_order).alias("next_day"))
    of_vehicle = Window.partitionBy("vin").orderBy("yyyymmdd")
    follows = (F.lead("yyyymmdd").over(of_vehicle) == F.col("next_day")) & (F.lead("alarms").over(of_vehicle) > 0)
    rows = days.join(F.broadcast(calendar), "yyyymmdd").withColumn(
        "next_alarm", F.when(F.col("next_day").isNotNull(), F.coalesce(follows, F.lit(False)).cast("int")))
    # What followed the vehicle's earlier days is known by now: the day itself at the latest.
    before = of_vehicle.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("followed", F.avg("next_alarm").over(before))
    signs = {
        "alarms": F.ceil(F.log2(F.col("alarms") + 1)),
        "activity": F.round(F.log2(F.col("frames") / F.col("usual"))) + 2,
        "habit": F.when(F.col("followed").isNull(), 0).otherwise(F.ceil(F.col("followed") * 3) + 1),
    }
    rows = rows.select("vin", "yyyymmdd", "alarms", "next_alarm", *[
        F.least(F.greatest(level, F.lit(0)), F.lit(LEVELS - 1)).cast("int").alias(f"{sign}_level") for sign, level in signs.items()])

    def totals(sign: str, column: Column) -> Column:
        return F.array(*[F.sum(F.when(F.col(f"{sign}_level") == level, column).otherwise(0)) for level in range(LEVELS)])

    daily = rows.groupBy("yyyymmdd").agg(
        F.count("*").alias("seen"), F.sum("next_alarm").alias("hits"),
        *[totals(sign, F.lit(1)).alias(f"{sign}_seen") for sign in signs],
        *[totals(sign, F.col("next_alarm")).alias(f"{sign}_hits") for sign in signs])
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    learned = daily.select(
        "yyyymmdd", ((F.sum("hits").over(earlier) + 1) / (F.sum("seen").over(earlier) + 2)).alias("rate"),
        *[F.array(*[F.sum(F.col(f"{sign}_{kind}")[level]).over(earlier) for level in range(LEVELS)]).alias(f"{sign}_{kind}")
          for sign in signs for kind in ("seen", "hits")])

    def log_odds(chance: Column) -> Column:
        return F.log(chance / (1 - chance))

    def evidence(sign: str) -> Column:
        seen, hits = (F.get(f"{sign}_{kind}", F.col(f"{sign}_level")) for kind in ("seen", "hits"))
        return log_odds((hits + PRIOR_DAYS * F.col("rate")) / (seen + PRIOR_DAYS)) - log_odds(F.col("rate"))

    odds = log_odds(F.col("rate")) + WEIGHT * sum(map(evidence, signs), F.lit(0.0))
    return rows.join(F.broadcast(learned), "yyyymmdd").select(
        "vin", "yyyymmdd", "alarms", "next_alarm", (1 / (1 + F.exp(-odds))).alias("score"))
