"""The alarm job: candidates from every maker profile, confirmation and place.

Enrichment happens late: places and frame snapshots are attached only to
confirmed alarms, which are few compared with frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.functions.catalogue import ALARM_TYPES
from voltwatch.functions.codes import PROFILE_DEVICE, PROFILE_F1, PROFILE_F5
from voltwatch.operators import debounce as db
from voltwatch.operators import geo
from voltwatch.operators.candidates import device_flag_levels, device_level, fan_out
from voltwatch.operators.frame_rules import f1_levels as f1_rule_levels
from voltwatch.operators.frames import one_per_frame, with_event_time, with_routing
from voltwatch.operators.sensor_faults import sensor_fault_levels
from voltwatch.operators.sequence import arrange, with_neighbours, with_running
from voltwatch.operators.soc import load_curve
from voltwatch.plans.common import CLOCK, FLAGS, RULE_COLUMNS, checked_frames, routed_frames
from voltwatch.plans.history import f5_candidates, f5_levels
from voltwatch.session import checkpoint_root
from voltwatch.sources.decode import decode_frames
from voltwatch.sources.tables import frame_payloads, frames, ocv_curve, places

COORDS = ["longitude", "latitude"]
CANDIDATE_COLUMNS = ["seq", "alarm_type", "vin", "ctime", "level"]


def candidates_with(spark: SparkSession, tables_dir: str, with_diagnostics: bool = False) -> DataFrame:
    """Candidates of all profiles, carrying coordinates (and, with
    ``with_diagnostics``, the cross-frame rule diagnostics).

    Maker-1 and maker-5 frames are read and checked in one pass; their
    rule levels (no sensor arrays) are written to the checkpoint folder
    once and feed both the maker-1 fan-out and the maker-5 history.
    """
    curve = load_curve(ocv_curve(spark, tables_dir))
    checked = checked_frames(spark, tables_dir, [PROFILE_F1, PROFILE_F5],
                             columns=[*RULE_COLUMNS, *COORDS], clock=True)
    f1_levels = {f"lv1_{t}": lv.cast("int") for t, lv in {**sensor_fault_levels(), **f1_rule_levels()}.items()}
    narrow = f5_levels(checked.withColumns(f1_levels), keep=["profile", *f1_levels])
    checkpoint_root(spark)
    narrow = narrow.checkpoint(eager=True)
    f1 = fan_out(narrow.where(F.col("profile") == PROFILE_F1),
                 {n[4:]: F.col(n) for n in f1_levels}, ["seq", "vin", "ctime", *COORDS])
    f5 = f5_candidates(spark, tables_dir, curve, with_diagnostics, extra=COORDS,
                       prepared=narrow.where(F.col("profile") == PROFILE_F5).drop("profile", *f1_levels))
    routed = with_event_time(routed_frames(spark, tables_dir, [*FLAGS, "level", *CLOCK, *COORDS]))
    dev = fan_out(routed.where(F.col("profile") == "device"), device_flag_levels(),
                  ["seq", "vin", "ctime", *COORDS])
    out = f5.unionByName(f1, allowMissingColumns=True).unionByName(dev, allowMissingColumns=True)
    return one_per_frame(out, ["seq", "alarm_type"])


def candidate_table(spark: SparkSession, tables_dir: str, with_diagnostics: bool = False) -> DataFrame:
    """The candidate table, written to the checkpoint folder.

    Confirmation reads candidates several times (immediate types, the run
    pre-aggregation and the runs themselves); the checkpoint makes that one
    computation and lets a failed confirmation restart from it.
    """
    checkpoint_root(spark)
    return candidates_with(spark, tables_dir, with_diagnostics).checkpoint(eager=True)


def alarm_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unconfirmed candidate of every frame, all maker profiles."""
    return candidates_with(spark, tables_dir).select(*CANDIDATE_COLUMNS)


def immediate_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates of the types that confirm without waiting."""
    return db.immediate_alarms(alarm_candidates(spark, tables_dir))


def debounce_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates confirmed by a second candidate within 20 s."""
    from voltwatch.functions.catalogue import ACCUMULATED_TYPES, IMMEDIATE_TYPES
    cand = alarm_candidates(spark, tables_dir)
    cand = cand.where(~F.col("alarm_type").isin(*IMMEDIATE_TYPES, *ACCUMULATED_TYPES))
    return db.debounce_pairs(cand).select(*CANDIDATE_COLUMNS, "last_alarm_time")


def debounce_accumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier alarms confirmed when close candidates add up to five."""
    from voltwatch.plans.rules import outlier_candidates
    cand = outlier_candidates(spark, tables_dir).where(F.col("ctime").isNotNull())
    return db.debounce_accumulate(cand).select(*CANDIDATE_COLUMNS)


def _confirmed(spark: SparkSession, tables_dir: str, with_diagnostics: bool) -> DataFrame:
    return db.confirm(candidate_table(spark, tables_dir, with_diagnostics), checkpointed=True)


def confirmed_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed alarms per vehicle and type with level, times and place."""
    conf = _confirmed(spark, tables_dir, False)
    located = geo.locate(conf, places(spark, tables_dir))
    return located.select("seq", "alarm_type", "vin", "level", "start_time", "last_alarm_time",
                          *geo.PLACE_COLUMNS)


SNAPSHOT = ["chargestatus", "mileage", "voltage", "current", "soc", "insulationresistance",
            "temperatureprobecount", "cellcount", "longitude", "latitude", "speed",
            "batterymaxvoltage", "batteryminvoltage", "maxvoltagesystemnum", "maxvoltagebatterynum",
            "minvoltagesystemnum", "minvoltagebatterynum", "maxtemperature", "mintemperature",
            "maxtemperaturesystemnum", "maxtemperaturenum", "mintemperaturesystemnum",
            "mintemperaturenum"]
FRAME_COLUMNS = ["vehiclefactory", "dcstatus", "cellvoltages", "probetemperatures", *SNAPSHOT]


def alarm_id(vin="vin", alarm_type="alarm_type", ctime="ctime", seq="seq"):
    """Deterministic alarm id: the same alarm gets the same id on a replay."""
    return F.sha2(F.concat_ws("|", F.col(vin), F.col(alarm_type),
                              F.coalesce(F.col(ctime).cast("string"), F.lit("")),
                              F.col(seq).cast("string")), 256)


def alarm_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed alarms as 53-column records: identity, place, times, level,
    maker, frame snapshot and rule diagnostics (0 when not computed)."""
    conf = _confirmed(spark, tables_dir, True).drop(*COORDS)
    # Only the frames of confirmed alarms are looked up: the semi-join
    # (broadcast when the alarms are few) runs before any shuffle of frames.
    wanted = conf.select("seq").distinct()
    snap = one_per_frame(frames(spark, tables_dir).select("seq", *FRAME_COLUMNS).join(wanted, "seq", "left_semi"))
    return as_records(conf.join(snap, "seq"), places(spark, tables_dir))


def as_records(alarms: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The 53-column records of confirmed alarms that carry their frame's
    ``FRAME_COLUMNS`` and the diagnostics of the cross-frame rules."""
    from voltwatch.functions.arrays import sensor_array_text
    from voltwatch.functions.codes import factory_code
    located = geo.locate(alarms, gazetteer)
    zero = F.lit(0)
    num = lambda c: F.coalesce(F.col(c), zero)
    dbl = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return located.select(
        alarm_id().alias("uuid"), "vin", "alarm_type",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in geo.PLACE_COLUMNS],
        F.col("start_time"), F.col("start_time").alias("end_time"), "last_alarm_time",
        F.col("level"), F.coalesce(factory_code("vehiclefactory"), zero).alias("vehicle_factory"),
        *[num(c).alias(c) for c in SNAPSHOT[:5]],
        F.coalesce(F.col("dcstatus").cast("int"), zero).alias("dcstatus"),
        *[num(c).alias(c) for c in SNAPSHOT[5:]],
        F.coalesce(sensor_array_text("probetemperatures"), F.lit("")).alias("probetemperatures"),
        F.coalesce(sensor_array_text("cellvoltages"), F.lit("")).alias("cellvoltages"),
        dbl("total_voltage_drop_rate").alias("total_voltage_drop_rate"),
        dbl("soc_high_value").alias("soc_high_value"),
        dbl("soc_diff_value").alias("soc_diff_value"),
        dbl("soc_jump_value").alias("soc_jump_value"),
        F.lit(0.0).alias("voltage_uppder_boundary"), F.lit(0.0).alias("voltage_down_boundary"),
        F.lit(0.0).alias("temperature_uppder_boundary"), F.lit(0.0).alias("temperature_down_boundary"),
        num("soc_jump_time").alias("soc_jump_time"), num("temperature_diff").alias("temperature_diff"),
        num("soc_notbalance_time").alias("soc_notbalance_time"), num("soc_high_time").alias("soc_high_time"),
        F.lit(0.0).alias("max_temperature_heating_rate"), F.lit(0.0).alias("insulation_om_v"),
        zero.alias("battery_standing_time"),
    )


def nearest_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest gazetteer place of every distinct frame coordinate pair."""
    coords = (frames(spark, tables_dir).select(*COORDS)
              .where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).distinct())
    located = geo.locate(coords, places(spark, tables_dir))
    return located.select(*COORDS, "place_id", *geo.PLACE_COLUMNS[:3], "region", "dist2")


def closest_place(spark: SparkSession, tables_dir: str, lon: float = 114.2, lat: float = 30.6) -> DataFrame:
    """The one place closest to a given point."""
    return geo.closest_place(places(spark, tables_dir), lon, lat).select(
        "place_id", "province", "city", "area", "lat", "lon", "region", "dist2")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) of the geolocation reports, for cross-checks.

NEAREST_PLACE_SQL = """WITH pts AS (SELECT DISTINCT longitude, latitude FROM frames
                  WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
d AS (SELECT p.longitude, p.latitude, g.place_id, g.province, g.city, g.area, g.region,
        (p.longitude / 1e6 - g.lon) * (p.longitude / 1e6 - g.lon)
        + (p.latitude / 1e6 - g.lat) * (p.latitude / 1e6 - g.lat) AS dist2
      FROM pts p, places g WHERE g.lat IS NOT NULL AND g.lon IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY longitude, latitude ORDER BY dist2, place_id) AS k FROM d)
SELECT longitude, latitude, place_id, province, city, area, region, dist2 FROM r WHERE k = 1"""

CLOSEST_PLACE_SQL = """SELECT place_id, province, city, area, lat, lon, region,
  (lon - 114.2) * (lon - 114.2) + (lat - 30.6) * (lat - 30.6) AS dist2
FROM places WHERE lat IS NOT NULL AND lon IS NOT NULL ORDER BY dist2, place_id LIMIT 1"""


def run_alarm_job(spark: SparkSession, tables_dir: str, target: str, jdbc: dict | None = None) -> int:
    """The batch alarm job: confirmed alarms as 53-column records appended
    to the alarm table.  Each record's ``uuid`` is derived from (vin, type,
    time, seq), so a replayed run appends nothing twice.  With ``jdbc``
    options the new records go to that table in batches instead.
    """
    from voltwatch.sources import sinks
    records = alarm_records(spark, tables_dir)
    if jdbc:
        return sinks.append_jdbc(records, jdbc, ["uuid"])
    return sinks.append_new(records, target, ["uuid"])


def alarm_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed alarms per local day, maker and alarm type, with the
    number of vehicles affected and the highest level seen."""
    from voltwatch.functions.clock import local_day_text
    from voltwatch.functions.codes import factory_code
    conf = _confirmed(spark, tables_dir, False)
    makers = (frames(spark, tables_dir).select("seq", factory_code("vehiclefactory").alias("factory"))
              .join(conf.select("seq").distinct(), "seq", "left_semi").dropDuplicates(["seq"]))
    return (conf.join(makers, "seq").groupBy(local_day_text("start_time").alias("day"), "factory", "alarm_type")
            .agg(F.count(F.lit(1)).alias("alarms"), F.countDistinct("vin").alias("vehicles"),
                 F.max("level").alias("max_level")))


def vehicle_health_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and local day: how many sensor-fault and graded-alarm
    candidates its frames raised and their summed levels, to rank vehicles
    for inspection (highest score first within a day)."""
    from voltwatch.functions.clock import local_day_text
    from voltwatch.operators.sensor_faults import SENSOR_FAULT_TYPES
    cand = candidates_with(spark, tables_dir).where(F.col("ctime").isNotNull())
    fault = F.col("alarm_type").isin(*SENSOR_FAULT_TYPES.values())
    return (cand.groupBy("vin", local_day_text("ctime").alias("day"))
            .agg(F.count_if(fault).alias("sensor_faults"),
                 F.count_if(~fault).alias("graded_alarms"),
                 F.sum("level").cast("long").alias("score")))


EPISODE_GAP_SECONDS = 600


def alarm_episodes(spark: SparkSession, tables_dir: str, gap: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Confirmed alarms of one vehicle and type merged into episodes: an alarm
    ``gap`` seconds or more after the one before opens a new one.  The place
    is that of the first alarm."""
    order = ["start_time", "seq"]
    rows = arrange(confirmed_alarms(spark, tables_dir), db.KEY, order)
    rows = with_neighbours(rows, db.KEY, order, {"before": ("start_time", -1)})
    opens = F.col("before").isNull() | (F.col("start_time") - F.col("before") >= gap)
    rows = with_running(rows, db.KEY, order, {"episode": ("last", F.when(opens, F.col("rn")))})
    episodes = rows.groupBy(*db.KEY, "episode").agg(
        F.min("start_time").alias("start_time"), F.max("start_time").alias("end_time"), F.count("*").alias("alarms"),
        F.max("level").alias("max_level"), F.min_by(F.struct(*geo.PLACE_COLUMNS), "rn").alias("place"))
    return episodes.select(*db.KEY, "start_time", "end_time", "alarms", "max_level", "place.*")


def device_message_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed alarms straight from the raw messages of makers without own
    rules, over every alarm type of the catalogue.

    A message delivered again has the same text and counts once, at its
    smallest offset.
    """
    messages = frame_payloads(spark, tables_dir).groupBy("value").agg(F.min("msg_offset").alias("msg_offset"))
    decoded = with_routing(decode_frames(messages)).where((F.col("profile") == PROFILE_DEVICE) & F.col("vin").isNotNull())
    raised = {t: F.when(F.col(t.lower()) == 1, device_level()).otherwise(0) for t in ALARM_TYPES}
    candidates = fan_out(decoded, raised, [F.col("msg_offset").alias("seq"), "vin", "ctime"])
    checkpoint_root(spark)
    confirmed = db.confirm(candidates.checkpoint(eager=True), checkpointed=True)
    return confirmed.select(F.col("seq").alias("msg_offset"), "alarm_type", "vin", "level", "start_time", "last_alarm_time")


def run_message_alarm_job(spark: SparkSession, tables_dir: str, target: str, jdbc: dict | None = None) -> int:
    """Appends ``device_message_alarms`` to the alarm table at ``target`` (or
    the one that ``jdbc`` options name); alarms already stored are skipped."""
    from voltwatch.sources import sinks
    found, key = device_message_alarms(spark, tables_dir), ["msg_offset", "alarm_type"]
    return sinks.append_jdbc(found, jdbc, key) if jdbc else sinks.append_new(found, target, key)
