"""The live alarm job: from raw messages of all makers to confirmed alarms.

Two queries run side by side, as a query can hold one keyed state of this kind.
The first decodes messages, checks each frame by itself and puts every vehicle's
frames in order (``streaming.history``).  The second reads those frames, applies
the cross-frame rules, confirms alarms (``streaming.confirm``), adds the place
and appends the records that aren't stored yet.  Both keep their state in
checkpoints, so a restart goes on where they stopped, and the rules are the
batch job's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltwatch.functions.codes import PROFILE_DEVICE, PROFILE_DROPPED, PROFILE_F1, PROFILE_F5
from voltwatch.operators.candidates import device_flag_levels, fan_out
from voltwatch.operators.frame_rules import f1_levels
from voltwatch.operators.frames import with_routing
from voltwatch.operators.history import HISTORY_INPUTS, HISTORY_TYPES, with_history_rules
from voltwatch.operators.sensor_faults import sensor_fault_levels, with_sensor_checks
from voltwatch.operators.soc import load_curve
from voltwatch.plans.alarms import FRAME_COLUMNS, as_records
from voltwatch.plans.history import DIAGNOSTICS, SINGLE_TYPES, single_levels
from voltwatch.session import checkpoint_root, run_folder
from voltwatch.sources import sinks
from voltwatch.sources.decode import FLAG_KEYS, TEXT_KEYS, decode_frames
from voltwatch.sources.tables import ocv_curve, places
from voltwatch.streaming.confirm import confirm_stream
from voltwatch.streaming.history import RELEASED, ordered_history
from voltwatch.streaming.sources import MESSAGE_KEY, message_id, message_stream, table_glob

#: Seconds that a frame waits for earlier ones that arrive after it.
WAIT = 60
ARRAYS = ["cellvoltages", "probetemperatures"]


def _levels() -> dict:
    """For each profile and alarm type, the level that a frame has by itself."""
    rules = {f"lv1_{t}": c for t, c in {**sensor_fault_levels(), **f1_levels()}.items()}
    return single_levels() | rules | {f"lvd_{t}": c for t, c in device_flag_levels().items()}


def _frame_schema() -> str:
    """What goes from the first query to the second with each frame."""
    kinds = dict.fromkeys(ARRAYS, "array<long>") | dict.fromkeys([k.lower() for k in TEXT_KEYS], "string") | dict.fromkeys(
        [k.lower() for k in FLAG_KEYS], "int") | {"volt_ok": "boolean", "temp_ok": "boolean", "profile": "string"}
    names = dict.fromkeys(["seq", "profile", "volt_ok", "temp_ok", *HISTORY_INPUTS, *FRAME_COLUMNS])
    names = [n for n in names if n not in ("vin", "ctime")]
    return ", ".join([*[f"{n} {kinds.get(n, 'long')}" for n in names], *[f"{n} int" for n in _levels()]])


def ordered_frames(messages: DataFrame, wait: int = WAIT, read_at: Column | None = None) -> DataFrame:
    """Each vehicle's frames in order, with what the alarm rules need (see ``streaming.history``).

    The wait is measured by ``read_at``, the time at which a micro-batch is read
    unless given.  Spark drops messages for which it lies before that of an
    earlier micro-batch, so give an arrival time only if it never does.
    """
    timed = messages.withColumn("text_key", F.xxhash64("value")).withColumn(
        "read_at", F.current_timestamp() if read_at is None else read_at)
    # Messages without a frame move the time on as well.
    keyed = timed.withWatermark("read_at", "0 seconds")
    decoded = with_routing(decode_frames(keyed, [*MESSAGE_KEY, "broker_ts", "read_at", "text_key"])).withColumn("seq", message_id())
    checked = with_sensor_checks(decoded.where(F.col("profile") != PROFILE_DROPPED))
    # Most levels are 0; as nulls they take no room in the frame's text.
    levelled = checked.withColumns({name: F.nullif(level.cast("int"), F.lit(0)) for name, level in _levels().items()})
    return ordered_history(levelled, wait, F.struct(*[c.split()[0] for c in _frame_schema().split(", ")]))


def candidate_stream(released: DataFrame, curve) -> DataFrame:
    """Alarm candidates of released frames, each with its frame and the rules' diagnostics as text."""
    frames = released.where("aside is null").withColumn("f", F.from_json("frame", _frame_schema())).drop("frame").select("*", "f.*").drop("f")
    ruled = with_history_rules(frames, curve)
    profile = F.col("profile")
    device, f1 = device_flag_levels(), {**sensor_fault_levels(), **f1_levels()}
    levels = {}
    for kind in dict.fromkeys([*SINGLE_TYPES, *HISTORY_TYPES, *f1, *device]):
        level = F.lit(0)
        for name, mine, types in (("lv_", PROFILE_F5, [*SINGLE_TYPES, *HISTORY_TYPES]), ("lv1_", PROFILE_F1, f1), ("lvd_", PROFILE_DEVICE, device)):
            if kind in types:
                level = F.when(profile == mine, F.col(f"{name}{kind}")).otherwise(level)
        levels[kind] = level
    frame = F.to_json(F.struct("seq", *FRAME_COLUMNS, *DIAGNOSTICS)).alias("frame")
    return fan_out(ruled, levels, ["vin", "turn", "ctime", frame])


def start_live_alarms(spark: SparkSession, tables_dir: str, store: str, messages: DataFrame, wait: int = WAIT,
                      trigger: dict | None = None, jdbc: dict | None = None, read_at: Column | None = None) -> list[StreamingQuery]:
    """Start the live alarm job; alarms go to ``<store>/alarms``, or to the table that ``jdbc`` options name.

    ``trigger`` defaults to 2-second batches.  With one that ends, such as
    ``availableNow``, the first query is drained before the second starts.
    """
    checkpoint_root(spark)
    timing = trigger or {"processingTime": "2 seconds"}
    first = (ordered_frames(messages, wait, read_at).writeStream.format("parquet").option("path", f"{store}/ordered")
             .option("checkpointLocation", f"{store}/checkpoints/order").trigger(**timing).start())
    if "availableNow" in timing:
        first.awaitTermination()
    curve, gazetteer = load_curve(ocv_curve(spark, tables_dir)), places(spark, tables_dir)
    kinds = {f.name: f.dataType.simpleString() for f in with_history_rules(
        spark.createDataFrame([], f"{RELEASED}, {_frame_schema()}"), curve).schema}
    frame_schema = ", ".join(f"{c} {kinds[c]}" for c in ["seq", *FRAME_COLUMNS, *DIAGNOSTICS])

    def append(confirmed: DataFrame, epoch: int) -> None:
        alarms = confirmed.withColumn("f", F.from_json("frame", frame_schema)).drop("frame").select("*", "f.*").drop("f")
        # The records read the alarms more than once, and the confirmation behind them must not run again each time.
        records = as_records(alarms.checkpoint(eager=True), gazetteer)
        sinks.append_jdbc(records, jdbc, ["uuid"]) if jdbc else sinks.append_new(records, f"{store}/alarms", ["uuid"])

    ordered = spark.readStream.schema(RELEASED).parquet(f"{store}/ordered")
    second = (confirm_stream(candidate_stream(ordered, curve)).writeStream.foreachBatch(append)
              .option("checkpointLocation", f"{store}/checkpoints/confirm").trigger(**timing).start())
    return [first, second]


def live_alarm_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alarms that the live job writes for all stored messages (53-column records)."""
    store = run_folder(spark, "live-alarms")
    messages = message_stream(spark, table_glob(tables_dir, "frame_payloads"))
    # All messages are read at once, so none has to wait for others.
    for query in start_live_alarms(spark, tables_dir, store, messages, 0, {"availableNow": True}):
        query.awaitTermination()
    if sinks.path_exists(spark, f"{store}/alarms"):
        return spark.read.parquet(f"{store}/alarms")
    empty = spark.createDataFrame([], "vin string, alarm_type string, ctime long, level int, start_time long, last_alarm_time long, "
                                  + _frame_schema() + ", " + ", ".join(f"{d} double" for d in DIAGNOSTICS))
    return as_records(empty, places(spark, tables_dir))
