"""Decoding raw frame messages with loose typing.

Messages are JSON objects with camel-case keys, written by many terminal
firmwares: numbers may be quoted, flags may be booleans or a level 1-3,
keys may be bare and strings single-quoted, arrays may arrive as quoted
text.  Every field is first read as text (Spark keeps the raw JSON of
numbers, booleans and arrays when the schema says string), then converted
with native expressions, so one odd value makes one field null, never the
whole message.  Messages that are not JSON objects go to a rejects output
with the offset and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.functions.arrays import parse_sensor_array
from voltwatch.functions.catalogue import ALARM_TYPES
from voltwatch.functions.clock import event_time

# Frame message keys by value kind, as sent by the vehicles.
TEXT_KEYS = ["vin", "vehicleFactory"]
NUMBER_KEYS = [
    "year", "month", "day", "hours", "minutes", "seconds", "time",
    "vehicleStatus", "chargeStatus", "operationMode", "status", "gears", "speed", "mileage",
    "longitude", "latitude",
    "soc", "voltage", "totalVoltage", "current", "totalCurrent", "insulationResistance",
    "temperature", "cellCount", "batteryCount", "batteryNumber", "temperatureProbeCount",
    "batteryMaxVoltage", "batteryMinVoltage", "maxVoltageSystemNum", "maxVoltagebatteryNum",
    "minVoltageSystemNum", "minVoltagebatteryNum",
    "maxTemperature", "minTemperature", "maxTemperatureSystemNum", "maxTemperatureNum",
    "minTemperatureSystemNum", "minTemperatureNum",
    "subsystemVoltageCount", "subsystemVoltageDataNum", "subsystemTemperatureCount",
    "subsystemTemperatureDataNum",
    "driveMotorCount", "riveMotorDataNum", "torque", "controllerInputVoltage",
    "controllerDcBusbarCurrent",
    "level", "alarmInfo", "deviceFailuresCount", "driveMotorFailuresCount",
    "engineFailuresCount", "otherFailuresCount",
]
ARRAY_KEYS = ["cellVoltages", "probeTemperatures", "deviceFailuresCodes",
              "driveMotorFailuresCodes", "engineFailuresCodes", "otherFailuresCodes"]
FLAG_KEYS = [
    *ALARM_TYPES, "brakingSystem", "dcStatus", "dcTemperature", "deviceTypeDontMatch",
    "deviceTypeOverFilling", "driveMotorControllerTemperature", "driveMotorTemperature",
    "highPressureInterlock",
]
ALL_KEYS = [*TEXT_KEYS, *NUMBER_KEYS, *ARRAY_KEYS, *FLAG_KEYS]

_JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "columnNameOfCorruptRecord": "_corrupt",
    "mode": "PERMISSIVE",
}
# Arrays keep their JSON type, which tells an empty array from the text "[]".
_RAW_SCHEMA = ", ".join(f"`{k}` {'variant' if k in ARRAY_KEYS else 'string'}" for k in ALL_KEYS) + ", `_corrupt` string"


def loose_integer(text: Column) -> Column:
    """An integer, a quoted integer, or a boolean (1/0) as bigint; else null."""
    t = F.trim(text)
    return (F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))
            .when(F.lower(t) == "true", F.lit(1).cast("long"))
            .when(F.lower(t) == "false", F.lit(0).cast("long")))


def loose_flag(text: Column) -> Column:
    """false 0, true 1, or the given level, as int; else null."""
    return loose_integer(text).try_cast("int")


def parse_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``_raw`` (all keys as text) and ``_reject`` (null or a reason)."""
    raw = F.from_json(F.col(value), _RAW_SCHEMA, _JSON_OPTIONS)
    trimmed = F.trim(F.col(value))
    reason = (F.when(F.col(value).isNull(), F.lit("empty message"))
              .when(~trimmed.startswith("{"), F.lit("not a JSON object"))
              .when(F.col("_raw").isNull() | F.col("_raw._corrupt").isNotNull(), F.lit("malformed JSON")))
    # No filter on the parsed fields moves below explode, so each message is parsed once.
    return messages.select("*", F.explode(F.array(raw)).alias("_raw")).withColumn("_reject", reason)


def loose_array(value: Column) -> Column:
    """A JSON array, or one given as text, as integers; null or text of two characters or fewer gives null."""
    text = F.try_variant_get(value, "$", "string")
    # The text says enough of most values; only "[]" can be an empty array or its text.
    empty = (text == "[]") & (F.size(F.try_variant_get(value, "$", "array<string>")) == 0)
    return F.when(empty, F.expr("cast(array() as array<bigint>)")).otherwise(parse_sensor_array(text))


def typed_fields() -> dict[str, Column]:
    """Lower-case frame column -> typed value from the parsed text fields."""
    out: dict[str, Column] = {}
    for k in TEXT_KEYS:
        out[k.lower()] = F.col(f"_raw.`{k}`")
    for k in NUMBER_KEYS:
        out[k.lower()] = loose_integer(F.col(f"_raw.`{k}`"))
    for k in ARRAY_KEYS:
        out[k.lower()] = loose_array(F.col(f"_raw.`{k}`"))
    for k in FLAG_KEYS:
        out[k.lower()] = loose_flag(F.col(f"_raw.`{k}`"))
    return out


def decode_frames(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded frames of the JSON-object messages: every frame field typed,
    plus ``ctime``; ``keep`` lists message columns to carry (e.g. offsets)."""
    keep = keep or ["msg_offset"]
    parsed = parse_messages(messages).where(F.col("_reject").isNull())
    fields = typed_fields()
    typed = parsed.select(*keep, *[c.alias(n) for n, c in fields.items()])
    return typed.withColumn("ctime", event_time())


def rejected_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages that are not JSON objects, with the reason."""
    keep = keep or ["msg_offset"]
    parsed = parse_messages(messages).where(F.col("_reject").isNotNull())
    return parsed.select(*keep, F.col("_reject").alias("reason"), F.col("value"))
