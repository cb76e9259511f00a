"""Alarm types and the vehicle flags that report them.

The names are the alarm types as they appear in alarm tables downstream, so
they must be spelled exactly as below.
"""

# The alarm catalogue: every alarm type a frame can raise, in catalogue order.
ALARM_TYPES = [
    "batteryHighTemperature",
    "socJump",
    "socHigh",
    "monomerBatteryUnderVoltage",
    "monomerBatteryOverVoltage",
    "deviceTypeUnderVoltage",
    "deviceTypeOverVoltage",
    "batteryConsistencyPoor",
    "insulation",
    "socLow",
    "temperatureDifferential",
    "voltageJump",
    "socNotBalance",
    "electricBoxWithWater",
    "outFactorySafetyInspection",
    "abnormalTemperatureData",
    "abnormalVoltageData",
    "abnormalTemperature",
    "abnormalCollect",
    "abnormalVoltage",
    "voltageLineFall",
    "tempLineFall",
    "isAdjacentMonomerAbnormal",
    "batteryStaticConsistencyPoor",
]

# Raised by the offline charging check; not part of the live catalogue.
INTERNAL_RESISTANCE = "abnormalInternalResistance"

# Vehicle flags of the frame table that name a catalogue alarm type
# (column name in the table -> alarm type).
FLAG_ALARMS = {
    "batteryhightemperature": "batteryHighTemperature",
    "batteryconsistencypoor": "batteryConsistencyPoor",
    "monomerbatteryundervoltage": "monomerBatteryUnderVoltage",
    "monomerbatteryovervoltage": "monomerBatteryOverVoltage",
    "devicetypeundervoltage": "deviceTypeUnderVoltage",
    "devicetypeovervoltage": "deviceTypeOverVoltage",
    "insulation": "insulation",
    "soclow": "socLow",
    "sochigh": "socHigh",
    "socjump": "socJump",
    "temperaturedifferential": "temperatureDifferential",
}

# Types confirmed on their first candidate.
IMMEDIATE_TYPES = ["socHigh", "socNotBalance", "insulation"]
# Types whose candidate levels add up until they reach exactly five.
ACCUMULATED_TYPES = ["abnormalVoltageData", "abnormalTemperatureData"]
