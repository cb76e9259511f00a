"""Levels of the single-frame rules on both sides of every threshold."""

from __future__ import annotations

import pytest

from voltwatch.operators import frame_rules as fr

FIELDS = {"batteryminvoltage": "long", "batterymaxvoltage": "long", "totalvoltage": "long", "cellcount": "long",
          "maxtemperature": "long", "temperature": "long", "soc": "long", "insulationresistance": "long", "current": "long",
          "volt_ok": "boolean", "temp_ok": "boolean", "monomerbatteryundervoltage": "boolean",
          "monomerbatteryovervoltage": "boolean", "devicetypeundervoltage": "boolean", "devicetypeovervoltage": "boolean",
          "batteryconsistencypoor": "boolean", "batteryhightemperature": "boolean"}


def pack(total, cells=100, low=1000, **more):
    return {"totalvoltage": total, "cellcount": cells, "batteryminvoltage": low, **more}


def spread(mv, **more):
    return {"batterymaxvoltage": 3000 + mv, "batteryminvoltage": 3000, **more}


CASES = {
    "maker 1, cell overvoltage": (fr.f1_cell_overvoltage, [
        ({"batterymaxvoltage": v}, level) for v, level in [(3679, 0), (3680, 1), (3699, 1), (3700, 2), (3749, 2), (3750, 3), (None, 0)]]
        + [({"batterymaxvoltage": 3750, "volt_ok": False}, 0),
           ({"batterymaxvoltage": 3750, "volt_ok": False, "monomerbatteryovervoltage": True}, 1),
           ({"batterymaxvoltage": 3000, "monomerbatteryovervoltage": True}, 0)]),
    "maker 1, pack undervoltage": (fr.f1_pack_undervoltage, [
        (pack(250_001), 0), (pack(250_000), 1), (pack(230_001), 1), (pack(230_000), 2), (pack(200_000), 3),
        (pack(200_000, low=2001), 0), (pack(200_000, cells=None), 0), (pack(0, volt_ok=False, devicetypeundervoltage=True), 1)]),
    "maker 1, pack overvoltage": (fr.f1_pack_overvoltage, [
        (pack(365_999), 0), (pack(366_000), 1), (pack(370_000), 2), (pack(375_000), 3), (pack(None), 0)]),
    "maker 1, cell spread": (fr.f1_cell_spread, [
        (spread(599), 0), (spread(600), 1), (spread(800), 2), (spread(999), 2), (spread(1000), 3)]),
    "maker 1, high temperature": (fr.f1_high_temperature, [
        ({"maxtemperature": t}, level) for t, level in [(54, 0), (55, 1), (59, 1), (60, 2), (61, 3), (200, 3), (201, 0), (None, 0)]]),
    "maker 1, low charge": (fr.f1_soc_low, [({"soc": s}, level) for s, level in [(0, 0), (1, 1), (2, 0), (None, 0)]]),
    "maker 1, insulation": (fr.f1_insulation, [
        ({"insulationresistance": r}, level) for r, level in [(0, 0), (1, 2), (40, 2), (41, 1), (100, 1), (101, 0), (None, 0)]]),
    "maker 5, cell undervoltage": (fr.f5_cell_undervoltage, [
        ({"batteryminvoltage": v, "temperature": t}, level) for v, t, level in [
            (2600, 1, 0), (2599, 1, 1), (2449, 1, 2), (1999, 1, 3), (2400, 0, 0), (2399, 0, 1), (2249, 0, 2), (1999, -5, 3), (1999, None, 0)]]
        + [({"batteryminvoltage": 3000, "temperature": 1, "monomerbatteryundervoltage": True}, 1)]),
    "maker 5, pack undervoltage": (fr.f5_pack_undervoltage, [
        (pack(v, temperature=t), level) for v, t, level in [
            (265_200, 1, 0), (265_199, 1, 1), (249_899, 1, 2), (203_999, 1, 3), (244_800, 0, 0), (244_799, 0, 1), (229_499, 0, 2), (203_999, 0, 3)]]
        + [(pack(203_999, low=3000, temperature=1), 0)]),
    "maker 5, pack overvoltage": (fr.f5_pack_overvoltage, [
        (pack(v), level) for v, level in [(430_400, 0), (430_401, 1), (431_501, 2), (432_501, 3), (500_000, 3), (500_001, 0)]]),
    "maker 5, cell spread": (fr.f5_cell_spread, [
        (spread(mv, current=0), level) for mv, level in [(400, 0), (401, 1), (501, 2), (601, 3)]] + [(spread(601), 0)]),
    "maker 5, factory inspection": (fr.f5_factory_inspection, [
        (spread(mv, current=amps), level) for mv, amps, level in [
            (60, 0, 0), (61, 2000, 2), (61, -2000, 2), (61, 2001, 0), (90, -2001, 0), (91, -2001, 2), (91, None, 0)]]),
    "voltage jump": (fr.voltage_jump, [
        ({"batteryminvoltage": low, "batterymaxvoltage": high}, level) for low, high, level in [
            (1999, 3000, 1), (2000, 3000, 0), (1999, None, 0), (None, 3000, 0)]]),
}


@pytest.mark.parametrize("name", CASES)
def test_levels_change_at_the_thresholds(spark, name):
    rule, cases = CASES[name]
    rows = [(i, *[{"volt_ok": True, "temp_ok": True, **values}.get(f) for f in FIELDS]) for i, (values, _) in enumerate(cases)]
    frames = spark.createDataFrame(rows, "n int, " + ", ".join(f"{f} {kind}" for f, kind in FIELDS.items()))
    got = [r.level for r in frames.select("n", rule().alias("level")).orderBy("n").collect()]
    assert got == [level for _, level in cases]
