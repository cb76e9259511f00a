"""Frame cleaning: repairing each vehicle's frames from the last accepted one.

Two kinds of repair exist.  Filling lost sensor arrays only needs the last
*usable* array before a frame, a running value that the block-split
sequence windows compute exactly and in parallel.  The full cleaning fold
also holds implausible jumps against the last *repaired* frame, which is a
true recurrence; it runs as a fold over each vehicle's frames, whose state is
the last accepted frame, the same that the streaming form keeps.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwatch.operators.sequence import arrange, with_running

KEY = ["vin"]
ORDER = ["ctime", "seq"]


def usable_cells(cells="cellvoltages"):
    c = F.col(cells)
    return c.isNotNull() & (F.size(c) > 0) & (F.array_min(c) != 0) & (F.array_max(c) != 0)


def usable_probes(probes="probetemperatures"):
    p = F.col(probes)
    return p.isNotNull() & (F.size(p) > 0) & (F.array_max(p) != 0)


def fill_sensor_arrays(frames: DataFrame) -> DataFrame:
    """Unusable cell or probe arrays take the vehicle's latest earlier usable
    ones; frames with an unusable array and no earlier usable one drop.

    The ordered window only finds which frame gives its array.  The arrays
    themselves are fetched by ``seq``, for the frames that lack one.
    """
    frames = frames.where(F.col("ctime").isNotNull())
    cells, probes = (frames.where(usable()).select(F.col("seq").alias(giver), array) for usable, giver, array in (
        (usable_cells, "_cells_from", "cellvoltages"), (usable_probes, "_probes_from", "probetemperatures")))
    marks = frames.select("seq", "vin", "ctime", F.when(usable_cells(), F.col("seq")).alias("_own_cells"),
                          F.when(usable_probes(), F.col("seq")).alias("_own_probes"))
    givers = with_running(arrange(marks, KEY, ORDER), KEY, ORDER, {
        "_cells_from": ("last", F.col("_own_cells")), "_probes_from": ("last", F.col("_own_probes"))})
    lacking = givers.where(F.col("_own_cells").isNull() | F.col("_own_probes").isNull()).select(
        "seq", "_cells_from", "_probes_from")
    filled = (frames.drop("cellvoltages", "probetemperatures").join(lacking, "seq")
              .join(cells, "_cells_from").join(probes, "_probes_from").select(frames.columns))
    return frames.where(usable_cells() & usable_probes()).unionByName(filled).dropDuplicates(["seq"])


# ------------------------------------------------------------ cleaning fold

FOLD_COLUMNS = ["vin", "seq", "ctime", "factory", "year", "soc", "insulationresistance",
                "cellvoltages", "probetemperatures"]
STATE_SCHEMA = "vin string, state string"
CLEAN_SCHEMA = ("vin string, seq long, ctime long, factory int, soc long, insulationresistance long, "
                "cellvoltages array<bigint>, probetemperatures array<bigint>, vmax long, vmin long, "
                "n long, voltage long, probe_count long, tmax long, tmin long, tavg long")


def _int_or_none(v):
    if v is None:
        return None
    try:
        if v != v:
            return None
    except TypeError:
        return None
    return int(v)


def _num_list(v):
    if v is None:
        return None
    try:
        return [int(x) for x in v]
    except TypeError:
        return None


def clean_vehicle(rows: list[dict], prev: dict | None, years: tuple[int, ...] = (21,)):
    """The cleaning fold over one vehicle's frames in time order.

    Returns (cleaned rows, last accepted frame).  ``prev`` is the last
    accepted, already repaired frame before ``rows`` (or None).
    """
    out = []
    for r in rows:
        cells = _num_list(r.get("cellvoltages"))
        probes = _num_list(r.get("probetemperatures"))
        soc, res = _int_or_none(r.get("soc")), _int_or_none(r.get("insulationresistance"))
        if not cells or min(cells) == 0 or max(cells) == 0:
            if prev is None:
                continue
            cells = prev["cellvoltages"]
        if not probes or max(probes) == 0:
            if prev is None:
                continue
            probes = prev["probetemperatures"]
        if _int_or_none(r.get("year")) not in years:
            continue
        filled_cells = cells
        factory = _int_or_none(r.get("factory"))
        if factory == 1:
            if prev is not None and soc == 0 and prev["soc"] is not None and abs(soc - prev["soc"]) > 10:
                soc = prev["soc"]
            if prev is not None:
                pp = prev["probetemperatures"]
                moved = (abs(min(probes) - min(pp)) > 15 or abs(max(probes) - max(pp)) > 15
                         or abs(sum(probes) / len(probes) - sum(pp) / len(pp)) > 15)
                if moved or max(probes) > 240:
                    probes = pp
            if max(cells) > 4000:
                if prev is None:
                    continue
                cells = prev["cellvoltages"]
            if res is not None and res < 40000 and (min(filled_cells) > 2500
                                                    or max(filled_cells) - min(filled_cells) < 800):
                if prev is None:
                    continue
                res = prev["insulationresistance"]
        elif factory == 5 and prev is not None:
            pp = prev["probetemperatures"]
            jump = max(probes) == 127 or abs(max(probes) - max(pp)) >= 15
            spread_ok = max(cells) - min(cells) >= 400
            ratio = res / (sum(cells) / 1000.0) if res is not None and sum(cells) else None
            if jump and not (spread_ok or (ratio is not None and ratio <= 500)):
                probes = pp
        accepted = {"vin": r["vin"], "seq": int(r["seq"]), "ctime": int(r["ctime"]), "factory": factory,
                    "soc": soc, "insulationresistance": res, "cellvoltages": cells,
                    "probetemperatures": probes}
        out.append(accepted)
        prev = accepted
    return out, prev


def summarise(row: dict) -> dict:
    """Recomputes the pack summary of a cleaned frame from its arrays."""
    cells, probes = row["cellvoltages"], row["probetemperatures"]
    total = sum(probes)
    mean = int(total / len(probes))
    return {**row, "vmax": max(cells), "vmin": min(cells), "n": len(cells), "voltage": sum(cells),
            "probe_count": len(probes), "tmax": max(probes) - 40, "tmin": min(probes) - 40,
            "tavg": mean - 40}


def _scalar_or_none(v):
    """pandas gives NaN for a missing number; arrays pass through."""
    if v is None or hasattr(v, "__len__"):
        return v
    return None if v != v else v


def fold_group(pdf: pd.DataFrame, prev_json: str | None, years=(21,)):
    rows = [{k: _scalar_or_none(v) for k, v in r.items()}
            for r in pdf.sort_values(["ctime", "seq"]).to_dict("records")]
    prev = json.loads(prev_json) if prev_json else None
    out, last = clean_vehicle(rows, prev, years)
    return [summarise(r) for r in out], last
