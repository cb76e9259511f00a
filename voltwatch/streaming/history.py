"""Frames of a message stream in vehicle order, each with the values of the frame before.

Messages arrive late and out of order, but the rules compare a frame with the
vehicle's previous one.  So each vehicle's frames wait in its state until
messages that were read ``wait`` seconds after them have come; then they are
released in the order of their clocks.  A vehicle's history starts with its
first frame and goes on over midnight and restarts.  Two kinds of frames are
set aside, with the reason in ``aside``: those that come after a later frame has
been released, and those whose clock runs more than a day ahead of their
arrival.  The batch job, which sees all frames, judges these too.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from voltwatch.functions.codes import PROFILE_F5
from voltwatch.operators import history as hx
from voltwatch.session import ship_with_tasks
from voltwatch.streaming.sources import MESSAGE_KEY

#: Seconds that a clock may run ahead of a message's arrival.
AHEAD = 86400
#: Values of a vehicle's last frame that the rules compare the next one with.
CARRIED = ["ctime", "soc", "totalvoltage", "maxtemperature", "badness"]
#: What is kept of a waiting frame, besides its text.
WAITING = ["ctime", "arrival", "read", *MESSAGE_KEY, "text_key", "ruled", "invalid", "soc", "totalvoltage", "maxtemperature", "badness"]
#: Frames of a vehicle that are handed back to Spark at once.
RELEASED_AT_ONCE = 10_000
RELEASED = ("vin string, ctime long, turn long, aside string, frame string, rn long, dt long, last_valid_rn long, prev_soc long, "
            "prev_totalvoltage long, prev_maxtemperature long, prev_badness long")


def release(saved: dict, fresh: list[dict], now: float, wait: int) -> list[dict]:
    """Add ``fresh`` frames to a vehicle's state and return those that are due at ``now`` (milliseconds), in order.

    ``saved`` is changed: ``waiting`` frames, the ``last`` released maker-5
    frame, the counters ``turn`` and ``rn``, and the texts of the last released
    second, by which a repeated delivery is known.
    """
    first = {}
    for row in sorted([*saved["waiting"], *fresh], key=lambda r: [r["arrival"], *(r[k] for k in MESSAGE_KEY)]):
        first.setdefault(row["text_key"], row)
    ahead = [r for r in first.values() if r["ctime"] > r["arrival"] + AHEAD]
    timely = [r for r in first.values() if r["ctime"] <= r["arrival"] + AHEAD]
    upto = max((r["ctime"] for r in timely if r["read"] + 1000 * wait <= now), default=None)
    due = [r for r in timely if upto is not None and r["ctime"] <= upto]
    saved["waiting"] = [r for r in timely if upto is None or r["ctime"] > upto]
    out = [{**r, "aside": "clock ahead of arrival"} for r in ahead]
    texts = dict.fromkeys(saved["texts"])
    for row in sorted(due, key=lambda r: r["ctime"]):  # arrivals stay in order within a second
        if saved["second"] is not None and row["ctime"] <= saved["second"]:
            if row["text_key"] in texts:
                continue
            if row["ctime"] < saved["second"]:
                out.append({**row, "aside": "later frame already judged"})
                continue
        if row["ctime"] != saved["second"]:
            saved["second"], texts = row["ctime"], {}
        texts[row["text_key"]] = None
        saved["turn"] += 1
        found = {**row, "turn": saved["turn"]}
        if row["ruled"]:
            last, saved["rn"] = saved["last"], saved["rn"] + 1
            if not row["invalid"]:
                saved["valid"] = saved["rn"]
            found |= {"rn": saved["rn"], "last_valid_rn": saved["valid"]}
            if last:
                found |= {f"prev_{c}": last[c] for c in CARRIED[1:]} | {"dt": row["ctime"] - last["ctime"]}
            saved["last"] = {c: row[c] for c in CARRIED}
        out.append(found)
    saved["texts"] = list(texts)
    return out


def row_table(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    """Rows as a table of ``columns``, null where a row lacks one.

    Groups are many and small, so the columns aren't given types here; Spark converts their values.
    """
    return pd.DataFrame({c: [r.get(c) for r in rows] for c in columns}, dtype=object)


def ordered_history(frames: DataFrame, wait: int, body: Column) -> DataFrame:
    """Decoded, routed messages with a clock as ``RELEASED`` rows; ``frame`` is ``body`` as text.

    ``frames`` needs the message key, ``broker_ts``, ``read_at`` (with a watermark),
    ``text_key`` (a hash of the message's text), ``profile`` and what the
    cross-frame rules read.
    """
    ship_with_tasks()
    columns = [name.split()[0] for name in RELEASED.split(", ")]

    def step(key, batches, state):
        saved = json.loads(state.get[0]) if state.exists else {
            "waiting": [], "last": None, "turn": 0, "rn": 0, "valid": None, "second": None, "texts": []}
        fresh = [json.loads(row) | {"frame": frame} for batch in batches for row, frame in zip(batch["row"], batch["frame"])]
        # The watermark is that of the micro-batch before; this one's own messages tell the time as well.
        out = release(saved, fresh, max([state.getCurrentWatermarkMs(), *(r["read"] for r in fresh)]), wait)
        state.update((json.dumps(saved),))
        if saved["waiting"]:
            due = min(r["read"] for r in saved["waiting"]) + 1000 * wait
            state.setTimeoutTimestamp(max(due - 1, state.getCurrentWatermarkMs() + 1))  # it ends when the time is past this
        for start in range(0, len(out), RELEASED_AT_ONCE):
            yield row_table(out[start:start + RELEASED_AT_ONCE], columns).assign(vin=key[0])

    timed = frames.where(F.col("ctime").isNotNull() & F.col("vin").isNotNull())
    invalid = F.coalesce(F.col("batterymaxvoltage") >= hx.INVALID_VMAX, F.lit(False))
    values = {"arrival": F.unix_micros("broker_ts") / 1e6, "read": F.unix_millis("read_at"), "ruled": F.col("profile") == PROFILE_F5,
              "invalid": invalid, "badness": hx.insulation_badness()}
    row = F.to_json(F.struct(*[values.get(c, F.col(c)).alias(c) for c in WAITING]), {"ignoreNullFields": "false"})
    return timed.select("vin", "read_at", row.alias("row"), F.to_json(body).alias("frame")).groupBy("vin").applyInPandasWithState(
        step, RELEASED, "state string", "append", GroupStateTimeout.EventTimeTimeout)
