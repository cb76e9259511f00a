"""Alarm confirmation on a stream, with each (vehicle, type) run as state.

Candidates come in the order of their vehicle's frames.  The state of a
(vehicle, alarm type) pair is the last candidate's time, its position in the
current run, the run's level sum and whether the sum has stepped over a multiple
of the target.  The rules are those of ``operators.debounce``: immediate types
confirm at once, accumulated types when the run's sum lands exactly on a
multiple of the target (with none stepped over before), other types on every
second candidate of a run.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from voltwatch.functions.catalogue import ACCUMULATED_TYPES, IMMEDIATE_TYPES
from voltwatch.operators.debounce import ACCUMULATE_TARGET, PAIR_GAP_SECONDS
from voltwatch.session import ship_with_tasks
from voltwatch.streaming.history import row_table

CONFIRMED = "vin string, alarm_type string, ctime long, level int, start_time long, last_alarm_time long, frame string"


def confirm_run(rows: list[dict], state: dict | None, alarm_type: str,
                gap: int = PAIR_GAP_SECONDS, target: int = ACCUMULATE_TARGET) -> tuple[list[dict], dict]:
    """The confirmed ones of a (vehicle, type)'s next candidates, in order, and its new state."""
    out = []
    run = dict(state) if state else {"last": None, "pos": -1, "sum": 0, "skipped": False}
    for row in rows:
        ctime, level = int(row["ctime"]), int(row["level"])
        if alarm_type in IMMEDIATE_TYPES:
            out.append({**row, "start_time": ctime, "last_alarm_time": ctime})
            continue
        if run["last"] is None or ctime - run["last"] >= gap:
            run.update(pos=0, sum=0, skipped=False)
        else:
            run["pos"] += 1
        before = run["sum"]
        run["sum"] = before + level
        if alarm_type in ACCUMULATED_TYPES:
            # Once a multiple of the target lies strictly between the old and the new sum, the run stays silent.
            run["skipped"] |= (run["sum"] - 1) // target > before // target
            if run["sum"] % target == 0 and not run["skipped"]:
                out.append({**row, "level": target, "start_time": ctime, "last_alarm_time": ctime})
        elif run["pos"] % 2 == 1:
            out.append({**row, "start_time": ctime, "last_alarm_time": run["last"]})
        run["last"] = ctime
    return out, run


def confirm_stream(candidates: DataFrame) -> DataFrame:
    """Confirmed alarms of a stream of candidates (vin, alarm_type, ctime, level, frame), ordered by their vehicle's ``turn``."""
    ship_with_tasks()
    columns, inputs = [c.split()[0] for c in CONFIRMED.split(", ")], ["vin", "alarm_type", "turn", "ctime", "level", "frame"]

    def step(key, batches, state):
        rows = [dict(zip(inputs, values)) for batch in batches for values in zip(*(batch[c].tolist() for c in inputs))]
        confirmed, run = confirm_run(sorted(rows, key=lambda r: r["turn"]), json.loads(state.get[0]) if state.exists else None, key[1])
        state.update((json.dumps(run),))
        if confirmed:
            yield row_table(confirmed, columns)

    return candidates.select(*inputs).groupBy("vin", "alarm_type").applyInPandasWithState(
        step, CONFIRMED, "state string", "append", GroupStateTimeout.NoTimeout)
