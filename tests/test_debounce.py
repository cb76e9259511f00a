"""Alarm confirmation of vehicles that are cut into blocks, against a plain loop."""

from __future__ import annotations

import random
import re

import pytest

from voltwatch.operators import debounce as db


def _candidates(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for vin in "AB":
        time = 1_000
        for _ in range(150):
            time += rng.choice([0, 0, 1, 5, 19, 20, 300] if seed % 2 else [0, 0, 0, 0, 1, 2])
            rows.append((len(rows) + 1, "t", vin, time, rng.choice([1, 1, 1, 2, 4])))
    rows += [(len(rows) + i + 1, "t", "C", 5_000, 1) for i in range(60)]  # a clock that stands still
    return rows


def _confirmed(rows: list[tuple], gap: int = 20, target: int = 5) -> tuple[set, set]:
    """Pairs (seq, time of the one before) and sums (seq), candidate by candidate."""
    pairs, sums, last = set(), set(), {}
    for seq, _, vin, time, level in sorted(rows, key=lambda r: (r[2], r[3], r[0])):
        before, waiting, total = last.get(vin, (None, None, 0))
        if before is None or time - before >= gap:
            waiting, total = None, 0
        if waiting is None:
            waiting = time
        else:
            pairs.add((seq, waiting))
            waiting = None
        total += level
        if total == target:
            sums.add(seq)
            total = 0
        last[vin] = (time, waiting, total)
    return pairs, sums


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_runs_over_blocks_equal_a_plain_loop(spark, seed):
    rows = _candidates(seed)
    table = spark.createDataFrame(rows, "seq long, alarm_type string, vin string, ctime long, level int")
    table = table.union(table.limit(40))  # rows loaded twice count once
    pairs, sums = _confirmed(rows)
    for tasks in (1, 7, 60):
        got = db.debounce_pairs(table, tasks=tasks).collect()
        assert {(r.seq, r.last_alarm_time) for r in got} == pairs and len(got) == len(pairs)
        got = db.debounce_accumulate(table, tasks=tasks).collect()
        assert {r.seq for r in got} == sums and len(got) == len(sums)


def test_runs_over_blocks_need_few_joins(spark):
    table = spark.createDataFrame(_candidates(2), "seq long, alarm_type string, vin string, ctime long, level int")
    plan = db.debounce_pairs(table, tasks=60)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= len(re.findall(r"\bJoin\b", plan)) <= 3
