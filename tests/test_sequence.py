"""The block-split sequence windows against a plain per-key computation."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from voltwatch.operators.sequence import arrange, drop_blocks, with_neighbours, with_running

ORDER = ["ctime", "seq"]


def _rows(seed: int):
    rng = random.Random(seed)
    rows, seq = [], 0
    for vin in ["A", "B", "C"]:
        t = 1_000_000
        for _ in range(rng.randint(1, 120) if vin != "A" else 400):
            t += rng.choice([0, 1, 5, 10, 30, 600, 4000])
            seq += 1
            val = rng.choice([None, 1, 2, 3, 7])
            rows.append((vin, t, seq, val))
    return rows


def _expected(rows):
    pdf = pd.DataFrame(rows, columns=["vin", "ctime", "seq", "val"]).sort_values(["vin", "ctime", "seq"])
    out = {}
    for vin, g in pdf.groupby("vin"):
        vals = [_clean(v) for v in g["val"]]
        seqs = list(g["seq"])
        last = None
        total = 0
        for i, s in enumerate(seqs):
            prev = last
            if vals[i] is not None:
                last = vals[i]
                total += vals[i]
            nxt = [v for v in vals[i:] if v is not None]
            out[s] = dict(
                rn=i + 1,
                lag2=vals[i - 2] if i >= 2 else None,
                lead3=vals[i + 3] if i + 3 < len(vals) else None,
                last=last, last_before=prev,
                first=nxt[0] if nxt else None, total=total,
            )
    return out


def _clean(v):
    if v is None:
        return None
    try:
        if v != v:
            return None
    except TypeError:
        pass
    return int(v)


import pytest


@pytest.mark.parametrize("tasks", [1, 70])
def test_block_split_windows_match_plain_windows(spark, tasks):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "vin string, ctime long, seq long, val long")
    arranged = arrange(df, ["vin"], ORDER, tasks)
    got = with_neighbours(arranged, ["vin"], ORDER, {"lag2": ("val", -2), "lead3": ("val", 3)})
    got = with_running(got, ["vin"], ORDER, {
        "last": ("last", F.col("val")), "last_before": ("last_before", F.col("val")),
        "first": ("first", F.col("val")), "total": ("sum", F.col("val")),
    })
    got = drop_blocks(got).toPandas().set_index("seq")
    expected = _expected(rows)
    assert len(got) == len(expected)
    for seq, exp in expected.items():
        row = got.loc[seq]
        for name, value in exp.items():
            assert _clean(row[name]) == value, (seq, name, row[name], value)


def test_history_on_real_frames_is_the_same_with_tiny_blocks(spark, data_root):
    import os

    from voltwatch.operators import history as hx
    from voltwatch.plans.history import f5_frames
    base = os.path.join(data_root, "sf0.01")
    frames = f5_frames(spark, base).where("ctime IS NOT NULL")
    cols = ["seq", "rn", "dt", "prev_seq", "prev_soc", "prev_totalvoltage", "prev_badness", "last_valid_rn"]
    whole = hx.vehicle_history(frames).select(*cols)
    split = hx.vehicle_history(frames, tasks=100).select(*cols)
    assert sorted(whole.collect()) == sorted(split.collect())


def test_trip_assignment_on_real_frames_is_the_same_with_tiny_blocks(spark, data_root):
    import os

    from voltwatch.operators.trips import assign_trips
    from voltwatch.plans.trips import trip_rows
    rows = trip_rows(spark, os.path.join(data_root, "sf0.01"))
    cols = ["seq", "rn", "charge_state", "is_end", "end_time", "prev_end"]
    whole = assign_trips(rows).select(*cols)
    split = assign_trips(rows, tasks=100).select(*cols)
    assert sorted(whole.collect()) == sorted(split.collect())


def test_a_clock_that_stands_still_spreads_over_blocks(spark):
    from voltwatch.operators.sequence import BLOCK, split
    df = spark.range(4000).selectExpr("if(id % 4 = 0, concat('V', id), 'stuck') as vin", "1000L as ctime", "id as seq")
    sizes = [r["count"] for r in split(df, ["vin"], ORDER, tasks=20).where("vin = 'stuck'").groupBy(BLOCK).count().collect()]
    assert len(sizes) == 15 and sum(sizes) == 3000 and max(sizes) < 3 * 4000 / 20


def test_no_window_scans_all_later_rows_for_each_row(spark):
    df = spark.createDataFrame([("A", 1, 1, None), ("A", 2, 2, 7)], "vin string, ctime long, seq long, val long")
    out = with_running(arrange(df, ["vin"], ORDER), ["vin"], ORDER, {"next": ("first", F.col("val"))})
    assert "currentrow$(), unboundedfollowing$()" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert [r.next for r in out.collect()] == [7, 7]
