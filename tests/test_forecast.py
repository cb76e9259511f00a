"""The alarm forecast against a plain loop over days, on made-up vehicle days."""

from __future__ import annotations

import math
import random

import pytest

from voltwatch.plans import forecast

SCHEMA = "vin string, yyyymmdd string, frames long, alarms long"


def _made_up(seed=3):
    rng = random.Random(seed)
    return [(f"V{v}", f"202106{d:02}", rng.choice([1, 5, 40, 300]), rng.choice([0, 0, 1, 7]) if v % 3 else 0)
            for v in range(12) for d in range(1, 9) if rng.random() < 0.8]


def _directly(rows):
    """Learns each day's counts anew from all earlier vehicle-days."""
    days = sorted({r[1] for r in rows})
    alarms = {r[:2]: r[3] for r in rows}
    after = dict(zip(days, days[1:], strict=False))
    follows = {(v, d): int(alarms.get((v, after[d]), 0) > 0) if d in after else None for v, d in alarms}

    def levels(vin, day, frames, raised):
        of_day = [r[2] for r in rows if r[1] == day]
        past = [follows[v, d] for v, d in follows if v == vin and d < day]
        activity = math.log2(frames / (sum(of_day) / len(of_day)))
        found = [math.ceil(math.log2(raised + 1)), math.floor(abs(activity) + 0.5) * (1 if activity > 0 else -1) + 2,
                 math.ceil(sum(past) / len(past) * 3) + 1 if past else 0]
        return [min(max(x, 0), forecast.LEVELS - 1) for x in found]

    signs, scores = {r[:2]: levels(*r) for r in rows}, {}
    for vin, day in signs:
        past = [k for k in signs if k[1] < day]
        if not past:
            scores[vin, day] = None
            continue
        odds = lambda p: math.log(p / (1 - p))
        rate = (sum(follows[k] for k in past) + 1) / (len(past) + 2)
        total = odds(rate)
        for i, level in enumerate(signs[vin, day]):
            same = [follows[k] for k in past if signs[k][i] == level]
            chance = (sum(same) + forecast.PRIOR_DAYS * rate) / (len(same) + forecast.PRIOR_DAYS)
            total += forecast.WEIGHT * (odds(chance) - odds(rate))
        scores[vin, day] = 1 / (1 + math.exp(-total))
    return {k: (alarms[k], follows[k], scores[k]) for k in signs}


def _forecast(spark, rows):
    return {(r.vin, r.yyyymmdd): (r.alarms, r.next_alarm, r.score) for r in forecast.forecast(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_forecast_equals_learning_anew_each_day(spark):
    rows = _made_up()
    got, expected = _forecast(spark, rows), _directly(rows)
    assert got.keys() == expected.keys()
    for key, (alarms, next_alarm, score) in expected.items():
        assert got[key] == (alarms, next_alarm, score if score is None else pytest.approx(score)), key


def test_later_days_leave_earlier_scores_alone(spark):
    rows = _made_up()
    early = [r for r in rows if r[1] <= "20210605"]
    whole = _forecast(spark, rows)
    assert {k: x[2] for k, x in _forecast(spark, early).items()} == {k: pytest.approx(whole[k][2]) for k in {r[:2] for r in early}}


def test_single_day_and_empty_table(spark):
    assert _forecast(spark, [("V", "20210601", 3, 1)]) == {("V", "20210601"): (1, None, None)}
    assert _forecast(spark, []) == {}


def test_every_vehicle_day_counts_its_alarms(spark, small_dir):
    from voltwatch.plans.alarms import confirmed_alarms
    from voltwatch.sources.tables import frames
    rows = forecast.alarm_forecast(spark, small_dir).collect()
    assert len({(r.vin, r.yyyymmdd) for r in rows}) == len(rows) == frames(spark, small_dir).select("vin", "yyyymmdd").distinct().count()
    assert sum(r.alarms for r in rows) == confirmed_alarms(spark, small_dir).count()
