"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os
import re

import pytest

from voltwatch.plans import alarms, audits, cleaning, history, rules, windows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_scan_reads_only_the_columns_it_needs(spark, small_dir):
    plan = _plan(rules.f1_cell_undervoltage(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all(len(s.split(",")) <= 12 for s in scans)


def test_day_range_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(audits.day_range_scan(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*yyyymmdd", plan)


def test_frames_table_is_not_read_whole_by_alarm_candidates(spark, small_dir):
    frame_cols = len(spark.read.parquet(os.path.join(small_dir, "frames.parquet")).columns)
    plan = _plan(alarms.alarm_candidates(spark, small_dir))
    for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan):
        assert len(cols.split(",")) < frame_cols


def test_cross_frame_rules_read_sensor_arrays_only_to_tell_whether_readings_can_be_trusted(spark, small_dir):
    for kind, arrays in (("socJump", False), ("abnormalCollect", False), ("insulation", False), ("electricBoxWithWater", True)):
        assert ("cellvoltages" in _plan(history.rule_frames(spark, small_dir, kind))) == arrays


def test_no_ordered_window_carries_sensor_arrays(spark, small_dir):
    plan = _plan(cleaning.fill_sensor_arrays(spark, small_dir))
    checkpointed = re.findall(r"Scan ExistingRDD ?\[([^\]]*)\]", plan)  # all that the window's rows hold
    assert "Window [" in plan and checkpointed
    assert not any("cellvoltages" in columns or "probetemperatures" in columns for columns in checkpointed)
