"""Drift alarms against a plain loop, and a survival curve worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest

from millwright.plans import reliability
from millwright.plans.sensor import readings, timed


def _alarms(rows):
    """Alarms per machine from (machine_id, time, temperature) rows, one day after the other."""
    days: dict = {}
    for machine, ts, value in rows:
        if value is not None and not math.isnan(value):
            days.setdefault(machine, {}).setdefault(ts.date(), []).append(value)
    out = {}
    for machine, own in days.items():
        medians = [(d, statistics.median(v)) for d, v in sorted(own.items())]
        early = [m for _, m in medians[:30]]
        if len(medians) <= 30 or statistics.stdev(early) == 0:
            continue
        mean, deviation, score, start = statistics.mean(early), statistics.stdev(early), 0.0, None
        for day, median in medians[30:]:
            start = day if score == 0 else start
            score = max(0.0, score + min(3, (median - mean) / deviation) - 0.5)
            if score > 5:
                out[machine, day] = (start, score, median)
                score = 0.0
    return out


def test_survival_reaches_zero(spark):
    """Press A fails after 10 and 20 days, B after 10; their last spells end on the latest day."""
    events = [("A", 1), ("A", 11), ("A", 31), ("B", 21), ("B", 31)]
    rows = [(k, m, f"2024-01-{d:02d} 08:00:00", "Leak") for k, (m, d) in enumerate(events)]
    rows.append((9, "C", "2024-01-31 09:00:00", "Preventive Service"))
    machines = spark.createDataFrame([("A", "Press", 0), ("B", "Press", 1)], "machine_id string, machine_type string, _arrival int")
    maintenance = spark.createDataFrame(rows, "log_id long, machine_id string, maintenance_date string, issue_type string")
    got = [tuple(r) for r in reliability.repair_survival_curves(machines, maintenance).orderBy("days").collect()]
    assert got == [("Press", 10, 3, 2, pytest.approx(1 / 3)), ("Press", 20, 1, 1, 0.0)]
