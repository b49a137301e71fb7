"""Patterns before failures against a count of all sequences."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from millwright.functions.limits import LIMITS
from millwright.plans import precursors
from millwright.plans.maintenance import events, timed_events
from millwright.plans.sensor import readings, timed
from tests.conftest import assert_rows_match, data_dir


def _counts(sensor, maintenance):
    weeks: dict = {}

    def add(machine, time, item):
        day = time.date()
        weeks.setdefault((machine, day - dt.timedelta(days=day.weekday())), set()).add((day, item))

    for machine, time, *values in timed(sensor).select("machine_id", "ts", *[F.col(m).cast("double") for m in LIMITS]).collect():
        for (measure, limit), v in zip(LIMITS.items(), values):
            if v is not None and (math.isnan(v) or v > limit):
                add(machine, time, f"high {measure}")
    last, repaired = dt.date.min, set()
    for machine, time, issue in timed_events(maintenance).select("machine_id", "event_time", "issue_type").collect():
        last = max(last, time.date())
        if issue is not None:
            add(machine, time, issue.strip().lower())
            if issue.strip().lower() != "preventive service":
                repaired.add((machine, time.date() - dt.timedelta(days=time.weekday())))
    kept = {k: v for k, v in weeks.items() if k[1] + dt.timedelta(days=13) <= last}
    found: dict = {}
    failing = 0
    for (machine, week), items in kept.items():
        failed = (machine, week + dt.timedelta(days=7)) in repaired
        failing += failed
        own = {
            " > ".join(i for _, i in c)
            for n in (1, 2, 3)
            for c in combinations(sorted(items), n)
            if all(a[0] < b[0] for a, b in zip(c, c[1:]))
        }
        for pattern in own:
            n, f = found.get(pattern, (0, 0))
            found[pattern] = n + 1, f + failed
    usual = failing / len(kept)
    return [(p, n, f, f / n, f / n / usual if usual else None) for p, (n, f) in found.items() if n >= 0.01 * len(kept)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patterns_match_brute_force(spark, folder):
    sensor, maintenance = readings(spark, data_dir(folder)), events(spark, data_dir(folder))
    got = precursors.failure_precursor_patterns(sensor, maintenance)
    want = _counts(sensor, maintenance)
    assert want
    assert_rows_match([tuple(r) for r in got.collect()], want)
