"""Even grids, steady periods and peak forecasts against brute force and held-out days."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.functions.limits import LIMITS
from millwright.plans import signals
from millwright.plans.sensor import readings, timed
from tests.conftest import assert_rows_match, data_dir


def _grid(rows):
    """(machine, hour, values) by looking at all points of a machine for each hour."""
    machines: dict = {}
    for machine, ts, *values in rows:
        at = int((ts - dt.datetime(1970, 1, 1)).total_seconds())
        machines.setdefault(machine, []).append((at, values))
    out = []
    for machine, own in machines.items():
        times = [t for t, _ in own]
        points = []
        for k in range(3):
            known: dict = {}
            for t, values in own:
                if values[k] is not None and not math.isnan(values[k]):
                    known.setdefault(t, []).append(values[k])
            points.append(sorted((t, sum(v) / len(v)) for t, v in known.items()))
        for hour in range(-(-min(times) // 3600) * 3600, max(times) + 1, 3600):
            row = [machine, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=hour)]
            for known in points:
                before = known[at - 1] if (at := bisect_right(known, (hour, math.inf))) else None
                after = known[at] if (at := bisect_left(known, (hour,))) < len(known) else None
                value = None
                if before and before[0] == hour:
                    value = before[1]
                elif before and after and after[0] - before[0] <= 6 * 3600:
                    value = before[1] + (after[1] - before[1]) * (hour - before[0]) / (after[0] - before[0])
                row.append(value)
            out.append(tuple(row))
    return out


def _rows(sensor):
    return [tuple(r) for r in timed(sensor).select("machine_id", "ts", *signals.MEASURES).collect()]


def test_grid_matches_brute_force(spark):
    sensor = readings(spark, data_dir("odd")).where(F.crc32("machine_id") % 4 == 0)
    assert_rows_match([tuple(r) for r in signals.sensor_even_grid(sensor).collect()], _grid(_rows(sensor)))


def test_grid_at_the_edges_of_gaps(spark):
    times = ["00:30:00", "03:00:00", "03:00:00", "03:10:00", "09:10:00", "09:20:00", "15:20:01", "16:00:00"]
    rows = [("M", f"2024-01-01 {t}", 60.0 + k, None if k % 3 else 1.0, math.nan) for k, t in enumerate(times)]
    rows += [("alone", "2024-01-01 00:30:00", 1.0, 1.0, 1.0), ("sharp", "2024-01-01 07:00:00", 1.0, 1.0, 1.0)]
    sensor = spark.createDataFrame(rows, "machine_id string, timestamp string, temperature double, vibration double, pressure double")
    got = [tuple(r) for r in signals.sensor_even_grid(sensor).collect()]
    assert_rows_match(got, _grid(_rows(sensor)))
    assert {r[0] for r in got} == {"M", "sharp"}


def test_steady_periods_match_all_divisions():
    draw = np.random.default_rng(4)
    for n in (5, 8, 14, 17):
        for _ in range(20):
            values = np.round(draw.normal(0, 1, n) + 3 * (np.arange(n) > n // 2), 1)
            fixed = 3 * math.log(n) * (np.diff(values) ** 2).sum() / (2 * (n - 1))

            def cost(starts):
                parts = np.split(values, starts[1:])
                return sum(((p - p.mean()) ** 2).sum() for p in parts) + fixed * len(parts)

            tried = [(0, *c) for k in range(4) for c in combinations(range(1, n), k)]
            tried = [t for t in tried if len(t) == 1 or min(np.diff([*t, n])) >= 4]
            best = min(map(cost, tried))
            found = signals.steady_periods(values, 4)
            assert cost(found) == pytest.approx(best)
            assert len(found) == min(len(t) for t in tried if cost(t) <= best + 1e-9)


def test_planted_shift_is_found_and_noise_is_not(spark):
    draw = np.random.default_rng(8)
    rows = [
        (m, str(dt.datetime(2024, 1, 1, 9) + dt.timedelta(days=d)), 60 + float(draw.normal()) + (4 if m == "moved" and d >= 40 else 0), None, 100.0)
        for m in ("moved", "noisy")
        for d in range(90)
    ]
    sensor = spark.createDataFrame(rows, "machine_id string, timestamp string, temperature double, vibration double, pressure double")
    found = signals.sensor_level_changes(sensor).where("measure = 'temperature'").orderBy("machine_id", "period_start").collect()
    assert [(r["machine_id"], r["days"]) for r in found] == [("moved", 40), ("moved", 50), ("noisy", 90)]
    assert found[0]["change"] is None and found[1]["change"] == pytest.approx(4, abs=1)


def test_daily_peaks_reach_python_as_plain_arrays(spark, monkeypatch):
    sensor, given = readings(spark, data_dir("sf0.001")), []
    frame = type(sensor)
    plain = frame.mapInPandas
    monkeypatch.setattr(frame, "mapInPandas", lambda df, *args: given.append(df) or plain(df, *args))
    signals.limit_breach_forecast(sensor)
    assert [dict(df.dtypes) for df in given] == [
        {"machine_id": "string", "measure": "string", "day": "array<int>", "peaks": "array<double>"}
    ]


def test_forecast_beats_repeating_the_last_peak(spark):
    sensor = readings(spark, data_dir("sf0.01"))
    got = signals.limit_breach_forecast(sensor)
    rows = got.collect()
    daily = {(r["machine_id"], r["measure"], r["day"]): r["value"] for r in signals._daily(sensor, F.max).collect()}
    days: dict = {}
    for machine, measure, day in sorted(daily):
        days.setdefault((machine, measure), []).append(day)
    want = {(*k, d) for k, own in days.items() for d in own[14:] if d >= dt.date(2024, 10, 1)}
    assert {(r["machine_id"], r["measure"], r["day"]) for r in rows} == want
    for measure, limit in LIMITS.items():
        own = [r for r in rows if r["measure"] == measure]
        last = {(k[0], d): daily[(*k, days[k][i - 1])] for k in days if k[1] == measure for i, d in enumerate(days[k]) if i}
        error = sum(abs(r["forecast"] - r["actual"]) for r in own)
        naive = sum(abs(last[r["machine_id"], r["day"]] - r["actual"]) for r in own)
        assert error < naive
        assert all((r["days_to_breach"] == 1) == (r["forecast"] > limit) for r in own)
    # Later days never change a forecast.
    early = signals.limit_breach_forecast(sensor.where(F.col("timestamp") < "2024-11-01").where("timestamp like '2024%'"))
    same = {(r["machine_id"], r["measure"], r["day"]): r["forecast"] for r in early.collect()}
    again = signals.limit_breach_forecast(sensor.where("timestamp like '2024%'")).collect()
    assert same == {k: r["forecast"] for r in again if (k := (r["machine_id"], r["measure"], r["day"])) in same}


def test_even_grid_brings_readings_together_once(spark):
    rows = [("MA", "2024-03-01 08:10:00", 70.0, 1.0, 100.0), ("MA", "2024-03-01 09:10:00", 76.0, 1.0, 100.0)]
    sensor = spark.createDataFrame(rows, "machine_id string, timestamp string, temperature double, vibration double, pressure double")
    grid = signals.sensor_even_grid(sensor)
    assert [r["temperature"] for r in grid.collect()] == [75.0]
    # One shuffle by machine and hour, and one by machine for the hours themselves.
    initial = grid._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert initial.count("Exchange hashpartitioning") == 2
