"""Time-window operators on one busy machine, and the joint anomaly score. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from millwright.plans.models import anomaly_scores
from millwright.sources.tables import ARRIVAL

START = dt.datetime(2024, 1, 1)


def _busy_machine(n: int) -> list[tuple]:
    """Readings of one machine, many at equal times, some without value, NaN or far too high."""
    draw = np.random.default_rng(n)
    odd = {3: None, 50: math.nan, 51: math.inf, 52: -math.inf, 99: 1e300, 120: -999.0, 150: 2e9, 180: 3e18, 200: math.inf}
    return [(i, "M", START + dt.timedelta(seconds=int(draw.integers(0, 4 * 3600)) // 60 * 60), odd.get(i, round(float(draw.normal(70, 5)), 2))) for i in range(n)]


def _mean(values: list[float]) -> float | None:
    return sum(values) / len(values) if values else None


def _same(a, b) -> bool:
    return a == b or (a is not None and b is not None and (math.isclose(a, b, rel_tol=1e-12) or math.isnan(a) and math.isnan(b)))


def test_unusual_combination_of_usual_values_scores_high(spark, tmp_path):
    draw = np.random.default_rng(1)
    load = draw.normal(size=500)
    rows = [(i, "M", 70 + 5 * x, 2 + 0.5 * x + 0.01 * e, 120.0 + i % 7, 2000) for i, (x, e) in enumerate(zip(load.tolist(), draw.normal(size=500).tolist()))]
    rows += [(900, "M", 75.0, 2.5, 123.0, 2000), (901, "M", 75.0, 1.5, 123.0, 2000), (902, "M", None, None, None, None), (903, "M", -999.0, 2.0, 120.0, 2000)]
    sensor = spark.createDataFrame(rows, "reading_id long, machine_id string, temperature double, vibration double, pressure double, rpm long")
    machines = spark.createDataFrame([("M", "Press", ("f", 0))], f"machine_id string, machine_type string, {ARRIVAL} struct<file:string,row:long>")
    score = {r["reading_id"]: r["anomaly_score"] for r in anomaly_scores(sensor, machines, str(tmp_path / "model")).collect()}
    assert len(score) == len(rows) and all(0 <= s <= 1 for s in score.values())
    assert score[900] < 0.5 < 0.95 < score[901] and score[902] == 0 and score[903] == 1
