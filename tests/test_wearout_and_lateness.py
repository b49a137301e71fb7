"""Wear-out fits and lateness on rows that the tests make up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.plans import lateness, reliability


def _likelihood(shape, scale, days, ended, failures):
    return (failures * (np.log(shape / scale) + (shape - 1) * np.log(days / scale))).sum() - (ended * (days / scale) ** shape).sum()


@pytest.mark.parametrize("shape", [0.6, 1.0, 3.5])
def test_fit_is_the_most_likely_one(shape):
    draw = np.random.default_rng(3)
    lengths = np.ceil(40 * draw.weibull(shape, 4000))
    failed = lengths <= 60
    days, at = np.unique(np.minimum(lengths, 60), return_inverse=True)
    data = days, np.bincount(at).astype(float), np.bincount(at, failed).astype(float)
    found = reliability.weibull_fit(*data)
    best = _likelihood(*found, *data)
    for k in (0.99, 1, 1.01):
        for c in (0.99, 1, 1.01):
            assert _likelihood(found[0] * k, found[1] * c, *data) <= best
    assert found == pytest.approx((shape, 40), rel=0.15)


def test_no_fit_without_an_early_failure(spark):
    """Type A fails once before its longest spell, type B never, and one machine isn't registered."""
    days = [("a1", 1), ("a1", 11), ("a1", 31), ("b1", 5), ("x", 21), ("x", 31)]
    rows = [(m, f"2024-01-{d:02d} 08:00:00", "leak") for m, d in days]
    events = spark.createDataFrame(rows, "machine_id string, maintenance_date string, issue_type string")
    machines = spark.createDataFrame([("a1", "A", 0), ("b1", "B", 1)], "machine_id string, machine_type string, _arrival int")
    got = {r["machine_type"]: r for r in reliability.failure_wearout(machines, events).collect()}
    assert {k: (r["spells"], r["failures"]) for k, r in got.items()} == {"A": (2, 2), "B": (1, 0), None: (1, 1)}
    assert got["A"]["median_days"] == pytest.approx(got["A"]["scale"] * np.log(2) ** (1 / got["A"]["shape"]))
    assert got["B"]["shape"] is None and got[None]["scale"] is None and got[None]["median_days"] is None
    assert reliability.failure_wearout(machines, events.where("false")).count() == 0


def test_lateness_is_the_same_however_rows_are_cut(spark):
    draw = np.random.default_rng(8)
    minutes = (np.arange(500) - (draw.random(500) < 0.2) * draw.integers(0, 900, 500)).tolist()
    rows = spark.createDataFrame([(k // 120, k % 120, 10**6 + m) for k, m in enumerate(minutes)], "part int, row int, minute long")
    rows = rows.select(F.struct("part", "row").alias("_arrival"), F.timestamp_seconds(F.col("minute") * 60).alias("ts"))
    want = [max(0, max(minutes[:k], default=m) - m) for k, m in enumerate(minutes)]
    for size in (7, 1000):
        found = lateness.with_lateness(rows, size).orderBy("_arrival").collect()
        assert [r["late"] // 60_000_000 for r in found] == want


def test_every_delay_has_a_row_without_readings(spark):
    none = spark.createDataFrame([], "machine_id string, timestamp string, _arrival struct<part: int, row: bigint>")
    rows = lateness.allowed_lateness(none).collect()
    assert [tuple(r) for r in rows] == [(h, 0, None, 0) for h in lateness.DELAY_HOURS]
