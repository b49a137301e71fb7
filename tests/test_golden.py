"""A hand-written twenty-row fixture with hand-worked results for the four reports.

The rows are made up for the test. They cover a tie between two events at the
same time, a day-first date that sorts last as text, filled and reported-zero
units, a rate overflow, half-up rounding, a repeated reading and an unknown
machine.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from millwright.plans import gold
from millwright.sources.tables import RAW_SCHEMAS
from tests.conftest import assert_rows_match

MACHINES = [
    ("M1", "CNC", "North", "Acme", "2020-01-15"),
    ("M2", "Press", "South", None, "2021-06-01"),
    ("M3", "Lathe", "North", "Borel", "2019-03-10"),
]
SENSOR = [
    (1, "M1", "2024-01-05 10:00:00", 90.0, 4.0, 150.0, 1500),
    (2, "M1", "2024-01-05T11:00:00", 96.0, None, 100.0, 1500),
    (2, "M1", "2024-01-05T11:00:00", 96.0, None, 100.0, 1500),
    (3, "M1", "01/05/2024 12:00:00", None, 2.0, 110.0, None),
    (4, "M2", "05-01-2024 13:00:00", None, 4.5, 120.0, 1400),
    (5, "M9", "not-a-date", 70.0, 1.0, 151.0, 1300),
]
MAINTENANCE = [
    (1, "M1", "31-01-2024 08:00:00", "Bearing", 4.0, None),
    (2, "M1", "2024-03-01 08:00:00", "Electrical", None, None),
    (2, "M1", "2024-03-01 08:00:00", "Electrical", None, None),
    (3, "M2", "02/10/2024 08:00:00", "Hydraulic", 1.5, None),
    (4, "M2", "02/10/2024 08:00:00", "Sensor", 2.5, None),
]
PRODUCTION = [
    (1, "M1", dt.date(2024, 1, 1), 100, 3),
    (2, "M1", dt.date(2024, 1, 2), None, 2),
    (3, "M1", dt.date(2024, 1, 3), 0, None),
    (4, "M2", dt.date(2024, 1, 1), 1, 10),
    (5, "M2", dt.date(2024, 1, 2), 800, 1),
    (6, "M2", dt.date(2024, 1, 2), 50, 5),
]


@pytest.fixture()
def golden_root(spark, tmp_path):
    for name, rows in (
        ("machines", MACHINES),
        ("sensor_readings", SENSOR),
        ("maintenance_logs", MAINTENANCE),
        ("production_output", PRODUCTION),
    ):
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(str(tmp_path), f"{name}.parquet")
        )
    return str(tmp_path)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def T(s):
    return dt.datetime.fromisoformat(s)


def test_machine_health(spark, golden_root):
    want = [
        ("M1", "CNC", "North", "Acme", T("2024-03-01 08:00:00"), "Electrical", 100, 1, Decimal("33.33"), 93.0, 3.0, 120.0),
        ("M2", "Press", "South", "Unknown", T("2024-02-10 08:00:00"), "Sensor", 851, 0, Decimal("0.00"), None, 4.5, 120.0),
        ("M3", "Lathe", "North", "Borel", None, None, None, None, None, None, None, None),
    ]
    assert_rows_match(_rows(gold.run_machine_health(spark, golden_root)), want)


def test_machine_health_as_coded(spark, golden_root):
    got = {r["machine_id"]: r for r in gold.run_machine_health_as_coded(spark, golden_root).collect()}
    assert (got["M1"]["last_maintenance_date"], got["M1"]["last_issue_type"]) == ("31-01-2024 08:00:00", "Bearing")
    assert (got["M1"]["downtime_days"], got["M1"]["downtime_percentage"]) == (0, Decimal("0.00"))


def test_maintenance_analytics(spark, golden_root):
    want = [
        ("M1", "CNC", "North", 2, 2.0, T("2024-03-01 08:00:00")),
        ("M2", "Press", "South", 2, 2.0, T("2024-02-10 08:00:00")),
        ("M3", "Lathe", "North", None, None, None),
    ]
    assert_rows_match(_rows(gold.run_maintenance_analytics(spark, golden_root)), want)


def test_production_analytics(spark, golden_root):
    want = [
        ("M1", dt.date(2024, 1, 1), 100, 3, Decimal("3.00"), "CNC", "North"),
        ("M1", dt.date(2024, 1, 2), 0, 2, Decimal("0.00"), "CNC", "North"),
        ("M1", dt.date(2024, 1, 3), 0, 0, Decimal("0.00"), "CNC", "North"),
        ("M2", dt.date(2024, 1, 1), 1, 10, None, "Press", "South"),
        ("M2", dt.date(2024, 1, 2), 800, 1, Decimal("0.13"), "Press", "South"),
    ]
    assert_rows_match(_rows(gold.run_production_analytics(spark, golden_root)), want)


def test_sensor_anomalies(spark, golden_root):
    flag = "potential_fault_detected"
    want = [
        ("M1", 2, T("2024-01-05 11:00:00"), 96.0, None, 100.0, flag, "CNC"),
        ("M2", 4, T("2024-01-05 13:00:00"), None, 4.5, 120.0, flag, "Press"),
        ("M9", 5, None, 70.0, 1.0, 151.0, flag, None),
    ]
    assert_rows_match(_rows(gold.run_sensor_anomalies(spark, golden_root)), want)
