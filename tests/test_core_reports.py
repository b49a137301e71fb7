"""Cleaned tables and the four reports, each compared with its DuckDB check query."""

from __future__ import annotations

import pytest

from millwright.plans import gold, refresh, silver
from tests.conftest import compare_with_sql, data_dir

CASES = [
    ("silver_machines", silver.run_silver_machines, silver.SILVER_MACHINES_SQL),
    ("silver_sensor", silver.run_silver_sensor, silver.SILVER_SENSOR_SQL),
    ("silver_maintenance", silver.run_silver_maintenance, silver.SILVER_MAINTENANCE_SQL),
    ("silver_production", silver.run_silver_production, silver.SILVER_PRODUCTION_SQL),
    ("table_scan", refresh.run_table_scan, silver.SILVER_SENSOR_SQL),
    ("machine_health", gold.run_machine_health, gold.MACHINE_HEALTH_SQL),
    ("machine_health_as_coded", gold.run_machine_health_as_coded, gold.MACHINE_HEALTH_AS_CODED_SQL),
    ("maintenance_analytics", gold.run_maintenance_analytics, gold.MAINTENANCE_ANALYTICS_SQL),
    (
        "maintenance_analytics_as_coded",
        gold.run_maintenance_analytics_as_coded,
        gold.MAINTENANCE_ANALYTICS_AS_CODED_SQL,
    ),
    ("production_analytics", gold.run_production_analytics, gold.PRODUCTION_ANALYTICS_SQL),
    ("sensor_anomalies", gold.run_sensor_anomalies, gold.SENSOR_ANOMALIES_SQL),
    ("sensor_anomalies_as_coded", gold.run_sensor_anomalies_as_coded, gold.SENSOR_ANOMALIES_AS_CODED_SQL),
    ("sensor_metrics", gold.run_sensor_metrics, gold.SENSOR_METRICS_SQL),
    ("production_metrics", gold.run_production_metrics, gold.PRODUCTION_METRICS_SQL),
    ("maintenance_metrics", gold.run_maintenance_metrics, gold.MAINTENANCE_METRICS_SQL),
    ("latest_maintenance", gold.run_latest_maintenance, gold.LATEST_MAINTENANCE_SQL),
    ("daily_production", gold.run_daily_production, gold.DAILY_PRODUCTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, duck_views, folder, name, job, sql):
    root = data_dir(folder)
    n = compare_with_sql(job(spark, root), duck_views(root), sql)
    assert n >= 0
