"""Physical plans: no Cartesian products or row-at-a-time Python, and filters
reach the Parquet scan."""

from __future__ import annotations

import os

import pytest

from millwright.operators.clean import dedup_keep_first
from millwright.plans import gold, maintenance, refresh, sensor
from millwright.sources.storage import scratch_dir
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        gold.run_sensor_metrics,
        gold.run_latest_maintenance,
        sensor.run_anomaly_episodes,
        sensor.run_sensor_gaps,
        sensor.run_rolling_sensor_average,
        sensor.run_exact_sensor_percentiles,
        maintenance.run_maintenance_before_anomaly,
        maintenance.run_maintenance_sensor_shift,
    ],
)
def test_no_cartesian_product_or_python_rows(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_anomaly_scan_reads_only_needed_columns(spark):
    out = scratch_dir(spark, "plan-test")
    refresh.run_silver_refresh(spark, data_dir("sf0.001"), out)
    clean = {t: spark.read.parquet(os.path.join(out, "silver", t)) for t in refresh.SILVER_TABLES}
    plan = _plan(gold.sensor_anomalies(clean["machines"], clean["sensor"]))
    # rpm and other unused columns are pruned from the sensor scan.
    scan = [line for line in plan.split("\n") if "silver/sensor" in line][0]
    cols = scan.split("FileScan parquet [", 1)[1].split("]", 1)[0]
    names = [c.split("#")[0] for c in cols.split(",")]
    assert names == ["reading_id", "machine_id", "timestamp", "temperature", "vibration", "pressure"]
    # The limit test runs right after the scan, not as a Parquet predicate:
    # statistics written by some writers ignore NaN and would skip NaN rows.
    assert "DataFilters: [((coalesce((temperature" in plan


def test_nan_rows_survive_row_group_statistics(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from millwright.plans.gold import flag_thresholds

    # Made-up readings: one NaN temperature hidden among normal values, in a
    # file with small row groups whose statistics ignore the NaN.
    temps = [50.0] * 1000 + [float("nan")] + [60.0] * 1000
    table = pa.table(
        {
            "reading_id": pa.array(range(len(temps)), pa.int64()),
            "temperature": pa.array(temps, pa.float64()),
            "vibration": pa.array([1.0] * len(temps), pa.float64()),
            "pressure": pa.array([100.0] * len(temps), pa.float64()),
        }
    )
    path = str(tmp_path / "readings.parquet")
    pq.write_table(table, path, row_group_size=500)
    flagged = flag_thresholds(spark.read.parquet(path)).collect()
    assert [r["reading_id"] for r in flagged] == [1000]


def test_positions_are_shuffled_without_their_constant_parts(spark, tmp_path):
    from millwright.sources.tables import in_arrival_order, with_arrival

    spark.range(10).repartition(2).write.parquet(str(tmp_path / "t"))
    rows = with_arrival(spark.read.parquet(str(tmp_path / "t")))
    for df in (dedup_keep_first(rows, ["id"]).drop("_arrival"), in_arrival_order(rows)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "_arrival#" not in plan and "named_struct(folder" not in plan
        assert sorted(r["id"] for r in df.collect()) == list(range(10))


def test_clipping_rounds_do_not_sort_the_values(spark):
    from millwright.plans.sensor import _weighted_stats

    hist = spark.range(100).selectExpr("concat('M', id % 3) AS machine_id", "'t' AS measure", "double(id) AS value", "1L AS cnt")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(_weighted_stats(hist))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
