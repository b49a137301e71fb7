"""Jobs whose result SQL cannot state exactly: checked against brute force,
tolerances, held-out accuracy and exact round trips."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millwright.plans import ingest, models, quality, refresh, sensor
from millwright.plans.silver import dedup_sensor
from millwright.sources.csv import read_csv, write_csv
from millwright.sources.storage import SchemaMismatchError, scratch_dir, write_table
from millwright.sources.tables import RAW_SCHEMAS, read_raw
from tests.conftest import data_dir

SF = "sf0.01"


def _dedup_rows(spark, root):
    return dedup_sensor(read_raw(spark, root, "sensor_readings", arrival=True)).collect()


def _brute_clip(values, sigmas=3.0, max_rounds=10):
    cur = list(values)
    rounds = 0
    while rounds < max_rounds and len(cur) >= 2:
        m = sum(cur) / len(cur)
        s = math.sqrt(sum((v - m) ** 2 for v in cur) / (len(cur) - 1))
        new = [v for v in cur if abs(v - m) <= sigmas * s]
        rounds += 1
        if len(new) == len(cur):
            break
        cur = new
    m = sum(cur) / len(cur) if cur else None
    s = math.sqrt(sum((v - m) ** 2 for v in cur) / (len(cur) - 1)) if len(cur) >= 2 else None
    return m, s, len(cur), len(values) - len(cur), rounds


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_sigma_clipping_matches_brute_force(spark, folder):
    root = data_dir(folder)
    got = {(r["machine_id"], r["measure"]): r for r in sensor.run_sigma_clipped_baselines(spark, root).collect()}
    groups: dict = {}
    for r in _dedup_rows(spark, root):
        for m in sensor.MEASURES3:
            v = r[m]
            if v is not None and not math.isnan(v):
                groups.setdefault((r["machine_id"], m), []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        m, s, kept, removed, rounds = _brute_clip(vals)
        g = got[k]
        assert (g["kept"], g["removed"], g["rounds"]) == (kept, removed, rounds), k
        assert math.isclose(g["baseline_mean"], m, rel_tol=1e-9)
        if s is None:
            assert g["baseline_stddev"] is None
        else:
            assert math.isclose(g["baseline_stddev"], s, rel_tol=1e-6)


def test_approx_quantiles_within_rank_error(spark):
    root = data_dir(SF)
    vals: dict = {}
    for r in _dedup_rows(spark, root):
        t = r["temperature"]
        if t is not None and not math.isnan(t):
            vals.setdefault(r["machine_id"], []).append(t)
    out = sensor.run_approx_sensor_quantiles(spark, root).collect()
    assert len(out) == len(vals)
    for row in out:
        xs = sorted(vals[row["machine_id"]])
        n = len(xs)
        assert row["n"] == n
        for p, col in ((0.5, "p50_temperature"), (0.95, "p95_temperature"), (0.99, "p99_temperature")):
            v = row[col]
            assert v in xs
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_approx_distinct_within_tolerance(spark):
    root = data_dir(SF)
    got = sensor.run_approx_distinct_readings(spark, root)
    parsed = read_raw(spark, root, "sensor_readings").withColumn(
        "ts", sensor.parse_mixed("timestamp")
    ).where(F.col("ts").isNotNull())
    exact = parsed.groupBy("machine_id", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count_distinct("reading_id").alias("exact")
    )
    rows = got.join(exact, ["machine_id", "month"], "full").collect()
    assert rows
    ok = 0
    for r in rows:
        assert r["distinct_readings"] is not None and r["exact"] is not None
        if r["exact"] < 100:
            assert r["distinct_readings"] == r["exact"]
        if abs(r["distinct_readings"] - r["exact"]) <= 0.05 * r["exact"]:
            ok += 1
    assert ok >= 0.95 * len(rows)


def _auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_failure_risk_model_scores_holdout(spark):
    out = models.run_failure_risk_model(spark, data_dir(SF)).collect()
    assert out
    assert all(r["day"] >= dt.date(2024, 10, 1) for r in out)
    assert all(0.0 <= r["risk"] <= 1.0 for r in out)
    auc = _auc([r["label"] for r in out], [r["risk"] for r in out])
    assert auc is not None and auc > 0.5


def test_downtime_model_beats_mean_on_odd_ids(spark):
    out = models.run_downtime_model(spark, data_dir(SF)).collect()
    train = [r["actual_hours"] for r in out if r["log_id"] % 2 == 0]
    test = [r for r in out if r["log_id"] % 2 == 1]
    mean = sum(train) / len(train)
    mae_model = np.mean([abs(r["actual_hours"] - r["predicted_hours"]) for r in test])
    mae_mean = np.mean([abs(r["actual_hours"] - mean) for r in test])
    assert all(r["predicted_hours"] >= 0 for r in out)
    assert mae_model < mae_mean


def test_large_partitions_are_split_for_k_means(spark):
    rows = spark.range(0, 1000, 1, 2)
    split = models.in_even_tasks(rows, 100)
    assert split.rdd.getNumPartitions() == 10 and split.distinct().count() == 1000
    assert models.in_even_tasks(rows, 600).rdd.getNumPartitions() == 2


def test_regimes_and_anomaly_scores_cover_every_reading(spark):
    root = data_dir(SF)
    n = dedup_sensor(read_raw(spark, root, "sensor_readings", arrival=True)).count()
    reg = models.run_operating_regimes(spark, root)
    assert reg.count() == n
    assert {r["regime"] for r in reg.select("regime").distinct().collect()} <= {0, 1, 2, 3}
    sc = models.run_anomaly_score_model(spark, root)
    stats = sc.agg(F.count(F.lit(1)), F.min("anomaly_score"), F.max("anomaly_score")).first()
    assert stats[0] == n and 0.0 <= stats[1] and stats[2] <= 1.0


def test_lineage_time_is_one_value_within_the_run(spark):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    df = ingest.run_lineage_columns(spark, data_dir("sf0.001"))
    vals = df.select("ingestion_timestamp", "source_file").distinct().collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert len(vals) == 1 and vals[0]["source_file"] == "sensor_readings.csv"
    assert start <= vals[0]["ingestion_timestamp"] <= end


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up maintenance notes for the test: commas, quotes, line breaks,
    # edge spaces, non-Latin letters, an empty string and a long value.
    rows = [
        (1, "M1", "2024-01-01 08:00:00", "Bearing Wear", 1.5, 'said "hi", then left\nline two'),
        (2, " M2 ", None, None, None, None),
        (3, "M3", "31-01-2024 08:00:00", "  Overheating ", 0.0, "Überprüfung – 検査 ✓"),
        (4, "M4", "", "", 2.25, ""),
        (5, "M5", "x", "y", 3.0, "z" * 20000),
        (5, "M5", "x", "y", 3.0, "z" * 20000),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["maintenance_logs"])
    path = os.path.join(scratch_dir(spark, "csv-test"), "logs")
    write_csv(df, path)
    back = read_csv(spark, path, RAW_SCHEMAS["maintenance_logs"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_overwrite_replaces_and_refuses_schema_change(spark):
    df = ingest.run_table_overwrite(spark, data_dir("sf0.001"))
    src = read_raw(spark, data_dir("sf0.001"), "production_output")
    assert df.count() == src.count()
    assert df.schema == src.schema
    path = os.path.join(scratch_dir(spark, "overwrite-test"), "t")
    write_table(src, path)
    with pytest.raises(SchemaMismatchError):
        write_table(src.withColumn("units_produced", F.col("units_produced").cast("double")), path)


def test_schema_validation_statuses(spark):
    good = quality.run_raw_schema_validation(spark, data_dir("sf0.001")).collect()
    assert {r["status"] for r in good} == {"ok"}
    bad = quality.validate_schema(
        spark,
        {
            "machines": RAW_SCHEMAS["machines"],
            "sensor_readings": StructType([*RAW_SCHEMAS["sensor_readings"].fields, StructField("extra_col", StringType())]),
            "maintenance_logs": RAW_SCHEMAS["production_output"],
        },
    ).collect()
    statuses = {(r["table_name"], r["column_name"]): r["status"] for r in bad}
    assert statuses[("sensor_readings", "extra_col")] == "extra"
    assert statuses[("maintenance_logs", "log_id")] == "missing"
    assert statuses[("production_output", "record_id")] == "missing"


@pytest.mark.parametrize("mode", ["documented", "as_coded"])
def test_full_refresh_rerun_gives_same_tables(spark, mode):
    root = data_dir("sf0.001")
    out = scratch_dir(spark, "refresh-test")
    first = sorted(map(tuple, refresh.full_refresh(spark, root, out, mode).collect()))
    second = sorted(map(tuple, refresh.full_refresh(spark, root, out, mode).collect()))
    assert first == second and len(first) == 12
    gold = spark.read.parquet(os.path.join(out, "gold", "machine_health"))
    assert gold.count() == read_raw(spark, root, "machines").count()


def test_partitioned_write_prunes_by_day(spark):
    out = scratch_dir(spark, "part-test")
    from millwright.plans.incremental import run_silver_sensor_partitioned_write

    counts = run_silver_sensor_partitioned_write(spark, data_dir("sf0.001"), out)
    total = counts.agg(F.sum("row_count")).first()[0]
    assert total == dedup_sensor(read_raw(spark, data_dir("sf0.001"), "sensor_readings", arrival=True)).count()
    stored = spark.read.parquet(os.path.join(out, "silver", "sensor_by_day"))
    plan = stored.where(F.col("day") == F.lit(dt.date(2024, 3, 1)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_ingest_stops_on_schema_mismatch(spark, tmp_path):
    from millwright.plans.ingest import ingest_bronze
    from millwright.sources.validation import SchemaValidationError

    src = data_dir("sf0.001")
    bad = tmp_path / "raw"
    bad.mkdir()
    for t in ("machines", "sensor_readings", "maintenance_logs"):
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).write.parquet(str(bad / f"{t}.parquet"))
    prod = spark.read.parquet(os.path.join(src, "production_output.parquet"))
    prod.withColumn("units_produced", F.col("units_produced").cast("string")).write.parquet(
        str(bad / "production_output.parquet")
    )
    out = tmp_path / "lake"
    with pytest.raises(SchemaValidationError):
        ingest_bronze(spark, str(bad), str(out))
    assert not out.exists()


def test_remaining_life_model_beats_constant_predictions(spark):
    from millwright.plans.maintenance import events

    root = data_dir(SF)
    out = models.run_remaining_useful_life_model(spark, root).collect()
    train = [
        r["days_to_event"]
        for r in models.days_to_next_corrective(sensor.readings(spark, root), events(spark, root))
        .where("days_to_event IS NOT NULL AND day < DATE'2024-10-01'")
        .collect()
    ]
    assert out and all(r["day"] >= dt.date(2024, 10, 1) and r["predicted_days"] >= 1 for r in out)
    days = sensor.timed(sensor.readings(spark, root)).selectExpr("machine_id", "date(ts) day").distinct()
    assert len(out) == days.where("day >= DATE'2024-10-01'").count()
    known = [r for r in out if r["days_to_event"] is not None]
    median = float(np.median(train))
    mae_model = np.mean([abs(r["days_to_event"] - r["predicted_days"]) for r in known])
    mae_median = np.mean([abs(r["days_to_event"] - median) for r in known])
    assert mae_model < mae_median


def test_remaining_life_model_goes_through_the_readings_once(spark):
    # Made-up readings, one a day, and a failure every three weeks.
    first = dt.datetime(2024, 7, 1, 8)
    rows = [(m, str(first + dt.timedelta(days=d)), 70.0 + d % 9, 1.0, 100.0) for m in ("MA", "MB") for d in range(120)]
    served = [(k, m, str(first + dt.timedelta(days=21 * k)), "Bearing Wear", 2.0) for m in ("MA", "MB") for k in range(1, 6)]
    seen = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda machine: seen.add(1) or machine).asNondeterministic()
    readings = spark.createDataFrame(rows, "machine_id string, timestamp string, temperature double, vibration double, pressure double")
    logs = spark.createDataFrame(served, "log_id long, machine_id string, maintenance_date string, issue_type string, downtime_hours double")
    path = os.path.join(scratch_dir(spark, "model-test"), "remaining_life")
    scored = models.remaining_life_regression(readings.withColumn("machine_id", counted("machine_id")), logs, path)
    assert scored.count() == 2 * 28
    assert seen.value == len(rows)
