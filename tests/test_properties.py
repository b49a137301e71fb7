"""Properties: results ignore how input is split, cleaning is idempotent, and
keep-first deduplication and parsing agree with brute force on generated rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millwright.functions.timeparse import parse_mixed
from millwright.operators.clean import fill_nulls
from millwright.plans import gold, silver
from millwright.sources.tables import RAW_SCHEMAS, read_raw
from tests.conftest import assert_rows_match, data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_results_ignore_file_splits(spark, tmp_path):
    """The same table in one row group or many small ones gives the same cleaning."""
    src = os.path.join(data_dir("odd"), "sensor_readings.parquet")
    table = pq.read_table(src)
    split_dir = tmp_path / "split"
    split_dir.mkdir()
    pq.write_table(table, str(split_dir / "sensor_readings.parquet"), row_group_size=997)
    for name in ("machines", "maintenance_logs", "production_output"):
        pq.write_table(pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet")), str(split_dir / f"{name}.parquet"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        many = read_raw(spark, str(split_dir), "sensor_readings", arrival=True)
        assert many.rdd.getNumPartitions() > 4
        split_result = _rows(silver.dedup_sensor(many))
        split_anoms = _rows(gold.sensor_anomalies(read_raw(spark, str(split_dir), "machines"), silver.clean_sensor(many)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    one = read_raw(spark, data_dir("odd"), "sensor_readings", arrival=True)
    assert_rows_match(split_result, _rows(silver.dedup_sensor(one)))
    whole_anoms = gold.sensor_anomalies(read_raw(spark, data_dir("odd"), "machines"), silver.clean_sensor(one))
    assert_rows_match(split_anoms, _rows(whole_anoms))


def test_dedup_and_fill_are_idempotent(spark):
    root = data_dir("odd")
    once = silver.dedup_sensor(read_raw(spark, root, "sensor_readings", arrival=True))
    twice = silver.dedup_sensor(
        once.withColumn("_arrival", F.struct(F.lit("x").alias("file"), F.col("reading_id").alias("row")))
    )
    assert_rows_match(_rows(once), _rows(twice))
    p = read_raw(spark, root, "production_output")
    f1 = fill_nulls(p, {"units_produced": 0, "defect_count": 0})
    f2 = fill_nulls(f1, {"units_produced": 0, "defect_count": 0})
    assert_rows_match(_rows(f1), _rows(f2))


def test_each_report_has_one_row_per_machine_row(spark):
    root = data_dir("odd")
    clean = silver.cleaned_inputs(spark, root)
    n = clean["machines"].count()
    assert gold.machine_health(clean["machines"], clean["sensor"], clean["production"], clean["maintenance"]).count() == n
    assert gold.maintenance_analytics(clean["machines"], clean["maintenance"]).count() == n


_ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
_temps = st.one_of(st.none(), st.just(float("nan")), st.just(-999.0), st.just(90.0), st.floats(50, 130, width=32))
_times = st.sampled_from(
    ["2024-01-05 10:00:00", "2024-01-05T11:00:00", "01/05/2024 12:00:00", "05-01-2024 13:00:00",
     "2024-02-30 10:00:00", " 2024-01-05 10:00:00", "N/A", "", None, "2024-1-5 10:00:00"]
)
_row = st.tuples(_ids, st.sampled_from(["M1", "M2", " M1"]), _times, _temps)


def _expected_time(text):
    formats = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%m/%d/%Y %H:%M:%S", "%d-%m-%Y %H:%M:%S")
    widths = {"%Y": 4, "%m": 2, "%d": 2, "%H": 2, "%M": 2, "%S": 2}
    if text is None:
        return None
    for f in formats:
        want = sum(widths.get(f[i : i + 2], 0) for i in range(len(f)))
        if len(text) != want + sum(1 for c in f.replace("%Y", "").replace("%m", "").replace("%d", "").replace("%H", "").replace("%M", "").replace("%S", "")):
            continue
        try:
            return dt.datetime.strptime(text, f)
        except ValueError:
            continue
    return None


@settings(max_examples=12, deadline=None)
@given(st.lists(_row, min_size=0, max_size=25))
def test_keep_first_and_parse_match_brute_force(spark, rows):
    # Made-up readings: random ids (with repeats and nulls), machine tags and times.
    schema = RAW_SCHEMAS["sensor_readings"]
    data = [(rid, mid, ts, None if t is None else float(t), 1.0, 100.0, 1000) for rid, mid, ts, t in rows]
    df = spark.createDataFrame(data, schema).withColumn(
        "_arrival", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row"))
    ).coalesce(1)
    got = silver.dedup_sensor(df).withColumn("parsed", parse_mixed("timestamp"))
    seen, want = set(), []
    for r in data:
        if r[0] in seen:
            continue
        seen.add(r[0])
        want.append((*r, _expected_time(r[2])))
    assert_rows_match(_rows(got), want)
    assert all(not (isinstance(v, float) and math.isinf(v)) for r in want for v in r)


_values = st.lists(
    st.one_of(st.sampled_from([-999.0, -1.0, -0.5, 0.0, 0.99, 1.0, 1.01, 2.0]), st.floats(-50, 150, width=32)),
    min_size=1,
    max_size=40,
)


def test_reports_do_not_depend_on_ansi_mode(spark):
    from millwright.plans import ingest as ingest_plan

    root = data_dir("odd")
    jobs = [
        lambda: gold.machine_health(*[silver.cleaned_inputs(spark, root)[k] for k in ("machines", "sensor", "production", "maintenance")]),
        lambda: gold.production_analytics(read_raw(spark, root, "machines"), read_raw(spark, root, "production_output")),
        lambda: ingest_plan.run_defect_rate(spark, root),
        lambda: ingest_plan.run_parse_mixed_timestamps(spark, root),
    ]
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = {}
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results[mode] = [_rows(j()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    for a, b in zip(results["true"], results["false"]):
        assert_rows_match(a, b)
