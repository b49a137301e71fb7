"""Refreshes give the same tables whatever the inputs' files and formats are."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from millwright.plans import refresh
from millwright.sources.csv import read_csv, write_csv
from millwright.sources.storage import SchemaMismatchError, read_table
from millwright.sources.tables import RAW_SCHEMAS, in_arrival_order, read_raw, table_path


@pytest.fixture
def raw_root(spark, tmp_path):
    """A plant of two machines; reading 1 comes again, corrected, in a larger second file."""
    root = str(tmp_path / "raw")

    def write(name, rows, mode="overwrite"):
        df = spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1)
        df.write.mode(mode).parquet(table_path(root, name))

    write("machines", [("M1", "Lathe", "North", None, "2020-01-01"), ("M2", "Robot Arm", "South", "Acme", None)])
    first = [(i, "M1", "2024-01-01 00:00:00", 60.0, 1.0, 100.0, 900) for i in range(5)]
    again = [(i, "M1", "2024-01-01 00:00:00", 99.0, 1.0, 100.0, 900) for i in range(5000)]
    folder = table_path(root, "sensor_readings")
    for number, rows in enumerate([first, again]):
        part = str(tmp_path / f"part{number}")
        spark.createDataFrame(rows, RAW_SCHEMAS["sensor_readings"]).coalesce(1).write.parquet(part)
        os.makedirs(folder, exist_ok=True)
        (file,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        os.rename(os.path.join(part, file), os.path.join(folder, f"part-{number:05d}.parquet"))
    notes = "a, \"b\"\n c\\d "
    write("maintenance_logs", [(1, "M1", "2024-01-01 10:00:00", "Bearing Wear", 2.0, notes), (2, "M2", "N/A", None, None, "\\N")])
    write("production_output", [(1, "M1", None, 10, None)])
    return root


def test_first_copies_are_kept_across_files(spark, raw_root, tmp_path):
    counts = refresh.full_refresh(spark, raw_root, str(tmp_path / "lake")).collect()
    assert [tuple(r) for r in counts] == [
        ("bronze", "machines", 2), ("bronze", "sensor", 5005), ("bronze", "maintenance", 2), ("bronze", "production", 1),
        ("silver", "machines", 2), ("silver", "sensor", 5000), ("silver", "maintenance", 2), ("silver", "production", 1),
        ("gold", "machine_health", 2), ("gold", "maintenance_analytics", 2), ("gold", "production_analytics", 1),
        ("gold", "sensor_anomalies", 4995),
    ]
    sensor = read_table(spark, str(tmp_path / "lake/silver/sensor"))
    assert sensor.where("reading_id < 5").select("temperature").distinct().collect() == [(60.0,)]


def test_csv_exports_give_the_same_tables(spark, raw_root, tmp_path):
    exports = str(tmp_path / "csv")
    for name in RAW_SCHEMAS:
        write_csv(in_arrival_order(read_raw(spark, raw_root, name, arrival=True)), table_path(exports, name, "csv"))
    refresh.full_refresh(spark, raw_root, str(tmp_path / "a"))
    counts = refresh.csv_full_refresh(spark, exports, str(tmp_path / "b"), fmt="orc")
    assert counts.columns == ["layer", "table_name", "row_count", "null_count"]
    for layer, name, rows, _ in counts.collect():
        a = read_table(spark, str(tmp_path / "a" / layer / name)).drop("ingestion_timestamp")
        b = read_table(spark, str(tmp_path / "b" / layer / name), "orc").drop("ingestion_timestamp")
        assert a.count() == rows and a.dtypes == b.dtypes
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (layer, name)


def test_changed_schema_is_refused_unless_replaced(spark, raw_root, tmp_path):
    lake = str(tmp_path / "lake")
    refresh.full_refresh(spark, raw_root, lake)
    with pytest.raises(SchemaMismatchError):
        refresh.full_refresh(spark, raw_root, lake, mode="as_coded")
    refresh.full_refresh(spark, raw_root, lake, mode="as_coded", replace_schema=True)


def test_text_like_the_null_marker_survives_csv(spark, tmp_path):
    texts = ["\\N", "\\\\N", "\\N ", "", None, "N", "x\\N"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    write_csv(df, str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), df.schema).orderBy(F.col("i")).collect()
    assert [r["t"] for r in back] == texts


def test_compressed_exports_read_back_alike(spark, raw_root, tmp_path):
    rows, path = read_raw(spark, raw_root, "machines"), str(tmp_path / "machines.csv")
    write_csv(rows, path, compression="gzip")
    got = read_csv(spark, path, RAW_SCHEMAS["machines"])
    assert all(f.endswith(".csv.gz") for f in got.inputFiles())
    assert sorted(got.collect(), key=str) == sorted(rows.collect(), key=str)
