"""The first copy of a reading wins, however many folders, writes and part files hold the copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millwright.operators.clean import dedup_keep_first
from millwright.plans.ingest import ingest_bronze
from millwright.plans.silver import clean_sensor
from millwright.sources.tables import ARRIVAL, RAW_SCHEMAS, in_arrival_order, with_arrival
from millwright.streaming import jobs

COPIES = 300


def _readings(spark, delivery: int):
    """The same ids in every delivery, dealt over part files in another way each time."""
    df = spark.range(COPIES).select(
        F.col("id").alias("reading_id"),
        F.lit("M").alias("machine_id"),
        F.lit("2024-01-01 00:00:00").alias("timestamp"),
        *[F.lit(float(delivery)).alias(c) for c in ("temperature", "vibration", "pressure")],
        F.lit(delivery).cast("bigint").alias("rpm"),
    )
    return df.repartition(4, (F.col("reading_id") * 7 + delivery) % 5).select(*RAW_SCHEMAS["sensor_readings"].names)


@pytest.mark.parametrize("layout", ["folders", "appends"])
def test_first_delivery_wins_in_batch(spark, tmp_path, layout):
    root = str(tmp_path / "in")
    for delivery in range(3):
        path = f"{root}/arrival={delivery}" if layout == "folders" else root
        _readings(spark, delivery).write.mode("append").parquet(path)
    kept = dedup_keep_first(with_arrival(spark.read.parquet(root)), ["reading_id"])
    assert kept.agg(F.count("*"), F.max("rpm")).first() == (COPIES, 0)
    # Writing the rows in arrival order keeps the first copies first.
    in_arrival_order(with_arrival(spark.read.parquet(root))).write.parquet(str(tmp_path / "out"))
    again = dedup_keep_first(with_arrival(spark.read.parquet(str(tmp_path / "out"))), ["reading_id"])
    assert again.agg(F.count("*"), F.max("rpm")).first() == (COPIES, 0)


def test_first_delivery_wins_in_stream(spark, tmp_path):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    for delivery in range(2):
        _readings(spark, delivery).write.parquet(f"{source}/arrival={delivery:04d}")
    jobs.start_sensor_dedup(spark, source, state, str(tmp_path / "ck")).awaitTermination()
    assert jobs.deduplicated(spark, state).agg(F.count("*"), F.max("rpm")).first() == (COPIES, 0)


def test_single_file_is_not_moved(spark, raw_root, tmp_path, capsys):
    ordered = in_arrival_order(with_arrival(spark.read.parquet(f"{raw_root}/sensor_readings.parquet")))
    assert ordered.columns == RAW_SCHEMAS["sensor_readings"].names and ARRIVAL not in ordered.columns
    ordered.explain()
    assert "Exchange" not in capsys.readouterr().out
    ingest_bronze(spark, raw_root, str(tmp_path))
    stored = with_arrival(spark.read.parquet(str(tmp_path / "bronze" / "sensor")))
    direct = clean_sensor(with_arrival(spark.read.parquet(f"{raw_root}/sensor_readings.parquet")))
    again = clean_sensor(stored.drop("ingestion_timestamp", "source_file"))
    assert again.exceptAll(direct).isEmpty() and direct.exceptAll(again).isEmpty()
