"""Reruns after a stop, and replayed merge batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from millwright.operators.merge import merge_new_keys, read_keyed
from millwright.plans import refresh
from millwright.sources.storage import scratch_dir
from millwright.sources.tables import read_raw
from tests.conftest import assert_rows_match, data_dir


def _table_rows(spark, path):
    return [tuple(r) for r in spark.read.parquet(path).drop("ingestion_timestamp").collect()]


def test_rerun_after_stop_leaves_one_clean_run(spark):
    root = data_dir("sf0.001")
    clean_out = scratch_dir(spark, "clean-run")
    refresh.full_refresh(spark, root, clean_out)

    stopped = scratch_dir(spark, "stopped-run")
    # A run that stopped part-way: raw layer written, a stray partial file in
    # the cleaned sensor folder, no reports yet.
    from millwright.plans.ingest import ingest_bronze

    ingest_bronze(spark, root, stopped)
    stray = spark.read.parquet(os.path.join(clean_out, "silver", "sensor")).limit(7)
    stray.write.mode("append").parquet(os.path.join(stopped, "silver", "sensor"))
    refresh.full_refresh(spark, root, stopped)

    for layer, names in (
        ("silver", ["machines", "sensor", "maintenance", "production"]),
        ("gold", ["machine_health", "maintenance_analytics", "production_analytics", "sensor_anomalies"]),
    ):
        for n in names:
            assert_rows_match(
                _table_rows(spark, os.path.join(stopped, layer, n)),
                _table_rows(spark, os.path.join(clean_out, layer, n)),
            )


def test_replayed_merge_batches_change_nothing(spark):
    raw = read_raw(spark, data_dir("odd"), "sensor_readings", arrival=True)
    first = raw.where(F.col("_arrival.row") < 30000)
    second = raw.where(F.col("_arrival.row") >= 30000)
    target = os.path.join(scratch_dir(spark, "merge-test"), "t")
    merge_new_keys(first, target, "reading_id", 0)
    merge_new_keys(second, target, "reading_id", 1)
    once = [tuple(r) for r in read_keyed(spark, target).collect()]
    merge_new_keys(second, target, "reading_id", 1)
    assert_rows_match([tuple(r) for r in read_keyed(spark, target).collect()], once)
    inserted = merge_new_keys(first, target, "reading_id", 2)
    assert inserted.count() == 0
    assert_rows_match([tuple(r) for r in read_keyed(spark, target).collect()], once)
    keys = read_keyed(spark, target).groupBy("reading_id").count().where("count > 1").count()
    assert keys == 0


def test_merges_store_the_keys_of_a_block_in_one_file(spark):
    target = os.path.join(scratch_dir(spark, "merge-test"), "t")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for batch in range(2):
            rows = spark.range(batch * 3000, batch * 3000 + 4000).select("id", F.lit(batch).alias("value"), F.col("id").alias("_arrival"))
            merge_new_keys(rows, target, "id", batch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r[0]: r[1] for r in read_keyed(spark, target).groupBy("value").count().collect()} == {0: 4000, 1: 3000}
    keys = spark.read.parquet(target + "_keys")
    assert keys.count() == 7000
    assert len(keys.inputFiles()) == 2
