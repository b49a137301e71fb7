"""Incremental loads of the cleaned layer and a day-partitioned sensor table.

* `merge_sensor_batches` / `merge_maintenance_batches` clean each arriving
  batch the way the cleaned layer does and merge it by key, first version
  wins, replay-safe (see millwright.operators.merge).
* `write_partitioned_sensor` stores cleaned readings partitioned by day, so
  a filter on day reads only the matching folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.timeparse import parse_mixed
from millwright.operators.clean import cast_columns, fill_nulls
from millwright.operators.merge import merge_new_keys, read_keyed
from millwright.plans.common import output_root, raw, report_path
from millwright.plans.silver import FILL_DEFAULTS, SENSOR_MEASURES, clean_sensor
from millwright.sources.storage import write_table

SENSOR_COLUMNS = ["reading_id", "machine_id", "timestamp", "temperature", "vibration", "pressure", "rpm"]
MAINTENANCE_COLUMNS = ["log_id", "machine_id", "maintenance_date", "issue_type", "downtime_hours", "notes"]


def clean_sensor_rows(batch: DataFrame) -> DataFrame:
    """Readings as the cleaned layer holds them, before repeats are dropped."""
    out = batch.withColumn("timestamp", parse_mixed("timestamp"))
    return cast_columns(out, {m: "double" for m in SENSOR_MEASURES})


def clean_maintenance_rows(batch: DataFrame) -> DataFrame:
    """Events as the cleaned layer holds them, before repeats are dropped."""
    out = batch.withColumn("maintenance_date", parse_mixed("maintenance_date"))
    out = cast_columns(out, {"downtime_hours": "double"})
    return fill_nulls(out, FILL_DEFAULTS["maintenance"])


def merge_sensor_batches(
    spark: SparkSession, batches: Iterable[tuple[int, DataFrame]], target: str
) -> DataFrame:
    """Merge numbered raw reading batches (with `_arrival`) into `target` by reading_id."""
    for batch_id, batch in batches:
        merge_new_keys(clean_sensor_rows(batch), target, "reading_id", batch_id)
    return read_keyed(spark, target).select(*SENSOR_COLUMNS)


def merge_maintenance_batches(
    spark: SparkSession, batches: Iterable[tuple[int, DataFrame]], target: str
) -> DataFrame:
    """Merge numbered raw event batches (with `_arrival`) into `target` by log_id."""
    for batch_id, batch in batches:
        merge_new_keys(clean_maintenance_rows(batch), target, "log_id", batch_id)
    return read_keyed(spark, target).select(*MAINTENANCE_COLUMNS)


def write_partitioned_sensor(sensor: DataFrame, path: str) -> DataFrame:
    """Store cleaned readings partitioned by day; returns (day, row_count) read back.

    The write replaces every partition. Readings without a time go to the
    null-day partition. Counting reads only partition values and file
    metadata, so it is cheap even for a large table.
    """
    df = sensor.withColumn("day", F.to_date("timestamp"))
    # Cluster rows by day first, so that not every task writes a small file into every day
    # folder. Spark splits days that are too large for one task.
    write_table(df.hint("rebalance", "day"), path, partition_by=["day"], check_schema=False)
    stored = df.sparkSession.read.parquet(path)
    return stored.groupBy("day").agg(F.count(F.lit(1)).alias("row_count"))


def run_silver_sensor_partitioned_write(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    out = output_root(spark, out_root, "partitioned")
    sensor = clean_sensor(raw(spark, root, "sensor_readings", arrival=True))
    return write_partitioned_sensor(sensor, report_path(out, "silver", "sensor_by_day"))
