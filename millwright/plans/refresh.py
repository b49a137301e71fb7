"""Whole-layer refreshes and the single entry point that runs all three layers.

Every table write replaces the whole table, and each layer reads only the
stored tables of the layer before it. A run stopped at any point and started
again therefore rewrites every table from the same inputs and ends with the
tables of one clean run: nothing is appended and nothing is kept from a
partial run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.plans.common import check_mode, log, output_root, persist, report_path
from millwright.plans.gold import build_reports
from millwright.plans.ingest import BRONZE_TABLES, counts_frame, ingest_bronze
from millwright.plans.silver import (
    clean_machines,
    clean_maintenance,
    clean_production,
    clean_sensor,
    null_counts,
)
from millwright.sources.storage import read_table, write_table
from millwright.sources.tables import with_arrival

SILVER_TABLES = ("machines", "sensor", "maintenance", "production")

# Column whose distinct values a refresh reports for each cleaned table.
SILVER_KEYS = {
    "machines": "machine_id",
    "sensor": "reading_id",
    "maintenance": "log_id",
    "production": "record_id",
}

# Columns whose nulls are reported before and after cleaning.
NULL_CHECKS = {
    "machines": ["manufacturer"],
    "sensor": ["timestamp", "temperature", "vibration", "pressure"],
    "maintenance": ["maintenance_date", "downtime_hours"],
    "production": ["units_produced", "defect_count"],
}


def clean_layer(raw_tables: dict[str, DataFrame], mode: str = "documented") -> dict[str, DataFrame]:
    """Cleaned tables from raw-layer tables (sensor and maintenance carry `_arrival`)."""
    return {
        "machines": clean_machines(raw_tables["machines"]),
        "sensor": clean_sensor(raw_tables["sensor"], mode),
        "maintenance": clean_maintenance(raw_tables["maintenance"], mode),
        "production": clean_production(raw_tables["production"]),
    }


def refresh_silver(
    spark: SparkSession,
    raw_tables: dict[str, DataFrame],
    out_root: str,
    mode: str = "documented",
    fmt: str = "parquet",
    replace_schema: bool = False,
) -> DataFrame:
    """Clean, check and overwrite the four cleaned tables; report counts."""
    check_mode(mode)
    for name, df in raw_tables.items():
        present = [c for c in NULL_CHECKS[name] if c in df.columns]
        log.info("raw %s nulls before cleaning: %s", name, null_counts(df, present))
    rows = []
    for name, df in clean_layer(raw_tables, mode).items():
        stored = persist(df, report_path(out_root, "silver", name), fmt, check_schema=not replace_schema)
        key = SILVER_KEYS[name]
        # Rows, distinct keys and remaining nulls in one pass over the stored table.
        per_key = stored.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in NULL_CHECKS[name]],
        )
        stats = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_keys"),
            *[F.sum(f"_null_{c}").alias(c) for c in NULL_CHECKS[name]],
        ).first()
        if name in ("sensor", "maintenance") and stats["row_count"] != stats["distinct_keys"]:
            raise AssertionError(f"cleaned {name} has repeated {key}")
        log.info("silver %s nulls after cleaning: %s", name, {c: stats[c] for c in NULL_CHECKS[name]})
        rows.append((name, int(stats["row_count"]), int(stats["distinct_keys"])))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, distinct_keys bigint")


def _raw_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    from millwright.plans.common import raw

    return {
        "machines": raw(spark, root, "machines"),
        "sensor": raw(spark, root, "sensor_readings", arrival=True),
        "maintenance": raw(spark, root, "maintenance_logs", arrival=True),
        "production": raw(spark, root, "production_output"),
    }


def run_silver_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return refresh_silver(spark, _raw_inputs(spark, root), output_root(spark, out_root, "layers"))


def refresh_gold(
    spark: SparkSession,
    clean: dict[str, DataFrame],
    out_root: str,
    mode: str = "documented",
    fmt: str = "parquet",
    replace_schema: bool = False,
) -> DataFrame:
    """Build and overwrite the four reports; count each one as read back."""
    counts = {}
    for name, df in build_reports(clean, mode).items():
        path = report_path(out_root, "gold", name)
        write_table(df, path, fmt, check_schema=not replace_schema)
        counts[name] = read_table(spark, path, fmt).count()
    return counts_frame(spark, counts)


def run_gold_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = output_root(spark, out_root, "layers")
    refresh_silver(spark, _raw_inputs(spark, root), out)
    clean = {t: read_table(spark, report_path(out, "silver", t)) for t in SILVER_TABLES}
    return refresh_gold(spark, clean, out)


def full_refresh(
    spark: SparkSession,
    root: str,
    out_root: str,
    mode: str = "documented",
    ingested_at: dt.datetime | None = None,
    source_format: str = "parquet",
    fmt: str = "parquet",
    replace_schema: bool = False,
) -> DataFrame:
    """Raw files to raw, cleaned and report layers under `out_root`.

    Inputs are Parquet or headered CSV (`source_format`). Tables are stored in the
    Spark format `fmt`. A refresh that would change a stored table's columns or types,
    as a change of mode does, is refused unless `replace_schema` is set.

    Returns (layer, table_name, row_count) for all twelve stored tables,
    each counted as read back from storage.
    """
    check_mode(mode)
    stored_as = {"fmt": fmt, "replace_schema": replace_schema}
    bronze = ingest_bronze(spark, root, out_root, ingested_at, source_format, **stored_as).withColumn("layer", F.lit("bronze"))
    raw_tables = {}
    for _, (name, _src) in BRONZE_TABLES.items():
        df = read_table(spark, report_path(out_root, "bronze", name), fmt)
        raw_tables[name] = with_arrival(df, indexed=fmt == "parquet") if name in ("sensor", "maintenance") else df
    silver = refresh_silver(spark, raw_tables, out_root, mode, **stored_as).drop("distinct_keys")
    clean = {t: read_table(spark, report_path(out_root, "silver", t), fmt) for t in SILVER_TABLES}
    gold = refresh_gold(spark, clean, out_root, mode, **stored_as)
    parts = [
        bronze.select("layer", "table_name", "row_count"),
        silver.select(F.lit("silver").alias("layer"), "table_name", "row_count"),
        gold.select(F.lit("gold").alias("layer"), "table_name", "row_count"),
    ]
    return reduce(DataFrame.unionByName, parts)


def run_layered_full_refresh(
    spark: SparkSession, root: str, out_root: str | None = None, mode: str = "documented"
) -> DataFrame:
    return full_refresh(spark, root, output_root(spark, out_root, "layers"), mode)


def csv_full_refresh(
    spark: SparkSession, source: str, out_root: str, fmt: str = "parquet", replace_schema: bool = False
) -> DataFrame:
    """Full refresh from the CSV exports `<source>/<table>.csv`.

    Returns (layer, table_name, row_count, null_count) for all twelve tables as read back;
    null_count adds up the nulls of all columns.
    """
    tables = full_refresh(
        spark, source, out_root, source_format="csv", fmt=fmt, replace_schema=replace_schema
    ).collect()
    parts = []
    for layer, name, _ in tables:
        df = read_table(spark, report_path(out_root, layer, name), fmt)
        nulls = reduce(lambda a, b: a + b, [F.col(f"`{c}`").isNull().cast("long") for c in df.columns])
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_count"))
        parts.append(counts.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", "null_count"))
    return reduce(DataFrame.unionByName, parts)


def list_layer_tables(spark: SparkSession, layer_root: str) -> list[str]:
    """Names of the table folders directly under `layer_root`, via Hadoop's file system.

    The listing goes through the cluster's own file-system client, so it
    works for any storage the session can read (local, HDFS, object stores).
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(layer_root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def layer_summary(spark: SparkSession, out_root: str, layer: str) -> DataFrame:
    """(table_name, row_count) of every table stored in a layer, read back."""
    counts = {
        name: read_table(spark, report_path(out_root, layer, name)).count()
        for name in list_layer_tables(spark, report_path(out_root, layer, ""))
    }
    return counts_frame(spark, counts)


def run_layer_summary(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = output_root(spark, out_root, "layers")
    refresh_silver(spark, _raw_inputs(spark, root), out)
    return layer_summary(spark, out, "silver")


def run_table_scan(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store the cleaned sensor table, then load it back by layer path.

    This is how every layer reads the one before it: by path, with the
    stored schema, so filters and column selections reach the scan.
    """
    from millwright.plans.common import raw
    from millwright.plans.silver import clean_sensor

    out = output_root(spark, out_root, "layers")
    path = report_path(out, "silver", "sensor")
    write_table(clean_sensor(raw(spark, root, "sensor_readings", arrival=True)), path, check_schema=False)
    return read_table(spark, path)
