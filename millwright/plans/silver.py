"""Cleaned layer: typed, filled and deduplicated copies of the raw tables.

* machines: install date typed, missing manufacturer 'Unknown'; every row kept.
* sensor: first row per reading_id in stored order; times parsed; measures
  as doubles with their nulls, NaN and sentinel values kept.
* maintenance: first row per log_id in stored order; dates parsed; missing
  downtime 0.0.
* production: counts typed, missing counts 0 and `units_produced_imputed`
  marking filled units; every row kept.

In "as_coded" mode the two time columns stay as their raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.duck import first_per_key_sql, parse_sql
from millwright.functions.timeparse import parse_mixed
from millwright.operators.clean import cast_columns, dedup_keep_first, fill_nulls
from millwright.plans.common import check_mode, log, output_root, persist, raw, report_path
from millwright.sources.tables import ARRIVAL

SENSOR_MEASURES = ("temperature", "vibration", "pressure", "rpm")

# Fill values of the cleaned layer. Sensor measures are not filled: a
# missing reading is a signal in itself.
FILL_DEFAULTS = {
    "machines": {"manufacturer": "Unknown"},
    "maintenance": {"downtime_hours": 0.0},
    "production": {"units_produced": 0, "defect_count": 0},
}

# Key whose first stored row survives deduplication, per cleaned table.
DEDUP_KEYS = {"sensor": "reading_id", "maintenance": "log_id"}


def clean_machines(machines: DataFrame) -> DataFrame:
    """Type `install_date` (yyyy-MM-dd, else null) and fill `manufacturer`."""
    install = F.try_to_timestamp(F.col("install_date").cast("string"), F.lit("yyyy-MM-dd"))
    out = machines.withColumn("install_date", install.cast("timestamp"))
    return fill_nulls(out, FILL_DEFAULTS["machines"])


def dedup_sensor(sensor: DataFrame) -> DataFrame:
    """First stored row per reading_id (null ids are one id), raw columns."""
    return dedup_keep_first(sensor, ["reading_id"], ARRIVAL).drop(ARRIVAL)


def dedup_maintenance(maintenance: DataFrame) -> DataFrame:
    """First stored row per log_id, raw columns."""
    return dedup_keep_first(maintenance, ["log_id"], ARRIVAL).drop(ARRIVAL)


def clean_sensor(sensor: DataFrame, mode: str = "documented") -> DataFrame:
    """Deduplicate readings, parse their time and type the measures.

    `sensor` must carry `_arrival` (see `read_raw(..., arrival=True)`).
    """
    check_mode(mode)
    out = dedup_sensor(sensor)
    if mode == "documented":
        out = out.withColumn("timestamp", parse_mixed("timestamp"))
    return cast_columns(out, {m: "double" for m in SENSOR_MEASURES})


def clean_maintenance(maintenance: DataFrame, mode: str = "documented") -> DataFrame:
    """Deduplicate events, parse their date and zero-fill downtime."""
    check_mode(mode)
    out = dedup_maintenance(maintenance)
    if mode == "documented":
        out = out.withColumn("maintenance_date", parse_mixed("maintenance_date"))
    out = cast_columns(out, {"downtime_hours": "double"})
    return fill_nulls(out, FILL_DEFAULTS["maintenance"])


def clean_production(production: DataFrame) -> DataFrame:
    """Type the counts, zero-fill them and mark filled units."""
    out = cast_columns(
        production,
        {"date": "date", "units_produced": "bigint", "defect_count": "bigint"},
    )
    return fill_nulls(out, FILL_DEFAULTS["production"], flag=["units_produced"])


def cleaned_inputs(spark: SparkSession, root: str, mode: str = "documented") -> dict[str, DataFrame]:
    """The four cleaned tables computed from the raw tables in `root`."""
    return {
        "machines": clean_machines(raw(spark, root, "machines")),
        "sensor": clean_sensor(raw(spark, root, "sensor_readings", arrival=True), mode),
        "maintenance": clean_maintenance(raw(spark, root, "maintenance_logs", arrival=True), mode),
        "production": clean_production(raw(spark, root, "production_output")),
    }


def null_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Null count of each column, computed in one aggregate."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return row.asDict()


def key_check(df: DataFrame, key: str) -> tuple[int, int]:
    """(rows, distinct keys with null as one value), in one pass."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    row = per_key.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("keys")).first()
    return int(row["rows"] or 0), int(row["keys"] or 0)


def _write_checked(
    df: DataFrame, out: str, name: str, key: str | None, null_cols: list[str]
) -> DataFrame:
    """Store a cleaned table, then check it in one pass over the stored files.

    Rows, distinct keys and null counts come from a single grouped aggregate;
    a repeated key after deduplication fails the job.
    """
    stored = persist(df, report_path(out, "silver", name))
    group = [key] if key is not None else []
    per = stored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in null_cols],
    )
    row = per.agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        *[F.sum(f"_null_{c}").alias(c) for c in null_cols],
    ).first()
    if key is not None and (row["rows"] or 0) != row["keys"]:
        raise AssertionError(f"{name}: {row['rows']} rows but {row['keys']} distinct {key}")
    log.info("silver %s nulls after cleaning: %s", name, {c: row[c] for c in null_cols})
    return stored


def run_silver_machines(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = output_root(spark, out_root, "silver")
    df = clean_machines(raw(spark, root, "machines"))
    return _write_checked(df, out, "machines", None, ["manufacturer"])


def run_silver_sensor(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = output_root(spark, out_root, "silver")
    df = clean_sensor(raw(spark, root, "sensor_readings", arrival=True))
    return _write_checked(
        df, out, "sensor", "reading_id", ["timestamp", "temperature", "vibration", "pressure"]
    )


def run_silver_maintenance(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = output_root(spark, out_root, "silver")
    df = clean_maintenance(raw(spark, root, "maintenance_logs", arrival=True))
    return _write_checked(df, out, "maintenance", "log_id", ["maintenance_date", "downtime_hours"])


def run_silver_production(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = output_root(spark, out_root, "silver")
    df = clean_production(raw(spark, root, "production_output"))
    return _write_checked(df, out, "production", None, ["units_produced", "defect_count"])


# Independent DuckDB statements of each result over the raw tables, used by the tests.

SILVER_MACHINES_SQL = """
SELECT machine_id, machine_type, plant_location, coalesce(manufacturer, 'Unknown') AS manufacturer,
       CASE WHEN regexp_full_match(install_date, '\\d{4}-\\d{2}-\\d{2}')
            THEN CAST(try_strptime(install_date, '%Y-%m-%d') AS TIMESTAMP) END AS install_date
FROM machines
"""

SILVER_SENSOR_SQL = f"""
SELECT reading_id, machine_id, {parse_sql('timestamp')} AS timestamp, CAST(temperature AS DOUBLE) AS temperature,
       CAST(vibration AS DOUBLE) AS vibration, CAST(pressure AS DOUBLE) AS pressure, CAST(rpm AS DOUBLE) AS rpm
FROM ({first_per_key_sql('sensor_readings', 'reading_id')})
"""

SILVER_MAINTENANCE_SQL = f"""
SELECT log_id, machine_id, {parse_sql('maintenance_date')} AS maintenance_date, issue_type,
       coalesce(CAST(downtime_hours AS DOUBLE), 0.0) AS downtime_hours, notes
FROM ({first_per_key_sql('maintenance_logs', 'log_id')})
"""

SILVER_PRODUCTION_SQL = """
SELECT record_id, machine_id, date, coalesce(units_produced, 0) AS units_produced,
       coalesce(defect_count, 0) AS defect_count, units_produced IS NULL AS units_produced_imputed
FROM production_output
"""
