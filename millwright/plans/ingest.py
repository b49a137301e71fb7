"""Raw layer and single-step jobs over the raw tables.

`ingest_bronze` stores the four raw tables unchanged, tagged with load time
and source file. The other jobs here are the single operators the layers
are made of, each runnable on its own over the raw tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millwright.functions.duck import BREACH_SQL, first_per_key_sql, format_number_sql, parse_sql
from millwright.functions.limits import ANOMALY_LABEL, LIMITS
from millwright.functions.rates import percentage, rate_or_zero
from millwright.functions.timeparse import format_number, parse_mixed
from millwright.operators.clean import add_lineage, cast_columns, fill_nulls
from millwright.operators.joins import attach, enrich
from millwright.plans.common import output_root, persist, raw, report_path
from millwright.plans.gold import MACHINE_COLUMNS, flag_thresholds
from millwright.plans.silver import dedup_sensor
from millwright.sources.storage import file_inventory, write_table
from millwright.sources.validation import require_valid_schema
from millwright.sources.tables import RAW_TABLES, in_arrival_order

# Raw-layer table name and the source file name recorded for each input.
BRONZE_TABLES: dict[str, tuple[str, str]] = {
    "machines": ("machines", "machines.csv"),
    "sensor_readings": ("sensor", "sensor_readings.csv"),
    "maintenance_logs": ("maintenance", "maintenance_logs.csv"),
    "production_output": ("production", "production_output.csv"),
}


def counts_frame(spark: SparkSession, counts: dict[str, int], name_col: str = "table_name") -> DataFrame:
    """A small (name, row_count) frame from counts already computed."""
    return spark.createDataFrame(
        [(k, int(v)) for k, v in counts.items()], f"{name_col} string, row_count bigint"
    )


def ingest_bronze(
    spark: SparkSession,
    root: str,
    out_root: str,
    ingested_at: dt.datetime | None = None,
    source_format: str = "parquet",
    fmt: str = "parquet",
    replace_schema: bool = False,
) -> DataFrame:
    """Store the four raw tables with lineage under `<out_root>/bronze`.

    Inputs are Parquet or headered CSV (`source_format`); tables are stored in
    the Spark format `fmt`, their rows in the order in which they arrived.

    The raw schemas are validated first, and nothing is written if any input
    lacks an expected column or type. Each table is written whole and
    replaces earlier content; a change of its columns or types is refused unless
    `replace_schema` is set. After each write, the stored table must hold as many
    rows as were read. Returns (table_name, row_count) counted from the stored tables.
    """
    require_valid_schema({src: raw(spark, root, src, False, source_format).schema for src in BRONZE_TABLES})
    counts: dict[str, int] = {}
    for src, (name, source_file) in BRONZE_TABLES.items():
        seen = Observation(f"raw {name}")
        # Counted after the sort, whose sampling reads the input once more.
        arrived = in_arrival_order(raw(spark, root, src, True, source_format)).observe(seen, F.count(F.lit(1)).alias("rows"))
        path = report_path(out_root, "bronze", name)
        df = add_lineage(arrived, source_file, ingested_at)
        write_table(df, path, fmt=fmt, check_schema=not replace_schema)
        inv = file_inventory(spark, path, fmt).agg(F.sum("row_count").alias("rows")).first()
        rows = int(inv["rows"] or 0)
        if rows != seen.get["rows"]:
            raise AssertionError(f"raw-layer table {name} holds {rows} of {seen.get['rows']} rows")
        counts[name] = rows
    return counts_frame(spark, counts)


def run_bronze_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return ingest_bronze(spark, root, output_root(spark, out_root, "layers"))


def run_lineage_columns(spark: SparkSession, root: str) -> DataFrame:
    return add_lineage(raw(spark, root, "sensor_readings"), "sensor_readings.csv")


def run_cast_columns(spark: SparkSession, root: str) -> DataFrame:
    measures = ("temperature", "vibration", "pressure", "rpm")
    return cast_columns(raw(spark, root, "sensor_readings"), {m: "double" for m in measures})


def run_fill_nulls(spark: SparkSession, root: str) -> DataFrame:
    counts = ("units_produced", "defect_count")
    return fill_nulls(raw(spark, root, "production_output"), {c: 0 for c in counts}, flag=counts)


def parse_timestamps(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Raw text, parsed time and the number of the format that fitted."""
    return df.select(
        "reading_id",
        F.col(column).alias("timestamp_text"),
        parse_mixed(column).alias("timestamp"),
        format_number(column).alias("format_number"),
    )


def run_parse_mixed_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return parse_timestamps(raw(spark, root, "sensor_readings"))


def run_filter_missing(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "sensor_readings").where(F.col("timestamp").isNull())


def run_threshold_filter(spark: SparkSession, root: str) -> DataFrame:
    return flag_thresholds(raw(spark, root, "sensor_readings"), LIMITS, ANOMALY_LABEL)


def run_enrich_dimension(spark: SparkSession, root: str) -> DataFrame:
    production = raw(spark, root, "production_output")
    added = ["machine_type", "plant_location"]
    enriched = enrich(production, raw(spark, root, "machines"), "machine_id", added)
    return enriched.select(*production.columns, *added)


def fact_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("machine_id").agg(F.count(F.lit(1)).alias(name))


def run_attach_summaries(spark: SparkSession, root: str) -> DataFrame:
    machines = raw(spark, root, "machines").select(*MACHINE_COLUMNS)
    summaries = [
        fact_counts(raw(spark, root, "sensor_readings"), "reading_rows"),
        fact_counts(raw(spark, root, "maintenance_logs"), "log_rows"),
        fact_counts(raw(spark, root, "production_output"), "record_rows"),
    ]
    return attach(machines, summaries, "machine_id")


def run_project_rename(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "maintenance_logs").select(
        "machine_id",
        F.col("maintenance_date").alias("last_maintenance_date"),
        F.col("issue_type").alias("last_issue_type"),
    )


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each frame, as one union of global counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_row_count(spark: SparkSession, root: str) -> DataFrame:
    return row_counts({t: raw(spark, root, t) for t in RAW_TABLES})


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """One row: rows, distinct key values (null as one value), and their difference."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_keys"))


def run_distinct_key_count(spark: SparkSession, root: str) -> DataFrame:
    return key_counts(raw(spark, root, "sensor_readings"), "reading_id")


def run_dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    return dedup_sensor(raw(spark, root, "sensor_readings", arrival=True))


def preview(df: DataFrame, n: int = 20, order_by: str = "reading_id") -> DataFrame:
    """The first `n` rows by `order_by` ascending, skipping null keys."""
    return df.where(F.col(order_by).isNotNull()).orderBy(F.col(order_by).asc()).limit(n)


def run_preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return preview(run_dedup_keep_first(spark, root))


def downtime_share(production: DataFrame) -> DataFrame:
    """Per machine: rows without units, rows with a record id, and their percentage."""
    agg = production.groupBy("machine_id").agg(
        F.count_if(F.col("units_produced").isNull()).cast("bigint").alias("downtime_days"),
        F.count("record_id").alias("total_production_records"),
    )
    return agg.withColumn(
        "downtime_percentage", percentage("downtime_days", "total_production_records")
    )


def run_downtime_percentage(spark: SparkSession, root: str) -> DataFrame:
    return downtime_share(raw(spark, root, "production_output"))


def run_defect_rate(spark: SparkSession, root: str) -> DataFrame:
    p = fill_nulls(raw(spark, root, "production_output"), {"units_produced": 0, "defect_count": 0})
    return p.withColumn("defect_rate", rate_or_zero("defect_count", "units_produced"))


def run_table_overwrite(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write production twice to one folder and read it back: replaced, not doubled."""
    path = report_path(output_root(spark, out_root, "overwrite"), "tables", "production")
    df = raw(spark, root, "production_output")
    write_table(df, path)
    return persist(df, path)


def run_file_inventory(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    path = report_path(output_root(spark, out_root, "inventory"), "bronze", "sensor")
    write_table(raw(spark, root, "sensor_readings"), path, check_schema=False)
    return file_inventory(spark, path)




# Independent DuckDB statements of each result over the raw tables, used by the tests.

CAST_COLUMNS_SQL = """
SELECT reading_id, machine_id, timestamp, CAST(temperature AS DOUBLE), CAST(vibration AS DOUBLE),
       CAST(pressure AS DOUBLE), CAST(rpm AS DOUBLE) FROM sensor_readings
"""

FILL_NULLS_SQL = """
SELECT record_id, machine_id, date, coalesce(units_produced, 0), coalesce(defect_count, 0),
       units_produced IS NULL, defect_count IS NULL FROM production_output
"""

PARSE_MIXED_TIMESTAMPS_SQL = f"""
SELECT reading_id, timestamp AS timestamp_text, {parse_sql('timestamp')} AS timestamp,
       {format_number_sql('timestamp')} AS format_number FROM sensor_readings
"""

FILTER_MISSING_SQL = "SELECT * FROM sensor_readings WHERE timestamp IS NULL"

THRESHOLD_FILTER_SQL = f"SELECT *, 'potential_fault_detected' AS anomaly_flag FROM sensor_readings WHERE {BREACH_SQL}"

ENRICH_DIMENSION_SQL = """
SELECT p.record_id, p.machine_id, p.date, p.units_produced, p.defect_count, m.machine_type, m.plant_location
FROM production_output p LEFT JOIN machines m ON p.machine_id = m.machine_id
"""

ATTACH_SUMMARIES_SQL = """
WITH s AS (SELECT machine_id, count(*) AS n FROM sensor_readings GROUP BY 1),
l AS (SELECT machine_id, count(*) AS n FROM maintenance_logs GROUP BY 1),
p AS (SELECT machine_id, count(*) AS n FROM production_output GROUP BY 1)
SELECT m.machine_id, m.machine_type, m.plant_location, s.n, l.n, p.n
FROM machines m LEFT JOIN s ON m.machine_id = s.machine_id LEFT JOIN l ON m.machine_id = l.machine_id
LEFT JOIN p ON m.machine_id = p.machine_id
"""

PROJECT_RENAME_SQL = """
SELECT machine_id, maintenance_date AS last_maintenance_date, issue_type AS last_issue_type FROM maintenance_logs
"""

ROW_COUNT_SQL = """
SELECT 'machines', count(*) FROM machines UNION ALL SELECT 'sensor_readings', count(*) FROM sensor_readings
UNION ALL SELECT 'maintenance_logs', count(*) FROM maintenance_logs
UNION ALL SELECT 'production_output', count(*) FROM production_output
"""

DISTINCT_KEY_COUNT_SQL = """
SELECT count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT reading_id FROM sensor_readings)) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT reading_id FROM sensor_readings)) AS duplicate_rows
FROM sensor_readings
"""

DEDUP_KEEP_FIRST_SQL = first_per_key_sql("sensor_readings", "reading_id")

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({first_per_key_sql('sensor_readings', 'reading_id')})
WHERE reading_id IS NOT NULL ORDER BY reading_id LIMIT 20
"""

DOWNTIME_PERCENTAGE_SQL = """
SELECT machine_id, CAST(count_if(units_produced IS NULL) AS BIGINT) AS downtime_days,
       count(record_id) AS total_production_records,
       TRY_CAST(count_if(units_produced IS NULL) / count(record_id) * 100 AS DECIMAL(5,2)) AS downtime_percentage
FROM production_output GROUP BY machine_id
"""

DEFECT_RATE_SQL = """
SELECT record_id, machine_id, date, coalesce(units_produced, 0), coalesce(defect_count, 0),
       TRY_CAST((CASE WHEN coalesce(units_produced, 0) <> 0
                      THEN coalesce(defect_count, 0) / coalesce(units_produced, 0) ELSE 0 END) * 100
                AS DECIMAL(5,2)) AS defect_rate
FROM production_output
"""

TABLE_OVERWRITE_SQL = "SELECT * FROM production_output"
