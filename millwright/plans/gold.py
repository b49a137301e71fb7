"""Report layer: machine health, maintenance history, daily production and
out-of-limit readings, built from the cleaned tables.

Facts are aggregated per machine before they are joined to machines, so
the joins are one-row-per-machine lookups whatever the fact volume; the
per-machine aggregates use partial (map-side) aggregation, which keeps a
machine that sends a third of all readings from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.duck import BREACH_SQL, first_per_key_sql, parse_sql
from millwright.functions.limits import ANOMALY_LABEL, LIMITS, any_breach
from millwright.functions.rates import percentage, rate_or_zero
from millwright.operators.joins import attach, enrich
from millwright.plans.common import check_mode, output_root, persist, raw, report_path
from millwright.plans.silver import clean_production, cleaned_inputs

MACHINE_COLUMNS = ["machine_id", "machine_type", "plant_location"]


def sensor_metrics(sensor: DataFrame) -> DataFrame:
    """Mean temperature, vibration and pressure per machine_id text."""
    return sensor.groupBy("machine_id").agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("vibration").alias("avg_vibration"),
        F.avg("pressure").alias("avg_pressure"),
    )


def production_metrics(production: DataFrame, mode: str = "documented") -> DataFrame:
    """Records, lifetime units and days without a reported unit count.

    `production` is the cleaned table. In "documented" mode a day counts as
    downtime when its units were filled; in "as_coded" mode the null test
    runs after the fill and so counts nothing.
    """
    check_mode(mode)
    missing = F.col("units_produced_imputed") if mode == "documented" else F.col("units_produced").isNull()
    return production.groupBy("machine_id").agg(
        F.count("record_id").alias("total_production_records"),
        F.sum("units_produced").cast("bigint").alias("lifetime_units_produced"),
        F.count_if(missing).cast("bigint").alias("downtime_days"),
    )


def latest_maintenance(maintenance: DataFrame) -> DataFrame:
    """Each machine's latest event: greatest time, unparsed last, then highest log_id.

    `max_by` over an ordering struct is an ordinary aggregate, so it is
    combined map-side before the shuffle; nulls order below every value,
    which puts events without a time last.
    """
    order = F.struct(F.col("maintenance_date"), F.col("log_id"))
    pick = F.max_by(F.struct("maintenance_date", "issue_type", "log_id"), order)
    return (
        maintenance.groupBy("machine_id")
        .agg(pick.alias("_latest"))
        .select(
            "machine_id",
            F.col("_latest.maintenance_date").alias("last_maintenance_date"),
            F.col("_latest.issue_type").alias("last_issue_type"),
            F.col("_latest.log_id").alias("last_log_id"),
        )
    )


def maintenance_metrics(maintenance: DataFrame) -> DataFrame:
    """Events, mean downtime (nulls already 0.0) and greatest time per machine."""
    return maintenance.groupBy("machine_id").agg(
        F.count("log_id").alias("total_maintenance_events"),
        F.avg("downtime_hours").alias("avg_downtime_per_event"),
        F.max("maintenance_date").alias("last_maintenance_date"),
    )


def daily_production(production: DataFrame) -> DataFrame:
    """One row per (machine_id, date) from the day's lowest record_id, counts null as 0."""
    w = Window.partitionBy("machine_id", "date").orderBy(F.col("record_id").asc())
    return (
        production.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            "machine_id",
            "date",
            "record_id",
            F.coalesce(F.col("units_produced"), F.lit(0)).cast("bigint").alias("units_produced"),
            F.coalesce(F.col("defect_count"), F.lit(0)).cast("bigint").alias("defect_count"),
        )
    )


def machine_health(
    machines: DataFrame,
    sensor: DataFrame,
    production: DataFrame,
    maintenance: DataFrame,
    mode: str = "documented",
) -> DataFrame:
    """Per-machine snapshot; one row per machines row, nulls where no facts."""
    check_mode(mode)
    latest = latest_maintenance(maintenance).drop("last_log_id")
    joined = attach(
        machines,
        [sensor_metrics(sensor), production_metrics(production, mode), latest],
        "machine_id",
    )
    return health_columns(joined)


def health_columns(joined: DataFrame) -> DataFrame:
    """The columns of the health report, from machines with their metrics attached."""
    return joined.select(
        "machine_id",
        "machine_type",
        "plant_location",
        "manufacturer",
        "last_maintenance_date",
        "last_issue_type",
        "lifetime_units_produced",
        "downtime_days",
        percentage("downtime_days", "total_production_records").alias("downtime_percentage"),
        "avg_temperature",
        "avg_vibration",
        "avg_pressure",
    )


def maintenance_analytics(machines: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per-machine event count, mean downtime and last event time."""
    return attach(machines.select(*MACHINE_COLUMNS), [maintenance_metrics(maintenance)], "machine_id")


def production_analytics(machines: DataFrame, production: DataFrame) -> DataFrame:
    """Daily units, defects and defect rate, labelled with machine type and plant."""
    daily = daily_production(production).drop("record_id")
    daily = daily.withColumn("defect_rate", rate_or_zero("defect_count", "units_produced"))
    return enrich(daily, machines, "machine_id", ["machine_type", "plant_location"])


def flag_thresholds(
    df: DataFrame, limits: dict[str, float] = LIMITS, label: str = ANOMALY_LABEL
) -> DataFrame:
    """Rows where any measure is strictly above its limit, with `anomaly_flag`."""
    return df.where(any_breach(limits)).withColumn("anomaly_flag", F.lit(label))


def sensor_anomalies(
    machines: DataFrame, sensor: DataFrame, limits: dict[str, float] = LIMITS
) -> DataFrame:
    """Out-of-limit readings, flagged, with the machine type of each match."""
    flagged = flag_thresholds(sensor, limits).select(
        "reading_id", "machine_id", "timestamp", "temperature", "vibration", "pressure", "anomaly_flag"
    )
    return enrich(flagged, machines, "machine_id", ["machine_type"])


REPORTS = ("machine_health", "maintenance_analytics", "production_analytics", "sensor_anomalies")


def build_reports(clean: dict[str, DataFrame], mode: str = "documented") -> dict[str, DataFrame]:
    """The four reports from the four cleaned tables."""
    m, s, mt, p = clean["machines"], clean["sensor"], clean["maintenance"], clean["production"]
    return {
        "machine_health": machine_health(m, s, p, mt, mode),
        "maintenance_analytics": maintenance_analytics(m, mt),
        "production_analytics": production_analytics(m, p),
        "sensor_anomalies": sensor_anomalies(m, s),
    }


def _run_report(spark: SparkSession, root: str, name: str, mode: str, out_root: str | None) -> DataFrame:
    clean = cleaned_inputs(spark, root, mode)
    builders = {
        "machine_health": lambda: machine_health(
            clean["machines"], clean["sensor"], clean["production"], clean["maintenance"], mode
        ),
        "maintenance_analytics": lambda: maintenance_analytics(clean["machines"], clean["maintenance"]),
        "production_analytics": lambda: production_analytics(clean["machines"], clean["production"]),
        "sensor_anomalies": lambda: sensor_anomalies(clean["machines"], clean["sensor"]),
    }
    out = output_root(spark, out_root, "gold")
    return persist(builders[name](), report_path(out, "gold", name))


def run_machine_health(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run_report(spark, root, "machine_health", "documented", out_root)


def run_maintenance_analytics(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run_report(spark, root, "maintenance_analytics", "documented", out_root)


def run_production_analytics(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run_report(spark, root, "production_analytics", "documented", out_root)


def run_sensor_anomalies(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run_report(spark, root, "sensor_anomalies", "documented", out_root)


def run_machine_health_as_coded(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run_report(spark, root, "machine_health", "as_coded", out_root)


def run_maintenance_analytics_as_coded(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    return _run_report(spark, root, "maintenance_analytics", "as_coded", out_root)


def run_sensor_anomalies_as_coded(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _run_report(spark, root, "sensor_anomalies", "as_coded", out_root)


# Per-machine building blocks, run straight from the raw tables.


def run_sensor_metrics(spark: SparkSession, root: str) -> DataFrame:
    return sensor_metrics(cleaned_inputs(spark, root)["sensor"])


def run_production_metrics(spark: SparkSession, root: str) -> DataFrame:
    return production_metrics(clean_production(raw(spark, root, "production_output")))


def run_maintenance_metrics(spark: SparkSession, root: str) -> DataFrame:
    return maintenance_metrics(cleaned_inputs(spark, root)["maintenance"])


def run_latest_maintenance(spark: SparkSession, root: str) -> DataFrame:
    return latest_maintenance(cleaned_inputs(spark, root)["maintenance"])


def run_daily_production(spark: SparkSession, root: str) -> DataFrame:
    return daily_production(raw(spark, root, "production_output"))


# Independent DuckDB statements of each report over the raw tables, stating its
# result independently of the Spark plan above.

_SENSOR_CLEAN_SQL = (
    f"SELECT reading_id, machine_id, {{ts}} AS timestamp, CAST(temperature AS DOUBLE) AS temperature, "
    f"CAST(vibration AS DOUBLE) AS vibration, CAST(pressure AS DOUBLE) AS pressure, "
    f"CAST(rpm AS DOUBLE) AS rpm FROM ({first_per_key_sql('sensor_readings', 'reading_id')})"
)
_MAINT_CLEAN_SQL = (
    "SELECT log_id, machine_id, {md} AS maintenance_date, issue_type, "
    "coalesce(downtime_hours, 0.0) AS downtime_hours, notes "
    f"FROM ({first_per_key_sql('maintenance_logs', 'log_id')})"
)


def _health_sql(documented: bool) -> str:
    md = parse_sql("maintenance_date") if documented else "maintenance_date"
    downtime = "count_if(units_produced IS NULL)" if documented else "0"
    return f"""
WITH s AS ({_SENSOR_CLEAN_SQL.format(ts='NULL')}),
mt AS ({_MAINT_CLEAN_SQL.format(md=md)}),
sm AS (SELECT machine_id, avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration,
              avg(pressure) AS avg_pressure FROM s GROUP BY machine_id),
pm AS (SELECT machine_id, count(record_id) AS total_production_records,
              CAST(sum(coalesce(units_produced, 0)) AS BIGINT) AS lifetime_units_produced,
              CAST({downtime} AS BIGINT) AS downtime_days
       FROM production_output GROUP BY machine_id),
lm AS (SELECT machine_id, maintenance_date AS last_maintenance_date, issue_type AS last_issue_type FROM mt
       QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY maintenance_date DESC NULLS LAST, log_id DESC) = 1)
SELECT m.machine_id, m.machine_type, m.plant_location, coalesce(m.manufacturer, 'Unknown') AS manufacturer,
       lm.last_maintenance_date, lm.last_issue_type, pm.lifetime_units_produced, pm.downtime_days,
       TRY_CAST(pm.downtime_days / pm.total_production_records * 100 AS DECIMAL(5,2)) AS downtime_percentage,
       sm.avg_temperature, sm.avg_vibration, sm.avg_pressure
FROM machines m LEFT JOIN sm ON m.machine_id = sm.machine_id
LEFT JOIN pm ON m.machine_id = pm.machine_id LEFT JOIN lm ON m.machine_id = lm.machine_id
"""


MACHINE_HEALTH_SQL = _health_sql(True)
MACHINE_HEALTH_AS_CODED_SQL = _health_sql(False)


def _maintenance_analytics_sql(documented: bool) -> str:
    md = parse_sql("maintenance_date") if documented else "maintenance_date"
    return f"""
WITH mt AS ({_MAINT_CLEAN_SQL.format(md=md)}),
agg AS (SELECT machine_id, count(log_id) AS total_maintenance_events,
               avg(downtime_hours) AS avg_downtime_per_event, max(maintenance_date) AS last_maintenance_date
        FROM mt GROUP BY machine_id)
SELECT m.machine_id, m.machine_type, m.plant_location, agg.total_maintenance_events,
       agg.avg_downtime_per_event, agg.last_maintenance_date
FROM machines m LEFT JOIN agg ON m.machine_id = agg.machine_id
"""


MAINTENANCE_ANALYTICS_SQL = _maintenance_analytics_sql(True)
MAINTENANCE_ANALYTICS_AS_CODED_SQL = _maintenance_analytics_sql(False)

DAILY_PRODUCTION_SQL = """
SELECT machine_id, date, record_id, coalesce(units_produced, 0) AS units_produced,
       coalesce(defect_count, 0) AS defect_count
FROM production_output
QUALIFY row_number() OVER (PARTITION BY machine_id, date ORDER BY record_id) = 1
"""

PRODUCTION_ANALYTICS_SQL = f"""
WITH d AS ({DAILY_PRODUCTION_SQL})
SELECT d.machine_id, d.date, d.units_produced, d.defect_count,
       TRY_CAST((CASE WHEN d.units_produced <> 0 THEN d.defect_count / d.units_produced ELSE 0 END) * 100
                AS DECIMAL(5,2)) AS defect_rate,
       m.machine_type, m.plant_location
FROM d LEFT JOIN machines m ON d.machine_id = m.machine_id
"""


def _anomalies_sql(documented: bool) -> str:
    ts = parse_sql("timestamp") if documented else "timestamp"
    return f"""
WITH s AS ({_SENSOR_CLEAN_SQL.format(ts=ts)})
SELECT s.machine_id, s.reading_id, s.timestamp, s.temperature, s.vibration, s.pressure,
       'potential_fault_detected' AS anomaly_flag, m.machine_type
FROM s LEFT JOIN machines m ON s.machine_id = m.machine_id
WHERE {BREACH_SQL}
"""


SENSOR_ANOMALIES_SQL = _anomalies_sql(True)
SENSOR_ANOMALIES_AS_CODED_SQL = _anomalies_sql(False)

SENSOR_METRICS_SQL = f"""
SELECT machine_id, avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration,
       avg(pressure) AS avg_pressure
FROM ({first_per_key_sql('sensor_readings', 'reading_id')}) GROUP BY machine_id
"""

PRODUCTION_METRICS_SQL = """
SELECT machine_id, count(record_id) AS total_production_records,
       CAST(sum(coalesce(units_produced, 0)) AS BIGINT) AS lifetime_units_produced,
       CAST(count_if(units_produced IS NULL) AS BIGINT) AS downtime_days
FROM production_output GROUP BY machine_id
"""

MAINTENANCE_METRICS_SQL = f"""
WITH mt AS ({_MAINT_CLEAN_SQL.format(md=parse_sql('maintenance_date'))})
SELECT machine_id, count(log_id) AS total_maintenance_events, avg(downtime_hours) AS avg_downtime_per_event,
       max(maintenance_date) AS last_maintenance_date
FROM mt GROUP BY machine_id
"""

LATEST_MAINTENANCE_SQL = f"""
WITH mt AS ({_MAINT_CLEAN_SQL.format(md=parse_sql('maintenance_date'))})
SELECT machine_id, maintenance_date AS last_maintenance_date, issue_type AS last_issue_type, log_id AS last_log_id
FROM mt
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY maintenance_date DESC NULLS LAST, log_id DESC) = 1
"""
