"""Data-quality reports over the raw tables.

Each report is one or a few Spark aggregates returning a DataFrame, rather
than one action per number: all null counts of a table come from a single
scan, and per-key checks aggregate map-side before they shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.duck import first_per_key_sql, parse_sql
from millwright.functions.text import normalize_key, strip_upper
from millwright.functions.timeparse import format_label, parse_mixed
from millwright.plans.common import output_root, persist, raw, report_path
from millwright.plans.ingest import BRONZE_TABLES
from millwright.plans.silver import FILL_DEFAULTS, dedup_maintenance, dedup_sensor
from millwright.sources.tables import RAW_SCHEMAS, RAW_TABLES
from millwright.sources.validation import validate_schema

FACT_TABLES = ("sensor_readings", "maintenance_logs", "production_output")


# --- null profile ----------------------------------------------------------


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count, row_count, null_fraction), one scan."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    long = wide.selectExpr("_rows", f"stack({len(cols)}, {pairs}) AS (column_name, null_count)")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("_rows").alias("row_count"),
        F.try_divide(F.col("null_count").cast("double"), F.col("_rows").cast("double")).alias(
            "null_fraction"
        ),
    )


def run_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_profile(raw(spark, root, t), t) for t in RAW_TABLES])


# --- key uniqueness -------------------------------------------------------


def key_uniqueness(df: DataFrame, table_name: str, key: str, stage: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.lit(stage).alias("stage"),
        "row_count",
        "distinct_keys",
        (F.col("row_count") == F.col("distinct_keys")).alias("is_unique"),
    )


def run_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    sensor = raw(spark, root, "sensor_readings", arrival=True)
    maint = raw(spark, root, "maintenance_logs", arrival=True)
    parts = [
        key_uniqueness(raw(spark, root, "machines"), "machines", "machine_id", "raw"),
        key_uniqueness(sensor, "sensor_readings", "reading_id", "raw"),
        key_uniqueness(dedup_sensor(sensor), "sensor_readings", "reading_id", "clean"),
        key_uniqueness(maint, "maintenance_logs", "log_id", "raw"),
        key_uniqueness(dedup_maintenance(maint), "maintenance_logs", "log_id", "clean"),
        key_uniqueness(raw(spark, root, "production_output"), "production_output", "record_id", "raw"),
    ]
    return reduce(DataFrame.unionByName, parts)


# --- schema validation ----------------------------------------------------


def run_raw_schema_validation(spark: SparkSession, root: str) -> DataFrame:
    return validate_schema(spark, {t: raw(spark, root, t).schema for t in RAW_TABLES})


# --- quarantine -----------------------------------------------------------


def quarantine_reason(sensor: DataFrame, machines: DataFrame) -> DataFrame:
    """Raw readings with `reason`: the first failed check, or null if all pass."""
    known = machines.select("machine_id").distinct().withColumn("_known", F.lit(True))
    checked = sensor.join(known, "machine_id", "left")
    reason = (
        F.when(F.col("reading_id").isNull(), F.lit("missing_id"))
        .when(parse_mixed("timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col("_known").isNull(), F.lit("unknown_machine"))
        .when(
            F.col("temperature").isNull() & F.col("vibration").isNull() & F.col("pressure").isNull(),
            F.lit("no_measure"),
        )
    )
    return checked.select(*sensor.columns, reason.alias("reason"))


def route_quarantine(
    sensor: DataFrame, machines: DataFrame, out_root: str
) -> tuple[DataFrame, DataFrame]:
    """Write failing readings (with reason) and passing readings to two tables."""
    checked = quarantine_reason(sensor, machines)
    bad = persist(checked.where(F.col("reason").isNotNull()), report_path(out_root, "quarantine", "sensor"))
    good = persist(
        checked.where(F.col("reason").isNull()).drop("reason"), report_path(out_root, "silver", "sensor_checked")
    )
    return bad, good


def run_sensor_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = output_root(spark, out_root, "quarantine")
    bad, _good = route_quarantine(raw(spark, root, "sensor_readings"), raw(spark, root, "machines"), out)
    return bad


# --- orphans and conflicts -------------------------------------------------


def orphan_facts(facts: dict[str, DataFrame], machines: DataFrame) -> DataFrame:
    """Fact rows whose machine_id matches no machine, per (table, id)."""
    per_id = reduce(
        DataFrame.unionByName,
        [
            df.groupBy("machine_id").agg(F.count(F.lit(1)).alias("row_count")).withColumn(
                "table_name", F.lit(name)
            )
            for name, df in facts.items()
        ],
    )
    ids = machines.select("machine_id").distinct()
    orphans = per_id.join(ids, "machine_id", "left_anti")
    repair = ids.select(F.col("machine_id").alias("_fixed"), F.lit(True).alias("_hit"))
    out = orphans.join(repair, strip_upper("machine_id") == F.col("_fixed"), "left")
    return out.select(
        "table_name",
        "machine_id",
        "row_count",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("repairable"),
    )


def run_orphan_fact_report(spark: SparkSession, root: str) -> DataFrame:
    return orphan_facts({t: raw(spark, root, t) for t in FACT_TABLES}, raw(spark, root, "machines"))


def _versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: rows and distinct complete rows (nulls equal, NaN equals NaN)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    per_version = df.groupBy(*keys, row.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return per_version.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions")
    )


def duplicate_conflicts(df: DataFrame, table_name: str, key: str) -> DataFrame:
    v = _versions(df.where(F.col(key).isNotNull()), [key]).where(F.col("copies") > 1)
    return v.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("bigint").alias("key_value"),
        "copies",
        "versions",
        (F.col("versions") > 1).alias("conflicting"),
    )


def run_duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_conflicts(raw(spark, root, "sensor_readings"), "sensor_readings", "reading_id").unionByName(
        duplicate_conflicts(raw(spark, root, "maintenance_logs"), "maintenance_logs", "log_id")
    )


def machine_dimension_conflicts(machines: DataFrame) -> DataFrame:
    """Machines registered more than once; plant values per machine are few."""
    v = _versions(machines, ["machine_id"]).where(F.col("copies") > 1)
    plants = machines.groupBy("machine_id").agg(
        F.sort_array(F.collect_set("plant_location")).alias("plant_locations")
    )
    return v.join(plants, "machine_id", "left").select("machine_id", "copies", "versions", "plant_locations")


def run_machine_dimension_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return machine_dimension_conflicts(raw(spark, root, "machines"))


# --- reconciliation and profiles -----------------------------------------


def _fill_count(df: DataFrame, columns) -> Column:
    expr = F.lit(0)
    for c in columns:
        expr = expr + F.count_if(F.col(c).isNull())
    return expr.cast("bigint")


def reconcile(raw_tables: dict[str, DataFrame], kept: dict[str, DataFrame]) -> DataFrame:
    """Raw rows, kept rows, removed rows and filled nulls per cleaned table.

    Each side is one global aggregate; the sides are stacked and summed per
    table, so no join is needed.
    """
    parts = []
    for name in raw_tables:
        fills = FILL_DEFAULTS.get(name, {})
        parts.append(
            raw_tables[name].agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("raw_rows"),
                F.lit(0).cast("bigint").alias("clean_rows"),
                F.lit(0).cast("bigint").alias("values_filled"),
            )
        )
        parts.append(
            kept[name].agg(
                F.lit(name).alias("table_name"),
                F.lit(0).cast("bigint").alias("raw_rows"),
                F.count(F.lit(1)).alias("clean_rows"),
                _fill_count(kept[name], fills).alias("values_filled"),
            )
        )
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.groupBy("table_name").agg(
        F.sum("raw_rows").cast("bigint").alias("raw_rows"),
        F.sum("clean_rows").cast("bigint").alias("clean_rows"),
        (F.sum("raw_rows") - F.sum("clean_rows")).cast("bigint").alias("rows_removed"),
        F.sum("values_filled").cast("bigint").alias("values_filled"),
    )


def run_layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    names = {src: name for src, (name, _) in BRONZE_TABLES.items()}
    raws = {names[t]: raw(spark, root, t, arrival=t in ("sensor_readings", "maintenance_logs")) for t in RAW_TABLES}
    kept = dict(raws)
    kept["sensor"] = dedup_sensor(raws["sensor"])
    kept["maintenance"] = dedup_maintenance(raws["maintenance"])
    return reconcile(raws, kept)


def timestamp_format_profile(columns: dict[str, DataFrame]) -> DataFrame:
    """Per (table, label): rows whose time text fits each format, is null or fails."""
    parts = [df.select(F.lit(name).alias("table_name"), format_label(df.columns[0]).alias("format_label"))
             for name, df in columns.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "format_label").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def run_timestamp_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return timestamp_format_profile(
        {
            "sensor_readings": raw(spark, root, "sensor_readings").select("timestamp"),
            "maintenance_logs": raw(spark, root, "maintenance_logs").select("maintenance_date"),
        }
    )


def issue_type_profile(maintenance: DataFrame) -> DataFrame:
    return maintenance.groupBy(normalize_key("issue_type").alias("issue_key")).agg(
        F.count(F.lit(1)).alias("events"),
        (F.count_distinct("issue_type") + F.max(F.col("issue_type").isNull().cast("int"))).cast("bigint").alias(
            "raw_variants"
        ),
    )


def run_issue_type_profile(spark: SparkSession, root: str) -> DataFrame:
    return issue_type_profile(dedup_maintenance(raw(spark, root, "maintenance_logs", arrival=True)))


SENTINEL = -999.0


def value_profile(df: DataFrame, measures) -> DataFrame:
    """Counts of values, NaN and sentinels, and statistics of the valid values."""
    aggs = []
    for i, m in enumerate(measures):
        v = F.col(m).cast("double")
        valid = F.when(v.isNotNull() & ~F.isnan(v) & (v != F.lit(SENTINEL)), v)
        aggs += [
            F.count(v).alias(f"nn{i}"),
            F.count_if(F.isnan(v)).alias(f"nan{i}"),
            F.count_if(v == F.lit(SENTINEL)).alias(f"sen{i}"),
            F.min(valid).alias(f"min{i}"),
            F.max(valid).alias(f"max{i}"),
            F.avg(valid).alias(f"avg{i}"),
            F.stddev_samp(valid).alias(f"sd{i}"),
        ]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{m}', nn{i}, nan{i}, sen{i}, min{i}, max{i}, avg{i}, sd{i}" for i, m in enumerate(measures)
    )
    return wide.selectExpr(
        f"stack({len(measures)}, {rows}) AS (measure, non_null, nan_count, sentinel_count, "
        "min_value, max_value, mean_value, stddev_value)"
    ).select(
        "measure",
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("nan_count").cast("bigint").alias("nan_count"),
        F.col("sentinel_count").cast("bigint").alias("sentinel_count"),
        "min_value",
        "max_value",
        "mean_value",
        "stddev_value",
    )


def run_sensor_value_profile(spark: SparkSession, root: str) -> DataFrame:
    sensor = dedup_sensor(raw(spark, root, "sensor_readings", arrival=True))
    return value_profile(sensor, ["temperature", "vibration", "pressure", "rpm"])


# Independent DuckDB statements of each result over the raw tables, used by the tests.


def _null_profile_sql() -> str:
    parts = []
    for t, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                f"CAST(count_if({f.name} IS NULL) AS BIGINT) AS null_count, count(*) AS row_count, "
                f"count_if({f.name} IS NULL) / count(*) AS null_fraction FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def _uniq_sql(table: str, key: str, stage: str, src: str) -> str:
    return (
        f"SELECT '{table}', '{key}', '{stage}', count(*), (SELECT count(*) FROM (SELECT DISTINCT {key} FROM ({src}))), "
        f"count(*) = (SELECT count(*) FROM (SELECT DISTINCT {key} FROM ({src}))) FROM ({src})"
    )


KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    [
        _uniq_sql("machines", "machine_id", "raw", "SELECT * FROM machines"),
        _uniq_sql("sensor_readings", "reading_id", "raw", "SELECT * FROM sensor_readings"),
        _uniq_sql("sensor_readings", "reading_id", "clean", first_per_key_sql("sensor_readings", "reading_id")),
        _uniq_sql("maintenance_logs", "log_id", "raw", "SELECT * FROM maintenance_logs"),
        _uniq_sql("maintenance_logs", "log_id", "clean", first_per_key_sql("maintenance_logs", "log_id")),
        _uniq_sql("production_output", "record_id", "raw", "SELECT * FROM production_output"),
    ]
)

ORPHAN_FACT_REPORT_SQL = """
WITH f AS (SELECT 'sensor_readings' AS t, machine_id FROM sensor_readings
           UNION ALL SELECT 'maintenance_logs', machine_id FROM maintenance_logs
           UNION ALL SELECT 'production_output', machine_id FROM production_output),
o AS (SELECT t, machine_id, count(*) AS n FROM f WHERE machine_id NOT IN (SELECT machine_id FROM machines)
      GROUP BY t, machine_id)
SELECT t, machine_id, n,
       upper(regexp_replace(machine_id, '^\\s+|\\s+$', '', 'g')) IN (SELECT machine_id FROM machines) AS repairable
FROM o
"""


def _conflicts_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}', {key}, sum(n)::BIGINT, count(*), count(*) > 1 FROM
  (SELECT *, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL)
GROUP BY {key} HAVING sum(n) > 1"""


DUPLICATE_CONFLICTS_SQL = (
    _conflicts_sql("sensor_readings", "reading_id") + "\nUNION ALL\n" + _conflicts_sql("maintenance_logs", "log_id")
)

MACHINE_DIMENSION_CONFLICTS_SQL = """
SELECT machine_id, sum(n)::BIGINT AS copies, count(*) AS versions,
       (SELECT list_sort(list(DISTINCT m2.plant_location)) FROM machines m2 WHERE m2.machine_id = v.machine_id)
FROM (SELECT *, count(*) AS n FROM machines GROUP BY ALL) v
GROUP BY machine_id HAVING sum(n) > 1
"""

LAYER_RECONCILIATION_SQL = f"""
SELECT 'machines', (SELECT count(*) FROM machines), (SELECT count(*) FROM machines), 0,
       (SELECT count_if(manufacturer IS NULL) FROM machines)
UNION ALL SELECT 'sensor', (SELECT count(*) FROM sensor_readings),
       (SELECT count(*) FROM ({first_per_key_sql('sensor_readings', 'reading_id')})),
       (SELECT count(*) FROM sensor_readings) - (SELECT count(*) FROM ({first_per_key_sql('sensor_readings', 'reading_id')})), 0
UNION ALL SELECT 'maintenance', (SELECT count(*) FROM maintenance_logs),
       (SELECT count(*) FROM ({first_per_key_sql('maintenance_logs', 'log_id')})),
       (SELECT count(*) FROM maintenance_logs) - (SELECT count(*) FROM ({first_per_key_sql('maintenance_logs', 'log_id')})),
       (SELECT count_if(downtime_hours IS NULL) FROM ({first_per_key_sql('maintenance_logs', 'log_id')}))
UNION ALL SELECT 'production', (SELECT count(*) FROM production_output), (SELECT count(*) FROM production_output), 0,
       (SELECT count_if(units_produced IS NULL) + count_if(defect_count IS NULL) FROM production_output)
"""


def _label_sql(col: str) -> str:
    from millwright.functions.duck import _LAYOUTS
    from millwright.functions.timeparse import TIME_FORMATS

    arms = " ".join(
        f"WHEN regexp_full_match({col}, '{rx}') AND try_strptime({col}, '{fmt}') IS NOT NULL THEN '{label}'"
        for (rx, fmt), label in zip(_LAYOUTS, TIME_FORMATS)
    ).replace("'yyyy-MM-dd'T'HH:mm:ss'", "'yyyy-MM-dd''T''HH:mm:ss'")
    return f"CASE WHEN {col} IS NULL THEN 'null' {arms} ELSE 'unparseable' END"


TIMESTAMP_FORMAT_PROFILE_SQL = f"""
SELECT 'sensor_readings', {_label_sql('timestamp')} AS l, count(*) FROM sensor_readings GROUP BY l
UNION ALL
SELECT 'maintenance_logs', {_label_sql('maintenance_date')} AS l, count(*) FROM maintenance_logs GROUP BY l
"""

ISSUE_TYPE_PROFILE_SQL = f"""
SELECT lower(regexp_replace(issue_type, '^\\s+|\\s+$', '', 'g')) AS k, count(*),
       count(DISTINCT issue_type) + max(CASE WHEN issue_type IS NULL THEN 1 ELSE 0 END)
FROM ({first_per_key_sql('maintenance_logs', 'log_id')}) GROUP BY k
"""


def _value_profile_sql() -> str:
    src = first_per_key_sql("sensor_readings", "reading_id")
    parts = []
    for m in ("temperature", "vibration", "pressure", "rpm"):
        v = f"CAST({m} AS DOUBLE)"
        ok = f"CASE WHEN NOT isnan({v}) AND {v} <> -999.0 THEN {v} END"
        parts.append(
            f"SELECT '{m}', count({v}), count_if(isnan({v})), count_if({v} = -999.0), min({ok}), max({ok}), "
            f"avg({ok}), stddev_samp({ok}) FROM ({src})"
        )
    return "\nUNION ALL\n".join(parts)


SENSOR_VALUE_PROFILE_SQL = _value_profile_sql()

SENSOR_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT s.*, CASE WHEN reading_id IS NULL THEN 'missing_id'
                   WHEN {parse_sql('timestamp')} IS NULL THEN 'bad_timestamp'
                   WHEN machine_id NOT IN (SELECT machine_id FROM machines) THEN 'unknown_machine'
                   WHEN temperature IS NULL AND vibration IS NULL AND pressure IS NULL THEN 'no_measure' END AS reason
  FROM sensor_readings s) WHERE reason IS NOT NULL
"""
