"""Training table for predictive maintenance: one row per machine and day with readings.

Readings, output and events are first reduced to one row per machine and day and then looked at
together, so the trailing weeks need one shuffle of small rows and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.duck import BREACH_SQL
from millwright.functions.limits import any_breach
from millwright.functions.text import normalize_key
from millwright.plans.common import output_root, persist, raw, report_path
from millwright.plans.gold import DAILY_PRODUCTION_SQL, daily_production
from millwright.plans.maintenance import PREVENTIVE, events, timed_events
from millwright.plans.sensor import MEASURES3, readings, timed
from millwright.plans.silver import SILVER_MAINTENANCE_SQL, SILVER_SENSOR_SQL

DAYS = 7  # length of the trailing history and of the time in which a failure counts


def predictive_features(sensor: DataFrame, maintenance: DataFrame, production: DataFrame) -> DataFrame:
    """A week of sensor, output and service history per machine-day, and whether a failure follows.

    Everything but the label looks back only, so a row can be rebuilt later from the facts known on
    its day. The label is null while less than a week of events has been seen after the day.
    """
    measured = {}
    for m in MEASURES3:
        value = F.col(m).cast("double")
        valid = F.when(~F.isnan(value), value)
        measured |= {f"{m}_sum": F.sum(valid), f"{m}_n": F.count(valid)}
    read = timed(sensor).groupBy("machine_id", F.to_date("ts").alias("day")).agg(
        F.count_if(any_breach()).alias("breaches"), *[v.alias(k) for k, v in measured.items()]
    )
    made = daily_production(production).select("machine_id", F.col("date").alias("day"), F.col("units_produced").alias("units"))
    failure = normalize_key("issue_type") != PREVENTIVE
    served = timed_events(maintenance).groupBy("machine_id", F.to_date("event_time").alias("day")).agg(
        F.coalesce(F.bool_or(failure), F.lit(False)).alias("failed")
    )
    last_event = served.agg(F.max("day").alias("last_event"))
    facts = read.unionByName(made, allowMissingColumns=True).unionByName(served, allowMissingColumns=True)
    facts = facts.withColumn("n", F.unix_date("day"))

    own = Window.partitionBy("machine_id").orderBy("n")
    week, before, ahead = own.rangeBetween(1 - DAYS, 0), own.rangeBetween(Window.unboundedPreceding, 0), own.rangeBetween(1, DAYS)
    means = {f"{m}_7d": F.try_divide(F.sum(f"{m}_sum").over(week), F.sum(f"{m}_n").over(week)) for m in MEASURES3}
    service_day = F.when(F.col("failed").isNotNull(), F.col("n"))
    rows = facts.withColumns(
        means
        | {
            "breaches_7d": F.sum("breaches").over(week),
            "units_7d": F.coalesce(F.sum("units").over(week), F.lit(0)),
            "days_since_maintenance": F.col("n") - F.max(service_day).over(before),
            "fails": F.coalesce(F.max("failed").over(ahead), F.lit(False)).cast("int"),
        }
    )
    known = F.date_diff("last_event", "day") >= DAYS
    # Only the days with readings; the latest event day is a single value.
    return rows.where("breaches is not null").crossJoin(F.broadcast(last_event)).select(
        "machine_id", "day", *means, "breaches_7d", "units_7d", "days_since_maintenance", F.when(known, F.col("fails")).alias("label")
    )


def run_predictive_feature_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the training table and return it as stored."""
    table = predictive_features(readings(spark, root), events(spark, root), raw(spark, root, "production_output"))
    return persist(table, report_path(output_root(spark, out_root, "features"), "features", "predictive_maintenance"))


# Independent DuckDB statement over the raw tables, used by the tests.
PREDICTIVE_FEATURE_TABLE_SQL = f"""
WITH s AS (SELECT *, CAST(timestamp AS DATE) AS day FROM ({SILVER_SENSOR_SQL}) WHERE timestamp IS NOT NULL),
e AS (SELECT machine_id, CAST(maintenance_date AS DATE) AS ed, lower(trim(issue_type)) AS k
      FROM ({SILVER_MAINTENANCE_SQL}) WHERE maintenance_date IS NOT NULL),
p AS ({DAILY_PRODUCTION_SQL}),
d AS (SELECT DISTINCT machine_id, day FROM s),
w AS (SELECT d.machine_id, d.day, avg(temperature) FILTER (NOT isnan(temperature)) AS t,
             avg(vibration) FILTER (NOT isnan(vibration)) AS v, avg(pressure) FILTER (NOT isnan(pressure)) AS r,
             count(*) FILTER ({BREACH_SQL}) AS b
      FROM d JOIN s ON s.machine_id = d.machine_id AND s.day BETWEEN d.day - 6 AND d.day GROUP BY ALL),
u AS (SELECT d.machine_id, d.day, sum(units_produced)::BIGINT AS units
      FROM d JOIN p ON p.machine_id = d.machine_id AND p.date BETWEEN d.day - 6 AND d.day GROUP BY ALL),
m AS (SELECT d.machine_id, d.day, max(ed) FILTER (ed <= day) AS last,
             count(*) FILTER (k <> 'preventive service' AND ed BETWEEN day + 1 AND day + 7) AS fails
      FROM d JOIN e ON e.machine_id = d.machine_id GROUP BY ALL)
SELECT machine_id, day, t, v, r, b, coalesce(units, 0), day - last,
       CASE WHEN (SELECT max(ed) FROM e) - day >= 7 THEN CASE WHEN fails > 0 THEN 1 ELSE 0 END END
FROM w LEFT JOIN u USING (machine_id, day) LEFT JOIN m USING (machine_id, day)
"""
