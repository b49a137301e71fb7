"""Reliability reports: survival after repairs, services due, effectiveness and what repairs cost.

Facts are reduced per machine, day or month before they are joined, so a machine that sends a
third of all rows does not overload a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.duck import BREACH_SQL
from millwright.functions.limits import any_breach
from millwright.functions.text import normalize_key
from millwright.plans.common import raw
from millwright.plans.gold import DAILY_PRODUCTION_SQL, daily_production
from millwright.plans.maintenance import PREVENTIVE, events, timed_events
from millwright.plans.models import first_machine_type
from millwright.plans.sensor import readings, timed
from millwright.plans.silver import SILVER_MAINTENANCE_SQL, SILVER_SENSOR_SQL, clean_production

_DAY_MICROS = 86_400_000_000


def spell_lengths(machines: DataFrame, maintenance: DataFrame) -> DataFrame:
    """How many spells between corrective events ended after so many days, per machine type.

    A spell runs from one day with corrective events to the machine's next. The last one is still
    open on the latest day on record, so it ends there without a failure. `machines` carries its
    stored position `_arrival`. Returns machine_type, days, ended and failures.
    """
    timed_ = timed_events(maintenance).select("machine_id", F.to_date("event_time").alias("day"), normalize_key("issue_type").alias("issue"))
    end = timed_.agg(F.max("day")).first()[0]
    repairs = timed_.where(F.col("issue") != PREVENTIVE).select("machine_id", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("machine_id").orderBy("day"))
    spells = repairs.withColumn("next", following).select(
        "machine_id", F.date_diff(F.coalesce("next", F.lit(end).cast("date")), "day").alias("days"), F.col("next").isNotNull().alias("failed")
    )
    return (
        spells.join(first_machine_type(machines), "machine_id", "left")
        .groupBy("machine_type", "days")
        .agg(F.count("*").alias("ended"), F.count_if("failed").alias("failures"))
    )


def repair_survival_curves(machines: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Share of machines per type still free of a corrective event so many days after the last one.

    The product-limit estimate: an open spell counts as at risk up to its length but never as a
    failure.
    """
    lengths = spell_lengths(machines, maintenance)
    # One row per type and length from here on.
    longer = Window.partitionBy("machine_type").orderBy(F.desc("days"))
    up_to = Window.partitionBy("machine_type").orderBy("days")
    rows = lengths.withColumn("at_risk", F.sum("ended").over(longer)).where("failures > 0")
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(up_to)
    return rows.select("machine_type", "days", "at_risk", "failures", survival.alias("survival"))


def run_repair_survival_curves(spark: SparkSession, root: str) -> DataFrame:
    return repair_survival_curves(raw(spark, root, "machines", arrival=True), events(spark, root))


def weibull_fit(days: np.ndarray, ended: np.ndarray, failures: np.ndarray) -> tuple[float, float] | None:
    """Most likely shape and scale of a Weibull distribution, given how many spells had each length.

    Spells that ended without failure outlasted their length. Without a failure before the greatest
    length no most likely value exists.
    """
    longest = days.max()
    if not failures[days < longest].sum():
        return None
    part = days / longest
    logs, failed = np.log(part), failures.sum()
    mean_log = (failures * logs).sum() / failed

    def slope(shape: float) -> float:
        """Falls through 0 at the most likely shape."""
        weight = ended * part**shape
        return 1 / shape + mean_log - (weight * logs).sum() / weight.sum()

    low = high = 1.0
    while slope(low) < 0:
        low /= 2
    while slope(high) > 0:
        high *= 2
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return low, longest * ((ended * part**low).sum() / failed) ** (1 / low)


def failure_wearout(machines: DataFrame, maintenance: DataFrame) -> DataFrame:
    """How the risk of a failure changes with the time since the last repair, per machine type.

    A shape above 1 means that risk grows, so that preventive replacement can pay; median_days is
    the time by which half of the spells fail. Spells of length 0 are left out. A fit reads one row
    per length in days, however many machines a type has.
    """

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        days, ended, failures = (lengths[c].to_numpy(float) for c in ("days", "ended", "failures"))
        found = weibull_fit(days, ended, failures)
        shape, scale = found or (None, None)
        row = (lengths["machine_type"].iloc[0], int(ended.sum()), int(failures.sum()), shape, scale)
        return pd.DataFrame([(*row, scale * np.log(2) ** (1 / shape) if found else None)])

    schema = "machine_type string, spells long, failures long, shape double, scale double, median_days double"
    return spell_lengths(machines, maintenance).where("days > 0").groupBy("machine_type").applyInPandas(fit, schema)


def run_failure_wearout_fit(spark: SparkSession, root: str) -> DataFrame:
    return failure_wearout(raw(spark, root, "machines", arrival=True), events(spark, root))


def service_due_report(machines: DataFrame, sensor: DataFrame, maintenance: DataFrame, production: DataFrame) -> DataFrame:
    """Time, output and warnings since each machine's last maintenance, against its usual interval."""
    first, last, n = F.min("event_time"), F.max("event_time"), F.count("*")
    served = timed_events(maintenance).groupBy("machine_id").agg(
        last.alias("last"),
        F.when(n > 1, (F.unix_micros(last) - F.unix_micros(first)) / (n - 1) / _DAY_MICROS).alias("usual_interval_days"),
    )
    since = F.col("last").isNull() | (F.col("ts") > F.col("last"))
    warned = timed(sensor).join(served.select("machine_id", "last"), "machine_id", "left")
    warned = warned.groupBy("machine_id").agg(F.count_if(any_breach() & since).alias("anomalies_since"), F.max("ts").alias("read"))
    after = F.col("last").isNull() | (F.col("date") > F.to_date("last"))
    made = clean_production(production).join(served.select("machine_id", "last"), "machine_id", "left")
    made = made.groupBy("machine_id").agg(F.sum(F.when(after, F.col("units_produced"))).alias("units_since"))
    # The report time is a single value; the latest times per machine are all it reads.
    now = warned.select(F.col("read").alias("t")).union(served.select("last")).agg(F.max("t").alias("now"))
    report = machines.select("machine_id").distinct()
    for part in (served, made, warned.drop("read")):
        report = report.join(part, "machine_id", "left")
    days = (F.unix_micros("now") - F.unix_micros("last")) / _DAY_MICROS
    return report.crossJoin(F.broadcast(now)).select(
        "machine_id",
        F.col("last").alias("last_maintenance_date"),
        days.alias("days_since_maintenance"),
        "usual_interval_days",
        F.try_divide(days, "usual_interval_days").alias("due_ratio"),
        F.coalesce("units_since", F.lit(0)).cast("bigint").alias("units_since"),
        F.coalesce("anomalies_since", F.lit(0)).alias("anomalies_since"),
    )


def run_service_due_report(spark: SparkSession, root: str) -> DataFrame:
    return service_due_report(
        raw(spark, root, "machines"), readings(spark, root), events(spark, root), raw(spark, root, "production_output")
    )


def equipment_effectiveness(maintenance: DataFrame, production: DataFrame) -> DataFrame:
    """Monthly availability, performance and quality of each machine, and their product."""
    keys = ["machine_id", "month"]
    made = daily_production(production).groupBy("machine_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("production_days"),
        F.sum("units_produced").alias("units"),
        F.sum("defect_count").alias("defects"),
        F.max("units_produced").alias("best"),
    )
    stopped = timed_events(maintenance).groupBy("machine_id", F.trunc("event_time", "month").alias("month")).agg(
        F.sum(F.coalesce(F.col("downtime_hours").cast("double"), F.lit(0.0))).alias("downtime_hours")
    )
    best = F.max("best").over(Window.partitionBy("machine_id"))
    return (
        made.withColumn("best", best)
        .join(stopped, keys, "left")
        .withColumn("downtime_hours", F.coalesce("downtime_hours", F.lit(0.0)))
        .withColumns(
            {
                "availability": 1 - F.col("downtime_hours") / (F.day(F.last_day("month")) * 24),
                "performance": F.try_divide("units", F.col("production_days") * F.col("best")),
                "quality": F.try_divide(F.col("units") - F.col("defects"), "units"),
            }
        )
        .withColumn("effectiveness", F.col("availability") * F.col("performance") * F.col("quality"))
        .drop("best")
    )


def run_equipment_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return equipment_effectiveness(events(spark, root), raw(spark, root, "production_output"))


def maintenance_production_loss(maintenance: DataFrame, production: DataFrame) -> DataFrame:
    """Units lost on days with maintenance, per issue category.

    A machine's normal output is its mean on days without any event. A day with several
    categories counts fully for each.
    """
    stops = timed_events(maintenance).select(
        "machine_id", F.to_date("event_time").alias("date"), normalize_key("issue_type").alias("issue_key")
    )
    stops = stops.distinct()
    daily = daily_production(production).select("machine_id", "date", "units_produced")
    normal = daily.join(stops, ["machine_id", "date"], "left_anti").groupBy("machine_id").agg(F.avg("units_produced").alias("normal"))
    lost = F.col("expected_units") - F.col("actual_units")
    return (
        daily.join(stops, ["machine_id", "date"])
        .join(normal, "machine_id")
        .groupBy("issue_key")
        .agg(F.count("*").alias("event_days"), F.sum("units_produced").alias("actual_units"), F.sum("normal").alias("expected_units"))
        .withColumns({"lost_units": lost, "lost_per_day": lost / F.col("event_days")})
    )


def run_maintenance_production_loss(spark: SparkSession, root: str) -> DataFrame:
    return maintenance_production_loss(events(spark, root), raw(spark, root, "production_output"))


# Independent DuckDB statements of each result over the raw tables, used by the tests.

_EVENTS_SQL = f"""SELECT *, maintenance_date AS et, CAST(maintenance_date AS DATE) AS day, lower(trim(issue_type)) AS k
FROM ({SILVER_MAINTENANCE_SQL}) WHERE maintenance_date IS NOT NULL"""

REPAIR_SURVIVAL_CURVES_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
r AS (SELECT DISTINCT machine_id, day FROM e WHERE k <> 'preventive service'),
s AS (SELECT machine_id, day, lead(day) OVER (PARTITION BY machine_id ORDER BY day) AS nxt FROM r),
m AS (SELECT machine_id, first(machine_type ORDER BY pos) AS machine_type
      FROM (SELECT *, row_number() OVER () AS pos FROM machines) GROUP BY machine_id),
l AS (SELECT machine_type, coalesce(nxt, (SELECT max(day) FROM e)) - day AS days, nxt IS NOT NULL AS failed
      FROM s LEFT JOIN m USING (machine_id)),
t AS (SELECT machine_type, days, (SELECT count(*) FROM l b WHERE b.machine_type IS NOT DISTINCT FROM a.machine_type
                                  AND b.days >= a.days) AS at_risk, count_if(failed) AS failures
      FROM l a GROUP BY machine_type, days HAVING count_if(failed) > 0)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY machine_type ORDER BY days) FROM t
"""

SERVICE_DUE_REPORT_SQL = f"""
WITH e AS ({_EVENTS_SQL}), s AS (SELECT * FROM ({SILVER_SENSOR_SQL}) WHERE timestamp IS NOT NULL),
l AS (SELECT machine_id, max(et) AS last, CASE WHEN count(*) > 1
        THEN (epoch_us(max(et)) - epoch_us(min(et))) / 86400000000.0 / (count(*) - 1) END AS usual FROM e GROUP BY machine_id),
n AS (SELECT greatest((SELECT max(et) FROM e), (SELECT max(timestamp) FROM s)) AS now)
SELECT m.machine_id, last, (epoch_us(now) - epoch_us(last)) / 86400000000.0 AS since, usual,
       CASE WHEN usual <> 0 THEN since / usual END,
       (SELECT coalesce(sum(units_produced), 0)::BIGINT FROM production_output p
        WHERE p.machine_id = m.machine_id AND (last IS NULL OR p.date > CAST(last AS DATE))),
       (SELECT count(*) FROM s WHERE s.machine_id = m.machine_id AND (last IS NULL OR s.timestamp > last) AND {BREACH_SQL})
FROM (SELECT DISTINCT machine_id FROM machines) m LEFT JOIN l USING (machine_id), n
"""

EQUIPMENT_EFFECTIVENESS_SQL = f"""
WITH p AS ({DAILY_PRODUCTION_SQL}), b AS (SELECT machine_id, max(units_produced) AS best FROM p GROUP BY machine_id),
e AS (SELECT machine_id, CAST(date_trunc('month', et) AS DATE) AS month, sum(downtime_hours) AS h FROM ({_EVENTS_SQL}) GROUP BY ALL),
g AS (SELECT machine_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n, sum(units_produced)::BIGINT AS u,
             sum(defect_count)::BIGINT AS d FROM p GROUP BY ALL)
SELECT machine_id, month, n, u, d, coalesce(h, 0.0) AS hours, 1 - hours / (day(last_day(month)) * 24) AS a,
       CASE WHEN best <> 0 THEN u / (n * best) END AS f, CASE WHEN u <> 0 THEN (u - d) / u END AS q, a * f * q
FROM g JOIN b USING (machine_id) LEFT JOIN e USING (machine_id, month)
"""

MAINTENANCE_PRODUCTION_LOSS_SQL = f"""
WITH p AS ({DAILY_PRODUCTION_SQL}), e AS (SELECT DISTINCT machine_id, day, k FROM ({_EVENTS_SQL})),
n AS (SELECT machine_id, avg(units_produced) AS normal FROM p
      WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.machine_id = p.machine_id AND e.day = p.date) GROUP BY machine_id)
SELECT k, count(*), sum(units_produced)::BIGINT AS actual, sum(normal) AS expected, expected - actual, (expected - actual) / count(*)
FROM p JOIN e ON e.machine_id = p.machine_id AND e.day = p.date JOIN n ON n.machine_id = p.machine_id GROUP BY k
"""
