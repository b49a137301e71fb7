"""How late readings arrive, and what a stream loses that waits only so long for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.duck import parse_sql
from millwright.operators.clean import dedup_keep_first
from millwright.plans.common import raw
from millwright.plans.sensor import timed
from millwright.sources.tables import ARRIVAL

DELAY_HOURS = (0, 1, 3, 6, 12, 24, 48, 96, 168)
RUN_ROWS = 1_000_000
_HOUR_MICROS = 3_600_000_000


def with_lateness(rows: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """Add `late`, the microseconds by which `ts` lies behind the latest `ts` that arrived before.

    The arrival order is cut into runs of up to `run_rows` neighbouring rows. The latest time before
    each run comes from a table with one row per run, so no task sorts the whole history.
    """
    at = F.col(ARRIVAL)
    run = F.struct(at.dropFields("row").alias("file"), F.floor(at["row"] / run_rows).alias("piece"))
    rows = rows.withColumns({"_run": run, "_micros": F.unix_micros("ts")})
    so_far = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("_run").agg(F.max("_micros").alias("_latest"))
    runs = runs.select("_run", F.max("_latest").over(so_far).alias("_before"))
    within = Window.partitionBy("_run").orderBy(at["row"]).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("_before", F.max("_micros").over(within))
    late = F.greatest(F.lit(0), F.coalesce(latest - F.col("_micros"), F.lit(0)))
    return rows.join(runs, "_run").withColumn("late", late).drop("_run", "_micros", "_before")


def allowed_lateness(sensor: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """Readings and hourly averages lost for each time that a stream waits for late readings.

    `sensor` carries its stored position `_arrival`. All delays are counted in one pass.
    """
    late = with_lateness(timed(sensor).select("machine_id", "ts", ARRIVAL), run_rows)
    lost = [F.count_if(F.col("late") > hours * _HOUR_MICROS).alias(f"lost_{hours}") for hours in DELAY_HOURS]
    hourly = late.groupBy("machine_id", F.date_trunc("hour", "ts").alias("hour")).agg(F.count("*").alias("readings"), *lost)
    delays = [
        F.struct(
            F.lit(hours).alias("delay_hours"),
            F.coalesce(F.sum(f"lost_{hours}"), F.lit(0)).alias("late_readings"),
            F.try_divide(F.sum(f"lost_{hours}"), F.sum("readings")).alias("late_share"),
            F.count_if(F.col(f"lost_{hours}") > 0).alias("affected_hours"),
        )
        for hours in DELAY_HOURS
    ]
    return hourly.agg(F.array(*delays).alias("delays")).select(F.inline("delays"))


def run_allowed_lateness_backtest(spark: SparkSession, root: str) -> DataFrame:
    return allowed_lateness(dedup_keep_first(raw(spark, root, "sensor_readings", arrival=True), ["reading_id"]))


# Independent DuckDB statement over the raw table, used by the tests.
ALLOWED_LATENESS_BACKTEST_SQL = f"""
WITH r AS (SELECT machine_id, pos, {parse_sql('timestamp')} AS ts FROM (SELECT *, row_number() OVER () AS pos FROM sensor_readings)
           QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY pos) = 1),
l AS (SELECT machine_id, ts, coalesce(epoch_us(max(ts) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
             - epoch_us(ts), 0) / 3600000000.0 AS late FROM r WHERE ts IS NOT NULL)
SELECT d, count(*) FILTER (late > d), count(*) FILTER (late > d) / count(*),
       count(DISTINCT (machine_id, date_trunc('hour', ts))) FILTER (late > d)
FROM l, (SELECT unnest({list(DELAY_HOURS)}) AS d) GROUP BY d
"""
