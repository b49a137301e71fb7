"""Sensor analytics over deduplicated readings.

All jobs start from the readings that keep the first row per reading_id in
stored order. Jobs on time keep only readings whose time text parses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.duck import BREACH_SQL, first_per_key_sql, parse_sql
from millwright.functions.limits import LIMITS, any_breach, breach, breach_count
from millwright.functions.timeparse import parse_mixed
from millwright.operators.joins import enrich
from millwright.operators.timeseries import (
    nearest_rank_percentiles,
    sessionize,
    time_gaps,
    trailing_window,
)
from millwright.plans.common import raw
from millwright.plans.silver import dedup_sensor

MEASURES3 = ("temperature", "vibration", "pressure")
PERCENTILES = {"p50_temperature": "0.5", "p95_temperature": "0.95", "p99_temperature": "0.99"}


def readings(spark: SparkSession, root: str) -> DataFrame:
    """First stored row per reading_id, raw columns."""
    return dedup_sensor(raw(spark, root, "sensor_readings", arrival=True))


def timed(df: DataFrame) -> DataFrame:
    """Readings with a parsed `ts`; unparsed ones are left out."""
    return df.withColumn("ts", parse_mixed("timestamp")).where(F.col("ts").isNotNull())


def daily_summary(sensor: DataFrame) -> DataFrame:
    return (
        timed(sensor)
        .groupBy("machine_id", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(any_breach()).cast("bigint").alias("anomalies"),
            F.min("temperature").alias("min_temperature"),
            F.avg("temperature").alias("avg_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("vibration").alias("avg_vibration"),
            F.avg("pressure").alias("avg_pressure"),
        )
    )


def run_daily_machine_sensor_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_summary(readings(spark, root))


def hourly_rollup(sensor: DataFrame) -> DataFrame:
    return (
        timed(sensor)
        .groupBy("machine_id", F.date_trunc("hour", "ts").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("temperature").alias("avg_temperature"),
            F.avg("vibration").alias("avg_vibration"),
            F.avg("pressure").alias("avg_pressure"),
            F.avg(F.col("rpm").cast("double")).alias("avg_rpm"),
        )
    )


def run_hourly_sensor_rollup(spark: SparkSession, root: str) -> DataFrame:
    return hourly_rollup(readings(spark, root))


def anomaly_rate(sensor: DataFrame) -> DataFrame:
    agg = sensor.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(any_breach()).cast("bigint").alias("anomalies"),
    )
    return agg.withColumn("anomaly_rate", F.col("anomalies") / F.col("readings"))


def run_machine_anomaly_rate(spark: SparkSession, root: str) -> DataFrame:
    return anomaly_rate(readings(spark, root))


def breach_breakdown(sensor: DataFrame) -> DataFrame:
    agg = sensor.groupBy("machine_id").agg(
        F.count_if(breach("temperature", LIMITS["temperature"])).cast("bigint").alias("temperature_breaches"),
        F.count_if(breach("vibration", LIMITS["vibration"])).cast("bigint").alias("vibration_breaches"),
        F.count_if(breach("pressure", LIMITS["pressure"])).cast("bigint").alias("pressure_breaches"),
        F.count_if(breach_count() >= 2).cast("bigint").alias("multi_breaches"),
        F.count_if(any_breach()).cast("bigint").alias("flagged"),
    )
    return agg.where(F.col("flagged") > 0)


def run_anomaly_breach_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return breach_breakdown(readings(spark, root))


LEVELS = {0: "type_plant", 1: "type", 3: "all"}


def anomaly_rollup(machines: DataFrame, sensor: DataFrame) -> DataFrame:
    """Flagged readings per (type, plant), per type and in total, via ROLLUP."""
    flagged = enrich(sensor.where(any_breach()).select("machine_id"), machines, "machine_id",
                     ["machine_type", "plant_location"])
    rolled = flagged.rollup("machine_type", "plant_location").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("anomalies"),
        F.count_distinct("machine_id").alias("machines"),
    )
    level = F.when(F.col("_gid") == 0, "type_plant").when(F.col("_gid") == 1, "type").otherwise("all")
    return rolled.select(level.alias("level"), "machine_type", "plant_location", "anomalies", "machines")


def run_anomaly_rollup_type_plant(spark: SparkSession, root: str) -> DataFrame:
    return anomaly_rollup(raw(spark, root, "machines"), readings(spark, root))


def top_anomalous(sensor: DataFrame, k: int = 10) -> DataFrame:
    """The k machines with most flagged readings (ties: smaller machine_id).

    `orderBy().limit()` is a distributed top-k: each partition keeps its own
    best k before one small merge.
    """
    per = anomaly_rate(sensor).where(F.col("anomalies") > 0)
    top = per.orderBy(F.col("anomalies").desc(), F.col("machine_id").asc()).limit(k)
    w = Window.orderBy(F.col("anomalies").desc(), F.col("machine_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), "machine_id", "anomalies", "readings"
    )


def run_top_anomalous_machines(spark: SparkSession, root: str) -> DataFrame:
    return top_anomalous(readings(spark, root))


def anomaly_episodes(sensor: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    flagged = timed(sensor).where(any_breach())
    return sessionize(flagged, ["machine_id"], "ts", gap_seconds)


def run_anomaly_episodes(spark: SparkSession, root: str) -> DataFrame:
    return anomaly_episodes(readings(spark, root))


def sensor_gaps(sensor: DataFrame, min_gap_seconds: int = 6 * 3600) -> DataFrame:
    return time_gaps(timed(sensor), ["machine_id"], "ts", min_gap_seconds)


def run_sensor_gaps(spark: SparkSession, root: str) -> DataFrame:
    return sensor_gaps(readings(spark, root))


def rolling_temperature(sensor: DataFrame, seconds: int = 3600) -> DataFrame:
    rows = timed(sensor).select("reading_id", "machine_id", "ts", "temperature")
    out = trailing_window(rows, ["machine_id"], "ts", "temperature", seconds)
    return out.select(
        "reading_id",
        "machine_id",
        F.col("ts").alias("timestamp"),
        "temperature",
        "rolling_count",
        F.col("rolling_avg").alias("rolling_avg_temperature"),
    )


def run_rolling_sensor_average(spark: SparkSession, root: str) -> DataFrame:
    return rolling_temperature(readings(spark, root))


def _valid_temperature(sensor: DataFrame) -> DataFrame:
    return sensor.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))


def zscore_outliers(sensor: DataFrame, z: float = 3.0) -> DataFrame:
    """Readings more than `z` sample deviations from their machine's mean.

    Per-machine statistics are a small aggregate joined back to readings.
    """
    valid = _valid_temperature(sensor)
    stats = valid.groupBy("machine_id").agg(
        F.avg("temperature").alias("machine_mean"), F.stddev_samp("temperature").alias("machine_stddev")
    )
    j = valid.select("reading_id", "machine_id", "temperature").join(stats, "machine_id")
    dev = F.col("temperature") - F.col("machine_mean")
    return j.where((F.col("machine_stddev") > 0) & (F.abs(dev) > F.lit(z) * F.col("machine_stddev"))).select(
        "reading_id",
        "machine_id",
        "temperature",
        "machine_mean",
        "machine_stddev",
        (dev / F.col("machine_stddev")).alias("zscore"),
    )


def run_zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    return zscore_outliers(readings(spark, root))


def exact_percentiles(sensor: DataFrame) -> DataFrame:
    return nearest_rank_percentiles(_valid_temperature(sensor), ["machine_id"], "temperature", PERCENTILES)


def run_exact_sensor_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return exact_percentiles(readings(spark, root))


def approx_percentiles(sensor: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles with a rank error of at most n / `accuracy`.

    `percentile_approx` keeps a bounded-size sketch per machine that merges
    map-side, and always returns values that occur in the data.
    """
    q = F.percentile_approx("temperature", [0.5, 0.95, 0.99], accuracy)
    agg = _valid_temperature(sensor).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "machine_id",
        "n",
        F.col("_q")[0].alias("p50_temperature"),
        F.col("_q")[1].alias("p95_temperature"),
        F.col("_q")[2].alias("p99_temperature"),
    )


def run_approx_sensor_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_percentiles(readings(spark, root))


def approx_distinct_per_month(sensor: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct reading ids per machine and month.

    An HLL sketch per group (about 2 KB at lg_k = 12, relative error about
    1.6%) merges map-side; small sets are held exactly in the sketch's list
    mode, so low counts come back exact.
    """
    t = sensor.withColumn("ts", parse_mixed("timestamp")).where(F.col("ts").isNotNull())
    agg = t.groupBy("machine_id", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.hll_sketch_agg("reading_id", lg_k).alias("_sk")
    )
    return agg.select(
        "machine_id", "month", F.round(F.hll_sketch_estimate("_sk")).cast("bigint").alias("distinct_readings")
    )


def run_approx_distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_per_month(raw(spark, root, "sensor_readings"))


# --- sigma clipping --------------------------------------------------------

_GROUP = ["machine_id", "measure"]


def _of_group(hist: DataFrame, stats: DataFrame) -> DataFrame:
    """Join each group's row of `stats` to its values; hashing the few groups spares a sort of the values."""
    return hist.join(stats.hint("shuffle_hash"), _GROUP)


def _weighted_stats(hist: DataFrame) -> DataFrame:
    """Per group: n, mean and sample deviation of a (value, count) histogram.

    Two passes (mean first, then squared deviations from it) keep the
    deviation accurate; the deviation is null below two values.
    """
    first = hist.groupBy(*_GROUP).agg(
        F.sum("cnt").alias("n"), (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("m")
    )
    second = _of_group(hist, first).groupBy(*_GROUP).agg(
        F.first("n").alias("n"),
        F.first("m").alias("m"),
        F.sum(F.col("cnt") * (F.col("value") - F.col("m")) ** 2).alias("_ss"),
    )
    return second.select(
        *_GROUP, "n", "m", F.when(F.col("n") >= 2, F.sqrt(F.col("_ss") / (F.col("n") - 1))).alias("s")
    )


def _finished(stats: DataFrame, rounds: int) -> DataFrame:
    return stats.select(
        *_GROUP,
        F.col("m").alias("baseline_mean"),
        F.col("s").alias("baseline_stddev"),
        F.col("n").cast("bigint").alias("kept"),
        F.lit(rounds).cast("int").alias("rounds"),
    )


def sigma_clipped(sensor: DataFrame, sigmas: float = 3.0, max_rounds: int = 10) -> DataFrame:
    """Per machine and measure, iterate mean/stddev and drop values beyond `sigmas`.

    Readings are first reduced to a histogram of (machine, measure, value,
    count) with map-side aggregation. Each round is then a few distributed
    aggregates and joins over the histogram of the groups still changing:
    groups that removed nothing, fell below two values or used up their
    rounds leave the loop with their result. The surviving histogram is
    checkpointed every round, which cuts the lineage on the cluster's shared
    checkpoint storage; no group is ever gathered into one task.
    """
    pairs = ", ".join(f"'{m}', {m}" for m in MEASURES3)
    long = sensor.selectExpr("machine_id", f"stack({len(MEASURES3)}, {pairs}) AS (measure, value)")
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    hist = long.groupBy(*_GROUP, "value").agg(F.count(F.lit(1)).alias("cnt")).checkpoint()
    start = hist.groupBy(*_GROUP).agg(F.sum("cnt").alias("start_n"))
    done: list[DataFrame] = []
    cur = hist
    for r in range(1, max_rounds + 1):
        st = _weighted_stats(cur)
        # n2: how many values of each group survive this round's cut.
        cut = _of_group(cur, st.select(*_GROUP, "m", "s")).withColumn(
            "_keep", F.abs(F.col("value") - F.col("m")) <= F.lit(sigmas) * F.col("s")
        )
        kept_n = cut.groupBy(*_GROUP).agg(F.sum(F.when(F.col("_keep"), F.col("cnt")).otherwise(0)).alias("n2"))
        judged = st.join(kept_n, _GROUP, "left").checkpoint()
        done.append(_finished(judged.where(F.col("n") < 2), r - 1))
        done.append(_finished(judged.where((F.col("n") >= 2) & (F.col("n2") == F.col("n"))), r))
        moving = judged.where((F.col("n") >= 2) & (F.col("n2") < F.col("n"))).select(*_GROUP, "m", "s")
        cur = (
            _of_group(cur, moving)
            .where(F.abs(F.col("value") - F.col("m")) <= F.lit(sigmas) * F.col("s"))
            .select(*_GROUP, "value", "cnt")
            .checkpoint()
        )
        if r == max_rounds:
            done.append(_finished(_weighted_stats(cur), r))
        elif cur.isEmpty():
            break
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.join(start, _GROUP).select(
        *_GROUP,
        "baseline_mean",
        "baseline_stddev",
        "kept",
        (F.col("start_n") - F.col("kept")).cast("bigint").alias("removed"),
        "rounds",
    )


def run_sigma_clipped_baselines(spark: SparkSession, root: str) -> DataFrame:
    return sigma_clipped(readings(spark, root))


# Independent DuckDB statements of each result over the raw tables, used by the tests.

_DEDUP = first_per_key_sql("sensor_readings", "reading_id")
_TIMED = f"SELECT *, {parse_sql('timestamp')} AS ts FROM ({_DEDUP})"

DAILY_MACHINE_SENSOR_SUMMARY_SQL = f"""
SELECT machine_id, CAST(ts AS DATE) AS day, count(*), CAST(count_if({BREACH_SQL}) AS BIGINT),
       min(temperature), avg(temperature), max(temperature), avg(vibration), avg(pressure)
FROM ({_TIMED}) WHERE ts IS NOT NULL GROUP BY machine_id, day
"""

HOURLY_SENSOR_ROLLUP_SQL = f"""
SELECT machine_id, date_trunc('hour', ts) AS h, count(*), avg(temperature), avg(vibration), avg(pressure),
       avg(CAST(rpm AS DOUBLE))
FROM ({_TIMED}) WHERE ts IS NOT NULL GROUP BY machine_id, h
"""

MACHINE_ANOMALY_RATE_SQL = f"""
SELECT machine_id, count(*), CAST(count_if({BREACH_SQL}) AS BIGINT), count_if({BREACH_SQL}) / count(*)
FROM ({_DEDUP}) GROUP BY machine_id
"""

ANOMALY_BREACH_BREAKDOWN_SQL = f"""
SELECT machine_id, count_if(coalesce(temperature > 90, false)), count_if(coalesce(vibration > 4.0, false)),
       count_if(coalesce(pressure > 150, false)),
       count_if(CAST(coalesce(temperature > 90, false) AS INT) + CAST(coalesce(vibration > 4.0, false) AS INT)
                + CAST(coalesce(pressure > 150, false) AS INT) >= 2),
       count_if({BREACH_SQL}) AS flagged
FROM ({_DEDUP}) GROUP BY machine_id HAVING count_if({BREACH_SQL}) > 0
"""

ANOMALY_ROLLUP_TYPE_PLANT_SQL = f"""
SELECT CASE GROUPING(m.machine_type, m.plant_location) WHEN 0 THEN 'type_plant' WHEN 1 THEN 'type' ELSE 'all' END,
       m.machine_type, m.plant_location, count(*), count(DISTINCT s.machine_id)
FROM ({_DEDUP}) s LEFT JOIN machines m ON s.machine_id = m.machine_id
WHERE {BREACH_SQL.replace('temperature', 's.temperature').replace('vibration', 's.vibration').replace('pressure', 's.pressure')}
GROUP BY ROLLUP (m.machine_type, m.plant_location)
"""

TOP_ANOMALOUS_MACHINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY a DESC, machine_id) AS INT), machine_id, a, n FROM (
  SELECT machine_id, CAST(count_if({BREACH_SQL}) AS BIGINT) AS a, count(*) AS n FROM ({_DEDUP}) GROUP BY machine_id)
WHERE a > 0 ORDER BY a DESC, machine_id LIMIT 10
"""

ANOMALY_EPISODES_SQL = f"""
WITH f AS (SELECT machine_id, ts, reading_id FROM ({_TIMED}) WHERE ts IS NOT NULL AND {BREACH_SQL}),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
      FROM f WINDOW w AS (PARTITION BY machine_id ORDER BY ts, reading_id)),
e AS (SELECT *, sum(st) OVER (PARTITION BY machine_id ORDER BY ts, reading_id ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT machine_id, min(ts), max(ts), count(*) FROM e GROUP BY machine_id, k
"""

SENSOR_GAPS_SQL = f"""
SELECT machine_id, p, ts, CAST(epoch(ts) - epoch(p) AS BIGINT) FROM (
  SELECT machine_id, ts, lag(ts) OVER (PARTITION BY machine_id ORDER BY ts) AS p
  FROM ({_TIMED}) WHERE ts IS NOT NULL)
WHERE p IS NOT NULL AND epoch(ts) - epoch(p) > 21600
"""

ROLLING_SENSOR_AVERAGE_SQL = f"""
SELECT reading_id, machine_id, ts, temperature,
       count(temperature) OVER w, avg(temperature) OVER w
FROM ({_TIMED}) WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY machine_id ORDER BY ts RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
"""

ZSCORE_OUTLIERS_SQL = f"""
WITH v AS (SELECT * FROM ({_DEDUP}) WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
s AS (SELECT machine_id, avg(temperature) AS mu, stddev_samp(temperature) AS sd FROM v GROUP BY machine_id)
SELECT v.reading_id, v.machine_id, v.temperature, s.mu, s.sd, (v.temperature - s.mu) / s.sd
FROM v JOIN s ON v.machine_id = s.machine_id WHERE s.sd > 0 AND abs(v.temperature - s.mu) > 3 * s.sd
"""

EXACT_SENSOR_PERCENTILES_SQL = f"""
WITH v AS (SELECT machine_id, temperature AS t FROM ({_DEDUP}) WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
r AS (SELECT machine_id, t, row_number() OVER (PARTITION BY machine_id ORDER BY t) AS k,
             count(*) OVER (PARTITION BY machine_id) AS n FROM v)
SELECT machine_id, max(n),
       min(t) FILTER (WHERE k >= ceil(0.5 * n)), min(t) FILTER (WHERE k >= ceil(0.95 * n)),
       min(t) FILTER (WHERE k >= ceil(0.99 * n))
FROM r GROUP BY machine_id
"""


def daily_health_trend(sensor: DataFrame, baseline_days: int = 30) -> DataFrame:
    """Per machine-day anomaly share and mean temperature against the machine's
    trailing baseline of the `baseline_days` days before it.

    The trailing window runs over the per-day aggregate (one row per machine
    and day), so its cost does not depend on reading volume.
    """
    day = timed(sensor).groupBy("machine_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(any_breach()).cast("bigint").alias("anomalies"),
        F.avg(F.when(~F.isnan("temperature"), F.col("temperature"))).alias("avg_temperature"),
    )
    w = Window.partitionBy("machine_id").orderBy(F.unix_date("day")).rangeBetween(-baseline_days, -1)
    out = day.select(
        "machine_id",
        "day",
        "readings",
        "anomalies",
        (F.col("anomalies") / F.col("readings")).alias("anomaly_share"),
        "avg_temperature",
        (F.sum("anomalies").over(w) / F.sum("readings").over(w)).alias("baseline_anomaly_share"),
        F.avg("avg_temperature").over(w).alias("baseline_temperature"),
    )
    return out.withColumns(
        {
            "share_change": F.col("anomaly_share") - F.col("baseline_anomaly_share"),
            "temperature_change": F.col("avg_temperature") - F.col("baseline_temperature"),
        }
    )


def run_machine_daily_health_trend(spark: SparkSession, root: str) -> DataFrame:
    return daily_health_trend(readings(spark, root))


MACHINE_DAILY_HEALTH_TREND_SQL = f"""
WITH d AS (SELECT machine_id, CAST(ts AS DATE) AS day, count(*) AS n, count_if({BREACH_SQL})::BIGINT AS a,
                  avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS t
           FROM ({_TIMED}) WHERE ts IS NOT NULL GROUP BY ALL),
b AS (SELECT x.machine_id, x.day, sum(y.a) / sum(y.n) AS bs, avg(y.t) AS bt
      FROM d x LEFT JOIN d y ON x.machine_id = y.machine_id AND y.day >= x.day - 30 AND y.day <= x.day - 1
      GROUP BY x.machine_id, x.day)
SELECT d.machine_id, d.day, d.n, d.a, d.a / d.n, d.t, b.bs, b.bt, d.a / d.n - b.bs, d.t - b.bt
FROM d JOIN b ON d.machine_id = b.machine_id AND d.day = b.day
"""
