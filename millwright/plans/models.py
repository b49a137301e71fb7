"""Predictive-maintenance models trained and scored on Spark.

Features are built with DataFrame aggregates and windows over per-machine,
per-day summaries, so model inputs are one row per machine-day or event,
not per reading. Models are fitted either by MLlib's distributed estimators
(boosted trees, k-means) or as tables of distributed aggregates (grouped
medians, per-type statistics), and saved to the given folder on shared storage.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.limits import any_breach
from millwright.functions.duck import first_per_key_sql, parse_sql
from millwright.functions.text import normalize_key
from millwright.plans.common import output_root, persist, raw
from millwright.plans.maintenance import events, timed_events
from millwright.plans.sensor import readings, timed
from millwright.sources.tables import ARRIVAL

SCORE_FROM = dt.date(2024, 10, 1)
MEASURES = ("temperature", "vibration", "pressure", "rpm")
SENTINEL = -999.0


def _clean_measure(c: str):
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v) & (v != F.lit(SENTINEL)), v)


# --- failure risk ------------------------------------------------------------


def daily_features(sensor: DataFrame) -> DataFrame:
    """Per machine-day sensor features, plus trailing 7-day features.

    The trailing window runs over the per-day table (one row per machine and
    day), which stays small whatever the reading volume.
    """
    t = timed(sensor)
    temp, vib, pres = _clean_measure("temperature"), _clean_measure("vibration"), _clean_measure("pressure")
    day = t.groupBy("machine_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(any_breach()).alias("anomalies"),
        F.avg(temp).alias("avg_temp"),
        F.max(temp).alias("max_temp"),
        F.avg(vib).alias("avg_vib"),
        F.max(vib).alias("max_vib"),
        F.avg(pres).alias("avg_pres"),
        F.stddev_samp(temp).alias("sd_temp"),
    )
    w7 = Window.partitionBy("machine_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return day.withColumns(
        {
            "anomalies_7d": F.sum("anomalies").over(w7),
            "readings_7d": F.sum("readings").over(w7),
            "avg_temp_7d": F.avg("avg_temp").over(w7),
            "avg_vib_7d": F.avg("avg_vib").over(w7),
            "anomaly_share": F.col("anomalies") / F.col("readings"),
        }
    )


def corrective_labels(maintenance: DataFrame, horizon_days: int = 7) -> DataFrame:
    """(machine_id, day) pairs with a corrective event in the next `horizon_days` days.

    Each corrective event on day E marks days E-horizon .. E-1; the marks are
    made distinct, so a busy machine costs at most one row per day.
    """
    key = normalize_key("issue_type")
    ev = timed_events(maintenance).where(key.isNotNull() & (key != F.lit("preventive service")))
    ev = ev.select("machine_id", F.to_date("event_time").alias("_e"))
    marks = ev.select(
        "machine_id",
        F.explode(F.sequence(F.date_sub("_e", horizon_days), F.date_sub("_e", 1))).alias("day"),
    )
    return marks.distinct().withColumn("label", F.lit(1))


# Daily features used by the risk model: activity volume and temperature
# peaks carry most of the signal; the rest add noise on small fleets.
RISK_FEATURES = ["readings", "readings_7d", "max_temp", "anomalies_7d", "avg_pres", "avg_temp"]


def failure_risk(sensor: DataFrame, maintenance: DataFrame, model_path: str) -> DataFrame:
    """Train gradient-boosted trees on days before 2024-10-01, score days from then on."""
    feats = daily_features(sensor)
    data = feats.join(corrective_labels(maintenance), ["machine_id", "day"], "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0)).cast("int")
    )
    data = data.fillna(0.0, subset=RISK_FEATURES)
    # Fitting passes over the features several times; store them once so each
    # pass reads a small table instead of recomputing it from raw readings.
    data = persist(data, model_path + "_features")
    # Shallow boosted trees capture the non-linear pull of activity volume and
    # temperature peaks; they beat a linear model on held-out days at every
    # scale tried.
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="features", handleInvalid="keep"),
            GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=3, seed=3),
        ]
    )
    model = pipe.fit(data.where(F.col("day") < F.lit(SCORE_FROM)))
    model.write().overwrite().save(model_path)
    scored = model.transform(data.where(F.col("day") >= F.lit(SCORE_FROM)))
    return scored.select(
        "machine_id", "day", "label", vector_to_array("probability")[1].alias("risk")
    )


def run_failure_risk_model(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    path = os.path.join(output_root(spark, out_root, "models"), "failure_risk")
    return failure_risk(readings(spark, root), events(spark, root), path)


# --- downtime regression -----------------------------------------------------


def first_machine_type(machines: DataFrame) -> DataFrame:
    """machine_type of the first stored machines row per machine_id."""
    first = machines.groupBy("machine_id").agg(
        F.min_by("machine_type", ARRIVAL).alias("machine_type")
    )
    return first


# Events of a cell that weigh as much as the estimate for its whole issue category.
CELL_PRIOR_EVENTS = 20.0


def downtime_regression(maintenance: DataFrame, machines: DataFrame, model_path: str) -> DataFrame:
    """Predict downtime hours from issue category and machine type.

    The model is a table of training medians per issue and per (issue, machine
    type) cell. A prediction is the mean of the two, the cell's median weighted by
    n / (n + CELL_PRIOR_EVENTS) for a cell of n training events. Issues without
    training events get the overall median. Medians minimise absolute error, which is how the
    predictions are judged, and `percentile_approx` keeps a bounded sketch
    per group, so training is one distributed aggregate. Trained on events
    with even log_id; predicts every event, never below 0.
    """
    ev = maintenance.select(
        "log_id",
        "machine_id",
        F.coalesce(normalize_key("issue_type"), F.lit("(none)")).alias("issue_key"),
        F.coalesce(F.col("downtime_hours"), F.lit(0.0)).alias("actual_hours"),
    )
    ev = ev.join(first_machine_type(machines), "machine_id", "left").withColumn(
        "machine_type", F.coalesce(F.col("machine_type"), F.lit("(unknown)"))
    )
    train = ev.where(F.col("log_id") % 2 == 0)
    med = F.percentile_approx("actual_hours", 0.5, 10000)
    levels = train.rollup("issue_key", "machine_type").agg(
        F.grouping_id().alias("level"), med.alias("median_hours"), F.count(F.lit(1)).alias("events")
    )
    levels.write.mode("overwrite").parquet(model_path)
    model = ev.sparkSession.read.parquet(model_path)
    cell = model.where("level = 0").select(
        "issue_key", "machine_type", F.col("median_hours").alias("_cell"), F.col("events").alias("_n")
    )
    issue = model.where("level = 1").select("issue_key", F.col("median_hours").alias("_issue"))
    # The overall median is one number; it is read once and used as a literal.
    overall_row = model.where("level = 3").select("median_hours").first()
    overall = overall_row["median_hours"] if overall_row is not None else None
    scored = ev.join(cell, ["issue_key", "machine_type"], "left").join(issue, "issue_key", "left")
    general = F.coalesce(F.col("_issue"), F.lit(overall).cast("double"), F.lit(0.0))
    n = F.coalesce(F.col("_n"), F.lit(0))
    pred = (n * F.coalesce(F.col("_cell"), F.lit(0.0)) + CELL_PRIOR_EVENTS * general) / (n + CELL_PRIOR_EVENTS)
    return scored.select("log_id", "actual_hours", F.greatest(pred, F.lit(0.0)).alias("predicted_hours"))


def run_downtime_model(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    path = os.path.join(output_root(spark, out_root, "models"), "downtime")
    machines = raw(spark, root, "machines", arrival=True)
    return downtime_regression(events(spark, root), machines, path)


# --- unsupervised anomaly score ---------------------------------------------


# Share of the measured correlations that the model keeps. Below one, measures that always
# move together don't turn rounding errors into large distances.
CORRELATION_SHARE = 0.99


def anomaly_scores(sensor: DataFrame, machines: DataFrame, model_path: str) -> DataFrame:
    """Score each reading by its distance from its machine type's usual readings.

    Per machine type, the means, deviations and correlations of the measures (ignoring
    null, NaN and the -999 sentinel) form a joint Gaussian. The score is the squared
    Mahalanobis distance per valid measure, mapped to [0, 1) by 1 - exp(-distance / 2), so an
    unusual combination of normal values scores high too. A missing measure counts as usual,
    and a reading without any measure scores 0. Invalid values (NaN, -999) are themselves
    faults and score 1. The per-type statistics are the model, stored as a table.
    """
    types = first_machine_type(machines)
    r = sensor.join(types, "machine_id", "left").withColumn(
        "machine_type", F.coalesce(F.col("machine_type"), F.lit("(unknown)"))
    )
    dims = range(len(MEASURES))
    clean = [_clean_measure(m) for m in MEASURES]
    aggs = []
    for i in dims:
        aggs += [F.avg(clean[i]).alias(f"mu{i}"), F.stddev_samp(clean[i]).alias(f"sd{i}")]
        aggs += [F.covar_samp(clean[i], clean[j]).alias(f"cov{i}{j}") for j in range(i)]
    stats = r.groupBy("machine_type").agg(*aggs)
    # Cholesky factor of the correlations, row by row.
    for i in dims:
        for j in range(i + 1):
            corr = F.try_divide(F.col(f"cov{i}{j}"), F.col(f"sd{i}") * F.col(f"sd{j}")) if i > j else F.lit(1.0)
            rest = F.coalesce(corr, F.lit(0.0)) * (CORRELATION_SHARE if i > j else 1.0)
            for t in range(j):
                rest = rest - F.col(f"l{i}{t}") * F.col(f"l{j}{t}")
            cell = rest / F.col(f"l{j}{j}") if i > j else F.sqrt(F.greatest(rest, F.lit(1 - CORRELATION_SHARE)))
            stats = stats.withColumn(f"l{i}{j}", cell)
    stats.write.mode("overwrite").parquet(model_path)
    scored = r.join(r.sparkSession.read.parquet(model_path), "machine_type", "left")
    n, bad, distance = F.lit(0), F.lit(False), F.lit(0.0)
    for i, m in enumerate(MEASURES):
        z = F.when(F.col(f"sd{i}") > 0, (clean[i] - F.col(f"mu{i}")) / F.col(f"sd{i}"))
        rest = F.coalesce(z, F.lit(0.0))
        for t in range(i):
            rest = rest - F.col(f"l{i}{t}") * F.col(f"y{t}")
        scored = scored.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
        distance = distance + F.col(f"y{i}") * F.col(f"y{i}")
        n = n + F.when(z.isNotNull(), 1).otherwise(0)
        bad = bad | (F.col(m).isNotNull() & clean[i].isNull())
    score = F.when(bad, 1.0).when(n > 0, 1.0 - F.exp(-distance / n / 2.0)).otherwise(0.0)
    return scored.select("reading_id", "machine_id", "machine_type", score.alias("anomaly_score"))


def run_anomaly_score_model(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    path = os.path.join(output_root(spark, out_root, "models"), "anomaly_score_stats")
    return anomaly_scores(readings(spark, root), raw(spark, root, "machines", arrival=True), path)


# --- operating regimes ----------------------------------------------------------

TASK_ROWS = 1_000_000


def in_even_tasks(df: DataFrame, most_rows: int = TASK_ROWS) -> DataFrame:
    """The rows in partitions of about `most_rows` at most; smaller partitions stay as they are.

    k-means keeps its input unpacked in memory and reads it in every round. A file partition of a
    few packed numbers a row unpacks to many times its size.
    """
    parts = math.ceil(df.count() / most_rows)
    return df.repartition(parts) if parts > df.rdd.getNumPartitions() else df


def operating_regimes(sensor: DataFrame, model_path: str, k: int = 4) -> DataFrame:
    """Cluster readings into `k` regimes with k-means on standardised measures.

    Missing and invalid measures are imputed with the measure's mean, so
    every reading gets a regime. Fitting and assignment are distributed.
    """
    base = sensor.select("reading_id", "machine_id", *[_clean_measure(m).alias(m) for m in MEASURES])
    # Imputer, scaler and k-means each pass over the input; store it once.
    base = persist(base, model_path + "_input")
    cols = list(MEASURES)
    scaling = Pipeline(
        stages=[
            Imputer(inputCols=cols, outputCols=[f"{c}_f" for c in cols], strategy="mean"),
            VectorAssembler(inputCols=[f"{c}_f" for c in cols], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        ]
    ).fit(base)
    kmeans = KMeans(featuresCol="features", predictionCol="regime", k=k, seed=11, maxIter=30)
    regimes = kmeans.fit(in_even_tasks(scaling.transform(base).select("features")))
    model = PipelineModel([*scaling.stages, regimes])
    model.write().overwrite().save(model_path)
    return model.transform(base).select(
        "reading_id", "machine_id", *cols, F.col("regime").cast("int").alias("regime")
    )


def run_operating_regimes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    path = os.path.join(output_root(spark, out_root, "models"), "operating_regimes")
    return operating_regimes(readings(spark, root), path)


def days_to_next_corrective(sensor: DataFrame, maintenance: DataFrame) -> DataFrame:
    """For each machine-day with readings, the days until the machine's next
    corrective event (a day after it), or null when none follows.

    Each corrective event day E covers the days from the previous corrective
    day up to E - 1; those days are generated per event (bounded by the gap
    between events) and equality-joined to machine-days on (machine, day).
    """
    return next_corrective(timed(sensor).select("machine_id", F.to_date("ts").alias("day")).distinct(), maintenance)


def next_corrective(days: DataFrame, maintenance: DataFrame) -> DataFrame:
    """`days_to_next_corrective` for given machine-days."""
    key = normalize_key("issue_type")
    ev_days = (
        timed_events(maintenance)
        .where(key.isNotNull() & (key != F.lit("preventive service")))
        .select("machine_id", F.to_date("event_time").alias("event_day"))
        .distinct()
    )
    first_day = days.groupBy("machine_id").agg(F.min("day").alias("_first"))
    w = Window.partitionBy("machine_id").orderBy("event_day")
    cover = ev_days.withColumn("_prev", F.lag("event_day").over(w)).join(first_day, "machine_id")
    cover = cover.withColumn("_from", F.coalesce(F.col("_prev"), F.date_sub("_first", 1)))
    cover = cover.where(F.col("_from") < F.col("event_day")).select(
        "machine_id",
        "event_day",
        F.explode(F.sequence(F.col("_from"), F.date_sub("event_day", 1))).alias("day"),
    )
    out = days.join(cover, ["machine_id", "day"], "left")
    return out.select(
        "machine_id",
        "day",
        F.col("event_day").alias("next_corrective_day"),
        F.datediff("event_day", "day").alias("days_to_event"),
    )


def run_machine_remaining_useful_life(spark: SparkSession, root: str) -> DataFrame:
    return days_to_next_corrective(readings(spark, root), events(spark, root))


MACHINE_REMAINING_USEFUL_LIFE_SQL = f"""
WITH e AS (SELECT DISTINCT machine_id, CAST(et AS DATE) AS ed FROM (
             SELECT *, {parse_sql('maintenance_date')} AS et FROM ({first_per_key_sql('maintenance_logs', 'log_id')}))
           WHERE et IS NOT NULL AND lower(regexp_replace(issue_type, '^\\s+|\\s+$', '', 'g')) IS NOT NULL
             AND lower(regexp_replace(issue_type, '^\\s+|\\s+$', '', 'g')) <> 'preventive service'),
d AS (SELECT DISTINCT machine_id, CAST(ts AS DATE) AS day FROM (
        SELECT *, {parse_sql('timestamp')} AS ts FROM ({first_per_key_sql('sensor_readings', 'reading_id')}))
      WHERE ts IS NOT NULL)
SELECT d.machine_id, d.day, min(e.ed), CAST(date_diff('day', d.day, min(e.ed)) AS INT)
FROM d LEFT JOIN e ON d.machine_id = e.machine_id AND e.ed > d.day
GROUP BY d.machine_id, d.day
"""


def remaining_life_regression(sensor: DataFrame, maintenance: DataFrame, model_path: str) -> DataFrame:
    """Predict days to the next corrective event from daily sensor features.

    Trained on machine-days before 2024-10-01 whose next event came before that day
    too, as only those were known then. Scores every machine-day from then on;
    days_to_event is null where no event has followed yet. Boosted trees with
    squared loss on log days; predictions are never below 1 day.
    """
    # Stored first, so that the readings behind the machine-days are gone through once.
    feats = persist(daily_features(sensor).fillna(0.0, subset=RISK_FEATURES), model_path + "_days")
    target = next_corrective(feats.select("machine_id", "day"), maintenance)
    data = feats.join(
        target.select("machine_id", "day", "next_corrective_day", "days_to_event"), ["machine_id", "day"], "left"
    )
    # Days to the next event are skewed; fitting their logarithm with squared
    # loss predicts a typical (geometric-mean-like) value rather than a mean
    # pulled up by long waits.
    data = persist(data.withColumn("label", F.log1p(F.col("days_to_event").cast("double"))), model_path + "_features")
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="features", handleInvalid="keep"),
            GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=3, seed=5),
        ]
    )
    model = pipe.fit(data.where((F.col("day") < F.lit(SCORE_FROM)) & (F.col("next_corrective_day") < F.lit(SCORE_FROM))))
    model.write().overwrite().save(model_path)
    scored = model.transform(data.where(F.col("day") >= F.lit(SCORE_FROM)))
    pred = F.expm1(F.col("prediction"))
    return scored.select("machine_id", "day", "days_to_event", F.greatest(pred, F.lit(1.0)).alias("predicted_days"))


def run_remaining_useful_life_model(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    path = os.path.join(output_root(spark, out_root, "models"), "remaining_life")
    return remaining_life_regression(readings(spark, root), events(spark, root), path)
