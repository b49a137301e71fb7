"""Maintenance analytics over deduplicated events (first row per log_id)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.duck import BREACH_SQL, first_per_key_sql, parse_sql
from millwright.functions.limits import any_breach
from millwright.functions.text import normalize_key
from millwright.functions.timeparse import parse_mixed
from millwright.operators.timeseries import DAY_SECONDS, asof_latest, mean_of, summable, totals_before
from millwright.plans.common import raw
from millwright.plans.sensor import readings, timed
from millwright.plans.silver import dedup_maintenance

# Issue categories (trimmed, lower-cased) and the pivot column each one fills.
# The issue category of planned work; all others are corrective.
PREVENTIVE = "preventive service"

ISSUE_COLUMNS: dict[str, str] = {
    "bearing wear": "bearing_wear",
    "overheating": "overheating",
    "hydraulic leak": "hydraulic_leak",
    "electrical fault": "electrical_fault",
    "belt replacement": "belt_replacement",
    "lubrication": "lubrication",
    "calibration": "calibration",
    "sensor fault": "sensor_fault",
    "preventive service": "preventive_service",
    "coolant change": "coolant_change",
}


def events(spark: SparkSession, root: str) -> DataFrame:
    return dedup_maintenance(raw(spark, root, "maintenance_logs", arrival=True))


def timed_events(maintenance: DataFrame) -> DataFrame:
    return maintenance.withColumn("event_time", parse_mixed("maintenance_date")).where(
        F.col("event_time").isNotNull()
    )


def maintenance_before_anomaly(sensor: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Each flagged reading with the machine's latest event at or before it."""
    flagged = timed(sensor).where(any_breach()).select(
        "reading_id", "machine_id", F.col("ts").alias("reading_time")
    )
    ev = timed_events(maintenance).select(
        "machine_id",
        F.col("log_id").alias("last_log_id"),
        F.col("event_time").alias("last_maintenance_time"),
        F.col("issue_type").alias("last_issue_type"),
    )
    j = asof_latest(flagged, ev, "machine_id", "reading_time", "last_maintenance_time", "last_log_id")
    hours = (F.unix_micros("reading_time") - F.unix_micros("last_maintenance_time")) / F.lit(3_600_000_000)
    return j.select(
        "reading_id",
        "machine_id",
        "reading_time",
        "last_log_id",
        "last_maintenance_time",
        "last_issue_type",
        hours.alias("hours_since_maintenance"),
    )


def run_maintenance_before_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return maintenance_before_anomaly(readings(spark, root), events(spark, root))


def totals_around(
    rows: DataFrame, events: DataFrame, by: Sequence[str], values: Sequence[str], seconds: int
) -> DataFrame:
    """Sums of `values` over the machine's readings in the `seconds` before and after events.

    `rows` has machine_id, at (microseconds) and `values`; `events` has machine_id,
    event_time and the columns `by`, which the result is grouped by. A reading at the event's
    own time counts for neither side, and one near two events counts for both. Returns `by`,
    the number of events, and `<value>_before` and `<value>_after`.
    """
    t, span = F.unix_micros("event_time"), seconds * 1_000_000

    def end(at, before: int, after: int):
        """A window's end, and whether its total is added to a side or taken off."""
        return F.struct(at.alias("at"), F.lit(before).alias("before"), F.lit(after).alias("after"))

    ends = F.array(end(t - span, -1, 0), end(t, 1, 0), end(t + 1, 0, -1), end(t + span + 1, 0, 1))
    marks = events.select("machine_id", F.struct(*by).alias("by"), F.explode(ends).alias("end")).select(
        "machine_id", "by", "end.*"
    )
    sides = [
        F.sum(F.when(F.col(side) > 0, F.col(v)).when(F.col(side) < 0, -F.col(v))).alias(f"{v}_{side}")
        for side in ("before", "after")
        for v in values
    ]
    totals = totals_before(rows, marks, "machine_id", "at", values)
    return totals.groupBy("by").agg(F.count_if(F.col("before") > 0).alias("events"), *sides).select(
        "by.*", "events", *[f"{v}_{side}" for side in ("before", "after") for v in values]
    )


def sensor_shift(sensor: DataFrame, maintenance: DataFrame, seconds: int = DAY_SECONDS) -> DataFrame:
    """Mean temperature in the `seconds` before and after each event."""
    ev = timed_events(maintenance)
    values = summable("temperature")
    rows = timed(sensor).select("machine_id", F.unix_micros("ts").alias("at"), *[c.alias(k) for k, c in values.items()])
    around = totals_around(rows, ev, ["log_id", "machine_id", "event_time", "issue_type"], list(values), seconds)
    before, after = (mean_of(*[F.col(f"{v}_{side}") for v in values]) for side in ("before", "after"))
    return around.select(
        "log_id",
        "machine_id",
        F.col("event_time").alias("maintenance_time"),
        "issue_type",
        F.col("n_before").alias("readings_before"),
        before.alias("avg_temp_before"),
        F.col("n_after").alias("readings_after"),
        after.alias("avg_temp_after"),
        (after - before).alias("temp_change"),
    )


def run_maintenance_sensor_shift(spark: SparkSession, root: str) -> DataFrame:
    return sensor_shift(readings(spark, root), events(spark, root))


def note_terms(maintenance: DataFrame) -> DataFrame:
    """Words of technicians' notes per issue category, and how typical each is of its category.

    Keyness is the log-likelihood ratio of word and category, negative where the word is rarer
    than elsewhere. Notes are reduced to counts per category and word before anything else
    is compared.
    """
    noted = maintenance.select(normalize_key("issue_type").alias("issue_key"), "notes").where("issue_key is not null and notes is not null")
    words = F.array_distinct(F.regexp_extract_all(F.lower("notes"), F.lit(r"([\p{L}\p{M}]+)"), 1))
    counts = noted.select("issue_key", F.explode(words).alias("word")).groupBy("issue_key", "word").agg(F.count("*").alias("events"))
    sizes = noted.groupBy("issue_key").agg(F.count("*").alias("own"))
    everything = Window.partitionBy()
    sizes = sizes.withColumn("total", F.sum("own").over(everything))  # one row per category
    with_word = F.sum("events").over(Window.partitionBy("word"))
    rows = counts.withColumn("with_word", with_word).join(sizes, "issue_key")
    own, total, events_, all_ = (F.col(c) for c in ("own", "total", "events", "with_word"))

    def part(seen, row, column):
        return F.when(seen > 0, seen * F.log(seen * total / (row.cast("double") * column))).otherwise(0.0)

    ratio = 2 * (
        part(events_, own, all_)
        + part(own - events_, own, total - all_)
        + part(all_ - events_, total - own, all_)
        + part(total - own - all_ + events_, total - own, total - all_)
    )
    rows = rows.withColumns({"share": events_ / own, "other_share": F.try_divide(all_ - events_, total - own)})
    sign = F.when(F.col("share") < F.col("other_share"), -1.0).otherwise(1.0)
    return rows.select("issue_key", "word", "events", "share", "other_share", F.round(sign * ratio, 6).alias("keyness"))


def run_repair_note_terms(spark: SparkSession, root: str) -> DataFrame:
    return note_terms(events(spark, root))


REPAIR_NOTE_TERMS_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS id, lower(regexp_replace(issue_type, '^\\s+|\\s+$', '', 'g')) AS k, notes
           FROM ({first_per_key_sql('maintenance_logs', 'log_id')}) WHERE issue_type IS NOT NULL AND notes IS NOT NULL),
w AS (SELECT DISTINCT id, k, unnest(regexp_extract_all(lower(notes), '[\\p{{L}}\\p{{M}}]+')) AS word FROM e),
a AS (SELECT k, word, count(*) AS o11 FROM w GROUP BY ALL),
g AS (SELECT k, word, o11::DOUBLE AS o11, (SELECT count(*) FROM e WHERE e.k = a.k) AS r1, (SELECT count(*) FROM e) AS n,
             sum(o11) OVER (PARTITION BY word)::DOUBLE AS c1 FROM a),
o AS (SELECT *, unnest([o11, r1 - o11, c1 - o11, n - r1 - c1 + o11]) AS o,
             unnest([r1 * c1 / n, r1 * (n - c1) / n, (n - r1) * c1 / n, (n - r1) * (n - c1) / n]) AS x FROM g)
SELECT k, word, o11::BIGINT, o11 / r1 AS share, CASE WHEN n > r1 THEN (c1 - o11) / (n - r1) END AS other,
       round(2 * sum(CASE WHEN o > 0 THEN o * ln(o / x) ELSE 0 END) * CASE WHEN share < other THEN -1 ELSE 1 END, 6)
FROM o GROUP BY k, word, o11, r1, n, c1
"""


def mean_time_between(maintenance: DataFrame) -> DataFrame:
    """Mean hours between consecutive events: the span over (events - 1)."""
    agg = timed_events(maintenance).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    span_h = (F.unix_micros("last_event") - F.unix_micros("first_event")) / F.lit(3_600_000_000)
    return agg.withColumn(
        "mean_hours_between", F.when(F.col("events") > 1, span_h / (F.col("events") - 1))
    )


def run_mean_time_between_maintenance(spark: SparkSession, root: str) -> DataFrame:
    return mean_time_between(events(spark, root))


def downtime_by_issue(maintenance: DataFrame) -> DataFrame:
    dt = F.coalesce(F.col("downtime_hours"), F.lit(0.0))
    agg = maintenance.groupBy(normalize_key("issue_type").alias("issue_key")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(dt).alias("total_downtime_hours"),
        F.max(dt).alias("max_downtime_hours"),
    )
    return agg.select(
        "issue_key",
        "events",
        "total_downtime_hours",
        (F.col("total_downtime_hours") / F.col("events")).alias("avg_downtime_hours"),
        "max_downtime_hours",
    )


def run_downtime_by_issue_type(spark: SparkSession, root: str) -> DataFrame:
    return downtime_by_issue(events(spark, root))


def issue_pivot(maintenance: DataFrame) -> DataFrame:
    """Events per machine and category, one conditional count per column."""
    key = normalize_key("issue_type")
    known = F.lit(list(ISSUE_COLUMNS))
    aggs = [F.count_if(key == F.lit(k)).cast("bigint").alias(c) for k, c in ISSUE_COLUMNS.items()]
    other = F.count_if(key.isNull() | ~F.array_contains(known, key)).cast("bigint").alias("other")
    return maintenance.groupBy("machine_id").agg(*aggs, other)


def run_issue_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    return issue_pivot(events(spark, root))


def monthly_availability(maintenance: DataFrame) -> DataFrame:
    ev = timed_events(maintenance).withColumn("month", F.trunc(F.to_date("event_time"), "month"))
    agg = ev.groupBy("machine_id", "month").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.coalesce(F.col("downtime_hours"), F.lit(0.0))).alias("downtime_hours"),
    )
    hours = F.datediff(F.add_months("month", 1), F.col("month")) * F.lit(24.0)
    return agg.withColumn("availability", F.lit(1.0) - F.col("downtime_hours") / hours)


def run_monthly_machine_availability(spark: SparkSession, root: str) -> DataFrame:
    return monthly_availability(events(spark, root))


# Independent DuckDB statements of each result over the raw tables, used by the tests.

_EVENTS = first_per_key_sql("maintenance_logs", "log_id")
_TIMED_EVENTS = f"SELECT *, {parse_sql('maintenance_date')} AS et FROM ({_EVENTS})"
_FLAGGED = (
    f"SELECT reading_id, machine_id, {parse_sql('timestamp')} AS rt FROM "
    f"({first_per_key_sql('sensor_readings', 'reading_id')}) WHERE {BREACH_SQL}"
)
_KEY = "lower(regexp_replace(issue_type, '^\\s+|\\s+$', '', 'g'))"

MAINTENANCE_BEFORE_ANOMALY_SQL = f"""
WITH f AS (SELECT * FROM ({_FLAGGED}) WHERE rt IS NOT NULL),
e AS (SELECT * FROM ({_TIMED_EVENTS}) WHERE et IS NOT NULL),
j AS (SELECT f.reading_id, f.machine_id, f.rt, e.log_id, e.et, e.issue_type,
             row_number() OVER (PARTITION BY f.reading_id ORDER BY e.et DESC NULLS LAST, e.log_id DESC NULLS LAST) AS k
      FROM f LEFT JOIN e ON f.machine_id = e.machine_id AND e.et <= f.rt)
SELECT reading_id, machine_id, rt, log_id, et, issue_type, (epoch_us(rt) - epoch_us(et)) / 3600000000.0
FROM j WHERE k = 1
"""

MAINTENANCE_SENSOR_SHIFT_SQL = f"""
WITH e AS (SELECT * FROM ({_TIMED_EVENTS}) WHERE et IS NOT NULL),
r AS (SELECT machine_id, {parse_sql('timestamp')} AS ts, temperature
      FROM ({first_per_key_sql('sensor_readings', 'reading_id')})),
r2 AS (SELECT * FROM r WHERE ts IS NOT NULL AND temperature IS NOT NULL),
a AS (SELECT e.log_id,
             count(r2.temperature) FILTER (WHERE r2.ts >= e.et - INTERVAL 1 DAY AND r2.ts < e.et) AS nb,
             avg(r2.temperature) FILTER (WHERE r2.ts >= e.et - INTERVAL 1 DAY AND r2.ts < e.et) AS ab,
             count(r2.temperature) FILTER (WHERE r2.ts > e.et AND r2.ts <= e.et + INTERVAL 1 DAY) AS na,
             avg(r2.temperature) FILTER (WHERE r2.ts > e.et AND r2.ts <= e.et + INTERVAL 1 DAY) AS aa
      FROM e LEFT JOIN r2 ON e.machine_id = r2.machine_id
           AND r2.ts >= e.et - INTERVAL 1 DAY AND r2.ts <= e.et + INTERVAL 1 DAY
      GROUP BY e.log_id)
SELECT e.log_id, e.machine_id, e.et, e.issue_type, a.nb, a.ab, a.na, a.aa, a.aa - a.ab
FROM e JOIN a ON e.log_id = a.log_id
"""

MEAN_TIME_BETWEEN_MAINTENANCE_SQL = f"""
SELECT machine_id, count(*), min(et), max(et),
       CASE WHEN count(*) > 1 THEN (epoch_us(max(et)) - epoch_us(min(et))) / 3600000000.0 / (count(*) - 1) END
FROM ({_TIMED_EVENTS}) WHERE et IS NOT NULL GROUP BY machine_id
"""

DOWNTIME_BY_ISSUE_TYPE_SQL = f"""
SELECT {_KEY} AS k, count(*), sum(coalesce(downtime_hours, 0.0)),
       sum(coalesce(downtime_hours, 0.0)) / count(*), max(coalesce(downtime_hours, 0.0))
FROM ({_EVENTS}) GROUP BY k
"""

ISSUE_TYPE_PIVOT_SQL = (
    "SELECT machine_id, "
    + ", ".join(f"count_if({_KEY} = '{k}')" for k in ISSUE_COLUMNS)
    + ", count_if({k} IS NULL OR {k} NOT IN ({vals})) FROM ({src}) GROUP BY machine_id".format(
        k=_KEY, vals=", ".join(f"'{k}'" for k in ISSUE_COLUMNS), src=_EVENTS
    )
)

MONTHLY_MACHINE_AVAILABILITY_SQL = f"""
SELECT machine_id, CAST(date_trunc('month', et) AS DATE) AS m, count(*), sum(coalesce(downtime_hours, 0.0)),
       1 - sum(coalesce(downtime_hours, 0.0)) / (24.0 * day(last_day(CAST(date_trunc('month', et) AS DATE))))
FROM ({_TIMED_EVENTS}) WHERE et IS NOT NULL GROUP BY machine_id, m
"""


def maintenance_effectiveness(sensor: DataFrame, maintenance: DataFrame, days: int = 7) -> DataFrame:
    """Per issue category: anomaly rate of the machines' readings in the `days`
    days before events against the `days` days after them.

    A reading near two events counts for both.
    """
    ev = timed_events(maintenance).withColumn("issue_key", normalize_key("issue_type"))
    flag = F.when(any_breach(), 1).otherwise(0).cast("bigint")
    rows = timed(sensor).select(
        "machine_id", F.unix_micros("ts").alias("at"), F.lit(1).cast("bigint").alias("readings"), flag.alias("anomalies")
    )
    around = totals_around(rows, ev, ["issue_key"], ["readings", "anomalies"], days * DAY_SECONDS)
    before, after = (
        F.try_divide(F.col(f"anomalies_{side}").cast("double"), F.col(f"readings_{side}").cast("double"))
        for side in ("before", "after")
    )
    return around.select(
        "issue_key",
        "events",
        "readings_before",
        before.alias("anomaly_rate_before"),
        "readings_after",
        after.alias("anomaly_rate_after"),
        (after - before).alias("rate_change"),
    )


def run_maintenance_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return maintenance_effectiveness(readings(spark, root), events(spark, root))


MAINTENANCE_EFFECTIVENESS_SQL = f"""
WITH e AS (SELECT log_id, machine_id, et, {_KEY} AS k FROM ({_TIMED_EVENTS}) WHERE et IS NOT NULL),
r AS (SELECT machine_id, {parse_sql('timestamp')} AS ts, {BREACH_SQL} AS fl
      FROM ({first_per_key_sql('sensor_readings', 'reading_id')})),
j AS (SELECT e.k, r.ts, e.et, r.fl FROM e JOIN r ON e.machine_id = r.machine_id
      AND r.ts >= e.et - INTERVAL 7 DAY AND r.ts <= e.et + INTERVAL 7 DAY),
a AS (SELECT k, count_if(ts < et) AS nb, count_if(ts < et AND fl) AS ab,
             count_if(ts > et) AS na, count_if(ts > et AND fl) AS aa FROM j GROUP BY k),
c AS (SELECT k, count(*) AS n FROM e GROUP BY k)
SELECT c.k, c.n, coalesce(a.nb, 0), CASE WHEN coalesce(a.nb, 0) > 0 THEN a.ab / a.nb END,
       coalesce(a.na, 0), CASE WHEN coalesce(a.na, 0) > 0 THEN a.aa / a.na END,
       CASE WHEN coalesce(a.na, 0) > 0 THEN a.aa / a.na END - CASE WHEN coalesce(a.nb, 0) > 0 THEN a.ab / a.nb END
FROM c LEFT JOIN a ON c.k IS NOT DISTINCT FROM a.k
"""
