"""Sensor histories as signals: even grids, steady periods and forecasts of daily peaks.

* `sensor_even_grid` puts irregular readings on full hours and fills short gaps.
* `sensor_level_changes` divides a machine's daily medians into periods of steady level.
* `limit_breach_forecast` predicts daily peaks and the days left until one breaches its limit.

The grid is made hour by hour, since one machine may send a third of all readings. The other two work on
one value per machine, measure and day, of which a machine has few.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.limits import LIMITS
from millwright.operators.timeseries import HOUR_SECONDS, medians
from millwright.plans.sensor import readings, timed

MEASURES = tuple(LIMITS)

LONGEST_GAP_SECONDS = 6 * HOUR_SECONDS

LEAST_DAYS = 7  # days of the shortest period of steady level
SERIES_AT_ONCE = 256
PERIOD_COST = 3.0  # times ln(days) and the day-to-day variance: what one more period costs

FIRST_FORECAST = "2024-10-01"
LEAST_HISTORY = 14
HORIZON_DAYS = 30


def _finite(measure: str) -> Column:
    """The measure without NaN."""
    v = F.col(measure).cast("double")
    return F.when(~F.isnan(v), v)


# --- even grid ---------------------------------------------------------------


def sensor_even_grid(sensor: DataFrame, longest_gap: int = LONGEST_GAP_SECONDS) -> DataFrame:
    """Temperature, vibration and pressure of each machine at every full hour.

    A value lies on the straight line between the nearest readings before and after the hour, or is
    that of a reading at the hour. It is null if those are more than `longest_gap` seconds apart. Readings
    at the same second are averaged.

    Only the first and last known point of each hour can be next to a full hour. These points, one row per
    machine and hour, are all that is ever put in order.
    """
    second = F.unix_timestamp("ts")
    start = (F.floor(F.col("at") / HOUR_SECONDS) * HOUR_SECONDS).cast("bigint")
    points = timed(sensor).select("machine_id", second.alias("at"), *[_finite(m).alias(m) for m in MEASURES])
    # An hour's readings are brought together once, before they are grouped by second and then by hour.
    points = points.withColumn("hour", start).repartition("machine_id", "hour")
    points = points.groupBy("machine_id", "hour", "at").agg(*[F.avg(m).alias(m) for m in MEASURES])
    edges = []
    for m in MEASURES:
        known = F.when(F.col(m).isNotNull(), F.struct("at", F.col(m).alias("value")))
        edges += [F.min(known).alias(f"first_{m}"), F.max(known).alias(f"last_{m}")]
    hours = points.groupBy("machine_id", "hour").agg(F.min("at").alias("begin"), F.max("at").alias("end"), *edges)
    # Every full hour between a machine's readings: each hour with readings adds those up to the next one.
    order = Window.partitionBy("machine_id").orderBy("hour")
    upto = F.coalesce(F.lead("hour").over(order) - HOUR_SECONDS, F.col("hour"))
    own = F.col("at") == F.col("hour")
    rows = hours.withColumn("upto", upto)
    # Both look back in their own order, since a frame that only grows is summed up once.
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("machine_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    for m in MEASURES:
        rows = rows.withColumns(
            {
                f"before_{m}": F.last(f"last_{m}", ignorenulls=True).over(earlier),
                f"after_{m}": F.last(f"first_{m}", ignorenulls=True).over(later),
            }
        )
    begins = F.min("begin").over(Window.partitionBy("machine_id"))
    rows = rows.withColumn("begins", begins)
    grid = rows.withColumn("at", F.explode(F.sequence("hour", "upto", F.lit(HOUR_SECONDS)))).where("at >= begins")
    values = []
    for m in MEASURES:
        # At the start of its own hour a row looks back to earlier hours, later on to its own last point.
        left = F.when(own, F.col(f"before_{m}")).otherwise(F.coalesce(f"last_{m}", f"before_{m}"))
        right = F.when(own, F.coalesce(f"first_{m}", f"after_{m}")).otherwise(F.col(f"after_{m}"))
        gap = right["at"] - left["at"]
        line = left["value"] + (right["value"] - left["value"]) * ((F.col("at") - left["at"]) / gap)
        values.append(F.when(right["at"] == F.col("at"), right["value"]).when(gap <= longest_gap, line).alias(m))
    return grid.select("machine_id", F.timestamp_seconds("at").alias("hour"), *values)


def run_sensor_even_grid(spark: SparkSession, root: str) -> DataFrame:
    return sensor_even_grid(readings(spark, root))


# --- periods of steady level -------------------------------------------------


def _by_day(sensor: DataFrame) -> DataFrame:
    """The finite readings with their day."""
    return timed(sensor).select("machine_id", F.to_date("ts").alias("day"), *[_finite(m).alias(m) for m in MEASURES])


def _long(days: DataFrame) -> DataFrame:
    """One row per machine, measure and day with a value."""
    return days.unpivot(["machine_id", "day"], list(MEASURES), "measure", "value").where(F.col("value").isNotNull())


def _daily(sensor: DataFrame, value) -> DataFrame:
    """One row per machine, measure and day with `value`, an aggregate of the finite readings."""
    return _long(_by_day(sensor).groupBy("machine_id", "day").agg(*[value(m).alias(m) for m in MEASURES]))


def _histories(long: DataFrame) -> DataFrame:
    """One row per machine and measure with its days, as numbers, and their values."""
    day = F.struct(F.unix_date("day").alias("number"), "value")
    history = long.groupBy("machine_id", "measure").agg(F.sort_array(F.collect_list(day)).alias("days"))
    # Plain arrays stay packed in Python; structs would become one dictionary for each day.
    return history.select("machine_id", "measure", F.col("days.number").alias("day"), F.col("days.value").alias("values"))


def steady_periods(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where the periods of the cheapest division start.

    The cost is the squared distance of all values from their period's mean plus a fixed cost for each
    period. Among equal costs, fewer periods win.
    """
    return steady_periods_of_all([values], least)[0]


def steady_periods_of_all(series: Sequence[np.ndarray], least: int = LEAST_DAYS) -> list[list[int]]:
    """`steady_periods` of several series at once; what follows the end of a shorter one doesn't touch its division."""
    lengths = np.array([len(v) for v in series])
    n = lengths.max()
    centred, fixed = np.zeros((len(series), n)), np.zeros((len(series), 1))
    for k, v in enumerate(series):
        centred[k, : len(v)] = v - v.mean()
        if len(v) > 1:
            fixed[k] = PERIOD_COST * np.log(len(v)) * (np.diff(v) ** 2).sum() / (2 * (len(v) - 1))
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (centred, centred**2))
    # Sums in another order differ in their last digits; such costs are equal.
    equal = 1e-9 * (squares[:, -1:] + fixed)
    cost, periods, begin = np.full((len(series), n + 1), np.inf), np.zeros((len(series), n + 1), int), np.zeros((len(series), n + 1), int)
    cost[:, 0] = 0.0
    row = np.arange(len(series))
    for end in range(least, n + 1):
        starts = end - least + 1
        spread = squares[:, end, None] - squares[:, :starts] - (sums[:, end, None] - sums[:, :starts]) ** 2 / (end - np.arange(starts))
        total = cost[:, :starts] + np.maximum(spread, 0.0) + fixed
        cheapest = total <= total.min(axis=1, keepdims=True) + equal
        best = np.where(cheapest, periods[:, :starts], n + 1).argmin(axis=1)
        cost[:, end], periods[:, end], begin[:, end] = total[row, best], periods[row, best] + 1, best
    divisions = []
    for k, length in enumerate(lengths):
        found = [int(begin[k, length])] if length >= 2 * least else [0]
        while found[0]:
            found.insert(0, int(begin[k, found[0]]))
        divisions.append(found)
    return divisions


def sensor_level_changes(sensor: DataFrame) -> DataFrame:
    """Periods of steady level of each machine and measure, by the daily medians."""

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SERIES_AT_ONCE):
                rows = batch.iloc[at : at + SERIES_AT_ONCE]
                found = []
                divisions = steady_periods_of_all(list(rows["values"]))
                for machine, measure, day, values, starts in zip(rows["machine_id"], rows["measure"], rows["day"], rows["values"], divisions):
                    before = None
                    for a, b in zip(starts, [*starts[1:], len(values)]):
                        level = values[a:b].mean()
                        found.append((machine, measure, day[a], day[b - 1], b - a, level, None if before is None else level - before))
                        before = level
                yield pd.DataFrame(found, columns=["machine_id", "measure", "begin", "end", "days", "level", "change"])

    schema = "machine_id string, measure string, begin int, end int, days int, level double, change double"
    histories = _histories(_long(medians(_by_day(sensor), ["machine_id", "day"], MEASURES)))
    return histories.mapInPandas(divide, schema).select(
        "machine_id", "measure", F.date_from_unix_date("begin").alias("period_start"),
        F.date_from_unix_date("end").alias("period_end"), "days", "level", "change",
    )


def run_sensor_level_changes(spark: SparkSession, root: str) -> DataFrame:
    return sensor_level_changes(readings(spark, root))


# --- forecast of daily peaks -------------------------------------------------


def peak_forecasts(peaks: np.ndarray, day: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """For each day, the peak predicted from earlier days and the days to the first predicted breach (0: none).

    Damped exponential smoothing with a trend. Of a few smoothing weights, each day uses those
    that predicted best so far. An outlier counts up to three usual errors, so that one hot reading
    doesn't move the level.
    """
    weights = [(a, b) for a in (0.02, 0.05, 0.1, 0.2, 0.4) for b in (0.0, 0.05)]
    level_weight, trend_weight = np.array(weights).T
    damping = 0.9
    level, trend = np.full(len(weights), peaks[0]), np.zeros(len(weights))
    errors, usual = np.zeros(len(weights)), np.zeros(len(weights))
    forecast, breach = np.full(len(peaks), np.nan), np.zeros(len(peaks), int)
    for k in range(1, len(peaks)):
        best = int(errors.argmin())
        ahead = day[k] - day[k - 1] + np.arange(HORIZON_DAYS)
        path = level[best] + trend[best] * damping * (1 - damping**ahead) / (1 - damping)
        forecast[k] = path[0]
        above = np.flatnonzero(path > limit)
        breach[k] = above[0] + 1 if len(above) else 0
        steps = damping * (1 - damping ** (day[k] - day[k - 1])) / (1 - damping)
        expected = level + trend * steps
        error = peaks[k] - expected
        errors = errors * 0.98 + np.abs(error)
        bound = np.where(usual > 0, 3 * usual, np.inf)
        usual = np.where(usual > 0, 0.9 * usual + 0.1 * np.minimum(np.abs(error), bound), np.abs(error))
        new = expected + level_weight * np.clip(error, -bound, bound)
        trend = (1 - trend_weight) * trend * damping + trend_weight * (new - level)
        level = new
    return forecast, breach


def limit_breach_forecast(sensor: DataFrame, first_day: str = FIRST_FORECAST) -> DataFrame:
    """Predicted daily peaks from `first_day` on, and the days until one breaches its limit."""

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for k, (day, peaks) in enumerate(zip(rows["day"], rows["peaks"])):
                forecast, breach = peak_forecasts(peaks, day, LIMITS[rows["measure"].iloc[k]])
                yield pd.DataFrame(
                    {
                        "machine_id": rows["machine_id"].iloc[k],
                        "measure": rows["measure"].iloc[k],
                        "number": day,
                        "actual": peaks,
                        "forecast": forecast,
                        "days_to_breach": breach,
                    }
                )[LEAST_HISTORY:]

    history = _histories(_daily(sensor, F.max)).withColumnRenamed("values", "peaks")
    schema = "machine_id string, measure string, number int, actual double, forecast double, days_to_breach int"
    return (
        history.mapInPandas(predict, schema)
        .withColumns({"day": F.date_from_unix_date("number"), "days_to_breach": F.nullif("days_to_breach", F.lit(0))})
        .where(F.col("day") >= F.lit(first_day).cast("date"))
        .select("machine_id", "measure", "day", "actual", "forecast", "days_to_breach")
    )


def run_limit_breach_forecast(spark: SparkSession, root: str) -> DataFrame:
    return limit_breach_forecast(readings(spark, root))
