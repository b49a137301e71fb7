"""Event patterns that tend to come before a failure.

Limit breaches and maintenance issues of one machine and week form a sequence of days. A pattern is up
to three of them on ever later days. Its share of weeks that are followed by a corrective event tells
whether it is an early sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.limits import LIMITS, breach
from millwright.functions.text import normalize_key
from millwright.plans.maintenance import events, timed_events
from millwright.plans.reliability import PREVENTIVE
from millwright.plans.sensor import readings, timed

LEAST_SHARE = 0.01  # of all sequences that a reported pattern occurs in
LONGEST = 3


def _patterns(items: str, longest: int) -> Column:
    """All distinct patterns of the (day, item) pairs in a column, the empty one included."""
    found = [F.transform(items, lambda x: F.struct(x["day"].alias("day"), x["item"].alias("text")))]
    for _ in range(longest - 1):

        def extended(p: Column) -> Column:
            later = F.filter(items, lambda x: x["day"] > p["day"])
            return F.transform(later, lambda x: F.struct(x["day"].alias("day"), F.concat(p["text"], F.lit(" > "), x["item"]).alias("text")))

        found.append(F.array_distinct(F.flatten(F.transform(found[-1], extended))))
    return F.array_distinct(F.concat(F.array(F.lit("")), *[f["text"] for f in found]))


def failure_precursor_patterns(sensor: DataFrame, maintenance: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Patterns in at least `least_share` of all machine-weeks, with how often a corrective event follows.

    Weeks start on Monday. Those whose next week isn't fully on record are left out.
    """
    flags = [F.when(F.bool_or(breach(m, limit)), F.lit(f"high {m}")).alias(m) for m, limit in LIMITS.items()]
    breaches = timed(sensor).groupBy("machine_id", F.to_date("ts").alias("day")).agg(*flags)
    breaches = breaches.select("machine_id", "day", F.explode(F.array_compact(F.array(*LIMITS))).alias("item"))
    timed_ = timed_events(maintenance).withColumn("day", F.to_date("event_time"))
    last = timed_.agg(F.max("day")).first()[0]
    issues = timed_.select("machine_id", "day", normalize_key("issue_type").alias("item")).where("item is not null")

    week = F.to_date(F.date_trunc("week", "day")).alias("week")
    failed = issues.where(F.col("item") != PREVENTIVE).select("machine_id", F.date_sub(week, 7).alias("week")).distinct()
    items = breaches.union(issues).distinct().select("machine_id", week, "day", "item")
    items = items.where(F.date_add("week", 6 + 7) <= F.lit(last).cast("date"))
    weeks = items.groupBy("machine_id", "week").agg(F.collect_list(F.struct("day", "item")).alias("items"))
    weeks = weeks.join(failed.withColumn("failed", F.lit(True)), ["machine_id", "week"], "left")

    counts = weeks.select("failed", F.explode(_patterns("items", LONGEST)).alias("pattern")).groupBy("pattern").agg(
        F.count("*").alias("weeks"), F.count("failed").alias("failures")
    )
    # The empty pattern is in every sequence, so its counts are the totals.
    every = Window.partitionBy(F.lit(0))
    empty = F.col("pattern") == ""
    share = F.col("failures") / F.col("weeks")
    return (
        counts.withColumns({"all": F.max(F.when(empty, F.col("weeks"))).over(every), "usual": F.max(F.when(empty, share)).over(every)})
        .where(~empty & (F.col("weeks") >= F.col("all") * least_share))
        .select("pattern", "weeks", "failures", share.alias("failure_share"), F.try_divide(share, "usual").alias("lift"))
    )


def run_failure_precursor_patterns(spark: SparkSession, root: str) -> DataFrame:
    return failure_precursor_patterns(readings(spark, root), events(spark, root))
