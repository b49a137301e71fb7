"""Fixed sensor limits and the breach tests built on them.

A reading breaches a limit when the measure is strictly above it. A null
measure never breaches. Spark orders NaN above every number, so a NaN
measure always breaches, which is the wanted fault behaviour for a sensor
that reports garbage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper limits of normal operation: temperature in degrees C, vibration in mm/s,
# pressure in PSI.
LIMITS: dict[str, float] = {"temperature": 90.0, "vibration": 4.0, "pressure": 150.0}

# The label attached to every flagged reading.
ANOMALY_LABEL = "potential_fault_detected"


def breach(measure: str, limit: float) -> Column:
    """True when the measure is strictly above the limit; false for null.

    The test is deliberately not a bare comparison that Parquet could take as
    a pushed predicate: row-group statistics written by some writers leave
    NaN out of min/max, so a pushed `> limit` would skip row groups whose only
    breach is a NaN. The test runs right after the scan instead, which still
    reads only the measure columns.
    """
    return F.coalesce(F.col(measure) > F.lit(limit), F.lit(False))


def any_breach(limits: Mapping[str, float] = LIMITS) -> Column:
    """True when at least one measure breaches its limit."""
    out = None
    for m, lim in limits.items():
        b = breach(m, lim)
        out = b if out is None else (out | b)
    return out


def breach_count(limits: Mapping[str, float] = LIMITS) -> Column:
    """Number of limits the reading breaches."""
    out = None
    for m, lim in limits.items():
        b = breach(m, lim).cast("int")
        out = b if out is None else (out + b)
    return out
