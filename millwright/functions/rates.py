"""Two-place percentages, as the reports store them.

Both divide in double precision, multiply by 100 and then round half up
into decimal(5,2). A value above 999.99 does not fit and becomes null;
`try_cast` gives that result whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percentage(num: str | Column, den: str | Column) -> Column:
    """num / den * 100 as decimal(5,2); null if an input is null or den is 0."""
    ratio = F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
    return (ratio * F.lit(100)).try_cast("decimal(5,2)")


def rate_or_zero(num: str | Column, den: str | Column) -> Column:
    """Like `percentage`, but 0.00 when den is 0 or null, even if num is not."""
    den_c = _c(den)
    ratio = F.when(den_c != 0, _c(num).cast("double") / den_c.cast("double")).otherwise(F.lit(0.0))
    return (ratio * F.lit(100)).try_cast("decimal(5,2)")
