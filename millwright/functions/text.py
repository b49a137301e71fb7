"""Key normalisation for free-text categories and machine tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: str | Column) -> Column:
    """Surrounding white space removed and lower-cased; null stays null."""
    return F.lower(F.regexp_replace(_c(c), _EDGE_SPACE, ""))


def strip_upper(c: str | Column) -> Column:
    """Surrounding white space removed and upper-cased; null stays null."""
    return F.upper(F.regexp_replace(_c(c), _EDGE_SPACE, ""))
