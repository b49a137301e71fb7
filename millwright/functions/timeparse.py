"""Parsing of time text written in several formats.

The sources write reading and event times as text in four layouts. A value
is parsed by the first layout that matches the whole text and names a real
calendar time; anything else (blanks, words, impossible dates, surrounding
spaces) becomes null. Parsing is a pure column expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four time layouts found in the raw files, in the order they are tried.
TIME_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "dd-MM-yyyy HH:mm:ss",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def layout_regex(fmt: str) -> str:
    """Full-text regular expression of a fixed-width pattern: letters become digits."""
    out = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "'":
            j = fmt.index("'", i + 1)
            out.append(re.escape(fmt[i + 1 : j]))
            i = j + 1
        elif ch.isalpha():
            out.append("[0-9]")
            i += 1
        else:
            out.append(re.escape(ch))
            i += 1
    return "^" + "".join(out) + "$"


def _attempt(c: Column, fmt: str) -> Column:
    """Parse with `fmt` only when the text has that exact layout.

    The layout test is a cheap regular expression; the strict parse then only
    runs once per value and only has to reject impossible calendar dates.
    """
    return F.when(c.rlike(layout_regex(fmt)), F.try_to_timestamp(c, F.lit(fmt)))


def parse_mixed(c: str | Column, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """Timestamp from text in the first fitting format, else null.

    `try_to_timestamp` returns null instead of raising, whatever the ANSI
    setting, so bad text never fails a job. Patterns are strict: every
    field must have its full width and the date must exist.
    """
    c = _col(c)
    return F.coalesce(*[_attempt(c, f) for f in formats])


def format_number(c: str | Column, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """0-based position of the first format that parses the text, else null."""
    c = _col(c)
    branches = None
    for i, f in enumerate(formats):
        cond = _attempt(c, f).isNotNull()
        branches = F.when(cond, F.lit(i)) if branches is None else branches.when(cond, F.lit(i))
    return branches.cast("int")


def format_label(c: str | Column, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """The matching pattern text, 'null' for null text, else 'unparseable'."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit("null"))
    for f in formats:
        expr = expr.when(_attempt(c, f).isNotNull(), F.lit(f))
    return expr.otherwise(F.lit("unparseable"))
