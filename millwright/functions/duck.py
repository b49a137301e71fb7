"""Fragments of DuckDB SQL used by the check queries that test the jobs.

The check queries state each job's result independently of Spark; they
run in DuckDB over the raw tables registered as views under their names.
"""

from __future__ import annotations

# The four time layouts as full-text patterns and DuckDB strptime formats,
# in the order they are tried (see millwright.functions.timeparse).
_LAYOUTS = (
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"),
    (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", "%m/%d/%Y %H:%M:%S"),
    (r"\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}", "%d-%m-%Y %H:%M:%S"),
)


def parse_sql(col: str) -> str:
    """DuckDB expression: first layout that matches the whole text, else NULL."""
    arms = [
        f"CASE WHEN regexp_full_match({col}, '{rx}') THEN try_strptime({col}, '{fmt}') END"
        for rx, fmt in _LAYOUTS
    ]
    return f"coalesce({', '.join(arms)})"


def format_number_sql(col: str) -> str:
    arms = " ".join(
        f"WHEN regexp_full_match({col}, '{rx}') AND try_strptime({col}, '{fmt}') IS NOT NULL THEN {i}"
        for i, (rx, fmt) in enumerate(_LAYOUTS)
    )
    return f"CASE {arms} END"


def first_per_key_sql(table: str, key: str) -> str:
    """Rows of `table` that are the first in stored order for their key."""
    return (
        f"SELECT * EXCLUDE (pos_) FROM (SELECT *, row_number() OVER () AS pos_ FROM {table}) "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY pos_) = 1"
    )


BREACH_SQL = "(coalesce(temperature > 90, false) OR coalesce(vibration > 4.0, false) OR coalesce(pressure > 150, false))"
