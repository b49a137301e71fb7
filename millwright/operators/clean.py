"""Cleaning operators: lineage tags, casts, null fills and keep-first dedup."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from millwright.sources.tables import ARRIVAL

_ROW_NUMBER = "_keep_rank"


def add_lineage(
    df: DataFrame, source_file: str, ingested_at: dt.datetime | None = None
) -> DataFrame:
    """Append `ingestion_timestamp` and `source_file`, changing nothing else.

    `current_timestamp()` is fixed once per query, so every row of one write
    gets the same load time, and a retried task writes that same value.
    """
    ts = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return df.withColumns({"ingestion_timestamp": ts, "source_file": F.lit(source_file)})


def cast_columns(df: DataFrame, types: Mapping[str, str | DataType]) -> DataFrame:
    """Cast the named columns in place; other columns pass through.

    Casts never fail: a value that does not convert becomes null. Text such
    as '12.0' headed for an integer column is read through double if it is no integer.
    """
    current = {f.name: f.dataType for f in df.schema.fields}
    exprs: dict[str, Column] = {}
    for name, target in types.items():
        t = target if isinstance(target, DataType) else None
        c = F.col(name)
        src = current[name]
        target_str = target if isinstance(target, str) else target.simpleString()
        if isinstance(src, StringType) and (
            (t is not None and isinstance(t, IntegralType))
            or target_str in ("bigint", "int", "smallint", "tinyint", "long")
        ):
            exprs[name] = F.coalesce(c.try_cast(target), c.try_cast("double").try_cast(target))
        else:
            exprs[name] = c.try_cast(target)
    return df.withColumns(exprs)


def fill_nulls(
    df: DataFrame, defaults: Mapping[str, object], flag: Iterable[str] = ()
) -> DataFrame:
    """Replace nulls in the named columns; NaN is not null and is kept.

    For each column in `flag`, a boolean `<name>_imputed` records where a
    value was filled. A stored 0 is not marked.
    """
    flags = {f"{c}_imputed": F.col(c).isNull() for c in flag}
    fills = {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    return df.withColumns(flags).withColumns(fills)


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: str | Column | Sequence[str] = ARRIVAL
) -> DataFrame:
    """Keep the first row per key in the given order; all null keys are one key.

    `row_number() == 1` per key lets Catalyst insert a group limit on both
    sides of the shuffle, so repeated keys are cut down before they move.
    A struct to order by is taken apart, so that of a position only the parts that differ
    between rows are shuffled and sorted.
    """
    order = []
    for c in [order_by] if isinstance(order_by, str | Column) else order_by:
        if isinstance(c, str) and isinstance(df.schema[c].dataType, StructType):
            order += [F.col(c).getField(name) for name in df.schema[c].dataType.names]
        else:
            order.append(F.col(c) if isinstance(c, str) else c)
    w = Window.partitionBy(*keys).orderBy(*[c.asc() for c in order])
    out = df.withColumn(_ROW_NUMBER, F.row_number().over(w)).where(F.col(_ROW_NUMBER) == 1)
    return out.drop(_ROW_NUMBER)
