"""Shared fixtures: a local Spark session, data folders and a result comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from millwright.sources.tables import RAW_TABLES


def data_dir(name: str) -> str:
    """Folder `name` (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("millwright-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        # Plans name the scanned folders in full, however long the temporary folder's path is.
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="millwright-ck-"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def raw_root():
    """The smallest folder of raw tables."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck_views():
    """Factory of DuckDB connections with the raw tables of a folder as views."""
    cons: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in RAW_TABLES:
                con.execute(
                    f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')"
                )
            cons[folder] = con
        return cons[folder]

    return get


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        f = float(v)
        return ("n", f)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("o", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, "", 0))
        elif kind == "n":
            out.append((1, "", -1e308 if math.isnan(v) else round(v, 6)))
        else:
            out.append((2, repr(v), 0))
    return out


def _close(a, b, rel):
    ka, va = a
    kb, vb = b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "n" and kb == "n":
        if math.isnan(va) or math.isnan(vb):
            return math.isnan(va) and math.isnan(vb)
        return math.isclose(va, vb, rel_tol=rel, abs_tol=rel)
    if ka == "l" and kb == "l":
        return len(va) == len(vb) and all(_close(x, y, rel) for x, y in zip(va, vb))
    return va == vb


def assert_rows_match(spark_rows, duck_rows, rel: float = 1e-9):
    """Multiset equality of two row lists; doubles compared with tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"column counts differ at row {i}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel), f"row {i} col {j}: spark {a} vs duckdb {b}"


def compare_with_sql(df, con, sql: str, rel: float = 1e-9):
    spark_rows = [tuple(r) for r in df.collect()]
    duck_rows = con.execute(sql).fetchall()
    assert_rows_match(spark_rows, duck_rows, rel)
    return len(spark_rows)
