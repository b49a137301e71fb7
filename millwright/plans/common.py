"""Shared helpers for jobs: modes, raw inputs and report persistence."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from millwright.sources.storage import read_table, scratch_dir, write_table
from millwright.sources.tables import read_raw

log = logging.getLogger("millwright")

# "documented" follows the described behaviour (times parsed, downtime
# counted from filled units); "as_coded" reproduces the literal behaviour
# (time text compared as text, downtime counted after the fill).
MODES = ("documented", "as_coded")


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode


def raw(
    spark: SparkSession, root: str, name: str, arrival: bool = False, source_format: str = "parquet"
) -> DataFrame:
    return read_raw(spark, root, name, arrival, source_format)


def output_root(spark: SparkSession, out_root: str | None, purpose: str) -> str:
    return out_root if out_root else scratch_dir(spark, purpose)


def persist(df: DataFrame, path: str, fmt: str = "parquet", **kw) -> DataFrame:
    """Write `df` as the table at `path` and return the table read back.

    Reading the stored table back cuts the lineage: later steps start from
    files on shared storage, not from a recomputation of the whole plan.
    """
    write_table(df, path, fmt=fmt, **kw)
    return read_table(df.sparkSession, path, fmt=fmt)


def report_path(root: str, layer: str, name: str) -> str:
    return os.path.join(root, layer, name)
