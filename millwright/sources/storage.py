"""Layer tables stored by path, and scratch space on shared storage.

A layer table lives at `<root>/<layer>/<name>`. Writes replace the whole
table; when a table already exists, a write whose column names or types
differ is refused, which is the schema enforcement a table format would
give. Parquet is the default format; any Spark format name can be passed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class SchemaMismatchError(ValueError):
    """A write would change the stored table's column names or types."""


def layer_path(root: str, layer: str, name: str) -> str:
    return os.path.join(root, layer, name)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The checkpoint directory (`spark.checkpoint.dir`) is shared storage that
    every executor can reach, unlike a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return os.path.join(str(base), f"{purpose}-{uuid.uuid4().hex[:12]}")


def _fields(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    check_schema: bool = True,
) -> None:
    """Replace the table at `path` with `df`.

    If a table is already stored there and `check_schema` is set, its column
    names and types must equal those of `df`. Partitioned writes replace
    every partition (static overwrite).
    """
    spark = df.sparkSession
    if check_schema:
        try:
            stored = spark.read.format(fmt).load(path)
        except AnalysisException:
            stored = None
        if stored is not None:
            want, have = _fields(stored), _fields(df)
            if partition_by:
                want = sorted(want)
                have = sorted(have)
            if want != have:
                raise SchemaMismatchError(
                    f"table at {path} has columns {want}; refusing to write {have}"
                )
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def file_inventory(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per data file of a stored table that holds rows.

    Names and sizes come from the scan's own file metadata, so the listing
    is a distributed aggregate rather than a driver-side directory walk.
    """
    df = spark.read.format(fmt).load(path)
    return (
        df.select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_size").alias("file_size"),
        )
        .groupBy("file_name", "file_size")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
