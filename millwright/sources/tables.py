"""The four raw equipment tables and their stored (arrival) order.

Raw files are written in arrival order, and several cleaning rules keep
"the first row in stored order". Spark gives no row order after a scan, so
the order is made explicit from the scan's own file metadata: by folder, then by
write, then by part number and row. The files of one write share an identifier in
their names, and writes into the same folder follow each other by the time of their
earliest file. The position is the same on every re-execution of a task (so a lost
executor recomputes the same answer) and does not depend on how files are split into
partitions. A CSV file has no row index, but is read from start to end by one task, so a
running number serves.
"""

from __future__ import annotations

import os
import re
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from millwright.sources.csv import read_csv

# Name of the column that holds a row's stored position: struct(folder, written, part, file, row).
ARRIVAL = "_arrival"

# Names of files that Spark wrote: part number, then an identifier of the write.
_PART = r"^part-(\d+)"
_WRITE = r"^part-\d+-([0-9a-f-]{36})"

# Raw input tables as the sources deliver them: column names and types.
RAW_SCHEMAS: dict[str, StructType] = {
    "machines": StructType(
        [
            StructField("machine_id", StringType()),
            StructField("machine_type", StringType()),
            StructField("plant_location", StringType()),
            StructField("manufacturer", StringType()),
            StructField("install_date", StringType()),
        ]
    ),
    "sensor_readings": StructType(
        [
            StructField("reading_id", LongType()),
            StructField("machine_id", StringType()),
            StructField("timestamp", StringType()),
            StructField("temperature", DoubleType()),
            StructField("vibration", DoubleType()),
            StructField("pressure", DoubleType()),
            StructField("rpm", LongType()),
        ]
    ),
    "maintenance_logs": StructType(
        [
            StructField("log_id", LongType()),
            StructField("machine_id", StringType()),
            StructField("maintenance_date", StringType()),
            StructField("issue_type", StringType()),
            StructField("downtime_hours", DoubleType()),
            StructField("notes", StringType()),
        ]
    ),
    "production_output": StructType(
        [
            StructField("record_id", LongType()),
            StructField("machine_id", StringType()),
            StructField("date", DateType()),
            StructField("units_produced", LongType()),
            StructField("defect_count", LongType()),
        ]
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def table_path(root: str, name: str, source_format: str = "parquet") -> str:
    """Location of raw table `name` under `root`: a file or folder such as name.parquet."""
    return os.path.join(root, f"{name}.{source_format}")


def with_arrival(df: DataFrame, indexed: bool = True) -> DataFrame:
    """Add the stored position of every row as column `_arrival`.

    Must be applied directly to a file scan. Ordering by the struct orders by folder, write,
    part number and row. Parts of the position that are the same for all files stay null, so
    that rows carry no long paths through a shuffle. `indexed` tells that the format numbers
    its rows, as Parquet does. On a stream, files of several writes that arrive in one folder
    and in one micro-batch are ordered by part number alone.
    """
    name, path = F.col("_metadata.file_name"), F.col("_metadata.file_path")
    folder, text = F.regexp_extract(path, "^(.*)/", 1), F.lit(None).cast("string")
    position = {
        "folder": folder,
        "written": F.lit(None).cast("timestamp"),
        "part": F.nullif(F.regexp_extract(name, _PART, 1), F.lit("")).cast("bigint"),
        "file": name,
    }
    if not df.isStreaming:
        files = [f.rpartition("/") for f in df.inputFiles()]
        parts = [re.match(_PART, f) for _, _, f in files]
        if all(re.match(_PART + "-", f) for _, _, f in files):
            # For names of this form, which Spark writes, the number is found without a regular expression for each row.
            position["part"] = F.substring_index(F.substring(name, 6, 1000), "-", 1).cast("bigint")
        writes = {(d, w and w[1]) for d, w in ((d, re.match(_WRITE, f)) for d, _, f in files)}
        if len({d for d, _ in writes}) < len(writes):
            df, position["written"] = _with_write_time(df, folder, F.regexp_extract(name, _WRITE, 1))
        elif len(writes) <= 1:
            position["folder"] = text
            if len(files) <= 1 or (all(parts) and len({int(p[1]) for p in parts}) == len(files)):
                position["file"] = text
            if len(files) <= 1:
                position["part"] = F.lit(None).cast("bigint")
    if indexed:
        position["row"] = F.col("_metadata.row_index")
    else:
        position["block"] = F.col("_metadata.file_block_start")
        position["row"] = F.monotonically_increasing_id()
    arrival = F.struct(*[c.alias(k) for k, c in position.items()])
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in ("_metadata", "_write_time")], arrival.alias(ARRIVAL))


def file_position(path: str) -> tuple[str, int, str]:
    """Folder, part number (-1: none) and name of a file: the order of `with_arrival` for files on a stream."""
    folder, _, name = path.rpartition("/")
    part = re.match(_PART, name)
    return folder, int(part[1]) if part else -1, unquote(name)


def _with_write_time(df: DataFrame, folder: Column, write: Column) -> tuple[DataFrame, Column]:
    """Join the time of the earliest file of each row's write; only file metadata is read for it."""
    modified = F.col("_metadata.file_modification_time")
    times = df.groupBy(folder.alias("_f"), write.alias("_w")).agg(F.min(modified).alias("_write_time"))
    joined = df.select("*", "_metadata", folder.alias("_f"), write.alias("_w")).join(times, ["_f", "_w"], "left")
    return joined.drop("_f", "_w"), F.col("_write_time")


def in_arrival_order(df: DataFrame) -> DataFrame:
    """Rows dealt and sorted by `_arrival`, which is dropped.

    Written next, the part files hold the rows in arrival order, however many files the
    input had and the output gets. Spark reads the pieces of a single file in order, so such
    an input is neither sampled nor moved.
    """
    if len(df.inputFiles()) <= 1:
        return df.drop(ARRIVAL)
    # Single columns, as the parts of a position that are the same for all rows then drop out of the shuffle.
    position = {f"{ARRIVAL}_{name}": F.col(ARRIVAL).getField(name) for name in df.schema[ARRIVAL].dataType.names}
    rows = df.withColumns(position).drop(ARRIVAL)
    return rows.repartitionByRange(*position).sortWithinPartitions(*position).drop(*position)


def read_raw(
    spark: SparkSession, root: str, name: str, arrival: bool = False, source_format: str = "parquet"
) -> DataFrame:
    """Read raw table `name` from folder `root` as stored, from Parquet or headered CSV.

    With `arrival=True` the stored position is added as `_arrival`, which the
    keep-first deduplication orders by.
    """
    path = table_path(root, name, source_format)
    if source_format == "csv":
        return read_csv(spark, path, RAW_SCHEMAS[name], prepare=partial(with_arrival, indexed=False) if arrival else None)
    df = spark.read.parquet(path)
    return with_arrival(df) if arrival else df
