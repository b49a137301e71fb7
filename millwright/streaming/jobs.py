"""Streaming jobs over sensor readings that arrive as Parquet files.

Each job reads a folder of arriving files with a declared schema and keeps its progress and state
in a checkpoint folder, so it can stop at any point and resume without losing or repeating input.

What must be remembered lies in Spark's own state store: the reading ids that have arrived, and the
latest reading of each machine. Ids are kept in packed blocks, a few bytes or less for each, so the
state stays small beside the readings. A micro-batch touches only the blocks and machines that occur
in it. Its result is stored as partition `_batch=N`, which a repeated micro-batch replaces. Hourly
sums and anomaly episodes of different micro-batches add up, so they are put together when they are
read, and a late reading lands in its own hour or episode.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DoubleType, StringType

from millwright.functions.duck import parse_sql
from millwright.functions.limits import ANOMALY_LABEL, any_breach
from millwright.functions.timeparse import parse_mixed
from millwright.operators.joins import enrich
from millwright.operators.merge import write_batch
from millwright.operators.timeseries import merge_intervals, sessionize
from millwright.sources.tables import ARRIVAL, RAW_SCHEMAS, file_position, with_arrival

SENSOR_SCHEMA = RAW_SCHEMAS["sensor_readings"]
RAW_COLUMNS = [f.name for f in SENSOR_SCHEMA.fields]

# Path of the file that a reading arrived in.
PATH = "_path"

# The ids seen are kept in blocks of 2^15 consecutive ids, which share this many places.
BLOCK_BITS = 15
BLOCKS = 8192


def sensor_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Arriving reading files with a declared schema and their stored position."""
    reader = spark.readStream.schema(SENSOR_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(source_dir).select(*RAW_COLUMNS, "_metadata", F.col("_metadata.file_path").alias(PATH))
    return with_arrival(rows).select(*RAW_COLUMNS, PATH, ARRIVAL)


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# --- raw-layer ingest --------------------------------------------------------


def start_sensor_ingest(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append arriving readings with lineage to the raw-layer sensor table.

    The file sink commits each micro-batch through its own log, so a
    restarted query neither loses nor repeats a batch. The load time is the
    micro-batch's time.
    """
    df = sensor_stream(spark, source_dir, max_files).select(*RAW_COLUMNS)
    df = df.withColumns(
        {"source_file": F.lit("sensor_readings.csv"), "ingestion_timestamp": F.current_timestamp()}
    )
    return _start(df.writeStream.format("parquet").outputMode("append").option("path", target),
                  checkpoint, available_now)


# --- jobs with state ---------------------------------------------------------


def _first_of_each(chunks: list[pd.DataFrame], seen: np.ndarray) -> pd.DataFrame:
    """The earliest row of each `_id` that is not in `seen`."""
    rows = pd.concat(chunks, ignore_index=True)
    ids = rows["_id"]
    keep = ~np.isin(ids.to_numpy(), seen)
    repeated = ids.duplicated(keep=False).to_numpy() & keep
    if repeated.any():
        again = rows.loc[repeated, ["_id", PATH, "_row"]]
        places = {path: place for place, path in enumerate(sorted(again[PATH].unique(), key=file_position))}
        again = again.assign(_place=again[PATH].map(places)).sort_values(["_place", "_row"])
        keep[again.index[again["_id"].duplicated()]] = False
    # Most rows stay, so they are copied only where some do not.
    return rows if keep.all() else rows[keep]


def _unseen(_: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first arrivals among one block's rows whose ids are not in its state, which then holds them."""
    seen = np.empty(0, np.int64)
    if state.exists:
        seen = np.cumsum(np.frombuffer(zlib.decompress(state.get[0]), np.int64))
    new, found, waiting = [], 0, 0
    for rows in chunks:
        new.append(rows)
        waiting += len(rows)
        # Chunks are put together each time the rows have doubled, so many repeats take little memory.
        if waiting > max(found, 100_000):
            new, waiting = [_first_of_each(new, seen)], 0
            found = len(new[0])
    first = _first_of_each(new, seen) if new else pd.DataFrame()
    if len(first):
        # Steps between sorted ids are mostly small and alike, so they take little room.
        ids = np.sort(np.append(seen, first["_id"].to_numpy()))
        state.update((zlib.compress(np.diff(ids, prepend=np.int64(0)).tobytes(), 1),))
        out = first[[c for c in first.columns if c not in ("_block", "_id", PATH, "_row", "_wanted")]]
        yield out if first["_wanted"].all() else out[first["_wanted"]]


def first_arrivals(stream: DataFrame, columns: Sequence[str] = RAW_COLUMNS, where: Column | None = None) -> DataFrame:
    """`columns` of the readings whose reading_id has not arrived before; null ids are one id.

    Of these, only those that meet `where` are passed on; the ids of the others count as arrived, too.

    The state is the set of ids seen, in blocks of consecutive ids. Ids that grow with arrival put a
    micro-batch into a few blocks; scattered ids share a fixed number of them.
    """
    block = F.pmod(F.xxhash64(F.shiftright("reading_id", BLOCK_BITS)), F.lit(BLOCKS))
    wanted = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    kinds = {f.name: f.dataType for f in SENSOR_SCHEMA.fields if f.name in columns}
    # pandas takes null and NaN for the same, so numbers travel without either, and `_gaps` has two bits for each column.
    sent, gaps, got = [], F.lit(0), []
    for k, (name, kind) in enumerate(kinds.items()):
        c = F.col(name)
        if isinstance(kind, StringType):
            sent.append(F.when(wanted, c).alias(name))
            got.append(c)
            continue
        nan = F.isnan(c) if isinstance(kind, DoubleType) else F.lit(False)
        sent.append(F.when(wanted & c.isNotNull() & ~nan, c).otherwise(F.lit(0).cast(kind)).alias(name))
        null_bit, nan_bit = 1 << 2 * k, 2 << 2 * k
        gaps = gaps + F.when(c.isNull(), null_bit).when(nan, nan_bit).otherwise(0)
        whole = F.when(F.col("_gaps").bitwiseAND(null_bit) == 0, c)
        if isinstance(kind, DoubleType):
            whole = F.when(F.col("_gaps").bitwiseAND(nan_bit) != 0, F.lit(float("nan"))).otherwise(whole)
        got.append(whole.alias(name))
    rows = stream.select(
        F.when(F.col("reading_id").isNotNull(), block).alias("_block"),
        F.coalesce("reading_id", F.lit(0)).alias("_id"), PATH, F.col(f"{ARRIVAL}.row").alias("_row"),
        wanted.alias("_wanted"), *sent, gaps.alias("_gaps"),
    )
    schema = ", ".join([*(f"{name} {kind.simpleString()}" for name, kind in kinds.items()), "_gaps int"])
    new = rows.groupBy("_block").applyInPandasWithState(_unseen, schema, "ids binary", "update", GroupStateTimeout.NoTimeout)
    return new.select(*got)


def _store_batches(
    df: DataFrame, target: str, checkpoint: str, available_now: bool, prepare: Callable[[DataFrame], DataFrame] = lambda b: b
) -> StreamingQuery:
    """Store what each micro-batch changes, after `prepare`, as a partition of `target`."""

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(prepare(batch), target, batch_id)
        batch.unpersist()

    return _start(df.writeStream.outputMode("update").foreachBatch(step), checkpoint, available_now)


def start_sensor_dedup(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Pass on only the first arrival of each reading id (into `state_dir/accepted`)."""
    new = first_arrivals(sensor_stream(spark, source_dir, max_files))
    return _store_batches(new, os.path.join(state_dir, "accepted"), checkpoint, available_now)


def deduplicated(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(state_dir, "accepted")).select(*RAW_COLUMNS)


def start_anomaly_stream(
    spark: SparkSession, source_dir: str, machines: DataFrame, state_dir: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Append first-arrival, out-of-limit readings with their machine type."""
    flagged = first_arrivals(sensor_stream(spark, source_dir, max_files), where=any_breach()).select(
        "reading_id", "machine_id", parse_mixed("timestamp").alias("timestamp"),
        "temperature", "vibration", "pressure", F.lit(ANOMALY_LABEL).alias("anomaly_flag"),
    )
    return _store_batches(
        flagged, os.path.join(state_dir, "anomalies"), checkpoint, available_now,
        lambda batch: enrich(batch, machines, "machine_id", ["machine_type"]),
    )


def anomalies(spark: SparkSession, state_dir: str) -> DataFrame:
    cols = ["machine_id", "reading_id", "timestamp", "temperature", "vibration", "pressure",
            "anomaly_flag", "machine_type"]
    return spark.read.parquet(os.path.join(state_dir, "anomalies")).select(*cols)


_HOURLY_MEASURES = ("temperature", "vibration", "pressure", "rpm")


def start_hourly_stream(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep sums of first-arrival readings per machine and hour; each micro-batch adds its own."""

    def sums(new: DataFrame) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("readings")]
        for m in _HOURLY_MEASURES:
            v = F.col(m).cast("double")
            aggs += [F.count(v).alias(f"n_{m}"), F.sum(v).alias(f"s_{m}")]
        return new.groupBy("machine_id", F.date_trunc("hour", "ts").alias("hour_start")).agg(*aggs)

    columns = ["machine_id", "timestamp", *_HOURLY_MEASURES]
    new = first_arrivals(sensor_stream(spark, source_dir, max_files), columns).withColumn("ts", parse_mixed("timestamp"))
    target = os.path.join(state_dir, "hourly_sums")
    return _store_batches(new.where(F.col("ts").isNotNull()), target, checkpoint, available_now, sums)


def hourly(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current hourly averages: the sums of all micro-batches combined; one NaN makes a mean NaN."""
    sums = ["readings", *[f"{kind}_{m}" for m in _HOURLY_MEASURES for kind in ("n", "s")]]
    stored = spark.read.parquet(os.path.join(state_dir, "hourly_sums"))
    total = stored.groupBy("machine_id", "hour_start").agg(*[F.sum(c).alias(c) for c in sums])
    means = [F.try_divide(f"s_{m}", f"n_{m}").alias(f"avg_{m}") for m in _HOURLY_MEASURES]
    return total.select("machine_id", "hour_start", "readings", *means)


def start_latest_state_stream(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep each machine's latest reading by time, late arrivals included.

    The state has one row per machine; each micro-batch passes on those of the machines it touches.
    """
    rows = sensor_stream(spark, source_dir, max_files).withColumn("ts", parse_mixed("timestamp"))
    rows = rows.where(F.col("ts").isNotNull() & F.col("reading_id").isNotNull())
    # Smaller is better: later time, then higher reading_id, then earlier arrival.
    place = F.struct(
        F.negative(F.unix_micros("ts")).alias("time"), F.negative("reading_id").alias("id"),
        F.current_timestamp().alias("seen"), F.col(ARRIVAL).alias("arrival"),
    )
    value = F.struct("reading_id", "ts", "temperature", "vibration", "pressure")
    rows = rows.select("machine_id", place.alias("place"), value.alias("value"))
    best = rows.groupBy("machine_id").agg(F.min("place").alias("place"), F.min_by("value", "place").alias("value"))
    return _store_batches(best, os.path.join(state_dir, "latest_state"), checkpoint, available_now)


def latest_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The best of what the micro-batches passed on for each machine."""
    stored = spark.read.parquet(os.path.join(state_dir, "latest_state"))
    best = stored.groupBy("machine_id").agg(F.min_by("value", "place").alias("value"))
    return best.select(
        "machine_id",
        F.col("value.reading_id").alias("last_reading_id"),
        F.col("value.ts").alias("last_time"),
        F.col("value.temperature").alias("temperature"),
        F.col("value.vibration").alias("vibration"),
        F.col("value.pressure").alias("pressure"),
    )


def start_episode_stream(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None, gap_seconds: int = 1800,
) -> StreamingQuery:
    """Turn first-arrival, out-of-limit readings into episodes per machine.

    Each micro-batch stores the episodes that its own readings make. A later reading can only
    join episodes, never split them, so `episodes` merges them in any order of arrival.
    """
    new = first_arrivals(sensor_stream(spark, source_dir, max_files), ["machine_id", "timestamp"], any_breach())
    new = new.select("machine_id", parse_mixed("timestamp").alias("ts")).where(F.col("ts").isNotNull())
    return _store_batches(
        new, os.path.join(state_dir, "episodes"), checkpoint, available_now,
        # Episodes read the batch several times, which must not go through the state again.
        lambda batch: sessionize(batch.persist(), ["machine_id"], "ts", gap_seconds),
    )


def episodes(spark: SparkSession, state_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Current episodes of every machine."""
    stored = spark.read.parquet(os.path.join(state_dir, "episodes")).drop("_batch")
    return merge_intervals(stored, ["machine_id"], "episode_start", "episode_end", "flagged_readings", gap_seconds)


# Independent DuckDB statement of the final latest-state table over the raw
# readings, used by the tests.
MACHINE_LATEST_STATE_SQL = f"""
SELECT machine_id, reading_id, ts, temperature, vibration, pressure FROM (
  SELECT *, {parse_sql('timestamp')} AS ts, row_number() OVER () AS pos_ FROM sensor_readings)
WHERE ts IS NOT NULL AND reading_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY ts DESC, reading_id DESC, pos_) = 1
"""
