"""Insert-only merges into a keyed table, safe to replay.

A keyed table is a folder partitioned by `_batch`, the number of the batch
that inserted each row. Beside it, a key index holds only the keys,
partitioned by key block and batch. Merging batch N:

1. keeps the first row per key within the batch, in stored order;
2. drops keys already present in batches before N: they are put before the
   batch's rows from the key index, restricted by partition filter to the key
   blocks that occur in the batch;
3. replaces partition `_batch=N` of the table, and partitions
   `(_block, _batch=N)` of the index, with what is left.

Ids that grow with arrival put a batch's new keys in a few recent blocks, so
the check reads a bounded slice of the index however long the history is.
Replaying batch N (after a crash, or on purpose) rewrites the same
partitions with the same rows, and merging the same rows again under a new
number inserts nothing, so the table never doubles or loses a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from millwright.operators.clean import dedup_keep_first
from millwright.sources.tables import ARRIVAL

BATCH = "_batch"
BLOCK = "_block"
NEW = "_new"
INDEX_SUFFIX = "_keys"

# Key blocks of a batch that are passed as a list; a batch with more joins them instead.
LISTED_BLOCKS = 10_000

# Keys per index block for integer keys: 2^20 consecutive ids.
BLOCK_BITS = 20


def key_block(c, dtype: str):
    """Index block of a key: a run of consecutive integer ids, or a hash bucket."""
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return F.coalesce(F.shiftright(c.cast("bigint"), BLOCK_BITS), F.lit(-1).cast("bigint"))
    return F.coalesce(F.pmod(F.xxhash64(c), F.lit(4096)), F.lit(-1).cast("bigint"))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_batch(df: DataFrame, target: str, batch_id: int) -> str:
    """Replace partition `_batch=batch_id` of `target`; an empty one keeps its schema. Returns its folder."""
    path = f"{target.rstrip('/')}/{BATCH}={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def merge_new_keys(
    batch: DataFrame,
    target: str,
    key: str,
    batch_id: int,
    order_by: str = ARRIVAL,
) -> DataFrame:
    """Insert the batch's unseen keys into `target` as partition `_batch=batch_id`.

    Returns the rows inserted by this batch (as read back from storage).
    """
    spark = batch.sparkSession
    block = key_block(F.col(key), batch.schema[key].dataType.simpleString())
    rows, order = batch, [order_by]
    index_path = target.rstrip("/") + INDEX_SUFFIX
    index = _stored(spark, index_path)
    if index is not None:
        # The batch's key blocks: a short list (about batch size / 2^20 plus a
        # few old blocks for late repeats), used as a partition filter so only
        # those index folders are read. A large backlog has too many to list.
        blocks = batch.select(block.alias(BLOCK)).distinct()
        listed = [r[0] for r in blocks.limit(LISTED_BLOCKS + 1).collect()]
        seen = index.where(F.col(BATCH) < F.lit(batch_id))
        if len(listed) <= LISTED_BLOCKS:
            seen = seen.where(F.col(BLOCK).isin(listed))
        else:
            seen = seen.join(blocks, BLOCK, "left_semi")
        # Stored keys come before the batch's rows, so one shuffle finds repeats of both kinds.
        rows = batch.withColumn(NEW, F.lit(True)).unionByName(
            seen.select(key, F.lit(False).alias(NEW)), allowMissingColumns=True
        )
        order = [NEW, order_by]
    fresh = dedup_keep_first(rows, [key], order)
    if index is not None:
        fresh = fresh.where(F.col(NEW)).drop(NEW)
    if order_by in fresh.columns:
        fresh = fresh.drop(order_by)
    inserted = spark.read.schema(fresh.schema).parquet(write_batch(fresh, target, batch_id))
    (
        inserted.select(key, block.alias(BLOCK), F.lit(batch_id).cast("bigint").alias(BATCH))
        # Each block's keys are brought together first, or every task would write a file into every block.
        .repartition(BLOCK)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BLOCK, BATCH)
        .parquet(index_path)
    )
    return inserted


def read_keyed(spark: SparkSession, target: str) -> DataFrame:
    """The merged table without its batch column."""
    return spark.read.parquet(target).drop(BATCH)
