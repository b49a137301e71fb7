"""Mixing document sources to target weights.

Sources get a target number of words by weight, which is cut into blocks of 256 words and one last
partial block. The blocks of a source are apportioned to its shards by Sainte-Laguë's rule: each
goes to the shard with the highest quotient of its words and twice its blocks so far plus one. So every
shard gives its share however large the source is. In a shard, documents stand in a seeded order on a
ring; the shard gives the blocks from a seeded one onwards, so a quota beyond one round repeats all
documents equally.

The table of sources stays in Spark, so there may be as many as there are web domains.

Defined results: null texts and texts without words have size 0, and nothing is taken from
them. Documents without source form a source of their own. Repeated rows count each time.
The same input gives the same mix on every run. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.text import stored, words
from millwright.sources.tables import read_raw

BLOCK_WORDS = 256


def numbered(sources: DataFrame) -> DataFrame:
    """`sources` with `number`, from 0, by code point of the source and null last.

    Each task numbers a range of the sources; only the sizes of the ranges are added up in one place.
    """
    order = F.col("source").asc_nulls_last()
    ranges = sources.repartitionByRange(order).sortWithinPartitions(order)
    ranges = stored(ranges.withColumn("id", F.monotonically_increasing_id()), "mix-sources")
    ranges = ranges.withColumns({"range": F.shiftright("id", 33), "nth": F.col("id").bitwiseAND(F.lit((1 << 33) - 1))})
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(before, F.lit(0)).alias("start"))
    return ranges.join(starts, "range").withColumn("number", F.col("start") + F.col("nth")).drop("id", "range", "nth", "start")


def with_targets(sources: DataFrame, most: float) -> DataFrame:
    """`sources` (size, weight) with `target`: all sizes together, split by weight.

    No target is above `most` times its size; the excess is reshared among the others.
    """
    level, known = float("inf"), -1
    capped = most * F.col("size")
    total = sources.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    while True:
        # Sources that the last level would take more than they may give are full.
        full = capped < F.lit(level) * F.col("weight") if known >= 0 else F.lit(False)
        row = sources.agg(
            F.count_if(full).alias("full"), F.sum(F.when(full, capped)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        if row["full"] == known or not row["open"]:
            return sources.withColumn("target", F.when(full, capped).otherwise(F.lit(level) * F.col("weight")))
        known, level = row["full"], (total - (row["given"] or 0.0)) / row["open"]


def sainte_lague(claims: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats per claim by highest quotients, at most `most` each.

    Seats that each claim is sure to get are given at once; only about one per claim is
    then decided quotient by quotient.
    """
    claims, most = np.asarray(claims, float), np.asarray(most, np.int64)
    seats = int(min(seats, most.sum()))
    low, high = 0.0, (2.0 * seats + 1) / max(claims[claims > 0].min(initial=np.inf), 1e-300) if seats else 0.0

    def given(rate: float) -> np.ndarray:
        # All seats whose quotient, claim / (2 k + 1), is at least 1 / rate.
        return np.minimum(np.floor((claims * rate + 1) / 2), most).astype(np.int64)

    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if given(middle).sum() <= seats else (low, middle)
    won = given(low)
    queue = [(-c / (2 * w + 1), i) for i, (c, w, m) in enumerate(zip(claims.tolist(), won.tolist(), most.tolist())) if w < m and c > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        won[i] += 1
        if won[i] < most[i]:
            heapq.heappush(queue, (-claims[i] / (2 * won[i] + 1), i))
    return won


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    most: float = 3.0,
    shard_documents: int = 4096,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes from each document.

    `docs` needs doc_id, source and text; `weights` go to the sources by code point, null
    last, again and again. Returns doc_id, text_key (a hash of text and source that tells rows with
    one doc_id apart), size, source_size, target (the source's) and taken.
    """
    sized = stored(
        docs.select("doc_id", "source", F.xxhash64("text", "source").alias("text_key"), F.size(words(F.col("text"))).cast("long").alias("size")),
        "mix-sizes",
    )
    sources = numbered(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    plan = with_targets(stored(sources.withColumn("weight", weight), "mix-weights"), most).select(
        F.col("source").alias("plan_source"),
        F.col("size").alias("source_size"),
        "target",
        F.least(F.round("target"), F.floor(most * F.col("size"))).cast("long").alias("words"),
        F.ceil(F.col("docs") / shard_documents).alias("shards"),
    )
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn(
        "place", F.xxhash64(F.lit(seed), "doc_id", "text_key")
    )
    placed = placed.withColumn("shard", F.pmod("place", "shards")).drop("source")
    cells = placed.groupBy("plan_source", "shard", "words").agg(F.sum("size").alias("ring"))

    def apportion(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("shard")
        ring, wanted = own["ring"].to_numpy(), int(own["words"].iloc[0])
        quota = BLOCK_WORDS * sainte_lague(ring, wanted // BLOCK_WORDS, np.floor(most * ring / BLOCK_WORDS))
        # What is left, less than a block unless the shards are nearly used up, goes word by word.
        own["quota"] = quota + sainte_lague(ring, wanted - int(quota.sum()), np.floor(most * ring) - quota)
        return own[["plan_source", "shard", "ring", "quota"]]

    shares = cells.groupBy("plan_source").applyInPandas(apportion, "plan_source string, shard long, ring long, quota long")
    shares = stored(shares, "mix-shards").selectExpr("plan_source s", "shard h", "ring", "quota")
    order = Window.partitionBy("plan_source", "shard").orderBy("place", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    on_ring = placed.withColumn("start", F.coalesce(F.sum("size").over(order), F.lit(0)))
    same = F.col("plan_source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("h"))
    blocks = F.greatest(F.ceil(F.col("ring") / BLOCK_WORDS), F.lit(1))
    first = BLOCK_WORDS * F.pmod(F.xxhash64(F.lit(seed), "shard", "plan_source"), blocks)
    # Whole rounds take everything; the rest runs from block `first` on and may pass the ring's end.
    return (
        on_ring.join(shares, same)
        .withColumn("first", first)
        .withColumn("rest", F.when(F.col("ring") > 0, F.expr("quota % ring")).otherwise(0))
        .withColumn("rounds", F.when(F.col("ring") > 0, F.expr("quota div ring")).otherwise(0))
        .withColumn("once", F.expr("greatest(0, least(start + size, first + rest) - greatest(start, first))"))
        .withColumn("again", F.expr("greatest(0, least(start + size, first + rest - ring) - start)"))
        .selectExpr("doc_id", "text_key", "size", "source_size", "target", "rounds * size + once + again as taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as whole documents: `docs` with each row repeated or left out.

    A document appears as often as its words are taken, rounded to the nearest whole number.
    Only the documents at the two edges of a shard's quota are rounded, so a shard misses its
    quota by half of each at most. Columns are unchanged.
    """
    times = F.expr("(2 * taken + size) div (2 * size)")
    taken = stored(mix(docs, **options), "mix").where("taken > 0").withColumn("times", times).where("times > 0")
    copies = taken.selectExpr(
        "doc_id _mix_id",
        "text_key _mix_text",
        "cast(times as int) _mix_times",
        "row_number() over (partition by doc_id, text_key order by taken) _mix_nth",
    )
    rows = docs.withColumn("_mix_key", F.xxhash64("text", "source"))
    nth = F.row_number().over(Window.partitionBy("doc_id", "_mix_key").orderBy("doc_id"))
    same = (
        F.col("doc_id").eqNullSafe(F.col("_mix_id"))
        & (F.col("_mix_key") == F.col("_mix_text"))
        & (F.col("_mix_row") == F.col("_mix_nth"))
    )
    chosen = rows.withColumn("_mix_row", nth).join(copies, same)
    spread = chosen.withColumn("_mix_copy", F.explode(F.expr("sequence(1, _mix_times)")))
    return spread.select(*[F.col(f"`{c}`") for c in docs.columns])


def run_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents under `root`: sizes, targets and words taken."""
    return mix(read_raw(spark, root, "documents")).drop("text_key")
