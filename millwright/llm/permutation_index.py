"""Nearest neighbours by inner product with a permutation index.

A few vectors serve as pivots. Every vector is represented by the order in which its nearest
pivots come, and is posted in the file of each of them together with its place there. A
query adds up, from its own nearest pivots' files, how far apart the places are (Spearman's
footrule). The vectors with the smallest sums are then ranked by exact inner products.

The index is made of blocks, each with its own pivot files. A block goes to one task once, and the
queries pass by it some thousands at a time, so a task holds one block at any size of the table.
Equal vectors count as one in a block's files, so many copies can't crowd out other candidates.

Defined results: vectors that are null, zero, or have null or non-finite parts take no part,
and neither do vectors whose length differs from most pivots'. Ties go to the smaller id. With
few candidates, all are returned. Only a row with the query's own id is left out. Of rows that share
an id, the one with the smallest vector, part by part, counts, so no neighbour comes up twice.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.text import stored
from millwright.sources.tables import read_raw

PIVOTS = 256
POSTED = 32  # nearest pivots that a vector is posted with
CANDIDATE_SHARE = 0.25  # of a block's vectors, reranked for each query
BLOCK_ROWS = 32_768
LEAST_BLOCKS = 8  # so that small tables are searched by several tasks


def valid_vectors(table: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be compared."""
    v = F.col("embedding")
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return table.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null").where(good)


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """`pivots` distinct vectors, those with the least hashes of their content."""
    key = F.xxhash64("embedding")
    distinct = vectors.agg(F.approx_count_distinct(key)).first()[0]
    # Four times as many as needed pass; only they are compared and sorted.
    share = min(1.0, 4 * pivots / max(1, distinct))
    low = vectors.where(key <= F.lit(min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))))
    drawn = low.select("embedding").distinct().orderBy(key).limit(pivots).collect()
    rows = [np.array(r[0], np.float64) for r in drawn]
    size = max(map(len, rows), key=[len(r) for r in rows].count, default=0)
    kept = [r for r in rows if len(r) == size]
    return np.array(kept).reshape(len(kept), size)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, in order."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :POSTED]


def pivot_files(near: np.ndarray, pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot, the vectors that are posted there and the pivot's place in their order."""
    order = np.argsort(near.ravel(), kind="stable")
    ends = np.cumsum(np.bincount(near.ravel(), minlength=pivots))[:-1]
    member, place = np.divmod(order, max(1, near.shape[1]))
    return list(zip(np.split(member, ends), np.split(place, ends)))


class Block:
    """Some of the vectors, with their pivot files."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        order = np.argsort(ids, kind="stable")
        if (np.diff(ids[order]) == 0).any():
            order = np.lexsort((*vectors.T[::-1], ids))
            order = order[np.append(True, np.diff(ids[order]) != 0)]
        self.ids, self.vectors, self.pivots = ids[order], vectors[order], pivots
        self.distinct, own = np.unique(self.vectors, axis=0, return_inverse=True)
        self.by_vector = np.argsort(own.ravel(), kind="stable")
        self.ends = np.append(0, np.cumsum(np.bincount(own.ravel())))
        near = nearest_pivots(self.distinct, pivots)
        self.posted, self.files = near.shape[1], pivot_files(near, len(pivots))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For each query, its id, and the ids and inner products of its k nearest found in this block."""
        ids, distinct, ends = self.ids, self.distinct, self.ends
        wanted = max(10 * k, int(np.ceil(CANDIDATE_SHARE * len(distinct))))
        for query_id, query, near in zip(query_ids, queries, nearest_pivots(queries, self.pivots)):
            apart = np.zeros(len(distinct), np.int32)
            for at, p in enumerate(near):
                member, place = self.files[p]
                # Pivots that aren't posted count as if at place `posted`. A pivot that both orders
                # have thus lowers the footrule of two orders without common pivots by
                # (posted - at) + (posted - place) - |place - at|; this is half of that.
                apart[member] += np.maximum(place, at) - self.posted
            some = np.argpartition(apart, wanted)[:wanted] if wanted < len(distinct) else np.arange(len(distinct))
            score = distinct[some] @ query
            best = some[np.argsort(-score, kind="stable")[: k + 1]]
            rows = np.concatenate([self.by_vector[ends[b] : ends[b + 1]][: k + 1] for b in best])
            rows = rows[ids[rows] != query_id]
            exact = np.einsum("ij,j->i", self.vectors[rows], query)
            top = np.lexsort((ids[rows], -exact))[:k]
            yield np.full(len(top), query_id), ids[rows][top], exact[top]


def _search(pivots: np.ndarray, k: int):
    """Task that reads blocks, each followed by the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, block = None, [], None
        for batch in batches:
            numbers, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            vectors = batch.column("embedding").flatten().to_numpy().reshape(-1, pivots.shape[1]).astype(np.float64)
            ids = batch.column("vec_id").to_numpy()
            new = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for part in np.split(np.arange(len(ids)), new):
                if not len(part):
                    continue
                if numbers[part[0]] != number:
                    number, held, block = numbers[part[0]], [], None
                if not asks[part[0]]:
                    held.append((ids[part], vectors[part]))
                    continue
                if held:
                    block, held = Block(*map(np.concatenate, zip(*held)), pivots), []
                if block:
                    found = zip(*block.search(ids[part], vectors[part], k))
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, map(np.concatenate, found))), ["query_id", "vec_id", "score"])

    return run


def nearest(table: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The k nearest rows of each row for which the SQL condition `is_query` holds.

    `table` has vec_id and embedding. Returns query_id, rank (from 1), vec_id and score, the
    inner product in double precision.
    """
    vectors = stored(valid_vectors(table), "vectors")
    pivots = choose_pivots(vectors)
    same = vectors.where(F.size("embedding") == pivots.shape[1])
    asked = same.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(LEAST_BLOCKS, -(-same.count() // BLOCK_ROWS))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = same.select(own.alias("block"), F.lit(False).alias("asks"), "vec_id", "embedding").unionByName(
        asked.select(every.alias("block"), F.lit(True).alias("asks"), "vec_id", "embedding")
    )
    rows = rows.repartitionById(blocks, "block").sortWithinPartitions("block", "asks")
    found = rows.mapInArrow(_search(pivots, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings under `root` of each whose vec_id is divisible by 20."""
    return nearest(read_raw(spark, root, "embeddings"), "vec_id % 20 = 0")
