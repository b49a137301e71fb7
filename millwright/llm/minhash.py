"""Near-duplicate groups by MinHash signatures, joined through inverted lists.

Two documents are linked if their sets of distinct word shingles overlap by at least a given
share (Jaccard similarity); a group is everything that links connect.

1. A signature has 128 coordinates, each the least hash of the set under its own hash function,
   so two documents agree in a coordinate as often as their sets are similar. Every set is
   posted under the coordinate-value pairs of a prefix of its signature. Within a list, the
   coordinates that two members share are counted, and pairs above a match threshold are
   retained. A pair is skipped as soon as its members are connected already, so a list gives at
   most one link for each member, however many copies it holds.
2. Retained links form candidate groups. There, links are confirmed on the full shingle sets.

The chance to miss a pair that is exactly as similar as asked for (0.8) is about one in a million.
Sets that are equal are one node from the start. Lists of a very common value are filed again under
runs of four coordinates, and candidate groups too large for one task are cut into blocks that
are compared pair by pair, so no task holds more than a set amount.

Defined results: a text without words, or null, has no shingles and is linked with nothing. Rows
that share a doc_id count as one document when groups are formed. A row without doc_id can connect
others; its component_id is null if the whole group has no doc_id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.components import connected_components
from millwright.llm.text import stored
from millwright.sources.tables import read_raw

COORDINATES = 128
POSTED = 10  # coordinates of a signature that are posted
MATCHES = 80  # coordinates that a retained pair shares, of 128; at similarity 0.8 it shares 102 on average
LIST_SIZE = 16_384  # members of a list that one task compares with each other
BLOCK_SHINGLES = 8_000_000  # shingles of a candidate group that one task holds, twice at most
RUN = 4  # coordinates by which the members of a very long list are filed again
_SLICE = 8_192
_RANDOM = np.random.default_rng(42)
_ODD = _RANDOM.integers(1 << 63, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _RANDOM.integers(1 << 63, size=COORDINATES, dtype=np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of `width` words, ASCII letters lower-cased.

    A text with fewer words has one shingle, the whole sequence.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mix(total + one[k : k + len(total)])
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of a non-empty shingle set in each coordinate."""
    least = np.full(COORDINATES, ~np.uint64(0))
    for at in range(0, len(shingles), _SLICE):
        hashes = shingles[at : at + _SLICE, None] * _ODD + _ADD
        least = np.minimum(least, (hashes ^ (hashes >> np.uint64(31))).min(axis=0))
    return least


def _describe(width: int):
    """Task that turns texts into set sizes, set digests, posted values and signatures of a byte a coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, values, prints = [], [], [], []
            for text in batch.column("text").cast(pa.binary()):
                own = shingle_set(text.as_py(), width)
                least = signature(own)
                sizes.append(len(own))
                digests.append(xxhash.xxh128_digest(own.tobytes()))
                values.append(_mix(least[:POSTED] + np.arange(POSTED, dtype=np.uint64)).view(np.int64) if len(own) else [])
                prints.append(_mix(least).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(values, pa.list_(pa.int64())),
                    pa.array(prints, pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "posted", "print"],
            )

    return run


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal `keys` that have at least two rows; rows must be sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        new = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        edges = [0, *new.tolist(), batch.num_rows]
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            if sum(b.num_rows for b in held) > 1:
                yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(edges, edges[1:]):
            if b < batch.num_rows:
                if held or b - a > 1:
                    yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
                held = []
            else:
                held.append(batch.slice(a, b - a))
    if sum(b.num_rows for b in held) > 1:
        yield pa.Table.from_batches(held)


def _links(groups: Iterator[pa.Table], confirm) -> Iterator[pa.RecordBatch]:
    """Links that connect the members of each group whose signatures match and that `confirm` accepts."""
    for table in groups:
        nodes = table.column("node").to_numpy()
        prints = np.frombuffer(b"".join(table.column("print").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        accept = confirm(table)
        group, links = np.arange(len(nodes)), []
        for i in range(1, len(nodes)):
            other = np.flatnonzero(group[:i] != group[i])
            matches = (prints[other] == prints[i]).sum(axis=1)
            near = matches >= MATCHES
            other = other[near][np.argsort(-matches[near], kind="stable")]
            while len(other):
                j, other = other[0], other[1:]
                if accept(i, j):
                    links.append((nodes[i], nodes[j]))
                    low, high = sorted((group[i], group[j]))
                    group[: i + 1][group[: i + 1] == high] = low
                    other = other[group[other] != low]
        if links:
            a, b = np.array(links, np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _retain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within posting lists whose members share enough coordinates."""
    return _links(_groups(batches, ["value"]), lambda table: lambda i, j: True)


def _confirm(width: int, percent: int):
    """Task that compares the full shingle sets of candidate groups."""

    def check(table: pa.Table):
        sets = [shingle_set(t.as_py(), width) for t in table.column("text").cast(pa.binary())]
        # A row under a used doc_id may hold another text than the one that the signature describes.
        own = [xxhash.xxh128_digest(s.tobytes()) == d for s, d in zip(sets, table.column("digest").to_pylist())]

        def accept(i: int, j: int) -> bool:
            a, b = sets[i], sets[j]
            if not (own[i] and own[j]) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                return False
            both = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * both >= percent * (len(a) + len(b) - both)

        return accept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _links(_groups(batches, ["root", "low", "high"]), check)

    return run


def _listed(rows: DataFrame) -> DataFrame:
    """`rows` (value, node, print) with the lists of each value together."""
    return rows.repartition("value").sortWithinPartitions("value")


def candidate_links(sets: DataFrame, list_size: int = LIST_SIZE) -> DataFrame:
    """Links (a, b) that connect all sets (node, posted, print) whose signatures match."""
    rows = sets.select("node", "print", F.explode("posted").alias("value"))
    long_lists = rows.groupBy("value").count().where(F.col("count") > list_size).select("value")
    long_lists = stored(long_lists, "long-lists")
    if long_lists.isEmpty():
        return _listed(rows).mapInArrow(_retain, "a long, b long")
    runs = F.array(*[F.xxhash64("value", F.lit(k), F.substring("print", k + 1, RUN)) for k in range(0, COORDINATES, RUN)])
    again = rows.join(long_lists, "value", "left_semi").select("node", "print", F.explode(runs).alias("value"))
    # Members of a list that is still too long are near copies for the most part: one candidate group.
    sizes = again.groupBy("value").agg(F.count("*").alias("size"), F.min("node").alias("b")).where(F.col("size") > list_size)
    sizes = stored(sizes.drop("size"), "longest-lists")
    short = rows.join(long_lists, "value", "left_anti").unionByName(again.join(sizes, "value", "left_anti"))
    copies = again.join(sizes, "value").selectExpr("node a", "b").distinct()
    return _listed(short).mapInArrow(_retain, "a long, b long").unionByName(copies)


def confirmed_links(docs: DataFrame, sets: DataFrame, width: int, percent: int, block: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (a, b) between `sets` that hold on their full shingle sets, enough to connect each group."""
    roots = connected_components(candidate_links(sets))
    members = sets.drop("posted").join(roots, "node")
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / F.lit(block)).cast("int").alias("blocks"))
    # Each pair of blocks of a large group is one comparison; a small group has one block.
    own, other = F.col("own"), F.col("other")
    pairs = (
        members.join(sizes, "root")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where((own != other) | (F.col("blocks") == 1))
        .select("root", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "node", "first", "digest", "print")
    )
    texts = docs.select(F.col("doc_id").alias("text_id"), "text")
    rows = stored(pairs, "candidates").join(texts, F.col("first").eqNullSafe(F.col("text_id"))).drop("first", "text_id")
    rows = rows.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high", "node")
    return rows.mapInArrow(_confirm(width, percent), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group of each document whose shingle sets overlap by at least `percent`.

    `docs` needs doc_id and text. Returns doc_id, n_shingles (size of the set), component_id (the
    least doc_id of the group) and kept (whether the document is the one that names its group).
    """
    schema = "doc_id long, n_shingles long, digest binary, posted array<long>, print binary"
    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_describe(width), schema), "signatures")
    sets = rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first"), *[F.first(c).alias(c) for c in ("n_shingles", "posted", "print")]
    )
    sets = stored(sets.withColumn("node", F.coalesce("first", F.xxhash64("digest"))), "shingle-sets")
    linked = connected_components(stored(confirmed_links(docs, sets, width, percent), "confirmed-links"))
    named = sets.select("digest", "first", "node").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = stored(named, "grouped-sets")
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(least, "root").select("digest", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept")
    )


def run_shingle_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the documents under `root` that share 80% of their four-word shingles."""
    return near_duplicates(read_raw(spark, root, "documents"), width=4)
