"""Near-duplicate groups by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint holds, for each of 64 bits, what most word shingles of a text have there.
Two documents are linked if their fingerprints differ in few bits; a group is everything
that links connect.

All links are found without comparing all pairs. Fingerprints that differ in at most d of
64 bits agree fully on at least two of d + 2 bit blocks, so each fingerprint is filed once
under every pair of blocks. Within a file, fingerprints are sorted by Gray rank, which puts
similar ones side by side. A tree over that order keeps in each node the bits that all
fingerprints below it share and that no node above it has. A search adds up differences on
its way down and leaves a branch as soon as they exceed d, or if the branch is already
known to be in the same group.

Defined results: a null text counts as empty, and the fingerprint of a text without words
is zero. Exact copies, repeated rows among them, share a fingerprint. An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.components import connected_components
from millwright.llm.text import stored, whole_row
from millwright.sources.tables import read_raw

SEED = 42
BITS = 64
FAN_OUT = 8
QUERIES_AT_ONCE = 256
BLOCK = 65_536
_BYTE_OFFSETS = np.arange(8) * 256
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of a UTF-8 text over shingles of `width` words, ASCII letters lower-cased."""
    ws = (text or b"").lower().split()
    if not ws:
        return 0
    width = min(width, len(ws))
    shingles = map(b" ".join, zip(*[islice(ws, k, None) for k in range(width)]))
    total, ones = 0, np.zeros((8, 8), np.int64)
    while True:
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, BLOCK)], "<u8")
        if not len(hashes):
            break
        total += len(hashes)
        counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
        ones += counts.reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * ones > total, axis=1, bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, keys: list[Column], width: int) -> DataFrame:
    """`keys` plus `print`, the fingerprint of each document's text as a signed long."""
    rows = docs.select(*keys, F.col("text"))
    names = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), width) for t in texts), np.uint64, len(texts))
            cols = [batch.column(c) for c in names] + [pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(cols, [*names, "print"])

    schema = rows.drop("text").withColumn("print", F.lit(0).cast("long")).schema
    return rows.mapInArrow(run, schema)


class GrayIndex:
    """Tree over fingerprints in Gray order; finds what lies within a number of bits."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        masks, patterns = [np.full(len(prints), ~np.uint64(0))], [prints]
        while len(patterns[-1]) > FAN_OUT:
            at = np.arange(0, len(patterns[-1]), FAN_OUT)
            first = np.repeat(patterns[-1][at], FAN_OUT)[: len(patterns[-1])]
            apart = (patterns[-1] ^ first) | ~masks[-1]
            patterns.append(patterns[-1][at])
            masks.append(~np.bitwise_or.reduceat(apart, at))
        # A node's own bits are those that its parent doesn't hold already.
        for k in range(len(masks) - 1):
            masks[k] = masks[k] & ~np.repeat(masks[k + 1], FAN_OUT)[: len(masks[k])]
        self.masks, self.patterns = masks, patterns

    def near(self, rows: np.ndarray, most: int, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links from `rows` to fingerprints at most `most` bits away and in another group."""
        low, high = [group], [group]
        for level in self.patterns[:-1]:
            at = np.arange(0, len(level), FAN_OUT)
            low.append(np.minimum.reduceat(low[-1], at))
            high.append(np.maximum.reduceat(high[-1], at))
        top = len(self.patterns[-1])
        query, node = np.repeat(rows, top), np.tile(np.arange(top), len(rows))
        apart = np.zeros(len(query), np.int64)
        for k in range(len(self.patterns) - 1, -1, -1):
            apart = apart + np.bitwise_count((self.prints[query] ^ self.patterns[k][node]) & self.masks[k][node])
            own = (low[k][node] == group[query]) & (high[k][node] == group[query])
            go = (apart <= most) & ~own
            query, node, apart = query[go], node[go], apart[go]
            if k:
                size = len(self.patterns[k - 1])
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                query, apart = np.repeat(query, FAN_OUT), np.repeat(apart, FAN_OUT)
                there = node < size
                query, node, apart = query[there], node[there], apart[there]
        return query, node


def linked(prints: np.ndarray, most: int) -> np.ndarray:
    """For each of the fingerprints, in Gray order, the position of its group's first one."""
    index, group = GrayIndex(prints), np.arange(len(prints))
    for at in range(0, len(prints), QUERIES_AT_ONCE):
        a, b = index.near(np.arange(at, min(at + QUERIES_AT_ONCE, len(prints))), most, group)
        while len(a):
            a, b = group[a], group[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group[group] != group).any():
                group = group[group]
    return group


def _link_files(most: int):
    """Task that reads sorted files of fingerprints and returns each member's link to its group."""

    def links(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        out = [np.zeros((0, 2), np.int64)]
        for a, b in zip(starts, ends):
            own = prints[a:b]
            group = linked(own.view(np.uint64), most)
            member = group != np.arange(len(own))
            out.append(np.stack([own[member], own[group[member]]], axis=1))
        both = np.concatenate(out)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # rows of the file that is still being read
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("mask", "bits", "print")], axis=1)
            if held and (rows[-1, :2] == held[-1][-1, :2]).all():
                held.append(rows)
                continue
            rows = np.concatenate([*held, rows])
            new = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            cut = new[-1] if len(new) else 0
            held = [rows[cut:]]
            edges = np.concatenate([[0], new])
            full = np.flatnonzero(np.diff(edges) > 1)
            if len(full):
                yield links(rows[:, 2].copy(), edges[full], edges[full + 1])
        if held:
            last = np.concatenate(held)
            if len(last) > 1:
                yield links(last[:, 2].copy(), np.array([0]), np.array([len(last)]))

    return run


def _gray_rank(code: Column) -> Column:
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _split(bits: int, parts: int) -> list[int]:
    """The set bits of `bits` in `parts` runs of about equal length."""
    places = [b for b in range(BITS) if bits >> b & 1]
    edges = [round(k * len(places) / parts) for k in range(parts + 1)]
    return [sum(1 << b for b in places[i:j]) for i, j in zip(edges, edges[1:])]


def _filed(rows: DataFrame, masks: Column) -> DataFrame:
    """Each `print` of `rows` once for every mask, with the bits that it has there."""
    filed = rows.select("print", F.explode(masks).alias("mask"))
    return filed.select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("bits"), "print")


def near_links(prints: DataFrame, most: int, file_size: int = 1 << 20) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most `most` bits apart.

    `prints` has a long column `print` without repeats. The result has at most one link for
    each fingerprint and file, not one for each near pair. Files of more than `file_size`
    fingerprints are filed again: of `most` + 1 blocks of the bits that are still free there,
    near fingerprints agree in one. No task thus holds more than a file of that size.
    """

    def signed(mask: int) -> Column:
        return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask)

    file_size = max(file_size, 1 << most)
    pairs = combinations(_split((1 << BITS) - 1, most + 2), 2)
    rows, ready = _filed(prints, F.array(*[signed(a | b) for a, b in pairs])), []
    while True:
        large = stored(rows.groupBy("mask", "bits").count().where(F.col("count") > file_size).drop("count"), "large-files")
        masks = [r["mask"] % (1 << BITS) for r in large.select("mask").distinct().collect()]
        if not masks:
            break
        ready.append(rows.join(large, ["mask", "bits"], "left_anti"))
        finer = F.create_map(
            *[x for m in masks for x in (signed(m), F.array(*[signed(m | b) for b in _split(~m % (1 << BITS), most + 1)]))]
        )
        again = rows.join(large, ["mask", "bits"], "left_semi")
        rows = stored(_filed(again, finer[F.col("mask")]).distinct(), "finer-files")
    for part in ready:
        rows = rows.unionByName(part)
    ordered = rows.repartition("mask", "bits").sortWithinPartitions("mask", "bits", _gray_rank(F.col("print")))
    return ordered.mapInArrow(_link_files(most), "a long, b long")


def group_fingerprints(prints: DataFrame, most: int) -> DataFrame:
    """Each distinct `print` with `root`, the least fingerprint that links lead to."""
    distinct = stored(prints.select("print").distinct(), "fingerprints")
    roots = connected_components(near_links(distinct, most)).withColumnRenamed("node", "print")
    return distinct.join(roots, "print", "left").selectExpr("print", "coalesce(root, print) root")


def near_duplicates(docs: DataFrame, width: int = 3, most: int = 3) -> DataFrame:
    """Fingerprint and group of each document.

    `docs` needs doc_id and text. Returns doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the least doc_id of the group; it is null if all its doc_ids are.
    """
    prints = stored(with_fingerprint(docs, [F.col("doc_id")], width), "document-fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = stored(group_fingerprints(prints, most).join(first, "print"), "fingerprint-groups")
    least = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(least, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, width: int = 3, most: int = 3) -> DataFrame:
    """The rows of `docs` without near-duplicates; of each group the least doc_id stays.

    Columns are unchanged. Documents without doc_id come last in their group. If several
    rows have the least doc_id, exactly one of them stays.
    """
    text_key = F.xxhash64("text").alias("text_key")
    prints = stored(with_fingerprint(docs, [F.col("doc_id"), text_key], width), "document-fingerprints")
    rank = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"))
    roots = group_fingerprints(prints, most)
    chosen = prints.join(roots, "print").groupBy("root").agg(F.min(rank).alias("k"))
    chosen = chosen.select(F.col("k.doc_id").alias("kept_id"), F.col("k.text_key").alias("kept_key"))
    rows = docs.select(whole_row(docs).alias("row"), "doc_id", text_key)
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    repeat = Window.partitionBy("doc_id", "text_key").orderBy("doc_id")
    kept = rows.join(stored(chosen, "kept-documents"), same)
    return kept.withColumn("repeat", F.row_number().over(repeat)).where("repeat = 1").select("row.*")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash groups of the documents under `root`, at three-word shingles and three bits."""
    return near_duplicates(read_raw(spark, root, "documents"))
