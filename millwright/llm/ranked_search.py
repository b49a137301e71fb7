"""Ranked lexical search with impact lists and the Best Position Algorithm.

Every search term has a list of documents, ordered by the term's impact on their score. A search
reads all its lists from the top. Each document it meets gets its whole score at once, by direct
accesses to the other lists, which also tell its positions there. The best position of a list
is the end of its unbroken run of seen positions. No unseen document can score more than the
impacts at the best positions together, so the search ends once that sum is strictly below the
lowest of the best scores; at equality a smaller doc_id could still win. The best positions lie at
least as deep as the last positions read in order, which makes this bound tighter.

Each task indexes the documents that it reads, some thousands at a time, and returns its best
ones; their ranks are then taken over all tasks. Searches are handled in blocks of bounded size, and
each block reads all documents.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. All of a
document's score is 64-bit integer arithmetic.

Defined results: a null text has no terms. A search without terms, or whose terms occur nowhere, gives
no rows. Repeated documents rank as separate rows, and repeated searches are answered once each
item_id and text. Empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.text import stored
from millwright.sources.tables import read_raw

SEARCH_BYTES = 8 << 20  # text of the searches that are handled at once
INDEXED = 16_384  # documents in one index
FIRST_READ = 32  # positions read from each list before the first look at the bound; then twice as many
# ASCII characters other than letters and digits part terms.
_PARTS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(_PARTS).lower().split()


def _count(numbers: dict[bytes, int]):
    """Task that counts each document's terms and, of those searched for, the occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                own = terms(text.as_py())
                sizes.append(len(own))
                tally = Counter(own)
                hits = sorted((numbers[t], tally[t]) for t in tally.keys() & numbers.keys())
                found.append([t for t, _ in hits])
                counts.append([n for _, n in hits])
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"]
            )

    return run


class ImpactLists:
    """The impact lists of some documents, given as parallel arrays of term, document and impact."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, docs: int):
        order = np.lexsort((doc, -impact, term))
        term, self.doc, self.impact, self.docs = term[order], doc[order], impact[order], docs
        self.starts = np.flatnonzero(np.r_[True, term[1:] != term[:-1]]) if len(term) else np.zeros(0, int)
        self.spans = {int(term[s]): (s, e) for s, e in zip(self.starts, np.r_[self.starts[1:], len(term)])}
        # For direct access: where each term and document pair stands.
        pair = term.astype(np.int64) * docs + self.doc
        self.place = np.argsort(pair, kind="stable")
        self.pairs = pair[self.place]

    def positions(self, wanted: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of `docs` in the lists of the `wanted` terms, and whether they are there."""
        pair = wanted[:, None].astype(np.int64) * self.docs + docs
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return self.place[at], self.pairs[at] == pair

    def best(self, search: list[int], weights: np.ndarray, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the `top` for the terms `search`, with their scores.

        `floor` is a score that `top` documents of other indexes reach already.
        """
        wanted = np.array([t for t in search if t in self.spans], np.int64)
        if not len(wanted):
            return np.zeros(0, int), np.zeros(0, np.int64)
        starts, ends = np.array([self.spans[t] for t in wanted.tolist()]).T
        weight, best = weights[wanted], starts.copy()  # best: the first unseen position of each list
        seen, met = np.zeros(len(self.doc), bool), np.zeros(self.docs, bool)
        docs, scores, read, step = np.zeros(0, int), np.zeros(0, np.int64), 0, FIRST_READ
        while (best < ends).any():
            reads = [self.doc[a:b] for a, b in zip(np.minimum(starts + read, ends), np.minimum(starts + read + step, ends))]
            read, step = read + step, step * 2
            new = np.unique(np.concatenate(reads))
            new = new[~met[new]]
            met[new] = True
            at, there = self.positions(wanted, new)
            seen[at[there]] = True
            docs = np.concatenate([docs, new])
            scores = np.concatenate([scores, (self.impact[at] * there * weight[:, None]).sum(axis=0)])
            for k, (a, b) in enumerate(zip(best, ends)):
                unseen = np.flatnonzero(~seen[a:b])
                best[k] = a + unseen[0] if len(unseen) else b
            lowest = floor
            if len(scores) >= top:
                lowest = max(floor, np.partition(scores, -top)[-top])
            bound = (self.impact[np.maximum(best - 1, starts)] * weight)[best < ends].sum()
            if bound < lowest:
                break
        good = np.flatnonzero(scores >= max(floor, 1))
        return docs[good], scores[good]


def _search(searches: list[tuple[int, list[int]]], weights: np.ndarray, top: int):
    """Task that finds the best documents of its partition for each search."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {k: (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for k, _ in searches}
        for table in _chunks(batches):
            known = table.column("doc_id").is_valid().to_numpy()
            ids = table.column("doc_id").fill_null(0).to_numpy()
            lists = table.column("terms").combine_chunks()
            doc = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            tf = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            impact = 1_000_000_000 * tf // (1000 * tf + 20 * table.column("m").to_numpy()[doc])
            index = ImpactLists(lists.flatten().to_numpy(), doc, impact, len(ids))
            for key, search in searches:
                old = found[key]
                floor = int(old[1][-1]) if len(old[1]) == top else 0
                docs, scores = index.best(search, weights, top, floor)
                both = [np.concatenate(x) for x in zip(old, (ids[docs], scores, known[docs]))]
                order = np.lexsort((both[0], ~both[2], -both[1]))[:top]
                found[key] = tuple(x[order] for x in both)
        for key, (docs, scores, known) in found.items():
            if len(docs):
                columns = [pa.array(np.full(len(docs), key)), pa.array(docs, mask=~known), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["search", "doc_id", "score"])

    return run


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= INDEXED:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, search_bytes: int = SEARCH_BYTES) -> DataFrame:
    """The `top` documents with the highest positive scores for each item.

    `docs` needs doc_id and text, `items` item_id and text. A term weighs
    floor(1000 * ln((2N + 2) / (2df + 1))) for N documents with terms, df of them with this one. It adds
    its weight times 10^9 tf div (1000 tf + 20 m), where m is 50 plus 50 times the document's
    length over the mean length. Returns item_id, rank (from 1), doc_id and score; equal scores
    are ranked by doc_id.
    """
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // search_bytes
    answers = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = _rank_for_some(docs, own, top)
        answers = found if answers is None else answers.unionByName(found)
    return answers


def _rank_for_some(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    rows = [(r["item_id"], sorted(set(terms((r["text"] or "").encode())))) for r in items.collect()]
    numbers = {t: k for k, t in enumerate(sorted({t for _, own in rows for t in own}))}
    counted = docs.select(F.col("doc_id").cast("long"), "text")
    counted = counted.mapInArrow(_count(numbers), "doc_id long, n long, terms array<int>, counts array<int>")
    counted = stored(counted.where("n > 0"), "term-counts")
    total = counted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(numbers), np.int64)
    for term, df in held:
        weights[term] = math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * df + 1)))
    m = F.expr(f"50 + (50 * cast(n as decimal(20, 0)) * {total['docs']}) div {total['terms']}")
    searches = [(k, [numbers[t] for t in own]) for k, (_, own) in enumerate(rows)]
    found = counted.where(F.size("terms") > 0).select("doc_id", "terms", "counts", m.alias("m"))
    found = found.mapInArrow(_search(searches, weights, top), "search long, doc_id long, score long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    item_type = items.schema["item_id"].dataType.simpleString()
    names = items.sparkSession.createDataFrame([(k, i) for k, (i, _) in enumerate(rows)], f"search long, item_id {item_type}")
    return ranked.join(names, "search").select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents under `root` for each benchmark item."""
    return rank_documents(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))
