"""Language identification with hyperdimensional profiles.

Every letter stands for a fixed random vector of +1 and -1. A letter trigram is the
element-wise product of its letters' vectors, each shifted by its place. A text is the sum
of its trigrams' vectors, and a language the sum of its training texts. A text belongs to
the language whose sum points in the most similar direction.

Defined results: a text that is null or has no letter is `und` with score 0. Training rows
without language or letters are left out. Without any training text, every text is `und`.
Ties go to the language that sorts first. Repeated rows each get a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.sources.tables import read_raw

UNKNOWN = "und"
SIZE = 512
LETTER_BITS = 21  # a code point fits
BLOCK = 1 << 20  # characters that are turned into trigrams at a time
CACHED_TRIGRAMS = 1 << 15
SLOT_BITS = 18
MIX = np.uint64(0x9E3779B97F4A7C15)  # spreads trigrams over the slots


class Bundler:
    """Turns texts into sums of trigram vectors; keeps the vectors of frequent trigrams."""

    def __init__(self) -> None:
        self.is_letter = np.array([chr(c).isalpha() for c in range(0x110000)])
        self.letters: dict[int, np.ndarray] = {}
        self.vectors = np.zeros((2 * CACHED_TRIGRAMS, SIZE), np.float32)
        self.forget()

    def forget(self) -> None:
        self.letters.clear()
        self.known: dict[int, int] = {}
        self.used = 0
        self.slot_gram = np.full(1 << SLOT_BITS, -1, np.int64)
        self.slot_row = np.zeros(1 << SLOT_BITS, np.int64)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            draw = np.random.Generator(np.random.PCG64(code)).integers(0, 2, SIZE)
            self.letters[code] = (2 * draw - 1).astype(np.float32)
        return self.letters[code]

    def rows(self, grams: np.ndarray) -> np.ndarray:
        """Where in `vectors` these distinct trigrams are; adds those that are new."""
        slots = (grams.astype(np.uint64) * MIX >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        rows = self.slot_row[slots]
        for i in np.flatnonzero(self.slot_gram[slots] != grams).tolist():
            gram, low = int(grams[i]), (1 << LETTER_BITS) - 1
            if gram not in self.known:  # else it has lost its slot to another trigram
                a, b, c = gram >> 2 * LETTER_BITS, gram >> LETTER_BITS & low, gram & low
                self.vectors[self.used] = np.roll(self.letter(a), 2) * np.roll(self.letter(b), 1) * self.letter(c)
                self.known[gram] = self.used
                self.used += 1
            rows[i] = self.known[gram]
            self.slot_gram[slots[i]], self.slot_row[slots[i]] = gram, rows[i]
        return rows

    def bundle(self, text: str) -> np.ndarray | None:
        """The sum of the text's trigram vectors, or None if it has no letter.

        Runs of other characters count as one space, as do the text's ends.
        """
        total = None
        for at in range(0, len(text), BLOCK):
            part = f" {text[at : at + BLOCK].lower()} ".encode("utf-32-le", "surrogatepass")
            codes = np.frombuffer(part, np.uint32).astype(np.int64)
            letter = self.is_letter[codes]
            codes = np.where(letter, codes, 32)[letter | np.append(True, letter[:-1])]
            if len(codes) < 2:
                continue
            if codes[-1] != 32:
                codes = np.append(codes, 32)
            grams = (codes[:-2] << 2 * LETTER_BITS) | (codes[1:-1] << LETTER_BITS) | codes[2:]
            grams, counts = np.unique(grams, return_counts=True)
            total = np.zeros(SIZE, np.float32) if total is None else total
            for k in range(0, len(grams), CACHED_TRIGRAMS):
                some = grams[k : k + CACHED_TRIGRAMS]
                if self.used + len(some) > len(self.vectors):
                    self.forget()
                total += counts[k : k + CACHED_TRIGRAMS].astype(np.float32) @ self.vectors[self.rows(some)]
        return total


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the unit vectors of a task's texts per language."""
    bundler, sums = Bundler(), {}
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            v = bundler.bundle(text.as_py())
            if v is not None and (norm := np.linalg.norm(v)):
                key = lang.as_py()
                sums[key] = sums.get(key, 0) + v.astype(np.float64) / norm
    if sums:
        vectors = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), vectors], ["lang", "v"])


def train_profiles(docs: DataFrame, texts_per_language: int = 4000) -> dict[str, np.ndarray]:
    """One unit vector per language of `docs` (columns text and lang).

    At most about `texts_per_language` texts of each language are used, drawn by a hash of
    the text, so the work and the data moved stay the same at any size.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, texts_per_language / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    parts = max(1, sum(min(n, texts_per_language) for n in sizes.values()) // 1000)
    sums = labelled.where(draw < share).repartition(parts).mapInArrow(_add_up, "lang string, v array<double>")
    total: dict[str, np.ndarray] = {}
    for lang, v in sorted((r["lang"], r["v"]) for r in sums.collect()):
        total[lang] = total.get(lang, 0) + np.array(v)
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in sorted(total.items())}


def _predictor(profiles: dict[str, np.ndarray]) -> Callable[[pa.Array, Bundler], tuple[list[str], list[float]]]:
    names, matrix = list(profiles), np.array([*profiles.values()], np.float32).reshape(-1, SIZE)

    def predict(texts: pa.Array, bundler: Bundler) -> tuple[list[str], list[float]]:
        langs, scores = [], []
        for text in texts:
            v = bundler.bundle(text.as_py() or "") if names else None
            norm = 0.0 if v is None else float(np.linalg.norm(v))
            near = matrix @ v / norm if norm else None
            best = 0 if near is None else int(near.argmax())
            langs.append(UNKNOWN if near is None else names[best])
            scores.append(0.0 if near is None else float(min(1.0, max(0.0, near[best]))))
        return langs, scores

    return predict


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], keys: list[str]) -> DataFrame:
    """Columns `keys` of `docs` plus lang_pred and score (cosine, 0 to 1) of each text."""
    predict = _predictor(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundler = Bundler()
        for batch in batches:
            langs, scores = predict(batch.column(len(keys)), bundler)
            cols = [batch.column(i) for i in range(len(keys))]
            cols += [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(cols, [*keys, "lang_pred", "score"])

    rows = docs.select(*keys, F.col("text").alias("_text"))
    schema = rows.drop("_text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(run, schema)


def keep_known_languages(docs: DataFrame, min_score: float = 0.1) -> DataFrame:
    """The rows of `docs` whose text resembles a language, with their columns unchanged.

    Profiles are learned from the labelled rows of `docs` itself. Texts without letters and
    texts whose best score is below `min_score`, which random letters reach too, go. If no row is
    labelled there is nothing to compare with, and all rows stay.
    """
    profiles = train_profiles(docs)
    if not profiles:
        return docs
    predict = _predictor(profiles)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundler = Bundler()
        for batch in batches:
            langs, scores = predict(batch.column(at), bundler)
            good = [lang != UNKNOWN and score >= min_score for lang, score in zip(langs, scores)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from two thirds of the documents only.

    Returns doc_id, held_out (true for the third that took no part), lang_pred and score.
    """
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(3))
    split = docs.select("doc_id", "text", "lang", (fold == 1).alias("held_out"))
    profiles = train_profiles(split.where("not held_out"))
    return identify(split, profiles, ["doc_id", "held_out"])


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted languages of the documents under `root`."""
    return identify_held_out(read_raw(spark, root, "documents"))
