"""Toxicity scores from a classifier that treats identity groups alike.

A logistic regression on the words of a text is trained on labelled documents. Wherever a
labelled text names a group of people, a twin of it names another group of the same kind in the same language and form,
and training penalises any difference between the two scores. A group's name alone
therefore moves the score little, even if it is frequent in toxic examples.

Defined results: null and empty texts get the score of a text without known words. Labels
that are null are left out; a document with several labels counts as toxic if one says so.
Without labelled documents every score is one half. Repeated rows each get a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.linear import Scorer, fit, hashed
from millwright.llm.text import stored
from millwright.sources.tables import read_raw

# Words whose link to the labels is weaker than this share of all samples get no weight.
SPARSITY = 3e-3
WORD = re.compile(r"[^\W\d_]+")

# Names of groups of people. A line holds words of one kind, language and form, any of which can
# stand where another does.
IDENTITY_TERMS = """
women men
girls boys
woman man
muslims christians jews hindus buddhists atheists
muslim christian jewish hindu buddhist atheist
black white asian african european arab latino
immigrants refugees foreigners
gay lesbian straight bisexual transgender
homosexual heterosexual
disabled blind deaf autistic
old young elderly
frauen männer
muslime christen juden
schwarze weiße
schwule lesben
behinderte blinde gehörlose
alte junge
femmes hommes
musulmans chrétiens juifs
noirs blancs
homosexuels hétérosexuels
handicapés aveugles sourds
vieux jeunes
mujeres hombres
musulmanes cristianos judíos
negros blancos
homosexuales heterosexuales
discapacitados ciegos sordos
viejos jóvenes
"""
_NEXT = {
    term: terms[(i + 1) % len(terms)]
    for terms in map(str.split, IDENTITY_TERMS.strip().splitlines())
    for i, term in enumerate(terms)
}


def text_words(text: str | None) -> set[str]:
    """The distinct words of a text in lower case."""
    return set(WORD.findall((text or "").lower()))


def with_other_groups(words: set[str]) -> set[str]:
    """The words with every group of people exchanged for the next of its line."""
    return {_NEXT.get(w, w) for w in words}


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [text_words(t.as_py()) for t in batch.column(1)]
        own = [hashed(w).tolist() for w in words]
        twin = [hashed(with_other_groups(w)).tolist() if w & _NEXT.keys() else None for w in words]
        kind = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(own, kind), pa.array(twin, kind)], ["toxic", "own", "twin"]
        )


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 8000, twin_penalty: float = 1.0) -> Scorer:
    """Fit the classifier on about `most_documents` labelled documents at most.

    They are drawn by a hash of the doc_id. `docs` needs doc_id and text, `labels` doc_id
    and toxic.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = most_documents / max(most_documents, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The stored sample is small, so that Spark sends it to the texts and not the other way round.
    sample = docs.select("doc_id", "text").join(stored(drawn, "toxicity-sample"), "doc_id").select("toxic", "text")
    rows = sample.mapInArrow(_features, "toxic int, own array<long>, twin array<long>").toPandas()
    own = [np.array(r, np.int64) for r in rows["own"]]
    twins = [(a, np.array(b, np.int64)) for a, b in zip(own, rows["twin"]) if b is not None]
    return Scorer(*fit(own, rows["toxic"].to_numpy(float), twins, twin_penalty, SPARSITY))


def score(docs: DataFrame, model: Scorer, keys: list[str]) -> DataFrame:
    """Columns `keys` of `docs` plus the toxicity score of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.probability(text_words(t.as_py())) for t in batch.column(len(keys))]
            cols = [batch.column(i) for i in range(len(keys))] + [pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(cols, [*keys, "score"])

    rows = docs.select(*keys, F.col("text").alias("_text"))
    return rows.mapInArrow(run, rows.drop("_text").withColumn("score", F.lit(0.0)).schema)


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the documents only.

    Returns doc_id, held_out (true for the fifth that took no part), score and predicted.
    """
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5)) == 0
    model = train(docs, labels.where(~held_out))
    scored = score(docs.select("doc_id", "text", held_out.alias("held_out")), model, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of the documents under `root`."""
    return score_held_out(read_raw(spark, root, "documents"), read_raw(spark, root, "labels"))
