"""Quality scores without labelled data: heuristics that vote, and a model that learns from them.

Seven rough rules each call a text good, bad, or abstain. Expectation-maximisation weighs
them: from how often the rules agree over all documents, it estimates how reliable each one
is, and from that the probability that a text is good. These probabilities then train a
hashed linear scorer on the shapes of the texts' words, which scores every document.

Defined results: null texts count as empty. Without documents there is no result row.
Repeated rows each get a row.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.linear import Scorer, fit, hashed
from millwright.llm.text import stored, words
from millwright.sources.tables import read_raw

# Frequent short words of English, German, French and Spanish, as running text has them.
COMMON_WORDS = "the and of to in is der die und das ein zu le la les et des un una de el que los en".split()
# Byte table that writes capitals as A, other letters as a and digits as 0; all bytes of
# characters beyond ASCII count as letters.
KINDS = bytes(b if b < 128 and not chr(b).isalnum() else ord("0" if chr(b).isdigit() and b < 128 else "A" if 65 <= b <= 90 else "a") for b in range(256))
# Replacements that shorten any run of one kind, up to some forty characters, to one.
RUNS = [(kind * n, kind) for kind in (b"A", b"a", b"0") for n in (8, 4, 2, 2, 2)]


def _vote(good: Column, bad: Column) -> Column:
    """1 for good, 0 for bad, 2 for no opinion."""
    return F.when(bad, 0).when(good, 1).otherwise(2)


def votes(docs: DataFrame, carry: list[Column]) -> DataFrame:
    """`carry` plus `votes`, a text with one digit per rule."""
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select(*carry, text.alias("_t"), words(F.lower(text)).alias("_w")).withColumns(
        {
            "_n": F.size("_w"),
            "_distinct": F.size(F.array_distinct("_w")),
            "_chars": F.length(F.array_join("_w", "")),
            "_signs": F.length("_t") - F.length(F.regexp_replace("_t", r"[#*$%&|<>!]+", "")),
            "_upper": F.length("_t") - F.length(F.regexp_replace("_t", r"\p{Lu}+", "")),
            "_letters": F.length("_t") - F.length(F.regexp_replace("_t", r"\p{L}+", "")),
            "_stops": F.size(F.split("_t", r"[.?!](?=\s|$)")) - 1,
            "_common": F.size(F.array_intersect("_w", F.array(*map(F.lit, COMMON_WORDS)))),
        }
    )
    n, chars = F.greatest("_n", F.lit(1)), F.greatest("_chars", F.lit(1))
    c = F.col
    rules = [
        _vote(c("_signs") < 0.02 * chars, c("_signs") > 0.1 * chars),
        _vote(c("_upper") < 0.2 * c("_letters"), c("_upper") > 0.5 * c("_letters")),
        _vote(c("_distinct") > 0.4 * F.least(n, F.lit(400)), c("_distinct") < 0.25 * F.least(n, F.lit(400))),
        _vote(c("_stops") * 40 > n, (c("_stops") * 100 < n) & (n >= 30)),
        _vote(chars.between(3 * n, 9 * n), (chars < 2 * n) | (chars > 15 * n)),
        _vote(c("_common") >= 3, (c("_common") == 0) & (n >= 30)),
        _vote(c("_letters") > 0.85 * chars, c("_letters") < 0.7 * chars),
    ]
    names = [x for x in df.columns if not x.startswith("_")]
    return df.select(*names, F.concat(*[r.cast("string") for r in rules]).alias("votes"))


def estimate(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of a good text for each pattern of votes, by expectation-maximisation.

    Each rule has its own chances of each vote on good and on bad texts. The first guess is
    the majority of the votes.
    """
    if not patterns:
        return {}
    v = np.array([[int(d) for d in p] for p in patterns])
    n = np.array([*patterns.values()], float)
    says = np.stack([v == 0, v == 1, v == 2], axis=2).astype(float)
    good = (says[:, :, 1].sum(1) + 1) / (says[:, :, :2].sum((1, 2)) + 2)
    for _ in range(rounds):
        chance = []
        for weight in (n * (1 - good), n * good):
            counts = np.einsum("p,prv->rv", weight, says) + 1
            chance.append(np.log(counts / counts.sum(1, keepdims=True)))
        prior = np.log([(n * (1 - good)).sum() + 1, (n * good).sum() + 1])
        odds = prior[1] - prior[0] + np.einsum("prv,rv->p", says, chance[1] - chance[0])
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns, good.tolist()))


def word_shapes(text: str | None) -> set[str]:
    """Which shapes a text's words have, and roughly how large a share of them each has."""
    raw = (text or "").encode("utf-8", "replace")
    ws, kinds = raw.split(), raw.translate(KINDS)  # words end at ASCII white space in both
    for run, one in RUNS:
        kinds = kinds.replace(run, one)
    counts: Counter[str] = Counter()
    for shape, n in Counter(kinds.replace(b"Aa", b"a").split()).items():
        counts[shape[:12].decode("ascii")] += n
    if again := sum(n for n in Counter(ws).values() if n > 2):
        counts["again"] += again
    return {f"{shape} {int(math.log2(n / len(ws)))}" for shape, n in counts.items()}


def quality_scores(docs: DataFrame, most_documents: int = 10_000) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and kept (score of at least one half).

    The votes of all documents are counted. The scorer is fitted on about `most_documents`
    of them, drawn by a hash of the text.
    """
    counted = {r["votes"]: r["count"] for r in votes(docs, []).groupBy("votes").count().collect()}
    posterior = estimate(counted)
    table = docs.sparkSession.createDataFrame(list(posterior.items()), "votes string, good double")
    share = most_documents / max(most_documents, sum(counted.values()))
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    sample = votes(drawn, [F.col("text")]).join(stored(table, "vote-patterns"), "votes").select("good", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [hashed(word_shapes(t.as_py())).tolist() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], ["good", "own"])

    rows = sample.mapInArrow(features, "good double, own array<long>").toPandas()
    model = Scorer(*fit([np.array(r, np.int64) for r in rows["own"]], rows["good"].to_numpy(float)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.probability(word_shapes(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, docs.select("doc_id").withColumn("score", F.lit(0.0)).schema)
    return scored.withColumn("kept", F.col("score") >= 0.5)


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the documents under `root`."""
    return quality_scores(read_raw(spark, root, "documents"))
