"""Document quality rules with a robust multivariate outlier test.

Each document is described by five length-adjusted statistics. For every language
and source, the minimum-covariance-determinant method finds the centre and the
covariance of the most concentrated three quarters of its documents. Documents far
from that centre by Mahalanobis distance are rejected, as are those that break two
base rules. Everything here is built from Spark's own column functions.

Defined results: a null or empty text has no words and fails the base rules. Null
languages and sources form groups of their own. Repeated rows each get a row. An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.text import bind, stored, whole_row, words
from millwright.sources.tables import read_raw

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

STATS = ("x0", "x1", "x2", "x3", "x4")
PAIRS = [(i, j) for i in range(len(STATS)) for j in range(i + 1)]
# Share of a group's documents that the estimate is based on.
CORE_SHARE = 0.75
# The core's covariance understates that of normal data; for five statistics and a core of
# three quarters the factor is 0.75 / P(chi2_7 <= q), with q the 0.75 quantile of chi2_5.
CORE_FACTOR = 1.41
# Squared spread that is normal for each statistic in any group, and the number of documents
# which that assumption weighs as much as. No group's spread is taken to be less: most texts
# have no symbols or repeats at all, and the few of an ordinary text mustn't count as far away.
# At the usual limit of distance, rates of up to a fifth of the words pass.
LEAST_VARIANCE = (1.0, 0.09, 0.0006, 0.0006, 0.0006)
PRIOR_DOCUMENTS = 30.0
# Text length, in words, at which a rate counts half.
RATE_WORDS = 50.0


def _repeated_words(ws: Column) -> Column:
    """How many words lie in a five-word window that occurs more than once."""

    def covered(g: Column) -> Column:
        def spread(s: Column) -> Column:
            twice = F.filter(
                s,
                lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]),
            )
            starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
            # Each start covers five words; only those after the last start's are new.
            total = F.aggregate(
                starts,
                F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                lambda a, x: F.struct(
                    (a["n"] + F.least(F.lit(WINDOW), x - a["last"])).alias("n"), x.alias("last")
                ),
            )
            return total["n"]

        at = F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(
            bind(F.array_sort(at), spread)
        )

    def windows(h: Column) -> Column:
        n = F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))
        zipped = F.arrays_zip(*[F.slice(h, k + 1, n) for k in range(WINDOW)])
        return F.transform(zipped, lambda z: F.xxhash64(z))

    hashes = F.transform(ws, lambda w: F.xxhash64(w))
    return bind(bind(hashes, windows), covered)


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))


def count_columns(docs: DataFrame, carry: list[Column]) -> DataFrame:
    """`carry` plus the base counts of every document's `text`."""
    text = F.coalesce(F.col("text"), F.lit(""))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    return (
        docs.select(
            *carry,
            words(F.col("text")).alias("ws"),
            symbols.cast("long").alias("n_symbols"),
            _duplicate_lines(text).cast("long").alias("n_dup_lines"),
        )
        .withColumn("n_words", F.size("ws").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("ws", "")).cast("long"))
        .withColumn("n_repeat_words", _repeated_words(F.col("ws")).cast("long"))
        .drop("ws")
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        )
    )


def with_statistics(counted: DataFrame) -> DataFrame:
    """Add the transformed statistics x0 to x4.

    Rates are shrunk towards zero in short texts, where a single word moves them a lot.
    """
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    length = n + RATE_WORDS
    return counted.withColumns(
        {
            "x0": F.log(n),
            "x1": (F.col("word_chars") / n - 5.0) * (n / length),
            "x2": F.log1p(F.col("n_symbols") / length),
            "x3": F.log1p(F.col("n_dup_lines") / length),
            "x4": F.log1p(F.col("n_repeat_words") / length),
        }
    )


def _with_shape(moments: DataFrame, centre: list[float]) -> DataFrame:
    """Turn summed moments (n, s*, q*) per group into a centre and a Cholesky factor.

    Every group's moments are mixed with the prior in proportion to its size, and no variance
    is below the least one, so groups of one document and of a billion follow the same formula
    and give an ordinary text the same verdict. Later expressions of the
    selection use the names that earlier ones define.
    """
    total = f"(n + {PRIOR_DOCUMENTS}D)"
    dims = range(len(STATS))
    means = [f"(s{i} + {PRIOR_DOCUMENTS * centre[i]!r}D) / {total} as m{i}" for i in dims]
    factor = []
    for i, j in PAIRS:
        prior = f" + {PRIOR_DOCUMENTS * LEAST_VARIANCE[i]!r}D" if i == j else ""
        cov = f"({CORE_FACTOR}D * (q{i}{j} - s{i} * s{j} / n){prior}) / {total}"
        cov = f"greatest({cov}, {LEAST_VARIANCE[i]!r}D)" if i == j else cov
        rest = " - ".join([cov] + [f"l{i}{t} * l{j}{t}" for t in range(j)])
        factor.append(f"sqrt(greatest({rest}, 1e-12D)) as l{i}{j}" if i == j else f"({rest}) / l{j}{j} as l{i}{j}")
    volume = " + ".join(f"ln(l{i}{i})" for i in dims)
    return moments.selectExpr("lang", "source", "start", *means, *factor, f"{volume} as volume")


def _with_distance(df: DataFrame) -> DataFrame:
    """Add `distance`, the squared Mahalanobis distance, by forward substitution."""
    solved = []
    for i in range(len(STATS)):
        rest = " - ".join([f"x{i} - m{i}"] + [f"l{i}{t} * z{t}" for t in range(i)])
        solved.append(f"({rest}) / l{i}{i} as z{i}")
    square = " + ".join(f"z{i} * z{i}" for i in range(len(STATS)))
    return df.selectExpr("*", *solved, f"{square} as distance")


def _join_groups(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    named = shapes.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = rows["lang"].eqNullSafe(named["_lang"]) & rows["source"].eqNullSafe(named["_source"])
    return rows.join(named, same, "left").drop("_lang", "_source")


def fit_groups(stats: DataFrame, steps: int = 5) -> DataFrame:
    """Minimum-covariance-determinant centre and Cholesky factor per language and source.

    `stats` has lang, source and x0 to x4. Each concentration step sums moments per group and
    distance band, then keeps the nearest bands that hold three quarters of the group. No
    group is gathered anywhere, so one source may hold most rows. Of two starts (medians
    with quartile spreads, and means with variances), the one that ends with the smaller
    determinant wins.
    """
    stats = stats.select("lang", "source", *STATS)
    quart = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    middle = stats.agg(*[F.percentile_approx(x, 0.5).alias(x) for x in STATS]).first()
    centre = [float(v or 0.0) for v in middle]

    aggs = [F.count(F.lit(1)).cast("double").alias("n")]
    for i, x in enumerate(STATS):
        aggs += [F.percentile_approx(x, quart).alias(f"p{i}"), F.avg(x).alias(f"a{i}"), F.var_pop(x).alias(f"v{i}")]
    first = stats.groupBy("lang", "source").agg(*aggs)

    def moments(start: int, mean, var) -> DataFrame:
        """The moments that a sample with these means and variances has."""
        cols = [(F.col("n") * mean(i)).alias(f"s{i}") for i in range(len(STATS))]
        for i, j in PAIRS:
            spread = var(i) if i == j else F.lit(0.0)
            cols.append((F.col("n") * (mean(i) * mean(j) + spread)).alias(f"q{i}{j}"))
        return first.select("lang", "source", F.lit(start).alias("start"), "n", *cols)

    by_median = moments(
        0,
        lambda i: F.col(f"p{i}")[1],
        lambda i: F.pow((F.col(f"p{i}")[2] - F.col(f"p{i}")[0]) / 1.349, F.lit(2.0)),
    )
    by_mean = moments(1, lambda i: F.col(f"a{i}"), lambda i: F.col(f"v{i}"))
    shapes = stored(_with_shape(by_median.unionByName(by_mean), centre), "quality-shapes")

    sums = [F.count(F.lit(1)).cast("double").alias("n")]
    sums += [F.sum(x).alias(f"s{i}") for i, x in enumerate(STATS)]
    sums += [F.sum(F.col(STATS[i]) * F.col(STATS[j])).alias(f"q{i}{j}") for i, j in PAIRS]
    totals = [c for c in ["n"] + [f"s{i}" for i in range(len(STATS))] + [f"q{i}{j}" for i, j in PAIRS]]
    group = Window.partitionBy("lang", "source", "start")
    for _ in range(steps):
        band = F.floor(16 * F.log(F.col("distance") + 1e-3))
        bands = (
            _with_distance(_join_groups(stats, shapes))
            .groupBy("lang", "source", "start", band.alias("band"))
            .agg(*sums)
        )
        core = (
            bands.withColumn("upto", F.sum("n").over(group.orderBy("band")))
            .withColumn("all", F.sum("n").over(group))
            .where(F.col("upto") - F.col("n") < CORE_SHARE * F.col("all"))
            .groupBy("lang", "source", "start")
            .agg(*[F.sum(c).alias(c) for c in totals])
        )
        shapes = stored(_with_shape(core, centre), "quality-shapes")
    best = Window.partitionBy("lang", "source").orderBy("volume", "start")
    return shapes.withColumn("r", F.row_number().over(best)).where("r = 1").drop("r", "start", "volume")


def judge(stats: DataFrame, groups: DataFrame, max_distance: float) -> DataFrame:
    """Add `distance` and `kept` to rows that have base_failed and x0 to x4."""
    shape = [c for c in groups.columns if c not in ("lang", "source")]
    judged = _with_distance(_join_groups(stats, groups))
    near = F.coalesce(F.col("distance") <= max_distance, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & near).drop(
        *shape, *[f"z{i}" for i in range(len(STATS))]
    )


def quality_verdicts(docs: DataFrame, max_distance: float = 60.0) -> DataFrame:
    """Counts, base rule and verdict of every document.

    `docs` needs doc_id, text, lang and source; other columns are ignored. Returns doc_id,
    the five counts, base_failed, distance and kept.
    """
    carry = [F.col("doc_id"), F.col("lang"), F.col("source")]
    counted = stored(count_columns(docs, carry), "quality-counts")
    stats = with_statistics(counted)
    groups = stored(fit_groups(stats.where(~F.col("base_failed"))), "quality-groups")
    return judge(stats, groups, max_distance).select("doc_id", *COUNTS, "base_failed", "distance", "kept")


def keep_good_documents(docs: DataFrame, max_distance: float = 60.0) -> DataFrame:
    """The rows of `docs` that pass, with their columns unchanged.

    The text is read twice, once for the estimates and once for the verdicts, and never
    shuffled.
    """
    carry = [F.col("lang"), F.col("source")]
    counted = stored(count_columns(docs, carry), "quality-counts")
    groups = fit_groups(with_statistics(counted).where(~F.col("base_failed")))
    rows = count_columns(docs, [whole_row(docs).alias("row"), *carry])
    verdicts = judge(with_statistics(rows), stored(groups, "quality-groups"), max_distance)
    return verdicts.where("kept").select("row.*")


def run_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdicts of the documents under `root`."""
    return quality_verdicts(read_raw(spark, root, "documents"))
