"""Licence families named in documents, also where a statement is wrapped over several lines.

Sparse logistic regressions on word n-grams, one for each family, tell which licence a piece of text
states, if any. They are trained on licence statements against denials, mere mentions of a licence
and ordinary paragraphs of the corpus. Their answers are calibrated on held-out paragraphs: what
doesn't stand out from those states no licence.

A prediction is confirmed by templates: the text must hold most of a template of the predicted family. A
statement is the fewest neighbouring lines that do; lines without words end it. If a paragraph is
predicted to state a licence but nothing in it is confirmed, its likeliest line is returned as `unknown`, as
with a licence that has no template here.

Defined results: null and empty texts hold no licence, and neither does a paragraph without any licence word.
A document has one row for each statement and none without. Repeated rows each give their rows. An
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.linear import Scorer, fit, hashed
from millwright.sources.tables import read_raw

UNKNOWN = "unknown"
OTHER = "other"  # in training only: a licence without template

# Names by which statements call a licence, by family.
NAMES = {
    "agpl": ["GNU Affero General Public License", "AGPL", "GNU AGPL"],
    "apache": ["Apache License", "Apache 2.0 License", "Apache License, Version 2.0"],
    "bsd": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License"],
    "creative-commons": ["Creative Commons Attribution License", "Creative Commons Attribution International License"],
    "gpl": ["GNU General Public License", "GPL", "GNU GPL"],
    "isc": ["ISC License"],
    "lgpl": ["GNU Lesser General Public License", "LGPL", "GNU LGPL"],
    "mit": ["MIT License"],
    "mpl": ["Mozilla Public License", "MPL"],
}
# SPDX licence identifiers, by family.
SPDX = {
    "agpl": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "apache": ["Apache-2.0", "Apache-1.1"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause", "0BSD"],
    "creative-commons": ["CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC-BY-3.0", "CC-BY-SA-3.0", "CC0-1.0"],
    "gpl": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "isc": ["ISC"],
    "lgpl": ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "mit": ["MIT"],
    "mpl": ["MPL-2.0", "MPL-1.1"],
}
GNU_NOTICE = "it under the terms of the GNU {} as published by the Free Software Foundation"
# Opening sentences of the licences and of their notices, by family.
NOTICES = {
    "agpl": [GNU_NOTICE.format("Affero General Public License")],
    "apache": ["you may not use this file except in compliance with the License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "creative-commons": ["This work is licensed under a Creative Commons Attribution International License"]
    + [
        f"Licensed under CC {kind} {version}" for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA") for version in ("3.0", "4.0")
    ],
    "gpl": [GNU_NOTICE.format("General Public License")],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": [GNU_NOTICE.format("Lesser General Public License")],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
VERBS = ("licensed", "released", "distributed", "available", "published")
TEMPLATES = {
    family: [f"{verb} under the {name}" for name in names for verb in VERBS]
    + [f"SPDX-License-Identifier: {identifier}" for identifier in SPDX[family]]
    + NOTICES[family]
    for family, names in NAMES.items()
}
# Licences without templates, which a statement can name too.
OTHER_NAMES = ["Zlib License", "Eclipse Public License", "Artistic License", "Boost Software License", "Unlicense"]
OTHER_SPDX = ["Zlib", "EPL-2.0", "Artistic-2.0", "BSL-1.0", "Unlicense", "PostgreSQL"]
# Every template has one of these in some word.
LICENCE_WORDS = ("licen", "gpl", "mpl", "hereby", "redistribution")
# Everyday sentences with licence words that state no licence, denials and mere mentions.
DECOYS = [
    "The driver had lost his license and paid a fine",
    "All rights reserved",
    "She is a licensed physician in the general hospital",
    "The public was granted free access to the source of the river",
    "He studied at MIT and later worked in a software company",
    "The terms of the work contract were published in version two",
]
DENIALS = ("This is not {} under the {}", "It was never {} under the {}", "The code is no longer {} under the {}")
MENTIONS = ("{}", "The {} is short", "We compared the {} with others", "Read more about the {} here")
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
TEMPLATE_SHARE = 0.8


def ngrams(words: list[str]) -> set[str]:
    """Word sequences of one to three words."""
    return {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _training_texts(seed: int) -> list[tuple[str, list[str]]]:
    """Whole templates and long pieces of them, alone or with other words around, and what states no licence."""
    draw = np.random.default_rng(seed)
    around = [w for d in DECOYS for w in _words(d)]
    out = []

    def add(family: str, text: str, times: int, shortest: float = 1.0) -> None:
        words = _words(text)
        for _ in range(times):
            cut = int(draw.integers(0, 1 + int(len(words) * (1 - shortest))))
            before, after = draw.integers(0, 6, 2)
            out.append((family, [*draw.choice(around, before), *words[cut:], *draw.choice(around, after)]))

    for name in OTHER_NAMES:
        for verb in VERBS:
            add(OTHER, f"{verb} under the {name}", 4)
    for identifier in OTHER_SPDX:
        add(OTHER, f"SPDX-License-Identifier: {identifier}", 12)
    for family, templates in TEMPLATES.items():
        for text in templates:
            add(family, text, 120 // len(templates) + 4, TEMPLATE_SHARE)
        for name in NAMES[family]:
            for mention in MENTIONS:
                add(UNKNOWN, mention.format(name), 3)
            for verb in VERBS:
                for denial in DENIALS:
                    add(UNKNOWN, denial.format(verb, name), 6)
    return out + [(UNKNOWN, _words(d)) for d in DECOYS for _ in range(30)]


class LicenceModel:
    """One scorer for each family, the calibrated limit and the templates."""

    def __init__(self, others: list[str], seed: int = 7):
        """`others` are ordinary paragraphs; those that hold a template are left out."""
        self.templates = [(f, ngrams(_words(t)) - set(_words(t))) for f, ts in TEMPLATES.items() for t in ts]
        self.longest = max(len(_words(t)) for ts in TEMPLATES.values() for t in ts)
        # Templates by their word sequences, to compare a text only with those that it shares some with.
        self.holders: dict[str, list[int]] = {}
        for k, (_, grams) in enumerate(self.templates):
            for gram in grams:
                self.holders.setdefault(gram, []).append(k)
        plain = [w for w in map(_words, others) if not self._held(ngrams(w))]
        fitted, held_out = plain[::2], plain[1::2] + [_words(d) for d in DECOYS]
        rows = _training_texts(seed) + [(UNKNOWN, w) for w in fitted]
        samples = [hashed(ngrams(w)) for _, w in rows]
        self.scorers = {
            f: Scorer(*fit(samples, np.array([family == f for family, _ in rows], float), least_rows=5)) for f in TEMPLATES
        }
        # Whether a text states any licence at all.
        self.stated = Scorer(*fit(samples, np.array([family != UNKNOWN for family, _ in rows], float), least_rows=5))
        # Above what all but one in a thousand ordinary paragraphs reach.
        self.limit = max(0.5, min(0.7, float(np.quantile([self.predict(ngrams(w))[0] for w in held_out], 0.999))))

    def predict(self, grams: set[str]) -> tuple[float, str]:
        """Probability and name of the likeliest family."""
        return max((scorer.probability(grams), family) for family, scorer in self.scorers.items())

    def _held(self, grams: set[str]) -> set[int]:
        """Numbers of the templates of which a text with these word sequences holds most."""
        shared = Counter(k for g in self.holders.keys() & grams for k in self.holders[g])
        return {k for k, n in shared.items() if n >= TEMPLATE_SHARE * len(self.templates[k][1])}

    def statements(self, text: str) -> Iterator[tuple[int, str, float, str]]:
        """First line (from 0), family, probability and text of each licence statement."""
        if not any(w in text.lower() for w in LICENCE_WORDS):
            return
        lines = text.split("\n")
        first = 0
        for worded, own in groupby(lines, key=lambda line: WORD.search(line) is not None):
            paragraph = list(own)
            if worded and any(w in line.lower() for line in paragraph for w in LICENCE_WORDS):
                for start, end, family, p in self._in_paragraph([_words(line) for line in paragraph]):
                    yield first + start, family, p, "\n".join(paragraph[start : end + 1])
            first += len(paragraph)

    def _in_paragraph(self, lines: list[list[str]]) -> Iterator[tuple[int, int, str, float]]:
        """First and last line, family and probability of each statement in neighbouring lines."""
        before: dict[int, set[int]] = {}
        decided, likeliest = False, (0.0, 0)
        for end, line in enumerate(lines):
            held: dict[int, set[int]] = {}
            own: list[str] = []
            for start in range(end, -1, -1):
                # Lines between the first and the last lie within the template.
                if len(own) - len(line) >= self.longest:
                    break
                own = lines[start] + own
                grams = ngrams(own)
                if start == end:
                    likeliest = max(likeliest, (self.stated.probability(grams), end), key=lambda x: x[0])
                held[start] = self._held(grams)
                # What fewer of these lines hold has been found there.
                new = held[start] - held.get(start + 1, set()) - before.get(start, set())
                if new:
                    p, family = self.predict(grams)
                    if p > self.limit and family in {self.templates[k][0] for k in new}:
                        decided = True
                        yield start, end, family, p
                    elif p <= self.limit:
                        decided = True  # a denial or a mention, which its lines alone may not show
            before = held
        p, at = likeliest
        if not decided and p > self.limit:
            yield at, at, UNKNOWN, p


def train(docs: DataFrame, most_paragraphs: int = 6_000) -> LicenceModel:
    """Fit on the templates and on about `most_paragraphs` whole lines drawn from anywhere in `docs`.

    Lines are drawn by a hash of their text. Those of more than 10,000 characters take no part.
    """
    lines = docs.where("text is not null").select(F.explode(F.split("text", "\n")).alias("p"))
    lines = lines.where(F.length("p").between(1, 10_000))
    share = most_paragraphs / max(most_paragraphs, lines.count())
    drawn = lines.where(F.pmod(F.xxhash64("p"), F.lit(1_000_000_000)) < share * 1_000_000_000)
    return LicenceModel(sorted(r[0] for r in drawn.distinct().collect()))


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """doc_id, paragraph, family, probability and text of each licence statement.

    `paragraph` is the number of the statement's first line, from 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, at = [], []
            for row, text in enumerate(batch.column(1)):
                for statement in model.statements(text.as_py() or ""):
                    at.append(row)
                    found.append(statement)
            cols = [list(c) for c in zip(*found)] or [[], [], [], []]
            kinds = (pa.int32(), pa.string(), pa.float64(), pa.string())
            ids = batch.column(0).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, *[pa.array(c, k) for c, k in zip(cols, kinds)]],
                ["doc_id", "paragraph", "family", "probability", "statement"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, paragraph int, family string, probability double, statement string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in the documents under `root`."""
    docs = read_raw(spark, root, "documents")
    return find_licences(docs, train(docs))
