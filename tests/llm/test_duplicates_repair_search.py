"""Shingle duplicates, conversation repair and ranked search against brute force.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from millwright.llm import conversations, minhash, ranked_search

WORDS = [f"w{k}" for k in range(400)]


def _documents(spark):
    """Copies of one text with ever more words changed, short and odd texts, repeated and null ids."""
    rng = random.Random(5)
    base = [rng.choice(WORDS) for _ in range(300)]
    texts = [None, "", " \n\t", "One", "one", "a b c", "A  b\nC", "\u00c9t\u00e9 \u6f22\u5b57", "x" * 50_000]
    for changed in range(0, 30, 2):
        own = list(base)
        for k in rng.sample(range(300), changed):
            own[k] = "new"
        texts.append(" ".join(own).upper() if changed == 4 else "\t".join(own))
    texts += [" ".join(rng.choice(WORDS) for _ in range(n)) for n in (5, 50, 5000)]
    rows = [(i, t, "row", 1) for i, t in enumerate(texts)]
    rows += [rows[-1], (None, texts[9], None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, root string, n_shingles int").repartition(3)


def _groups(docs, width, percent):
    """Least doc_id of each document's group, by comparing all pairs."""
    sets = []
    for r in docs.collect():
        ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        sets.append((r["doc_id"], {tuple(ws[k : k + width]) for k in range(max(1, len(ws) - width + 1))} if ws else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = [min((d for (d, _), h in zip(sets, group) if h == g and d is not None), default=None) for g in group]
    return Counter((d, len(s), g, d == g) for (d, s), g in zip(sets, least))


@pytest.mark.parametrize("limits", [{}, {"LIST_SIZE": 3, "BLOCK_SHINGLES": 900}])
def test_shingle_groups_match_brute_force(spark, monkeypatch, limits):
    """With small limits, lists are filed again and candidate groups are cut into blocks."""
    docs = _documents(spark)
    if limits:
        links, confirmed = minhash.candidate_links, minhash.confirmed_links
        monkeypatch.setattr(minhash, "candidate_links", lambda sets: links(sets, limits["LIST_SIZE"]))
        monkeypatch.setattr(minhash, "confirmed_links", lambda *a: confirmed(*a, limits["BLOCK_SHINGLES"]))
    got = Counter(tuple(r) for r in minhash.near_duplicates(docs, width=4).collect())
    assert got == _groups(docs, 4, 80)


def test_shingle_groups_of_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def _cheapest(turns):
    """Cost and letters of the best edit, by trying all of them."""
    inserts = [("", 0, ""), ("I", 2, "u"), ("I", 2, "a"), ("II", 4, "ua"), ("II", 4, "au")]
    steps = [inserts]
    for initial, gone, cut in turns:
        edits = [("D", 3, "")]
        if not gone:
            edits += [("R", 2 + cut, "u"), ("R", 2 + cut, "a"), ("K", cut, initial)]
        steps += [edits, inserts]
    tried = ((sum(e[1] for e in edits), "".join(e[0] for e in edits)) for edits in product(*steps)
             if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)))
    return min(tried)


def test_cheapest_edits_match_all_edits():
    rng = random.Random(3)
    for size in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3):
        for _ in range(12):
            turns = [(rng.choice("?sua"), rng.random() < 0.3, rng.random() < 0.3) for _ in range(size)]
            codes = bytes("?sua".index(i) + 4 * g + 8 * (c and not g) for i, g, c in turns)
            assert conversations.cheapest_edits(codes) == _cheapest([(i, g, c and not g) for i, g, c in turns])


def test_conversation_repair(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "Who"), (2, 5, "user", "Who"), (2, 8, "tool", "Me."), (2, None, "user", None),
        (None, 1, "user", "No id."), (None, 2, "", "No role."),
    ]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, audit string, plan int")
    more = spark.createDataFrame([(1,), (3,), (None,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_conversations(table.repartition(4), more).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi?\nassistant:Hello.")),
        2: (2, 1, 1, 1, 3, 9, "DKDR", digest("user:Who\nassistant:Me.")),
        3: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 1, 2, "KR", digest("user:No id.\nassistant:No role.")),
    }
    assert conversations.repair_conversations(table.limit(0)).isEmpty()


def _ranking(docs, items, top):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(r["doc_id"], Counter(terms(r["text"]))) for r in docs.collect()]
    held = [(d, c, c.total()) for d, c in held if c]
    n_docs, n_terms, df = len(held), sum(n for _, _, n in held), Counter(t for _, c, _ in held for t in c)
    out = Counter()
    for item, text in {(r["item_id"], r["text"]) for r in items.collect()}:
        found = []
        for doc, tf, n in held:
            m = 50 + 50 * n * n_docs // n_terms
            weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in {*terms(text)} & tf.keys()}
            score = sum(w * (10**9 * tf[t] // (1000 * tf[t] + 20 * m)) for t, w in weights.items())
            found += [(-score, doc is None, doc)] if score else []
        out.update((item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:top]))
    return out


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    docs = _documents(spark)
    texts = ["w1 W2, w3; w3", "new one", "\u6f22\u5b57", "nowhere", "", None, " ".join(WORDS)]
    items = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(0, texts[0], 1)], "item_id long, text string, rank int")
    monkeypatch.setattr(ranked_search, "FIRST_READ", 1)
    for top, at_once in ((3, 1 << 20), (50, 500)):
        got = ranked_search.rank_documents(docs, items, top, at_once).select("item_id", "rank", "doc_id", "score")
        assert Counter(tuple(r) for r in got.collect()) == _ranking(docs, items, top)
    assert ranked_search.rank_documents(docs.limit(0), items).isEmpty()
    assert ranked_search.rank_documents(docs, items.limit(0)).agg(F.count("*")).first()[0] == 0
