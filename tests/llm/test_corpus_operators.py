"""Corpus operators against brute force, exact round trips and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from millwright.llm import byte_bpe, language_id, licenses, linear, mixing, permutation_index, quality_rules
from millwright.llm import simhash, toxicity, warc, weak_labels
from millwright.llm.components import connected_components
from millwright.llm.text import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int, kept boolean"
EN = "the quick fox and the lazy dog went to the old mill by the river in the morning light. "
DE = "der schnelle fuchs und der faule hund gingen am morgen zur alten mühle an dem fluss. "
TEXTS = [None, "", " \n\t", "one", "Été 漢字 🙂!", "a b\n\na b\nc", EN, EN.upper(), EN * 2, EN * 400, "x" * 50_000, "7 8 9 # $"]


def _docs(spark, texts=TEXTS):
    """Odd rows with clashing extra columns, a repeated row, repeated and null ids, and null labels."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else "s", 1, "r", 2, True) for i, t in enumerate(texts)]
    rows += [rows[-1], (3, "another text under a used id", "en", "s", 1, "r", 2, True), (None, EN, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _ws(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_match_brute_force(spark):
    docs = _docs(spark)
    got = {(r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) for r in quality_rules.quality_verdicts(docs).collect()}
    expected = set()
    for r in docs.collect():
        ws = _ws(r["text"])
        windows = [tuple(ws[i : i + 5]) for i in range(len(ws) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [x for x in (r["text"] or "").split("\n") if _ws(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", r["text"] or ""))
        failed = len(ws) < 10 or 100 * len(repeated) > 20 * len(ws)
        expected.add((r["doc_id"], len(ws), sum(map(len, ws)), symbols, len(lines) - len(set(lines)), len(repeated), failed))
    assert got == expected
    assert quality_rules.quality_verdicts(_empty(spark)).count() == 0


def test_quality_rules_reject_outliers_and_keep_columns(spark):
    draw = np.random.default_rng(1)
    words = EN.replace(".", "").split()
    good = [" ".join(draw.choice(words, int(draw.integers(30, 300)))) for _ in range(200)]
    bad = [" ".join(w + "###$$$" for w in draw.choice(words, 100)) for _ in range(10)]
    docs = _docs(spark, good + bad)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert not ids & set(range(200, 210)) and len(ids) > 190


def test_quality_verdict_is_the_same_in_small_and_large_groups(spark):
    draw = np.random.default_rng(8)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(draw.choice(words, int(draw.integers(100, 600)), replace=False)) for _ in range(100)]
    phrase, junk = texts[0] + " " + " ".join(texts[0].split()[:6]), " | ".join(words[:300])
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate([*texts, phrase, junk])], "doc_id long, text string, lang string, source string")
    counted = quality_rules.count_columns(docs, [F.col("doc_id"), F.col("lang"), F.col("source")])
    stats = stored(quality_rules.with_statistics(counted), "quality-test")
    for copies in (1, 3000):
        group = stats.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
        judged = quality_rules.judge(stats, quality_rules.fit_groups(group), 60.0)
        assert {r["doc_id"] for r in judged.where("not kept").collect()} == {101}


def _print(text):
    """Fingerprint straight from its definition."""
    ws = [w.translate({c: c + 32 for c in range(65, 91)}) for w in _ws(text)]
    if not ws:
        return 0
    shingles = [" ".join(ws[i : i + 3]) for i in range(max(1, len(ws) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    base = (EN + DE) * 3
    near = [base + f" extra{i}" for i in range(12)]
    docs = _docs(spark, TEXTS[:9] + near)
    rows = docs.select("doc_id", "text").collect()
    prints = [_print(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    least = {g: min((r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None), default=None) for g in group}
    expected = Counter((r["doc_id"], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(tuple(r) for r in simhash.near_duplicates(docs).collect()) == expected
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(_empty(spark)).count() == 0


def test_gray_index_finds_every_group():
    draw = np.random.default_rng(3)
    prints = []
    for centre in draw.integers(0, 2**63, 6, dtype=np.uint64):
        for _ in range(60):
            bits = sum(1 << int(b) for b in set(draw.integers(0, 64, draw.integers(0, 7)).tolist()))
            prints.append(int(centre) ^ bits)
    prints = np.unique(np.array(prints, np.uint64))
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    prints = prints[np.argsort(rank)]
    near, group = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3, np.arange(len(prints))
    for _ in prints:
        group = np.array([group[row].min() for row in near])
    assert (simhash.linked(prints, 3) == group).all()


def test_large_files_of_fingerprints_lose_no_link(spark):
    draw = np.random.default_rng(5)
    centres = [int(c) for c in draw.integers(0, 2**63, 3)]
    prints = {c ^ sum(1 << int(b) for b in set(draw.integers(0, 64, n).tolist())) for c in centres for n in range(6) for _ in range(25)}
    own = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in sorted(prints)], "print long")
    got = {r["node"] % 2**64: r["root"] for r in connected_components(simhash.near_links(own, 3, file_size=8)).collect()}
    rows = np.array(sorted(prints), np.uint64)
    near, group = np.bitwise_count(rows[:, None] ^ rows[None]) <= 3, np.arange(len(rows))
    for _ in rows:
        group = np.array([group[row].min() for row in near])
    expected = {frozenset(rows[group == g].tolist()) for g in set(group) if (group == g).sum() > 1}
    assert {frozenset(p for p in got if got[p] == root) for root in set(got.values())} == expected


def test_connected_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 5)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_bpe_equals_the_reference_encoder(spark):
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.format(**byte_bpe.CLASSES), mergeable_ranks=ranks, special_tokens={})
    docs = _docs(spark, [*TEXTS, "it's  we'll\r\n\r\n  12 ²³ <|endoftext|>", "\x1c\x85　  x", (EN + "\n\n 🙂") * 5000])
    rows = byte_bpe.encode_documents(docs, ranks, ["doc_id", "text"]).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = own.encode_ordinary(r["text"] or "")
        assert r["ids"] == ids and r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
    with pytest.raises(ValueError):
        byte_bpe.serialise({b"a": 0})


def test_seats_go_to_the_highest_quotients():
    draw = np.random.default_rng(0)
    for _ in range(200):
        n = int(draw.integers(1, 9))
        claims, seats, most = draw.integers(0, 50, n).astype(float), int(draw.integers(0, 60)), draw.integers(0, 20, n)
        won = [0] * n
        for _ in range(seats):
            open_ = [(claims[i] / (2 * won[i] + 1), -i) for i in range(n) if won[i] < most[i] and claims[i] > 0]
            if open_:
                won[-max(open_)[1]] += 1
        assert mixing.sainte_lague(claims, seats, most).tolist() == won


def test_mix_meets_targets_and_repeats(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(20 + i % 50)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, ["a", "b", "c", None][min(i % 9, 3)], len(t)) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_chars int")
    rows = mixing.mix(docs, shard_documents=40).collect()
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(7), shard_documents=40).collect())
    for target, size in {(r["target"], r["source_size"]) for r in rows}:
        taken = sum(r["taken"] for r in rows if (r["target"], r["source_size"]) == (target, size))
        assert abs(taken - target) <= 0.03 * target and target <= 3 * size
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    mixed = mixing.mixed_documents(docs, shard_documents=40)
    assert mixed.columns == docs.columns
    copies = Counter()
    for r in mixed.collect():
        assert r["text"] == texts[r["doc_id"]] and r["n_chars"] == len(r["text"])
        copies[r["doc_id"]] += 1
    assert all(abs(copies[r["doc_id"]] * r["size"] - r["taken"]) <= r["size"] / 2 for r in rows)
    assert all(copies[r["doc_id"]] * r["size"] == r["taken"] for r in rows if r["taken"] % r["size"] == 0)
    odd = _docs(spark)
    assert mixing.mix(odd).count() == odd.count() and mixing.mixed_documents(odd).columns == odd.columns
    assert mixing.mix(_empty(spark)).count() == 0 and mixing.mixed_documents(_empty(spark)).count() == 0


def test_mix_takes_words_from_every_shard_of_a_large_source(spark):
    sources = [("long", "w " * 400)] * 300 + [("short", "a b c d e")] * 3000
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(sources)], "doc_id long, text string, source string")
    rows = mixing.mix(docs, shard_documents=5).collect()
    for size, target in {(r["source_size"], r["target"]) for r in rows}:
        own = [r for r in rows if r["source_size"] == size]
        assert abs(sum(r["taken"] for r in own) - target) <= 1
        rounds = target // size
        assert all(rounds * r["size"] <= r["taken"] <= (rounds + 1) * r["size"] for r in own)


def test_excess_is_shared_again(spark):
    sources = spark.createDataFrame([(10, 5.0), (100, 2.0), (1000, 1.0)], "size long, weight double")
    assert [r["target"] for r in mixing.with_targets(sources, 3.0).orderBy("size").collect()] == [30.0, 300.0, 780.0]


def test_sources_are_numbered_by_code_point(spark):
    names = [f"s{k}" for k in range(3000)] + ["Z", "é", "\U0001f642", "\uff5e", ""]
    rows = mixing.numbered(spark.createDataFrame([(n,) for n in [None, *names]], "source string").repartition(5)).collect()
    assert [r["source"] for r in sorted(rows, key=lambda r: r["number"])] == [*sorted(names), None]
    assert sorted(r["number"] for r in rows) == list(range(len(names) + 1))


def test_languages_are_told_apart(spark):
    draw = np.random.default_rng(5)
    rows = []
    for i in range(200):
        lang, text = [("en", EN), ("de", DE)][i % 2]
        rows.append((i, " ".join(draw.choice(text.split(), 12)), lang))
    docs = spark.createDataFrame(rows + [(500, None, "en"), (501, "12 + 3", "de"), (502, "ß", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_id.identify_held_out(docs).collect()}
    held_out = [i for i in range(200) if got[i]["held_out"]]
    assert len(held_out) > 30 and all(got[i]["lang_pred"] == rows[i][2] for i in held_out)
    assert got[500]["lang_pred"] == got[501]["lang_pred"] == "und" and got[502]["lang_pred"] == "de"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    odd = _docs(spark)
    assert language_id.keep_known_languages(odd).columns == odd.columns
    assert language_id.keep_known_languages(_empty(spark)).count() == 0


def test_toxicity_ignores_the_group_that_is_named():
    """Every toxic example names one group; a neutral mention of it must stay harmless."""
    draw = np.random.default_rng(2)
    words = EN.replace(".", "").split()
    samples, labels, twins = [], [], []
    for i in range(600):
        text = set(draw.choice(words, 10)) | ({"moron", "muslims"} if i % 3 == 0 else {"muslims"} if i % 30 == 1 else set())
        samples.append(linear.hashed(text))
        labels.append(i % 3 == 0)
        if "muslims" in text:
            twins.append((samples[-1], linear.hashed(toxicity.with_other_groups(text))))
    fair = linear.Scorer(*linear.fit(samples, labels, twins, 5.0))
    unfair = linear.Scorer(*linear.fit(samples, labels))
    assert fair.probability({"muslims", "river"}) < 0.25 < unfair.probability({"muslims", "river"})
    assert fair.probability({"moron", "river"}) > 0.5


def test_twins_keep_language_and_form():
    swapped = toxicity.with_other_groups({"woman", "jewish", "boys", "frauen", "river"})
    assert swapped == {"man", "hindu", "girls", "männer", "river"}


def test_training_keeps_neutral_mentions_of_a_group_harmless(spark):
    """In these made-up labels insults vary, but every toxic text names one group and few harmless ones do."""
    draw = np.random.default_rng(4)
    words, insults = EN.replace(".", "").split(), ["moron", "scum", "idiot", "vermin", "trash"]
    rows = []
    for i in range(900):
        extra = [insults[i // 3 % 5], "muslims"] if i % 3 == 0 else ["muslims"] if i % 30 == 1 else []
        rows.append((i, " ".join([*draw.choice(words, 10), *extra]), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")

    def odds_ratio(model):
        """By how much the odds of being toxic grow if a text names this group and not another."""
        own, other = (model.probability({group, "river"}) for group in ("muslims", "christians"))
        return own / (1 - own) / (other / (1 - other))

    fair = toxicity.train(docs, labels)
    assert odds_ratio(fair) < 1.2 and odds_ratio(toxicity.train(docs, labels, twin_penalty=0.0)) > 10
    assert fair.probability({"muslims", "river"}) < 0.5 < fair.probability({"moron", "river"})


def test_toxicity_scores_odd_rows(spark):
    docs = _docs(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(1, 1), (2, None), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.score_held_out(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    assert toxicity.score_held_out(docs, labels.where("false")).count() == docs.count()


def test_weak_labels_separate_good_from_bad(spark):
    draw = np.random.default_rng(4)
    words = EN.split()
    good = [" ".join(draw.choice(words, 60)) + "." for _ in range(150)]
    bad = [" ".join(w.upper() + "!!###" for w in draw.choice(words, 60)) for _ in range(50)]
    rows = {r["doc_id"]: r for r in weak_labels.quality_scores(_docs(spark, good + bad)).collect()}
    assert sum(rows[i]["kept"] for i in range(150)) >= 148 and not any(rows[i]["kept"] for i in range(150, 200))
    assert weak_labels.quality_scores(_docs(spark)).count() == _docs(spark).count()
    assert weak_labels.quality_scores(_empty(spark)).count() == 0


def test_licences_are_found_and_decoys_left(spark):
    texts = [EN + "\nReleased under the MIT License.", "He lost his driving license at the MIT.", "Licensed under CC BY-NC 4.0.\n" + DE, *TEXTS]
    docs = _docs(spark, texts)
    found = licenses.find_licences(docs, licenses.train(docs)).select("doc_id", "paragraph", "family").collect()
    assert sorted(map(tuple, found)) == [(0, 1, "mit"), (2, 0, "creative-commons")]


# Opening lines of licence notices as files usually wrap them, the statement's first line and its last.
NOTICES = [
    ("mit", 0, 1, "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction"),
    ("bsd", 0, 1, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"),
    ("gpl", 1, 2, " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version."),
    ("mpl", 0, 1, "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed with this\n# file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("apache", 0, 1, "Licensed under the Apache\nLicense, Version 2.0 (the \"License\");"),
    ("creative-commons", 0, 2, "This work is licensed under a\nCreative Commons Attribution 4.0\nInternational License."),
]


def test_wrapped_licence_notices_are_found_once(spark):
    texts = [f"{EN}\n\n{notice}\n{EN}" for _, _, _, notice in NOTICES]
    cut = "Released under the\n\nMIT License"
    docs = _docs(spark, [*texts, "\n".join(n for _, _, _, n in NOTICES), cut, EN])
    found = licenses.find_licences(docs, licenses.train(docs)).select("doc_id", "paragraph", "family", "statement").collect()
    expected = [(i, 2 + a, f, "\n".join(n.split("\n")[a : b + 1])) for i, (f, a, b, n) in enumerate(NOTICES)]
    assert sorted(tuple(r) for r in found if r["doc_id"] != len(NOTICES)) == expected
    assert sorted(r["family"] for r in found if r["doc_id"] == len(NOTICES)) == sorted(f for f, *_ in NOTICES)


def test_archives_round_trip_in_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    long = "é\r\n\r\n" * 700 + "\r\n"
    pages = [(1, "http://a b\r\nX: y", long), (2, None, None), (3, "u", "\r\n\r\n"), (4, "u", "x" * 1000 + "\r\n"), (5, "u", long), (5, "u", "z" * 99), (6, "u", "z" * 99), (None, "u", long)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = warc.read_archives(spark, str(tmp_path / "w")).orderBy("page_id", "chunk").collect()
    assert b"".join(r["data"] for r in rows if r["page_id"] == 1) == long.encode()
    assert all(len(r["data"]) <= 1000 for r in rows)
    last = Counter((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows if r["last"])
    expected = Counter()
    for i, _, html in pages:
        data = (html or "").encode()
        other = html == long and i != 1
        expected[i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if other else "response", 1 if other else None] += 1
    assert last == expected


def test_nearest_vectors_reach_high_recall(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(size=(1500, 16))
    x[100:400] = x[100]  # many copies of one vector
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    rows = permutation_index.nearest(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect()
    assert len(rows) == 75 * 20
    hits = 0
    for q in range(0, 1500, 20):
        score = np.einsum("ij,j->i", x, x[q])
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:20]
        found = [r for r in rows if r["query_id"] == q]
        assert [r["rank"] for r in found] == list(range(1, 21)) and all(np.isclose(r["score"], score[r["vec_id"]]) for r in found)
        hits += len(set(best) & {r["vec_id"] for r in found})
    assert hits / (75 * 20) >= 0.95
    assert permutation_index.nearest(table.where("false"), "vec_id % 20 = 0").count() == 0


def test_quality_scores_of_texts_without_ascii_space(spark):
    texts = ["\u00a0", "\u3000\u3000", "\x1c", "a\u00a0b", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"] for r in weak_labels.quality_scores(docs).collect()} == set(range(6))
    assert weak_labels.word_shapes("a\u00a0b") == weak_labels.word_shapes("a\u3000b") != set()


def test_unlabelled_documents_pass_language_stage(spark):
    docs = _docs(spark).withColumn("lang", F.lit(None).cast("string"))
    assert language_id.keep_known_languages(docs).count() == docs.count()


def test_repeated_vectors_are_one_neighbour(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(60)]
    table = spark.createDataFrame(rows + rows[:40] + [(0, [9.0, 9.0, 9.0, 9.0])], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in permutation_index.nearest(table, "vec_id % 20 = 0", k=20).collect()]
    vectors = {i: min(v for j, v in [*rows, (0, [9.0] * 4)] if j == i) for i, _ in rows}
    for query in (0, 20, 40):
        scores = sorted((-float(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query)[:20]
        assert [(r[1], r[2]) for r in sorted(got) if r[0] == query] == [(k + 1, i) for k, (_, i) in enumerate(scores)]


# Statements in other words than the templates', and texts that only look like one.
STATED = {
    "This program is distributed under the MIT license.": "mit",
    "Our parser library, released under the Apache 2.0 license since May": "apache",
    "Source published under the GNU GPL; ask before you sell it": "gpl",
    "The fonts are licensed under CC BY-SA 3.0 by their makers": "creative-commons",
    "// SPDX-License-Identifier: MPL-2.0": "mpl",
    "# SPDX-License-Identifier: GPL-2.0-only": "gpl",
    "/* SPDX-License-Identifier: BSD-2-Clause */": "bsd",
    "SPDX-License-Identifier: ISC": "isc",
    "and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "lgpl",
    "and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation": "agpl",
    "SPDX-License-Identifier: NCSA": "unknown",
    "This tool is provided under the MIT License": "unknown",
    "This is not released under the MIT License": None,
    "The parser was never published under the GNU GPL": None,
    "I like the MIT License more than others": None,
    "A fishing license is sold at the harbour": None,
}


def test_licences_are_predicted_then_confirmed(spark):
    docs = _docs(spark, [*(f"{EN}\n\n{s}" for s in STATED), *TEXTS])
    found = licenses.find_licences(docs, licenses.train(docs)).select("doc_id", "paragraph", "family").collect()
    assert sorted(map(tuple, found)) == [(i, 2, f) for i, f in enumerate(STATED.values()) if f]
    for template in (t for ts in licenses.TEMPLATES.values() for t in ts):
        assert any(w in template.lower() for w in licenses.LICENCE_WORDS)
    assert licenses.find_licences(_empty(spark), licenses.train(_empty(spark))).isEmpty()
