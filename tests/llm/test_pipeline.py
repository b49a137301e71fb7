"""The whole corpus pipeline on documents without labels, and on none. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts():
    """Sixty different texts, a near copy and an exact copy of the first, a text of one repeated phrase and odd ones."""
    rng = random.Random(1)
    words = "river mill morning light fox field stone bridge water village garden winter".split()
    texts = [" ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(120)) for _ in range(60)]
    return [*texts, texts[0], texts[0] + " end", "buy now cheap deal today " * 40, None, "", "　"]


@pytest.mark.parametrize("labelled", [False, True])
def test_pipeline_keeps_good_documents(spark, tmp_path, labelled):
    rows = [(i, t, "en" if labelled else None, f"s{i % 2}" if i % 7 else None, 0) for i, t in enumerate(_texts())]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in got} <= set(range(60))  # neither junk nor copies
    assert len({r["doc_id"] for r in got}) >= 40
    assert all(r["n_tokens"] > 0 for r in got)


def test_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
