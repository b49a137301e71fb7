"""Prepares a training corpus: from raw documents to tokens, stage by stage.

Each stage reads what the one before it kept, from Parquet. Quality rules drop bad texts,
language identification drops texts in no known language, near-duplicates are reduced to
one document each, sources are mixed to their target weights, and the result is tokenised.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from millwright.llm.byte_bpe import encode_documents, read_ranks, vocabulary_path
from millwright.llm.language_id import keep_known_languages
from millwright.llm.mixing import mixed_documents
from millwright.llm.quality_rules import keep_good_documents
from millwright.llm.simhash import keep_one_of_each_group
from millwright.sources.storage import scratch_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each_group(docs, width=3, most=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, repeated or left out so that sources meet their weights."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests for checks."""
    return encode_documents(docs, read_ranks(vocabulary_path()), ["doc_id", "source"])


STAGES = [
    ("quality rules", quality),
    ("language identification", language),
    ("near-duplicates", near_duplicates),
    ("source mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir` and return the tokenised corpus."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
