"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on every row the stage before
it kept. Its result is written as Parquet and read back as the next stage's
input, so a stopped run loses one stage at most and lineages stay short. All
stages but the last return the columns of ``documents``.

1. language: drop documents that are in none of the languages of the corpus
2. boilerplate: drop lines that the document's source repeats on many pages
3. near_duplicates: keep one document of each group of near copies
4. secrets: mask credentials inside the texts
5. packing: cut the token stream into sequences of 4096 tokens
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.llm.language_id import keep_identified
from mailyield.llm.line_dedup import drop_boilerplate_lines
from mailyield.llm.packing import pack_documents
from mailyield.llm.secret_scan import redact_secrets
from mailyield.llm.simhash import near_duplicates
from mailyield.llm.storage import read_documents, stored


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_identified(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without their source's repeated lines; ``n_chars`` follows the text."""
    cleaned = drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    return cleaned.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_duplicates(docs)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in the sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identified_languages),
    ("boilerplate", without_boilerplate),
    ("near_duplicates", one_of_each_group),
    ("secrets", masked_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
