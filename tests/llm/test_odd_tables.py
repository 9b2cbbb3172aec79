"""Corpus operators on empty tables, NULL and repeated rows, and columns named like their own."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mailyield.llm import fertility, language_id, line_dedup, packing, passage_dedup, secret_scan, sentencepiece_codec, simhash, site_tree, spot_signatures

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
NAMES = ["host", "lines", "line", "size", "bits", "secrets", "token", "word", "chunk", "n_words", "measures", "component_id", "paths", "score", "html", "url"]
ROWS = [(1, "kala mika kolu", "xx", "s", 14), (1, "kala mika kolu", "xx", "s", 14), (2, "", None, None, 0), (3, None, "xx", "s", None), (None, None, None, None, None)]

ONE_ROW_EACH = {
    "lines": lambda docs: line_dedup.drop_boilerplate_lines(docs),
    "secrets": lambda docs: secret_scan.scan_secrets(docs),
    "masked": lambda docs: secret_scan.redact_secrets(docs),
    "near_duplicates": lambda docs: simhash.near_duplicates(docs),
    "passages": lambda docs: passage_dedup.remove_repeated_passages(docs),
    "pieces": lambda docs: sentencepiece_codec.check_encoding(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"),
    "quality": lambda docs: fertility.judge_quality(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"),
    "packing": lambda docs: packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"),
    "main_text": lambda docs: site_tree.extract_main_text(docs, "source", "text"),
    "signatures": lambda docs: spot_signatures.with_likeness(docs, "text", {"source": "likeness"}),
}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({name: F.lit("own") for name in NAMES})


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_every_row_of_an_odd_table_has_a_result(odd, name):
    found = ONE_ROW_EACH[name](odd).collect()
    assert sorted(str(row["doc_id"]) for row in found) == ["1", "1", "2", "3", "None"]
    assert ONE_ROW_EACH[name](odd.where("doc_id < 0")).collect() == []


def test_filtering_keeps_columns_and_their_values(odd):
    masked = secret_scan.redact_secrets(odd)
    assert masked.columns == odd.columns and {row["secrets"] for row in masked.collect()} == {"own"}
    known = language_id.keep_identified(odd)
    assert known.columns == odd.columns and [row["doc_id"] for row in known.collect()] == [1, 1]
    assert language_id.keep_identified(odd.where("doc_id < 0")).collect() == []
