"""Token files: exact round trips, odd documents, and damage that is noticed."""

from __future__ import annotations

import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from mailyield.llm import token_files
from mailyield.llm.range_coder import decode_blocks, encode_blocks
from mailyield.llm.word_tokens import ByteLevelEncoder


@pytest.mark.parametrize("shape, top", [((1, 1), 65536), ((3, 5), 65536), ((4, 3000), 65536), ((9, 2500), 3), ((2, 700), 1)])
def test_blocks_come_back(shape, top):
    ids = np.random.default_rng(7).integers(0, top, shape).astype(np.uint16)
    ids[0, -1] = 65535
    coded = encode_blocks(ids)
    assert (decode_blocks(coded, shape[1]) == ids).all()
    assert (decode_blocks(coded[:1], shape[1]) == ids[:1]).all()


def test_repetition_takes_little_room():
    phrase = np.random.default_rng(3).integers(0, 50_000, 50)
    assert sum(map(len, encode_blocks(np.tile(phrase, (4, 100)).astype(np.uint16)))) < 4 * 5000 * 2 / 5


def test_coding_takes_little_memory():
    ids = np.random.default_rng(5).integers(0, 50_000, (200, 8192)).astype(np.uint16)
    tracemalloc.start()
    try:
        encode_blocks(ids)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60 * ids.size


def test_coding_takes_little_time():
    """Coding and decoding together take about as long as a general compressor."""
    ids = np.minimum(np.random.default_rng(6).zipf(1.3, (300, 8192)), 50_000).astype(np.uint16)
    start = time.process_time()
    assert (decode_blocks(encode_blocks(ids), ids.shape[1]) == ids).all()
    coded = time.process_time()
    zlib.compress(ids.tobytes())
    assert coded - start < 2.2 * (time.process_time() - coded)


@pytest.fixture
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_of_words_are_those_of_whole_texts(tokenizer_file):
    encoder, dice = ByteLevelEncoder(tokenizer_file), random.Random(4)
    parts = [*"abcXYZ éÉßİσ'.,!*_09²\n\t\0́中", "'s", "'M", "<|endoftext|>", "  ", " the", "don't", " d'où"]
    texts = ["".join(dice.choices(parts, k=dice.randrange(25))) for _ in range(3000)]
    assert list(encoder.encode_texts(texts)) == [encoder.encode_whole(text) for text in texts]


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch, tokenizer_file):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 3000)
    texts = [None, "", "one two", "very long " * 9000, "é\n\nß  x", "one two"] * 5
    rows = [(None if i == 7 else 1000 - i, text, "clash") for i, text in enumerate(texts)] + [(5, "same id", "x"), (5, "same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)
    path = str(tmp_path / "files")
    token_files.write_token_files(docs, path, tokenizer_file)
    got = token_files.read_token_files(spark, path).join(token_files.document_starts(spark, path), ["segment", "place"]).orderBy("segment", "place").collect()
    whole = ByteLevelEncoder(tokenizer_file)
    expected = sorted(((key is not None, key or 0, text or "") for key, text, _ in rows))
    end = np.array([token_files.END_OF_DOCUMENT], dtype="<u4").tobytes()
    assert [(row.doc_id or 0, bytes(row.ids)) for row in got] == [(key, (whole.encode_whole(text) if text else b"") + end) for _, key, text in expected]
    assert [row.start for row in got] == [0, *np.cumsum([len(row.ids) // 4 for row in got])[:-1].tolist()]


def test_damage_is_noticed(spark, tmp_path, tokenizer_file):
    docs = spark.createDataFrame([(1, "a text that gets damaged")], "doc_id bigint, text string")
    token_files.write_token_files(docs, str(tmp_path / "good"), tokenizer_file)
    rows = [row.asDict(recursive=True) for row in spark.read.schema(token_files.SEGMENTS).parquet(str(tmp_path / "good")).collect()]
    # Deliberately corrupted for the test.
    rows[0]["blocks"][0]["ids"] = bytes(255 - byte for byte in rows[0]["blocks"][0]["ids"])
    spark.createDataFrame(rows, token_files.SEGMENTS).write.parquet(str(tmp_path / "bad"))
    with pytest.raises(PythonException, match="damaged"):
        token_files.read_token_files(spark, str(tmp_path / "bad")).collect()


def test_empty_table(spark, tmp_path, tokenizer_file):
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path / "none"), tokenizer_file)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []
