"""Encoding many texts together gives the ids of each text on its own."""

from __future__ import annotations

import os
import tracemalloc

import pyarrow as pa

from mailyield.llm import word_tokens
from mailyield.llm.fertility import VocabularyGauge

TEXTS = ["one two two three", None, "", "two  spaces", " edge", "new\nline and tab\t.", "Ωmega 😀 三", "one two two three"]


def test_grouped_texts_have_the_ids_of_whole_texts(monkeypatch):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for size in (1, 20, 500_000):
        monkeypatch.setattr(word_tokens, "GROUP_CHARS", size)
        gauge = VocabularyGauge(model)
        whole = [gauge.encode_whole(text) if text else b"" for text in TEXTS]
        assert list(gauge.encode_texts(TEXTS)) == whole


def test_words_may_end_at_line_breaks():
    encoder = word_tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*TEXTS, "a\nb", "one.\n\nTwo!\n", "\n", "don't\n's", "ΑΣ\nΣΑ", "x\r\ny", "<|endoftext|>\na"]
    assert list(encoder.encode_texts(texts)) == [encoder.encode_whole(text) if text else b"" for text in texts]


def test_known_words_take_little_memory():
    encoder = word_tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [a + b + c + "e" for a in letters for b in letters for c in letters]
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for _ in encoder.encode_texts([" ".join(words)]):
            pass
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert held < 80 * len(words)


def test_a_full_store_forgets_words_and_keeps_their_ids_right(monkeypatch):
    monkeypatch.setattr(word_tokens, "MAX_WORDS", 6)
    monkeypatch.setattr(word_tokens, "GROUP_CHARS", 10)
    encoder = word_tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [f"one two, {a} {b}. two" for a in ("red", "green", "blue") for b in ("cat", "dog", "one,")] * 2
    assert list(encoder.encode_texts(texts)) == [encoder.encode_whole(text) for text in texts]
    encoder.shrink(3)
    assert len(encoder.words) == len(encoder.ids) == 3
    assert list(encoder.encode_texts(texts)) == [encoder.encode_whole(text) for text in texts]
