"""Quality rules on words and on how well a public vocabulary fits a text.

Counting rules come first: a text fails if it has too few words or if too many
of them stand in phrases that it repeats. Then tokeniser fertility: characters
per token, the share of tokens that are raw bytes, and how evenly the tokens are
used. Ordinary text of one language gives much the same values everywhere;
garbled text, binary dumps and symbol noise do not.

What is ordinary is read from the corpus: for each language (or script, where
the language is not known) and length the quartiles over all documents give a
band, and a text outside of it is rejected. Length matters because short texts
vary more and repeat fewer tokens.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.llm.sentencepiece_codec import PieceEncoder
from mailyield.llm.storage import read_documents, stored

PHRASE_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A band reaches this many interquartile ranges beyond the quartiles (the usual fence for far outliers), and at
#: least this far in the measure's own unit.
BAND_RANGES = 3.0
LEAST_MARGIN = {"chars_per_token": 0.15, "byte_share": 0.02, "token_entropy": 0.05}
#: So many raw bytes, two emoji, are ordinary in a text of any length.
FREE_BYTES = 8
#: Groups of fewer texts give no band.
MIN_TEXTS = 50

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Upper ends of code point ranges and the script that fills them.
SCRIPTS = ((0x24F, "latin"), (0x3FF, "greek"), (0x52F, "cyrillic"), (0x5FF, "hebrew"), (0x77F, "arabic"), (0xDFF, "indic"), (0x10FFFF, "asian"))

MEASURES = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "n_tokens:bigint,chars_per_token:double,byte_share:double,token_entropy:double,script:string>"
)


class VocabularyGauge(PieceEncoder):
    """Ids straight from SentencePiece, without comparing them with a second tokenizer."""

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, dtype="<u4") for ids in self.reference.encode(texts, num_threads=1)]

    def learn(self, words: set[str]) -> dict[str, bytes]:
        new = list(words)
        return {word: array("I", ids).tobytes() for word, ids in zip(new, self.reference.encode(new, num_threads=1))}


@lru_cache(maxsize=2)
def cached_gauge(model_file: str) -> VocabularyGauge:
    """One gauge per model for all tasks of a Python worker."""
    return VocabularyGauge(model_file)


def repeated_phrase_words(words: list[bytes], size: int = PHRASE_WORDS) -> int:
    """Words inside windows of ``size`` words that occur at least twice, the first time included."""
    if len(words) <= size or len(set(words)) == len(words):
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    windows, distinct = ids[: len(ids) - size + 1], len(numbers)
    for step in range(1, size):
        if distinct * len(numbers) >= 2**63:
            # Number the windows so far anew, so that the longer ones fit 64 bits too.
            seen, windows = np.unique(windows, return_inverse=True)
            distinct = len(seen)
        windows = windows * len(numbers) + ids[step : len(ids) - size + 1 + step]
        distinct *= len(numbers)
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    at = np.flatnonzero(np.isin(windows, repeated))
    change = np.zeros(len(ids) + 1, dtype=np.int64)
    change[at] += 1
    np.subtract.at(change, at + size, 1)
    return int((np.cumsum(change[:-1]) > 0).sum())


def script_of(text: str) -> str:
    """The script of most of the text's letters; ``none`` without letters."""
    codes = np.frombuffer("".join(filter(str.isalpha, text)).encode("utf-32-le"), dtype="<u4")
    if not len(codes):
        return "none"
    ends = np.array([end for end, _ in SCRIPTS])
    return SCRIPTS[int(np.bincount(np.searchsorted(ends, codes)).argmax())][1]


def measure_texts(docs: DataFrame, model_file: str, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without its text, with a struct ``measures`` of word counts and fertility."""

    @F.arrow_udf(MEASURES)
    def measure(texts: pa.Array, langs: pa.Array) -> pa.Array:
        codec = cached_gauge(model_file)
        is_byte = np.array([codec.reference.is_byte(i) for i in range(codec.reference.get_piece_size())])
        rows = []
        values = [text or "" for text in texts.to_pylist()]
        for text, data, lang in zip(values, codec.encode_texts(values), langs.to_pylist()):
            words = text.encode().split()
            lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
            ids = np.frombuffer(data, dtype="<u4")
            used = np.bincount(ids)
            share = used[used > 0] / max(1, len(ids))
            rows.append(
                {
                    "n_words": len(words),
                    "word_chars": len(text) - sum(map(text.count, WHITE_SPACE)),
                    "n_symbols": sum(map(text.count, SYMBOLS)),
                    "n_dup_lines": len(lines) - len(set(lines)),
                    "n_repeat_words": repeated_phrase_words(words),
                    "n_tokens": len(ids),
                    "chars_per_token": len(text) / max(1, len(ids)),
                    "byte_share": float(is_byte[ids].mean()) if len(ids) else 0.0,
                    "token_entropy": float(-(share * np.log2(share)).sum() / np.log2(len(ids))) if len(ids) > 1 else 0.0,
                    "script": script_of(text) if lang is None else None,
                }
            )
        return pa.array(rows, measure_type)

    integers = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
    measure_type = pa.struct([*((name, pa.int64()) for name in integers), *((name, pa.float64()) for name in LEAST_MARGIN), ("script", pa.string())])
    return docs.withColumn("measures", measure(F.col(text_col), F.col(lang_col))).drop(text_col)


def _bands(measured: DataFrame, *keys: str) -> DataFrame:
    """Lowest and highest ordinary value of each fertility measure, for each group of ``keys``."""
    columns = []
    for name, margin in LEAST_MARGIN.items():
        quartiles = F.percentile_approx(name, [0.25, 0.75], 1000)
        reach = F.greatest(F.lit(margin), BAND_RANGES * (quartiles[1] - quartiles[0]))
        columns.append(F.struct((quartiles[0] - reach).alias("low"), (quartiles[1] + reach).alias("high")).alias(name))
    return measured.groupBy(*keys).agg(F.count(F.lit(1)).alias("texts"), F.struct(*columns).alias("bands"))


def ordinary_bands(measured: DataFrame) -> DataFrame:
    """The bands for each language and length class (a doubling of the token count) of ``measured``.

    They come from the first of these groups of the language's texts that has
    ``MIN_TEXTS``: the class, the class with its two neighbours, all lengths.
    Languages without any are left out, as other languages say nothing about them.
    """

    def groups(*pairs: tuple[int, Column]) -> Column:
        return F.explode(F.array(*(F.struct(F.lit(width).alias("width"), near.cast("int").alias("near")) for width, near in pairs))).alias("group")

    own, any_length = F.col("length_class"), F.lit(-1)
    counted = measured.select("language", *LEAST_MARGIN, groups((0, own), (1, own - 1), (1, own), (1, own + 1), (2, any_length))).select("language", *LEAST_MARGIN, "group.*")
    found = _bands(counted, "language", "width", "near").where(F.col("texts") >= MIN_TEXTS)
    wanted = measured.select("language", "length_class").distinct().select("*", groups((0, own), (1, own), (2, any_length))).select("language", "length_class", "group.*")
    return wanted.join(found, ["language", "width", "near"]).groupBy("language", "length_class").agg(F.min_by("bands", "width").alias("bands"))


def judge_quality(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Measures of every document, ``base_failed`` for the counting rules and ``kept`` for the verdict.

    NULL and empty texts have no words and fail. Texts that fail the counting
    rules do not shape the bands. Languages of too few texts to show what is
    ordinary in them are judged by the counting rules alone. Very long texts are
    read whole, and repeated rows count each.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(
        measure_texts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")), model_file)
        .select("doc_id", "lang", "measures.*")
        .withColumn("language", F.coalesce("lang", "script"))
        .drop("lang", "script")
        .withColumn("base_failed", failed),
        "measures",
    )
    length_class = F.floor(F.log2(F.col("n_tokens") + 1)).cast("int").alias("length_class")
    sound = measured.where(~F.col("base_failed")).select("language", length_class, *LEAST_MARGIN)
    own = stored(ordinary_bands(sound), "bands")
    judged = measured.select("*", length_class).join(own, ["language", "length_class"], "left")
    ordinary = F.col("byte_share") * F.col("n_tokens") <= FREE_BYTES
    bands = F.col("bands")
    ordinary |= F.col("byte_share") <= bands["byte_share"]["high"]
    for name in ("chars_per_token", "token_entropy"):
        ordinary &= F.col(name).between(bands[name]["low"], bands[name]["high"])
    return judged.select(*measured.columns, (~F.col("base_failed") & F.coalesce(ordinary, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, fertility and verdict of every document under the 32,000-piece vocabulary."""
    return judge_quality(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
