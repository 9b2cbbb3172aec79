"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weighted character
bigrams and trigrams, hashed into a fixed number of buckets. It is trained with
follow-the-regularised-leader updates under an elastic-net penalty, which keeps
most weights at exactly zero, and its scores are then calibrated with one
temperature fitted on documents that training did not see.

Document frequencies cover every labelled document. Only the classifier is
fitted on a bounded sample, ``SAMPLE_PER_LANGUAGE`` documents of each language on
average; the driver sees their n-gram counts and never a corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.llm.storage import read_documents, stored

BUCKETS = 1 << 17
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"
#: Documents whose best language is less likely than this are not accepted.
MIN_SCORE = 0.5

EPOCHS = 3
LEARNING_RATE, SMOOTHING = 0.5, 0.1
L1, L2 = 1e-4, 1e-4
#: Mean n-gram weights are small; this brings features to the order of one.
FEATURE_SCALE = 100.0
#: Every fifth document of the sample calibrates instead of training.
CALIBRATION_SHARE = 5
#: Longer texts are read in pieces of this many characters; n-grams do not span two pieces.
PIECE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point to its lower-case letter, or to a space if it is no letter."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngram_buckets(text: str | None) -> np.ndarray:
    """Bucket of every bigram and trigram of the text's letters; words are set off by one space."""
    found = []
    for start in range(0, len(text or ""), PIECE):
        codes = _letters()[np.frombuffer(text[start : start + PIECE].encode("utf-32-le", "replace"), dtype="<u4")]
        space = codes == 32
        codes = codes[~(space & np.concatenate([[False], space[:-1]]))]
        if len(codes) == 0 or (len(codes) == 1 and codes[0] == 32):
            continue
        codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
        found += [pairs >> np.uint32(15), triples >> np.uint32(15)]
    return np.concatenate(found) if found else np.array([], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Weights per bucket and language, inverse document frequencies and temperature included."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its calibrated probability; ``und`` and 0 without letters."""
        buckets = ngram_buckets(text)
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0
        parts = (buckets[i : i + PIECE] for i in range(0, len(buckets), PIECE))
        logits = self.bias + sum(np.ones(len(part), np.float32) @ self.weights.take(part, axis=0) for part in parts) / len(buckets)
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs, followed by the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, seen = np.zeros(BUCKETS + 1, dtype=np.int64), np.zeros(BUCKETS, dtype=bool)
        for batch in batches:
            for text in batch.column(0):
                seen[ngram_buckets(text.as_py())] = True
                present = np.flatnonzero(seen)
                holding[present] += 1
                holding[BUCKETS] += 1
                seen[present] = False
        used = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(holding[used])], ["bucket", "holding"])

    counted = texts.mapInArrow(count, "bucket int, holding bigint").groupBy("bucket").agg(F.sum("holding").alias("holding")).toArrow()
    frequencies = np.zeros(BUCKETS + 1)
    frequencies[counted.column("bucket").to_numpy()] = counted.column("holding").to_numpy()
    return frequencies


def _sample(labelled: DataFrame, per_language: int) -> pa.Table:
    """N-gram counts of about ``per_language`` documents of each language, picked by a hash of the text."""
    # Read back from storage the small table's size is known, so it is broadcast and no text is shuffled.
    sizes = stored(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size")), "language-sizes")
    picked = labelled.join(sizes, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("size") < F.lit(per_language * 1_000_000))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.unique(ngram_buckets(text), return_counts=True) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c[0].astype(np.int32) for c in counts], pa.list_(pa.int32())), pa.array([c[1] for c in counts], pa.list_(pa.int64()))],
                ["lang", "buckets", "counts"],
            )

    return picked.select("lang", "text").mapInArrow(features, "lang string, buckets array<int>, counts array<bigint>").toArrow()


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def _leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights that the gradients so far call for; zero inside the L1 band."""
    return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTHING + np.sqrt(n)) / LEARNING_RATE + L2)


def _fit(examples: list[tuple[int, np.ndarray, np.ndarray]], n_languages: int) -> np.ndarray:
    """Weights after the passes of training; row ``BUCKETS`` is the bias."""
    z, n = np.zeros((BUCKETS + 1, n_languages)), np.zeros((BUCKETS + 1, n_languages))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in order.permutation(len(examples)).tolist():
            label, rows, values = examples[k]
            weights = _leader(z[rows], n[rows])
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = values[:, None] * error
            squares = n[rows] + gradient**2
            z[rows] += gradient - (np.sqrt(squares) - np.sqrt(n[rows])) / LEARNING_RATE * weights
            n[rows] = squares
    return _leader(z, n)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the held-back documents are most likely."""
    candidates = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in candidates]
    return float(candidates[int(np.argmin(loss))])


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn to tell the languages of ``lang_col`` apart; rows without text or language teach nothing.

    Without usable rows the model knows no language and predicts ``und``.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = _sample(labelled, per_language)
    rows = [row for row in zip(*(sample.column(i).to_pylist() if i == 0 else [np.array(x.values) for x in sample.column(i)] for i in range(3))) if len(row[1])]
    languages = tuple(sorted({row[0] for row in rows}))
    if not languages:
        return LanguageModel((), np.zeros((0, 0), np.float32), np.zeros(0))
    frequencies = _document_frequencies(labelled.select("text"))
    inverse = np.log((1 + frequencies[BUCKETS]) / (1 + frequencies[:BUCKETS])) + 1
    examples = [
        (languages.index(lang), np.append(buckets, BUCKETS), np.append(counts / counts.sum() * inverse[buckets] * FEATURE_SCALE, 1.0))
        for lang, buckets, counts in rows
    ]
    # The sample arrives in no fixed order; sorting makes training repeatable.
    examples.sort(key=lambda e: (e[0], len(e[1]), float(e[2].sum())))
    held_back = examples[::CALIBRATION_SHARE] if len(examples) > CALIBRATION_SHARE else examples
    weights = _fit([e for i, e in enumerate(examples) if i % CALIBRATION_SHARE or held_back is examples], len(languages))
    logits = np.array([values @ weights[rows] for _, rows, values in held_back])
    heat = _temperature(logits, np.array([label for label, _, _ in held_back]))
    return LanguageModel(languages, (weights[:BUCKETS] * inverse[:, None] * FEATURE_SCALE / heat).astype(np.float32), weights[BUCKETS] / heat)


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(value.as_py()) for value in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return predict(text)


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_score: float = MIN_SCORE) -> DataFrame:
    """The rows whose text is clearly in one of the known languages; columns stay as they are.

    Texts without letters and texts that could as well be in another language
    are left out. If no row names its language, nothing can be learned and
    only texts without letters go.
    """
    model = train_language_model(docs, text_col, lang_col)
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    guess = "_language_guess"
    guessed = docs.withColumn(guess, predicted_language(model, F.col(text_col)))
    return guessed.where((F.col(f"{guess}.lang_pred") != UNKNOWN) & (F.col(f"{guess}.score") >= min_score)).drop(guess)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, picked by id, is never learned from."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = train_language_model(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", predicted_language(model, F.col("text")).alias("guess")).select("doc_id", "held_out", "guess.*")
