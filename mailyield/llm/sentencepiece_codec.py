"""SentencePiece models run by the ``tokenizers`` library.

The model file is a protobuf. Its pieces, scores and normaliser settings are
read here and rebuilt as a ``tokenizers`` pipeline: the same normalisation, the
metaspace marker for spaces, unigram scores or merges ranked by score, and bytes
for characters outside the vocabulary. The result encodes whole batches in
parallel and gives the ids that SentencePiece itself gives.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.llm.storage import read_documents
from mailyield.llm.word_tokens import WordStore

SPACE = "▁"
UNIGRAM, BPE = 1, 2
#: Piece types of the model file.
UNKNOWN_PIECE, CONTROL_PIECE, UNUSED_PIECE = 2, 3, 5
#: New words that are encoded together.
LINE_WORDS = 256


@dataclass
class PieceModel:
    """What a model file says: pieces as (text, score, type) and its settings."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    algorithm: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    leading_space: bool = True
    single_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield key >> 3, data[at : at + size]
            at += size


def read_piece_model(data: bytes) -> PieceModel:
    """Parse a SentencePiece model file; settings that it leaves out keep their defaults."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, 1)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.algorithm = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            normaliser = dict(_fields(value))
            model.character_map = normaliser.get(2, b"")
            model.leading_space = bool(normaliser.get(3, 1))
            model.single_spaces = bool(normaliser.get(4, 1))
    return model


def build_tokenizer(model: PieceModel):
    """The ``tokenizers`` pipeline that encodes and decodes like the model."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    index = {text: i for i, (text, _, _) in enumerate(model.pieces)}
    unknown = next((i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN_PIECE), 0)
    if model.algorithm == BPE:
        usable = {text: score for text, score, kind in model.pieces if kind not in (UNKNOWN_PIECE, CONTROL_PIECE, UNUSED_PIECE)}
        merges = [
            (-usable[text], index[text[:cut]], index[text[cut:]], text[:cut], text[cut:])
            for text in usable
            for cut in range(1, len(text))
            if text[:cut] in usable and text[cut:] in usable
        ]
        core = models.BPE(
            index, [merge[3:] for merge in sorted(merges)], unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback
        )
    else:
        core = models.Unigram([(text, score) for text, score, _ in model.pieces], unknown, model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.single_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE)] if model.leading_space else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in text.lstrip(SPACE) for text in index):
        # No piece has a space behind other text, so words can be encoded one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"), "isolated")
    edge = [decoders.Strip(" ", 1, 0)] if model.leading_space else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *edge])
    return tokenizer


class PieceEncoder(WordStore):
    """Encodes texts word by word, each distinct word once, and checks every word against SentencePiece.

    Works word by word only if no piece has a space behind other text; a text
    with other spacing than single spaces is encoded as a whole.
    """

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        with open(model_file, "rb") as source:
            model = read_piece_model(source.read())
        self.tokenizer = build_tokenizer(model)
        self.reference = SentencePieceProcessor(model_file=model_file)
        self.by_word = model.leading_space and not model.single_spaces and not model.character_map and self.tokenizer.pre_tokenizer is not None
        self.starts_word = np.array([text.startswith(SPACE) for text, _, _ in model.pieces])
        #: Words and whole texts whose ids differ from SentencePiece's, or that do not decode back.
        self.differing: set[str] = set()
        self.changed: set[str] = set()

    def separable(self, text: str) -> bool:
        return self.by_word and "  " not in text and text[0] != " " and text[-1] != " " and SPACE not in text

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; notes the texts that fail a check."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        expected = self.reference.encode(texts, num_threads=1)
        self.differing.update(text for text, own, other in zip(texts, ids, expected) if own != other)
        self.changed.update(text for text, again in zip(texts, back) if text != again)
        return [np.array(own, dtype="<u4") for own in ids]

    def encode_whole(self, text: str) -> bytes:
        return self._encode([text])[0].tobytes()

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """New words are encoded in lines of many words and cut where a piece starts with a space."""
        new = list(words)
        lines = [new[i : i + LINE_WORDS] for i in range(0, len(new), LINE_WORDS)]
        texts = [" ".join(line) for line in lines]
        learned: dict[str, bytes] = {}
        for line, text, ids in zip(lines, texts, self._encode(texts)):
            starts = (4 * np.flatnonzero(self.starts_word[ids])).tolist()
            if len(starts) == len(line) and text not in self.differing and text not in self.changed:
                data = ids.tobytes()
                learned.update(zip(line, (data[a:b] for a, b in zip(starts, [*starts[1:], len(data)]))))
            else:
                self.differing.discard(text)
                self.changed.discard(text)
                learned.update(zip(line, (word_ids.tobytes() for word_ids in self._encode(line))))
        return learned

    def fails(self, text: str, failed: set[str]) -> bool:
        return bool(failed) and (text in failed or not failed.isdisjoint(text.split(" ")))


@lru_cache(maxsize=2)
def cached_codec(model_file: str) -> PieceEncoder:
    """One encoder per model for all tasks of a Python worker."""
    return PieceEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every text; NULL and empty texts have no ids.

    ``model_file`` must be readable on every executor. New words are encoded on
    as many threads as the task may use (``RAYON_NUM_THREADS``).
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(ids, dtype="<i4") for ids in cached_codec(model_file).encode_texts(texts.to_pylist())], pa.list_(pa.int32()))

    return docs.select(F.col(id_col).alias("doc_id"), encode(F.col(text_col)).alias("ids"))


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``ids``."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(cached_codec(model_file).tokenizer.decode_batch([row or [] for row in ids.to_pylist()], skip_special_tokens=False), pa.string())

    return encoded.select("doc_id", decode(F.col("ids")).alias("text"))


def check_encoding(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and say whether SentencePiece agrees.

    Returns ``doc_id``, ``n_tokens``, ``ids_crc32`` (of the ids as little-endian
    32-bit numbers), ``same_ids`` (all its words have SentencePiece's own ids)
    and ``round_trip`` (they decode to the text again).
    """

    @F.arrow_udf("struct<n_tokens:bigint,ids_crc32:bigint,same_ids:boolean,round_trip:boolean>")
    def check(column: pa.Array) -> pa.Array:
        codec = cached_codec(model_file)
        texts = [text or "" for text in column.to_pylist()]
        encoded = list(codec.encode_texts(texts))
        columns = [
            pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
            pa.array([zlib.crc32(ids) for ids in encoded], pa.int64()),
            pa.array([not codec.fails(text, codec.differing) for text in texts], pa.bool_()),
            pa.array([not codec.fails(text, codec.changed) for text in texts], pa.bool_()),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_crc32", "same_ids", "round_trip"])

    return docs.select(F.col(id_col).alias("doc_id"), check(F.col(text_col)).alias("checked")).select("doc_id", "checked.*")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, checksums and parity of every document under the 32,000-piece vocabulary."""
    return check_encoding(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
