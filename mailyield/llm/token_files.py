"""Token files: a corpus as entropy-coded token ids, in the order of its documents.

Each row of a file is a segment: whole documents, their lengths, and their ids in
blocks. A block is arithmetically coded on its own and carries a checksum, so a damaged one
is found and the others can still be read. Files are written and committed by Spark
like any table; a lost executor costs the segments it was working on.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.llm.memory import release_free_memory
from mailyield.llm.range_coder import BLOCK_IDS, MAX_ID, decode_blocks, encode_blocks
from mailyield.llm.running import running
from mailyield.llm.storage import read_documents, shared_folder
from mailyield.llm.word_tokens import cached_byte_encoder

END_OF_DOCUMENT = 2
_END = END_OF_DOCUMENT.to_bytes(4, "little")
#: Ids of a segment, not counting the rest of its last document; its blocks are coded side by side, the more the faster.
SEGMENT_IDS = 8_000_000
#: Texts encoded before their ids are looked at.
BATCH_ROWS = 1024

SEGMENTS = "segment bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<struct<checksum:bigint,ids:binary>>"
_BLOCK = pa.struct([("checksum", pa.int64()), ("ids", pa.binary())])
DOCUMENTS = "segment bigint, place bigint, doc_id bigint, ids binary"


class DamagedBlockError(ValueError):
    """A block's ids do not have the checksum that was stored with them."""


def _in_blocks(ids: np.ndarray) -> np.ndarray:
    """Ids dealt into blocks of one length, padded with zeros at the end."""
    blocks = max(1, -(-len(ids) // BLOCK_IDS))
    length = -(-len(ids) // blocks)
    return np.pad(ids, (0, blocks * length - len(ids))).reshape(blocks, length)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to the new folder ``path``, ascending by id over all files.

    Every document ends with an end-of-document id, so NULL and empty texts have
    that id alone. Rows without an id come first; rows that share one follow each
    other. Other columns are not read. An empty table gives files without rows.
    Vocabularies may have up to 65,536 ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = cached_byte_encoder(tokenizer_file)
        segment = TaskContext.get().partitionId() << 32
        keys: list[int | None] = []
        parts: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            if ids.max() > MAX_ID:
                raise ValueError(f"token id {ids.max()} is above {MAX_ID}")
            blocks = _in_blocks(ids.astype(np.uint16))
            del ids
            coded = [{"checksum": zlib.crc32(block), "ids": data} for block, data in zip(blocks, encode_blocks(blocks))]
            release_free_memory()
            row = [[segment], [keys], [[len(part) // 4 for part in parts]], [coded]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(_BLOCK)]
            return pa.RecordBatch.from_arrays([pa.array(value, kind) for value, kind in zip(row, kinds)], ["segment", "doc_ids", "lengths", "blocks"])

        for batch in batches:
            for key, data in zip(batch.column(0).to_pylist(), encoder.encode_texts(batch.column(1).to_pylist())):
                keys.append(key)
                parts.append(data + _END)
                held += len(parts[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield close()
                    keys, parts, held = [], [], 0
                    segment += 1
        if parts:
            yield close()

    ordered = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The ids are compressed already.
    ordered.mapInArrow(encode, SEGMENTS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``segment`` and ``place`` give their order, ``ids`` are little-endian 32-bit numbers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, keys, lengths, blocks in zip(*batch.columns):
                ends = np.cumsum(lengths.values.to_numpy())
                try:
                    ids = decode_blocks([block["ids"].as_py() for block in blocks], -(-int(ends[-1]) // len(blocks)))
                except zlib.error as error:
                    raise DamagedBlockError(f"a block of segment {segment} is damaged") from error
                release_free_memory()
                for number, (block, own) in enumerate(zip(blocks, ids)):
                    if zlib.crc32(own) != block["checksum"].as_py():
                        raise DamagedBlockError(f"block {number} of segment {segment} is damaged")
                stream = ids.reshape(-1)
                for first in range(0, len(ends), BATCH_ROWS):
                    stops = ends[first : first + BATCH_ROWS].tolist()
                    starts = [int(ends[first - 1]) if first else 0, *stops[:-1]]
                    texts = [stream[a:b].astype("<u4").tobytes() for a, b in zip(starts, stops)]
                    places = pa.array(np.arange(first, first + len(stops)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([segment.as_py()] * len(stops), pa.int64()), places, keys.values[first : first + BATCH_ROWS], pa.array(texts, pa.binary())],
                        ["segment", "place", "doc_id", "ids"],
                    )

    return spark.read.schema(SEGMENTS).parquet(path).mapInArrow(decode, DOCUMENTS)


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """``segment``, ``place`` and ``start`` of every document: the ids of all documents before it. Reads no ids."""
    lengths = spark.read.schema(SEGMENTS).parquet(path).select("segment", F.posexplode("lengths").alias("place", "length"))
    return running(lengths, [], ["segment", "place"], sums={"start": F.col("length")}).select("segment", F.col("place").cast("bigint").alias("place"), "start")


def documents_from_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and give each one's place and checksum in the stream of ids."""
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_documents(spark, data_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    read = read_token_files(spark, path).select("segment", "place", "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return read.join(document_starts(spark, path), ["segment", "place"]).select("doc_id", "start", "n_tokens", "ids_crc32")
