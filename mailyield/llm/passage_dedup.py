"""Removes passages that an earlier document already has, word for word.

A window is a fixed number of consecutive words. Every window that also starts
in a document with a smaller id is covered, and covered words go. The documents
are dealt into chunks by id; each chunk sends the hash of each of its windows
once, with the first document that has it, and gets back the hashes that an
earlier document of another chunk owns. Only then are texts edited, chunk by
chunk.

A passage that a third of all documents share thus costs one entry per chunk
instead of one per document, chunks and hash ranges are sized by the corpus,
and no task ever holds all copies of anything.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.llm.storage import read_documents

WINDOW_WORDS = 13
CHUNK_BYTES = 16 << 20
LAST_ID = (1 << 63) - 1

RESULT = "doc_id bigint, kept string, n_words bigint, n_removed bigint"


def window_hashes(words: list[bytes], size: int = WINDOW_WORDS) -> np.ndarray:
    """64-bit hash of every window of ``size`` consecutive words."""
    if len(words) < size:
        return np.array([], dtype=np.uint64)
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(joined[a:b]) for a, b in zip(starts, ends[size - 1 :])], dtype=np.uint64)


def _split(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or "").encode().split()


def _first_owners(ids: np.ndarray, windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct window hashes of a chunk, ascending, each with the smallest id that has it."""
    order = np.argsort(ids, kind="stable")
    hashes = np.concatenate([windows[i] for i in order]) if len(order) else np.array([], dtype=np.uint64)
    owners = np.repeat(ids[order], [len(windows[i]) for i in order])
    distinct, first = np.unique(hashes, return_index=True)
    return distinct, owners[first]


def _member(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(values), dtype=bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the words that an earlier document's passages cover.

    Returns ``doc_id``, ``kept`` (the remaining words joined by one space),
    ``n_words`` and ``n_removed``. Windows are judged on the input, not on what
    is left. NULL and empty texts have no words. Rows that share an id are not
    earlier than each other; rows without an id come last. Hashes have 64 bits:
    of 10^13 windows less than one in a million meets another's hash by chance.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks = max(1, -(-size // CHUNK_BYTES))
    range_bits = min(32, max(4, chunks.bit_length(), int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()))
    dealt = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(id_col), F.lit(chunks)).cast("int").alias("chunk"),
    )

    def ids_of(table: pa.Table) -> np.ndarray:
        return table.column("doc_id").fill_null(LAST_ID).to_numpy()

    def offer(table: pa.Table) -> pa.Table:
        """A chunk's window hashes, cut by hash range; each range lists them by owner."""
        windows = [window_hashes(_split(text.as_py()), window_words) for text in table.column("text")]
        hashes, owners = _first_owners(ids_of(table), windows)
        cuts = np.searchsorted(hashes >> np.uint64(64 - range_bits), np.arange((1 << range_bits) + 1))
        rows = []
        for number, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
            if a < b:
                order = np.argsort(owners[a:b], kind="stable")
                ids, counts = np.unique(owners[a:b], return_counts=True)
                rows.append((number, hashes[a:b][order].tobytes(), ids.tobytes(), counts.astype("<u4").tobytes()))
        chunk = table.column("chunk")[0].as_py()
        ranges, packed, ids, counts = zip(*rows) if rows else ((), (), (), ())
        return pa.table(
            [pa.array(ranges, pa.int32()), pa.array([chunk] * len(rows), pa.int32()), pa.array(packed, pa.binary()), pa.array(ids, pa.binary()), pa.array(counts, pa.binary())],
            names=["range", "chunk", "hashes", "owners", "counts"],
        )

    def settle(table: pa.Table) -> pa.Table:
        """For each chunk of a hash range, the hashes that another chunk's earlier document owns."""
        parts = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table.column("hashes")]
        owners = np.concatenate(
            [np.repeat(np.frombuffer(i.as_py(), dtype=np.int64), np.frombuffer(c.as_py(), dtype="<u4")) for i, c in zip(table.column("owners"), table.column("counts"))]
        )
        hashes = np.concatenate(parts)
        order = np.lexsort((owners, hashes))
        sorted_hashes = hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]]))
        least = np.repeat(owners[order][starts], np.diff(np.append(starts, len(order))))
        owned = np.empty(len(order), dtype=bool)
        owned[order] = owners[order] > least
        edges = np.cumsum([0, *map(len, parts)])
        repeated = [part[owned[a:b]].tobytes() for part, a, b in zip(parts, edges, edges[1:])]
        return pa.table([table.column("chunk"), pa.array(repeated, pa.binary())], names=["chunk", "repeated"])

    def edit(table: pa.Table, settled: pa.Table) -> pa.Table:
        """The chunk's texts without covered words."""
        repeated = np.sort(np.frombuffer(b"".join(x.as_py() for x in settled.column("repeated")), dtype=np.uint64))
        texts = [_split(text.as_py()) for text in table.column("text")]
        ids, windows = ids_of(table), [window_hashes(words, window_words) for words in texts]
        own, owners = _first_owners(ids, windows)
        kept, removed = [], []
        for key, words, hashes in zip(ids.tolist(), texts, windows):
            covered = _member(hashes, repeated)
            if len(hashes):
                covered |= owners[np.searchsorted(own, hashes)] < key
            if covered.any():
                change = np.zeros(len(words) + 1, dtype=np.int64)
                at = np.flatnonzero(covered)
                change[at] += 1
                np.subtract.at(change, at + window_words, 1)
                gone = np.cumsum(change[:-1]) > 0
                words = [word for word, drop in zip(words, gone.tolist()) if not drop]
                removed.append(int(gone.sum()))
            else:
                removed.append(0)
            kept.append(b" ".join(words).decode())
        counts = pa.array([len(words) for words in texts], pa.int64())
        return pa.table([table.column("doc_id"), pa.array(kept, pa.string()), counts, pa.array(removed, pa.int64())], names=["doc_id", "kept", "n_words", "n_removed"])

    offers = dealt.groupBy("chunk").applyInArrow(offer, "range int, chunk int, hashes binary, owners binary, counts binary")
    settled = offers.groupBy("range").applyInArrow(settle, "chunk int, repeated binary").where(F.length("repeated") > 0)
    return dealt.groupBy("chunk").cogroup(settled.groupBy("chunk")).applyInArrow(edit, RESULT)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words stand in passages of earlier documents, and a digest of the rest."""
    edited = remove_repeated_passages(read_documents(spark, data_dir))
    return edited.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
