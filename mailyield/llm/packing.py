"""Packs tokenised documents into training sequences with little padding.

Documents keep their order. A partition's tokens form one stream that is cut
into windows of at most ``sequence_length`` tokens. A window is padded to full
length unless its length is a power of two. Cuts at document ends are free,
cuts at sentence ends cost a little and cuts inside a sentence cost more;
dynamic programming finds the cuts with the least padding plus penalties.

With P the token position of a cut and f its best cost, the padded case is
``f(j) = length - P(j) + costs(j) + min(f(i) + P(i))`` over the cuts i within
one window before j, a sliding minimum that a monotone queue yields in constant
time. Cuts exactly a power of two apart are looked up one by one.

Partitions are packed independently, so nothing is shuffled and any number of
executors can share the work; each partition pays for one incomplete window.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.llm.storage import read_documents
from mailyield.llm.word_tokens import IDLE_WORDS, cached_encoder

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2
SENTENCE_PENALTY = 4
HARD_CUT_PENALTY = 64
#: Keeps windows long: a short one must save more padding than this.
WINDOW_COST = 16
#: Tokens planned at once; the stream is cut for good at the last document end before this.
PLAN_TOKENS = 262_144

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def _power_pairs(places: np.ndarray, length: int) -> dict[int, list[int]]:
    """For each cut, the earlier cuts that lie a power of two below ``length`` before it."""
    pairs: dict[int, list[int]] = {}
    power = 1
    while power < length:
        earlier = np.searchsorted(places, places - power)
        hits = np.flatnonzero(places[earlier] == places - power)
        for j, i in zip(hits.tolist(), earlier[hits].tolist()):
            pairs.setdefault(j, []).append(i)
        power *= 2
    return pairs


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int = SEQUENCE_LENGTH) -> list[int]:
    """Indexes of the cuts that minimise padding, penalties and the cost of each window.

    ``places`` ascends from 0 to the end of the stream, with steps of at most
    ``length``; the first and last place are always cut.
    """
    pairs = _power_pairs(places, length)
    at, extra = places.tolist(), penalties.tolist()
    cost, previous = [0] * len(at), [0] * len(at)
    # The monotone queue: cuts that can still be the best start of a padded window, best first.
    queue, head = [0], 0
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[head]] < here - length:
            head += 1
        cut = queue[head]
        best = cost[cut] + at[cut] + length - here
        for i in pairs.get(j, ()):
            if cost[i] < best:
                best, cut = cost[i], i
        best += extra[j] + WINDOW_COST
        cost[j], previous[j] = best, cut
        while len(queue) > head and cost[queue[-1]] + at[queue[-1]] >= best + here:
            queue.pop()
        queue.append(j)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(previous[cuts[-1]])
    return cuts[::-1]


def _possible_cuts(ids: np.ndarray, document_ends: np.ndarray, sentence_ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, and what a cut there costs."""
    inside = np.flatnonzero(sentence_ends[ids]) + 1
    places = np.union1d(np.concatenate([inside, document_ends]), [0]).astype(np.int64)
    # A sentence longer than half a window may also be cut inside, at even steps.
    gaps = np.flatnonzero(np.diff(places) > length // 2)
    hard = [np.arange(places[g] + length // 8, places[g + 1], length // 8) for g in gaps]
    hard = np.concatenate(hard) if hard else np.array([], dtype=places.dtype)
    places = np.union1d(places, hard)
    penalties = np.where(np.isin(places, document_ends), 0, np.where(np.isin(places, hard), HARD_CUT_PENALTY, SENTENCE_PENALTY))
    return places, penalties


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
    keep_ids: bool = True,
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    ``start``, ``length``: the piece in its document's tokens, ``doc_tokens`` in
    all, the closing end-of-document token included. ``sequence_id``,
    ``offset``: where it lies; pieces of a sequence follow each other without a
    gap. ``ids``: its token ids as little-endian 32-bit numbers (NULL without
    ``keep_ids``), ``ids_crc32`` their checksum. NULL and empty texts are one
    end-of-document token. Only the id and text columns are read. An empty
    table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = cached_encoder(tokenizer_file)
        sentence_ends = np.zeros(len(encoder.ends_word), dtype=bool)
        sentence_ends[encoder.ids_of([".", "!", "?", "。"])] = True
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33

        def plan(held: list[tuple[int, bytes]]) -> pa.RecordBatch:
            nonlocal sequence
            stream = b"".join(data for _, data in held)
            ids = np.frombuffer(stream, dtype="<u4")
            ends = np.cumsum([len(data) // 4 for _, data in held])
            places, penalties = _possible_cuts(ids, ends, sentence_ends, sequence_length)
            cuts = places[best_cuts(places, penalties, sequence_length)]
            edges = np.union1d(cuts[1:], ends)
            starts, stops = np.concatenate([[0], edges[:-1]]), edges
            doc = np.searchsorted(ends, starts, side="right")
            doc_starts = np.concatenate([[0], ends[:-1]])
            window = np.searchsorted(cuts, starts, side="right") - 1
            pieces = [stream[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())]
            columns = [
                pa.array([held[i][0] for i in doc.tolist()], pa.int64()),
                pa.array(starts - doc_starts[doc], pa.int64()),
                pa.array(stops - starts, pa.int64()),
                pa.array([zlib.crc32(piece) for piece in pieces], pa.int64()),
                pa.array((ends - doc_starts)[doc], pa.int64()),
                pa.array(window + sequence, pa.int64()),
                pa.array(starts - cuts[window], pa.int64()),
                pa.array(pieces if keep_ids else [None] * len(pieces), pa.binary()),
            ]
            sequence += len(cuts) - 1
            return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in PIECES.split(", ")])

        held, tokens = [], 0
        for batch in batches:
            for key, data in zip(batch.column(0).to_pylist(), encoder.encode_texts(text.as_py() for text in batch.column(1))):
                held.append((key, data + end))
                tokens += len(data) // 4 + 1
                if tokens >= PLAN_TOKENS:
                    yield plan(held)
                    held, tokens = [], 0
        if held:
            yield plan(held)
        held.clear()
        encoder.shrink(IDLE_WORDS)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; checksums instead of the ids themselves."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, data_dir), tokenizer_file, keep_ids=False).drop("ids")
