"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint sums up the hashes of its word shingles; texts
that share most shingles get fingerprints a few bits apart. To find every pair
within ``max_bits`` without comparing all pairs, the distinct fingerprints are
cut into shards: the 64 bits form ``max_bits + 4`` blocks, two close
fingerprints agree on at least four of them, and there is one shard for each
choice of four blocks and each value of them. A BK-tree is built for a shard
where its rows land, and each fingerprint follows only the edges that can lead
to a neighbour.

Shards hold distinct fingerprints that agree on four blocks, so no shard can
exceed 2^22 rows (for two bits) however many copies the corpus has, and all
fingerprints of exact copies count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.llm.components import connected_components
from mailyield.llm.memory import release_free_memory
from mailyield.llm.storage import read_documents, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_SLOT = np.arange(8, dtype=np.int64) * 256


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned 64-bit number.

    Words are separated by ASCII white space and A-Z is lower-cased. A bit is
    set if more than half of the shingle hashes have it. A text with fewer
    words than a shingle counts as one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1 :])] or [digest(joined, HASH_SEED)],
        dtype="<u8",
    )
    # Count byte values per byte position, then turn those counts into counts per bit.
    slots = (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_SLOT).ravel()
    ones = np.bincount(slots, minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    majority = (ones.ravel() * 2 > len(hashes)).astype(np.uint8)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint ``bits`` (BIGINT, two's complement) of every document."""

    @F.arrow_udf("bigint")
    def bits_of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(text.as_py(), shingle_words) for text in texts), dtype=np.uint64, count=len(texts))
        release_free_memory()
        return pa.array(values.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), bits_of(F.col(text_col)).alias("bits"))


class BKTree:
    """Fingerprints indexed by Hamming distance: a node's children are keyed by their distance to it."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        """Insert a value that is not in the tree yet."""
        self.values.append(value)
        self.children.append({})
        new = len(self.values) - 1
        at = 0
        while at != new:
            at = self.children[at].setdefault((self.values[at] ^ value).bit_count(), new)

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions of all values at most ``radius`` bits away."""
        open_nodes = [0] if self.values else []
        while open_nodes:
            at = open_nodes.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                yield at
            open_nodes += [child for edge, child in self.children[at].items() if abs(edge - distance) <= radius]


def shard_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect the members of one shard exactly as all pairs within the radius would.

    Returns at most one link per member: a spanning forest, not every pair.
    """
    tree, root, links = BKTree(), [], []

    def find(at: int) -> int:
        while root[at] != at:
            root[at] = root[root[at]]
            at = root[at]
        return at

    for value in members:
        value &= 0xFFFFFFFFFFFFFFFF
        near = list(tree.within(value, radius))
        tree.add(value)
        root.append(len(root))
        for other in near:
            a, b = find(other), find(len(root) - 1)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((value, tree.values[other]))
    return links


def _shard_masks(max_bits: int) -> list[int]:
    """Bit masks of every choice of four blocks out of ``max_bits + 4``, as signed 64-bit numbers."""
    blocks = max_bits + 4
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    chosen = [sum(choice) for choice in combinations(masks, 4)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in chosen]


def close_fingerprints(distinct_bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct ``bits`` within ``max_bits`` of each other."""
    keys = [F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(mask)).alias("value")) for i, mask in enumerate(_shard_masks(max_bits))]
    shards = (
        distinct_bits.select("bits", F.explode(F.array(*keys)).alias("shard"))
        .groupBy("shard")
        .agg(F.collect_list("bits").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for members in batch.column(0).to_pylist() for link in shard_links(members, max_bits)]
            pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return shards.mapInArrow(search, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits``.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest document id reachable, for every row of ``docs``. NULL and
    empty texts have fingerprint 0 and are linked like any other. Repeated ids
    and ties change nothing; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = close_fingerprints(first.select("bits"), max_bits)
    linked = links.join(first.select(F.col("bits").alias("a"), F.col("first_id").alias("id_a")), "a").join(
        first.select(F.col("bits").alias("b"), F.col("first_id").alias("id_b")), "b"
    )
    components = connected_components(linked.select("id_a", "id_b"))
    classes = stored(
        first.join(components, first["first_id"] == components["node"], "left").select(
            "bits", F.coalesce("component", "first_id").alias("component_id")
        ),
        "classes",
    )
    return prints.join(classes, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, data_dir))
