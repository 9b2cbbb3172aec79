"""Merkle manifests against a plain tree, and proofs that find changed rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from mailyield.llm.merkle_manifest import folded_root, merkle_manifest, row_digest

SCHEMA = "doc_id bigint, source string, text string, tree string, leaf string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [sha("".join(digests[i : i + 16])) for i in range(0, len(digests), 16)]
    return digests[0]


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {"a": 300, None: 1, "é": 16, "": 2}, {f"s{i}": 1 + i % 3 for i in range(20)}])
def test_roots_and_proofs(spark, sizes):
    rows = [(i if i else None, source, [None, "", "Text é"][i % 3], "x", "y") for source, size in sizes.items() for i in range(size)]
    rows += rows[:1]  # a repeated row is a leaf of its own
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle_manifest(docs, ["doc_id", "source", "text"], keep={"text": F.col("text")})
    got = got.withColumn("found", folded_root("leaf", "proof")).withColumn("changed", folded_root(row_digest([F.lit("other")]), "proof")).collect()
    subroots = {}
    for source in sizes:
        own = sorted(((row[0] is not None, row[0] or 0, sha("".join(map(field, row[:3])))) for row in rows if row[1] == source))
        subroots[source] = plain_root([leaf for *_, leaf in own])
    root = plain_root([subroots[source] for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))])
    assert sorted((repr(r.doc_id), repr(r.source), repr(r.text)) for r in got) == sorted((repr(r[0]), repr(r[1]), repr(r[2])) for r in rows)
    for row in got:
        assert (row.subroot, row.root, row.found) == (subroots[row.source], root, root)
        assert row.changed != root
        assert row.leaf == sha("".join(map(field, (row.doc_id, row.source, row.text))))


def test_empty_table(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), ["text"]).collect() == []
