"""Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows are leaves in the order of their ids, one tree for each source, and the
sources' roots are the leaves of a last tree. Anyone who holds the root can check
a single row with a few hundred digests, and a changed row is found without
reading the others.

Proofs come from pointer jumping. Every inner node starts with its siblings and a
pointer to its parent. Joining the nodes with themselves appends what the node at
the pointer holds and doubles the distance, so nodes ten levels down reach the
root in four joins. The leaves, sixteen times as many, take part only once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mailyield.llm.running import running
from mailyield.llm.storage import stored

#: Nodes that share a parent.
FAN_OUT = 16
#: The tree over the sources' roots; a source's own tree is named by "=" and the source, or "-" for NULL.
TOP_TREE = "+"


def field_text(value: Column) -> Column:
    """A value with its length in bytes, so that no two rows read alike; ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row, as lowercase hexadecimal text."""
    return F.sha2(F.concat(*map(field_text, columns)), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digests(proof: Column | str) -> Column:
    """All siblings of a proof in one text, from the leaf upwards and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _node(tree: Column, level: int, index: Column) -> Column:
    """A node's name: its tree, its level above the leaves and its place there."""
    return F.struct(tree.alias("tree"), F.lit(level).alias("level"), index.alias("index"))


def _runs(nodes: DataFrame, value: Column) -> DataFrame:
    """Nodes of one level gathered under their parents: at most ``FAN_OUT`` to a row, in order."""
    members = F.array_sort(F.collect_list(F.struct("index", value.alias("value"))))
    return nodes.groupBy("tree", F.floor(F.col("index") / FAN_OUT).alias("parent")).agg(
        F.max("n").alias("n"), F.transform(members, lambda member: member["value"]).alias("members")
    )


def _digests(name: str) -> Column:
    return F.transform("members", lambda member: member[name])


def _step(digests: Column, at: Column) -> Column:
    """The siblings of the node at a place (from 0) of its run."""
    before = F.array_join(F.slice(digests, F.lit(1), at), "")
    after = F.array_join(F.slice(digests, at + 2, F.lit(FAN_OUT)), "")
    return F.struct(before.alias("before"), after.alias("after"))


def _grow(nodes: DataFrame, level: int, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Builds trees upwards from nodes of one level; returns the links to the parents, and each tree's last node.

    ``nodes``: tree, index, n (nodes of its tree at this level, ``largest`` at
    most), digest, and the ``node`` by which links name it.
    """
    links, last = [], nodes.where("n = 1").select("tree", "digest", "node")
    for above in range(level + 1, level + 1 + _height(largest)):
        runs = stored(_runs(nodes.where("n > 1"), F.struct("node", "digest")), "runs")
        parent = _node(F.col("tree"), above, F.col("parent"))
        links.append(
            runs.select(parent.alias("up"), _digests("digest").alias("digests"), F.posexplode("members").alias("at", "member")).select(
                "member.node", "up", F.array(_step(F.col("digests"), F.col("at"))).alias("proof")
            )
        )
        nodes = runs.select(
            "tree",
            F.col("parent").alias("index"),
            F.ceil(F.col("n") / FAN_OUT).alias("n"),
            F.sha2(F.array_join(_digests("digest"), ""), 256).alias("digest"),
            parent.alias("node"),
        )
        last = last.unionByName(nodes.where("n = 1").select("tree", "digest", "node"))
    return links, last


def _height(nodes: int) -> int:
    """Levels above this many nodes until a single one is left."""
    height = 0
    while nodes > 1:
        nodes, height = -(-nodes // FAN_OUT), height + 1
    return height


def _jump(links: DataFrame, root: Row, levels: int) -> DataFrame:
    """Proofs up to the root for every node below it."""
    at_root = F.col("up") == _node(F.lit(root["tree"]), root["level"], F.lit(root["index"]))
    links = stored(links.withColumn("up", F.when(~at_root, F.col("up"))), "proofs")
    distance = 1
    while distance < levels:
        ahead = links.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("proof").alias("more"))
        moved = links.where("up IS NOT NULL").join(ahead, "up").select("node", F.col("further").alias("up"), F.concat("proof", "more").alias("proof"))
        links = stored(links.where("up IS NULL").unionByName(moved), "proofs")
        distance *= 2
    return links.select("node", "proof")


def merkle_manifest(
    docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", source_col: str = "source", keep: dict[str, Column] | None = None
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the digest of ``columns``; ``proof`` holds, from the leaf upwards,
    the digests ``before`` and ``after`` it among those that share a parent.
    ``keep`` names further columns to carry along; keep them small, as texts would
    be shuffled. Leaves follow their ids, NULL first; equal ids follow their
    digests, and repeated rows are leaves of their own. A NULL source is a source
    too, the first. An empty table gives no rows.
    """
    keep = keep or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("-"))
    digests = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), tree.alias("tree"), row_digest([F.col(c) for c in columns]).alias("leaf"),
        F.struct(*[value.alias(name) for name, value in keep.items()], F.lit(True).alias("_kept")).alias("kept"),
    )
    placed = running(stored(digests, "leaves"), ["tree"], ["doc_id", "leaf"], sums={"index": F.lit(1)})
    # Written, so that its size is known and rows of a large source stay spread when it is small.
    sizes = stored(placed.groupBy("tree").agg(F.count(F.lit(1)).alias("n")), "sizes")
    leaf_runs = stored(_runs(placed.join(sizes, "tree"), F.struct("doc_id", "source", "leaf", "kept")), "leaf-runs")

    # A leaf alone in its source has no inner node above it and stands for the source itself.
    alone = F.col("n") == 1
    above = F.when(alone, _node(F.col("tree"), 0, F.col("parent"))).otherwise(_node(F.col("tree"), 1, F.col("parent")))
    leaves = _digests("leaf")
    inner = leaf_runs.select(
        "tree",
        F.col("parent").alias("index"),
        F.ceil(F.col("n") / FAN_OUT).alias("n"),
        F.when(alone, leaves[0]).otherwise(F.sha2(F.array_join(leaves, ""), 256)).alias("digest"),
        above.alias("node"),
    )
    links, last = _grow(inner, 1, inner.agg(F.max("n")).first()[0] or 0)
    subroots = stored(last, "subroots")
    sources = subroots.count()
    top = running(subroots, [], ["tree"], sums={"index": F.lit(1)}).withColumns({"tree": F.lit(TOP_TREE), "n": F.lit(sources).cast("bigint")})
    top_links, last = _grow(top, 0, sources)
    root = last.first() or {"digest": None, "node": {"tree": None, "level": 0, "index": 0}}
    none = inner.select("node", F.col("node").alias("up"), F.array(_step(F.array(F.lit("")), F.lit(0))).alias("proof")).where(F.lit(False))
    proofs = _jump(reduce(DataFrame.unionByName, [*links, *top_links], none), root["node"], len(links) + len(top_links))

    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    own = F.when(alone, no_steps).otherwise(F.array(_step(F.col("leaves"), F.col("at"))))
    return (
        leaf_runs.withColumn("node", above)
        .join(proofs, "node", "left")
        .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
        .select("n", "subroot", "proof", leaves.alias("leaves"), F.posexplode("members").alias("at", "member"))
        .select(
            "member.doc_id",
            "member.source",
            "member.leaf",
            "subroot",
            F.lit(root["digest"]).cast("string").alias("root"),
            F.concat(own, F.coalesce("proof", no_steps)).alias("proof"),
            *[F.col(f"member.kept.{name}") for name in keep],
        )
    )
