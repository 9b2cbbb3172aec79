"""Prefix trie of conversations: what many conversations have in common from their first turn on.

Conversations that begin with the same turns share a path of nodes, so a model
can be trained on, or served with, each shared beginning once. Every node knows
how many conversations pass through it and sums up the part of the trie below it.

A node is found by the hashes of all its turns combined, so the trie comes out of
one grouping. The sums below each node need the tree: nodes of similar mass (the
turns at and below a node) form connected components of bounded size. Components
are worked off from light to heavy, each by centroid decomposition: take the
deepest node that holds half of a component, add up the components that its
removal leaves below it, add that total to every node between it and the top, and
go on with what is left. A chain of a million turns takes twenty such steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.llm.running import running
from mailyield.llm.storage import stored

#: The masses in a component differ by less than this factor.
MASS_RATIO = 4096
#: Components are dealt to tasks in buckets of about this many nodes.
BUCKET_NODES = 50_000

NODE = ["depth", "a", "b"]
PARENT = ["parent_depth", "parent_a", "parent_b"]
#: The component that holds the root.
ROOT = 0
LINK = [*NODE, *PARENT, "parent_band"]
SUMS = (
    "depth int, a bigint, b bigint, parent_depth int, parent_a bigint, parent_b bigint, parent_band int, "
    "n_leaves bigint, saved_tokens bigint"
)


def _tops(parent: np.ndarray) -> np.ndarray:
    """The top of each node's component; -1 in ``parent`` marks a top."""
    jump = np.where(parent < 0, np.arange(len(parent)), parent)
    while not np.array_equal(further := jump[jump], jump):
        jump = further
    return jump


def centroid_sums(parent: np.ndarray, depth: np.ndarray, mass: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (rows by node) over each node and all nodes below it.

    ``parent`` holds row numbers, -1 for the tops of the forest's trees. A
    node's ``mass`` exceeds the sum of its children's.
    """
    parent, mass, sums = parent.copy(), mass.copy(), np.zeros_like(values)
    left = np.argsort(depth, kind="stable")
    tops = _tops(parent)
    while len(left):
        halves = left[2 * mass[left] >= mass[tops[left]]]
        deepest = np.full(len(parent), -1)
        deepest[tops[halves]] = halves
        centroids = deepest[deepest >= 0]
        taken = np.zeros(len(parent), dtype=bool)
        taken[centroids] = True
        below = left[(parent[left] >= 0) & taken[parent[left]]]
        above, below_of = parent[centroids], parent[below]
        parent[below] = -1
        left = left[~taken[left]]
        tops = _tops(parent)
        components = np.zeros_like(values)
        np.add.at(components, tops[left], values[left])
        totals = np.zeros_like(values)
        totals[centroids] = values[centroids]
        np.add.at(totals, below_of, components[below])
        sums[centroids] += totals[centroids]
        while len(centroids := centroids[above >= 0]):
            above = above[above >= 0]
            sums[above] += totals[centroids]
            mass[above] -= mass[centroids]
            above = parent[above]
    return sums


def _sum_components(table: pa.Table) -> pa.Table:
    """Sums below each node of some whole components."""
    nodes = list(zip(*(table.column(name).to_pylist() for name in NODE)))
    row = {node: i for i, node in enumerate(nodes)}
    parents = zip(*(table.column(name).to_pylist() for name in PARENT))
    parent = np.array([row.get(node, -1) for node in parents], dtype=np.int64)
    values = np.stack([table.column(name).to_numpy() for name in ("leaves", "saved")], axis=1)
    sums = centroid_sums(parent, table.column("depth").to_numpy(), table.column("mass").to_numpy(), values)
    return table.select(LINK).append_column("n_leaves", pa.array(sums[:, 0])).append_column("saved_tokens", pa.array(sums[:, 1]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined pieces; the pieces of a node follow each other."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *node, piece in zip(*(column.to_pylist() for column in batch.columns[:4])):
            if node != current:
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        if done:
            yield _digest_rows(done)
    if current:
        yield _digest_rows([(*current, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    depth, a, b, digest = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(depth, pa.int32()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest)], names=[*NODE, "ends_sha256"])


def _prefixes(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row for each turn: the node that it reaches, that node's parent, and the bytes of its text."""
    said = [F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))]
    hashed = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("bigint").alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.xxhash64(*said).alias("first_hash"),
        F.xxhash64(F.lit("second"), *said).alias("second_hash"),
        F.octet_length(said[1]).cast("bigint").alias("bytes"),
    )
    placed = running(hashed, ["conv_id"], ["turn", "first_hash"], sums={"earlier": F.lit(1)})
    own = placed.select(
        "conv_id",
        (F.col("earlier") + 1).cast("int").alias("depth"),
        F.xxhash64("earlier", "first_hash").alias("own_a"),
        F.xxhash64("earlier", "second_hash").alias("own_b"),
        "bytes",
    )
    return running(own, ["conv_id"], ["depth"], xors={"parent_a": F.col("own_a"), "parent_b": F.col("own_b")}).select(
        "conv_id",
        "depth",
        F.col("parent_a").bitwiseXOR(F.col("own_a")).alias("a"),
        F.col("parent_b").bitwiseXOR(F.col("own_b")).alias("b"),
        (F.col("depth") - 1).alias("parent_depth"),
        "parent_a",
        "parent_b",
        "bytes",
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one (depth 0) included.

    ``conv_id``: smallest conversation that begins so; ``depth``: turns;
    ``parent_conv_id``: the same for one turn less, NULL at depth 0; ``n_convs``:
    conversations that begin so; ``n_children``: ways to go on; ``n_leaves``: nodes
    without children at or below this one; ``saved_tokens``: bytes of text at or
    below this node that sharing saves; ``ends_sha256``: digest of the ids,
    ascending and comma-joined, of the conversations that end here.

    Turns follow ``turn_col``, NULLs first; turns with the same number follow their
    content, and repeated rows are turns of their own. A NULL role or text is
    empty. Turns without a conversation id are left out. ``conversations`` adds ids
    that have no turns. Without any conversation the result is empty.
    """
    prefixes = stored(_prefixes(turns, conv_col, turn_col, role_col, text_col), "prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max("depth").alias("turns"), F.max_by(F.struct("a", "b"), "depth").alias("last"))
    if conversations is not None:
        ids = conversations.select(F.col(conv_col).cast("bigint").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        lengths = lengths.join(ids, "conv_id", "full_outer")
    none = F.lit(0).cast("bigint")
    ends = stored(
        lengths.select("conv_id", F.coalesce("turns", F.lit(0)).alias("depth"), F.coalesce("last.a", none).alias("a"), F.coalesce("last.b", none).alias("b")), "ends"
    )

    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("depth") + 1).alias("mass")).where("n_convs > 0")
    grouped = (
        prefixes.join(ends.select("conv_id", F.col("depth").alias("turns")), "conv_id")
        .groupBy(*NODE)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.sum(F.col("turns") - F.col("depth") + 1).alias("mass"),
            F.max("bytes").alias("bytes"),
            *[F.max(name).alias(name) for name in PARENT],
        )
    )
    band = F.floor(F.log(float(MASS_RATIO), F.col("mass")) + 1e-9).cast("int").alias("band")
    nodes = stored(
        grouped.unionByName(root.withColumns({**dict.fromkeys(NODE, none), "depth": F.lit(0), "bytes": none}), allowMissingColumns=True).select("*", band), "nodes"
    )

    children = nodes.where("parent_depth IS NOT NULL").groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children")).toDF(*NODE, "n_children")
    parents = nodes.select(
        *[F.col(name).alias(parent) for name, parent in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"), F.col("band").alias("parent_band")
    )
    tree = stored(
        nodes.join(children, NODE, "left")
        .join(_components(prefixes, nodes), ["conv_id", "band"], "left")
        .join(parents, PARENT, "left")
        .select(
            *NODE,
            *PARENT,
            "parent_band",
            "conv_id",
            "parent_conv_id",
            "n_convs",
            "mass",
            "band",
            F.coalesce("component", F.lit(ROOT)).alias("component"),
            F.coalesce("n_children", none).alias("n_children"),
            F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("bigint").alias("leaves"),
            ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
        ),
        "tree",
    )
    sums = _sums_below(tree)

    piece = F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("piece")
    digests = (
        ends.groupBy(*NODE, F.shiftright("conv_id", 12).alias("at"))
        .agg(piece)
        .repartition(*NODE)
        .sortWithinPartitions(*NODE, "at")
        .select(*NODE, "piece")
        .mapInArrow(_digests, "depth int, a bigint, b bigint, ends_sha256 string")
    )
    return (
        tree.join(sums.select(*NODE, "n_leaves", "saved_tokens"), NODE)
        .join(digests, NODE, "left")
        .select(
            "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def _components(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """The component of a conversation's nodes in each band: a hash of its topmost node there.

    Mass falls along a conversation, so its nodes in a band follow each other.
    The root has the greatest mass of all.
    """
    root_band = nodes.agg(F.max("band")).first()[0]
    reaches_root = (F.min("depth") == 1) & (F.col("band") == F.lit(root_band))
    return (
        prefixes.select("conv_id", *NODE)
        .join(nodes.select(*NODE, "band"), NODE)
        .groupBy("conv_id", "band")
        .agg(F.when(reaches_root, ROOT).otherwise(F.min_by(F.xxhash64("a", "b"), "depth")).alias("component"))
    )


def _sums_below(tree: DataFrame) -> DataFrame:
    """Leaves and savings below each node, worked off band by band; a component's total goes to its top's parent."""
    sizes = {row["band"]: row["count"] for row in tree.groupBy("band").count().collect()}
    finished = tree.sparkSession.createDataFrame([], SUMS)
    for band in sorted(sizes):
        carried = (
            finished.where(F.col("parent_band") == band)
            .groupBy(*PARENT)
            .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
            .toDF(*NODE, "more_leaves", "more_saved")
        )
        nodes = tree.where(F.col("band") == band).join(carried, NODE, "left")
        bucket = F.pmod("component", F.lit(1 + sizes[band] // BUCKET_NODES)).alias("bucket")
        own = [(F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name) for name in ("leaves", "saved")]
        sums = nodes.select(*LINK, "mass", *own, bucket).groupBy("bucket").applyInArrow(_sum_components, SUMS)
        finished = finished.unionByName(stored(sums, "sums"))
    return finished
