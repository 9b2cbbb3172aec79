"""The prefix trie against a plain one built in Python, over made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from mailyield.llm import prefix_trie as trie
from mailyield.llm.running import running

TURNS = "conv_id bigint, turn bigint, role string, text string, n_leaves string"


def plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for key in sorted(conversations):
        for depth in range(len(conversations[key]) + 1):
            members[conversations[key][:depth]].append(key)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [sums[child] for child in children[node]]
        sums[node] = (sum(leaves for leaves, _ in below) or 1, saved + sum(more for _, more in below))
    return [
        (
            members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), *sums[node],
            hashlib.sha256(",".join(str(key) for key in members[node] if len(conversations[key]) == len(node)).encode()).hexdigest(),
        )
        for node in members
    ]


@pytest.mark.parametrize("ratio, bucket", [(4096, 50_000), (3, 7), (40, 1)])
def test_trie_equals_a_plain_one(spark, monkeypatch, ratio, bucket):
    monkeypatch.setattr(trie, "MASS_RATIO", ratio)
    monkeypatch.setattr(trie, "BUCKET_NODES", bucket)
    dice = random.Random(5)
    conversations = {}
    for key in range(-3, 120):
        old = conversations[dice.choice(sorted(conversations))] if conversations else ()
        new = tuple((dice.choice(["user", ""]), dice.choice(["é", "", "long " * 9])) for _ in range(dice.randrange(4)))
        conversations[key] = old[: dice.randrange(9)] + new
    conversations[200] = conversations[201] = tuple(("user", "again") for _ in range(60))
    rows = [(key, i or None, role or None, text or None, "clash") for key, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    dice.shuffle(rows)
    ids = spark.createDataFrame([(key,) for key in conversations], "conv_id bigint")
    got = trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, plain_trie(conversations)))


def test_tables_without_conversations_and_rows_without_ids(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
    only = trie.prefix_trie(spark.createDataFrame([(None, 1, "user", "x", None), (4, 1, None, None, None)], TURNS)).orderBy("depth").collect()
    assert [tuple(row)[:7] for row in only] == [(4, 0, None, 1, 1, 1, 0), (4, 1, 4, 1, 0, 1, 0)]


def test_centroid_sums_over_chains_stars_and_random_forests():
    dice = np.random.default_rng(2)
    for size in (1, 2, 50, 400):
        for parent in (np.arange(size) - 1, np.minimum(np.arange(size) - 1, 0), np.array([dice.integers(-1, i) if i else -1 for i in range(size)])):
            depth, mass, values = np.zeros(size, dtype=np.int64), np.ones(size, dtype=np.int64), dice.integers(-5, 9, (size, 2))
            expected = values.copy()
            for i in range(size):
                depth[i] = depth[parent[i]] + 1 if parent[i] >= 0 else 0
            for i in reversed(range(size)):
                if parent[i] >= 0:
                    mass[parent[i]] += mass[i]
                    expected[parent[i]] += expected[i]
            assert (trie.centroid_sums(parent, depth, mass, values) == expected).all()


def test_running_totals_with_null_groups_and_hot_ones(spark):
    dice = random.Random(1)
    rows = [(dice.choice([None, "hot", "hot", "b"]), i if i % 50 else None, dice.randrange(9)) for i in range(600)]
    rows = [(g, k, v) for g, k, v in rows if k is not None]
    df = spark.createDataFrame(rows, "g string, k int, v bigint")
    expected = {}
    for group, key, value in sorted(rows, key=lambda row: row[1]):
        total, mixed = expected.get(group, [(0, 0)])[-1]
        expected.setdefault(group, [(0, 0)]).append((total + value, mixed ^ value))
    got = running(df, ["g"], ["k"], sums={"total": df.v}, xors={"mixed": df.v}).orderBy("k").collect()
    assert len(got) == len(rows)
    for group, totals in expected.items():
        assert [(row.total, row.mixed) for row in got if row.g == group] == totals[:-1]
