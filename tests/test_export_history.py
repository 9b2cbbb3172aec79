"""Overlapping exports merged into one history, in any order and more than once."""

from __future__ import annotations

import datetime as dt
import random
from itertools import permutations

import pytest

from builders import drops
from mailyield.sources import history

DAY = dt.date(2026, 1, 1)


def day(number: int) -> dt.date:
    return DAY + dt.timedelta(days=number)


def export(spark, number: int, days: list[int]):
    return drops(spark, *[dict(send_date=day(d), creative_id=f"{number}:{d}") for d in days])


def test_every_date_comes_from_the_latest_export_covering_it(spark, tmp_path):
    # Export 9 covers day 5 without having drops then; export 10 repeats a row.
    contents = {2: [0, 3, 5, 9], 9: [2, 4, 6], 10: [6, 6, 8]}
    expected = sorted([("2:0", 2), ("2:9", 2), ("9:2", 9), ("9:4", 9), ("10:6", 10), ("10:6", 10), ("10:8", 10)])
    for turn, order in enumerate(permutations(contents)):
        table = str(tmp_path / str(turn))
        for number in order:
            assert history.merge_export(spark, table, export(spark, number, contents[number]), number)
        assert not history.merge_export(spark, table, export(spark, 9, [1, 7]), 9)
        assert sorted((row.creative_id, row.snapshot) for row in history.read_history(spark, table).collect()) == expected


def test_random_spans_against_single_dates():
    dice = random.Random(8)
    for _ in range(300):
        spans = [(day(a), day(a + dice.randrange(9))) for a in dice.choices(range(30), k=dice.randrange(5))]
        first = dice.randrange(20)
        free = {day(d) for d in range(first, first + 15)} - {a + dt.timedelta(days=i) for a, b in spans for i in range((b - a).days + 1)}
        found = [a + dt.timedelta(days=i) for a, b in history.uncovered(day(first), day(first + 14), spans) for i in range((b - a).days + 1)]
        assert len(found) == len(free) and set(found) == free


def test_folder_of_exports_and_empty_ones(spark, tmp_path):
    folder, table = str(tmp_path / "exports"), str(tmp_path / "table")
    export(spark, 3, [1, 2]).write.parquet(f"{folder}/drop export (3).parquet")
    export(spark, 11, []).write.parquet(f"{folder}/drop export (11).parquet")
    assert history.read_history(spark, table).collect() == []
    assert history.merge_export_folder(spark, table, folder) == 1
    assert history.merge_export_folder(spark, table, folder) == 0
    assert {row.snapshot for row in history.read_history(spark, table).collect()} == {3}
