"""Suggested account ids against a plain search."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from builders import drops, overrides
from mailyield.plans.account_ids import affiliate_override_suggestions
from mailyield.sources import tables


def plain_suggestions(facts, listed: dict[str, str]) -> set[tuple]:
    counts, used = defaultdict(Counter), set(listed.values())
    for publisher, key in facts:
        key = key[:-2] if key and key.endswith(".0") else key
        if key:
            used.add(key)
            if publisher is not None:
                counts[publisher][key] += 1
    usual = {publisher: min(keys, key=lambda key: (-keys[key], key)) for publisher, keys in counts.items()}
    shared = {key for key, n in Counter(usual.values()).items() if n > 1}
    found, free = set(), {}
    for publisher in sorted(usual):
        key = usual[publisher]
        if key in shared:
            digits = free.setdefault(key[1:], [digit for digit in "123456789" if digit + key[1:] not in used])
            found.add((publisher, key, counts[publisher][key], listed.get(publisher), digits.pop(0) + key[1:] if digits else None))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    facts, listed = tables.drop_results(spark, f"{data_root}/{folder}"), tables.affiliate_overrides(spark, f"{data_root}/{folder}")
    expected = plain_suggestions(facts.select("publisher", "affiliate_id").collect(), dict(listed.collect()))
    assert expected and {tuple(row) for row in affiliate_override_suggestions(facts, listed).collect()} == expected


def test_more_publishers_than_digits_ties_and_odd_ids(spark):
    facts = [(f"P{i:02}", "512.0") for i in range(11)] + [("é", "x"), ("z", "x"), (None, "112"), (None, "5"), ("one", ""), ("two", None), ("tie", "b"), ("tie", "a"), ("a", "a")]
    listed = {"P00": "212", "other": "912.0"}
    found = affiliate_override_suggestions(drops(spark, *[dict(publisher=p, affiliate_id=a) for p, a in facts]), overrides(spark, listed)).collect()
    assert {tuple(row) for row in found} == plain_suggestions(facts, listed)
    suggested = [row.suggested_affiliate_id for row in found if row.suggested_affiliate_id]
    assert len(set(suggested)) == len(suggested)
    assert affiliate_override_suggestions(drops(spark), overrides(spark)).collect() == []
