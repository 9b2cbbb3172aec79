"""Offer picks: the forecast's error, the order of untried offers, and a case worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from builders import drops, offers
from mailyield import jobs
from mailyield.plans.offer_picks import publisher_offer_picks
from mailyield.sources import tables


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_picks_and_their_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    facts = tables.drop_results(spark, data_dir).collect()
    anchor = max(row.send_date for row in facts)
    start = anchor - dt.timedelta(days=14)
    usual, actual = defaultdict(lambda: [0.0, 0]), defaultdict(lambda: [0.0, 0])
    for row in facts:
        if row.revenue is None or not (row.delivered or 0) > 0:
            continue
        keys = [usual[row.publisher], usual["all"]] if row.send_date < start else [actual[row.publisher, row.offer_id]]
        for sums in keys:
            sums[0] += row.revenue * 1000
            sums[1] += row.delivered
    actual = {key: earned / sent for key, (earned, sent) in actual.items() if None not in key}
    mean = {key: earned / sent for key, (earned, sent) in usual.items()}

    found = jobs.publisher_offer_picks(spark, data_dir).collect()
    tests = {(row.publisher, row.offer_id): row for row in found if row.row_type == "test"}
    assert tests.keys() == actual.keys()
    assert all(math.isclose(tests[key].actual_ecpm, value, abs_tol=1e-6) for key, value in actual.items())
    error = sum(abs(row.actual_ecpm - row.predicted_ecpm) for row in tests.values())
    assert error <= 0.9 * sum(abs(value - mean.get(key[0], mean["all"])) for key, value in actual.items())

    sent = {(row.publisher, row.offer_id) for row in facts}
    flagged = {row.offer_id for row in jobs.flagged_offer_keys(spark, data_dir).collect()}
    sendable = {row.offer_id for row in tables.offer_catalog(spark, data_dir).collect() if row.status != "Canceled"} - flagged - {None}
    picks = [row for row in found if row.row_type == "pick"]
    assert all(math.isfinite(row.predicted_ecpm) for row in found)
    assert {row.offer_id for row in picks} <= sendable
    assert all(row.tried == ((row.publisher, row.offer_id) in sent) for row in picks)
    recent = {row.publisher for row in facts if row.send_date >= anchor - dt.timedelta(days=120)} - {None}
    ranks = defaultdict(list)
    for row in picks:
        ranks[row.publisher].append(row.rank)
    assert {key: sorted(value) for key, value in ranks.items()} == {key: list(range(1, min(5, len(sendable)) + 1)) for key in recent}


def test_untried_offers_fill_the_gaps(spark):
    """Ten offers earn 10, 9, ... 1; P sent only the first, third and fourth, with the usual result."""
    old = dict(send_date=dt.date(2026, 5, 1), delivered=1000)
    facts = [dict(old, publisher="Q", offer_id=k, revenue=11.0 - k) for k in range(1, 11) for _ in range(1000)]
    facts += [dict(old, publisher="P", offer_id=k, revenue=11.0 - k) for k in (1, 3, 4)]
    facts += [dict(old, publisher="N", offer_id=None, revenue=None), dict(old, publisher="L", offer_id=1, send_date=dt.date(2025, 5, 1))]
    catalog = offers(spark, *[dict(offer_id=k, status="Canceled" if k == 5 else None) for k in range(1, 11)])
    flagged = spark.createDataFrame([(2,)], "offer_id long")
    rows = publisher_offer_picks(drops(spark, *facts), catalog, flagged, dt.date(2026, 6, 30)).collect()
    found = {key: [(r.offer_id, r.tried) for r in sorted(rows, key=lambda r: r.rank) if r.publisher == key] for key in "PQNL"}
    assert found["P"] == [(1, True), (3, True), (4, True), (6, False), (7, False)]
    assert found["Q"] == [(k, True) for k in (1, 3, 4, 6, 7)]
    assert found["N"] == [(k, False) for k in (1, 3, 4, 6, 7)]
    assert found["L"] == []
