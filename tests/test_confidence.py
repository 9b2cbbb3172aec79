"""Confidence intervals of the DKIM gap against ordinary resampling, and their laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from builders import drops
from mailyield.operators import confidence
from mailyield.operators.confidence import redraw_counts, segment_gap_confidence

ANCHOR = dt.date(2026, 6, 30)


def made_up(scale: int = 1) -> list[dict]:
    dice = np.random.default_rng(4)
    rows = []
    for offer, (dkim, production, lift) in enumerate([(12, 15, 0), (40, 300, 6), (200, 80, 0), (9, 50, 0)]):
        for i in range(dkim + production):
            revenue = round(float(dice.gamma(2, 4)) + lift * (i >= dkim), 2) * scale
            rows.append(dict(offer_id=offer, creative_id=str(i), message="DKIM a" if i < dkim else None, revenue=revenue, delivered=int(dice.integers(500, 2000))))
    return rows + [dict(offer_id=0, delivered=0), dict(offer_id=None), dict(offer_id=0, revenue=None)]


def test_limits_are_those_of_many_redraws(spark):
    found = {row.offer_id: row for row in segment_gap_confidence(drops(spark, *made_up()), ANCHOR, 365).collect()}
    assert set(found) == {0, 1, 2} and found[1].clear_gap
    dice = np.random.default_rng(1)
    for offer, row in found.items():
        rates = []
        for dkim in (True, False):
            own = np.array([(r["revenue"] * 1000, r["delivered"]) for r in made_up()[:-3] if r["offer_id"] == offer and (r["message"] is not None) == dkim])
            drawn = own[dice.integers(0, len(own), (20_000, len(own)))].sum(axis=1)
            rates.append(drawn[:, 0] / drawn[:, 1])
        low, high = np.quantile(rates[0] - rates[1], [0.025, 0.975])
        assert abs(row.gap_low - low) < 0.15 * (high - low) and abs(row.gap_high - high) < 0.15 * (high - low)
        assert row.ecpm_gap == pytest.approx(row.dkim_ecpm - row.production_ecpm)


def test_order_partitions_and_scale(spark, monkeypatch):
    usual = sorted(map(tuple, segment_gap_confidence(drops(spark, *made_up()), ANCHOR, 365).collect()))
    monkeypatch.setattr(confidence, "ROWS_AT_ONCE", 7)
    shuffled = drops(spark, *reversed(made_up(3))).repartition(5)
    for old, new in zip(usual, sorted(map(tuple, segment_gap_confidence(shuffled, ANCHOR, 365).collect()))):
        assert new[:3] == old[:3] and new[3:8] == pytest.approx([3 * value for value in old[3:8]]) and new[8] == old[8]


def test_counts_are_poisson():
    counts = redraw_counts(np.arange(2000) * 977)
    assert counts.mean() == pytest.approx(1, abs=0.01) and counts.var() == pytest.approx(1, abs=0.01)
    assert abs(np.corrcoef(counts[:50])[np.triu_indices(50, 1)]).max() < 0.2
