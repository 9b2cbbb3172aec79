"""The eCPM forecast against the drops of the last two weeks, and its fallbacks."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from builders import drops, offers, schedule
from mailyield import jobs
from mailyield.plans.forecast import scheduled_drop_ecpm_forecast
from mailyield.sources import tables


@pytest.mark.parametrize("folder, limit", [("sf0.001", 1.1), ("odd", 0.9), ("sf0.01", 0.9)])
def test_forecast_beats_the_offers_average(spark, data_root, folder, limit):
    data_dir = f"{data_root}/{folder}"
    facts = [row for row in tables.drop_results(spark, data_dir).collect() if row.revenue is not None and (row.delivered or 0) > 0]
    start = max(row.send_date for row in tables.drop_results(spark, data_dir).collect()) - dt.timedelta(days=14)
    sums = defaultdict(lambda: [0.0, 0])
    for row in facts:
        if row.send_date < start:
            for key in {row.offer_id, "all"} - {None}:
                sums[key][0] += row.revenue * 1000
                sums[key][1] += row.delivered
    usual = {key: earned / sent for key, (earned, sent) in sums.items()}
    baseline = [abs(row.revenue * 1000 / row.delivered - usual.get(row.offer_id, usual["all"])) for row in facts if row.send_date >= start]
    found = jobs.scheduled_drop_ecpm_forecast(spark, data_dir).collect()
    errors = [abs(row.actual_ecpm - row.predicted_ecpm) for row in found if row.drop_set == "test"]
    assert len(errors) == len(baseline)
    assert sum(errors) <= limit * sum(baseline)
    assert all(math.isfinite(row.predicted_ecpm) for row in found)
    future = [row for row in tables.drop_schedule(spark, data_dir).collect() if row.drop_date >= dt.date(2026, 7, 2)]
    assert sum(row.drop_set == "scheduled" for row in found) == len(future)


def forecast(spark, facts, planned, catalog):
    rows = scheduled_drop_ecpm_forecast(facts, catalog, planned, dt.date(2026, 6, 30), dt.datetime(2026, 7, 1, 9)).collect()
    return {(row.drop_set, row.offer_id, row.creative_id): row.predicted_ecpm for row in rows}


def test_levels_and_unseen_results(spark):
    old = dict(send_date=dt.date(2026, 5, 1), delivered=1000)
    facts = [dict(old, offer_id=1, creative_id="11", revenue=4.0)] * 5 + [dict(old, offer_id=1, creative_id="12", revenue=2.0)] * 15
    facts += [dict(offer_id=1, creative_id="11", revenue=900.0), dict(offer_id=1, creative_id="11", revenue=9.0, delivered=0)]
    planned = schedule(spark, *[dict(offer_id=o, creative_id=c) for o, c in ((1, "CC11-R2"), (1, "99"), (2, None), (None, None))])
    catalog = offers(spark, dict(offer_id=1), dict(offer_id=2, vertical=" v1"), dict(offer_id=2, vertical="V2"))
    found = forecast(spark, drops(spark, *facts), planned, catalog)
    assert found["test", 1, "11"] == pytest.approx((4 * 5 + 2 * 5) / 10)
    assert found["scheduled", 1, "99"] == found["scheduled", None, None] == 2.0
    assert 2 < found["scheduled", 1, "CC11-R2"] < 4.1


def test_without_past_drops_the_forecast_is_zero(spark):
    assert forecast(spark, drops(spark), schedule(spark, {}), offers(spark)) == {("scheduled", 1001, "C1"): 0.0}
