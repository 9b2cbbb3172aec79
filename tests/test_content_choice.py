"""Replacement content: compared with a plain search through all candidates, and a hand-made case."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import drops, offers, schedule
from mailyield import config, jobs
from mailyield.plans.content_choice import creative_flag_episodes, upcoming_drop_replacements
from mailyield.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replacements_match_a_plain_search(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    bad_ids = [r.creative_id for r in jobs.flagged_creative_keys(spark, data_dir).collect()]
    bad_offers = {r.offer_id for r in jobs.flagged_offer_keys(spark, data_dir).collect()}
    catalog = [r for r in tables.offer_catalog(spark, data_dir).collect() if r.status != "Canceled" and None not in (r.offer_id, r.vertical)]
    facts = tables.drop_results(spark, data_dir).select("send_date", "offer_id", "creative_id", "revenue", "delivered").collect()

    def loses(creative_id):
        return creative_id is not None and any(bad in creative_id for bad in bad_ids)

    start = max(r.send_date for r in facts) - dt.timedelta(days=120)
    sums: dict[tuple, list] = {}
    for r in facts:
        if r.send_date >= start and r.offer_id is not None and r.creative_id is not None:
            total = sums.setdefault((r.offer_id, r.creative_id), [0, 0])
            total[0] += round((r.revenue or 0) * 100)
            total[1] += r.delivered or 0
    ranked = sorted(
        (-cents * 10 / sent, -sent, offer, creative)
        for (offer, creative), (cents, sent) in sums.items()
        if sent > 0 and cents * 10 >= sent and offer not in bad_offers and not loses(creative)
    )
    expected = []
    first_day = dt.date(2026, 7, 2) if config.report_as_of(spark).time() != dt.time(0) else config.report_as_of(spark).date()
    for r in tables.drop_schedule(spark, data_dir).collect():
        if r.drop_date is None or r.drop_date < first_day or not (r.offer_id in bad_offers or loses(r.creative_id)):
            continue
        verticals = {c.vertical for c in catalog if c.offer_id == r.offer_id}
        related = {c.offer_id for c in catalog if c.vertical in verticals}
        best = next((x for x in ranked if x[2] == r.offer_id), None) or next((x for x in ranked if x[2] in related), None)
        expected.append((r.drop_date, r.dataset, r.drop_slot, r.campaign_id, r.offer_id, r.creative_id, *((best[2], best[3], -best[1]) if best else (None,) * 3)))
    got = jobs.upcoming_drop_replacements(spark, data_dir).drop("replacement_ecpm").collect()
    assert expected
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_replacement_prefers_own_offer_then_vertical(spark):
    day = dt.date(2026, 6, 30)
    facts = drops(
        spark,
        dict(offer_id=1, creative_id="good", revenue=5.0),
        dict(offer_id=1, creative_id="BAD-2", revenue=50.0),
        dict(offer_id=2, creative_id="other", revenue=9.0),
        dict(offer_id=2, creative_id="none", revenue=9.0, delivered=0),
    )
    catalog = offers(spark, dict(offer_id=1), dict(offer_id=2), dict(offer_id=3), dict(offer_id=4, vertical=None))
    plan = schedule(spark, *[dict(offer_id=i, creative_id="xBAD") for i in (1, 3, 4, None)], dict(offer_id=1, creative_id="fine"))
    flagged = spark.createDataFrame([("BAD",)], "creative_id string")
    no_offers = spark.createDataFrame([], "offer_id bigint")
    rows = upcoming_drop_replacements(facts, catalog, plan, flagged, no_offers, day, dt.datetime(2026, 7, 1, 9)).collect()
    assert {r.offer_id: (r.replacement_offer_id, r.replacement_creative_id, r.replacement_ecpm) for r in rows} == {
        1: (1, "good", 5.0), 3: (2, "other", 9.0), 4: (None, None, None), None: (None, None, None),
    }


def test_episode_ends_when_the_losing_drop_leaves_the_window(spark):
    anchor = dt.date(2026, 6, 30)
    facts = drops(
        spark,
        dict(send_date=dt.date(2026, 3, 1), opportunity_cost=-1500.0),
        dict(send_date=dt.date(2026, 3, 5), opportunity_cost=-200.0),
        dict(send_date=dt.date(2026, 6, 29), opportunity_cost=-1000.01),
    )
    rows = creative_flag_episodes(facts, offers(spark, {}), anchor, 14, -1000.0).orderBy("first_flagged").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (dt.date(2026, 3, 1), dt.date(2026, 3, 15), 15, False, 1, -200.0),
        (dt.date(2026, 6, 29), anchor, 2, True, 0, 0.0),
    ]
    assert not creative_flag_episodes(facts, offers(spark, dict(payout_type="CPM")), anchor, 14, -1000.0).collect()
