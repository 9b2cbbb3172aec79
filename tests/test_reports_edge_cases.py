"""Edge cases of the loss and upcoming-drop reports on tiny made-up tables."""

from __future__ import annotations

import datetime as dt

import builders
from mailyield.operators import inventory
from mailyield.plans import loss_reports, upcoming

ANCHOR = dt.date(2026, 6, 30)
AS_OF = dt.datetime(2026, 7, 1, 9, 0)


def losing(**kw):
    """A drop that loses money: no revenue, cost far below the limits."""
    return {**dict(revenue=0.0, delivered=1000, opportunity_cost=-3000.0), **kw}


def offer_report(spark, drops, offers, days=14, max_cost=-1000.0):
    return loss_reports.offer_loss_report(
        builders.drops(spark, *drops), builders.offers(spark, *offers), ANCHOR, days, max_cost
    )


def test_flag_payout_status_and_catalog_fanout(spark):
    drops = [losing(offer_id=i) for i in (1, 2, 3, 4, 5, 6)]
    offers = [
        dict(offer_id=1, status="Canceled"),  # cancelled: leaves the lookup, still flagged
        dict(offer_id=2, payout_type=None),  # null payout passes
        dict(offer_id=3, payout_type="CPM"),  # live CPM: not flagged
        dict(offer_id=5, payout_type="CPA", rep="r1"),  # listed twice: two rows
        dict(offer_id=5, payout_type="CPL", rep="r2"),
        dict(offer_id=6, payout_type="CPM", rep="r3"),  # one CPM row and one CPA row: only the CPA row
        dict(offer_id=6, payout_type="CPA", rep="r4"),
    ]
    rows = offer_report(spark, drops, offers).collect()
    got = sorted((r["offer_id"], r["rep"]) for r in rows)
    assert got == [(1, None), (2, "rep1"), (4, None), (5, "r1"), (5, "r2"), (6, "r4")]


def test_thresholds_are_strict(spark):
    drops = [
        dict(offer_id=1, revenue=1.0, delivered=1000, opportunity_cost=-3000.0),  # eCPM exactly 1
        dict(offer_id=2, revenue=0.0, delivered=1000, opportunity_cost=-1000.0),  # cost exactly -1000
        dict(offer_id=3, revenue=0.99, delivered=1000, opportunity_cost=-1000.01),
    ]
    rows = offer_report(spark, drops, [dict(offer_id=i) for i in (1, 2, 3)]).collect()
    assert [r["offer_id"] for r in rows] == [3]


def test_cost_sums_are_exact_at_the_limit(spark):
    # Ten costs of -100.1 sum to exactly -1001 in cents; a double sum could drift either way.
    drops = [dict(offer_id=1, revenue=0.0, opportunity_cost=-100.1)] * 10
    rows = offer_report(spark, drops, [dict(offer_id=1)]).collect()
    assert rows[0]["opportunity_cost"] == -1001.0


def test_zero_delivery_signs(spark):
    drops = [
        dict(offer_id=1, revenue=5.0, delivered=0, opportunity_cost=-3000.0),
        dict(offer_id=2, revenue=0.0, delivered=0, opportunity_cost=-3000.0),
        dict(offer_id=3, revenue=-5.0, delivered=0, opportunity_cost=-3000.0),
    ]
    rows = offer_report(spark, drops, [dict(offer_id=i) for i in (1, 2, 3)]).collect()
    assert [(r["offer_id"], r["ecpm"]) for r in rows] == [(3, float("-inf"))]


def test_window_bounds_and_null_sums(spark):
    drops = [
        losing(offer_id=1, send_date=ANCHOR - dt.timedelta(days=14)),
        losing(offer_id=2, send_date=ANCHOR - dt.timedelta(days=15)),
        dict(offer_id=3, revenue=None, delivered=1000, opportunity_cost=-3000.0),
    ]
    rows = offer_report(spark, drops, [dict(offer_id=i) for i in (1, 2, 3)]).collect()
    assert sorted(r["offer_id"] for r in rows) == [1, 3]
    assert [r["revenue"] for r in rows if r["offer_id"] == 3] == [0.0]


def test_creative_report_null_creative_counts_for_offer(spark):
    drops = [
        losing(offer_id=1, creative_id="C1", revenue=0.0),
        dict(offer_id=1, creative_id=None, revenue=10.0, delivered=1000, message="DKIM test"),
    ]
    rows = loss_reports.creative_loss_report(
        builders.drops(spark, *drops), builders.offers(spark, dict(offer_id=1)), builders.content(spark, "1,2", "1,2"),
        ANCHOR, 14, -1000.0,
    ).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["creative_revenue"] == 0.0 and r["offer_revenue"] == 10.0
    assert r["offer_ecpm"] == 5.0 and r["creative_ecpm"] == 0.0 and r["ecpm_gap"] == -5.0
    assert r["dkim_creative_ecpm"] is None and r["dkim_ecpm"] == 10.0
    assert r["content_inventory"] == 2


def test_content_inventory_per_list(spark):
    content = builders.content(spark, "1,2", "1,2", ",1.3,", "4, 5", "TBD", None)
    got = sorted(tuple(r) for r in inventory.content_inventory(content).collect())
    assert got == [(1, 1), (1, 2), (2, 2), (3, 1), (4, 1)]


def test_substring_matching_and_clock(spark):
    sched = builders.schedule(
        spark,
        dict(creative_id="C1"),
        dict(creative_id="C12"),
        dict(creative_id="c1"),
        dict(creative_id=None),
        dict(creative_id="C1", drop_date=dt.date(2026, 7, 1)),  # the as_of day at 09:00 is past
    )
    flagged = spark.createDataFrame([("C1",)], "creative_id string")
    rows = upcoming.scheduled_creative_matches(sched, flagged, AS_OF).collect()
    assert sorted((r["creative_id"], r["exact_match"]) for r in rows) == [("C1", True), ("C12", False)]


def test_nothing_flagged_gives_no_upcoming_drops(spark):
    empty = spark.createDataFrame([], "creative_id string")
    out = upcoming.creative_upcoming_drops(
        builders.drops(spark, dict()), builders.offers(spark, dict()), builders.schedule(spark, dict()),
        builders.sources(spark, dict()), empty, ANCHOR, AS_OF,
    )
    assert out.count() == 0


def test_upcoming_history_by_offer_rep_by_campaign(spark):
    drops = builders.drops(spark, dict(offer_id=1001, publisher="P1", revenue=7.0), dict(offer_id=1002, publisher="P1"))
    offers = builders.offers(spark, dict(offer_id=1001, rep="rep-a"), dict(offer_id=1002, rep="rep-b"))
    sched = builders.schedule(spark, dict(offer_id=1001, campaign_id="1002-77"), dict(offer_id=1001, dataset="999_DS"))
    flagged = spark.createDataFrame([(1001,)], "offer_id bigint")
    rows = upcoming.offer_upcoming_drops(drops, offers, sched, builders.sources(spark, dict()), flagged, ANCHOR, AS_OF).collect()
    assert len(rows) == 1  # the drop without a primary data source vanishes
    assert rows[0]["revenue"] == 7.0 and rows[0]["rep"] == "rep-b" and rows[0]["analyst"] == "An"
