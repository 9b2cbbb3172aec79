"""Account health on a hand-computed table of made-up accounts."""

from __future__ import annotations

import datetime as dt

import builders
from mailyield.operators import health

START = dt.date(2022, 1, 1)

# (account, month numbers, revenue per month, delivered per month)
ACCOUNTS = {
    "a": ([1, 2, 3, 4, 6], [100, 100, 140, 100, 60], [1000] * 5),
    "b": ([1, 2, 3], [100, 100, 90], [1000] * 3),
    "c": ([1, 2, 3], [100, 100, 96], [1000, 1000, 900]),
    "d": ([1, 2, 3], [100, 100, 104], [1000, 1000, 1400]),
    "e": ([1, 2, 3], [0, 0, 10], [1000] * 3),
    "f": ([1, 2, 3, 4], [100, 100, 0, 0], [1000, 1000, 0, 0]),
    "g": ([1], [100], [1000]),
}

# Expected totals and labels from the third month on; the second month always scores -1.25.
EXPECTED = {
    "a": [(1.25, "High Performing"), (1.0, "High Performing"), (-0.75, "Low Performing")],
    "b": [(-0.25, "Low Performing")],
    "c": [(0.25, "Stable Performing")],
    "d": [(0.5, "Average Performing")],
    "e": [(1.25, "High Performing")],
    "f": [(-0.75, "Low Performing"), (-0.75, "Low Performing")],
    "g": [],
}


def account_rows():
    rows = []
    for acct, (months, revenue, delivered) in ACCOUNTS.items():
        for m, r, d in zip(months, revenue, delivered):
            rows.append(
                dict(send_date=dt.date(2023, m, 15), affiliate_id=acct, publisher=f"pub-{acct}", revenue=float(r), delivered=d)
            )
    return rows


def test_hand_computed_health(spark):
    trend = health.account_monthly_trend(builders.drops(spark, *account_rows()), builders.overrides(spark), START)
    result = health.account_health(trend).orderBy("affiliate_id", "year", "month").collect()
    by_account: dict[str, list] = {}
    for r in result:
        by_account.setdefault(r["affiliate_id"], []).append((r["severity_total"], r["feedback"]))
    for acct, expected in EXPECTED.items():
        got = by_account.get(acct, [])
        if not expected:
            assert got == []
            continue
        assert got[0] == (-1.25, "Low Performing")
        assert got[1:] == expected, acct


def test_trend_rolling_spans_gaps(spark):
    trend = health.account_monthly_trend(builders.drops(spark, *account_rows()), builders.overrides(spark), START)
    a = [r["rolling_revenue"] for r in trend.where("affiliate_id = 'a'").orderBy("month").collect()]
    assert a == [100.0, 100.0, 120.0, 120.0, 80.0]


def test_health_has_one_row_fewer_per_account(spark):
    trend = health.account_monthly_trend(builders.drops(spark, *account_rows()), builders.overrides(spark), START)
    h = health.account_health(trend)
    t_counts = {r[0]: r[1] for r in trend.groupBy("affiliate_id").count().collect()}
    h_counts = {r[0]: r[1] for r in h.groupBy("affiliate_id").count().collect()}
    for acct, n in t_counts.items():
        assert h_counts.get(acct, 0) == n - 1


def test_account_key_float_suffix_and_override(spark):
    rows = [
        dict(send_date=dt.date(2023, 1, 5), affiliate_id="1", publisher="X"),
        dict(send_date=dt.date(2023, 1, 6), affiliate_id="1.0", publisher="Y"),
        dict(send_date=dt.date(2023, 1, 7), affiliate_id="1", publisher="Z"),
        dict(send_date=dt.date(2023, 1, 8), affiliate_id=None, publisher="W"),
        dict(send_date=dt.date(2021, 12, 31), affiliate_id="1", publisher="X"),
    ]
    trend = health.account_monthly_trend(builders.drops(spark, *rows), builders.overrides(spark, {"Z": "900001"}), START)
    got = {(r["affiliate_id"], r["delivered"]) for r in trend.collect()}
    assert got == {("1", 2000), ("900001", 1000)}


def test_derived_health_views(spark):
    trend = health.account_monthly_trend(builders.drops(spark, *account_rows()), builders.overrides(spark), START)
    h = health.account_health(trend)
    latest = {r["affiliate_id"]: r for r in health.account_latest_health(h).collect()}
    assert latest["a"]["month"] == 6 and latest["a"]["months_scored"] == 4
    assert latest["a"]["feedback"] == "Low Performing"
    assert "g" not in latest
    trans = {(r["affiliate_id"], r["month"]): r for r in health.account_health_transitions(h).collect()}
    assert trans[("a", 3)]["previous_feedback"] == "Low Performing"
    assert trans[("a", 6)]["previous_month"] == 4 and trans[("a", 6)]["severity_change"] == -1.75
    assert ("a", 4) not in trans
    gaps = {(r["affiliate_id"], r["month"]): r["months_since_previous"] for r in health.account_month_gaps(trend).collect()}
    assert gaps == {("a", 6): 2}
    dist = health.health_label_distribution(h).collect()
    assert sum(r["accounts"] for r in dist if r["month"] == 3) == 6
