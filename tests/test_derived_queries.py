"""Derived queries checked against brute-force pandas computations over their parent query."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from compare import diff_rows
from mailyield import jobs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def health_pdf(spark, data_dir):
    return jobs.account_health(spark, data_dir).toPandas().sort_values(["affiliate_id", "year", "month"])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_latest_health(spark, data_dir, health_pdf):
    last = health_pdf.groupby("affiliate_id").tail(1).set_index("affiliate_id")
    counts = health_pdf.groupby("affiliate_id").size()
    expected = [
        (a, int(r.year), int(r.month), r.revenue_pct_change, r.revenue_score, r.ecpm_score, r.delivered_score,
         r.severity_total, r.feedback, int(counts[a]))
        for a, r in last.iterrows()
    ]
    expected = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in e) for e in expected]
    assert not diff_rows(rows(jobs.account_latest_health(spark, data_dir)), expected)


def test_transitions(spark, data_dir, health_pdf):
    expected = []
    for a, g in health_pdf.groupby("affiliate_id"):
        g = g.reset_index(drop=True)
        for i in range(1, len(g)):
            if g.feedback[i] != g.feedback[i - 1]:
                expected.append((a, int(g.year[i]), int(g.month[i]), int(g.year[i - 1]), int(g.month[i - 1]),
                                 g.feedback[i - 1], g.feedback[i], g.severity_total[i] - g.severity_total[i - 1]))
    assert not diff_rows(rows(jobs.account_health_transitions(spark, data_dir)), expected)


def test_label_distribution(spark, data_dir, health_pdf):
    g = health_pdf.groupby(["year", "month", "feedback"]).agg(accounts=("affiliate_id", "nunique"), mean=("severity_total", "mean"))
    expected = [(int(y), int(m), f, int(r.accounts), r["mean"]) for (y, m, f), r in g.iterrows()]
    got = rows(jobs.health_label_distribution(spark, data_dir))
    assert not diff_rows(got, expected)
    per_month = health_pdf.groupby(["year", "month"]).size()
    summed = pd.DataFrame(got, columns=["y", "m", "f", "n", "s"]).groupby(["y", "m"]).n.sum()
    assert (summed.values == per_month.values).all()


def test_low_health_owners(spark, data_dir):
    latest = jobs.account_latest_health(spark, data_dir).toPandas()
    low = latest[latest.feedback == "Low Performing"]
    sources = spark.read.parquet(f"{data_dir}/data_sources.parquet").toPandas()
    primary = sources[sources.status == "PRIMARY"].copy()
    primary["acct"] = primary.revenue_pub_id.map(lambda x: None if x is None else x.split(".", 1)[0])
    expected = []
    for _, r in low.iterrows():
        m = primary[primary.acct == r.affiliate_id]
        if m.empty:
            expected.append((r.affiliate_id, r.year, r.month, r.severity_total, None, None, None, None))
        for _, s in m.iterrows():
            expected.append((r.affiliate_id, r.year, r.month, r.severity_total, s.source_code, s.analyst, s.emailer, s.publisher))
    expected = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in e) for e in expected]
    assert not diff_rows(rows(jobs.low_health_account_owners(spark, data_dir)), expected)


def test_flagged_keys_match_reports(spark, data_dir):
    c14 = jobs.creative_loss_report_14d(spark, data_dir).select("creative_id", "offer_id").toPandas()
    c30 = jobs.creative_loss_report_30d(spark, data_dir).select("creative_id", "offer_id").toPandas()
    expected = []
    for cid in sorted(set(c14.creative_id) | set(c30.creative_id)):
        offers = set(c14[c14.creative_id == cid].offer_id) | set(c30[c30.creative_id == cid].offer_id)
        expected.append((cid, cid in set(c14.creative_id), cid in set(c30.creative_id), len(offers)))
    assert not diff_rows(rows(jobs.flagged_creative_keys(spark, data_dir)), expected)
    o14 = set(jobs.offer_loss_report_14d(spark, data_dir).toPandas().offer_id)
    o30 = set(jobs.offer_loss_report_30d(spark, data_dir).toPandas().offer_id)
    expected = [(o, o in o14, o in o30) for o in o14 | o30]
    assert not diff_rows(rows(jobs.flagged_offer_keys(spark, data_dir)), expected)


def test_analyst_counts(spark, data_dir):
    frames = []
    for report, name in (("creative", "creative_upcoming_drops"), ("offer", "offer_upcoming_drops")):
        pdf = getattr(jobs, name)(spark, data_dir).select("analyst", "dataset", "drop_date").toPandas()
        pdf["report"] = report
        frames.append(pdf)
    both = pd.concat(frames)
    both["analyst_key"] = both.analyst.fillna("\u0000")
    expected = []
    for (a, rep), g in both.groupby(["analyst_key", "report"]):
        expected.append((None if a == "\u0000" else a, rep, len(g), g.dataset.dropna().nunique(), g.drop_date.min()))
    assert not diff_rows(rows(jobs.analyst_upcoming_flag_counts(spark, data_dir)), expected)


def test_quantiles_within_one_percent_of_exact_rank(spark, data_dir):
    got = {r["vertical"]: r for r in jobs.vertical_ecpm_quantiles_approx(spark, data_dir).collect()}
    drops = spark.read.parquet(f"{data_dir}/drop_results.parquet").toPandas()
    anchor = drops.send_date.max()
    w = drops[(drops.send_date >= anchor - pd.Timedelta(days=30)) & drops.vertical.notna() & drops.revenue.notna() & (drops.delivered > 0)]
    for vertical, g in w.groupby("vertical"):
        values = sorted((g.revenue * 1000 / g.delivered).tolist())
        n = len(values)
        r = got[vertical]
        assert r["drops"] == n
        for q, key in ((0.5, "p50_ecpm"), (0.9, "p90_ecpm")):
            exact = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            lo, hi = values[max(0, exact - 1 - tol)], values[min(n - 1, exact - 1 + tol)]
            assert lo <= r[key] <= hi, (vertical, key)


def test_health_by_analyst(spark, data_dir):
    latest = jobs.account_latest_health(spark, data_dir).toPandas()
    sources = spark.read.parquet(f"{data_dir}/data_sources.parquet").toPandas()
    primary = sources[sources.status == "PRIMARY"].copy()
    primary["acct"] = primary.revenue_pub_id.map(lambda x: None if x is None else x.split(".", 1)[0])
    pairs = []
    for _, r in latest.iterrows():
        analysts = set(primary[primary.acct == r.affiliate_id].analyst.map(lambda a: "\u0000" if a is None else a))
        for a in analysts or {"\u0000"}:
            pairs.append((a, r.feedback, r.severity_total))
    frame = pd.DataFrame(pairs, columns=["analyst", "feedback", "severity"])
    expected = [
        (None if a == "\u0000" else a, f, len(g), g.severity.mean()) for (a, f), g in frame.groupby(["analyst", "feedback"])
    ]
    assert not diff_rows(rows(jobs.account_health_by_analyst(spark, data_dir)), expected)


def test_offer_loss_trend_latest_week_is_the_report(spark, data_dir):
    trend = jobs.offer_loss_trend(spark, data_dir).toPandas()
    latest = trend[(trend.weeks_back == 0) & trend.flagged]
    report = jobs.offer_loss_report_14d(spark, data_dir).toPandas().drop_duplicates("offer_id")
    assert set(latest.offer_id) == set(report.offer_id)
    merged = latest.merge(report, on="offer_id", suffixes=("", "_r"))
    assert (merged.revenue == merged.revenue_r).all() and (merged.drops == merged.drops_r).all()
    counts = trend.groupby("offer_id").flagged.sum()
    assert (trend.set_index("offer_id").weeks_flagged == counts.reindex(trend.offer_id).values).all()
    assert trend.weeks_back.between(0, 7).all() and (trend.weeks_flagged > 0).all()
