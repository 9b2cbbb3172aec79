"""Properties that hold on any input: segments add up, and results ignore input order and partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from mailyield.operators import health, performance
from mailyield.operators.windows import latest_send_date
from mailyield.plans import loss_reports
from mailyield.sources import tables


@pytest.fixture(scope="module")
def data(spark, data_root):
    data_dir = f"{data_root}/odd"
    drops = tables.drop_results(spark, data_dir)
    return data_dir, drops, tables.offer_catalog(spark, data_dir), latest_send_date(drops)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_segments_add_up_to_window(data):
    _, drops, _, anchor = data
    seg = performance.segment_stats(drops, anchor, 30, ["offer_id"])
    perf = performance.offer_performance(drops, anchor, 30)
    joined = seg.join(perf, "offer_id")
    assert joined.where(F.col("dkim_drops") + F.col("non_dkim_drops") != F.col("drops")).count() == 0
    assert joined.count() == perf.count() == seg.count()
    totals = performance.message_segment_totals(drops, anchor, 30).agg(F.sum("drops"), F.sum("delivered")).first()
    window = perf.agg(F.sum("drops"), F.sum("delivered")).first()
    null_offer = drops.where(F.col("offer_id").isNull() & (F.col("send_date") >= F.date_sub(F.lit(anchor), 30)))
    assert totals[0] == window[0] + null_offer.count()


def test_creative_sums_equal_window_sums_with_both_keys(data):
    _, drops, _, anchor = data
    perf = performance.creative_performance(drops, anchor, 14)
    window = drops.where(
        F.col("offer_id").isNotNull() & F.col("creative_id").isNotNull() & (F.col("send_date") >= F.date_sub(F.lit(anchor), 14))
    )
    assert perf.agg(F.sum("drops")).first()[0] == window.count()
    cents = window.agg(F.sum(F.round(F.col("revenue") * 100).cast("long"))).first()[0]
    assert round(perf.agg(F.sum("revenue")).first()[0] * 100) == cents


@pytest.mark.parametrize("report", ["offer_30d", "creative_14d", "health"])
def test_results_ignore_partitioning_and_order(spark, data, report):
    data_dir, drops, catalog, anchor = data
    shuffled = drops.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    overrides = tables.affiliate_overrides(spark, data_dir)
    content = tables.content_library(spark, data_dir)

    def build(d):
        if report == "offer_30d":
            return loss_reports.offer_loss_report(d, catalog, anchor, 30, -2500.0)
        if report == "creative_14d":
            return loss_reports.creative_loss_report(d, catalog, content, anchor, 14, -1000.0)
        return health.account_health(health.account_monthly_trend(d, overrides, dt.date(2022, 1, 1)))

    assert not diff_rows(rows(build(drops)), rows(build(shuffled)), digits=15)
