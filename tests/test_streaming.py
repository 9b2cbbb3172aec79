"""Streaming ingest, changelog totals and the versioned upsert, with restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders
from compare import diff_rows
from mailyield.operators import health
from mailyield.plans import loss_reports
from mailyield.sources import tables
from mailyield.streaming import ingest, running_totals, upsert


def landing_with_months(spark, data_dir, folder):
    drops = tables.drop_results(spark, data_dir)
    drops.withColumn("arrival_month", F.date_format("reported_at", "yyyy-MM")).write.partitionBy(
        "arrival_month"
    ).parquet(folder)
    return drops


@pytest.fixture
def halves(spark, data_root, tmp_path):
    """The drops landed in two halves by report time; yields the landing folder after each."""
    drops = tables.drop_results(spark, f"{data_root}/sf0.001")
    middle = F.lit("2026-01-15 12:00:00").cast("timestamp_ntz")
    landing = str(tmp_path / "landing")

    def land():
        for name, part in (("first", F.col("reported_at") < middle), ("second", F.col("reported_at") >= middle)):
            drops.where(part).write.parquet(f"{landing}/half={name}")
            yield landing

    return drops, drops.where(F.col("reported_at") < middle), land()


def test_ingest_restart_neither_loses_nor_repeats(spark, halves, tmp_path):
    drops, first, landings = halves
    for expected, landing in zip((first, drops), landings):
        ingest.start_drop_ingest(spark, landing, str(tmp_path / "table"), str(tmp_path / "ckpt")).awaitTermination()
        got = ingest.ingested_drops(spark, str(tmp_path / "table"))
        assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in tables.as_export(expected).collect()])
    assert 0 < first.count() < drops.count()


def test_running_totals_go_on_after_a_restart(spark, halves, data_root, tmp_path):
    drops, first, landings = halves
    catalog = tables.offer_catalog(spark, f"{data_root}/sf0.001")
    for expected, landing in zip((first, drops), landings):
        stream = ingest.drop_stream(spark, landing)
        running_totals.start_daily_publisher_totals(stream, str(tmp_path / "days"), str(tmp_path / "ckpt-days")).awaitTermination()
        running_totals.start_offer_loss_flags(stream, str(tmp_path / "flags"), str(tmp_path / "ckpt-flags")).awaitTermination()
        totals = running_totals.daily_publisher_totals(spark, str(tmp_path / "days")).agg(F.sum("drops"), F.sum("delivered")).first()
        assert tuple(totals) == tuple(expected.where("publisher IS NOT NULL").agg(F.count("*"), F.sum("delivered")).first())
        report = loss_reports.offer_loss_report(expected, catalog, expected.agg(F.max("send_date")).first()[0], 14, -1000.0)
        flags = running_totals.offer_loss_flags(spark, str(tmp_path / "flags"), catalog)
        assert not diff_rows([tuple(r) for r in flags.collect()], [tuple(r) for r in report.collect()])


def test_streaming_offer_flags_equal_batch_report(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    landing = str(tmp_path / "landing")
    drops = landing_with_months(spark, data_dir, landing)
    stream = ingest.drop_stream(spark, landing, max_files_per_trigger=5)
    changes, ckpt = str(tmp_path / "changes"), str(tmp_path / "ckpt")
    running_totals.start_offer_loss_flags(stream, changes, ckpt).awaitTermination()
    catalog = tables.offer_catalog(spark, data_dir)
    got = running_totals.offer_loss_flags(spark, changes, catalog)
    anchor = drops.agg(F.max("send_date")).first()[0]
    expected = loss_reports.offer_loss_report(drops, catalog, anchor, 14, -1000.0)
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_daily_publisher_totals_count_late_rows(spark, tmp_path):
    rows = [
        dict(send_date=dt.date(2026, 6, 1), publisher="P1", revenue=1.5, reported_at=dt.datetime(2026, 6, 2)),
        dict(send_date=dt.date(2026, 6, 1), publisher="P1", revenue=2.5, reported_at=dt.datetime(2026, 8, 30)),
        dict(send_date=dt.date(2026, 6, 2), publisher=None, revenue=9.0, reported_at=dt.datetime(2026, 6, 3)),
    ]
    landing = str(tmp_path / "landing")
    for i, r in enumerate(rows):
        builders.drops(spark, r).write.parquet(f"{landing}/batch={i}")
    stream = ingest.drop_stream(spark, landing, max_files_per_trigger=1)
    changes, ckpt = str(tmp_path / "changes"), str(tmp_path / "ckpt")
    running_totals.start_daily_publisher_totals(stream, changes, ckpt).awaitTermination()
    out = running_totals.daily_publisher_totals(spark, changes).collect()
    assert [(r["send_date"], r["publisher"], r["drops"], r["revenue"]) for r in out] == [
        (dt.date(2026, 6, 1), "P1", 2, 4.0)
    ]


def test_upsert_replay_is_not_counted_twice(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    drops = tables.drop_results(spark, data_dir).withColumn("batch", F.year("reported_at").cast("string"))
    overrides = tables.affiliate_overrides(spark, data_dir)
    start = dt.date(2022, 1, 1)
    table = str(tmp_path / "totals")
    batches = [r[0] for r in drops.select("batch").distinct().orderBy("batch").collect()]
    for b in batches:
        assert upsert.merge_batch(spark, table, drops.where(F.col("batch") == b), b, overrides, start)
    assert not upsert.merge_batch(spark, table, drops.where(F.col("batch") == batches[0]), batches[0], overrides, start)
    got = upsert.read_totals(spark, table).drop("drops")
    expected = health.monthly_account_totals(drops, overrides, start)
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.select(*got.columns).collect()])


def test_newest_day_without_an_offer_still_ends_the_window(spark, tmp_path):
    poor = dict(revenue=0.0, opportunity_cost=-2000.0)
    rows = [dict(offer_id=1001, send_date=dt.date(2026, 6, 10), **poor), dict(offer_id=None, send_date=dt.date(2026, 6, 30))]
    landing, changes = str(tmp_path / "landing"), str(tmp_path / "changes")
    for i, row in enumerate(rows):
        builders.drops(spark, row).write.parquet(f"{landing}/batch={i}")
    stream = ingest.drop_stream(spark, landing, max_files_per_trigger=1)
    running_totals.start_offer_loss_flags(stream, changes, str(tmp_path / "ckpt")).awaitTermination()
    assert running_totals.offer_loss_flags(spark, changes, builders.offers(spark, dict())).collect() == []
