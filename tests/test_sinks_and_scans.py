"""Round trips of the sinks and scans, each in a fresh temporary folder."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders
from mailyield import jobs
from mailyield.sources import sinks, tables

D1, D2 = dt.date(2026, 6, 30), dt.date(2026, 6, 29)


def test_dated_report_rerun_replaces_only_its_date(spark, tmp_path):
    path = str(tmp_path / "report")
    sinks.write_dated_report(spark.range(3).toDF("x"), path, D1)
    sinks.write_dated_report(spark.range(5).toDF("x"), path, D2)
    sinks.write_dated_report(spark.range(2).toDF("x"), path, D1)
    counts = {r[0]: r[1] for r in sinks.read_dated_table(spark, path).groupBy("report_date").count().collect()}
    assert counts == {D1: 2, D2: 5}


def test_empty_result_clears_its_date(spark, tmp_path):
    path = str(tmp_path / "report")
    sinks.write_dated_report(spark.range(3).toDF("x"), path, D1)
    sinks.write_dated_report(spark.range(0).toDF("x"), path, D1)
    assert sinks.read_dated_report(spark, path, D1).count() == 0


def test_report_set_write_is_idempotent(spark, data_root, tables_dir):
    data_dir = f"{data_root}/sf0.001"
    first = {r["report"]: r["rows"] for r in jobs.offer_report_set_write(spark, data_dir).collect()}
    second = {r["report"]: r for r in jobs.offer_report_set_write(spark, data_dir).collect()}
    assert {k: v["rows"] for k, v in second.items()} == first
    assert second["offer_loss_report_14d"]["report_label"] == "06-30-26"
    stored = sinks.read_dated_report(spark, f"{tables_dir}/offer_loss_report_14d", D1)
    expected = jobs.offer_loss_report_14d(spark, data_dir)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect()))


def test_health_write_replaces_content(spark, data_root, tables_dir):
    rows = {r["report"]: r["rows"] for r in jobs.health_report_write(spark, f"{data_root}/sf0.001").collect()}
    rows_again = {r["report"]: r["rows"] for r in jobs.health_report_write(spark, f"{data_root}/sf0.001").collect()}
    assert rows == rows_again
    trend = spark.read.parquet(f"{tables_dir}/account_monthly_trend")
    health = spark.read.parquet(f"{tables_dir}/account_health")
    accounts = trend.select("affiliate_id").distinct().count()
    assert rows["account_monthly_trend"] - rows["account_health"] == accounts
    assert health.columns[:3] == ["affiliate_id", "year", "month"]


def test_declared_schema_at_scan(spark, data_root):
    df = tables.drop_results(spark, f"{data_root}/sf0.001")
    assert df.schema == tables.DROP_RESULTS
    assert df.where(F.col("send_date").isNull()).count() == 0


def test_daily_run_converges_after_a_stop(spark, data_root, tables_dir):
    import shutil

    data_dir = f"{data_root}/sf0.001"
    clean = {r["report"]: r["rows"] for r in jobs.daily_report_run(spark, data_dir).collect()}
    # Simulate a run stopped midway: one date partition holds stale rows, another report is missing
    # (the test removes only a folder the run above created under its own temporary directory).
    stale = spark.createDataFrame(
        sinks.read_dated_report(spark, f"{tables_dir}/offer_loss_report_30d", D1).limit(1).collect() * 3,
        sinks.read_dated_report(spark, f"{tables_dir}/offer_loss_report_30d", D1).schema,
    )
    sinks.write_dated_report(stale, f"{tables_dir}/offer_loss_report_14d", D1)
    shutil.rmtree(f"{tables_dir}/offer_upcoming_drops")
    older = spark.createDataFrame(
        sinks.read_dated_report(spark, f"{tables_dir}/offer_loss_report_30d", D1).collect(),
        sinks.read_dated_report(spark, f"{tables_dir}/offer_loss_report_30d", D1).schema,
    )
    older_rows = older.count()
    sinks.write_dated_report(older, f"{tables_dir}/offer_loss_report_30d", D2)
    again = {r["report"]: r["rows"] for r in jobs.daily_report_run(spark, data_dir).collect()}
    assert again == clean
    counts = {
        r[0]: r[1]
        for r in sinks.read_dated_table(spark, f"{tables_dir}/offer_loss_report_30d").groupBy("report_date").count().collect()
    }
    assert counts == {D1: clean["offer_loss_report_30d"], D2: older_rows}


def test_nan_money_reads_as_missing(spark, tmp_path):
    builders.drops(spark, dict(revenue=float("nan")), dict(revenue=2.0)).write.parquet(str(tmp_path / "drop_results.parquet"))
    assert sorted(r["revenue"] or 0 for r in tables.drop_results(spark, str(tmp_path)).collect()) == [0, 2.0]
