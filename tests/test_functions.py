"""Hand-computed cases for the column functions."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from mailyield.functions import display, keys, metrics, scores
from mailyield.operators.windows import first_future_date

INF = float("inf")


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_ratio_signs_and_zero(spark):
    df = spark.createDataFrame([(5.0, 0.0), (0.0, 0.0), (-5.0, 0.0), (3.0, 2.0), (None, 1.0), (INF, 0.0)], "n double, d double")
    out = [r[0] for r in df.select(metrics.ratio("n", "d")).collect()]
    assert out[:5] == [INF, None, -INF, 1.5, None]
    assert out[5] == INF


def test_ratio_inf_over_inf_is_null(spark):
    df = spark.createDataFrame([(INF, INF)], "n double, d double")
    assert df.select(metrics.ratio("n", "d")).first()[0] is None


def test_ecpm_zero_delivery(spark):
    df = spark.createDataFrame([(5.0, 0), (0.0, 0), (-5.0, 0)], "r double, d bigint")
    assert [r[0] for r in df.select(metrics.ecpm("r", "d")).collect()] == [INF, None, -INF]


def test_cent_sums_are_exact(spark):
    # 0.1 added ten times is not 1.0 in binary; cent totals are.
    df = spark.createDataFrame([(0.1,)] * 10 + [(None,)], "x double")
    total = df.agg(metrics.cents_to_money(F.sum(metrics.to_cents("x")))).first()[0]
    assert total == 1.0


def test_round_half_even_on_scaled_value(spark):
    out = one_col(spark, [0.125, 1.015, 2.675, INF], "double", display.round_half_even_2)
    assert out[:3] == [0.12, 1.01, 2.68]
    assert out[3] == INF


def test_money_text(spark):
    out = one_col(spark, [-1234.5, 2.675, INF, -INF, None, 1234567.891], "double", display.money_text)
    assert out == ["$-1,234.50", "$2.67", "$inf", "$-inf", None, "$1,234,567.89"]


def test_percent_text(spark):
    out = one_col(spark, [1.25, -INF, 1234.5], "double", display.percent_text)
    assert out == ["1.25%", "-inf%", "1,234.50%"]


def test_dkim_segment(spark):
    out = one_col(spark, ["DKIM x", "x dkim", "promo", None, "DkIm"], "string", keys.is_dkim)
    assert out == [True, True, False, False, True]


def test_dataset_key(spark):
    df = spark.createDataFrame(
        [("501.0", "S1"), (None, "S1"), ("501", None), (" 77.0", "DS"), ("12.5.0", "DV")], "p string, s string"
    )
    out = [r[0] for r in df.select(keys.dataset_key("p", "s")).collect()]
    assert out == ["501_S1", None, None, " 77_DS", "12_DV"]


def test_strip_float_suffix(spark):
    out = one_col(spark, ["512345.0", "512345", "1.0.0", None, ".0"], "string", keys.strip_float_suffix)
    assert out == ["512345", "512345", "1.0", None, ""]


def test_campaign_offer_id(spark):
    out = one_col(spark, ["1002-77", "1002", " 1002 -3", None, "-5"], "string", keys.campaign_offer_id)
    assert out == ["1002", "1002", " 1002 ", None, ""]


def test_split_offer_list_and_digits(spark):
    df = spark.createDataFrame([(",1.3,",), ("4, 5",), ("TBD",), ("7\n",), ("",)], "x string")
    out = [r[0] for r in df.select(keys.split_offer_list("x")).collect()]
    assert out == [["1", "3"], ["4", " 5"], ["TBD"], ["7\n"], [""]]
    digits = one_col(spark, ["12", " 5", "7\n", "", "１２"], "string", keys.is_ascii_digits)
    assert digits == [True, False, False, False, False]


def test_score_bands(spark):
    vals = [10.0, 9.99, 0.0, -5.000000000000004, -5.0, -10.0, -10.01, None, INF, -INF, math.nan]
    rev = one_col(spark, vals, "double", scores.revenue_score)
    assert rev == [0.75, 0.5, 0.5, -0.5, 0.0, -0.5, -0.75, -0.75, 0.75, -0.75, -0.75]
    yld = one_col(spark, vals, "double", scores.ecpm_score)
    assert yld == [0.25, 0.25, 0.25, 0.0, 0.0, 0.0, -0.25, -0.25, 0.25, -0.25, -0.25]


def test_health_labels(spark):
    out = one_col(spark, [1.25, 0.75, 0.5, 0.25, 0.0, -1.25], "double", scores.health_label)
    assert out == [
        "High Performing",
        "High Performing",
        "Average Performing",
        "Stable Performing",
        "Low Performing",
        "Low Performing",
    ]


def test_first_future_date():
    assert first_future_date(dt.datetime(2026, 7, 1, 9, 0)) == dt.date(2026, 7, 2)
    assert first_future_date(dt.datetime(2026, 7, 1, 0, 0)) == dt.date(2026, 7, 1)
