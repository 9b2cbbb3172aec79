"""Data-quality audits of the exports the reports depend on.

Each audit explains a way the raw exports can distort the reports: repeated
or impossible rows, affiliate ids shared by several publishers, offers listed
twice in the catalog, verticals that disagree with the catalog, and drops
that reach the export late. They are single aggregations over the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.functions.keys import strip_float_suffix
from mailyield.functions.metrics import cents_to_money, clicks_per_mille, ecpm, to_cents
from mailyield.operators.lookups import active_offers
from mailyield.operators.windows import trailing_window


def report_lag_micros() -> F.Column:
    """Microseconds from the send date's midnight to ``reported_at``, free of time-zone shifts."""
    return F.timestamp_diff(
        "MICROSECOND", F.col("send_date").cast("timestamp_ntz"), F.col("reported_at").cast("timestamp_ntz")
    )


def drop_export_profile(drops: DataFrame) -> DataFrame:
    """One-row profile: volume, repeated rows, NULLs, impossible counts, date range, report lag.

    Rows are first grouped by their whole content, which collapses exact
    repeats map-side; every figure is then a weighted sum over those groups,
    so repeats are counted without a second pass or a distinct set in one
    task.
    """
    lag_days = F.floor(report_lag_micros() / F.lit(86_400_000_000))
    per_row = drops.groupBy(*drops.columns).agg(F.count(F.lit(1)).alias("n"))

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        weighted(F.col("offer_id").isNull()).alias("null_offer_id"),
        weighted(F.col("creative_id").isNull()).alias("null_creative_id"),
        weighted(F.col("publisher").isNull()).alias("null_publisher"),
        weighted(F.col("revenue").isNull()).alias("null_revenue"),
        weighted(F.col("delivered").isNull()).alias("null_delivered"),
        weighted(F.col("delivered") == 0).alias("zero_delivered"),
        weighted((F.col("delivered") == 0) & (F.col("revenue") != 0)).alias("revenue_without_delivery"),
        weighted(F.col("clicks") > F.col("opens")).alias("clicks_over_opens"),
        F.min("send_date").alias("min_send_date"),
        F.max("send_date").alias("max_send_date"),
        F.max(lag_days).cast("long").alias("max_report_lag_days"),
    )


def drop_row_ratios(drops: DataFrame) -> DataFrame:
    """Per-drop eCPM and clicks per thousand delivered."""
    return drops.select(
        "send_date",
        "offer_id",
        "creative_id",
        "publisher",
        "revenue",
        "delivered",
        "clicks",
        ecpm("revenue", "delivered").alias("row_ecpm"),
        clicks_per_mille("clicks", "delivered").alias("row_clicks_per_mille"),
    )


def shared_affiliate_ids(drops: DataFrame, overrides: DataFrame) -> DataFrame:
    """Affiliate ids carried by two or more publishers, and how many of those are overridden.

    Aggregated per (id, publisher) first, so the id-level step sees one row
    per publisher instead of every drop.
    """
    per_pub = (
        drops.where(F.col("affiliate_id").isNotNull() & F.col("publisher").isNotNull())
        .groupBy(strip_float_suffix("affiliate_id").alias("affiliate_id"), "publisher")
        .agg(F.count(F.lit(1)).alias("drops"))
    )
    listed = overrides.select(F.col("publisher").alias("override_publisher")).distinct()
    marked = per_pub.join(listed, per_pub["publisher"] == listed["override_publisher"], "left")
    return (
        marked.groupBy("affiliate_id")
        .agg(
            F.count(F.lit(1)).alias("publishers"),
            F.sum("drops").alias("drops"),
            F.count("override_publisher").alias("overridden_publishers"),
        )
        .where(F.col("publishers") >= 2)
    )


def offer_lookup_duplicates(catalog: DataFrame) -> DataFrame:
    """Offer ids listed more than once in the catalog."""
    return (
        catalog.where(F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(
            F.count(F.lit(1)).alias("catalog_rows"),
            F.count(F.when(~F.col("status").eqNullSafe(F.lit("Canceled")), 1)).alias("active_rows"),
            F.countDistinct("status").alias("statuses"),
            F.countDistinct("rep").alias("reps"),
        )
        .where(F.col("catalog_rows") >= 2)
    )


def vertical_mismatch_drops(drops: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drops whose exported vertical differs from a catalog vertical of their offer.

    The drops are first summed per (offer, exported vertical), so the hot
    offer's rows never meet the catalog one by one; each catalog match then
    multiplies the pre-summed counts, exactly as pairing every drop would.
    """
    per_vertical = (
        drops.where(F.col("offer_id").isNotNull() & F.col("vertical").isNotNull())
        .groupBy("offer_id", F.col("vertical").alias("drop_vertical"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(to_cents("revenue")).alias("rev_c"))
    )
    offer_verticals = active_offers(catalog).where(
        F.col("offer_id").isNotNull() & F.col("vertical").isNotNull()
    ).select("offer_id", F.col("vertical").alias("offer_vertical"))
    pairs = per_vertical.join(offer_verticals, "offer_id", "inner").where(
        F.col("drop_vertical") != F.col("offer_vertical")
    )
    return pairs.groupBy("offer_id", "drop_vertical", "offer_vertical").agg(
        F.sum("n").alias("drops"), cents_to_money(F.sum("rev_c")).alias("revenue")
    )


def late_reported_drops(drops: DataFrame, late_after_hours: int = 168) -> DataFrame:
    """Per offer, drops that reached the export more than a week after their send date."""
    lag_micros = report_lag_micros()
    late = lag_micros > F.lit(late_after_hours * 3_600_000_000)
    return (
        drops.where(F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(
            F.count(F.lit(1)).alias("drops"),
            F.count(F.when(late, 1)).alias("late_drops"),
            cents_to_money(F.sum(F.when(late, to_cents("revenue")))).alias("late_revenue"),
            F.max(F.floor(lag_micros / F.lit(3_600_000_000))).cast("long").alias("max_lag_hours"),
        )
    )


def vertical_ecpm_quantiles_approx(
    drops: DataFrame, anchor: dt.date, days: int = 30, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of per-drop eCPM by vertical over the window.

    ``percentile_approx`` keeps a bounded sketch per vertical and merges
    sketches across tasks, so no vertical's values are gathered in one place;
    a relative rank error of ``1/accuracy`` is well inside one percent.
    """
    rows = trailing_window(drops, anchor, days).where(
        F.col("vertical").isNotNull() & F.col("revenue").isNotNull() & (F.col("delivered") > 0)
    )
    row_ecpm = F.col("revenue") * 1000 / F.col("delivered")
    return rows.groupBy("vertical").agg(
        F.count(F.lit(1)).alias("drops"),
        F.percentile_approx(row_ecpm, 0.5, accuracy).alias("p50_ecpm"),
        F.percentile_approx(row_ecpm, 0.9, accuracy).alias("p90_ecpm"),
    )
