"""Report figures maintained while drops stream in.

Daily publisher totals group by the drop's own send date with no watermark:
a row reported 90 days late still updates its day, and state stays bounded
by (days x publishers). The 14-day offer loss flags keep per (offer, day)
sums; their window ends at the newest send date seen so far, which only
moves forward, so a watermark of window + 1 days on the send date lets
state for days that can never re-enter the window be dropped. The flags are
read from the current daily sums with the same rules as the batch report,
so after the last row they equal it.

Money is kept as exact cents in the streaming state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailyield.functions.metrics import cents_to_money, ctr_opens, ecpm, to_cents
from mailyield.operators.lookups import attach_offer_attributes
from mailyield.operators.performance import flag_underperformers
from mailyield.plans.loss_reports import MAX_ECPM, OFFER_REPORT_COLUMNS, SHORT_DAYS, SHORT_MAX_COST
from mailyield.streaming.changelog import current_values, start_changelog

PUBLISHER_DAY = ("send_date", "publisher")
OFFER_DAY = ("offer_id", "send_date")


def _cent_sums() -> list:
    return [
        F.count(F.lit(1)).alias("drops"),
        F.sum(to_cents("revenue")).alias("revenue_c"),
        F.sum("delivered").alias("delivered"),
        F.sum("clicks").alias("clicks"),
        F.sum("opens").alias("opens"),
        F.sum(to_cents("opportunity_cost")).alias("opportunity_cost_c"),
    ]


def daily_publisher_sums(drops: DataFrame) -> DataFrame:
    """Streaming (or batch) sums per send date and publisher."""
    return drops.where(F.col("publisher").isNotNull()).groupBy(*PUBLISHER_DAY).agg(*_cent_sums())


def start_daily_publisher_totals(
    drops_stream: DataFrame, changelog: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    return start_changelog(daily_publisher_sums(drops_stream), changelog, checkpoint, available_now)


def daily_publisher_totals(spark: SparkSession, changelog: str) -> DataFrame:
    """Current daily totals per publisher from the changelog."""
    cur = current_values(spark, changelog, PUBLISHER_DAY)
    revenue = cents_to_money("revenue_c")
    return cur.select(
        "send_date",
        "publisher",
        "drops",
        revenue.alias("revenue"),
        F.coalesce("delivered", F.lit(0)).alias("delivered"),
        F.coalesce("clicks", F.lit(0)).alias("clicks"),
        F.coalesce("opens", F.lit(0)).alias("opens"),
        cents_to_money("opportunity_cost_c").alias("opportunity_cost"),
        ecpm(revenue, F.coalesce("delivered", F.lit(0))).alias("ecpm"),
    )


def daily_offer_sums(drops: DataFrame, window_days: int = SHORT_DAYS) -> DataFrame:
    """Streaming sums per offer and send date, with state kept only while a day can count.

    Drops without an offer form a group too: they can move the window's end.
    """
    return (
        drops.withColumn("send_time", F.col("send_date").cast("timestamp"))
        .withWatermark("send_time", f"{window_days + 1} days")
        .groupBy("offer_id", "send_date", "send_time")
        .agg(*_cent_sums())
        .drop("send_time")
    )


def start_offer_loss_flags(
    drops_stream: DataFrame, changelog: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    return start_changelog(daily_offer_sums(drops_stream), changelog, checkpoint, available_now)


def offer_loss_flags(
    spark: SparkSession,
    changelog: str,
    catalog: DataFrame,
    days: int = SHORT_DAYS,
    max_cost: float = SHORT_MAX_COST,
    max_ecpm: float = MAX_ECPM,
) -> DataFrame:
    """Current loss flags from the daily offer sums: the batch report's rules and columns."""
    daily = current_values(spark, changelog, OFFER_DAY)
    anchor_row = daily.agg(F.max("send_date").alias("anchor")).first()
    anchor: dt.date | None = anchor_row["anchor"] if anchor_row else None
    if anchor is None:
        daily = daily.where(F.lit(False))
        anchor = dt.date(1970, 1, 1)
    in_window = F.col("send_date") >= F.lit(anchor - dt.timedelta(days=days))
    window = daily.where(in_window & F.col("offer_id").isNotNull())
    sums = window.groupBy("offer_id").agg(
        cents_to_money(F.sum("revenue_c")).alias("revenue"),
        F.coalesce(F.sum("delivered"), F.lit(0)).alias("delivered"),
        cents_to_money(F.sum("opportunity_cost_c")).alias("opportunity_cost"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
        F.coalesce(F.sum("opens"), F.lit(0)).alias("opens"),
        F.sum("drops").alias("drops"),
    )
    rated = sums.select(
        "*", ecpm("revenue", "delivered").alias("ecpm"), ctr_opens("clicks", "opens").alias("ctr")
    )
    return flag_underperformers(attach_offer_attributes(rated, catalog), "ecpm", max_ecpm, max_cost).select(
        *OFFER_REPORT_COLUMNS
    )
