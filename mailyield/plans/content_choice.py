"""What to send: how creatives wear out, which content earns, how long losers stayed, and what replaces them.

Drops are summed per day or per creative before anything else happens, so a
creative that carries a large share of the rows is combined inside each task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyield.functions.metrics import cents_to_money, ecpm, metric_gap, ratio, sum_or_zero, to_cents
from mailyield.operators.inventory import content_catalogue_export
from mailyield.operators.lookups import active_offers
from mailyield.operators.matching import contained_ids
from mailyield.operators.performance import group_sums, keyed
from mailyield.operators.windows import future_drops, trailing_window

CREATIVE = ("offer_id", "creative_id")


def creative_fatigue_curve(drops: DataFrame) -> DataFrame:
    """Per creative and week since its first drop: sums, eCPM and the change from its first week's eCPM."""
    creative = Window.partitionBy(*CREATIVE)
    daily = keyed(drops, list(CREATIVE)).groupBy(*CREATIVE, "send_date").agg(
        F.count(F.lit(1)).alias("drops"), F.sum(to_cents("revenue")).alias("cents"), F.sum("delivered").alias("delivered")
    )
    dated = daily.withColumn("first_drop_date", F.min("send_date").over(creative))
    week = F.floor(F.datediff("send_date", "first_drop_date") / 7).cast("int").alias("week")
    weekly = (
        dated.groupBy(*CREATIVE, "first_drop_date", week)
        .agg(F.sum("drops").alias("drops"), cents_to_money(F.sum("cents")).alias("revenue"), sum_or_zero("delivered").alias("delivered"))
        .withColumn("ecpm", ecpm("revenue", "delivered"))
    )
    first_week = F.max(F.when(F.col("week") == 0, F.col("ecpm"))).over(creative)
    return weekly.withColumn("ecpm_change", metric_gap(F.col("ecpm"), first_week))


def content_pitch_performance(drops: DataFrame, content: DataFrame, anchor: dt.date, days: int = 365) -> DataFrame:
    """Per content pitch: results of its creatives against what their offers usually earn for that volume.

    ``lift`` is revenue over expected revenue, where every drop is expected to
    earn its offer's eCPM over the whole window. A creative listed under several
    pitches counts under each.
    """
    offer = Window.partitionBy("offer_id")
    sums = keyed(trailing_window(drops, anchor, days), ["offer_id"]).groupBy(*CREATIVE).agg(
        F.count(F.lit(1)).alias("drops"), F.sum(to_cents("revenue")).alias("cents"), sum_or_zero("delivered").alias("delivered")
    )
    usual = ecpm(cents_to_money(F.sum("cents").over(offer)), F.sum("delivered").over(offer))
    expected = F.when(F.col("delivered") == 0, F.lit(0.0)).otherwise(F.col("delivered") * usual / 1000)
    pitches = (
        content_catalogue_export(content)
        .where(F.col("content_id").isNotNull())
        .select(F.col("content_id").alias("creative_id"), "content_pitch")
        .distinct()
    )
    return (
        sums.withColumn("expected", expected)
        .join(pitches, "creative_id")
        .groupBy("content_pitch")
        .agg(
            F.countDistinct("creative_id").alias("creatives"),
            F.sum("drops").alias("drops"),
            cents_to_money(F.sum("cents")).alias("revenue"),
            F.sum("delivered").alias("delivered"),
            sum_or_zero("expected").alias("expected_revenue"),
        )
        .select(
            "content_pitch", "creatives", "drops", "revenue", "delivered", ecpm("revenue", "delivered").alias("ecpm"),
            "expected_revenue", ratio("revenue", "expected_revenue").alias("lift"),
        )
    )


def creative_flag_episodes(
    drops: DataFrame, catalog: DataFrame, anchor: dt.date, window_days: int, max_cost: float, history_days: int = 365
) -> DataFrame:
    """Runs of consecutive days on which a creative failed the loss test, and what it cost after the first.

    A trailing window changes only on days when drops enter it or leave it.
    Running sums over those days give the state of every day between them, so
    the calendar is never expanded.
    """
    first_day, end = anchor - dt.timedelta(days=history_days), anchor + dt.timedelta(days=1)
    cpm_only = (
        active_offers(catalog)
        .groupBy("offer_id")
        .agg(F.bool_and(F.col("payout_type").eqNullSafe(F.lit("CPM"))).alias("cpm"))
        .where("cpm")
    )
    daily = (
        keyed(trailing_window(drops, anchor, history_days + window_days), list(CREATIVE))
        .groupBy(*CREATIVE, "send_date")
        .agg(
            F.count(F.lit(1)).alias("drops"),
            sum_or_zero(to_cents("revenue")).alias("revenue"),
            sum_or_zero(to_cents("opportunity_cost")).alias("cost"),
            sum_or_zero("delivered").alias("delivered"),
        )
        .join(cpm_only, "offer_id", "left_anti")
    )
    enters = F.struct(F.col("send_date").alias("day"), F.lit(1).alias("sign"))
    leaves = F.struct(F.date_add("send_date", window_days + 1).alias("day"), F.lit(-1).alias("sign"))
    changes = (
        daily.withColumn("change", F.explode(F.array(enters, leaves)))
        .groupBy(*CREATIVE, F.col("change.day").alias("day"))
        .agg(
            *[F.sum(F.col(c) * F.col("change.sign")).alias(c) for c in ("revenue", "cost", "delivered")],
            *[F.sum(F.when(F.col("change.sign") == 1, F.col(c)).otherwise(0)).alias(f"sent_{c}") for c in ("drops", "cost")],
        )
    )
    by_day = Window.partitionBy(*CREATIVE).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select(
        *CREATIVE,
        F.greatest("day", F.lit(first_day)).alias("day"),
        F.least(F.coalesce(F.lead("day").over(by_day), F.lit(end)), F.lit(end)).alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in ("revenue", "cost", "delivered", "sent_drops", "sent_cost")],
    )
    # Revenue is in cents: an eCPM below 1 means less than a tenth of a cent per delivered mail.
    flagged = states.where(
        (F.col("day") < F.col("until")) & (F.col("cost") < F.lit(int(max_cost * 100))) & (F.col("revenue") * 10 < F.col("delivered"))
    )
    starts = F.coalesce(F.col("day") != F.lag("until").over(by_day), F.lit(True)).cast("int")
    runs = flagged.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(so_far))
    last_flagged = F.date_sub(F.max("until"), 1)
    return (
        runs.groupBy(*CREATIVE, "episode")
        .agg(
            F.min("day").alias("first_flagged"),
            last_flagged.alias("last_flagged"),
            F.datediff(F.max("until"), F.min("day")).alias("days"),
            (last_flagged == F.lit(anchor)).alias("still_flagged"),
            (F.max_by("sent_drops", "day") - F.min_by("sent_drops", "day")).alias("drops_after"),
            cents_to_money(F.max_by("sent_cost", "day") - F.min_by("sent_cost", "day")).alias("opportunity_cost_after"),
        )
        .drop("episode")
    )


def upcoming_drop_replacements(
    drops: DataFrame,
    catalog: DataFrame,
    schedule: DataFrame,
    flagged_creatives: DataFrame,
    flagged_offers: DataFrame,
    anchor: dt.date,
    as_of: dt.datetime,
    days: int = 120,
    least_ecpm: float = 1.0,
) -> DataFrame:
    """Future drops that use a flagged creative or offer, each with the best-earning unflagged content.

    The offer's own best creative comes first, then the best of all offers that
    share a catalog vertical with it; without either the replacement is NULL.
    """
    future = future_drops(schedule, as_of)
    losing_offers = flagged_offers.select("offer_id").distinct()
    recent = (
        group_sums(trailing_window(drops, anchor, days), list(CREATIVE))
        .where(F.col("delivered") > 0)
        .withColumn("ecpm", ecpm("revenue", "delivered"))
        .where(F.col("ecpm") >= F.lit(least_ecpm))
        .join(losing_offers, "offer_id", "left_anti")
    )
    texts = future.select("creative_id").union(recent.select("creative_id"))
    losing_texts = contained_ids(texts, "creative_id", flagged_creatives, "creative_id").select(F.col("text").alias("creative_id")).distinct()

    # The smallest of these is the best: highest eCPM, then most delivered, then smallest ids.
    rank = F.struct((-F.col("ecpm")).alias("ecpm"), (-F.col("delivered")).alias("delivered"), *CREATIVE)
    own = recent.join(losing_texts, "creative_id", "left_anti").groupBy("offer_id").agg(F.min(rank).alias("own"))
    verticals = active_offers(catalog).where(F.col("vertical").isNotNull()).select("offer_id", "vertical").distinct()
    of_vertical = own.join(verticals, "offer_id").groupBy("vertical").agg(F.min("own").alias("related"))
    related = verticals.join(of_vertical, "vertical").groupBy("offer_id").agg(F.min("related").alias("related"))

    uses_offer = losing_offers.withColumn("losing_offer", F.lit(True))
    uses_creative = losing_texts.withColumn("losing_creative", F.lit(True))
    affected = (
        future.join(uses_offer, "offer_id", "left")
        .join(uses_creative, "creative_id", "left")
        .where(F.col("losing_offer").isNotNull() | F.col("losing_creative").isNotNull())
    )
    best = F.coalesce("own", "related")
    return (
        affected.join(own, "offer_id", "left")
        .join(related, "offer_id", "left")
        .select(
            "drop_date", "dataset", "drop_slot", "campaign_id", "offer_id", "creative_id",
            best["offer_id"].alias("replacement_offer_id"),
            best["creative_id"].alias("replacement_creative_id"),
            (-best["ecpm"]).alias("replacement_ecpm"),
            (-best["delivered"]).alias("replacement_delivered"),
        )
    )
