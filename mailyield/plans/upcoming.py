"""Upcoming drops that still use flagged creatives or offers.

Future scheduled drops are matched to flagged keys, assigned to the owners
of their primary data source, and set against the publisher's recent history
for the same offer (and creative), with the campaign's rep found through the
offer id at the start of the campaign id.

Flagged keys enter as semi-joins, never as collected lists: an offer key is
a hash semi-join, and a creative key is matched by substring through
:func:`mailyield.operators.matching.contained_ids`. Matching runs on distinct
scheduled creative ids, and the schedule then semi-joins the matched ids, so
a drop appears once however many flagged ids it contains.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.functions.keys import campaign_offer_id, offer_id_text
from mailyield.operators.lookups import active_offers, attach_campaign_rep, primary_dataset_owners
from mailyield.operators.matching import contained_ids
from mailyield.operators.performance import publisher_creative_history, publisher_offer_history
from mailyield.operators.windows import first_future_date, future_drops

CREATIVE_HISTORY_DAYS = 120
OFFER_HISTORY_DAYS = 30

CREATIVE_UPCOMING_COLUMNS: tuple[str, ...] = (
    "drop_date",
    "dataset",
    "drop_slot",
    "send_strategy",
    "campaign_id",
    "creative_id",
    "content_type",
    "revenue",
    "delivered",
    "creative_ecpm",
    "opportunity_cost",
    "vertical_ctr",
    "analyst",
    "rep",
    "emailer",
)

OFFER_UPCOMING_COLUMNS: tuple[str, ...] = (
    "drop_date",
    "dataset",
    "drop_slot",
    "send_strategy",
    "campaign_id",
    "revenue",
    "ecpm",
    "delivered",
    "opportunity_cost",
    "ctr",
    "analyst",
    "rep",
    "emailer",
)


def future_scheduled_drops(schedule: DataFrame, data_sources: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Future drops with each matching primary data source's analyst, emailer and publisher."""
    owners = primary_dataset_owners(data_sources).where(F.col("dataset").isNotNull())
    return future_drops(schedule, as_of).join(owners, "dataset", "inner").select(
        "drop_date",
        "dataset",
        "drop_slot",
        "send_strategy",
        "campaign_id",
        "offer_id",
        "creative_id",
        "content_type",
        "analyst",
        "emailer",
        "publisher",
    )


def scheduled_creative_matches(schedule: DataFrame, flagged_ids: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each future drop paired with every flagged creative id its creative id contains."""
    future = future_drops(schedule, as_of)
    pairs = contained_ids(future, "creative_id", flagged_ids, "creative_id")
    return future.join(pairs, future["creative_id"] == pairs["text"], "inner").select(
        "drop_date",
        "dataset",
        "campaign_id",
        "creative_id",
        F.col("matched_id").alias("flagged_creative_id"),
        (F.col("creative_id") == F.col("matched_id")).alias("exact_match"),
    )


def _owned_future_drops(drops: DataFrame, data_sources: DataFrame) -> DataFrame:
    owners = primary_dataset_owners(data_sources).where(F.col("dataset").isNotNull())
    return drops.join(owners, "dataset", "inner")


def creative_upcoming_drops(
    drops: DataFrame,
    catalog: DataFrame,
    schedule: DataFrame,
    data_sources: DataFrame,
    flagged_ids: DataFrame,
    anchor: dt.date,
    as_of: dt.datetime,
    history_days: int = CREATIVE_HISTORY_DAYS,
    benchmark: DataFrame | None = None,
) -> DataFrame:
    """Future drops whose creative id contains a flagged id, with owners, history and rep.

    ``benchmark`` may carry a precomputed vertical benchmark.
    """
    future = future_drops(schedule, as_of)
    matched = contained_ids(future, "creative_id", flagged_ids, "creative_id").select(
        F.col("text").alias("creative_id")
    ).distinct()
    using_flagged = future.join(matched, "creative_id", "left_semi")
    owned = _owned_future_drops(using_flagged, data_sources)
    history = publisher_creative_history(drops, catalog, anchor, history_days, owned, benchmark).select(
        F.col("publisher").alias("h_publisher"),
        F.col("offer_id").alias("h_offer_id"),
        F.col("creative_id").alias("h_creative_id"),
        "revenue",
        "delivered",
        "creative_ecpm",
        "opportunity_cost",
        "vertical_ctr",
    )
    with_history = owned.join(
        history,
        (owned["publisher"] == history["h_publisher"])
        & (owned["offer_id"] == history["h_offer_id"])
        & (owned["creative_id"] == history["h_creative_id"]),
        "left",
    )
    return attach_campaign_rep(with_history, catalog).select(*CREATIVE_UPCOMING_COLUMNS)


def offer_upcoming_drops(
    drops: DataFrame,
    catalog: DataFrame,
    schedule: DataFrame,
    data_sources: DataFrame,
    flagged_offers: DataFrame,
    anchor: dt.date,
    as_of: dt.datetime,
    history_days: int = OFFER_HISTORY_DAYS,
) -> DataFrame:
    """Future drops of a flagged offer, with owners, publisher history and rep."""
    keys = flagged_offers.select("offer_id").where(F.col("offer_id").isNotNull()).distinct()
    flagged = future_drops(schedule, as_of).join(keys, "offer_id", "left_semi")
    owned = _owned_future_drops(flagged, data_sources)
    history = publisher_offer_history(drops, catalog, anchor, history_days, owned).select(
        F.col("publisher").alias("h_publisher"),
        F.col("offer_id").alias("h_offer_id"),
        "revenue",
        "ecpm",
        "delivered",
        "opportunity_cost",
        "ctr",
    )
    with_history = owned.join(
        history,
        (owned["publisher"] == history["h_publisher"]) & (owned["offer_id"] == history["h_offer_id"]),
        "left",
    )
    return attach_campaign_rep(with_history, catalog).select(*OFFER_UPCOMING_COLUMNS)


def campaign_rep_lookup(schedule: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every scheduled drop with the rep of each active catalog row named by its campaign id."""
    reps = active_offers(catalog).where(F.col("offer_id").isNotNull()).select(
        offer_id_text("offer_id").alias("rep_offer_key"), "rep"
    )
    keyed = schedule.select(
        "drop_date",
        "dataset",
        "campaign_id",
        "offer_id",
        campaign_offer_id("campaign_id").alias("campaign_offer_id"),
    )
    return keyed.join(reps, keyed["campaign_offer_id"] == reps["rep_offer_key"], "left").select(
        "drop_date",
        "dataset",
        "campaign_id",
        "offer_id",
        "campaign_offer_id",
        "rep",
        (F.col("campaign_offer_id") == offer_id_text("offer_id")).alias("prefix_matches_offer"),
    )


def analyst_upcoming_flag_counts(creative_upcoming: DataFrame, offer_upcoming: DataFrame) -> DataFrame:
    """Upcoming drops per analyst and report, with distinct datasets and the first drop date."""
    both = creative_upcoming.select("analyst", "dataset", "drop_date", F.lit("creative").alias("report")).unionByName(
        offer_upcoming.select("analyst", "dataset", "drop_date", F.lit("offer").alias("report"))
    )
    return both.groupBy("analyst", "report").agg(
        F.count(F.lit(1)).alias("upcoming_drops"),
        F.countDistinct("dataset").alias("datasets"),
        F.min("drop_date").alias("first_drop_date"),
    )


def unmatched_schedule_datasets(
    schedule: DataFrame, data_sources: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Scheduled dataset keys that no primary data source has, with their drop counts."""
    keys = primary_dataset_owners(data_sources).select("dataset").where(F.col("dataset").isNotNull()).distinct()
    unmatched = schedule.join(keys, "dataset", "left_anti")
    return unmatched.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("scheduled_drops"),
        F.count(F.when(F.col("drop_date") >= F.lit(first_future_date(as_of)), F.lit(1))).alias("future_drops"),
    )
