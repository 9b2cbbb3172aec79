"""Upcoming drops checked before they go out, and a quarantine for those that are not ready."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.keys import campaign_offer_id, offer_id_text
from mailyield.operators.lookups import CANCELED, primary_dataset_owners
from mailyield.operators.windows import future_drops
from mailyield.sources.sinks import read_table, write_table

REASONS = ("no_source", "unknown_offer", "canceled_offer", "campaign_mismatch", "no_creative", "double_booked")
SLOT = ["drop_date", "dataset", "drop_slot"]


def schedule_readiness(schedule: DataFrame, catalog: DataFrame, data_sources: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every future drop with what keeps it from going out as planned; ``ready`` if nothing does.

    ``no_source``: no primary data source has its dataset key. ``unknown_offer``,
    ``canceled_offer``: its offer is missing from the catalog, or all its rows there
    are canceled. ``campaign_mismatch``: its campaign id does not begin with its
    offer. ``no_creative``: no content is planned. ``double_booked``: another drop has
    its date, dataset and slot.
    """
    drops = future_drops(schedule, as_of)
    sources = primary_dataset_owners(data_sources).where("dataset IS NOT NULL").select("dataset", F.lit(True).alias("has_source")).distinct()
    offers = catalog.where("offer_id IS NOT NULL").groupBy("offer_id").agg(F.bool_and(F.col("status").eqNullSafe(F.lit(CANCELED))).alias("all_canceled"))
    taken = drops.dropna(subset=SLOT).groupBy(*SLOT).agg((F.count(F.lit(1)) > 1).alias("shared_slot")).where("shared_slot")
    no = F.lit(False)
    checks = {
        "no_source": F.col("has_source").isNull(),
        "unknown_offer": F.col("all_canceled").isNull(),
        "canceled_offer": F.coalesce("all_canceled", no),
        "campaign_mismatch": F.col("offer_id").isNotNull() & ~F.coalesce(campaign_offer_id("campaign_id") == offer_id_text("offer_id"), no),
        "no_creative": F.coalesce(F.col("creative_id") == "", F.lit(True)),
        "double_booked": F.coalesce("shared_slot", no),
    }
    joined = drops.join(sources, "dataset", "left").join(offers, "offer_id", "left").join(taken, SLOT, "left")
    return joined.select(*schedule.columns, *[check.alias(name) for name, check in checks.items()]).withColumn("ready", ~F.greatest(*REASONS))


def store_checked_drops(spark: SparkSession, checked: DataFrame, folder: str) -> DataFrame:
    """Write ready drops to ``ready`` and all others, with their reasons, to ``quarantine``; returns both as stored."""
    write_table(checked.where("ready"), f"{folder}/ready")
    write_table(checked.where("NOT ready"), f"{folder}/quarantine")
    return read_table(spark, f"{folder}/ready").unionByName(read_table(spark, f"{folder}/quarantine"))
