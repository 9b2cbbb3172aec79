"""The hand-kept lookups: offer catalog, data sources and affiliate overrides.

Lookup keys are not unique: an offer listed twice attaches twice, and the
reports keep that fan-out rather than silently picking one row. Joins with
lookups are plain equi-joins and let the planner choose the strategy; the
lookups are small, so their file-size statistics put them under the
broadcast threshold and the fact side is never shuffled for them, while a
lookup that outgrows the threshold falls back to a shuffled join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.functions.keys import campaign_offer_id, dataset_key, offer_id_text

OFFER_ATTRIBUTES: tuple[str, ...] = (
    "offer_name",
    "rep",
    "payout_type",
    "vertical",
    "advertiser",
    "delayed_reporting",
    "status",
)

CANCELED = "Canceled"
PRIMARY = "PRIMARY"


def active_offers(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose status is not exactly ``Canceled``; a NULL status stays."""
    return catalog.where(~F.col("status").eqNullSafe(F.lit(CANCELED)))


def attach_offer_attributes(
    df: DataFrame, catalog: DataFrame, attributes: Sequence[str] = OFFER_ATTRIBUTES
) -> DataFrame:
    """Left-join every active catalog row of the offer: k rows for k matches, NULLs for none."""
    lookup = active_offers(catalog).where(F.col("offer_id").isNotNull()).select("offer_id", *attributes)
    return df.join(lookup, "offer_id", "left")


def primary_sources(data_sources: DataFrame) -> DataFrame:
    """Data sources whose status is exactly ``PRIMARY`` (case matters, NULL excluded)."""
    return data_sources.where(F.col("status") == F.lit(PRIMARY))


def primary_dataset_owners(data_sources: DataFrame) -> DataFrame:
    """Primary data sources by dataset key, with their owners; repeated rows stay."""
    return primary_sources(data_sources).select(
        dataset_key("revenue_pub_id", "source_code").alias("dataset"),
        "analyst",
        "emailer",
        "publisher",
    )


def campaign_reps(catalog: DataFrame) -> DataFrame:
    """Active catalog rows keyed by their offer id as decimal text, for campaign-id lookups."""
    return (
        active_offers(catalog)
        .where(F.col("offer_id").isNotNull())
        .select(offer_id_text("offer_id").alias("rep_offer_key"), "rep")
    )


def attach_campaign_rep(drops: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rep of each scheduled drop, found through the offer id at the start of its campaign id."""
    keyed = drops.withColumn("campaign_offer_id", campaign_offer_id("campaign_id"))
    reps = campaign_reps(catalog)
    return keyed.join(reps, keyed["campaign_offer_id"] == reps["rep_offer_key"], "left").drop(
        "rep_offer_key"
    )
