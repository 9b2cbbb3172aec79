"""Custom content inventory from the content catalogue.

The catalogue lists the offers each content item serves as raw text
(``'57799,79205'``, ``',1.3,'``, ``'TBD'``). Items are counted per exact list
text first, then each list is split into tokens; only tokens made of ASCII
digits name an offer. An offer named by k different lists gets k rows: the
creative reports attach the count per list, not a per-offer total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.functions.keys import is_ascii_digits, split_offer_list


def offer_list_tokens(content: DataFrame) -> DataFrame:
    """One row per (content row, token), repeats kept, NULL lists skipped."""
    return content.where(F.col("offer_ids").isNotNull()).select(
        "offer_ids", F.explode(split_offer_list("offer_ids")).alias("token")
    )


def content_inventory(content: DataFrame) -> DataFrame:
    """(offer_id, content_inventory): item count of each list, once per listed offer id."""
    per_list = (
        content.where(F.col("offer_ids").isNotNull())
        .groupBy("offer_ids")
        .agg(F.count(F.lit(1)).alias("content_inventory"))
    )
    tokens = per_list.select(F.explode(split_offer_list("offer_ids")).alias("token"), "content_inventory")
    return tokens.where(is_ascii_digits("token")).select(
        F.col("token").try_cast("long").alias("offer_id"), "content_inventory"
    )


def content_inventory_per_offer(content: DataFrame) -> DataFrame:
    """Total items naming each offer and the number of list rows behind it."""
    return (
        content_inventory(content)
        .groupBy("offer_id")
        .agg(F.sum("content_inventory").alias("items"), F.count(F.lit(1)).alias("lists"))
    )


def content_offer_list_rejects(content: DataFrame) -> DataFrame:
    """Tokens of offer lists that are not plain offer ids, with how many items carry them."""
    return (
        offer_list_tokens(content)
        .where(~is_ascii_digits("token"))
        .groupBy("offer_ids", "token")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def content_catalogue_export(content: DataFrame) -> DataFrame:
    """Catalogue with reporting ids cut to seven characters and one combined pitch column."""
    return content.select(
        F.substring("content_id", 1, 7).alias("content_id"),
        "pitch_type",
        "pitch_resolution",
        "offer_ids",
        F.coalesce("pitch_type", "pitch_resolution").alias("content_pitch"),
    )
