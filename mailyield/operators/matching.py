"""Substring matching of scheduled creative ids against flagged creative ids.

A scheduled creative id often carries a suffix or prefix around the
reporting id (``CC1234567-R2``), so a drop uses a flagged creative when its
id *contains* a flagged id. Comparing every scheduled id with every flagged
id is a nested loop whose cost is the product of the two sets. Instead, each
distinct scheduled id is expanded into its substrings of exactly the lengths
that flagged ids have, and those candidates are equi-joined with the flagged
ids: a hash join whose cost grows linearly with id length. Every candidate
is a true substring, so an equal flagged id is a true match, and every
(start, length) pair of a flagged length is generated, so none is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.sources.sinks import materialize


def _substring_at(text: F.Column, k: int):
    # A one-argument function: transform() treats a two-argument one as (element, index).
    return lambda p: text.substr(p, F.lit(k))


def _substrings_of_lengths(text: F.Column, lengths: list[int]) -> F.Column:
    """Distinct substrings of ``text`` with the given lengths (shorter texts give themselves)."""
    parts = [
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - F.lit(k) + 1, F.lit(1))),
            _substring_at(text, k),
        )
        for k in lengths
    ]
    return F.array_distinct(F.flatten(F.array(*parts)))


def contained_ids(texts: DataFrame, text_col: str, ids: DataFrame, id_col: str) -> DataFrame:
    """Pairs (text, id) where the id occurs in the text as a case-sensitive substring.

    Both inputs are reduced to distinct non-NULL values first, so repeated
    texts are matched once. The distinct id lengths, a handful of small
    integers bounded by the longest id, are the only values brought to the
    driver; they shape the plan.
    """
    distinct_ids = materialize(
        ids.select(F.col(id_col).alias("matched_id")).where(F.col("matched_id").isNotNull()).distinct()
    )
    lengths = sorted(
        r[0] for r in distinct_ids.select(F.length("matched_id").alias("k")).distinct().collect()
    )
    distinct_texts = texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    if not lengths:
        return distinct_texts.select("text", F.lit(None).cast("string").alias("matched_id")).where(F.lit(False))
    candidates = distinct_texts.select(
        "text", F.explode(_substrings_of_lengths(F.col("text"), lengths)).alias("matched_id")
    )
    return candidates.join(distinct_ids, "matched_id", "inner").select("text", "matched_id")
