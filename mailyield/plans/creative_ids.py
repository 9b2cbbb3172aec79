"""Which creative of the drop results a hand-typed creative id stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.operators.matching import contained_ids


def creative_id_crosswalk(drops: DataFrame, schedule: DataFrame, content: DataFrame) -> DataFrame:
    """Every id text of the schedule and the content catalogue with the longest known id inside it.

    Of equally long ids the first in the text wins. Texts are taken as typed, so
    ones that differ in case or spaces have rows of their own. ``uses`` counts the
    rows of the source with that text, and ``matches`` all known ids inside it.
    """
    typed = [
        table.where(F.col(column).isNotNull()).groupBy(F.lit(source).alias("source"), F.col(column).alias("id_text")).agg(F.count(F.lit(1)).alias("uses"))
        for source, table, column in (("schedule", schedule, "creative_id"), ("content", content, "content_id"))
    ]
    used = typed[0].unionByName(typed[1])
    known = drops.select("creative_id").where("creative_id <> ''").distinct()
    place = F.struct(F.length("matched_id"), -F.instr(F.col("id_text"), F.col("matched_id")))
    found = (
        contained_ids(used, "id_text", known, "creative_id")
        .withColumnRenamed("text", "id_text")
        .groupBy("id_text")
        .agg(F.max_by("matched_id", place).alias("creative_id"), F.count(F.lit(1)).alias("matches"))
    )
    return used.join(found, "id_text", "left").select(
        "source",
        "id_text",
        "uses",
        "creative_id",
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.coalesce(F.col("creative_id") == F.col("id_text"), F.lit(False)).alias("exact_match"),
    )
