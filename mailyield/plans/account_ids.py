"""Own account ids for publishers that report under the same id as another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyield.functions.keys import strip_float_suffix

DIGITS = [str(digit) for digit in range(1, 10)]


def affiliate_override_suggestions(drops: DataFrame, overrides: DataFrame) -> DataFrame:
    """A free account id for each publisher whose usual id is also another publisher's.

    A publisher's usual id is the one most of its drops carry (ties: the smaller
    one). The suggestion changes the id's first character to a digit such that no
    drop and no override has the result. Publishers whose ids agree after the first
    character take the free digits in turn, in the order of their names; when
    none is left, the suggestion is NULL.
    """
    used = (
        drops.groupBy(strip_float_suffix("affiliate_id").alias("affiliate_id"), "publisher")
        .agg(F.count(F.lit(1)).alias("drops"))
        .where("affiliate_id IS NOT NULL AND affiliate_id <> ''")
    )
    usual = F.min_by(F.struct("affiliate_id", "drops"), F.struct(-F.col("drops"), F.col("affiliate_id")))
    publishers = used.where("publisher IS NOT NULL").groupBy("publisher").agg(usual.alias("usual")).select("publisher", "usual.*")
    shared = publishers.groupBy("affiliate_id").agg(F.count(F.lit(1)).alias("publishers")).where("publishers > 1").select("affiliate_id")

    tail = F.expr("substring(affiliate_id, 2)").alias("tail")
    taken = (
        used.select("affiliate_id")
        .unionByName(overrides.select("affiliate_id"))
        .select(tail, F.substring("affiliate_id", 1, 1).alias("digit"))
        .where(F.col("digit").isin(DIGITS))
        .groupBy("tail")
        .agg(F.collect_set("digit").alias("taken"))
    )
    turn = F.row_number().over(Window.partitionBy("tail").orderBy("publisher"))
    free = F.array_except(F.array(*map(F.lit, DIGITS)), F.coalesce("taken", F.array().cast("array<string>")))
    current = overrides.select("publisher", F.col("affiliate_id").alias("current_override"))
    return (
        publishers.join(shared, "affiliate_id", "left_semi")
        .select("publisher", "affiliate_id", "drops", tail)
        .withColumn("turn", turn)
        .join(taken, "tail", "left")
        .join(current, "publisher", "left")
        .select("publisher", "affiliate_id", "drops", "current_override", F.concat(F.get(free, F.col("turn") - 1), F.col("tail")).alias("suggested_affiliate_id"))
    )
