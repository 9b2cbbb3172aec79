"""Which offers each publisher should send next.

A publisher's median eCPM with an offer is drawn towards what the offer usually
earns, times the publisher's usual ratio to such forecasts. Offers that a
publisher never sent have the same order for all publishers. So its best untried
offers are found by their places in that order, and publishers and offers are
never all paired.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyield.functions.metrics import cents_to_money, ecpm, to_cents
from mailyield.operators.lookups import active_offers
from mailyield.operators.windows import trailing_window, window_start
from mailyield.plans.forecast import ACCURACY, SETS, TEST_DAYS, offer_forecasts
from mailyield.sources.sinks import materialize

#: A publisher's own results count as much as the forecast once they rest on this many drops.
PRIOR_DROPS = 20
#: Keeps ratios of publishers positive, so that untried offers keep their order.
LEAST_RATIO = 0.01


def _results(drops: DataFrame, start: Column) -> DataFrame:
    """Drops with their eCPM (NULL if it can't be told) and whether they are from before the test days."""
    usable = (F.col("delivered") > 0) & F.col("revenue").isNotNull()
    tested = usable & (F.col("send_date") >= start)
    return drops.select(
        "publisher",
        "offer_id",
        F.lower(F.trim("vertical")).alias("vertical"),
        F.when(usable, ecpm("revenue", "delivered")).alias("ecpm"),
        F.when(tested, to_cents("revenue")).alias("cents"),
        F.when(tested, F.col("delivered")).alias("delivered"),
        (F.col("send_date") < start).alias("early"),
    )


def _pairs(results: DataFrame) -> DataFrame:
    """Per publisher and offer: median eCPM and drops for each set, and the actual eCPM of the test days."""
    values = {"test": F.when(F.col("early"), F.col("ecpm")), "scheduled": F.col("ecpm")}
    return (
        results.where("publisher IS NOT NULL AND offer_id IS NOT NULL")
        .groupBy("publisher", "offer_id")
        .agg(
            *[F.percentile_approx(value, 0.5, ACCURACY).alias(f"own_{name}") for name, value in values.items()],
            *[F.count(value).alias(f"drops_{name}") for name, value in values.items()],
            F.bool_or("early").alias("tried_early"),
            ecpm(cents_to_money(F.sum("cents")), F.sum("delivered")).alias("actual_ecpm"),
        )
    )


def _publisher_ratios(pairs: DataFrame) -> DataFrame:
    """Per publisher and set: the usual ratio of its results to the offers' forecasts, drawn towards 1."""
    aggregates = []
    for name in SETS:
        counted = (F.col(f"offer_{name}") > LEAST_RATIO) & (F.col(f"drops_{name}") > 0)
        drops = F.when(counted, F.col(f"drops_{name}")).otherwise(0)
        usual = F.coalesce(F.percentile(F.when(counted, F.col(f"own_{name}") / F.col(f"offer_{name}")), 0.5, drops), F.lit(1.0))
        ratio = (usual * F.sum(drops) + PRIOR_DROPS) / (F.sum(drops) + PRIOR_DROPS)
        aggregates.append(F.greatest(ratio, F.lit(LEAST_RATIO)).alias(f"ratio_{name}"))
    return pairs.groupBy("publisher").agg(*aggregates)


def _predicted(name: str) -> Column:
    expected = F.col(f"offer_{name}") * F.coalesce(f"ratio_{name}", F.lit(1.0))
    drops = F.coalesce(f"drops_{name}", F.lit(0))
    return (F.coalesce(f"own_{name}", F.lit(0.0)) * drops + expected * PRIOR_DROPS) / (drops + PRIOR_DROPS)


def _best_untried(publishers: DataFrame, tried: DataFrame, picks: int) -> DataFrame:
    """(publisher, place) of the first ``picks`` places that a publisher has not tried.

    ``skipped`` untried places lie before each tried one. The k-th untried place
    therefore comes after k - 1 untried ones and all tried ones with fewer than k
    skipped.
    """
    by_place = Window.partitionBy("publisher").orderBy("place")
    skipped = tried.select("publisher", (F.col("place") - F.row_number().over(by_place)).alias("skipped"))
    before = skipped.groupBy("publisher").agg(
        F.array(*[F.count_if(F.col("skipped") < k) + k for k in range(1, picks + 1)]).alias("places")
    )
    none_tried = F.array(*[F.lit(k).cast("long") for k in range(1, picks + 1)])
    return publishers.join(before, "publisher", "left").select("publisher", F.explode(F.coalesce("places", none_tried)).alias("place"))


def publisher_offer_picks(drops: DataFrame, catalog: DataFrame, flagged_offers: DataFrame, anchor: dt.date, days: int = 120, picks: int = 5) -> DataFrame:
    """The best offers for each recently active publisher, and a test of the forecast behind them.

    ``pick`` rows rank active, unflagged offers of the catalog by predicted eCPM,
    tried or not; ties go to the smaller offer id. ``test`` rows hold the offers
    that publishers sent in the last two weeks with their actual eCPM, predicted
    from earlier drops alone. The catalog is a lookup kept by hand, so one task
    can put its offers in order.
    """
    results = _results(drops, F.lit(window_start(anchor, TEST_DAYS)))
    base, offers = offer_forecasts(results.where("ecpm IS NOT NULL"), catalog)
    offers = materialize(offers.where("offer_id IS NOT NULL"))
    pairs = _pairs(results).join(offers, "offer_id", "left")
    pairs = materialize(pairs.withColumns({f"offer_{name}": F.coalesce(f"offer_{name}", base[name]) for name in SETS}))
    ratios = _publisher_ratios(pairs)

    tests = pairs.where("actual_ecpm IS NOT NULL").join(ratios, "publisher").select(
        F.lit("test").alias("row_type"), "publisher", "offer_id", F.lit(None).cast("int").alias("rank"),
        F.col("tried_early").alias("tried"), "actual_ecpm", _predicted("test").alias("predicted_ecpm"),
    )

    in_order = Window.orderBy(F.desc("offer_scheduled"), "offer_id")
    sendable = (
        active_offers(catalog).select("offer_id").distinct()
        .join(flagged_offers.select("offer_id").distinct(), "offer_id", "left_anti")
        .join(offers.select("offer_id", "offer_scheduled"), "offer_id")
        .withColumn("place", F.row_number().over(in_order).cast("long"))
    )
    publishers = trailing_window(drops, anchor, days).where("publisher IS NOT NULL").select("publisher").distinct()
    own = ["own_scheduled", "drops_scheduled"]
    tried = pairs.select("publisher", "offer_id", *own).join(publishers, "publisher", "left_semi").join(sendable, "offer_id").withColumn("tried", F.lit(True))
    untried = _best_untried(publishers, tried, picks).join(sendable, "place").withColumn("tried", F.lit(False))
    best_first = Window.partitionBy("publisher").orderBy(F.desc("predicted_ecpm"), "offer_id")
    picked = (
        tried.unionByName(untried, allowMissingColumns=True)
        .join(ratios, "publisher", "left")
        .withColumn("predicted_ecpm", _predicted("scheduled"))
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= picks)
        .select(
            F.lit("pick").alias("row_type"), "publisher", "offer_id", "rank", "tried",
            F.lit(None).cast("double").alias("actual_ecpm"), "predicted_ecpm",
        )
    )
    return picked.unionByName(tests)
