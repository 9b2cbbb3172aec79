"""What an upcoming drop will probably earn per thousand mails.

A creative's typical eCPM is the best guide but often rests on few drops. It is
therefore drawn towards its offer's typical eCPM, that towards the vertical's, and
that towards the median of all drops, the more so the fewer drops there are.
Medians are used throughout: a few drops that earned ten times the usual would
otherwise lift every forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyield.functions.metrics import ecpm
from mailyield.operators.windows import future_drops, window_start

#: A level's own median counts as much as the level above once it rests on this many drops.
PRIOR_DROPS = 5
TEST_DAYS = 14
ACCURACY = 1000
SETS = ("test", "scheduled")


def _vertical(name: str) -> Column:
    return F.lower(F.trim(name))


def _creative(name: str) -> Column:
    """The digits of a creative id: schedules add prefixes, version suffixes and spaces to it."""
    return F.nullif(F.regexp_extract(name, "[0-9]+", 0), F.lit(""))


def _medians(rated: DataFrame, level: str, *keys: str) -> DataFrame:
    """Median eCPM and number of drops per key, over earlier drops (``test``) and over all."""
    early = F.when(F.col("early"), F.col("ecpm"))
    measures = {"test": early, "scheduled": F.col("ecpm")}
    return rated.groupBy(*keys).agg(
        *[F.percentile_approx(value, 0.5, ACCURACY).alias(f"{level}_{name}") for name, value in measures.items()],
        *[F.count(value).alias(f"{level}_{name}_drops") for name, value in measures.items()],
    )


def _drawn(level: str, name: str, above: Column) -> Column:
    """A level's median drawn towards the forecast of the level above; just the latter where there are no drops."""
    drops = F.coalesce(f"{level}_{name}_drops", F.lit(0))
    own = F.coalesce(f"{level}_{name}", F.lit(0.0)) * drops
    return (own + above * PRIOR_DROPS) / (drops + PRIOR_DROPS)


def offer_forecasts(rated: DataFrame, catalog: DataFrame) -> tuple[dict[str, Column], DataFrame]:
    """Forecast for unknown offers, and one per offer seen in ``rated`` or in the catalog.

    ``rated`` has one row per drop: offer_id, vertical, ecpm and early, which says
    whether the drop may be used to predict the test drops.
    """
    overall = _medians(rated, "all").first()
    base = {name: F.lit(float(overall[f"all_{name}"] or 0.0)) for name in SETS}
    verticals = _medians(rated.where("vertical IS NOT NULL"), "vertical", "vertical")
    listed = catalog.where("offer_id IS NOT NULL").groupBy("offer_id").agg(F.min(_vertical("vertical")).alias("vertical"))
    offers = (
        _medians(rated.where("offer_id IS NOT NULL"), "offer", "offer_id")
        .join(listed, "offer_id", "full_outer")
        .join(verticals, "vertical", "left")
        .select("offer_id", *[_drawn("offer", name, _drawn("vertical", name, base[name])).alias(f"offer_{name}") for name in SETS])
    )
    return base, offers


def scheduled_drop_ecpm_forecast(drops: DataFrame, catalog: DataFrame, schedule: DataFrame, anchor: dt.date, as_of: dt.datetime) -> DataFrame:
    """Predicted eCPM of every future scheduled drop, and of the drops of the last two weeks as a test.

    Test drops (``drop_set`` is ``test``, with their ``actual_ecpm``) are predicted
    from drops before those two weeks alone. Drops of unknown or missing creatives
    and offers take the forecast of the level above. Without any past drop the
    forecast is 0.
    """
    start = F.lit(window_start(anchor, TEST_DAYS))
    known = drops.where((F.col("delivered") > 0) & F.col("revenue").isNotNull())
    rated = known.select(
        "offer_id",
        _creative("creative_id").alias("creative"),
        _vertical("vertical").alias("vertical"),
        ecpm("revenue", "delivered").alias("ecpm"),
        (F.col("send_date") < start).alias("early"),
    )

    base, offers = offer_forecasts(rated, catalog)
    creatives = _medians(rated.where("creative IS NOT NULL"), "creative", "creative")

    no_text = F.lit(None).cast("string")
    columns = ["drop_date", "dataset", "campaign_id", "offer_id", "creative_id"]
    tested = known.where(F.col("send_date") >= start).select(
        F.lit("test").alias("drop_set"), F.col("send_date").alias("drop_date"), no_text.alias("dataset"), no_text.alias("campaign_id"), "offer_id", "creative_id",
        ecpm("revenue", "delivered").alias("actual_ecpm"),
    )
    planned = future_drops(schedule, as_of).select(F.lit("scheduled").alias("drop_set"), *columns, F.lit(None).cast("double").alias("actual_ecpm"))
    is_test = F.col("drop_set") == "test"
    forecast = [_drawn("creative", name, F.coalesce(f"offer_{name}", base[name])) for name in SETS]
    return (
        planned.unionByName(tested)
        .join(offers, "offer_id", "left")
        .withColumn("creative", _creative("creative_id"))
        .join(creatives, "creative", "left")
        .select("drop_set", *columns, "actual_ecpm", F.when(is_test, forecast[0]).otherwise(forecast[1]).alias("predicted_ecpm"))
    )
