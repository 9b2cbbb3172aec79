"""What was known about a publisher and an offer on the morning of each drop.

Later reports hide what a buyer could have known. Here each drop sees only results
reported before its day began. Results are summed by publisher, offer, send date
and report date first; each sum is visible to the drops of an unbroken run of days,
so it is added on the first of them and taken off after the last. Every step works
on days, never on pairs of drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyield.functions.metrics import cents_to_money, ecpm, to_cents
from mailyield.operators.alerts import FLAGGED, TASK_SUMS, offer_flag_events, reported_sums
from mailyield.plans.loss_reports import MAX_ECPM, SHORT_DAYS, SHORT_MAX_COST

HISTORY_DAYS = 30
PAIR = ["publisher", "offer_id"]
OWN_COLUMNS = ("send_date", "publisher", "offer_id", "creative_id", "revenue", "delivered", "opportunity_cost")


def _known_sums(drops: DataFrame, days: int) -> DataFrame:
    """Per publisher, offer and send date: sums of the earlier drops reported by then."""
    sums = ("drops", "cents", "delivered", "cost")
    keyed = drops.where("publisher IS NOT NULL AND offer_id IS NOT NULL")
    daily = keyed.groupBy(*PAIR, "send_date", F.to_date("reported_at").alias("reported_on")).agg(
        F.count(F.lit(1)).alias("drops"),
        F.coalesce(F.sum(to_cents("revenue")), F.lit(0)).alias("cents"),
        F.coalesce(F.sum("delivered"), F.lit(0)).alias("delivered"),
        F.coalesce(F.sum(to_cents("opportunity_cost")), F.lit(0)).alias("cost"),
    )
    first, after = F.date_add(F.greatest("send_date", "reported_on"), 1), F.date_add("send_date", days + 1)
    moves = F.array(
        F.struct(first.alias("day"), F.lit(1).alias("sign"), F.lit(False).alias("asked")),
        F.struct(after.alias("day"), F.lit(-1).alias("sign"), F.lit(False).alias("asked")),
        F.struct(F.col("send_date").alias("day"), F.lit(0).alias("sign"), F.lit(True).alias("asked")),
    )
    by_day = (
        daily.repartition(drops.count() // TASK_SUMS + 1, *PAIR)
        .select(*PAIR, *sums, (first < after).alias("seen"), F.explode(moves).alias("move"))
        .where("seen OR move.asked")
        .groupBy(*PAIR, F.col("move.day").alias("send_date"))
        .agg(*[F.sum(F.col(name) * F.col("move.sign")).alias(name) for name in sums], F.bool_or("move.asked").alias("asked"))
    )
    so_far = Window.partitionBy(*PAIR).orderBy("send_date").rowsBetween(Window.unboundedPreceding, 0)
    return by_day.select(*PAIR, "send_date", "asked", *[F.sum(name).over(so_far).alias(f"known_{name}") for name in sums]).where("asked").drop("asked")


def _flagged_days(drops: DataFrame, catalog: DataFrame) -> DataFrame:
    """Offers and send dates of drops that went out while the offer's last alert said it was losing money."""
    asked = drops.where("offer_id IS NOT NULL").select("offer_id", "send_date").distinct()
    events = offer_flag_events(reported_sums(drops), catalog, SHORT_DAYS, SHORT_MAX_COST, MAX_ECPM)
    # An alert holds from the day after it.
    both = asked.withColumn("event", F.lit(None).cast("string")).unionByName(events.select("offer_id", F.date_add("alert_date", 1).alias("send_date"), "event"))
    so_far = Window.partitionBy("offer_id").orderBy("send_date").rangeBetween(Window.unboundedPreceding, 0)
    state = F.last("event", ignorenulls=True).over(so_far)
    return both.select("offer_id", "send_date", "event", state.alias("state")).where((F.col("event").isNull()) & (F.col("state") == FLAGGED)).select("offer_id", "send_date")


def drop_history_as_of(drops: DataFrame, catalog: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Every drop with what its publisher's drops of the offer had brought in ``days`` days, as known that morning."""
    flagged = _flagged_days(drops, catalog).withColumn("offer_flagged", F.lit(True))
    money = {name: cents_to_money(f"known_{name}") for name in ("cents", "cost")}
    return (
        drops.join(_known_sums(drops, days), [*PAIR, "send_date"], "left")
        .join(flagged, ["offer_id", "send_date"], "left")
        .select(
            *OWN_COLUMNS,
            F.coalesce("known_drops", F.lit(0)).alias("known_drops"),
            money["cents"].alias("known_revenue"),
            F.coalesce("known_delivered", F.lit(0)).alias("known_delivered"),
            money["cost"].alias("known_opportunity_cost"),
            F.coalesce("offer_flagged", F.lit(False)).alias("offer_flagged"),
        )
        .withColumn("known_ecpm", ecpm("known_revenue", "known_delivered"))
        .select(*OWN_COLUMNS, "known_drops", "known_revenue", "known_delivered", "known_opportunity_cost", "known_ecpm", "offer_flagged")
    )
