"""Days on which an offer starts or stops losing money.

The two-week loss test is taken after every date on which drops were reported,
over what was reported by then. Drops are first summed by offer, send date and
report date. Such a sum enters the window on its report date and leaves it when a
drop more than two weeks younger is reported, so running totals over these two days
give every state without going through the calendar.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyield.functions.metrics import cents_to_money, ecpm, to_cents
from mailyield.operators.lookups import active_offers

SUMS = ("revenue_c", "delivered", "cost_c", "drops")
FLAGGED, CLEARED = "flagged", "cleared"
#: Sums that one task turns into daily states: few enough to stay in memory, however many there are in all.
TASK_SUMS = 250_000


def reported_sums(drops: DataFrame) -> DataFrame:
    """Sums per offer, send date and report date; drops without an offer count too, as they can move the window."""
    return drops.groupBy("offer_id", "send_date", F.to_date("reported_at").alias("reported_on")).agg(
        F.sum(to_cents("revenue")).alias("revenue_c"),
        F.sum("delivered").alias("delivered"),
        F.sum(to_cents("opportunity_cost")).alias("cost_c"),
        F.count(F.lit(1)).alias("drops"),
    )


def _last_days(sums: DataFrame, days: int) -> tuple[DataFrame, int]:
    """For each send date, the report date on which it drops out of the window; NULL if it is still inside. And the number of sums.

    Only the newest send date of each report date comes to the driver: one small
    row per day of the calendar.
    """
    by_report = sums.where("reported_on IS NOT NULL").groupBy("reported_on")
    dated = by_report.agg(F.min("send_date"), F.max("send_date"), F.count(F.lit(1))).orderBy("reported_on").collect()
    reported, newest = [row[0] for row in dated], list(accumulate((row[2] for row in dated), max))
    first = min((row[1] for row in dated), default=dt.date.max)
    rows = []
    while newest and first <= newest[-1]:
        at = bisect_right(newest, first + dt.timedelta(days=days))
        rows.append((first, reported[at] if at < len(reported) else None))
        first += dt.timedelta(days=1)
    return sums.sparkSession.createDataFrame(rows, "send_date date, leaves_on date"), sum(row[3] for row in dated)


def offer_flag_events(
    sums: DataFrame, catalog: DataFrame, days: int, max_cost: float, max_ecpm: float, after: dt.date | None = None, through: dt.date | None = None
) -> DataFrame:
    """One row per offer and report date on which its loss flag changes, with the window's sums after that date.

    ``sums`` may list a group in several rows. With ``after`` and ``through`` only
    the events of later dates, up to and including ``through``, are returned.
    """
    last_days, groups = _last_days(sums, days)
    present = sums.where("offer_id IS NOT NULL").join(last_days, "send_date").where("leaves_on IS NULL OR leaves_on > reported_on")
    if after is not None:
        present = present.where(F.col("leaves_on").isNull() | (F.col("leaves_on") > F.lit(after)))
    only_cpm = active_offers(catalog).groupBy("offer_id").agg(F.bool_and(F.col("payout_type").eqNullSafe(F.lit("CPM"))).alias("cpm")).where("cpm")
    moves = F.array(F.struct(F.col("reported_on").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("leaves_on").alias("day"), F.lit(-1).alias("sign")))
    changes = (
        present.join(only_cpm, "offer_id", "left_anti")
        .repartition(groups // TASK_SUMS + 1, "offer_id")
        .withColumn("move", F.explode(moves))
        .where("move.day IS NOT NULL")
        .groupBy("offer_id", F.col("move.day").alias("alert_date"))
        .agg(*[F.coalesce(F.sum(F.col(name) * F.col("move.sign")), F.lit(0)).alias(name) for name in SUMS])
    )
    by_day = Window.partitionBy("offer_id").orderBy("alert_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select("offer_id", "alert_date", *[F.sum(name).over(so_far).alias(name) for name in SUMS]).select(
        "offer_id", "alert_date", cents_to_money("revenue_c").alias("revenue"), "delivered", cents_to_money("cost_c").alias("opportunity_cost"), "drops"
    )
    losing = F.coalesce((ecpm("revenue", "delivered") < F.lit(max_ecpm)) & (F.col("opportunity_cost") < F.lit(max_cost)), F.lit(False))
    known = states.withColumn("losing", losing)
    events = known.withColumn("was_losing", F.coalesce(F.lag("losing").over(by_day), F.lit(False))).where("losing <> was_losing")
    if after is not None:
        events = events.where(F.col("alert_date") > F.lit(after))
    if through is not None:
        events = events.where(F.col("alert_date") <= F.lit(through))
    return events.select(
        "offer_id", "alert_date", F.when(F.col("losing"), FLAGGED).otherwise(CLEARED).alias("event"), "revenue", "delivered", "opportunity_cost", "drops"
    )
