"""Alerts when an offer starts or stops losing money, while drop results stream in.

Every micro-batch adds its drops, summed by offer, send date and report date, to a
table of sums, as a partition of its own that a replayed batch replaces. Then the
alerts of the report dates that have ended since the last delivery are appended.
A late drop counts from its report date, so the alerts of an ended date are final
and each is delivered once, also when the stream is stopped and started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailyield.operators.alerts import offer_flag_events, reported_sums
from mailyield.plans.loss_reports import MAX_ECPM, SHORT_DAYS, SHORT_MAX_COST
from mailyield.streaming.changelog import start_batches

SUMS = "offer_id bigint, send_date date, reported_on date, revenue_c bigint, delivered bigint, cost_c bigint, drops bigint"
ALERTS = "offer_id bigint, alert_date date, event string, revenue double, delivered bigint, opportunity_cost double, drops bigint"


def delivered_through(spark: SparkSession, folder: str) -> dt.date | None:
    """The last report date whose alerts were delivered."""
    try:
        return spark.read.schema("through date").parquet(f"{folder}/_delivered").agg(F.max("through")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def deliver_alerts(spark: SparkSession, folder: str, catalog: DataFrame, ended: bool = False) -> None:
    """Append the alerts of the report dates that have ended; the newest date has only ended if ``ended``.

    The alerts go to a folder named for the delivery before, so a delivery that
    stopped halfway is replaced by its repetition.
    """
    sums = spark.read.schema(SUMS).parquet(f"{folder}/sums")
    newest = F.max("reported_on")
    through = sums.agg(newest if ended else F.date_sub(newest, 1)).first()[0]
    done = delivered_through(spark, folder)
    if through is None or (done is not None and through <= done):
        return
    events = offer_flag_events(sums, catalog, SHORT_DAYS, SHORT_MAX_COST, MAX_ECPM, done, through)
    events.write.mode("overwrite").parquet(f"{folder}/alerts/after={done or 'start'}")
    spark.createDataFrame([(through,)], "through date").coalesce(1).write.mode("append").parquet(f"{folder}/_delivered")


def start_offer_alerts(drops_stream: DataFrame, catalog: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start delivering alerts to ``folder``. Drops must arrive in the order of their report dates."""

    def take(batch: DataFrame, batch_id: int) -> None:
        reported_sums(batch).write.mode("overwrite").parquet(f"{folder}/sums/batch_id={batch_id}")
        deliver_alerts(batch.sparkSession, folder, catalog)

    return start_batches(drops_stream, take, checkpoint, available_now)


def offer_flag_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts delivered so far."""
    alerts = spark.read.schema(ALERTS).parquet(f"{folder}/alerts")
    return alerts.drop("after")
