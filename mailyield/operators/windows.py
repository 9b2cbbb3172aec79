"""Trailing date windows over the drop results.

Every report window ends at the anchor: the newest ``send_date`` in the
export, not today's date. The anchor is global, computed once per report run
and then used as a literal, so the window bounds reach the Parquet scan as
pushed filters (and prune ``send_date`` partitions on a partitioned layout).
A window of ``d`` days keeps dates from ``anchor - d`` to ``anchor``
inclusive, so a 14-day window spans 15 dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyExportError(ValueError):
    """The drop results export holds no rows, so there is no anchor date."""


def latest_send_date(drops: DataFrame) -> dt.date:
    """The anchor: newest ``send_date`` over all rows, whatever their other values."""
    row = drops.agg(F.max("send_date").alias("anchor")).first()
    if row is None or row["anchor"] is None:
        raise EmptyExportError("drop results hold no send_date")
    return row["anchor"]


def window_start(anchor: dt.date, days: int) -> dt.date:
    return anchor - dt.timedelta(days=days)


def trailing_window(drops: DataFrame, anchor: dt.date, days: int) -> DataFrame:
    """Drops dated from ``anchor - days`` through ``anchor``."""
    return drops.where(
        (F.col("send_date") >= F.lit(window_start(anchor, days)))
        & (F.col("send_date") <= F.lit(anchor))
    )


def since_date(drops: DataFrame, start: dt.date) -> DataFrame:
    """Drops dated on or after a fixed start date."""
    return drops.where(F.col("send_date") >= F.lit(start))


def first_future_date(as_of: dt.datetime) -> dt.date:
    """First drop date whose midnight is at or after ``as_of``.

    A drop dated on the ``as_of`` day is past unless ``as_of`` is exactly
    midnight. Turning the clock into a date bound keeps the filter a plain
    date comparison that reaches the scan.
    """
    if as_of.time() == dt.time(0, 0):
        return as_of.date()
    return as_of.date() + dt.timedelta(days=1)


def future_drops(schedule: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Scheduled drops whose date at midnight is at or after ``as_of``."""
    return schedule.where(F.col("drop_date") >= F.lit(first_future_date(as_of)))
