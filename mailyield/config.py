"""Run parameters of the reporting jobs.

The upcoming-drop reports compare the schedule with a clock, ``as_of``. Jobs
read it from the session setting ``mailyield.asOf`` (``YYYY-MM-DD HH:MM:SS``)
so that a scheduled run and its rerun use the same clock, then from the
environment variable ``MAILYIELD_AS_OF``; without either they use the current
time. The account health
history starts at ``mailyield.healthStart`` (default 2022-01-01).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

AS_OF_CONF = "mailyield.asOf"
AS_OF_VARIABLE = "MAILYIELD_AS_OF"
HEALTH_START_CONF = "mailyield.healthStart"

# First month of the account health history.
DEFAULT_HEALTH_START = dt.date(2022, 1, 1)


def report_as_of(spark: SparkSession) -> dt.datetime:
    value = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE)
    return dt.datetime.fromisoformat(value) if value else dt.datetime.now()


def health_start(spark: SparkSession) -> dt.date:
    value = spark.conf.get(HEALTH_START_CONF, None)
    return dt.date.fromisoformat(value) if value else DEFAULT_HEALTH_START
