"""Declared schemas of the campaign tables and their Parquet scan.

Every table is read with its declared schema, never by inference, so a file
whose columns drift fails at the scan instead of deep inside a report. Column
names are snake_case; the source headers of the spreadsheet exports are
mapped in :mod:`mailyield.sources.exports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DROP_RESULTS = T.StructType(
    [
        T.StructField("send_date", T.DateType()),
        T.StructField("offer_id", T.LongType()),
        T.StructField("creative_id", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("affiliate_id", T.StringType()),
        T.StructField("vertical", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("delivered", T.LongType()),
        T.StructField("opens", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("opportunity_cost", T.DoubleType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

OFFER_CATALOG = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("offer_name", T.StringType()),
        T.StructField("rep", T.StringType()),
        T.StructField("payout_type", T.StringType()),
        T.StructField("vertical", T.StringType()),
        T.StructField("advertiser", T.StringType()),
        T.StructField("delayed_reporting", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

DATA_SOURCES = T.StructType(
    [
        T.StructField("revenue_pub_id", T.StringType()),
        T.StructField("source_code", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("analyst", T.StringType()),
        T.StructField("emailer", T.StringType()),
        T.StructField("publisher", T.StringType()),
    ]
)

DROP_SCHEDULE = T.StructType(
    [
        T.StructField("drop_date", T.DateType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("drop_slot", T.StringType()),
        T.StructField("send_strategy", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("offer_id", T.LongType()),
        T.StructField("creative_id", T.StringType()),
        T.StructField("content_type", T.StringType()),
    ]
)

CONTENT_LIBRARY = T.StructType(
    [
        T.StructField("content_id", T.StringType()),
        T.StructField("pitch_type", T.StringType()),
        T.StructField("pitch_resolution", T.StringType()),
        T.StructField("offer_ids", T.StringType()),
    ]
)

AFFILIATE_OVERRIDES = T.StructType(
    [
        T.StructField("publisher", T.StringType()),
        T.StructField("affiliate_id", T.StringType()),
    ]
)

# The export as handed to readers: reported_at as a session-time-zone timestamp.
DROP_EXPORT = T.StructType(
    [T.StructField(f.name, T.TimestampType() if f.name == "reported_at" else f.dataType) for f in DROP_RESULTS.fields]
)

SCHEMAS: dict[str, T.StructType] = {
    "drop_results": DROP_RESULTS,
    "offer_catalog": OFFER_CATALOG,
    "data_sources": DATA_SOURCES,
    "drop_schedule": DROP_SCHEDULE,
    "content_library": CONTENT_LIBRARY,
    "affiliate_overrides": AFFILIATE_OVERRIDES,
}


def as_export(drops: DataFrame) -> DataFrame:
    """Drop rows with ``reported_at`` as a timestamp in the session time zone.

    The Parquet files store the report time without a zone (wall-clock
    time), which the library keeps for all arithmetic; rows handed out as
    the export itself use the zoned type that spreadsheet exports carry.
    """
    return drops.select(
        *[F.col(c).cast("timestamp").alias(c) if c == "reported_at" else F.col(c) for c in drops.columns]
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one campaign table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def missing_money_as_null(drops: DataFrame) -> DataFrame:
    """Drop results whose money columns have NULL where a spreadsheet wrote NaN."""
    money = [field.name for field in DROP_RESULTS.fields if field.dataType.typeName() == "double"]
    return drops.withColumns({name: F.when(~F.isnan(name), F.col(name)) for name in money})


def drop_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drop results; NaN in a money column is a missing value and reads as NULL."""
    return missing_money_as_null(read_table(spark, data_dir, "drop_results"))


def offer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_catalog")


def data_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "data_sources")


def drop_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drop_schedule")


def content_library(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "content_library")


def affiliate_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "affiliate_overrides")
