"""Monthly account totals kept current by merging batches of drops.

The stored table is versioned: every merge writes a complete new version
folder and then records ``(version, batch_id)`` in a small ledger table.
Readers take the highest version in the ledger, so a merge that stops
before its ledger entry leaves the previous version current, and running it
again rewrites the same version. A batch id already in the ledger is not
merged again, which makes replays harmless. Each version is read back from
storage before the next merge, so lineage never grows with the number of
batches.

Revenue is merged as cents and rounded back to cents, keeping totals exact
however many batches are added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailyield.operators.health import monthly_account_totals

KEYS = ("affiliate_id", "year", "month")
MEASURES = ("revenue", "delivered", "clicks", "opens", "drops")

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("affiliate_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("delivered", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("opens", T.LongType()),
        T.StructField("drops", T.LongType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("batch_id", T.StringType())]
)


def _ledger(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{table}/_ledger")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _version_path(table: str, version: int) -> str:
    return f"{table}/version={version:08d}"


def current_version(spark: SparkSession, table: str) -> int:
    row = _ledger(spark, table).agg(F.max("version").alias("v")).first()
    return int(row["v"]) if row and row["v"] is not None else 0


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current content of the stored monthly totals."""
    version = current_version(spark, table)
    if version == 0:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(_version_path(table, version))


def is_merged(spark: SparkSession, table: str, batch_id: str) -> bool:
    return _ledger(spark, table).where(F.col("batch_id") == F.lit(batch_id)).limit(1).count() > 0


def merge_batch(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    batch_id: str,
    overrides: DataFrame,
    start: dt.date,
) -> bool:
    """Merge one batch of drops into the stored totals; False when it was merged before.

    Existing (account, year, month) keys get the batch sums added, new keys
    are inserted, with the key and month rules of the monthly trend. The
    ledger holds one small row per merged batch and is read once per merge.
    """
    merged_before = F.coalesce(F.bool_or(F.col("batch_id") == F.lit(batch_id)), F.lit(False))
    known, version = _ledger(spark, table).agg(merged_before, F.coalesce(F.max("version"), F.lit(0))).first()
    if known:
        return False
    current = (
        spark.read.schema(TOTALS_SCHEMA).parquet(_version_path(table, version))
        if version
        else spark.createDataFrame([], TOTALS_SCHEMA)
    )
    incoming = monthly_account_totals(batch, overrides, start, with_drops=True)
    old = current.select(*KEYS, *[F.col(m).alias(f"old_{m}") for m in MEASURES])
    new = incoming.select(*KEYS, *[F.col(m).alias(f"new_{m}") for m in MEASURES])
    merged = old.join(new, list(KEYS), "full_outer").select(
        *KEYS,
        F.round(F.coalesce("old_revenue", F.lit(0.0)) + F.coalesce("new_revenue", F.lit(0.0)), 2).alias("revenue"),
        *[
            (F.coalesce(f"old_{m}", F.lit(0)) + F.coalesce(f"new_{m}", F.lit(0))).cast("long").alias(m)
            for m in ("delivered", "clicks", "opens", "drops")
        ],
    )
    merged.write.mode("overwrite").parquet(_version_path(table, version + 1))
    spark.createDataFrame([(version + 1, batch_id)], LEDGER_SCHEMA).write.mode("append").parquet(
        f"{table}/_ledger"
    )
    return True
