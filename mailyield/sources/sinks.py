"""Report tables on shared storage.

Reports are stored as Parquet tables. Dated reports are partitioned by
``report_date``; writing a date replaces exactly that date's partition, also
when the new result is empty, and never touches other dates. That makes every
write idempotent: a job stopped at any point and run again ends with the same
stored rows as one clean run.

Where tables go is read from the session: ``mailyield.tables.dir`` if set,
otherwise a ``mailyield`` folder in the session's warehouse directory, which
on a cluster is shared storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES_DIR_CONF = "mailyield.tables.dir"


def tables_root(spark: SparkSession) -> str:
    """Folder that holds the stored report tables."""
    configured = spark.conf.get(TABLES_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/mailyield"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store ``df`` at ``path``, replacing the table's whole previous content."""
    df.write.mode("overwrite").format(fmt).save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def partition_path(table_path: str, report_date: dt.date) -> str:
    return f"{table_path.rstrip('/')}/report_date={report_date.isoformat()}"


def write_dated_report(df: DataFrame, table_path: str, report_date: dt.date) -> None:
    """Store ``df`` as the ``report_date`` partition of a dated report table.

    The partition folder is written in overwrite mode, so its previous rows
    are replaced even when ``df`` is empty (an empty result still writes a
    schema-only file), and no other date is touched. Static partition paths
    are used instead of dynamic partition overwrite, which would leave stale
    rows behind when a rerun returns no rows.
    """
    df.write.mode("overwrite").parquet(partition_path(table_path, report_date))


def read_dated_report(spark: SparkSession, table_path: str, report_date: dt.date) -> DataFrame:
    """Rows stored under one report date (the partition column is not repeated)."""
    return spark.read.parquet(partition_path(table_path, report_date))


def read_dated_table(spark: SparkSession, table_path: str) -> DataFrame:
    """All dates of a dated report table, with ``report_date`` as a column."""
    return spark.read.parquet(table_path).withColumn("report_date", F.col("report_date").cast("date"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once for several later uses, cutting its lineage.

    With a checkpoint folder configured on the session (the cluster's shared
    ``spark.checkpoint.dir``) the rows are written there and read back by
    every later use; otherwise the intermediate is recomputed per use.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
