"""One continuous drop history from exports that overlap.

Each numbered export covers the dates from its earliest to its latest drop. For
every date the history holds the rows of the highest-numbered export covering it,
because later exports carry late results and corrections. Exports may be merged
in any order: each one stores its rows only for dates that no higher-numbered one
covers, in a folder of its own, and then enters itself into a ledger. A merge
that stops halfway leaves no entry and thus no trace in the history, and nothing
that was stored is ever rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.sources.exports import numbered_snapshots, scan_drops
from mailyield.sources.tables import DROP_EXPORT, DROP_RESULTS, as_export

LEDGER = "snapshot int, folder string, first_date date, last_date date"
DAY = dt.timedelta(days=1)
Dates = list[tuple[dt.date, dt.date]]


def _merged(spark: SparkSession, table: str) -> list:
    """Ledger entries, the highest number first; one small row for each export."""
    try:
        return sorted(spark.read.schema(LEDGER).parquet(f"{table}/_ledger").collect(), key=lambda row: -row["snapshot"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def uncovered(first: dt.date, last: dt.date, taken: Dates) -> Dates:
    """The parts of a span of dates that none of the ``taken`` spans covers."""
    free = [(first, last)]
    for start, end in taken:
        free = [part for a, b in free for part in ((a, min(b, start - DAY)), (max(a, end + DAY), b)) if part[0] <= part[1]]
    return free


def _within(spans: Dates) -> Column:
    return reduce(Column.__or__, [F.col("send_date").between(F.lit(a), F.lit(b)) for a, b in spans], F.lit(False))


def merge_export(spark: SparkSession, table: str, export: DataFrame, snapshot: int) -> bool:
    """Merge one export into the history at ``table``; False if it was merged before or has no dated rows.

    ``export`` has the columns of the drop results. Rows without a date belong
    to no date and are left out.
    """
    ledger = _merged(spark, table)
    if any(entry["snapshot"] == snapshot for entry in ledger):
        return False
    first, last = export.agg(F.min("send_date"), F.max("send_date")).first()
    if first is None:
        return False
    own = uncovered(first, last, [(entry["first_date"], entry["last_date"]) for entry in ledger if entry["snapshot"] > snapshot])
    folder = f"export-{snapshot}-{uuid.uuid4().hex}"
    export.where(_within(own)).write.parquet(f"{table}/{folder}")
    spark.createDataFrame([(snapshot, folder, first, last)], LEDGER).coalesce(1).write.mode("append").parquet(f"{table}/_ledger")
    return True


def merge_export_folder(spark: SparkSession, table: str, folder: str, fmt: str = "parquet") -> int:
    """Merge every numbered export in ``folder``; returns how many were new."""
    return sum(merge_export(spark, table, scan_drops(spark, path, fmt), number) for number, path in numbered_snapshots(spark, folder))


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The merged history as an export, with the number of the export that each row comes from.

    The dates of each export are known beforehand and reach its scan as filters.
    """
    taken: Dates = []
    parts = [spark.createDataFrame([], DROP_EXPORT).withColumn("snapshot", F.lit(0))]
    for entry in _merged(spark, table):
        own = uncovered(entry["first_date"], entry["last_date"], taken)
        rows = spark.read.schema(DROP_RESULTS).parquet(f"{table}/{entry['folder']}").where(_within(own))
        parts.append(as_export(rows).withColumn("snapshot", F.lit(entry["snapshot"])))
        taken.append((entry["first_date"], entry["last_date"]))
    return reduce(DataFrame.unionByName, parts)
