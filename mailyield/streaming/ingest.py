"""Ingest drop results that arrive as a stream of files.

The export lands as Parquet files in a folder. A Structured Streaming query
reads them with the declared schema (never inferred from the first file)
and appends every row to a Parquet table through the file sink, whose commit
log makes each micro-batch land exactly once: a query stopped at any point
and restarted from its checkpoint neither loses nor repeats rows. Late rows
(old send date, recent report time) are ordinary rows here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailyield.sources.tables import DROP_RESULTS, as_export


def drop_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the drop files arriving in ``landing``."""
    reader = spark.readStream.schema(DROP_RESULTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def start_ingest(drops_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending the stream's drops to the ``target`` table.

    ``available_now`` processes everything present and stops, which suits a
    scheduled run; without it the query keeps polling for new files.
    """
    writer = drops_stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)


def start_drop_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending the drop files arriving in ``landing`` to the ``target`` table."""
    return start_ingest(drop_stream(spark, landing, max_files_per_trigger), target, checkpoint, available_now)


def ingested_drops(spark: SparkSession, target: str) -> DataFrame:
    """Rows committed to the ingest table (the sink's log hides uncommitted files), as the export."""
    return as_export(spark.read.schema(DROP_RESULTS).parquet(target))
