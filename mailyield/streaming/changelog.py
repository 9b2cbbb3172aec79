"""Streaming aggregates kept current through a changelog table.

A streaming aggregation in update mode emits, per micro-batch, the new
values of every group that changed. Each batch is written as its own
``batch_id`` partition of a changelog table in overwrite mode, so a batch
replayed after a restart replaces its earlier attempt instead of doubling
it. The current value of a group is its row from the highest batch; reading
the changelog that way is one aggregation by key, distributed like any
other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch's updated groups under its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def start_batches(
    stream: DataFrame, take: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True, output_mode: str = "append"
) -> StreamingQuery:
    """Hand every micro-batch of a stream to ``take``; ``available_now`` stops after what is present."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(take)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_changelog(
    aggregate: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a changelog table."""
    return start_batches(aggregate, changelog_writer(path), checkpoint, available_now, "update")


def current_values(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Latest value of every group in a changelog table."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("latest")
    return log.groupBy(*keys).agg(latest).select(*keys, "latest.*")
