"""A Spark session configured for the reporting jobs.

Adaptive query execution re-plans at runtime with real sizes: it coalesces
small shuffle partitions, turns a join into a broadcast only when the side
measured at runtime fits the broadcast threshold, and splits skewed join
partitions. The session time zone is pinned so date arithmetic on timestamps
does not depend on the machine that runs the job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "mailyield", conf: dict[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session with the library's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
