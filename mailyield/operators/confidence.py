"""Whether an offer's DKIM warm-up drops earn less than its production drops, or the gap is chance.

The gap in eCPM is computed anew for a thousand random redraws of the offer's
drops; the middle 95 % of these gaps is the confidence interval. In a redraw a drop
counts a Poisson-distributed number of times. These numbers come from a hash of the
drop and not from a generator, so tasks can work on parts of an offer's drops and
the result does not depend on how the rows are split or ordered. Revenue stays out
of the hash: interval and gap scale with it.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyield.functions.keys import is_dkim
from mailyield.functions.metrics import cents_to_money, ecpm, to_cents
from mailyield.operators.windows import trailing_window

REDRAWS = 1000
MIN_DROPS = 10
#: Drops of an offer that one task redraws; offers with more are split.
CHUNK_DROPS = 50_000
ROWS_AT_ONCE = 1000

_TIMES = [math.exp(-1) * sum(1 / math.factorial(k) for k in range(n + 1)) for n in range(12)]
#: A random 64-bit number below the n-th limit but not the one before means n times.
LIMITS = np.array([int(share * 2**64) for share in _TIMES], dtype=np.uint64)


def redraw_counts(keys: np.ndarray, redraws: int = REDRAWS) -> np.ndarray:
    """How often each drop (rows) counts in each redraw (columns)."""
    steps = np.arange(1, redraws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = keys.astype(np.uint64)[:, None] + steps[None, :]
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(LIMITS, mixed ^ (mixed >> np.uint64(31)), side="right")


def _redraw(rows: pd.DataFrame) -> pd.DataFrame:
    """Revenue and delivered mails of a part of an offer's drops of one kind, in every redraw."""
    rows = rows.sort_values(["key", "cents"])
    # Repeated drops share a hash; their number among them tells them apart.
    keys = rows["key"].to_numpy().astype(np.uint64) + rows.groupby("key").cumcount().to_numpy().astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    measures = rows[["cents", "delivered"]].to_numpy(dtype=float)
    sums = np.zeros((REDRAWS, 2))
    for start in range(0, len(rows), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        sums += redraw_counts(keys[part]).T.astype(float) @ measures[part]
    first = rows.iloc[0]
    return pd.DataFrame({"offer_id": [first["offer_id"]], "dkim": [first["dkim"]], "chunk": [first["chunk"]], "cents": [sums[:, 0]], "delivered": [sums[:, 1]]})


def _limits(parts: pd.DataFrame) -> pd.DataFrame:
    """The middle 95 % of an offer's gaps."""
    rates = {}
    for dkim, own in parts.sort_values("chunk").groupby("dkim"):
        with np.errstate(invalid="ignore", divide="ignore"):
            rates[dkim] = 10 * np.sum(np.stack(own["cents"]), axis=0) / np.sum(np.stack(own["delivered"]), axis=0)
    low, high = np.nanquantile(rates[True] - rates[False], [0.025, 0.975])
    return pd.DataFrame({"offer_id": [parts["offer_id"].iloc[0]], "gap_low": [low], "gap_high": [high]})


def segment_gap_confidence(drops: DataFrame, anchor: dt.date, days: int) -> DataFrame:
    """Per offer with ``MIN_DROPS`` drops of each kind: both eCPMs, their gap, and its 95 % confidence interval."""
    used = (
        trailing_window(drops, anchor, days)
        .where("offer_id IS NOT NULL AND revenue IS NOT NULL AND delivered > 0")
        .select(
            "offer_id",
            is_dkim("message").alias("dkim"),
            to_cents("revenue").alias("cents"),
            "delivered",
            F.xxhash64("offer_id", "send_date", "creative_id", "publisher", "affiliate_id", "vertical", "message", "delivered", "opens", "clicks", "reported_at").alias("key"),
        )
    )
    kinds = {"dkim": F.col("dkim"), "production": ~F.col("dkim")}
    totals = (
        used.groupBy("offer_id")
        .agg(
            *[F.count_if(kind).alias(f"{name}_drops") for name, kind in kinds.items()],
            *[cents_to_money(F.sum(F.when(kind, F.col("cents")))).alias(f"{name}_revenue") for name, kind in kinds.items()],
            *[F.sum(F.when(kind, F.col("delivered"))).alias(f"{name}_delivered") for name, kind in kinds.items()],
        )
        .where((F.col("dkim_drops") >= MIN_DROPS) & (F.col("production_drops") >= MIN_DROPS))
    )
    chunks = totals.select("offer_id", F.ceil((F.col("dkim_drops") + F.col("production_drops")) / CHUNK_DROPS).alias("chunks"))
    limits = (
        used.join(chunks, "offer_id")
        .withColumn("chunk", F.pmod("key", "chunks"))
        .select("offer_id", "dkim", "chunk", "key", "cents", "delivered")
        .groupBy("offer_id", "dkim", "chunk")
        .applyInPandas(_redraw, "offer_id bigint, dkim boolean, chunk bigint, cents array<double>, delivered array<double>")
        .groupBy("offer_id")
        .applyInPandas(_limits, "offer_id bigint, gap_low double, gap_high double")
    )
    return (
        totals.join(limits, "offer_id")
        .withColumns({f"{name}_ecpm": ecpm(f"{name}_revenue", f"{name}_delivered") for name in kinds})
        .select(
            "offer_id", "dkim_drops", "production_drops", "dkim_ecpm", "production_ecpm", (F.col("dkim_ecpm") - F.col("production_ecpm")).alias("ecpm_gap"),
            "gap_low", "gap_high", ((F.col("gap_low") > 0) | (F.col("gap_high") < 0)).alias("clear_gap"),
        )
    )
