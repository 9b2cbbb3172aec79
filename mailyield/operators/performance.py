"""Performance aggregates of the drop results.

All aggregates follow the same rules: a NULL grouping key never forms a
group (each grain filters its own keys, so a drop without a creative still
counts for its offer), sums skip NULLs and are 0 when nothing is left, every
row counts as a drop (repeats included), and money is summed as exact cents.
Each aggregate is a partial (map-side) plus final hash aggregate, so a hot
offer that carries a large share of the rows is combined inside each task
before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyield.functions.keys import is_dkim_sql
from mailyield.functions.metrics import (
    cents_to_money_sql,
    ctr_delivered,
    ctr_delivered_scaled_first,
    ctr_delivered_sql,
    ctr_opens,
    ecpm,
    ecpm_sql,
    sum_or_zero,
    to_cents_sql,
)
from mailyield.operators.lookups import attach_offer_attributes
from mailyield.operators.windows import trailing_window, window_start


def _sum_when(cond: str | None, value: str) -> str:
    return f"sum({value})" if cond is None else f"sum(CASE WHEN {cond} THEN {value} END)"


def measure_sums(cond: str | None = None, prefix: str = "") -> list[Column]:
    """Aggregates of the five measures and the drop count, optionally over rows matching ``cond``.

    ``cond`` is a SQL condition. Money comes back as double from exact cent
    totals; counts are 0, not NULL, when every value is NULL.
    """
    count = "count(1)" if cond is None else f"count(CASE WHEN {cond} THEN 1 END)"
    return [
        F.expr(cents_to_money_sql(_sum_when(cond, to_cents_sql("revenue")))).alias(prefix + "revenue"),
        F.expr(f"coalesce({_sum_when(cond, 'delivered')}, 0)").alias(prefix + "delivered"),
        F.expr(cents_to_money_sql(_sum_when(cond, to_cents_sql("opportunity_cost")))).alias(prefix + "opportunity_cost"),
        F.expr(f"coalesce({_sum_when(cond, 'clicks')}, 0)").alias(prefix + "clicks"),
        F.expr(f"coalesce({_sum_when(cond, 'opens')}, 0)").alias(prefix + "opens"),
        F.expr(count).alias(prefix + "drops"),
    ]


def keyed(drops: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose grouping keys are all non-NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return drops if cond is None else drops.where(cond)


def group_sums(drops: DataFrame, keys: list[str]) -> DataFrame:
    """Five sums and the drop count per group, NULL keys skipped."""
    return keyed(drops, keys).groupBy(*keys).agg(*measure_sums())


def vertical_ctr_benchmark(drops: DataFrame) -> DataFrame:
    """Delivered CTR per exact vertical text over the whole export."""
    return (
        keyed(drops, ["vertical"])
        .groupBy("vertical")
        .agg(
            sum_or_zero("clicks").alias("clicks"),
            sum_or_zero("delivered").alias("delivered"),
            F.count(F.lit(1)).alias("drops"),
        )
        .select("vertical", "clicks", "delivered", ctr_delivered("clicks", "delivered").alias("vertical_ctr"), "drops")
    )


def creative_performance(drops: DataFrame, anchor: dt.date, days: int) -> DataFrame:
    """Per offer and creative over the window: sums, eCPM and delivered CTR."""
    return group_sums(trailing_window(drops, anchor, days), ["offer_id", "creative_id"]).select(
        "offer_id",
        "creative_id",
        "revenue",
        "delivered",
        "opportunity_cost",
        "clicks",
        "opens",
        ecpm("revenue", "delivered").alias("ecpm"),
        ctr_delivered("clicks", "delivered").alias("ctr"),
        "drops",
    )


def offer_performance(drops: DataFrame, anchor: dt.date, days: int) -> DataFrame:
    """Per offer over the window: sums, eCPM and open CTR."""
    return offer_window_performance(offer_window_sums(drops, anchor, [days]), days)


def offer_window_sums(drops: DataFrame, anchor: dt.date, windows: Sequence[int]) -> DataFrame:
    """Per offer, the five sums and drops of several trailing windows in one pass (``w{d}_*``)."""
    aggs: list[Column] = []
    for days in windows:
        aggs += measure_sums(f"send_date >= DATE'{window_start(anchor, days).isoformat()}'", f"w{days}_")
    return keyed(trailing_window(drops, anchor, max(windows)), ["offer_id"]).groupBy("offer_id").agg(*aggs)


def offer_window_performance(sums: DataFrame, days: int) -> DataFrame:
    """One window's offer performance (sums, eCPM, open CTR) from :func:`offer_window_sums`."""
    p = f"w{days}_"
    return sums.where(F.col(p + "drops") > 0).select(
        "offer_id",
        F.col(p + "revenue").alias("revenue"),
        F.col(p + "delivered").alias("delivered"),
        F.col(p + "opportunity_cost").alias("opportunity_cost"),
        F.col(p + "clicks").alias("clicks"),
        F.col(p + "opens").alias("opens"),
        ecpm(p + "revenue", p + "delivered").alias("ecpm"),
        ctr_opens(p + "clicks", p + "opens").alias("ctr"),
        F.col(p + "drops").alias("drops"),
    )


def segment_columns(prefix: str, drops_col: str) -> list[Column]:
    """eCPM and delivered CTR of a segment; NULL when the segment has no drops."""
    ecpm_text = ecpm_sql(prefix + "revenue", prefix + "delivered")
    ctr_text = ctr_delivered_sql(prefix + "clicks", prefix + "delivered")
    return [
        F.expr(f"CASE WHEN {drops_col} > 0 THEN {ecpm_text} END").alias(prefix + "ecpm"),
        F.expr(f"CASE WHEN {drops_col} > 0 THEN {ctr_text} END").alias(prefix + "ctr"),
    ]


def segment_stats(drops: DataFrame, anchor: dt.date, days: int, keys: list[str]) -> DataFrame:
    """DKIM warm-up versus production eCPM and delivered CTR per group, in one pass."""
    dkim = is_dkim_sql("message")
    sums = (
        keyed(trailing_window(drops, anchor, days), keys)
        .groupBy(*keys)
        .agg(*measure_sums(dkim, "dkim_"), *measure_sums(f"NOT {dkim}", "non_dkim_"))
    )
    return sums.select(
        *keys,
        *segment_columns("dkim_", "dkim_drops"),
        *segment_columns("non_dkim_", "non_dkim_drops"),
        "dkim_drops",
        "non_dkim_drops",
    )


def offer_year_stats(drops: DataFrame, anchor: dt.date, days: int = 365) -> DataFrame:
    """Per offer over the long window: revenue, delivered, clicks, eCPM and delivered CTR."""
    sums = group_sums(trailing_window(drops, anchor, days), ["offer_id"])
    return sums.select(
        "offer_id",
        "revenue",
        "delivered",
        "clicks",
        ecpm("revenue", "delivered").alias("year_offer_ecpm"),
        ctr_delivered_scaled_first("clicks", "delivered").alias("year_offer_ctr"),
    )


def flag_underperformers(df: DataFrame, ecpm_col: str, max_ecpm: float, max_cost: float) -> DataFrame:
    """Loss flag: payout not exactly ``CPM`` (NULL passes), eCPM and cost strictly below limits.

    A NULL eCPM (nothing delivered, nothing earned) never passes.
    """
    return df.where(
        ~F.col("payout_type").eqNullSafe(F.lit("CPM"))
        & (F.col(ecpm_col) < F.lit(max_ecpm))
        & (F.col("opportunity_cost") < F.lit(max_cost))
    )


def _history_sums(drops: DataFrame, anchor: dt.date, days: int, keys: list[str], wanted: DataFrame | None) -> DataFrame:
    """Window sums per ``keys``; with ``wanted``, only drops of the keys it lists are grouped."""
    window = trailing_window(drops, anchor, days)
    if wanted is not None:
        window = window.join(wanted.select(*keys).distinct(), keys, "left_semi")
    return group_sums(window, keys)


def publisher_creative_history(
    drops: DataFrame,
    catalog: DataFrame,
    anchor: dt.date,
    days: int = 120,
    wanted: DataFrame | None = None,
    benchmark: DataFrame | None = None,
) -> DataFrame:
    """Per publisher, offer and creative over the window, with the offer vertical's benchmark CTR.

    ``wanted`` limits the history to the keys it lists; the benchmark covers all
    drops and may be passed in precomputed.

    One row per active catalog row of the offer (one with NULL vertical when
    there is none).
    """
    sums = _history_sums(drops, anchor, days, ["publisher", "offer_id", "creative_id"], wanted)
    history = sums.select(
        "publisher",
        "offer_id",
        "creative_id",
        "revenue",
        "delivered",
        "opportunity_cost",
        "clicks",
        "opens",
        ctr_opens("clicks", "opens").alias("creative_ctr"),
        ecpm("revenue", "delivered").alias("creative_ecpm"),
    )
    with_vertical = attach_offer_attributes(history, catalog, ["vertical"])
    bench = (benchmark if benchmark is not None else vertical_ctr_benchmark(drops)).select("vertical", "vertical_ctr")
    return with_vertical.join(bench, "vertical", "left").select(
        *history.columns, "vertical", "vertical_ctr"
    )


def publisher_offer_history(
    drops: DataFrame, catalog: DataFrame, anchor: dt.date, days: int = 30, wanted: DataFrame | None = None
) -> DataFrame:
    """Per publisher and offer over the window, with the offer's catalog vertical; ``wanted`` lists the keys to keep."""
    sums = _history_sums(drops, anchor, days, ["publisher", "offer_id"], wanted)
    history = sums.select(
        "publisher",
        "offer_id",
        "revenue",
        "delivered",
        "opportunity_cost",
        "clicks",
        "opens",
        ctr_opens("clicks", "opens").alias("ctr"),
        ecpm("revenue", "delivered").alias("ecpm"),
    )
    return attach_offer_attributes(history, catalog, ["vertical"]).select(*history.columns, "vertical")


def message_segment_totals(drops: DataFrame, anchor: dt.date, days: int = 30) -> DataFrame:
    """Totals and rates of DKIM warm-up versus production drops over the window."""
    seg = F.expr(f"CASE WHEN {is_dkim_sql('message')} THEN 'DKIM' ELSE 'production' END")
    sums = trailing_window(drops, anchor, days).groupBy(seg.alias("segment")).agg(*measure_sums())
    return sums.select(
        "segment",
        "drops",
        "revenue",
        "delivered",
        "clicks",
        ecpm("revenue", "delivered").alias("ecpm"),
        ctr_delivered("clicks", "delivered").alias("ctr"),
    )


def offer_creative_window_base(
    drops: DataFrame, anchor: dt.date, windows: Sequence[int], year_days: int = 365
) -> DataFrame:
    """One pass over the longest window at (offer, creative, DKIM) grain.

    For each window of ``d`` days it holds sums ``w{d}_*`` (exact cents and
    counts), plus long-window sums ``y_*`` over ``year_days``, with the
    creative kept even when NULL. Creative, offer, segment and one-year
    figures of every window then roll up from this small table instead of
    rescanning the facts; when several windows are read from the same base,
    the scan and its shuffle run once. Offer-level figures include drops
    whose creative is NULL.
    """
    aggs: list[Column] = []
    for days in windows:
        w = f"send_date >= DATE'{window_start(anchor, days).isoformat()}'"
        p = f"w{days}_"
        aggs += [
            F.expr(_sum_when(w, to_cents_sql("revenue"))).alias(p + "rev_c"),
            F.expr(_sum_when(w, "delivered")).alias(p + "delivered"),
            F.expr(_sum_when(w, "clicks")).alias(p + "clicks"),
            F.expr(_sum_when(w, to_cents_sql("opportunity_cost"))).alias(p + "cost_c"),
            F.expr(f"count(CASE WHEN {w} THEN 1 END)").alias(p + "drops"),
        ]
    y = f"send_date >= DATE'{window_start(anchor, year_days).isoformat()}'"
    aggs += [
        F.expr(_sum_when(y, to_cents_sql("revenue"))).alias("y_rev_c"),
        F.expr(_sum_when(y, "delivered")).alias("y_delivered"),
        F.expr(_sum_when(y, "clicks")).alias("y_clicks"),
    ]
    return (
        keyed(trailing_window(drops, anchor, max(*windows, year_days)), ["offer_id"])
        .groupBy("offer_id", "creative_id", F.expr(is_dkim_sql("message")).alias("dkim"))
        .agg(*aggs)
    )


SEGMENTS = (("", None), ("dkim_", "dkim"), ("non_dkim_", "NOT dkim"))


def creatives_with_offer_sums(base: DataFrame, days: int) -> DataFrame:
    """Each creative with drops in the window: its sums (``c_*``), its offer's (``o_*``) and the offer's long-window sums (``y_*``).

    The base is rolled up once per creative. The offer's figures are sums over
    those few rows, so nothing reads the facts a second time; they include
    drops without a creative.
    """
    w = f"w{days}_"
    measures = {f"{seg}{m}": _sum_when(cond, w + m) for seg, cond in SEGMENTS for m in ("rev_c", "delivered", "clicks", "drops")}
    measures["cost_c"] = f"sum({w}cost_c)"
    year = ("rev_c", "delivered", "clicks")
    sums = base.groupBy("offer_id", "creative_id").agg(
        *[F.expr(total).alias("c_" + m) for m, total in measures.items()], *[F.sum("y_" + m).alias("y_" + m) for m in year]
    )
    offer = Window.partitionBy("offer_id")
    both = sums.select(
        "offer_id",
        "creative_id",
        *["c_" + m for m in measures],
        *[F.sum("c_" + m).over(offer).alias("o_" + m) for m in measures],
        *[F.sum("y_" + m).over(offer).alias("y_" + m) for m in year],
    )
    renamed = {"rev_c": "revenue", "cost_c": "opportunity_cost"}
    columns: list[Column] = []
    for name in both.columns[2:]:
        cents = next((c for c in renamed if name.endswith(c)), None)
        if cents:
            columns.append(F.expr(cents_to_money_sql(name)).alias(name.removesuffix(cents) + renamed[cents]))
        else:
            columns.append(F.expr(f"coalesce({name}, 0)").alias(name))
    return both.where(F.col("creative_id").isNotNull() & (F.col("c_drops") > 0)).select("offer_id", "creative_id", *columns)
