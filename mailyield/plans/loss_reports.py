"""Loss reports: offers and creatives that lost money over a trailing window.

An offer or creative is *flagged* when its payout type is not ``CPM``, its
eCPM over the window is below 1 and its opportunity cost is below the
window's limit (-1000 over 14 days, -2500 over 30). The creative report sets
each flagged creative against its offer's overall, DKIM and production
figures, its one-year baseline, the vertical benchmark and the number of
custom content items for the offer.

Plan shape: aggregate first, join after. The facts are scanned once for the
long window at (offer, creative, DKIM) grain and once for the vertical
benchmark; every other figure rolls up from those small aggregates, and the
lookups join only the few flagged rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyield.functions.metrics import (
    cents_to_money_sql,
    ctr_delivered,
    ctr_delivered_scaled_first,
    ecpm,
    ecpm_sql,
    metric_gap,
)
from mailyield.operators.inventory import content_inventory
from mailyield.operators.lookups import OFFER_ATTRIBUTES, active_offers, attach_offer_attributes
from mailyield.operators.performance import (
    creatives_with_offer_sums,
    flag_underperformers,
    measure_sums,
    offer_creative_window_base,
    offer_window_performance,
    offer_window_sums,
    segment_columns,
    vertical_ctr_benchmark,
)

MAX_ECPM = 1.0
SHORT_DAYS, SHORT_MAX_COST = 14, -1000.0
LONG_DAYS, LONG_MAX_COST = 30, -2500.0
YEAR_DAYS = 365

OFFER_REPORT_COLUMNS: tuple[str, ...] = (
    "offer_id",
    "offer_name",
    "revenue",
    "ecpm",
    "delivered",
    "opportunity_cost",
    "ctr",
    "drops",
    "vertical",
    "rep",
    "payout_type",
    "advertiser",
    "delayed_reporting",
    "status",
)

CREATIVE_REPORT_COLUMNS: tuple[str, ...] = (
    "offer_id",
    "offer_name",
    "creative_id",
    "creative_revenue",
    "offer_revenue",
    "offer_ecpm",
    "creative_ecpm",
    "ecpm_gap",
    "dkim_creative_ecpm",
    "non_dkim_creative_ecpm",
    "dkim_ecpm",
    "non_dkim_ecpm",
    "offer_ctr",
    "creative_ctr",
    "ctr_gap",
    "dkim_creative_ctr",
    "non_dkim_creative_ctr",
    "dkim_ctr",
    "non_dkim_ctr",
    "content_inventory",
    "year_offer_ecpm",
    "year_offer_ctr",
    "vertical_ctr",
    "delivered",
    "opportunity_cost",
    "drops",
    "vertical",
    "rep",
    "payout_type",
    "advertiser",
    "delayed_reporting",
    "status",
)


def offer_loss_report(
    drops: DataFrame,
    catalog: DataFrame,
    anchor: dt.date,
    days: int,
    max_cost: float,
    max_ecpm: float = MAX_ECPM,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Flagged offers with window sums, eCPM, open CTR and every active catalog row.

    ``sums`` may carry precomputed multi-window sums (:func:`offer_window_sums`)
    shared with other windows' reports.
    """
    perf = offer_window_performance(sums if sums is not None else offer_window_sums(drops, anchor, [days]), days)
    # The eCPM and cost tests read only the aggregate, so they run before the lookup join.
    losing = perf.where((F.col("ecpm") < F.lit(max_ecpm)) & (F.col("opportunity_cost") < F.lit(max_cost)))
    rows = attach_offer_attributes(losing, catalog)
    return flag_underperformers(rows, "ecpm", max_ecpm, max_cost).select(*OFFER_REPORT_COLUMNS)


def creative_loss_report(
    drops: DataFrame,
    catalog: DataFrame,
    content: DataFrame,
    anchor: dt.date,
    days: int,
    max_cost: float,
    max_ecpm: float = MAX_ECPM,
    year_days: int = YEAR_DAYS,
    base: DataFrame | None = None,
    benchmark: DataFrame | None = None,
) -> DataFrame:
    """Flagged creatives set against their offer, segments, one-year baseline, benchmark and inventory.

    ``base`` may carry a precomputed :func:`offer_creative_window_base` that
    includes this window, and ``benchmark`` a precomputed vertical benchmark,
    both shared with other windows' reports.
    """
    base = base if base is not None else offer_creative_window_base(drops, anchor, [days], year_days)
    creatives = creatives_with_offer_sums(base, days).withColumn("creative_ecpm", ecpm("c_revenue", "c_delivered"))
    attached = attach_offer_attributes(creatives.withColumnRenamed("c_opportunity_cost", "opportunity_cost"), catalog)
    flagged = flag_underperformers(attached, "creative_ecpm", max_ecpm, max_cost)
    bench = (benchmark if benchmark is not None else vertical_ctr_benchmark(drops)).select("vertical", "vertical_ctr")
    inventory = content_inventory(content)

    creative_cols = flagged.select(
        "offer_id",
        "creative_id",
        F.col("c_revenue").alias("creative_revenue"),
        "creative_ecpm",
        ctr_delivered("c_clicks", "c_delivered").alias("creative_ctr"),
        *[
            c.alias(n)
            for c, n in zip(segment_columns("c_dkim_", "c_dkim_drops"), ("dkim_creative_ecpm", "dkim_creative_ctr"))
        ],
        *[
            c.alias(n)
            for c, n in zip(
                segment_columns("c_non_dkim_", "c_non_dkim_drops"), ("non_dkim_creative_ecpm", "non_dkim_creative_ctr")
            )
        ],
        F.col("c_delivered").alias("delivered"),
        "opportunity_cost",
        F.col("c_drops").alias("drops"),
        F.col("o_revenue").alias("offer_revenue"),
        ecpm("o_revenue", "o_delivered").alias("offer_ecpm"),
        ctr_delivered("o_clicks", "o_delivered").alias("offer_ctr"),
        *[c.alias(n) for c, n in zip(segment_columns("o_dkim_", "o_dkim_drops"), ("dkim_ecpm", "dkim_ctr"))],
        *[c.alias(n) for c, n in zip(segment_columns("o_non_dkim_", "o_non_dkim_drops"), ("non_dkim_ecpm", "non_dkim_ctr"))],
        ecpm("y_revenue", "y_delivered").alias("year_offer_ecpm"),
        ctr_delivered_scaled_first("y_clicks", "y_delivered").alias("year_offer_ctr"),
        *OFFER_ATTRIBUTES,
    )
    joined = creative_cols.join(bench, "vertical", "left").join(inventory, "offer_id", "left")
    return joined.select(
        *[
            metric_gap("creative_ecpm", "offer_ecpm").alias(c)
            if c == "ecpm_gap"
            else metric_gap("creative_ctr", "offer_ctr").alias(c)
            if c == "ctr_gap"
            else F.col(c)
            for c in CREATIVE_REPORT_COLUMNS
        ]
    )


def flagged_creative_keys(flags: DataFrame) -> DataFrame:
    """Distinct flagged creative ids, which windows flag them and under how many offers."""
    return flags.groupBy("creative_id").agg(
        F.bool_or("in_14d").alias("in_14d"),
        F.bool_or("in_30d").alias("in_30d"),
        F.countDistinct("offer_id").alias("offers"),
    )


def flagged_offer_keys(flags: DataFrame) -> DataFrame:
    """Distinct flagged offer ids and which windows flag them."""
    return flags.groupBy("offer_id").agg(F.bool_or("in_14d").alias("in_14d"), F.bool_or("in_30d").alias("in_30d"))


def _window_flag(days: int, max_cost: float, max_ecpm: float, revenue: str, delivered: str, cost: str, drops: str):
    """SQL loss test of one window over already-summed columns (payout tested separately)."""
    return F.expr(
        f"coalesce({drops} > 0 AND {ecpm_sql(revenue, delivered)} < {max_ecpm} AND {cost} < {max_cost}, false)"
    )


def creative_flags(drops: DataFrame, catalog: DataFrame, anchor: dt.date, max_ecpm: float = MAX_ECPM) -> DataFrame:
    """(creative_id, offer_id, in_14d, in_30d) for pairs flagged in either window.

    One pass over 30 days of facts and one rollup carry both windows, so the
    two flags never scan twice; each active catalog row is tested on its own
    payout type, as the reports do.
    """
    base = offer_creative_window_base(drops, anchor, [SHORT_DAYS, LONG_DAYS], LONG_DAYS)
    aggs = []
    for days in (SHORT_DAYS, LONG_DAYS):
        w = f"w{days}_"
        aggs += [
            F.expr(cents_to_money_sql(f"sum({w}rev_c)")).alias(w + "revenue"),
            F.expr(f"coalesce(sum({w}delivered), 0)").alias(w + "delivered"),
            F.expr(cents_to_money_sql(f"sum({w}cost_c)")).alias(w + "cost"),
            F.expr(f"coalesce(sum({w}drops), 0)").alias(w + "drops"),
        ]
    creative = base.where(F.col("creative_id").isNotNull()).groupBy("offer_id", "creative_id").agg(*aggs)
    tested = attach_offer_attributes(creative, catalog, ["payout_type"])
    payout_ok = ~F.col("payout_type").eqNullSafe(F.lit("CPM"))
    flags = tested.select(
        "creative_id",
        "offer_id",
        (payout_ok & _window_flag(SHORT_DAYS, SHORT_MAX_COST, max_ecpm, "w14_revenue", "w14_delivered", "w14_cost", "w14_drops")).alias("in_14d"),
        (payout_ok & _window_flag(LONG_DAYS, LONG_MAX_COST, max_ecpm, "w30_revenue", "w30_delivered", "w30_cost", "w30_drops")).alias("in_30d"),
    )
    return flags.where(F.col("in_14d") | F.col("in_30d"))


def offer_flags(drops: DataFrame, catalog: DataFrame, anchor: dt.date, max_ecpm: float = MAX_ECPM) -> DataFrame:
    """(offer_id, in_14d, in_30d) for offers flagged in either window, from one aggregate."""
    sums = offer_window_sums(drops, anchor, [SHORT_DAYS, LONG_DAYS])
    tested = attach_offer_attributes(sums, catalog, ["payout_type"])
    payout_ok = ~F.col("payout_type").eqNullSafe(F.lit("CPM"))
    flags = tested.select(
        "offer_id",
        (payout_ok & _window_flag(SHORT_DAYS, SHORT_MAX_COST, max_ecpm, "w14_revenue", "w14_delivered", "w14_opportunity_cost", "w14_drops")).alias("in_14d"),
        (payout_ok & _window_flag(LONG_DAYS, LONG_MAX_COST, max_ecpm, "w30_revenue", "w30_delivered", "w30_opportunity_cost", "w30_drops")).alias("in_30d"),
    )
    return flags.where(F.col("in_14d") | F.col("in_30d"))


def offer_loss_trend(
    drops: DataFrame,
    catalog: DataFrame,
    anchor: dt.date,
    weeks: int = 8,
    days: int = SHORT_DAYS,
    max_cost: float = SHORT_MAX_COST,
    max_ecpm: float = MAX_ECPM,
) -> DataFrame:
    """The loss test of every offer at each of the last ``weeks`` weekly anchors.

    Window ``k`` ends ``7*k`` days before the newest send date and spans
    ``days`` days before that, like the loss report. All windows are summed
    in one pass over the facts and unpivoted to one row per (offer, week);
    ``flagged`` applies the report's eCPM and cost limits and holds when the
    offer has no active catalog row or one whose payout is not CPM.
    ``weeks_flagged`` counts the offer's flagged weeks. Offers flagged in no
    week are left out.
    """
    ends = [anchor - dt.timedelta(days=7 * k) for k in range(weeks)]
    rows = drops.where(
        F.col("offer_id").isNotNull()
        & (F.col("send_date") >= F.lit(ends[-1] - dt.timedelta(days=days)))
        & (F.col("send_date") <= F.lit(anchor))
    )
    aggs = []
    for k, end in enumerate(ends):
        cond = f"send_date BETWEEN DATE'{(end - dt.timedelta(days=days)).isoformat()}' AND DATE'{end.isoformat()}'"
        aggs += measure_sums(cond, f"k{k}_")
    sums = rows.groupBy("offer_id").agg(*aggs)
    weekly = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("weeks_back"),
                    F.lit(end).alias("window_end"),
                    F.col(f"k{k}_revenue").alias("revenue"),
                    F.col(f"k{k}_delivered").alias("delivered"),
                    F.col(f"k{k}_opportunity_cost").alias("opportunity_cost"),
                    F.col(f"k{k}_drops").alias("drops"),
                )
                for k, end in enumerate(ends)
            ]
        )
    )
    stacked = sums.select("offer_id", weekly.alias("w")).select("offer_id", "w.*").where(F.col("drops") > 0)
    payout = (
        active_offers(catalog)
        .where(F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(F.bool_or(~F.col("payout_type").eqNullSafe(F.lit("CPM"))).alias("payout_passes"))
    )
    rated = stacked.withColumn("ecpm", ecpm("revenue", "delivered")).join(payout, "offer_id", "left")
    flagged = (
        F.coalesce(F.col("payout_passes"), F.lit(True))
        & F.coalesce(F.col("ecpm") < F.lit(max_ecpm), F.lit(False))
        & (F.col("opportunity_cost") < F.lit(max_cost))
    )
    per_offer = Window.partitionBy("offer_id")
    out = rated.select(
        "offer_id", "weeks_back", "window_end", "revenue", "ecpm", "opportunity_cost", "drops", flagged.alias("flagged")
    ).withColumn("weeks_flagged", F.sum(F.col("flagged").cast("long")).over(per_offer))
    return out.where(F.col("weeks_flagged") > 0)
