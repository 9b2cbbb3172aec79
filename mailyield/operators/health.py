"""Monthly account health.

Drops are summed per account and calendar month, smoothed with a two-row
rolling mean, and each month is scored on the percent change of its rolling
revenue, eCPM and delivered volume. The rolling frame is two *rows*, not two
months: months without drops are not filled, so a frame may span a gap.
Every account's first month is dropped after smoothing and before the
changes are taken, so its second month never has a comparison and scores as
a decline, and an account with a single month has no scored rows.

All windows share one specification, partitioned by account, so after the
monthly aggregation one shuffle serves every window function. A window
partition holds one row per month of one account, so it stays small however
skewed the drops are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyield.functions.keys import pub_id_account, strip_float_suffix
from mailyield.functions.metrics import cents_to_money, ratio, to_cents
from mailyield.functions.scores import delivered_score, ecpm_score, health_label, revenue_score
from mailyield.operators.lookups import primary_sources
from mailyield.operators.windows import since_date


def account_order() -> Window:
    """Months of one account in calendar order; every health window uses this spec."""
    return Window.partitionBy("affiliate_id").orderBy("year", "month")


TREND_MEASURES: tuple[str, ...] = ("revenue", "delivered", "clicks", "opens")


def account_key(drops: DataFrame, overrides: DataFrame) -> DataFrame:
    """Drops with their account key in ``affiliate_id``.

    The key is the exported affiliate id without one trailing ``.0``; a
    publisher listed in the overrides reports under the override's id
    instead. Rows without a key are dropped.
    """
    ov = overrides.select(
        F.col("publisher").alias("override_publisher"), F.col("affiliate_id").alias("override_id")
    )
    joined = drops.join(ov, drops["publisher"] == ov["override_publisher"], "left")
    return joined.withColumn(
        "affiliate_id", F.coalesce(F.col("override_id"), strip_float_suffix(F.col("affiliate_id")))
    ).drop("override_publisher", "override_id").where(F.col("affiliate_id").isNotNull())


def monthly_account_totals(
    drops: DataFrame, overrides: DataFrame, start: dt.date, with_drops: bool = False
) -> DataFrame:
    """Revenue, delivered, clicks and opens per account and calendar month since ``start``."""
    keyed = account_key(since_date(drops, start), overrides)
    aggs = [
        cents_to_money(F.sum(to_cents("revenue"))).alias("revenue"),
        F.coalesce(F.sum("delivered"), F.lit(0)).alias("delivered"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
        F.coalesce(F.sum("opens"), F.lit(0)).alias("opens"),
    ]
    if with_drops:
        aggs.append(F.count(F.lit(1)).alias("drops"))
    return keyed.groupBy(
        "affiliate_id",
        F.year("send_date").cast("int").alias("year"),
        F.month("send_date").cast("int").alias("month"),
    ).agg(*aggs)


def add_rolling_means(totals: DataFrame, rows: int = 2) -> DataFrame:
    """Mean of each measure over this row and the account's ``rows - 1`` previous rows."""
    frame = account_order().rowsBetween(1 - rows, 0)
    return totals.select(
        *totals.columns,
        *[F.avg(F.col(m).cast("double")).over(frame).alias(f"rolling_{m}") for m in TREND_MEASURES],
    )


def account_monthly_trend(drops: DataFrame, overrides: DataFrame, start: dt.date) -> DataFrame:
    """Monthly totals with two-row rolling means, first month included."""
    return add_rolling_means(monthly_account_totals(drops, overrides, start)).select(
        "affiliate_id",
        "year",
        "month",
        *TREND_MEASURES,
        *[f"rolling_{m}" for m in TREND_MEASURES],
    )


def pct_change(value: F.Column) -> F.Column:
    """Percent change of ``value`` carried forward over NULLs, against the previous row.

    ``(v / previous v - 1) * 100`` as written, with the library's ratio rule
    for a zero or NULL previous value.
    """
    return (ratio(value, F.lag(value).over(account_order())) - 1) * 100


def account_health(trend: DataFrame) -> DataFrame:
    """Percent changes, severity scores and a health label per scored account-month."""
    carried = account_order().rowsBetween(Window.unboundedPreceding, 0)
    with_rates = trend.select(
        *trend.columns,
        (ratio("rolling_revenue", "rolling_delivered") * 1000).alias("rolling_ecpm"),
        (ratio("rolling_clicks", "rolling_opens") * 100).alias("rolling_ctr"),
        F.row_number().over(account_order()).alias("month_index"),
    )
    scored_months = with_rates.where(F.col("month_index") > 1).drop("month_index")
    carried_values = scored_months.select(
        *scored_months.columns,
        *[
            F.last(F.col(f"rolling_{m}"), ignorenulls=True).over(carried).alias(f"_carried_{m}")
            for m in ("revenue", "ecpm", "delivered")
        ],
    )
    changes = carried_values.select(
        *scored_months.columns,
        pct_change(F.col("_carried_revenue")).alias("revenue_pct_change"),
        pct_change(F.col("_carried_ecpm")).alias("ecpm_pct_change"),
        pct_change(F.col("_carried_delivered")).alias("delivered_pct_change"),
    )
    scores = changes.select(
        *changes.columns,
        revenue_score(F.col("revenue_pct_change")).alias("revenue_score"),
        ecpm_score(F.col("ecpm_pct_change")).alias("ecpm_score"),
        delivered_score(F.col("delivered_pct_change")).alias("delivered_score"),
    )
    total = F.col("revenue_score") + F.col("ecpm_score") + F.col("delivered_score")
    return scores.select(*scores.columns, total.alias("severity_total")).withColumn(
        "feedback", health_label(F.col("severity_total"))
    )


def account_revenue_drivers(drops: DataFrame, overrides: DataFrame, start: dt.date) -> DataFrame:
    """Change of each offer's revenue between an account's months with drops, split into volume and yield.

    Every monthly sum is used twice: as its own month's value and as the
    previous value of the account's next month. An offer that has drops in only
    one of two months is compared with 0.
    """
    month = (F.year("send_date") * 12 + F.month("send_date") - 1).alias("at")
    sums = account_key(since_date(drops, start), overrides).groupBy("affiliate_id", month, "offer_id").agg(
        F.coalesce(F.sum(to_cents("revenue")), F.lit(0)).alias("cents"), F.coalesce(F.sum("delivered"), F.lit(0)).alias("delivered")
    )
    by_month = Window.partitionBy("affiliate_id").orderBy("at")
    months = sums.select("affiliate_id", "at").distinct().select(
        "affiliate_id", "at", F.lag("at").over(by_month).alias("before"), F.lead("at").over(by_month).alias("after")
    )
    none = F.lit(0).cast("long")
    own = F.struct(
        F.when(F.col("before").isNotNull(), F.col("at")).alias("at"), F.col("cents").alias("cents"), F.col("delivered").alias("delivered"),
        none.alias("previous_cents"), none.alias("previous_delivered"),
    )
    carried = F.struct(
        F.col("after").alias("at"), none.alias("cents"), none.alias("delivered"),
        F.col("cents").alias("previous_cents"), F.col("delivered").alias("previous_delivered"),
    )
    measures = ("cents", "delivered", "previous_cents", "previous_delivered")
    compared = (
        sums.join(months, ["affiliate_id", "at"])
        .select("affiliate_id", "offer_id", F.explode(F.array(own, carried)).alias("value"))
        .select("affiliate_id", "offer_id", "value.*")
        .where(F.col("at").isNotNull())
        .groupBy("affiliate_id", "at", "offer_id")
        .agg(*[F.sum(m).alias(m) for m in measures])
        .withColumn("revenue_change", cents_to_money(F.col("cents") - F.col("previous_cents")))
        .withColumn("previous_revenue", cents_to_money("previous_cents"))
    )
    both = (F.col("delivered") != 0) & (F.col("previous_delivered") != 0)
    volume = (F.col("delivered") - F.col("previous_delivered")) * ratio("previous_revenue", "previous_delivered")
    return compared.withColumn("volume_effect", F.when(both, volume).otherwise(F.col("revenue_change"))).select(
        "affiliate_id",
        F.floor(F.col("at") / 12).cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"),
        "offer_id",
        cents_to_money("cents").alias("revenue"),
        "previous_revenue",
        "delivered",
        "previous_delivered",
        "revenue_change",
        "volume_effect",
        (F.col("revenue_change") - F.col("volume_effect")).alias("yield_effect"),
    )


def account_latest_health(health: DataFrame) -> DataFrame:
    """Each account's latest scored month and how many months were scored."""
    latest = F.max_by(
        F.struct(
            "year",
            "month",
            "revenue_pct_change",
            "revenue_score",
            "ecpm_score",
            "delivered_score",
            "severity_total",
            "feedback",
        ),
        F.col("year") * 12 + F.col("month"),
    )
    return (
        health.groupBy("affiliate_id")
        .agg(latest.alias("latest"), F.count(F.lit(1)).alias("months_scored"))
        .select("affiliate_id", "latest.*", "months_scored")
    )


def account_health_transitions(health: DataFrame) -> DataFrame:
    """Scored months whose label differs from the account's previous scored month."""
    prev = health.select(
        "affiliate_id",
        "year",
        "month",
        "feedback",
        "severity_total",
        F.lag("year").over(account_order()).alias("previous_year"),
        F.lag("month").over(account_order()).alias("previous_month"),
        F.lag("feedback").over(account_order()).alias("previous_feedback"),
        F.lag("severity_total").over(account_order()).alias("previous_severity"),
    )
    return prev.where(
        F.col("previous_year").isNotNull() & ~F.col("feedback").eqNullSafe(F.col("previous_feedback"))
    ).select(
        "affiliate_id",
        "year",
        "month",
        "previous_year",
        "previous_month",
        "previous_feedback",
        "feedback",
        (F.col("severity_total") - F.col("previous_severity")).alias("severity_change"),
    )


def health_label_distribution(health: DataFrame) -> DataFrame:
    """Accounts and mean severity per month and label."""
    return health.groupBy("year", "month", "feedback").agg(
        F.countDistinct("affiliate_id").alias("accounts"),
        F.avg("severity_total").alias("mean_severity"),
    )


def account_month_gaps(trend: DataFrame) -> DataFrame:
    """Account months whose previous month with drops is not the calendar month before."""
    idx = F.col("year") * 12 + F.col("month")
    prev = trend.select(
        "affiliate_id",
        "year",
        "month",
        F.lag("year").over(account_order()).alias("previous_year"),
        F.lag("month").over(account_order()).alias("previous_month"),
        (idx - F.lag(idx).over(account_order())).cast("int").alias("months_since_previous"),
    )
    return prev.where(F.col("months_since_previous") > 1)


def low_health_account_owners(latest: DataFrame, data_sources: DataFrame) -> DataFrame:
    """Accounts whose latest scored month is Low Performing, with their primary sources' owners."""
    low = latest.where(F.col("feedback") == F.lit("Low Performing")).select(
        "affiliate_id", "year", "month", "severity_total"
    )
    owners = primary_sources(data_sources).select(
        pub_id_account("revenue_pub_id").alias("owner_account"),
        "source_code",
        "analyst",
        "emailer",
        "publisher",
    )
    return low.join(owners, low["affiliate_id"] == owners["owner_account"], "left").select(
        "affiliate_id", "year", "month", "severity_total", "source_code", "analyst", "emailer", "publisher"
    )


def account_health_by_analyst(latest: DataFrame, data_sources: DataFrame) -> DataFrame:
    """Latest health labels per analyst of the accounts' primary data sources.

    An account counts once per analyst however many of its primary sources
    that analyst owns; accounts without a primary source fall under a NULL
    analyst. ``accounts`` and ``mean_severity`` describe the accounts whose
    latest scored month has that label.
    """
    owners = (
        primary_sources(data_sources)
        .select(pub_id_account("revenue_pub_id").alias("owner_account"), "analyst")
        .where(F.col("owner_account").isNotNull())
        .distinct()
    )
    joined = latest.join(owners, latest["affiliate_id"] == owners["owner_account"], "left")
    return joined.groupBy("analyst", "feedback").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg("severity_total").alias("mean_severity"),
    )
