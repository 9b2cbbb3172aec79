"""Runnable jobs: each takes a session and the folder holding the campaign tables.

Every job reads the tables it needs from ``<data_dir>/<table>.parquet`` with
their declared schemas and returns a lazy DataFrame (write jobs return one
row per table written). The window anchor, the newest send date, is computed
once per job and passed on as a literal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield import config
from mailyield.functions.display import report_label
from mailyield.functions.metrics import ctr_delivered, ecpm, metric_gap
from mailyield.operators import changepoints, confidence, health, inventory, performance
from mailyield.operators.lookups import primary_dataset_owners as _primary_dataset_owners
from mailyield.operators.windows import latest_send_date
from mailyield.plans import account_ids, audits, content_choice, creative_ids, display, forecast, known_history, loss_reports, offer_picks, readiness, report_sets, upcoming
from mailyield.plans.loss_reports import LONG_DAYS, LONG_MAX_COST, SHORT_DAYS, SHORT_MAX_COST
from mailyield.sources import sinks
from mailyield.sources import tables as t

# ---------------------------------------------------------------- loss reports


def _offer_loss(spark: SparkSession, data_dir: str, days: int, max_cost: float) -> DataFrame:
    drops = t.drop_results(spark, data_dir)
    return loss_reports.offer_loss_report(drops, t.offer_catalog(spark, data_dir), latest_send_date(drops), days, max_cost)


def _creative_loss(spark: SparkSession, data_dir: str, days: int, max_cost: float) -> DataFrame:
    drops = t.drop_results(spark, data_dir)
    return loss_reports.creative_loss_report(
        drops,
        t.offer_catalog(spark, data_dir),
        t.content_library(spark, data_dir),
        latest_send_date(drops),
        days,
        max_cost,
    )


def offer_loss_report_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers that lost money over the trailing 14 days."""
    return _offer_loss(spark, data_dir, SHORT_DAYS, SHORT_MAX_COST)


def offer_loss_report_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers that lost money over the trailing 30 days."""
    return _offer_loss(spark, data_dir, LONG_DAYS, LONG_MAX_COST)


def creative_loss_report_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatives that lost money over the trailing 14 days, with their context."""
    return _creative_loss(spark, data_dir, SHORT_DAYS, SHORT_MAX_COST)


def creative_loss_report_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatives that lost money over the trailing 30 days, with their context."""
    return _creative_loss(spark, data_dir, LONG_DAYS, LONG_MAX_COST)


def offer_loss_report_14d_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.offer_loss_report_display(offer_loss_report_14d(spark, data_dir))


def offer_loss_report_30d_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.offer_loss_report_display(offer_loss_report_30d(spark, data_dir))


def creative_loss_report_14d_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.creative_loss_report_display(creative_loss_report_14d(spark, data_dir))


def creative_loss_report_30d_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.creative_loss_report_display(creative_loss_report_30d(spark, data_dir))


def flagged_creative_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct creative ids flagged in either creative loss window."""
    drops, anchor = _anchored(spark, data_dir)
    return loss_reports.flagged_creative_keys(loss_reports.creative_flags(drops, t.offer_catalog(spark, data_dir), anchor))


def offer_loss_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-day offer loss test at each of the last eight weekly anchors, for offers flagged in any."""
    drops, anchor = _anchored(spark, data_dir)
    return loss_reports.offer_loss_trend(drops, t.offer_catalog(spark, data_dir), anchor)


def flagged_offer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct offer ids flagged in either offer loss window."""
    drops, anchor = _anchored(spark, data_dir)
    return loss_reports.flagged_offer_keys(loss_reports.offer_flags(drops, t.offer_catalog(spark, data_dir), anchor))


# ------------------------------------------------------------- upcoming drops


def creative_upcoming_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future drops that still use a flagged creative, with owners, history and rep."""
    drops = t.drop_results(spark, data_dir)
    catalog = t.offer_catalog(spark, data_dir)
    anchor = latest_send_date(drops)
    return upcoming.creative_upcoming_drops(
        drops,
        catalog,
        t.drop_schedule(spark, data_dir),
        t.data_sources(spark, data_dir),
        loss_reports.creative_flags(drops, catalog, anchor).select("creative_id"),
        anchor,
        config.report_as_of(spark),
    )


def offer_upcoming_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future drops of a flagged offer, with owners, history and rep."""
    drops = t.drop_results(spark, data_dir)
    catalog = t.offer_catalog(spark, data_dir)
    anchor = latest_send_date(drops)
    return upcoming.offer_upcoming_drops(
        drops,
        catalog,
        t.drop_schedule(spark, data_dir),
        t.data_sources(spark, data_dir),
        loss_reports.offer_flags(drops, catalog, anchor).select("offer_id"),
        anchor,
        config.report_as_of(spark),
    )


def creative_upcoming_drops_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.creative_upcoming_drops_display(creative_upcoming_drops(spark, data_dir))


def offer_upcoming_drops_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.offer_upcoming_drops_display(offer_upcoming_drops(spark, data_dir))


def scheduled_creative_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future drops paired with every flagged creative id their creative id contains."""
    drops, anchor = _anchored(spark, data_dir)
    flags = loss_reports.creative_flags(drops, t.offer_catalog(spark, data_dir), anchor)
    return upcoming.scheduled_creative_matches(
        t.drop_schedule(spark, data_dir), flags.select("creative_id"), config.report_as_of(spark)
    )


def upcoming_drop_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future drops that use a flagged creative or offer, with the best unflagged content to send instead."""
    drops, anchor = _anchored(spark, data_dir)
    catalog = t.offer_catalog(spark, data_dir)
    return content_choice.upcoming_drop_replacements(
        drops,
        catalog,
        t.drop_schedule(spark, data_dir),
        loss_reports.creative_flags(drops, catalog, anchor),
        loss_reports.offer_flags(drops, catalog, anchor),
        anchor,
        config.report_as_of(spark),
    )


def scheduled_drop_ecpm_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted eCPM of every future drop, and of the last two weeks' drops as a test."""
    drops, anchor = _anchored(spark, data_dir)
    return forecast.scheduled_drop_ecpm_forecast(
        drops, t.offer_catalog(spark, data_dir), t.drop_schedule(spark, data_dir), anchor, config.report_as_of(spark)
    )


def publisher_offer_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five offers each publisher should send next, and a test of the forecast behind them."""
    drops, anchor = _anchored(spark, data_dir)
    catalog = t.offer_catalog(spark, data_dir)
    return offer_picks.publisher_offer_picks(drops, catalog, loss_reports.offer_flags(drops, catalog, anchor), anchor)


def creative_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creative ids typed into the schedule and the content catalogue, mapped to those in the results."""
    return creative_ids.creative_id_crosswalk(
        t.drop_results(spark, data_dir), t.drop_schedule(spark, data_dir), t.content_library(spark, data_dir)
    )


def schedule_readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every future drop; ready ones and the others are stored in tables of their own."""
    checked = readiness.schedule_readiness(
        t.drop_schedule(spark, data_dir), t.offer_catalog(spark, data_dir), t.data_sources(spark, data_dir), config.report_as_of(spark)
    )
    return readiness.store_checked_drops(spark, checked, f"{sinks.tables_root(spark)}/schedule_check")


def drop_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drop with what was known that morning about its publisher and offer."""
    return known_history.drop_history_as_of(t.drop_results(spark, data_dir), t.offer_catalog(spark, data_dir))


def creative_fatigue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each creative's eCPM by week since its first drop."""
    return content_choice.creative_fatigue_curve(t.drop_results(spark, data_dir))


def content_pitch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each content pitch earned over a year against its offers' usual yield."""
    drops, anchor = _anchored(spark, data_dir)
    return content_choice.content_pitch_performance(drops, t.content_library(spark, data_dir), anchor)


def creative_flag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each losing creative stayed flagged over the past year, and its cost after the first day."""
    drops, anchor = _anchored(spark, data_dir)
    return content_choice.creative_flag_episodes(drops, t.offer_catalog(spark, data_dir), anchor, SHORT_DAYS, SHORT_MAX_COST)


def account_revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why an account's monthly revenue moved: the change per offer, split into volume and yield."""
    return health.account_revenue_drivers(
        t.drop_results(spark, data_dir), t.affiliate_overrides(spark, data_dir), config.health_start(spark)
    )


def future_scheduled_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """All future drops with their primary data source's owners."""
    return upcoming.future_scheduled_drops(
        t.drop_schedule(spark, data_dir), t.data_sources(spark, data_dir), config.report_as_of(spark)
    )


def primary_dataset_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary data sources with their dataset key and owners."""
    return _primary_dataset_owners(t.data_sources(spark, data_dir))


def campaign_rep_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheduled campaign's rep through the offer id at the start of its campaign id."""
    return upcoming.campaign_rep_lookup(t.drop_schedule(spark, data_dir), t.offer_catalog(spark, data_dir))


def unmatched_schedule_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled dataset keys with no primary data source."""
    return upcoming.unmatched_schedule_datasets(
        t.drop_schedule(spark, data_dir), t.data_sources(spark, data_dir), config.report_as_of(spark)
    )


def analyst_upcoming_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upcoming drops of flagged creatives and offers per analyst."""
    return upcoming.analyst_upcoming_flag_counts(
        creative_upcoming_drops(spark, data_dir), offer_upcoming_drops(spark, data_dir)
    )


# ----------------------------------------------------------- building blocks


def _anchored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dt.date]:
    drops = t.drop_results(spark, data_dir)
    return drops, latest_send_date(drops)


def report_anchor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report date, its label and the window start dates."""
    anchor_row = t.drop_results(spark, data_dir).agg(F.max("send_date").alias("anchor_date"))
    a = F.col("anchor_date")
    return anchor_row.select(
        a,
        report_label(a).alias("report_label"),
        *[F.date_sub(a, d).alias(f"start_{d}d") for d in (14, 30, 120, 365)],
    )


def vertical_ctr_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.vertical_ctr_benchmark(t.drop_results(spark, data_dir))


def creative_performance_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    drops, anchor = _anchored(spark, data_dir)
    return performance.creative_performance(drops, anchor, SHORT_DAYS)


def offer_performance_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    drops, anchor = _anchored(spark, data_dir)
    return performance.offer_performance(drops, anchor, LONG_DAYS)


def offer_segment_stats_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    drops, anchor = _anchored(spark, data_dir)
    return performance.segment_stats(drops, anchor, LONG_DAYS, ["offer_id"])


def creative_segment_stats_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    drops, anchor = _anchored(spark, data_dir)
    return performance.segment_stats(drops, anchor, SHORT_DAYS, ["offer_id", "creative_id"])


def segment_gap_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an offer's DKIM warm-up drops earn less than its production drops, or the gap could be chance."""
    drops, anchor = _anchored(spark, data_dir)
    return confidence.segment_gap_confidence(drops, anchor, loss_reports.YEAR_DAYS)


def offer_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    drops, anchor = _anchored(spark, data_dir)
    return performance.offer_year_stats(drops, anchor, loss_reports.YEAR_DAYS)


def message_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    drops, anchor = _anchored(spark, data_dir)
    return performance.message_segment_totals(drops, anchor, LONG_DAYS)


def creative_vs_offer_ecpm_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every creative's 14-day eCPM and delivered CTR against its offer's, flagged or not."""
    drops, anchor = _anchored(spark, data_dir)
    base = performance.offer_creative_window_base(drops, anchor, [SHORT_DAYS], SHORT_DAYS)
    joined = performance.creatives_with_offer_sums(base, SHORT_DAYS).select(
        "offer_id",
        "creative_id",
        ecpm("c_revenue", "c_delivered").alias("creative_ecpm"),
        ecpm("o_revenue", "o_delivered").alias("offer_ecpm"),
        ctr_delivered("c_clicks", "c_delivered").alias("creative_ctr"),
        ctr_delivered("o_clicks", "o_delivered").alias("offer_ctr"),
    )
    return joined.select(
        "offer_id",
        "creative_id",
        "creative_ecpm",
        "offer_ecpm",
        metric_gap("creative_ecpm", "offer_ecpm").alias("ecpm_gap"),
        "creative_ctr",
        "offer_ctr",
        metric_gap("creative_ctr", "offer_ctr").alias("ctr_gap"),
    )


def publisher_creative_history(spark: SparkSession, data_dir: str) -> DataFrame:
    drops, anchor = _anchored(spark, data_dir)
    return performance.publisher_creative_history(
        drops, t.offer_catalog(spark, data_dir), anchor, upcoming.CREATIVE_HISTORY_DAYS
    )


def publisher_offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    drops, anchor = _anchored(spark, data_dir)
    return performance.publisher_offer_history(
        drops, t.offer_catalog(spark, data_dir), anchor, upcoming.OFFER_HISTORY_DAYS
    )


def content_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.content_inventory(t.content_library(spark, data_dir))


def content_inventory_per_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.content_inventory_per_offer(t.content_library(spark, data_dir))


def content_offer_list_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.content_offer_list_rejects(t.content_library(spark, data_dir))


def vertical_ecpm_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    drops, anchor = _anchored(spark, data_dir)
    return audits.vertical_ecpm_quantiles_approx(drops, anchor, LONG_DAYS)


# --------------------------------------------------------------------- audits


def drop_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.drop_export_profile(t.drop_results(spark, data_dir))


def drop_row_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.drop_row_ratios(t.drop_results(spark, data_dir))


def shared_affiliate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.shared_affiliate_ids(t.drop_results(spark, data_dir), t.affiliate_overrides(spark, data_dir))


def affiliate_override_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """An own account id for every publisher that reports under the same id as another."""
    return account_ids.affiliate_override_suggestions(t.drop_results(spark, data_dir), t.affiliate_overrides(spark, data_dir))


def offer_lookup_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.offer_lookup_duplicates(t.offer_catalog(spark, data_dir))


def vertical_mismatch_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.vertical_mismatch_drops(t.drop_results(spark, data_dir), t.offer_catalog(spark, data_dir))


def late_reported_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_reported_drops(t.drop_results(spark, data_dir))


# ------------------------------------------------------------ account health


def account_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per account with two-row rolling means."""
    return health.account_monthly_trend(
        t.drop_results(spark, data_dir), t.affiliate_overrides(spark, data_dir), config.health_start(spark)
    )


def account_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent changes, scores and a health label per account-month."""
    return health.account_health(account_monthly_trend(spark, data_dir))


def account_health_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each account's monthly revenue moved to a lastingly new level."""
    return changepoints.account_health_changepoints(account_monthly_trend(spark, data_dir))


def account_latest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.account_latest_health(account_health(spark, data_dir))


def account_health_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.account_health_transitions(account_health(spark, data_dir))


def health_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.health_label_distribution(account_health(spark, data_dir))


def account_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.account_month_gaps(account_monthly_trend(spark, data_dir))


def account_health_by_analyst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest health labels counted per analyst of the accounts' primary data sources."""
    return health.account_health_by_analyst(account_latest_health(spark, data_dir), t.data_sources(spark, data_dir))


def low_health_account_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.low_health_account_owners(
        account_latest_health(spark, data_dir), t.data_sources(spark, data_dir)
    )



# ------------------------------------------------------------------- writes


def creative_report_set_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both creative loss reports and the creative upcoming drops under the newest send date."""
    drops, anchor = _anchored(spark, data_dir)
    rows = report_sets.creative_report_set(
        spark,
        drops,
        t.offer_catalog(spark, data_dir),
        t.content_library(spark, data_dir),
        t.drop_schedule(spark, data_dir),
        t.data_sources(spark, data_dir),
        config.report_as_of(spark),
        sinks.tables_root(spark),
        anchor,
    )
    return report_sets.dated_result(spark, rows)


def offer_report_set_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both offer loss reports and the offer upcoming drops under the newest send date."""
    drops, anchor = _anchored(spark, data_dir)
    rows = report_sets.offer_report_set(
        spark,
        drops,
        t.offer_catalog(spark, data_dir),
        t.drop_schedule(spark, data_dir),
        t.data_sources(spark, data_dir),
        config.report_as_of(spark),
        sinks.tables_root(spark),
        anchor,
    )
    return report_sets.dated_result(spark, rows)


def health_report_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored monthly trend and account health tables."""
    rows = report_sets.health_tables(
        spark,
        t.drop_results(spark, data_dir),
        t.affiliate_overrides(spark, data_dir),
        config.health_start(spark),
        sinks.tables_root(spark),
    )
    return report_sets.table_result(spark, rows)


def content_catalogue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored content catalogue export and return its stored rows."""
    path = sinks.tables_root(spark) + "/content_catalogue"
    sinks.write_table(inventory.content_catalogue_export(t.content_library(spark, data_dir)), path)
    return sinks.read_table(spark, path)


def daily_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save all eight report tables for the newest send date.

    Every write replaces exactly what this run owns (a date partition, or a
    whole undated table), so a run restarted after a stop converges to the
    result of one clean run.
    """
    drops, anchor = _anchored(spark, data_dir)
    catalog = t.offer_catalog(spark, data_dir)
    schedule = t.drop_schedule(spark, data_dir)
    sources = t.data_sources(spark, data_dir)
    as_of = config.report_as_of(spark)
    root = sinks.tables_root(spark)
    dated = report_sets.creative_report_set(
        spark, drops, catalog, t.content_library(spark, data_dir), schedule, sources, as_of, root, anchor
    )
    dated += report_sets.offer_report_set(spark, drops, catalog, schedule, sources, as_of, root, anchor)
    tables = report_sets.health_tables(
        spark, drops, t.affiliate_overrides(spark, data_dir), config.health_start(spark), root
    )
    return report_sets.daily_result(spark, dated, tables)
