"""Plan checks: no Python evaluation, no cartesian or nested-loop joins, filters reach the scan."""

from __future__ import annotations

import pytest

from mailyield import jobs

BATCH_QUERIES = [
    "offer_loss_report_14d",
    "creative_loss_report_30d",
    "creative_upcoming_drops",
    "offer_upcoming_drops",
    "account_health",
    "scheduled_creative_matches",
    "drop_export_profile",
    "vertical_mismatch_drops",
    "creative_loss_report_14d_display",
    "offer_loss_trend",
    "account_health_by_analyst",
    "account_revenue_drivers",
    "content_pitch_performance",
    "creative_fatigue_curve",
    "creative_flag_episodes",
    "upcoming_drop_replacements",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_or_nested_loops(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans a {node}"


@pytest.mark.parametrize("name, scans", [("creative_loss_report_14d", 2), ("creative_vs_offer_ecpm_gap", 1)])
def test_creative_figures_share_one_scan(spark, data_root, name, scans):
    """One scan serves every window figure; the loss report's second one is the all-dates benchmark."""
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert sum("FileScan" in line and "drop_results" in line for line in text.splitlines()) == scans


def test_window_bound_is_pushed_to_scan(spark, data_root):
    text = plan_text(jobs.offer_loss_report_14d(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(send_date), GreaterThanOrEqual(send_date," in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.vertical_ctr_benchmark(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<vertical:string,delivered:bigint,clicks:bigint>" in text
