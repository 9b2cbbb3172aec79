"""Display text checked cell by cell against Python's own formatting of the typed report."""

from __future__ import annotations

import math

import numpy as np

from mailyield import jobs
from mailyield.plans.display import creative_loss_report_display, offer_upcoming_drops_display


def py_fixed(x: float) -> str:
    return ("-inf" if x < 0 else "inf") if math.isinf(x) else format(x, ",.2f")


def py_round(x: float) -> float:
    return x if math.isinf(x) else float(np.rint(x * 100) / 100)


def test_creative_display_matches_python_format(spark, data_root):
    typed = jobs.creative_loss_report_14d(spark, f"{data_root}/sf0.01")
    rows = [(t.asDict(), d.asDict()) for t, d in zip(typed.collect(), creative_loss_report_display(typed).collect())]
    assert rows
    for t, d in rows:
        for name, value in t.items():
            if not isinstance(value, float):
                assert d[name] == value
                continue
            v = value if name in ("creative_revenue", "offer_revenue") else py_round(value)
            if name in ("creative_revenue", "offer_revenue", "opportunity_cost") or "ecpm" in name:
                assert d[name] == "$" + py_fixed(v), name
            elif "ctr" in name:
                assert d[name] == py_fixed(v) + "%", name


def test_upcoming_display_fills_gaps_except_rep(spark, data_root):
    out = offer_upcoming_drops_display(jobs.offer_upcoming_drops(spark, f"{data_root}/sf0.01"))
    assert all(t == "string" for _, t in out.dtypes)
    rows = out.collect()
    note = "No drops in last 30 days."
    assert any(r["revenue"] == note for r in rows)
    for r in rows:
        for name, value in r.asDict().items():
            if name != "rep":
                assert value is not None
