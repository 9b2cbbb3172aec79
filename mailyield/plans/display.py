"""Reports as delivered to readers: rounded, formatted text.

The typed reports keep numbers; these plans turn them into the text of the
delivered spreadsheets. Formatting is a projection of native expressions
over the typed report, so it adds no shuffle to the report's plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailyield.functions.display import (
    date_text,
    fixed2,
    money_text,
    no_history_note,
    percent_text,
    round_half_even_2,
)

UNROUNDED_REVENUES = ("creative_revenue", "offer_revenue")


def creative_loss_report_display(report: DataFrame) -> DataFrame:
    """Creative loss report with rounded metrics printed as money and percent text.

    Every double except the two revenues is rounded half-to-even to two
    decimals first; then revenues, cost and eCPM columns become money text
    and CTR columns percent text. NULLs stay NULL.
    """
    cols = []
    for f in report.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            value = c if f.name in UNROUNDED_REVENUES else round_half_even_2(c)
            if f.name in UNROUNDED_REVENUES or f.name == "opportunity_cost" or "ecpm" in f.name:
                c = money_text(value)
            elif "ctr" in f.name:
                c = percent_text(value)
            else:
                c = value
        cols.append(c.alias(f.name))
    return report.select(*cols)


def offer_loss_report_display(report: DataFrame) -> DataFrame:
    """Offer loss report with revenue, eCPM and cost printed as money; CTR stays a number."""
    money = {"revenue", "ecpm", "opportunity_cost"}
    return report.select(
        *[money_text(F.col(n)).alias(n) if n in money else F.col(n) for n in report.columns]
    )


def upcoming_drops_display(
    report: DataFrame, days: int, money: tuple[str, ...], plain: tuple[str, ...]
) -> DataFrame:
    """All-text upcoming drops: money and two-decimal text, ISO dates, gaps filled with a note.

    Every NULL except the rep becomes the no-history note for ``days``.
    """
    note = F.lit(no_history_note(days))
    cols = []
    for f in report.schema.fields:
        c = F.col(f.name)
        if f.name in money:
            text = money_text(c)
        elif f.name in plain:
            text = fixed2(c)
        elif isinstance(f.dataType, T.DateType):
            text = date_text(c)
        else:
            text = c.cast("string")
        cols.append((text if f.name == "rep" else F.coalesce(text, note)).alias(f.name))
    return report.select(*cols)


def creative_upcoming_drops_display(report: DataFrame, days: int = 120) -> DataFrame:
    return upcoming_drops_display(report, days, ("revenue", "creative_ecpm", "opportunity_cost"), ("vertical_ctr",))


def offer_upcoming_drops_display(report: DataFrame, days: int = 30) -> DataFrame:
    return upcoming_drops_display(report, days, ("revenue", "ecpm", "opportunity_cost"), ("ctr",))
