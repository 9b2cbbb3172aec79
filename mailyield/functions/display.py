"""Presentation of report values as text for readers.

Typed report tables keep numbers; these expressions turn them into the text a
reader sees. ``format_number`` rounds the exact binary value half-to-even and
groups thousands with commas, which is what readers of the spreadsheet
reports expect; it prints infinity as a symbol, so infinities are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even_2(x: Column | str) -> Column:
    """Round to two decimals as ``rint(x*100)/100``; ties go to even on the scaled value."""
    return F.rint(_col(x) * 100) / 100


def fixed2(x: Column | str) -> Column:
    """Two-decimal text with comma thousands separators; ``inf`` and ``-inf`` spelled out."""
    c = _col(x).cast("double")
    return (
        F.when(c == F.lit(INF), F.lit("inf"))
        .when(c == F.lit(-INF), F.lit("-inf"))
        .otherwise(F.format_number(c, 2))
    )


def money_text(x: Column | str) -> Column:
    """Currency text: ``$1,234.50``, ``$-1,234.50``, ``$inf``; NULL stays NULL."""
    return F.concat(F.lit("$"), fixed2(x))


def percent_text(x: Column | str) -> Column:
    """Percent text with no rescaling: ``1.25%``, ``-inf%``; NULL stays NULL."""
    return F.concat(fixed2(x), F.lit("%"))


def date_text(d: Column | str) -> Column:
    """A date as ``YYYY-MM-DD``."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def report_label(d: Column | str) -> Column:
    """Report date label, ``MM-DD-YY`` with zero padding (``06-30-26``)."""
    return F.date_format(_col(d), "MM-dd-yy")


def no_history_note(days: int) -> str:
    """Text that fills gaps in the upcoming-drop reports."""
    return f"No drops in last {days} days."
