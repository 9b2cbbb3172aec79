"""Campaign metrics as Spark column expressions.

Every division in the library goes through :func:`ratio`, so that a zero
denominator behaves the same everywhere: a non-zero numerator over zero is
signed infinity, zero over zero is NULL, and NaN (for example inf/inf) never
leaves a metric. All functions return native ``Column`` expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_double() -> Column:
    return F.lit(None).cast("double")


def drop_nan(x: Column | str) -> Column:
    """NaN becomes NULL; every other value passes through."""
    return F.nanvl(_col(x).cast("double"), null_double())


def ratio_sql(num: str, den: str) -> str:
    """SQL text of :func:`ratio` over two SQL expressions."""
    n, d = f"CAST(({num}) AS DOUBLE)", f"CAST(({den}) AS DOUBLE)"
    return (
        f"(CASE WHEN {d} != 0 THEN nanvl({n} / {d}, CAST(NULL AS DOUBLE))"
        f" WHEN {d} = 0 AND {n} > 0 THEN CAST('Infinity' AS DOUBLE)"
        f" WHEN {d} = 0 AND {n} < 0 THEN CAST('-Infinity' AS DOUBLE)"
        f" ELSE CAST(NULL AS DOUBLE) END)"
    )


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` with explicit zero handling.

    ``den != 0`` gives the quotient (NaN from inf/inf becomes NULL);
    ``den == 0`` gives +inf or -inf by the sign of ``num``, or NULL when
    ``num`` is 0. A NULL input gives NULL. Text arguments are SQL
    expressions (usually column names); the whole ratio is then built as a
    single expression.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(ratio_sql(num, den))
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return (
        F.when(d != 0, drop_nan(n / d))
        .when((d == 0) & (n > 0), F.lit(INF))
        .when((d == 0) & (n < 0), F.lit(-INF))
        .otherwise(null_double())
    )


def ecpm_sql(revenue: str, delivered: str) -> str:
    return ratio_sql(f"({revenue}) * 1000", delivered)


def ctr_delivered_sql(clicks: str, delivered: str) -> str:
    return f"({ratio_sql(clicks, delivered)} * 100)"


def ctr_opens_sql(clicks: str, opens: str) -> str:
    return f"({ratio_sql(clicks, opens)} * 100)"


def ecpm(revenue: Column | str, delivered: Column | str) -> Column:
    """Revenue per thousand delivered emails, ``revenue*1000/delivered``."""
    if isinstance(revenue, str) and isinstance(delivered, str):
        return F.expr(ecpm_sql(revenue, delivered))
    return ratio(_col(revenue) * 1000, delivered)


def ctr_delivered(clicks: Column | str, delivered: Column | str) -> Column:
    """Clicks per hundred delivered, ``clicks/delivered*100``."""
    if isinstance(clicks, str) and isinstance(delivered, str):
        return F.expr(ctr_delivered_sql(clicks, delivered))
    return ratio(clicks, delivered) * 100


def ctr_delivered_scaled_first(clicks: Column | str, delivered: Column | str) -> Column:
    """Clicks per hundred delivered written as ``clicks*100/delivered``.

    Numerically this can differ from :func:`ctr_delivered` in the last bit,
    so the long-run offer baseline keeps its own order of operations.
    """
    if isinstance(clicks, str) and isinstance(delivered, str):
        return F.expr(ratio_sql(f"({clicks}) * 100", delivered))
    return ratio(_col(clicks) * 100, delivered)


def ctr_opens(clicks: Column | str, opens: Column | str) -> Column:
    """Clicks per hundred opens, ``clicks/opens*100``."""
    if isinstance(clicks, str) and isinstance(opens, str):
        return F.expr(ctr_opens_sql(clicks, opens))
    return ratio(clicks, opens) * 100


def clicks_per_mille(clicks: Column | str, delivered: Column | str) -> Column:
    """Clicks per thousand delivered, ``clicks*1000/delivered``."""
    if isinstance(clicks, str) and isinstance(delivered, str):
        return F.expr(ratio_sql(f"({clicks}) * 1000", delivered))
    return ratio(_col(clicks) * 1000, delivered)


def metric_gap(a: Column | str, b: Column | str) -> Column:
    """``a - b``; NULL when either side is NULL or the difference is NaN."""
    if isinstance(a, str) and isinstance(b, str):
        return F.expr(f"nanvl(CAST(({a}) - ({b}) AS DOUBLE), CAST(NULL AS DOUBLE))")
    return drop_nan(_col(a) - _col(b))


def to_cents_sql(money: str) -> str:
    return f"CAST(round(({money}) * 100) AS BIGINT)"


def to_cents(money: Column | str) -> Column:
    """Money with at most two decimals as an exact integer number of cents.

    Summing cents as ``bigint`` keeps totals exact and independent of the
    order in which partitions are combined, which a double sum is not; the
    loss thresholds compare those exact totals.
    """
    if isinstance(money, str):
        return F.expr(to_cents_sql(money))
    return F.round(_col(money) * 100).cast("long")


def cents_to_money_sql(cents: str) -> str:
    return f"(CAST(coalesce(({cents}), 0) AS DOUBLE) / 100)"


def cents_to_money(cents: Column | str) -> Column:
    """An exact cent total back to currency units, 0 when there were none."""
    if isinstance(cents, str):
        return F.expr(cents_to_money_sql(cents))
    return F.coalesce(_col(cents), F.lit(0)).cast("double") / 100


def sum_or_zero(x: Column | str) -> Column:
    """Sum skipping NULLs, 0 when every value is NULL or there are none."""
    return F.coalesce(F.sum(x), F.lit(0))
