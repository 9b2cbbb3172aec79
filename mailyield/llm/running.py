"""Running totals in one order over tables of any size and skew.

A window over a whole table, or over a group that holds much of it, would send
those rows to one task. Here the rows are first dealt into ranges of the wanted
order. Each range adds up its own rows, the few totals of the ranges before it
are added on top, and so no task ever sees more than one range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyield.llm.storage import stored

_RANGE = "_range"


def _same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[name].eqNullSafe(right[name]) for name in names])


def running(df: DataFrame, group: list[str], order: list[str], sums: dict[str, Column] | None = None, xors: dict[str, Column] | None = None) -> DataFrame:
    """``df`` with, for each row, totals over the earlier rows of its group.

    ``sums`` and ``xors`` name the new BIGINT columns and what they add up or
    combine bit by bit; the row itself is not included, so a group starts at 0.
    NULLs come first in the order and form a group of their own. Rows that tie in
    the order come one after the other in some order; add columns to settle it.
    """
    values = {f"_of_{name}": value for name, value in {**(sums or {}), **(xors or {})}.items()}
    dealt = df.withColumns(values).repartitionByRange(*group, *order).withColumn(_RANGE, F.spark_partition_id())
    ranges = stored(dealt, "ranges")
    keys = [*group, _RANGE]

    def total(name: str) -> Column:
        return (F.sum if name in (sums or {}) else F.bit_xor)(f"_of_{name}")

    names = [*(sums or {}), *(xors or {})]
    by_range = ranges.groupBy(*keys).agg(*[total(name).alias(f"_of_{name}") for name in names])
    earlier = Window.partitionBy(*group).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = by_range.select(*keys, *[F.coalesce(total(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in names])
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranges.select(*df.columns, _RANGE, *[F.coalesce(total(name).over(within), F.lit(0)).alias(f"_in_{name}") for name in names])
    joined = inside.join(before, _same(inside, before, keys))

    def combined(name: str) -> Column:
        first, second = F.col(f"_before_{name}"), F.col(f"_in_{name}")
        return (first + second if name in (sums or {}) else first.bitwiseXOR(second)).cast("bigint").alias(name)

    return joined.select(*[inside[name] for name in df.columns], *[combined(name) for name in names])
