"""Lasting changes of an account's monthly revenue.

The series of an account's months is cut into runs of a steady level. Every cut
must pay for itself: it has to lower the squared distances from the runs' means by
more than a penalty that grows with the account's usual month-to-month movement.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyield.functions.metrics import metric_gap

MIN_MONTHS = 3
#: Totals this close, relative to each other, count as equal.
TIE = 1e-9


def best_cuts(values: np.ndarray) -> list[int]:
    """Where the runs after the first begin, for the cheapest cutting of a series.

    Ties go to fewer cuts, then to the earlier first differing cut.
    """
    n = len(values)
    if n < 2 * MIN_MONTHS or (values == values[0]).all():
        return []
    centred = values - values.mean()
    sums, squares = np.cumsum([0, *centred]), np.cumsum([0, *centred**2])
    starts, ends = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    length = ends - starts
    cost = squares[None, :] - squares[:, None] - (sums[None, :] - sums[:, None]) ** 2 / np.maximum(length, 1)
    cost = np.where(length >= MIN_MONTHS, np.maximum(cost, 0), np.inf)
    penalty = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    # rest[k][i]: least cost of the months from i on with k cuts among them.
    rest = [cost[:, n]]
    while len(rest) < n // MIN_MONTHS:
        rest.append(np.min(cost + rest[-1][None, :], axis=1))
    totals = [found[0] + penalty * cuts for cuts, found in enumerate(rest)]
    limit = min(totals) * (1 + TIE)
    cuts = next(k for k, total in enumerate(totals) if total <= limit)
    spent, at, chosen = penalty * cuts, 0, []
    for left in reversed(range(cuts)):
        following = int(np.flatnonzero(spent + cost[at] + rest[left] <= limit)[0])
        spent, at = spent + cost[at, following], following
        chosen.append(at)
    return chosen


def account_health_changepoints(trend: DataFrame) -> DataFrame:
    """One row per account and run of months of about the same revenue, with the change from the run before.

    ``trend`` holds one row per account and month with drops. An account has a few
    dozen months at most, so its whole series fits one row.
    """

    @F.pandas_udf("array<int>")
    def cuts(revenue: pd.Series) -> pd.Series:
        return revenue.map(lambda values: best_cuts(np.asarray(values, dtype=float)))

    month = F.make_date("year", "month", F.lit(1)).alias("month")
    series = trend.groupBy("affiliate_id").agg(F.array_sort(F.collect_list(F.struct(month, "revenue"))).alias("months"))
    runs = (
        series.withColumn("cuts", cuts(F.transform("months", lambda m: m["revenue"])))
        .withColumn("starts", F.concat(F.array(F.lit(0)), "cuts"))
        .withColumn("ends", F.concat("cuts", F.array(F.size("months"))))
        .select("affiliate_id", "months", F.explode(F.arrays_zip("starts", "ends")).alias("run"))
        .select("affiliate_id", F.slice("months", F.col("run.starts") + 1, F.col("run.ends") - F.col("run.starts")).alias("months"))
    )
    size = F.size("months")
    total = F.aggregate("months", F.lit(0.0), lambda sum_, m: sum_ + m["revenue"])
    means = runs.select(
        "affiliate_id", F.col("months")[0]["month"].alias("from_month"), F.element_at("months", -1)["month"].alias("to_month"), size.alias("months"), (total / size).alias("mean_revenue")
    )
    before = F.lag("mean_revenue").over(Window.partitionBy("affiliate_id").orderBy("from_month"))
    return means.withColumn("change", metric_gap(F.col("mean_revenue"), before))
