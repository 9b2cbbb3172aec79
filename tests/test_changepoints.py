"""Change points against all ways to cut short series, and planted ones in long series."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np

from mailyield import jobs
from mailyield.operators.changepoints import account_health_changepoints, best_cuts


def plain_cuts(values: list[float]) -> list[int]:
    n = len(values)
    if n < 6:
        return []
    penalty = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    found = []
    for k in range(n // 3):
        for cuts in combinations(range(3, n - 2), k):
            edges = [0, *cuts, n]
            runs = [values[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, runs)) >= 3:
                found.append((sum(sum((v - sum(run) / len(run)) ** 2 for v in run) for run in runs) + penalty * k, k, list(cuts)))
    least = min(total for total, _, _ in found)
    return min((k, cuts) for total, k, cuts in found if total <= least * (1 + 1e-9) + 1e-12)[1]


def test_short_series_against_all_cuttings():
    dice = random.Random(6)
    for _ in range(400):
        n = dice.randrange(1, 14)
        level, values = 0, []
        while len(values) < n:
            level = dice.choice([0, 5, 40, 100])
            values += [level + dice.choice([0, 0, 1, 3]) for _ in range(dice.randrange(1, 6))]
        values = [float(v) for v in values[:n]]
        assert best_cuts(np.array(values)) == plain_cuts(values), values
        assert best_cuts(np.array(values) * 64) == best_cuts(np.array(values))


def test_planted_levels(spark):
    values = [10.0, 11.0, 10.0, 11.0] * 3 + [30.0, 31.0] * 4 + [2.0, 1.0] * 5
    trend = spark.createDataFrame([("a", 2023 + i // 12, i % 12 + 1, v) for i, v in enumerate(values)] + [("b", 2024, 5, 7.0)], "affiliate_id string, year int, month int, revenue double")
    found = account_health_changepoints(trend.repartition(5)).orderBy("affiliate_id", "from_month").collect()
    assert [(r.affiliate_id, str(r.from_month), str(r.to_month), r.months, r.mean_revenue, r.change) for r in found] == [
        ("a", "2023-01-01", "2023-12-01", 12, 10.5, None),
        ("a", "2024-01-01", "2024-08-01", 8, 30.5, 20.0),
        ("a", "2024-09-01", "2025-06-01", 10, 1.5, -29.0),
        ("b", "2024-05-01", "2024-05-01", 1, 7.0, None),
    ]


def test_months_add_up(spark, data_root):
    trend = jobs.account_monthly_trend(spark, f"{data_root}/odd").groupBy("affiliate_id").count().collect()
    runs = jobs.account_health_changepoints(spark, f"{data_root}/odd").groupBy("affiliate_id").sum("months").collect()
    assert dict(map(tuple, runs)) == dict(map(tuple, trend))
