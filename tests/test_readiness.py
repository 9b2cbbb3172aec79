"""Readiness of upcoming drops, by hand and against a plain loop."""

from __future__ import annotations

from collections import Counter

import pytest

from mailyield import jobs
from mailyield.plans.readiness import REASONS
from mailyield.sources import tables


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_future_drop_lands_in_one_of_two_tables(spark, data_root, tables_dir, folder):
    data_dir = f"{data_root}/{folder}"
    keys = {f"{r.revenue_pub_id.split('.')[0]}_{r.source_code}" for r in tables.data_sources(spark, data_dir).collect() if r.status == "PRIMARY" and r.revenue_pub_id is not None and r.source_code}
    statuses: dict[int, list] = {}
    for row in tables.offer_catalog(spark, data_dir).collect():
        statuses.setdefault(row.offer_id, []).append(row.status)
    planned = [r for r in tables.drop_schedule(spark, data_dir).collect() if str(r.drop_date) >= "2026-07-02"]
    slots = Counter((r.drop_date, r.dataset, r.drop_slot) for r in planned)
    expected = []
    for r in planned:
        known = r.offer_id is not None and r.offer_id in statuses
        found = (
            r.dataset not in keys,
            not known,
            known and set(statuses[r.offer_id]) == {"Canceled"},
            r.offer_id is not None and (r.campaign_id or "").split("-")[0] != str(r.offer_id),
            not r.creative_id,
            None not in (r.dataset, r.drop_slot) and slots[r.drop_date, r.dataset, r.drop_slot] > 1,
        )
        expected.append((*r, *found, not any(found)))
    for _ in range(2):
        got = jobs.schedule_readiness_check(spark, data_dir)
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))
    assert spark.read.parquet(f"{tables_dir}/schedule_check/quarantine").where("ready").count() == 0
    assert all(any(row[-7 + i] for row in expected) for i, _ in enumerate(REASONS))
    no_source = sum(row[-7] for row in expected)
    assert jobs.future_scheduled_drops(spark, data_dir).select("campaign_id").count() >= len(expected) - no_source
