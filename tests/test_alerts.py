"""Loss alerts and known history against plain loops over dates and drops, and a stream that is stopped midway."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from mailyield import jobs
from mailyield.operators import alerts as offer_alerts
from mailyield.operators.alerts import offer_flag_events, reported_sums
from mailyield.plans import known_history
from mailyield.plans.loss_reports import MAX_ECPM, SHORT_DAYS, SHORT_MAX_COST
from mailyield.sources import tables
from mailyield.streaming import alerts, ingest


def cents(value) -> int:
    return round((value or 0) * 100)


def ecpm(revenue: float, delivered: int) -> float | None:
    return revenue * 1000 / delivered if delivered else math.copysign(math.inf, revenue) if revenue else None


def plain_events(facts, catalog) -> list[tuple]:
    """The loss test over all drops reported so far, for every report date."""
    active: dict[int, list] = {}
    for row in catalog:
        if row.status != "Canceled":
            active.setdefault(row.offer_id, []).append(row.payout_type)
    losing, events = set(), []
    for day in sorted({row.reported_at.date() for row in facts}):
        known = [row for row in facts if row.reported_at.date() <= day]
        start = max(row.send_date for row in known) - dt.timedelta(days=SHORT_DAYS)
        sums: dict[int, list[int]] = {}
        for row in known:
            if row.offer_id is not None and row.send_date >= start:
                total = sums.setdefault(row.offer_id, [0, 0, 0, 0])
                for i, value in enumerate((cents(row.revenue), row.delivered or 0, cents(row.opportunity_cost), 1)):
                    total[i] += value
        now = set()
        for offer, (revenue, delivered, cost, _) in sums.items():
            rate = ecpm(revenue / 100, delivered)
            if rate is not None and rate < MAX_ECPM and cost / 100 < SHORT_MAX_COST and any(p != "CPM" for p in active.get(offer, [None])):
                now.add(offer)
        for offer in now ^ losing:
            revenue, delivered, cost, n = sums.get(offer, [0, 0, 0, 0])
            events.append((offer, day, "flagged" if offer in now else "cleared", revenue / 100, delivered, cost / 100, n))
        losing = now
    return sorted(events)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def recent(spark, folder):
    """The last months of the drops, so that plain loops finish soon."""
    return tables.drop_results(spark, folder).where(F.col("reported_at") >= F.lit("2026-03-01").cast("timestamp_ntz"))


def test_events_and_a_stream_stopped_midway(spark, folder, tmp_path):
    drops, catalog = recent(spark, folder), tables.offer_catalog(spark, folder)
    expected = plain_events(drops.collect(), catalog.collect())
    assert {event[2] for event in expected} == {"flagged", "cleared"}
    batch = offer_flag_events(reported_sums(drops), catalog, SHORT_DAYS, SHORT_MAX_COST, MAX_ECPM)
    assert sorted(map(tuple, batch.collect())) == expected

    landing, out = str(tmp_path / "landing"), str(tmp_path / "alerts")
    middle = F.lit("2026-05-10 12:00:00").cast("timestamp_ntz")
    for name, part in (("a", F.col("reported_at") < middle), ("b", F.col("reported_at") >= middle)):
        drops.where(part).write.parquet(f"{landing}/slice={name}")
        alerts.start_offer_alerts(ingest.drop_stream(spark, landing), catalog, out, str(tmp_path / "checkpoint")).awaitTermination()
        if name == "a":
            # Only dates that have ended are delivered: the slice ends within May 10.
            assert sorted(map(tuple, alerts.offer_flag_alerts(spark, out).collect())) == [event for event in expected if event[1] < dt.date(2026, 5, 10)]
    for _ in range(2):
        alerts.deliver_alerts(spark, out, catalog, ended=True)
    assert sorted(map(tuple, alerts.offer_flag_alerts(spark, out).collect())) == expected


def test_last_events_are_the_loss_report(spark, folder):
    events = offer_flag_events(reported_sums(tables.drop_results(spark, folder)), tables.offer_catalog(spark, folder), SHORT_DAYS, SHORT_MAX_COST, MAX_ECPM)
    last = events.groupBy("offer_id").agg(F.max_by("event", "alert_date").alias("event")).where("event = 'flagged'")
    assert {row.offer_id for row in last.collect()} == {row.offer_id for row in jobs.offer_loss_report_14d(spark, folder).collect()}


def test_known_history_against_all_pairs_of_drops(spark, folder):
    facts = tables.drop_results(spark, folder).collect()
    by_pair: dict[tuple, list] = {}
    for row in facts:
        by_pair.setdefault((row.publisher, row.offer_id), []).append(row)
    all_events = offer_flag_events(reported_sums(tables.drop_results(spark, folder)), tables.offer_catalog(spark, folder), SHORT_DAYS, SHORT_MAX_COST, MAX_ECPM).orderBy("alert_date").collect()
    by_offer: dict[int, list] = {}
    for event in all_events:
        by_offer.setdefault(event.offer_id, []).append(event)
    expected = []
    for row in facts:
        known = [
            old
            for old in by_pair[row.publisher, row.offer_id]
            if None not in (row.publisher, row.offer_id)
            and 1 <= (row.send_date - old.send_date).days <= 30
            and old.reported_at < dt.datetime.combine(row.send_date, dt.time())
        ]
        revenue, delivered, cost = sum(cents(o.revenue) for o in known) / 100, sum(o.delivered or 0 for o in known), sum(cents(o.opportunity_cost) for o in known) / 100
        events = [event for event in by_offer.get(row.offer_id, []) if event.alert_date < row.send_date]
        own = (row.send_date, row.publisher, row.offer_id, row.creative_id, row.revenue, row.delivered, row.opportunity_cost)
        expected.append((*own, len(known), revenue, delivered, cost, ecpm(revenue, delivered), bool(events) and events[-1].event == "flagged"))
    got = jobs.drop_history_as_of(spark, folder).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert any(row.known_drops for row in got) and any(row.offer_flagged for row in got)


def test_daily_states_are_shared_by_more_tasks_as_drops_grow(spark, folder, monkeypatch):
    drops, catalog = tables.drop_results(spark, folder), tables.offer_catalog(spark, folder)
    for module in (offer_alerts, known_history):
        monkeypatch.setattr(module, "TASK_SUMS", 10)
    events = offer_flag_events(reported_sums(drops), catalog, SHORT_DAYS, SHORT_MAX_COST, MAX_ECPM)
    for states in (known_history._known_sums(drops, 30), events):
        assert states.select(F.spark_partition_id()).distinct().count() > 1
