"""Tiny made-up campaign tables for hand-computed tests (all ids and names are invented)."""

from __future__ import annotations

import datetime as dt

from mailyield.sources.tables import (
    AFFILIATE_OVERRIDES,
    CONTENT_LIBRARY,
    DATA_SOURCES,
    DROP_RESULTS,
    DROP_SCHEDULE,
    OFFER_CATALOG,
)

DROP_DEFAULTS = dict(
    send_date=dt.date(2026, 6, 30),
    offer_id=1001,
    creative_id="C1",
    publisher="P1",
    affiliate_id="501",
    vertical="V1",
    message="promo",
    revenue=0.0,
    delivered=1000,
    opens=100,
    clicks=10,
    opportunity_cost=0.0,
    reported_at=dt.datetime(2026, 7, 1, 1, 0, 0),
)


def drops(spark, *rows: dict):
    data = [tuple({**DROP_DEFAULTS, **r}[f.name] for f in DROP_RESULTS.fields) for r in rows]
    return spark.createDataFrame(data, DROP_RESULTS)


OFFER_DEFAULTS = dict(
    offer_id=1001,
    offer_name="Offer A",
    rep="rep1",
    payout_type="CPA",
    vertical="V1",
    advertiser="Adv",
    delayed_reporting="No",
    status="Live",
)


def offers(spark, *rows: dict):
    data = [tuple({**OFFER_DEFAULTS, **r}[f.name] for f in OFFER_CATALOG.fields) for r in rows]
    return spark.createDataFrame(data, OFFER_CATALOG)


SCHEDULE_DEFAULTS = dict(
    drop_date=dt.date(2026, 7, 2),
    dataset="501_DS",
    drop_slot="AM",
    send_strategy="Openers",
    campaign_id="1001-1",
    offer_id=1001,
    creative_id="C1",
    content_type="Custom",
)


def schedule(spark, *rows: dict):
    data = [tuple({**SCHEDULE_DEFAULTS, **r}[f.name] for f in DROP_SCHEDULE.fields) for r in rows]
    return spark.createDataFrame(data, DROP_SCHEDULE)


SOURCE_DEFAULTS = dict(
    revenue_pub_id="501.0", source_code="DS", status="PRIMARY", analyst="An", emailer="Em", publisher="P1"
)


def sources(spark, *rows: dict):
    data = [tuple({**SOURCE_DEFAULTS, **r}[f.name] for f in DATA_SOURCES.fields) for r in rows]
    return spark.createDataFrame(data, DATA_SOURCES)


def content(spark, *offer_lists: str | None):
    data = [(f"100000{i}", None, None, lists) for i, lists in enumerate(offer_lists)]
    return spark.createDataFrame(data, CONTENT_LIBRARY)


def overrides(spark, mapping: dict[str, str] | None = None):
    return spark.createDataFrame(list((mapping or {}).items()), AFFILIATE_OVERRIDES)
