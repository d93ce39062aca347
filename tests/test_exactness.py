"""Exact feed validation, tie order, and model precision on invented rows."""

import datetime as dt
import json

import pytest
from clicktrail.operators.quality import dedupe_events
from clicktrail.operators.reports import repeat_purchase_rate
from clicktrail.schema import EVENT_SCHEMA

GOOD = {"event_id": "e", "event_timestamp": "2026-11-01T10:00:00", "revenue": 12.5}
AT = dt.datetime(2026, 11, 1, 10)


def event(event_id, user, at, received, category="Books"):
    return event_id, user, at, "purchase", 1, category, "desktop", "direct", None, received


def events(spark, rows):
    columns = "event_id user_id event_timestamp event_type product_id category device traffic_source revenue received_at".split()
    schema = {f.name: f.dataType.simpleString() for f in EVENT_SCHEMA}
    return spark.createDataFrame(rows, ", ".join(f"{c} {schema[c]}" for c in columns)).select(EVENT_SCHEMA.fieldNames())


def test_tied_arrivals_keep_the_earliest_event_time(spark):
    late = AT + dt.timedelta(hours=1)
    kept = dedupe_events(events(spark, [event("a", 1, late, late), event("a", 2, AT, late)])).first()
    assert kept["user_id"] == 2


def test_a_purchase_delivered_twice_is_not_a_repeat(spark):
    found = repeat_purchase_rate(events(spark, [event("a", 1, AT, AT)] * 2 + [event("b", 2, AT, AT), event("c", 2, AT, AT)]))
    assert found.select("buyers", "repeat_buyers").first() == (2, 1)
