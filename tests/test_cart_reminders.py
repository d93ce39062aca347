"""Reminders follow late events: they appear, change and are withdrawn."""

import datetime as dt
import json

from clicktrail.schema import EVENT_SCHEMA, FEED_SCHEMA
from clicktrail.sources.tables import shared_dir
from clicktrail.streaming import feed_stream as fs

START = dt.datetime(2026, 11, 30, 12)


def messages(spark, offset, rows):
    """Feed rows from (event id, minutes after noon, type, product); all made up, for one user."""
    feed = [(offset + i, START + dt.timedelta(days=1), json.dumps({
        "event_id": event, "user_id": 7, "event_type": kind, "product_id": product,
        "event_timestamp": (START + dt.timedelta(minutes=minute)).isoformat()})) for i, (event, minute, kind, product) in enumerate(rows)]
    return spark.createDataFrame(feed, FEED_SCHEMA)


def test_late_events_add_change_and_withdraw_reminders(spark):
    state, none = fs.FeedState(shared_dir(spark, "carts")), spark.createDataFrame([], EVENT_SCHEMA)

    def after(batch_id, rows):
        fs.cart_reminders_batch(spark, messages(spark, 100 * batch_id, rows), batch_id, none, state)
        return {r.session_id: (r.session_end - START, r.products) for r in fs.current_cart_reminders(spark, state).collect()}

    def minutes(n):
        return dt.timedelta(minutes=n)

    assert after(0, [("a", 0, "add_to_cart", 2), ("b", 1, "add_to_cart", 1), ("c", 60, "page_view", None)]) == {"7-1": (minutes(1), [1, 2])}
    assert after(1, [("d", 61, "add_to_cart", 3)]) == {"7-1": (minutes(1), [1, 2]), "7-2": (minutes(61), [3])}
    assert after(2, [("e", 5, "remove_from_cart", 2)]) == {"7-1": (minutes(5), [1]), "7-2": (minutes(61), [3])}
    assert after(3, [("f", 33, "page_view", 9)]) == {"7-1": (minutes(61), [1, 3])}  # joins both visits
    assert after(4, [("g", 70, "purchase", 1), ("h", 71, "remove_from_cart", 3)]) == {}
    assert after(5, [("i", 62, "add_to_cart", 1)]) == {}  # older than the purchase
