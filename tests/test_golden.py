"""Hand-computed cases: minute boundaries, ties, NULLs, negative drop-off and the ridge example."""

import datetime as dt
from decimal import Decimal

import pytest

from clicktrail.operators import affinity as af
from clicktrail.operators import sessions as ss
from clicktrail.schema import EVENT_SCHEMA


def ts(h, m, s=0, us=0, day=1):
    return dt.datetime(2024, 1, day, h, m, s, us)


# Made-up events for the test.
GOLDEN = [
    ("e01", 1, ts(10, 0), "page_view", None, None, "desktop", "direct", Decimal("0.00")),
    ("e02", 1, ts(10, 30, 59), "product_view", 1, "Electronics", "mobile", "email", Decimal("0.00")),
    ("e03", 1, ts(11, 1), "purchase", 1, "Electronics", "mobile", "email", Decimal("20.00")),
    ("e04", 2, ts(23, 59, 59, 900000), "page_view", None, None, "mobile", "email", Decimal("0.00")),
    ("e05", 2, ts(0, 0, 0, 100000, day=2), "add_to_cart", 2, "Clothing", "mobile", "email", Decimal("0.00")),
    ("e06", 3, ts(9, 0), "product_view", 1, "Electronics", None, "organic", Decimal("0.00")),
    ("e07", 3, ts(9, 0), "purchase", 2, "Clothing", "desktop", "direct", Decimal("15.50")),
    ("e08", 4, ts(12, 0), "product_view", 1, "Electronics", "desktop", "direct", Decimal("0.00")),
    ("e09", 4, ts(12, 1), "product_view", 1, "Electronics", "desktop", "direct", Decimal("0.00")),
    ("e10", 4, ts(12, 2), "add_to_cart", 2, "Clothing", "desktop", "direct", Decimal("0.00")),
    ("e11", 4, ts(12, 3), "product_view", 3, "Home & Garden", "desktop", "direct", Decimal("0.00")),
    ("e12", 5, ts(13, 0), "error", 3, "Home & Garden", "desktop", "direct", None),
    ("e13", 6, ts(14, 0), "product_view", None, None, "desktop", "direct", Decimal("0.00")),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [r + (ts(23, 0, day=3),) for r in GOLDEN]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_sessions(golden):
    got = {r.session_id: r for r in ss.sessionize(golden).collect()}
    expected = {
        "1-1": (1859, 2, Decimal("0.00"), False, "desktop", "direct"),
        "1-2": (0, 1, Decimal("20.00"), True, "mobile", "email"),
        "2-1": (1, 2, Decimal("0.00"), False, "mobile", "email"),
        "3-1": (0, 2, Decimal("15.50"), True, None, "organic"),
        "4-1": (180, 4, Decimal("0.00"), False, "desktop", "direct"),
        "5-1": (0, 1, None, False, "desktop", "direct"),
        "6-1": (0, 1, Decimal("0.00"), False, "desktop", "direct"),
    }
    assert set(got) == set(expected)
    for sid, (dur, n, rev, conv, dev, src) in expected.items():
        r = got[sid]
        assert (r.duration_seconds, r.total_events, r.session_revenue, r.converted, r.device,
                r.traffic_source) == (dur, n, rev, conv, dev, src), sid


def test_summary(golden):
    s = ss.session_summary(ss.sessionize(golden)).first()
    assert (s.total_sessions, s.converted_sessions, s.avg_duration_sec, s.avg_events_per_session) == \
        (7, 2, 291.4, 1.9)


def test_elapsed_gap_keeps_30_minutes_and_a_second(golden):
    got = {r.session_id for r in ss.sessionize(golden, gap_mode="elapsed").collect()}
    assert "1-2" in got  # 10:30:59 -> 11:01:00 is 30 min 1 s, so it still splits
    rows = [("a", 9, ts(10, 0), "page_view", None, None, None, None, None, ts(11, 0)),
            ("b", 9, ts(10, 30), "page_view", None, None, None, None, None, ts(11, 0)),
            ("c", 9, ts(11, 0, 0, 1), "page_view", None, None, None, None, None, ts(11, 0))]
    df = golden.sparkSession.createDataFrame(rows, EVENT_SCHEMA)
    assert ss.sessionize(df, gap_mode="elapsed").count() == 2
    assert ss.sessionize(df).count() == 1


def test_assign_sessions_flags(golden):
    got = {r.event_id: (r.is_new_session, r.session_id) for r in ss.assign_sessions(golden).collect()}
    assert got["e01"] == (1, "1-1") and got["e02"] == (0, "1-1") and got["e03"] == (1, "1-2")
    assert got["e06"] == (1, "3-1") and got["e07"] == (0, "3-1")


def test_pairs(golden):
    got = {(r.product_a, r.product_b): (r.co_occurrence_count, r.lift)
           for r in af.product_pairs(golden).collect()}
    assert got == {(1, 3): (1, 1.33), (2, 3): (1, 1.33), (1, 2): (2, 0.89)}


def test_timeout_sweep_reports_every_timeout_on_empty_input(spark):
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    rows = sorted(ss.session_timeout_sweep(empty).collect())
    assert [(r.timeout_minutes, r.sessions, r.converted_sessions, r.avg_events_per_session) for r in rows] == \
        [(t, 0, 0, None) for t in (5, 10, 15, 30, 60, 120)]
