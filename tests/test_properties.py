"""Properties of sessions, funnels and pairs on generated event sets."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from clicktrail.operators import sessions as ss
from clicktrail.schema import EVENT_SCHEMA

START = dt.datetime(2026, 11, 1)
TYPES = ["page_view", "product_view", "add_to_cart", "purchase", "error", "Purchase", None]

# Made-up events for the test: random users, times, types (including unknown spellings) and products.
event = st.tuples(
    st.integers(0, 30),                       # event id suffix
    st.one_of(st.none(), st.integers(1, 4)),  # user
    st.one_of(st.none(), st.integers(0, 6 * 3600)),  # seconds after start
    st.sampled_from(TYPES),
    st.one_of(st.none(), st.integers(1, 6)),  # product
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["desktop", "mobile", None]),
    st.sampled_from(["direct", "email", None]),
)


def frame(spark, rows):
    data = [(f"e{i}", u, None if s is None else START + dt.timedelta(seconds=s), t, p, c, d, src,
             Decimal("1.00"), START) for i, u, s, t, p, c, d, src in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, max_size=40))
def test_session_laws(spark, rows):
    df = frame(spark, rows)
    valid = sum(1 for _, u, s, *_ in rows if u is not None and s is not None)
    short = ss.sessionize(df, 5).collect()
    long = ss.sessionize(df, 60).collect()
    assert sum(r.total_events for r in short) == valid
    assert len(long) <= len(short)
    tagged = ss.assign_sessions(df, 5).collect()
    assert len(tagged) == valid
    assert sum(r.is_new_session for r in tagged) == len(short)
