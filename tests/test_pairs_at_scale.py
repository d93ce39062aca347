"""Pairs, scores and timeouts are worked out without shuffling or grouping rows that outnumber the input."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from clicktrail.operators import affinity as af
from clicktrail.operators import sessions as ss
from clicktrail.plans.folder import events_at, feed_at
from clicktrail.schema import EVENT_SCHEMA
from clicktrail.streaming import feed_stream as fs
from conftest import sf_dir

START = dt.datetime(2026, 11, 1)


def exchanges(df, *wanted):
    """Shuffle lines of the plan that carry all ``wanted`` columns."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [line for line in plan if "Exchange" in line and all(name in line for name in wanted)]


@pytest.fixture(scope="module")
def events(spark):
    """Made-up views: user u sees products u to 3u, every third under no category."""
    rows = [(f"e{u}-{p}", u, START + dt.timedelta(minutes=p), "product_view", p, None if p % 3 == 0 else f"c{p % 2}",
             "desktop", "direct", None, START) for u in range(1, 15) for p in range(u, 3 * u)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


@pytest.mark.parametrize("size", [1000, 1])
def test_pairs_are_counted_without_a_shuffle_of_pairs(events, size):
    wanted = Counter(pair for u in range(1, 15) for pair in combinations(range(u, 3 * u), 2))
    found = af.product_cooccurrence(af.user_products(events), max_chunk=size)
    assert {(r.product_a, r.product_b): r.co_occurrence_count for r in found.collect()} == wanted
    assert not exchanges(found, "product_id_a", "product_id_b")


def test_lift_and_top_partners_join_and_shuffle_no_pairs(events):
    pairs = af.product_pairs(events, ordered=False)
    assert not exchanges(pairs, "product_a") and "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
    plan = af.top_pairs_per_product(pairs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 2  # one counts the pairs, one keeps the best before the shuffle


def test_timeout_sweep_does_not_group_by_session(events):
    swept = ss.session_timeout_sweep(events, (5, 30))
    assert [r.sessions for r in swept.orderBy("timeout_minutes").collect()] == [14, 14]
    assert "keys=[timeout_minutes" not in swept._jdf.queryExecution().executedPlan().toString()


def test_stream_writes_one_file_for_each_bucket(spark, tmp_path):
    state, data = fs.FeedState(str(tmp_path)), sf_dir("odd")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join the few rows here into one task
    try:
        fs.sessions_batch(spark, feed_at(spark, data), 0, events_at(spark, data), state, buckets=4)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    for name in ("blocks", "sessions"):
        files = [f.parent for f in tmp_path.glob(f"{name}/**/*.parquet")]
        assert files and len(files) == len(set(files))


def test_session_shuffle_leaves_event_ids_behind(events):
    blocks = ss.minute_blocks(events).localCheckpoint()
    plan = ss.sessions_from_blocks(blocks)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Window":
        plan = plan.children().head()
    assert "event_id" not in plan.schema().catalogString() and "traffic_source" in plan.schema().catalogString()
