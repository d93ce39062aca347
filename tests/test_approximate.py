"""Approximate and iterative queries stay within their stated error bounds."""

import pytest
from pyspark.sql import functions as F
from clicktrail.operators import sessions as ss
from clicktrail.plans import folder
from conftest import sf_dir


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_approx_event_profile_within_5_percent(spark, name):
    events = folder.events_at(spark, sf_dir(name))
    exact = folder.event_profile(spark, sf_dir(name)).first()
    approx = folder.approx_event_profile(spark, sf_dir(name)).first()
    assert approx.total_events == exact.total_events
    assert approx.purchases == exact.purchases and approx.page_views == exact.page_views
    assert abs(approx.users_estimate - exact.unique_users) <= 0.05 * exact.unique_users
    assert abs(approx.products_estimate - exact.unique_products) <= 0.05 * exact.unique_products
    assert events.count() == exact.total_events


def test_approx_daily_active_users_within_5_percent(spark):
    events = folder.events_at(spark, sf_dir("sf0.01")).where("user_id is not null and event_timestamp is not null")
    exact = {r.d: (r.n, r.u) for r in events.groupBy(F.to_date("event_timestamp").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u")).collect()}
    got = folder.approx_daily_active_users(spark, sf_dir("sf0.01")).collect()
    assert len(got) == len(exact)
    for r in got:
        n, u = exact[r.event_date]
        assert r.events == n
        assert abs(r.users_estimate - u) <= 0.05 * u


def test_duration_quantiles_rank_within_one_percent(spark):
    sessions = ss.sessionize(folder.events_at(spark, sf_dir("sf0.01")))
    durations = sorted(r.duration_seconds for r in sessions.select("duration_seconds").collect())
    n = len(durations)
    for r in folder.session_duration_quantiles(spark, sf_dir("sf0.01")).collect():
        lo = sum(1 for d in durations if d < r.duration_seconds)
        hi = sum(1 for d in durations if d <= r.duration_seconds)
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.quantile, r.duration_seconds)


def test_duration_quantiles_empty(spark):
    empty = spark.createDataFrame([], "duration_seconds bigint")
    from clicktrail.operators.reports import session_duration_quantiles
    rows = session_duration_quantiles(empty).collect()
    assert [(r.quantile, r.duration_seconds) for r in rows] == [(0.5, None), (0.9, None), (0.99, None)]


def test_approx_product_pairs_full_sample_is_exact(spark):
    events = folder.events_at(spark, sf_dir("sf0.001"))
    from clicktrail.operators import affinity as af
    full = af.approx_product_pairs(events, fraction=1.0)
    exact = af.product_pairs(events)
    a = full.select("product_a", "category_a", "product_b", "category_b",
                    F.col("co_occurrence_estimate").cast("bigint").alias("c"), "lift")
    b = exact.select("product_a", "category_a", "product_b", "category_b",
                     F.col("co_occurrence_count").alias("c"), "lift")
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    sampled = af.approx_product_pairs(events, fraction=0.5)
    assert 0 < sampled.count() <= b.count()
