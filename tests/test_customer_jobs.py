"""Cleaning, retention, recommendations and purchase propensity: laws and plain computations."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.operators import cleaning, demand, propensity, reports
from clicktrail.operators.sql import reference_sql
from clicktrail.plans import jobs
from clicktrail.plans.folder import events_at, products_at
from clicktrail.schema import EVENT_SCHEMA
from clicktrail.sources.tables import shared_dir
from conftest import duck, rows_of_spark, sf_dir

AS_OF = dt.datetime(2026, 12, 1)


def events_of(spark, rows):
    """Events from (user, time, type, product); the other columns are made up."""
    full = [(f"e{i}", user, time, kind, product, None, "desktop", "direct", None, AS_OF) for i, (user, time, kind, product) in enumerate(rows)]
    return spark.createDataFrame(full, EVENT_SCHEMA)


@pytest.fixture(scope="module")
def clean(spark):
    data = sf_dir("odd")
    return cleaning.clean_events(events_at(spark, data), products_at(spark, data)).checkpoint()


def test_cleaning_loses_no_event_and_settles(spark, clean):
    data = sf_dir("odd")
    checked = cleaning.check_events(events_at(spark, data), products_at(spark, data))
    assert checked.count() == events_at(spark, data).select("event_id").distinct().count()
    assert checked.where("reason is not null").count() > 0
    assert rows_of_spark(cleaning.clean_events(clean, products_at(spark, data))) == rows_of_spark(clean)
    shouted = clean.withColumn("event_type", F.concat(F.lit(" \t"), F.upper("event_type"), F.lit("\n ")))
    assert rows_of_spark(cleaning.clean_events(shouted, products_at(spark, data))) == rows_of_spark(clean)


def test_everyone_is_retained_in_the_first_week(clean):
    first = reports.cohort_retention(clean).where("week_number = 0")
    assert first.where("retention <> 1").isEmpty()
    cohorts, users = first.agg(F.count_distinct("cohort_week"), F.sum("cohort_users")).first()
    assert cohorts == reports.cohort_retention(clean).select("cohort_week").distinct().count()
    assert users == clean.select(F.count_distinct("user_id")).first()[0]


def plain_optimum(x, y, alpha):
    """Newton steps on rows in memory."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = alpha * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= 0.7 * np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ weights)
    return weights


def test_propensity_reaches_the_optimum_and_keeps_versions(spark):
    data = sf_dir("sf0.01")
    sources = [f"{data}/web_events.parquet", f"{data}/products.parquet", shared_dir(spark, "models"), "customer_tests.propensity"]
    found = {r.user_id: r.purchase_probability for r in jobs.purchase_propensity_job(spark, *sources, AS_OF).collect()}
    con = duck(data)
    con.execute(f"CREATE TABLE clean AS {reference_sql('clean_events_job')}")

    def features(at):
        counts = ", ".join(f"ln(1 + count(*) FILTER (event_type = '{s}'))" for s in ("page_view", "product_view", "add_to_cart", "purchase"))
        rows = con.execute(f"SELECT user_id, epoch_us(TIMESTAMP '{at}') - epoch_us(max(event_timestamp)), {counts} FROM clean "
                           f"WHERE user_id IS NOT NULL AND event_timestamp < '{at}' GROUP BY user_id").fetchall()
        return [r[0] for r in rows], np.array([[r[1] / 86_400e6, *r[2:]] for r in rows])

    users, x = features(AS_OF - dt.timedelta(days=7))
    buyers = {u for u, in con.execute("SELECT user_id FROM clean WHERE event_type = 'purchase' AND event_timestamp >= '2026-11-24' "
                                      "AND event_timestamp < '2026-12-01'").fetchall()}
    weights = plain_optimum(x, np.array([u in buyers for u in users], dtype=float), 1.0)
    users, x = features(AS_OF)
    wanted = dict(zip(users, 1 / (1 + np.exp(-weights[0] - x @ weights[1:]))))
    assert found == pytest.approx(wanted, rel=1e-5)
    with pytest.raises(FileExistsError):
        jobs.purchase_propensity_job(spark, *sources, AS_OF)


def test_propensity_needs_buyers_and_others(spark):
    early, late = AS_OF - dt.timedelta(days=10), AS_OF - dt.timedelta(days=1)
    only_buyers = events_of(spark, [(1, early, "page_view", None), (1, late, "purchase", 1)])
    with pytest.raises(ValueError):
        propensity.fit_propensity(propensity.propensity_training_set(only_buyers, AS_OF))
    with pytest.raises(ValueError):
        propensity.fit_propensity(propensity.propensity_training_set(only_buyers.limit(0), AS_OF))


def test_forecasts_equal_a_plain_computation(spark, clean):
    rows = clean.where("event_type = 'purchase' and product_id is not null").select("product_id", "event_timestamp").collect()
    start = AS_OF - dt.timedelta(days=28)
    counts, weekdays = defaultdict(lambda: [0] * 28), [0] * 7
    for product, time in rows:
        if start <= time < AS_OF:
            counts[product][(time - start).days] += 1
            weekdays[(time - start).days % 7] += 1
    factors = [7 * n / sum(weekdays) for n in weekdays]
    wanted = {}
    for product, days in counts.items():
        x = [n and n / factors[d % 7] for d, n in enumerate(days)]
        tried = []
        for weight in (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9):
            level, error = x[0], 0
            for value in x[1:]:
                error += (value - level) ** 2
                level = weight * value + (1 - weight) * level
            tried.append((round(error, 9), weight, level))
        for d in range(7):
            wanted[product, (AS_OF + dt.timedelta(days=d)).date()] = min(tried)[2] * factors[d]
    found = {(r.product_id, r.forecast_date): r.expected_purchases for r in demand.forecast_demand(clean, AS_OF.date()).collect()}
    assert found == pytest.approx(wanted) and len(wanted) > 100
    assert demand.forecast_demand(clean.limit(0), AS_OF.date()).isEmpty()
    repeated = clean.unionByName(clean.withColumn("event_id", F.concat("event_id", F.lit("-again"))))
    doubled = {(r.product_id, r.forecast_date): r.expected_purchases for r in demand.forecast_demand(repeated, AS_OF.date()).collect()}
    assert doubled == pytest.approx({key: 2 * value for key, value in found.items()})
