"""Conversions credited to traffic sources: a case worked by hand, and walks counted one by one."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from clicktrail.operators.attribution import attribute_conversions
from clicktrail.operators.sessions import sessionize
from clicktrail.plans import jobs
from clicktrail.plans.folder import events_at
from conftest import sf_dir

SESSIONS = "user_id bigint, session_start timestamp_ntz, converted boolean, traffic_source string, session_revenue int"


def sessions_of(spark, journeys):
    """Made-up sessions, one a day, from (user, source, converted, revenue)."""
    rows = [(user, dt.datetime(2026, 1, 1) + dt.timedelta(days=i), converted, source, revenue)
            for i, (user, source, converted, revenue) in enumerate(journeys)]
    return spark.createDataFrame(rows, SESSIONS).repartition(3)


def test_worked_case(spark):
    # Journeys: a b converted; a lost; b converted; none (null source) lost.
    found = attribute_conversions(sessions_of(spark, [
        (1, "a", False, None), (1, "b", True, 30), (1, "a", False, None), (2, "b", True, None), (3, None, False, 5)]))
    # Half of the walks start with a, of which half go on to b; b always converts: P = 1/4 + 1/4.
    # Without a only those that start with b are left.
    assert {r.traffic_source: tuple(r)[1:] for r in found.collect()} == {
        "a": pytest.approx((0.5, 2 / 3, 10)), "b": pytest.approx((1, 4 / 3, 20)), None: (0, 0, 0)}


def test_no_conversion_and_no_session(spark):
    lost = sessions_of(spark, [(1, "a", False, 3), (2, "b", False, None)])
    assert sorted(map(tuple, attribute_conversions(lost).collect())) == [("a", 0, 0, 0), ("b", 0, 0, 0)]
    assert attribute_conversions(lost.limit(0)).count() == 0


def chance_to_convert(steps, removed):
    """By following the spread of all walks, step by step."""
    at, converted = {"start": 1.0}, 0.0
    while sum(at.values()) > 1e-13:
        then = defaultdict(float)
        for place, share in at.items():
            for target, n in steps[place].items():
                then[target] += share * n / steps[place].total()
        converted += then.pop("converted", 0)
        at = {place: share for place, share in then.items() if place not in ("lost", removed)}
    return converted


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_walks_followed_one_by_one(spark, folder):
    users = defaultdict(list)
    for r in sessionize(events_at(spark, sf_dir(folder))).collect():
        users[r.user_id].append(r)
    steps = defaultdict(Counter)
    for visits in users.values():
        place = "start"
        for r in sorted(visits, key=lambda r: r.session_start):
            steps[place][(r.traffic_source,)] += 1
            place = (r.traffic_source,)
            if r.converted:
                steps[place]["converted"] += 1
                place = "start"
        if place != "start":
            steps[place]["lost"] += 1
    everything = [r for visits in users.values() for r in visits]
    found = jobs.attribute_conversions_job(spark, f"{sf_dir(folder)}/web_events.parquet", "attribution_tests.credit").collect()
    assert {r.traffic_source for r in found} == {r.traffic_source for r in everything} and len(found) > 1
    total = chance_to_convert(steps, None)
    for r in found:
        assert r.removal_effect == pytest.approx(1 - chance_to_convert(steps, (r.traffic_source,)) / total, abs=1e-9)
    assert sum(r.conversions for r in found) == pytest.approx(sum(r.converted for r in everything))
    assert sum(r.revenue for r in found) == pytest.approx(float(sum(r.session_revenue or 0 for r in everything if r.converted)))
