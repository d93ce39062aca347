"""Laws the jobs promise: idempotence, partitioning independence, conservation of rows."""

import datetime as dt
from clicktrail.operators import quality as qa
from clicktrail.plans import folder, jobs
from conftest import sf_dir


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedupe_is_idempotent_and_keeps_input_rows(spark):
    events = folder.events_at(spark, sf_dir("odd"))
    once = qa.dedupe_events(events)
    assert same(qa.dedupe_events(once), once)
    assert once.exceptAll(events).count() == 0
    assert once.count() == events.select("event_id").distinct().count()
