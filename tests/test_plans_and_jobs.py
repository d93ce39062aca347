"""Physical plans stay JVM-side and push filters down; jobs write and refuse what they should."""

import pytest
from pyspark.sql import functions as F
from clicktrail.plans import folder, jobs
from clicktrail.sources.tables import write_table
from conftest import sf_dir

PLAN_QUERIES = ["sessionize", "assign_sessions", "funnel", "product_pairs", "validate_events",
                "dedupe_events", "event_gaps", "session_timeout_sweep", "top_pairs_per_product",
                "feed_quarantine", "enrich_events"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_udf_and_no_cartesian(spark, name):
    plan = plan_of(getattr(folder, name)(spark, sf_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_filters_reach_the_scan(spark):
    plan = plan_of(folder.user_products(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [In(event_type" in plan
    assert "ReadSchema: struct<user_id:bigint,event_type:string,product_id:bigint,category:string>" in plan


def test_sessionize_shuffles_twice(spark):
    plan = plan_of(folder.sessionize(spark, sf_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2


def test_write_table_counts(spark):
    events = folder.events_at(spark, sf_dir("sf0.001"))
    table, count = jobs.write_table_overwrite(events, "clicktrail_test.copy")
    assert count == events.count() == table.count()
    table, counts = jobs.write_table_append(events, "clicktrail_test.appended")
    assert counts[-1] == events.count() and counts[0] < counts[-1]
    with pytest.raises(ValueError):
        write_table(events, "clicktrail_test.copy", "merge")


def test_sessionize_job_reports(spark):
    report = jobs.sessionize_job(spark, sf_dir("sf0.001") + "/web_events.parquet", "clicktrail_test.sessions")
    assert report.session_count == report.table.count()
    assert report.summary["total_sessions"] == report.session_count


def test_write_table_leaves_foreign_folder_alone(spark):
    events = folder.events_at(spark, sf_dir("sf0.001")).limit(10)
    spark.sql("CREATE DATABASE IF NOT EXISTS clicktrail_stale")
    db_location = spark.sql("DESCRIBE DATABASE clicktrail_stale").where("info_name = 'Location'").first()[1]
    stale = db_location.rstrip("/") + "/left_behind"
    events.limit(3).write.mode("errorifexists").parquet(stale)
    assert write_table(events, "clicktrail_stale.left_behind") == 10
    assert spark.read.parquet(stale).count() == 3
    assert write_table(events, "clicktrail_stale.left_behind", "append") == 20


@pytest.mark.parametrize("name", ["sessionize", "event_gaps", "late_arrivals", "daily_funnel"])
def test_results_do_not_depend_on_session_time_zone(spark, name):
    query = getattr(folder, name)
    utc = query(spark, sf_dir("odd")).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = query(spark, sf_dir("odd"))
        assert local.exceptAll(spark.createDataFrame(utc, local.schema)).count() == 0
        assert local.count() == len(utc)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_analytics_job_reads_the_events_once(spark):
    events = folder.events_at(spark, sf_dir("sf0.001"))
    read = spark.sparkContext.accumulator(0)

    def note(event_id):
        read.add(1)
        return True

    events.where(F.udf(note, "boolean")("event_id")).createOrReplaceTempView("counted_events")
    report = jobs.analytics_job(spark, "counted_events", "jobs_tests.funnel", "jobs_tests.pairs")
    assert read.value == report.input_events == events.count()
