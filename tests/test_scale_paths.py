"""The skew-handling paths give exactly the answers of the plain formulations."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktrail.operators import affinity as af
from clicktrail.operators import quality as qa
from clicktrail.operators import sessions as ss
from clicktrail.operators.common import replicate_rows
from clicktrail.plans import folder
from conftest import sf_dir


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_chunked_baskets_match_unchunked(spark):
    interactions = af.user_products(folder.events_at(spark, sf_dir("odd")))
    assert same(af.product_cooccurrence(interactions, max_chunk=3),
                af.product_cooccurrence(interactions))
    events = folder.events_at(spark, sf_dir("odd"))
    assert same(af.category_pairs(events, max_chunk=2), af.category_pairs(events))


def test_salted_top_k_matches_single_window(spark):
    pairs = af.product_pairs(folder.events_at(spark, sf_dir("sf0.001")))
    salted = af.top_pairs_per_product(pairs, k=5, salts=7)
    sides = pairs.select(F.col("product_a").alias("product_id"), F.col("category_a").alias("own"),
                         F.col("product_b").alias("partner_id"), F.col("category_b").alias("partner_category"),
                         "co_occurrence_count", "lift").unionByName(
        pairs.select(F.col("product_b").alias("product_id"), F.col("category_b").alias("own"),
                     F.col("product_a").alias("partner_id"), F.col("category_a").alias("partner_category"),
                     "co_occurrence_count", "lift"))
    w = Window.partitionBy("product_id").orderBy(
        F.col("lift").desc(), F.col("co_occurrence_count").desc(), F.col("partner_id").asc_nulls_first(),
        F.col("partner_category").asc_nulls_first(), F.col("own").asc_nulls_first())
    plain = (sides.withColumn("rank", F.row_number().over(w)).where("rank <= 5")
             .select("product_id", F.col("rank").cast("int"), "partner_id", "partner_category",
                     "co_occurrence_count", "lift"))
    assert same(salted, plain)


def test_sessions_ignore_partitioning(spark):
    events = folder.events_at(spark, sf_dir("odd"))
    assert same(ss.sessionize(events.repartition(1)), ss.sessionize(events.repartition(13, "event_id")))


def test_hot_user_is_split_into_blocks(spark):
    # Made-up crawler: one user with an event every 7 seconds for two days.
    start = dt.datetime(2026, 11, 1)
    rows = [(f"c{i}", 7, start + dt.timedelta(seconds=7 * i), "page_view", None, None, "desktop", "direct",
             None, start) for i in range(0, 2 * 86400 // 7)]
    rows += [("late", 7, start + dt.timedelta(days=3), "purchase", 1, "x", "mobile", "email", None, start)]
    df = spark.createDataFrame(rows, folder.events_at(spark, sf_dir("sf0.001")).schema)
    sessions = ss.sessionize(df).collect()
    assert sorted(r.session_id for r in sessions) == ["7-1", "7-2"]
    assert sum(r.total_events for r in sessions) == len(rows)
    blocks = ss.minute_blocks(df)
    assert blocks.count() == 2 * 1440 + 1


def test_replicate_rows_large_multiplicity(spark):
    df = spark.createDataFrame([("a", 25), ("b", 1), ("c", 0)], "k string, n bigint")
    out = replicate_rows(df, "n", chunk=4)
    assert sorted((r.k, r.c) for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()) == \
        [("a", 25), ("b", 1)]


def test_many_identical_copies_flag_all_but_one(spark):
    base = folder.events_at(spark, sf_dir("sf0.001")).limit(1)
    copies = base.select("*", F.explode(F.array_repeat(F.lit(1), 30000)).alias("_k")).drop("_k")
    report = qa.validate_events(copies).collect()
    assert len(report) >= 29999
    assert sum(1 for r in report if "repeat" in r.reasons) == 29999


def test_assign_sessions_many_copies(spark):
    base = (folder.events_at(spark, sf_dir("sf0.001"))
            .where("user_id is not null and event_timestamp is not null").limit(1))
    copies = base.select("*", F.explode(F.array_repeat(F.lit(1), 20000)).alias("_k")).drop("_k")
    out = ss.assign_sessions(copies).collect()
    assert len(out) == 20000
    assert sum(r.is_new_session for r in out) == 1
    assert sum(1 for r in out if r.prev_event_ts is None) == 1
    assert len({r.session_id for r in out}) == 1


def test_assign_sessions_reads_the_events_once(spark):
    tagged = folder.assign_sessions(spark, sf_dir())
    tagged.collect()
    plan = tagged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
