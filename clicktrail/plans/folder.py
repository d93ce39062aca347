"""Every analysis as a function of (spark, data_dir).

``data_dir`` is a folder holding the tables as ``<name>.parquet``
(``web_events``, ``products``, ``event_feed``). Each function reads what it
needs, runs the operators over the whole tables and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import affinity as af
from clicktrail.operators import cleaning
from clicktrail.operators import funnel as fn
from clicktrail.operators import generate as gen
from clicktrail.operators import model as md
from clicktrail.operators import profile as pf
from clicktrail.operators import quality as qa
from clicktrail.operators import reports as rp
from clicktrail.operators import sessions as ss
from clicktrail.plans import jobs
from clicktrail.sources.tables import read_events, read_feed, read_products, shared_dir


def events_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, os.path.join(data_dir, "web_events.parquet"))


def products_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_products(spark, os.path.join(data_dir, "products.parquet"))


def feed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, os.path.join(data_dir, "event_feed.parquet"))


# Sessions

def sessionize(spark, data_dir):
    return ss.sessionize(events_at(spark, data_dir))


def sessionize_elapsed(spark, data_dir):
    return ss.sessionize(events_at(spark, data_dir), gap_mode="elapsed")


def assign_sessions(spark, data_dir):
    return ss.assign_sessions(events_at(spark, data_dir))


def session_first_touch(spark, data_dir):
    return ss.session_first_touch(sessionize(spark, data_dir))


def session_metrics(spark, data_dir):
    return ss.session_metrics(sessionize(spark, data_dir))


def session_summary(spark, data_dir):
    return ss.session_summary(sessionize(spark, data_dir))


def event_gaps(spark, data_dir):
    return ss.event_gaps(events_at(spark, data_dir))


def session_timeout_sweep(spark, data_dir):
    return ss.session_timeout_sweep(events_at(spark, data_dir))


def daily_sessions(spark, data_dir):
    return rp.daily_sessions(sessionize(spark, data_dir))


def first_touch_revenue(spark, data_dir):
    return rp.first_touch_revenue(sessionize(spark, data_dir))


def user_session_stats(spark, data_dir):
    return rp.user_session_stats(sessionize(spark, data_dir))


def user_segments(spark, data_dir):
    return rp.user_segments(sessionize(spark, data_dir))


def session_duration_quantiles(spark, data_dir):
    return rp.session_duration_quantiles(sessionize(spark, data_dir))


def session_funnel(spark, data_dir):
    return fn.session_funnel(sessionize(spark, data_dir))


# Funnel

def funnel_reach(spark, data_dir):
    return fn.funnel_reach(events_at(spark, data_dir))


def funnel_counts(spark, data_dir):
    return fn.funnel_counts(fn.funnel_reach(events_at(spark, data_dir)))


def funnel(spark, data_dir):
    return fn.funnel(events_at(spark, data_dir))


def daily_funnel(spark, data_dir):
    return fn.daily_funnel(events_at(spark, data_dir))


# Profiles

def event_profile(spark, data_dir):
    return pf.event_profile(events_at(spark, data_dir))


def approx_event_profile(spark, data_dir):
    return pf.approx_event_profile(events_at(spark, data_dir))


def approx_daily_active_users(spark, data_dir):
    return pf.approx_daily_active_users(events_at(spark, data_dir))


# Product affinity

def user_products(spark, data_dir):
    return af.user_products(events_at(spark, data_dir))


def product_support(spark, data_dir):
    return af.product_support(af.materialize(af.user_products(events_at(spark, data_dir))))


def product_cooccurrence(spark, data_dir):
    return af.product_cooccurrence(af.materialize(af.user_products(events_at(spark, data_dir))))


def product_pairs(spark, data_dir):
    return af.product_pairs(events_at(spark, data_dir))


def top_pairs_per_product(spark, data_dir):
    return af.top_pairs_per_product(af.product_pairs(events_at(spark, data_dir), ordered=False))


def category_pairs(spark, data_dir):
    return af.category_pairs(events_at(spark, data_dir))


def approx_product_pairs(spark, data_dir):
    return af.approx_product_pairs(events_at(spark, data_dir))


# Data quality

def validate_events(spark, data_dir):
    return qa.validate_events(events_at(spark, data_dir))


def dedupe_events(spark, data_dir):
    return qa.dedupe_events(events_at(spark, data_dir))


def validate_products(spark, data_dir):
    return qa.validate_products(products_at(spark, data_dir))


def late_arrivals(spark, data_dir):
    return qa.late_arrivals(events_at(spark, data_dir))


# Purchase-amount model

def purchase_training_set(spark, data_dir):
    return md.purchase_training_set(events_at(spark, data_dir))


def encode_features(spark, data_dir):
    return md.encode_features(md.purchase_training_set(events_at(spark, data_dir)))


def fit_purchase_model(spark, data_dir):
    train = md.purchase_training_set(events_at(spark, data_dir))
    return md.fit_purchase_model(train).coefficients(spark)


def fit_purchase_model_iterative(spark, data_dir):
    train = md.purchase_training_set(events_at(spark, data_dir))
    return md.fit_purchase_model_iterative(train).coefficients(spark)


def predict_purchase_amount(spark, data_dir):
    train = md.purchase_training_set(events_at(spark, data_dir))
    return md.predict_purchase_amount(md.fit_purchase_model(train), train)


def model_r2(spark, data_dir):
    train = md.purchase_training_set(events_at(spark, data_dir))
    return md.model_r2(md.fit_purchase_model(train), train)


def model_store_roundtrip(spark, data_dir):
    return jobs.model_store_roundtrip(spark, events_at(spark, data_dir), shared_dir(spark, "models"))


def train_purchase_model_job(spark, data_dir):
    return jobs.train_purchase_model_job(spark, os.path.join(data_dir, "web_events.parquet"),
                                         shared_dir(spark, "models"))


# Stand-in tables, sized like the given tables so the work grows with them.

ANCHOR = dt.datetime(2026, 12, 1)
MEAN_BURST_LENGTH = 8.5


def stand_in_sizes(spark, data_dir) -> dict:
    """Catalogue size, burst count and user count matching the given tables."""
    n_products = products_at(spark, data_dir).select(F.count_distinct("product_id")).first()[0]
    ev = events_at(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_distinct("user_id").alias("users")).first()
    return {"n_products": max(10, int(n_products)),
            "n_bursts": max(1, int(round(ev.rows / MEAN_BURST_LENGTH))),
            "users": max(1, int(ev.users))}


def generate_products(spark, data_dir):
    return gen.generate_products(spark, stand_in_sizes(spark, data_dir)["n_products"])


def generate_session_seeds(spark, data_dir):
    sizes = stand_in_sizes(spark, data_dir)
    return gen.generate_session_seeds(spark, ANCHOR, sizes["n_bursts"], sizes["users"])


def expand_session_seeds(spark, data_dir):
    sizes = stand_in_sizes(spark, data_dir)
    seeds = gen.generate_session_seeds(spark, ANCHOR, sizes["n_bursts"], sizes["users"])
    return gen.expand_session_seeds(seeds, sizes["n_products"])


def enrich_events(spark, data_dir):
    sizes = stand_in_sizes(spark, data_dir)
    seeds = gen.generate_session_seeds(spark, ANCHOR, sizes["n_bursts"], sizes["users"])
    return gen.enrich_events(gen.expand_session_seeds(seeds, sizes["n_products"]),
                             products_at(spark, data_dir))


def setup_event_tables(spark, data_dir):
    sizes = stand_in_sizes(spark, data_dir)
    return jobs.setup_event_tables(spark, "clicktrail_stand_in", ANCHOR, sizes["n_products"],
                                   sizes["n_bursts"], sizes["users"])


# Whole jobs and table writes

def sessionize_job(spark, data_dir):
    report = jobs.sessionize_job(spark, os.path.join(data_dir, "web_events.parquet"),
                                 "clicktrail.sessions")
    return report.table


def analytics_job(spark, data_dir):
    report = jobs.analytics_job(spark, os.path.join(data_dir, "web_events.parquet"),
                                "clicktrail.funnel", "clicktrail.product_pairs")
    return report.sizes


def write_table_overwrite(spark, data_dir):
    table, _ = jobs.write_table_overwrite(events_at(spark, data_dir), "clicktrail.web_events_copy")
    return table


def write_table_append(spark, data_dir):
    table, _ = jobs.write_table_append(events_at(spark, data_dir), "clicktrail.web_events_appended")
    return table


# Feed validation

def feed_quarantine(spark, data_dir):
    from clicktrail.sources.feed import feed_quarantine as quarantine
    from clicktrail.sources.feed import parse_feed
    return quarantine(parse_feed(feed_at(spark, data_dir)))


# Further reports

def cart_abandonment(spark, data_dir):
    return rp.cart_abandonment(sessionize(spark, data_dir))


def product_conversion(spark, data_dir):
    return rp.product_conversion(events_at(spark, data_dir))


def repeat_purchase_rate(spark, data_dir):
    return rp.repeat_purchase_rate(events_at(spark, data_dir))


def session_paths(spark, data_dir):
    return rp.session_paths(events_at(spark, data_dir))


def last_touch_revenue(spark, data_dir):
    return rp.last_touch_revenue(events_at(spark, data_dir))


def attribute_conversions_job(spark, data_dir):
    return jobs.attribute_conversions_job(spark, os.path.join(data_dir, "web_events.parquet"), "clicktrail.attributed_conversions")


def select_purchase_model_job(spark, data_dir):
    return jobs.select_purchase_model_job(spark, os.path.join(data_dir, "web_events.parquet"),
                                          os.path.join(data_dir, "products.parquet"), shared_dir(spark, "models"))


# Jobs on cleaned events

def clean_events_job(spark, data_dir):
    return jobs.clean_events_job(spark, os.path.join(data_dir, "web_events.parquet"), os.path.join(data_dir, "products.parquet"),
                                 "clicktrail.clean_events", "clicktrail.quarantined_events")


def cohort_retention(spark, data_dir):
    return rp.cohort_retention(cleaning.clean_events(events_at(spark, data_dir), products_at(spark, data_dir)))


def recommend_products_job(spark, data_dir):
    return jobs.recommend_products_job(spark, os.path.join(data_dir, "web_events.parquet"),
                                       os.path.join(data_dir, "products.parquet"), "clicktrail.recommendations")


def purchase_propensity_job(spark, data_dir):
    return jobs.purchase_propensity_job(spark, os.path.join(data_dir, "web_events.parquet"), os.path.join(data_dir, "products.parquet"),
                                        shared_dir(spark, "models"), "clicktrail.purchase_propensity", dt.datetime(2026, 12, 1))


def forecast_demand_job(spark, data_dir):
    return jobs.forecast_demand_job(spark, os.path.join(data_dir, "web_events.parquet"), os.path.join(data_dir, "products.parquet"),
                                    "clicktrail.demand_forecasts", dt.date(2026, 12, 1))
