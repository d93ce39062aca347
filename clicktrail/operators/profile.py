"""One-row and per-day profiles of an event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TYPE_COUNTS = (("page_views", "page_view"), ("product_views", "product_view"),
                ("add_to_carts", "add_to_cart"), ("purchases", "purchase"))


def _type_counts() -> list[Column]:
    return [F.count_if(F.col("event_type") == F.lit(t)).alias(name) for name, t in _TYPE_COUNTS]


def event_profile(events: DataFrame) -> DataFrame:
    """Rows, distinct users and products, and exact counts of the four funnel event types."""
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("product_id").alias("unique_products"),
        *_type_counts(),
    )


# HyperLogLog sketches with 2^16 buckets: relative standard error about 0.4%.
SKETCH_LG_K = 16


def _approx_distinct(column: str, lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_event_profile(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """As ``event_profile`` with HyperLogLog estimates of the distinct counts.

    One pass with mergeable sketches (compact binary buffers, partial on the
    map side): no Expand of the input and no shuffle of raw values, unlike
    exact distinct counts.
    """
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        _approx_distinct("user_id", lg_k).alias("users_estimate"),
        _approx_distinct("product_id", lg_k).alias("products_estimate"),
        *_type_counts(),
    )


def approx_daily_active_users(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per calendar day: exact event count and a sketch estimate of distinct users."""
    known = events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return known.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        _approx_distinct("user_id", lg_k).alias("users_estimate"),
    )
