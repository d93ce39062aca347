"""Data quality: what the analytics would drop, miscount or double count.

Repeats are found with aggregations (copies counted per distinct row, first
arrival per event id) rather than by numbering rows inside a window, so a
group of copies holding a large share of the table is combined map-side and
never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import micros_between
from clicktrail.operators.common import replicate_rows
from clicktrail.schema import BASKET_EVENT_TYPES, EVENT_COLUMNS, KNOWN_EVENT_TYPES


def _reasons(*pairs) -> F.Column:
    return F.sort_array(F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]),
        lambda x: x.isNotNull()))


def validate_events(events: DataFrame) -> DataFrame:
    """One row per problem row: event_id, received_at and its reasons, sorted.

    Reasons: ``no_user``, ``no_time``, ``unknown_type`` (NULL or not exactly a
    known type), ``no_product`` (a basket event without product), ``no_revenue``
    (a purchase without revenue) and ``repeat`` (a later delivery of an event
    id, or a second or later identical copy of a row).
    """
    et = F.col("event_type")
    copies = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    first = events.groupBy("event_id").agg(F.min("received_at").alias("_first_arrival"))
    rows = copies.join(first, copies["event_id"].eqNullSafe(first["event_id"])).select(
        copies["*"], "_first_arrival")
    base = _reasons(
        ("no_user", F.col("user_id").isNull()),
        ("no_time", F.col("event_timestamp").isNull()),
        ("unknown_type", et.isNull() | ~et.isin(*KNOWN_EVENT_TYPES)),
        ("no_product", et.isin(*BASKET_EVENT_TYPES) & F.col("product_id").isNull()),
        ("no_revenue", (et == "purchase") & F.col("revenue").isNull()),
    )
    late = F.col("received_at") > F.col("_first_arrival")
    repeated = F.sort_array(F.array_union(base, F.array(F.lit("repeat"))))
    variants = F.array(
        F.struct(repeated.alias("reasons"),
                 F.when(late, F.col("_copies")).otherwise(F.col("_copies") - 1).alias("n")),
        F.struct(base.alias("reasons"), F.when(late, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("n")),
    )
    flagged = (
        rows.select("event_id", "received_at", F.inline(variants))
        .where((F.col("n") > 0) & (F.size("reasons") > 0))
    )
    return replicate_rows(flagged, "n")


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id: the earliest arrival, ties broken by event time, then the row's other values.

    A single ``min`` over a struct (arrival first) per event id: partial on the
    map side, and every output row is an input row.
    """
    ordered = ["event_timestamp", "user_id", "event_type", "product_id", "category", "device", "traffic_source", "revenue"]
    best = events.groupBy("event_id").agg(F.min(F.struct("received_at", *ordered)).alias("_m"))
    return best.select(*[F.col("event_id") if c == "event_id" else F.col(f"_m.{c}").alias(c) for c in EVENT_COLUMNS])


def validate_products(products: DataFrame) -> DataFrame:
    """Products listed more than once, with conflicting values, or missing category or price."""
    per = products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.sort_array(F.collect_set("price")).alias("prices"),
        F.count_if(F.col("category").isNull()).alias("_no_cat"),
        F.count_if(F.col("price").isNull()).alias("_no_price"),
    )
    reasons = _reasons(
        ("repeated", F.col("listings") > 1),
        ("conflict", (F.size("categories") > 1) | (F.size("prices") > 1)),
        ("no_category", F.col("_no_cat") > 0),
        ("no_price", F.col("_no_price") > 0),
    )
    return (
        per.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select("product_id", "listings", "categories", "prices", "reasons")
    )


def late_arrivals(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per arrival day: rows, rows over an hour late, rows ahead of their time, worst lateness."""
    lateness = micros_between(F.col("event_timestamp"), F.col("received_at"))
    timed = events.where(F.col("event_timestamp").isNotNull()).select(
        F.to_date("received_at").alias("arrival_date"), lateness.alias("_late"))
    return timed.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_late") > late_after_seconds * 1000000).alias("late_rows"),
        F.count_if(F.col("_late") < 0).alias("early_rows"),
        F.max(F.floor(F.col("_late") / F.lit(1000000))).cast("bigint").alias("max_lateness_seconds"),
    )
