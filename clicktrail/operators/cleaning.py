"""One trustworthy events table from the raw one.

Repeated deliveries become one row per event id, event types lose odd case and
outer white space, and a missing category is taken from the catalogue where
that leaves no choice. Rows that no analysis could place are set aside with
the first reason that applies:

``no_time``       the event time is missing
``wrong_clock``   it lies more than 30 days before or after the arrival
``unknown_type``  the cleaned event type is missing or none that the site sends
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import micros_between
from clicktrail.operators.quality import dedupe_events
from clicktrail.schema import EVENT_COLUMNS, KNOWN_EVENT_TYPES

CLOCK_LIMIT_DAYS = 30


def certain_categories(products: DataFrame) -> DataFrame:
    """The category of every product that is listed under exactly one."""
    listed = products.groupBy("product_id").agg(F.min("category").alias("low"), F.max("category").alias("high"))
    return listed.where("low = high").select("product_id", F.col("low").alias("listed_category"))


def check_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned events, one per event id, with the ``reason`` to quarantine them (null for good rows)."""
    rows = dedupe_events(events).withColumn("event_type", F.btrim(F.lower("event_type"), F.lit(" \t\r\n")))
    # Rows that need no category join on a spread of keys that match nothing, so
    # page views, which have no product, do not meet in one task.
    missing = F.col("category").isNull() & F.col("product_id").isNotNull()
    spread = F.when(missing, 0).otherwise(-1 - F.pmod(F.xxhash64("event_id"), F.lit(1_000_000)))
    known = certain_categories(products).withColumn("spread", F.lit(0).cast("bigint"))
    keyed = rows.withColumn("listed_id", F.when(missing, F.col("product_id")).otherwise(0)).withColumn("spread", spread)
    filled = keyed.join(known.withColumnRenamed("product_id", "listed_id"), ["listed_id", "spread"], "left").withColumn(
        "category", F.coalesce("category", "listed_category"))
    drift = F.abs(micros_between(F.col("event_timestamp"), F.col("received_at")))
    kind = F.col("event_type")
    reason = (F.when(F.col("event_timestamp").isNull(), "no_time")
              .when(drift > CLOCK_LIMIT_DAYS * 86_400_000_000, "wrong_clock")
              .when(kind.isNull() | ~kind.isin(*KNOWN_EVENT_TYPES), "unknown_type"))
    return filled.select(*EVENT_COLUMNS, reason.alias("reason"))


def clean_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """The cleaned events without quarantined rows; cleaning them again changes nothing."""
    return check_events(events, products).where("reason is null").select(*EVENT_COLUMNS)
