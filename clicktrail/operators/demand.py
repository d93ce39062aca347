"""Daily demand forecasts per product, by exponential smoothing without weekday effects.

Purchases of a day are divided by the factor of its weekday, seven times that
weekday's share of all purchases. The smoothed level of the last day, times
the factor of the day to come, is the forecast. Each product takes the
smoothing weight, of 0.1 to 0.9, whose one-day forecasts had the smallest
squared error. A product's days are one short array, so that all of this is
column expressions without Python or windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 28
WEIGHTS = tuple(k / 10 for k in range(1, 10))


def _smoothed(days: Column, weight: float) -> Column:
    """Squared ``error`` of the one-day forecasts, ``weight``, and ``level`` after the last day."""
    zero = F.struct(F.lit(0.0).alias("error"), F.get(days, F.lit(0)).alias("level"))
    step = lambda past, x: F.struct(
        (past["error"] + (x - past["level"]) * (x - past["level"])).alias("error"),
        (F.lit(weight) * x + F.lit(1 - weight) * past["level"]).alias("level"))
    return F.reduce(F.slice(days, 2, DAYS - 1), zero, step, lambda last: F.struct(
        last["error"].alias("error"), F.lit(weight).alias("weight"), last["level"].alias("level")))


def forecast_demand(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected purchases of each product on the seven days from ``as_of`` on.

    ``events`` should be cleaned. Purchases of the 28 days before ``as_of``
    count; a product without any is absent. Returns ``product_id``,
    ``forecast_date`` and ``expected_purchases``, not rounded.
    """
    start = F.lit(as_of - dt.timedelta(days=DAYS))
    day = F.date_diff(F.to_date("event_timestamp"), start)
    bought = events.where((F.col("event_type") == "purchase") & F.col("product_id").isNotNull() & (day >= 0) & (day < DAYS))
    daily = bought.groupBy("product_id", day.alias("day")).agg(F.count("*").alias("n"))
    products = daily.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("counts"))
    # Days that are a multiple of seven apart share a weekday; seven counts reach the driver.
    counts = bought.agg(*[F.count_if(day % 7 == w) for w in range(7)]).first()
    factors = F.array(*[F.lit(7 * n / max(sum(counts), 1)) for n in counts])
    counted = products.withColumn("factors", factors)
    days = F.transform(F.sequence(F.lit(0), F.lit(DAYS - 1)), lambda d: F.coalesce(
        F.try_element_at("counts", d) / F.get("factors", d % 7), F.lit(0.0)))
    best = F.array_min(F.array(*[_smoothed(F.col("days"), weight) for weight in WEIGHTS]))
    levels = counted.withColumn("days", days).select("product_id", "factors", best["level"].alias("level"))
    return levels.select("product_id", "level", F.posexplode("factors").alias("ahead", "factor")).select(
        "product_id", F.date_add(F.lit(as_of), F.col("ahead")).alias("forecast_date"), (F.col("level") * F.col("factor")).alias("expected_purchases"))
