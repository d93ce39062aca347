"""Reports on sessions, users and products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import micros_between
from clicktrail.operators.affinity import materialize
from clicktrail.schema import SEGMENT

# Estimated fifths lie well within this share of the users around the exact ones.
FIFTH_MARGIN, FIFTH_ACCURACY = 0.001, 10_000


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Per calendar day of session start: sessions, conversions, users, revenue, mean duration."""
    return sessions.groupBy(F.to_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("converted").alias("converted_sessions"),
        F.count_distinct("user_id").alias("users"),
        F.sum("session_revenue").cast("decimal(30,2)").alias("revenue"),
        F.avg("duration_seconds").alias("avg_duration_sec"),
    )


def first_touch_revenue(sessions: DataFrame) -> DataFrame:
    """Sessions, conversions and revenue credited to each session's first-touch segment."""
    return (
        sessions.groupBy(*SEGMENT).agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("converted").alias("converted_sessions"),
            F.sum("session_revenue").cast("decimal(30,2)").alias("revenue"),
        )
        .withColumn("conversion_rate",
                    F.round(F.col("converted_sessions") / F.col("sessions") * 100, 2))
    )


def user_session_stats(sessions: DataFrame) -> DataFrame:
    """Per user: sessions, converting sessions, events, revenue, first start and last end."""
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("converted").alias("converted_sessions"),
        F.sum("total_events").alias("total_events"),
        F.sum("session_revenue").cast("decimal(30,2)").alias("revenue"),
        F.min("session_start").alias("first_session_start"),
        F.max("session_end").alias("last_session_end"),
    )


def _fifth_bounds(measures: DataFrame, users: int) -> dict[tuple[str, int], object]:
    """For each measure and k from 1 to 4, the value that users above the k-th fifth exceed.

    This is the value at position ceil(k * users / 5) in ascending order.
    Estimated quantiles bracket it; only the values within the brackets are
    then put in order, and what lies below them is counted.
    """
    sides = [k / 5 + side for k in range(1, 5) for side in (-FIFTH_MARGIN, FIFTH_MARGIN)]
    brackets = measures.groupBy("measure").agg(
        F.percentile_approx("value", sides, FIFTH_ACCURACY).alias("near")).select("measure", F.inline(F.array(*[
            F.struct(F.lit(k).alias("fifth"), F.lit(-(-k * users // 5)).alias("position"),
                     F.col("near")[2 * k - 2].alias("low"), F.col("near")[2 * k - 1].alias("high"))
            for k in range(1, 5)])))
    counted = (measures.join(F.broadcast(brackets), "measure").where("value <= high")
               .groupBy("measure", "fifth", "position", F.expr("CASE WHEN value >= low THEN value END").alias("value"))
               .agg(F.count(F.lit(1)).alias("users")))
    ordered = Window.partitionBy("measure", "fifth").orderBy(F.asc_nulls_first("value"))
    reached = counted.withColumn("reached", F.sum("users").over(ordered)).where("value IS NOT NULL AND reached >= position")
    return {(r.measure, r.fifth): r.bound
            for r in reached.groupBy("measure", "fifth").agg(F.min("value").alias("bound")).collect()}


def user_segments(sessions: DataFrame) -> DataFrame:
    """Users scored from 1 to 5 by recency, frequency and revenue, for lifecycle targeting.

    A score is 1 + floor(5 * r / n), with n users of whom r have a strictly
    smaller value, so equal values get equal scores. ``segment`` joins the three
    digits. Revenue that is NULL counts as 0. Twelve bounds decide all scores,
    so users are never ranked in one task.
    """
    users = materialize(user_session_stats(sessions).select(
        "user_id", "last_session_end", "sessions",
        F.coalesce("revenue", F.lit(0)).cast("decimal(30,2)").alias("revenue")))
    values = {
        "recency": micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), "last_session_end"),
        "frequency": F.col("sessions"),
        "revenue": F.col("revenue"),
    }
    values = {name: value.cast("decimal(38,2)") for name, value in values.items()}
    measures = users.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in values.items()])))
    bounds = _fifth_bounds(measures, users.count())
    scores = {
        f"{name}_score": sum(((value > F.lit(bounds.get((name, k)))).cast("int") for k in range(1, 5)), F.lit(1))
        for name, value in values.items()}
    return users.withColumns(scores).withColumn("segment", F.concat(*[F.col(s).cast("string") for s in scores]))


def session_duration_quantiles(sessions: DataFrame,
                               quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate duration quantiles (rank error at most 1/accuracy of the sessions).

    ``percentile_approx`` merges per-partition sketches, so no task holds all
    durations. With no sessions each quantile is NULL.
    """
    qs = [float(q) for q in quantiles]
    values = F.percentile_approx("duration_seconds", qs, accuracy)
    empty = F.array(*[F.lit(None).cast("bigint") for _ in qs])
    return sessions.agg(values.alias("values")).select(
        F.inline(F.arrays_zip(
            F.array(*[F.lit(q) for q in qs]).alias("quantile"),
            F.coalesce(F.col("values"), empty).alias("duration_seconds"),
        ))
    ).select(F.col("quantile").cast("double"), F.col("duration_seconds").cast("bigint"))


def cart_abandonment(sessions: DataFrame) -> DataFrame:
    """Per session-start day and first-touch segment: sessions with a cart add, and those without a purchase.

    ``abandonment_rate`` is the abandoned share of cart sessions in percent,
    rounded half up to two decimals.
    """
    carts = sessions.where(F.col("add_to_carts") > 0)
    return (
        carts.groupBy(F.to_date("session_start").alias("session_date"), *SEGMENT).agg(
            F.count(F.lit(1)).alias("cart_sessions"),
            F.count_if(~F.col("converted")).alias("abandoned_sessions"),
        )
        .withColumn("abandonment_rate",
                    F.round(F.col("abandoned_sessions") / F.col("cart_sessions") * 100, 2))
    )


def product_conversion(events: DataFrame) -> DataFrame:
    """Per product: distinct users who viewed, added to cart and bought it, and view-to-purchase rate.

    Only exact event types with a known user and product count. The rate is
    buyers over viewers in percent (NULL without viewers), rounded half up.
    """
    acted = events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                         & F.col("event_type").isin("product_view", "add_to_cart", "purchase"))
    per_user = acted.groupBy("product_id", "user_id").agg(
        F.max((F.col("event_type") == "product_view").cast("int")).alias("viewed"),
        F.max((F.col("event_type") == "add_to_cart").cast("int")).alias("carted"),
        F.max((F.col("event_type") == "purchase").cast("int")).alias("bought"),
    )
    return (
        per_user.groupBy("product_id").agg(
            F.sum("viewed").alias("viewers"),
            F.sum("carted").alias("cart_users"),
            F.sum("bought").alias("buyers"),
        )
        .withColumn("view_to_purchase_pct",
                    F.round(F.try_divide(F.col("buyers"), F.col("viewers")) * 100, 2))
    )


def repeat_purchase_rate(events: DataFrame, within_days: int = 30) -> DataFrame:
    """Share of buyers who buy again within ``within_days`` of their first purchase.

    A user's first purchase is the earliest exact 'purchase' row (by time,
    then event id); a repeat is a purchase with another event id at most
    ``within_days`` days later, so one delivered twice counts once. Grouped by the first purchase's category
    (NULL its own group). The per-user first purchase is a partial
    aggregation; the second pass joins it back on the user, which adaptive
    execution splits when one user holds many purchases.
    """
    buys = events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull()
                        & F.col("event_timestamp").isNotNull())
    first = buys.groupBy("user_id").agg(
        F.min(F.struct("event_timestamp", "event_id", "category")).alias("_first"))
    window_end = F.col("_first.event_timestamp") + F.expr(f"INTERVAL '{int(within_days)}' DAY")
    later = (
        buys.select("user_id", "event_id", "event_timestamp").join(first, "user_id")
        .groupBy("user_id", F.col("_first.category").alias("category")).agg(
            (F.count_distinct(F.when((F.col("event_timestamp") >= F.col("_first.event_timestamp"))
                                     & (F.col("event_timestamp") <= window_end), F.col("event_id"))) > 1)
            .alias("repeated"))
    )
    return later.groupBy("category").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if("repeated").alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.round(F.col("repeat_buyers") / F.col("buyers") * 100, 2))


def session_paths(events, inactivity_minutes: int = 30):
    """How sessions move through the funnel: the order in which each session first reached its steps.

    A session's path lists the funnel steps it reached, each once, ordered by
    the first row of that step (time, then event id), joined with '>'; a
    session that reached none has the empty path. One row per path: sessions,
    converted sessions and the path's share of all sessions in percent.
    Only the first occurrence of each step is kept per (user, minute) block
    and then per session, so no session's rows are ever collected.
    """
    from clicktrail.operators.sessions import number_blocks, sessionable
    from clicktrail.functions.time import minute_tick
    from clicktrail.schema import STEPS

    def first_of(step: str):
        hit = F.col("event_type") == F.lit(step)
        return F.min(F.when(hit, F.struct("event_timestamp", "event_id"))).alias(step)

    blocks = sessionable(events).groupBy("user_id", minute_tick("event_timestamp").alias("block")).agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        *[first_of(s) for s in STEPS],
    )
    sessions = number_blocks(blocks, inactivity_minutes).groupBy("user_id", "k").agg(
        *[F.min(s).alias(s) for s in STEPS])
    reached = F.filter(
        F.array(*[F.struct(F.col(s).alias("at"), F.lit(s).alias("step")) for s in STEPS]),
        lambda x: x["at"].isNotNull())
    paths = sessions.select(
        F.array_join(F.transform(F.array_sort(reached), lambda x: x["step"]), ">").alias("path"),
        F.col("purchase").isNotNull().alias("converted"),
    )
    everything = Window.partitionBy(F.lit(1))  # over the grouped paths, at most 65
    return paths.groupBy("path").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("converted").alias("converted_sessions"),
    ).withColumn("share_pct", F.round(F.col("sessions") / F.sum("sessions").over(everything) * 100, 2))


def last_touch_revenue(events, inactivity_minutes: int = 30):
    """Last-touch attribution: sessions, conversions and revenue by the segment of each session's last row.

    The last row is the greatest by (time, event id, device, source), NULL
    smallest. Like the first touch it is kept per (user, minute) block and
    then per session, never by sorting a session's rows.
    """
    from clicktrail.functions.time import minute_tick
    from clicktrail.operators.sessions import number_blocks, sessionable

    blocks = sessionable(events).groupBy("user_id", minute_tick("event_timestamp").alias("block")).agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.max(F.struct("event_timestamp", "event_id", "device", "traffic_source")).alias("last_touch"),
    )
    sessions = number_blocks(blocks, inactivity_minutes).groupBy("user_id", "k").agg(
        (F.sum("purchases") > 0).alias("converted"),
        F.sum("revenue").alias("revenue"),
        F.max("last_touch").alias("last_touch"),
    )
    return (
        sessions.groupBy(F.col("last_touch.traffic_source").alias("traffic_source"),
                         F.col("last_touch.device").alias("device")).agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("converted").alias("converted_sessions"),
            F.sum("revenue").cast("decimal(30,2)").alias("revenue"),
        )
        .withColumn("conversion_rate", F.round(F.col("converted_sessions") / F.col("sessions") * 100, 2))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Weekly retention: of the users first seen in a week, how many have events in each later week.

    ``events`` should be cleaned: a wrong clock would put its user in a wrong
    cohort. Weeks start on Monday. Returns ``cohort_week``, ``week_number``
    (whole weeks since then), ``cohort_users``, ``active_users`` and
    ``retention``, their share; weeks in which no one of a cohort was active
    are absent. Each user is reduced to the set of its active weeks before
    users are compared, and that set grows with the calendar, not with events.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    weeks = known.groupBy("user_id").agg(F.collect_set(F.trunc(F.to_date("event_timestamp"), "week")).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number")).agg(
        F.count("*").alias("active_users"))
    everyone = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", everyone).select(
        "cohort_week", "week_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))
