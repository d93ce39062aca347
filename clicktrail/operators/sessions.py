"""Inactivity sessions.

A user's events, ordered by ``event_timestamp`` then ``event_id``, start a new
session on the user's first event and whenever the gap to the previous event
exceeds the timeout. By default the gap counts minute *boundaries* crossed
(10:30:59 -> 11:01:00 is 31); ``gap_mode="elapsed"`` compares the exact elapsed
time instead. Rows with no user or no timestamp belong to no session.

How it scales. A per-user window over raw rows would send every event of a
user to one task, and one crawler account can hold a large share of all rows.
Instead the rows are first aggregated into *blocks* of one user and one minute
tick. All rows of a block lie in the same session (their gap is 0 minute
boundaries, and under ``elapsed`` less than a minute, never above a timeout of
at least one minute), so a block can be summarised by partial, map-side
aggregation before any shuffle. The per-user window then runs over blocks, at
most one per minute in which the user was active, however many rows the user
has. Sessions are the blocks re-aggregated by (user, session number), which
reuses the window's partitioning and needs no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import boundary_seconds, minute_tick
from clicktrail.operators.common import replicate_rows
from clicktrail.schema import DEFAULT_TIMEOUT_MINUTES, SESSION_COLUMNS

GAP_MODES = ("boundary", "elapsed")


def _check(inactivity_minutes: int, gap_mode: str) -> None:
    if gap_mode not in GAP_MODES:
        raise ValueError(f"gap_mode must be one of {GAP_MODES}, not {gap_mode!r}")
    if int(inactivity_minutes) != inactivity_minutes or inactivity_minutes < 1:
        raise ValueError("inactivity_minutes must be a whole number of at least 1")


def sessionable(events: DataFrame) -> DataFrame:
    """Rows that take part in sessions: known user and known event time."""
    return events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())


def _starts_session(prev_last: Column, first_ts: Column, minutes: int, gap_mode: str) -> Column:
    """1 when a block starting at ``first_ts`` opens a session after ``prev_last``."""
    if gap_mode == "boundary":
        gap_exceeds = (minute_tick(first_ts) - minute_tick(prev_last)) > F.lit(minutes)
    else:
        gap_exceeds = (first_ts - prev_last) > F.expr(f"INTERVAL '{int(minutes)}' MINUTE")
    return F.when(prev_last.isNull() | gap_exceeds, 1).otherwise(0)


def _count_type(name: str) -> Column:
    return F.count_if(F.col("event_type") == F.lit(name))


def minute_blocks(events: DataFrame) -> DataFrame:
    """One row per (user, minute tick) with everything sessions need from its rows."""
    return (
        sessionable(events)
        .groupBy("user_id", minute_tick("event_timestamp").alias("block"))
        .agg(
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
            F.count(F.lit(1)).alias("total_events"),
            _count_type("page_view").alias("page_views"),
            _count_type("product_view").alias("product_views"),
            _count_type("add_to_cart").alias("add_to_carts"),
            _count_type("purchase").alias("purchases"),
            F.sum("revenue").alias("revenue"),
            # Earliest row by (time, id), exact ties by device then source, NULL first.
            F.min(F.struct("event_timestamp", "event_id", "device", "traffic_source")).alias("touch"),
        )
    )


def number_blocks(blocks: DataFrame, inactivity_minutes: int = DEFAULT_TIMEOUT_MINUTES,
                  gap_mode: str = "boundary") -> DataFrame:
    """Add ``is_new_session`` and the per-user session number ``k`` to ordered blocks."""
    _check(inactivity_minutes, gap_mode)
    w = Window.partitionBy("user_id").orderBy("block")
    prev_last = F.lag("last_ts").over(w)
    return (
        blocks
        .withColumn("is_new_session", _starts_session(prev_last, F.col("first_ts"),
                                                      inactivity_minutes, gap_mode))
        .withColumn("k", F.sum("is_new_session").over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )


def session_id(user: Column, k: Column) -> Column:
    """Id of a user's ``k``-th session."""
    return F.concat(user.cast("string"), F.lit("-"), k.cast("string"))


def combine_blocks(blocks: DataFrame) -> DataFrame:
    """Merge partial blocks of the same (user, block), e.g. from different input batches."""
    return blocks.groupBy("user_id", "block").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("total_events").alias("total_events"),
        F.sum("page_views").alias("page_views"),
        F.sum("product_views").alias("product_views"),
        F.sum("add_to_carts").alias("add_to_carts"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.min("touch").alias("touch"),
    )


def sessions_from_blocks(blocks: DataFrame, inactivity_minutes: int = DEFAULT_TIMEOUT_MINUTES,
                         gap_mode: str = "boundary") -> DataFrame:
    """Sessions from complete minute blocks (one row per user and minute tick)."""
    # Blocks of one user start at different times, so their event ids never decide and need no shuffle.
    touch = F.struct("touch.event_timestamp", "touch.device", "touch.traffic_source")
    numbered = number_blocks(blocks.withColumn("touch", touch), inactivity_minutes, gap_mode)
    sessions = numbered.groupBy("user_id", "k").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("total_events").alias("total_events"),
        F.sum("page_views").alias("page_views"),
        F.sum("product_views").alias("product_views"),
        F.sum("add_to_carts").alias("add_to_carts"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").cast("decimal(20,2)").alias("session_revenue"),
        F.min("touch").alias("touch"),
    )
    return sessions.select(
        session_id(F.col("user_id"), F.col("k")).alias("session_id"),
        "user_id",
        "session_start",
        "session_end",
        boundary_seconds("session_start", "session_end").alias("duration_seconds"),
        "total_events", "page_views", "product_views", "add_to_carts", "purchases",
        "session_revenue",
        (F.col("purchases") > 0).alias("converted"),
        F.col("touch.device").alias("device"),
        F.col("touch.traffic_source").alias("traffic_source"),
    )


def sessionize(events: DataFrame, inactivity_minutes: int = DEFAULT_TIMEOUT_MINUTES,
               gap_mode: str = "boundary") -> DataFrame:
    """The sessions table: one row per inactivity session.

    Columns: session id ``<user>-<k>`` (k counts the user's sessions from 1),
    start, end, duration in second boundaries, event counts (exact event type
    match; other types count in the total only), revenue (NULL only when every
    value is NULL), converted (some row is a purchase) and the device and
    traffic source of the session's first row.
    """
    return sessions_from_blocks(minute_blocks(events), inactivity_minutes, gap_mode)


def session_first_touch(sessions: DataFrame) -> DataFrame:
    """Device and traffic source of each session's earliest event (first-touch attribution)."""
    return sessions.select("session_id", "device", "traffic_source")


def session_metrics(sessions: DataFrame) -> DataFrame:
    """Per session: timing, event counts, revenue and conversion (no attribution)."""
    return sessions.select(*[c for c in SESSION_COLUMNS if c not in ("device", "traffic_source")])


def assign_sessions(events: DataFrame, inactivity_minutes: int = DEFAULT_TIMEOUT_MINUTES,
                    gap_mode: str = "boundary") -> DataFrame:
    """Tag every sessionable row with its previous event time, a new-session flag and session id.

    Rows that tie on every ordering key (time, id, device, source) are copies
    as far as ordering goes: they are first collapsed with a count (partial
    aggregation, so a huge group of copies never reaches one task) and
    expanded again at the end, the later copies having their own time as
    predecessor and no new session. Only the first row of a minute block can
    open a session, so sessions are numbered over blocks as in ``sessionize``,
    and the row-level window that finds each row's predecessor sorts one
    user's distinct rows of one minute.

    The blocks are taken from the collapsed rows. Both uses need the same
    columns of them, so Spark reads and shuffles the events once.
    """
    _check(inactivity_minutes, gap_mode)
    order = ["event_timestamp", "event_id", "device", "traffic_source"]
    rows = (
        sessionable(events)
        .groupBy("user_id", minute_tick("event_timestamp").alias("block"), *order)
        .agg(F.count(F.lit(1)).alias("_copies"))
        # Always true. They give both uses of the rows the same columns and filters, without which each would shuffle its own.
        .where("block is not null and _copies > 0")
    )
    blocks = rows.groupBy("user_id", "block").agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
    )
    numbered = number_blocks(blocks, inactivity_minutes, gap_mode).select(
        "user_id", "block", "k", F.col("is_new_session").alias("opens"),
        F.lag("last_ts").over(Window.partitionBy("user_id").orderBy("block")).alias("prev_last"))
    w_row = Window.partitionBy("user_id", "block").orderBy(*order)
    tagged = rows.withColumn("prev_in", F.lag("event_timestamp").over(w_row)).join(numbered, ["user_id", "block"])
    first_copy = F.struct(
        F.coalesce("prev_in", "prev_last").alias("prev_event_ts"),
        F.when(F.col("prev_in").isNull(), F.col("opens")).otherwise(0).cast("int").alias("is_new_session"),
        F.lit(1).cast("bigint").alias("_n"),
    )
    later_copies = F.struct(
        F.col("event_timestamp").alias("prev_event_ts"),
        F.lit(0).alias("is_new_session"),
        (F.col("_copies") - 1).alias("_n"),
    )
    expanded = tagged.select(
        "event_id", "user_id", "event_timestamp",
        session_id(F.col("user_id"), F.col("k")).alias("session_id"),
        F.inline(F.array(first_copy, later_copies)),
    )
    return replicate_rows(expanded, "_n").select(
        "event_id", "user_id", "event_timestamp", "prev_event_ts", "is_new_session", "session_id")


def session_summary(sessions: DataFrame) -> DataFrame:
    """One row: sessions, converted sessions, mean duration and mean events (one decimal)."""
    return sessions.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(F.col("converted")).alias("converted_sessions"),
        F.round(F.avg("duration_seconds"), 1).alias("avg_duration_sec"),
        F.round(F.avg("total_events"), 1).alias("avg_events_per_session"),
    )


def event_gaps(events: DataFrame) -> DataFrame:
    """Histogram of idle gaps between a user's consecutive events, in minute boundaries.

    Consecutive rows inside one (user, minute) block are 0 boundaries apart, so
    only the first row of each block needs the previous block; no row-level
    window is involved.
    """
    blocks = minute_blocks(events).select("user_id", "block", "total_events")
    w = Window.partitionBy("user_id").orderBy("block")
    inside = F.struct(F.lit(0).cast("bigint").alias("gap_minutes"), (F.col("total_events") - 1).alias("pairs"))
    across = F.struct(F.col("gap").alias("gap_minutes"), F.lit(1).cast("bigint").alias("pairs"))
    return (
        blocks.withColumn("gap", F.col("block") - F.lag("block").over(w))
        .select(F.inline(F.array(inside, across)))
        .where(F.col("gap_minutes").isNotNull())
        .groupBy("gap_minutes").agg(F.sum("pairs").alias("pairs"))
        .where(F.col("pairs") > 0)
    )


def session_timeout_sweep(events: DataFrame, timeouts: Sequence[int] = (5, 10, 15, 30, 60, 120),
                          gap_mode: str = "boundary") -> DataFrame:
    """Sessions, conversions and mean events per session under several timeouts.

    The blocks are built and ordered once; one window computes the session
    number for every timeout at the same time. A session is counted at the
    block that opens it and a conversion at the session's first purchase, so
    the blocks are summed up as they come and never grouped by session.
    """
    for t in timeouts:
        _check(t, gap_mode)
    w = Window.partitionBy("user_id").orderBy("block")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    blocks = minute_blocks(events).withColumn("prev_last", F.lag("last_ts").over(w))
    bought = F.col("purchases") > 0
    opens = {int(t): _starts_session(F.col("prev_last"), F.col("first_ts"), t, gap_mode) for t in timeouts}
    blocks = blocks.select("total_events", "purchases", "user_id", "block", *[
        column for t, first in opens.items() for column in (first.alias(f"opens_{t}"), F.sum(first).over(running).alias(f"k_{t}"))])
    blocks = blocks.select("total_events", "purchases", *[f"opens_{t}" for t in opens], *[f"k_{t}" for t in opens], *[
        F.max(F.when(bought, F.col(f"k_{t}"))).over(earlier).alias(f"converted_{t}") for t in opens])
    totals = blocks.agg(F.coalesce(F.sum("total_events"), F.lit(0)).alias("events"), *[
        column for t in opens for column in (
            F.coalesce(F.sum(f"opens_{t}"), F.lit(0)).alias(f"sessions_{t}"),
            F.count_if(bought & (F.col(f"k_{t}") > F.coalesce(f"converted_{t}", F.lit(0)))).alias(f"conversions_{t}"))])
    return (
        totals.select("events", F.inline(F.array(*[
            F.struct(F.lit(t).alias("timeout_minutes"), F.col(f"sessions_{t}").alias("sessions"),
                     F.col(f"conversions_{t}").alias("converted_sessions")) for t in opens])))
        .select("timeout_minutes", "sessions", "converted_sessions",
                F.try_divide(F.col("events").cast("double"), F.col("sessions")).alias("avg_events_per_session"))
    )
