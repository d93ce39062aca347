"""Streaming ingestion of the collector feed and live views kept on top of it.

Every job reads the feed as a stream and handles each micro-batch with
``foreachBatch``. Progress lives in the stream checkpoint; derived state lives
in Parquet folders partitioned by micro-batch id (``ingest_batch``) and
written with dynamic partition overwrite. A batch that is replayed after a
failure therefore rewrites exactly its own partitions, computed only from the
partitions of earlier batches, which makes the result exactly-once however
the stream is stopped, restarted or batched.

State kept per job:

* ingestion: the accepted events (and quarantined rows) of each batch;
* profile: per-batch type counts, and the user and product ids first seen in
  each batch, so distinct counts stay exact without keeping raw events;
* funnel: funnel visits partitioned by event date; a batch rewrites only the
  dates it touches, so a late event updates the visit of its own date;
* sessions: minute blocks partitioned by (user bucket, batch); sessions of the
  user buckets a batch touches are rebuilt from their blocks, so late events
  can extend, merge or renumber sessions already written;
* cart reminders: cart minutes partitioned as the minute blocks, and for each
  batch the reminders of the users it touches. A user's latest set is valid,
  so a late event adds, changes or withdraws reminders without rewriting any.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import carts
from clicktrail.operators import funnel as fn
from clicktrail.operators import profile as pf
from clicktrail.operators import sessions as ss
from clicktrail.operators.ingest import ACCEPTED_COLUMNS, accepted_events
from clicktrail.schema import DEFAULT_TIMEOUT_MINUTES, FEED_SCHEMA, SESSION_COLUMNS
from clicktrail.sources.feed import feed_quarantine, parse_feed

SESSION_BUCKETS = 64


def read_feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed folder (Parquet files of feed rows) as a stream, oldest files first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """State folder with a fixed schema; a folder not written yet reads as empty.

    Any other failure is raised: treating unreadable state as empty would
    re-accept events.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _write_batch(df: DataFrame, path: str, *partitions: str) -> None:
    """Replace the partitions that ``df`` has. Every task writes a file for each partition it has rows of,
    so rows of many partitions should come repartitioned by them."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


@dataclass
class FeedState:
    """Folders of one streaming job (all under a shared, durable root)."""

    root: str

    @property
    def accepted(self) -> str:
        return f"{self.root}/accepted"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


_ACCEPTED_SCHEMA = ("event_id string, user_id bigint, event_timestamp timestamp_ntz, event_type string, "
                    "product_id bigint, category string, device string, traffic_source string, "
                    "revenue decimal(10,2), received_at timestamp_ntz, feed_offset bigint, ingest_batch bigint")


def accept_batch(spark: SparkSession, batch: DataFrame, batch_id: int, loaded_events: DataFrame,
                 state: FeedState) -> DataFrame:
    """Validate one micro-batch and record its accepted and quarantined rows.

    Event ids already loaded, or accepted by an earlier batch, are dropped.
    Returns this batch's accepted rows, read back from durable storage.
    """
    parsed = parse_feed(batch)
    earlier = _read_or_empty(spark, state.accepted, _ACCEPTED_SCHEMA).where(
        F.col("ingest_batch") < batch_id).select("event_id")
    known = loaded_events.select("event_id").unionByName(earlier)
    accepted = accepted_events(parsed, known).withColumn("ingest_batch", F.lit(batch_id).cast("bigint"))
    _write_batch(accepted, state.accepted, "ingest_batch")
    bad = feed_quarantine(parsed).withColumn("ingest_batch", F.lit(batch_id).cast("bigint"))
    _write_batch(bad, state.quarantine, "ingest_batch")
    return _read_or_empty(spark, state.accepted, _ACCEPTED_SCHEMA).where(F.col("ingest_batch") == batch_id)


def _run(stream: DataFrame, state: FeedState, handle) -> None:
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", state.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# Ingestion

def stream_ingest_event_feed(spark: SparkSession, stream: DataFrame, loaded_events: DataFrame,
                             state: FeedState) -> None:
    """Run feed ingestion over everything available in ``stream``."""
    _run(stream, state, lambda batch, batch_id: accept_batch(spark, batch, batch_id, loaded_events, state))


def ingested_events(spark: SparkSession, state: FeedState) -> DataFrame:
    return _read_or_empty(spark, state.accepted, _ACCEPTED_SCHEMA).select(*ACCEPTED_COLUMNS)


def quarantined_rows(spark: SparkSession, state: FeedState) -> DataFrame:
    return _read_or_empty(spark, state.quarantine,
                          "feed_offset bigint, received_at timestamp_ntz, reason string, ingest_batch bigint"
                          ).select("feed_offset", "received_at", "reason")


# Running event profile

def profile_batch(spark: SparkSession, batch: DataFrame, batch_id: int, loaded_events: DataFrame,
                  state: FeedState) -> None:
    """Fold one micro-batch into the running profile state (safe to replay)."""
    events = accept_batch(spark, batch, batch_id, loaded_events, state)
    counts = pf.event_profile(events).select(
        "total_events", "page_views", "product_views", "add_to_carts", "purchases")
    _write_batch(counts.withColumn("ingest_batch", F.lit(batch_id).cast("bigint")),
                 state.path("counts"), "ingest_batch")
    for column, name in (("user_id", "users"), ("product_id", "products")):
        seen = _read_or_empty(spark, state.path(name), f"{column} bigint, ingest_batch bigint") \
            .where(F.col("ingest_batch") < batch_id).select(column)
        first_seen = (events.where(F.col(column).isNotNull()).select(column).distinct()
                      .join(seen, column, "left_anti")
                      .withColumn("ingest_batch", F.lit(batch_id).cast("bigint")))
        _write_batch(first_seen, state.path(name), "ingest_batch")


def stream_event_profile(spark: SparkSession, stream: DataFrame, loaded_events: DataFrame,
                         state: FeedState) -> None:
    _run(stream, state, lambda batch, batch_id: profile_batch(spark, batch, batch_id, loaded_events, state))


def current_event_profile(spark: SparkSession, state: FeedState) -> DataFrame:
    """The profile over everything ingested so far (exact distinct counts)."""
    counts = _read_or_empty(spark, state.path("counts"),
                            "total_events bigint, page_views bigint, product_views bigint, "
                            "add_to_carts bigint, purchases bigint, ingest_batch bigint")
    users = _read_or_empty(spark, state.path("users"), "user_id bigint, ingest_batch bigint")
    products = _read_or_empty(spark, state.path("products"), "product_id bigint, ingest_batch bigint")
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                          for c in ("total_events", "page_views", "product_views", "add_to_carts",
                                    "purchases")])
    return totals.select(
        "total_events",
        F.lit(users.select(F.count(F.lit(1))).scalar()).alias("unique_users"),
        F.lit(products.select(F.count(F.lit(1))).scalar()).alias("unique_products"),
        "page_views", "product_views", "add_to_carts", "purchases",
    )


# Live funnel

_VISIT_SCHEMA = ("user_id bigint, traffic_source string, device string, reached_page_view int, "
                 "reached_product_view int, reached_add_to_cart int, reached_purchase int, event_date date")


def funnel_batch(spark: SparkSession, batch: DataFrame, batch_id: int, loaded_events: DataFrame,
                 state: FeedState) -> None:
    """Fold one micro-batch into the funnel visits of the dates it touches (safe to replay)."""
    visits_path = state.path("visits")
    events = accept_batch(spark, batch, batch_id, loaded_events, state)
    fresh = fn.funnel_reach(events)
    dates = fresh.select("event_date").distinct()
    current = _read_or_empty(spark, visits_path, _VISIT_SCHEMA)
    touched = current.join(dates, current["event_date"].eqNullSafe(dates["event_date"]), "left_semi")
    merged = (touched.unionByName(fresh)
              .groupBy("user_id", "traffic_source", "device", "event_date")
              .agg(*[F.max(c).alias(c) for c in ("reached_page_view", "reached_product_view",
                                                 "reached_add_to_cart", "reached_purchase")])
              .checkpoint(eager=True))
    _write_batch(merged.repartition("event_date"), visits_path, "event_date")


def stream_funnel(spark: SparkSession, stream: DataFrame, loaded_events: DataFrame,
                  state: FeedState) -> None:
    _run(stream, state, lambda batch, batch_id: funnel_batch(spark, batch, batch_id, loaded_events, state))


def current_funnel(spark: SparkSession, state: FeedState) -> DataFrame:
    visits = _read_or_empty(spark, state.path("visits"), _VISIT_SCHEMA)
    return fn.funnel_rows(fn.funnel_counts(visits)).orderBy("traffic_source", "device", "step_order")


# Live sessions

_BLOCK_SCHEMA = ("user_id bigint, block bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, "
                 "total_events bigint, page_views bigint, product_views bigint, add_to_carts bigint, "
                 "purchases bigint, revenue decimal(20,2), "
                 "touch struct<event_timestamp: timestamp_ntz, event_id: string, device: string, "
                 "traffic_source: string>, user_bucket int, ingest_batch bigint")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def sessions_batch(spark: SparkSession, batch: DataFrame, batch_id: int, loaded_events: DataFrame,
                   state: FeedState, inactivity_minutes: int = DEFAULT_TIMEOUT_MINUTES,
                   buckets: int = SESSION_BUCKETS) -> None:
    """Store one micro-batch's blocks and rebuild the sessions of the user buckets it touches."""
    blocks_path, sessions_path = state.path("blocks"), state.path("sessions")
    events = accept_batch(spark, batch, batch_id, loaded_events, state)
    blocks = (ss.minute_blocks(events)
              .withColumn("user_bucket", _bucket(buckets))
              .withColumn("ingest_batch", F.lit(batch_id).cast("bigint")))
    _write_batch(blocks.repartition("user_bucket"), blocks_path, "user_bucket", "ingest_batch")
    written = _read_or_empty(spark, blocks_path, _BLOCK_SCHEMA)
    touched = written.where(F.col("ingest_batch") == batch_id).select("user_bucket").distinct()
    stored = written.join(touched, "user_bucket", "left_semi")
    sessions = (ss.sessions_from_blocks(ss.combine_blocks(stored.drop("user_bucket", "ingest_batch")),
                                        inactivity_minutes)
                .withColumn("user_bucket", _bucket(buckets)))
    _write_batch(sessions.repartition("user_bucket"), sessions_path, "user_bucket")


def stream_sessionize(spark: SparkSession, stream: DataFrame, loaded_events: DataFrame,
                      state: FeedState, inactivity_minutes: int = DEFAULT_TIMEOUT_MINUTES,
                      buckets: int = SESSION_BUCKETS) -> None:
    _run(stream, state, lambda batch, batch_id: sessions_batch(
        spark, batch, batch_id, loaded_events, state, inactivity_minutes, buckets))


def current_sessions(spark: SparkSession, state: FeedState) -> DataFrame:
    schema = ("session_id string, user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
              "duration_seconds bigint, total_events bigint, page_views bigint, product_views bigint, "
              "add_to_carts bigint, purchases bigint, session_revenue decimal(20,2), converted boolean, "
              "device string, traffic_source string, user_bucket int")
    return _read_or_empty(spark, state.path("sessions"), schema).select(*SESSION_COLUMNS)


# Cart reminders

_CART_SCHEMA = ("user_id bigint, block bigint, product_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, "
                "last_event struct<event_timestamp: timestamp_ntz, event_id: string, event_type: string>, "
                "user_bucket int, ingest_batch bigint")
_REMINDER_SCHEMA = ("user_id bigint, reminders array<struct<session_id: string, session_end: timestamp_ntz, "
                    "products: array<bigint>>>, ingest_batch bigint")


def cart_reminders_batch(spark: SparkSession, batch: DataFrame, batch_id: int, loaded_events: DataFrame,
                         state: FeedState, inactivity_minutes: int = DEFAULT_TIMEOUT_MINUTES,
                         buckets: int = SESSION_BUCKETS) -> None:
    """Store one micro-batch's cart minutes, and the reminders that its users have now (safe to replay)."""
    events = accept_batch(spark, batch, batch_id, loaded_events, state)
    number = F.lit(batch_id).cast("bigint")
    minutes = carts.cart_minutes(events).withColumn("user_bucket", _bucket(buckets)).withColumn("ingest_batch", number)
    _write_batch(minutes.repartition("user_bucket"), state.path("carts"), "user_bucket", "ingest_batch")
    stored = _read_or_empty(spark, state.path("carts"), _CART_SCHEMA).where(F.col("ingest_batch") <= batch_id)
    users = stored.where(F.col("ingest_batch") == batch_id).select("user_bucket", "user_id").distinct()
    theirs = stored.join(users, ["user_bucket", "user_id"], "left_semi")
    reminders = carts.left_in_carts(theirs, inactivity_minutes).groupBy("user_id").agg(
        F.collect_list(F.struct("session_id", "session_end", "products")).alias("reminders"))
    now = users.join(reminders, "user_id", "left").select("user_id", "reminders", number.alias("ingest_batch"))
    _write_batch(now, state.path("reminders"), "ingest_batch")


def stream_cart_reminders(spark: SparkSession, stream: DataFrame, loaded_events: DataFrame, state: FeedState,
                          inactivity_minutes: int = DEFAULT_TIMEOUT_MINUTES, buckets: int = SESSION_BUCKETS) -> None:
    """Keep the list of visits that ended with products in the cart, for reminder mails."""
    _run(stream, state, lambda batch, batch_id: cart_reminders_batch(
        spark, batch, batch_id, loaded_events, state, inactivity_minutes, buckets))


def current_cart_reminders(spark: SparkSession, state: FeedState) -> DataFrame:
    """The reminders that hold now: of every user, those of the last batch with events of that user."""
    latest = _read_or_empty(spark, state.path("reminders"), _REMINDER_SCHEMA).groupBy("user_id").agg(
        F.max_by(F.struct("reminders"), "ingest_batch").alias("latest"))
    return latest.select("user_id", F.inline("latest.reminders")).select("session_id", "user_id", "session_end", "products")
