"""Visits that ended with products still in the cart.

The last cart event of a product in a session decides: if it is an
``add_to_cart``, and not a removal or purchase, the product was left behind.
Events are first reduced to one row for each user, minute and cart product,
which can be stored and combined with later ones. All events of a minute lie
in one session, so sessions are numbered over minutes as everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import minute_tick
from clicktrail.operators.sessions import number_blocks, session_id, sessionable
from clicktrail.schema import DEFAULT_TIMEOUT_MINUTES

CART_EVENT_TYPES = ("add_to_cart", "remove_from_cart", "purchase")


def cart_minutes(events: DataFrame) -> DataFrame:
    """Per user, minute and product of a cart event (null for all other events): times, and the last cart event."""
    in_cart = F.col("event_type").isin(*CART_EVENT_TYPES) & F.col("product_id").isNotNull()
    return sessionable(events).groupBy(
        "user_id", minute_tick("event_timestamp").alias("block"), F.when(in_cart, F.col("product_id")).alias("product_id"),
    ).agg(F.min("event_timestamp").alias("first_ts"), F.max("event_timestamp").alias("last_ts"),
          F.max(F.when(in_cart, F.struct("event_timestamp", "event_id", "event_type"))).alias("last_event"))


def left_in_carts(minutes: DataFrame, inactivity_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """``session_id``, ``user_id``, ``session_end`` and the ascending ``products`` of every session that left some behind.

    ``minutes`` are rows of ``cart_minutes``, also from several batches, and
    must hold all events of their users.
    """
    blocks = minutes.groupBy("user_id", "block").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    numbered = number_blocks(blocks, inactivity_minutes).select("user_id", "block", "k", "last_ts")
    ends = numbered.groupBy("user_id", "k").agg(F.max("last_ts").alias("session_end"))
    last = (minutes.where("product_id is not null").join(numbered.drop("last_ts"), ["user_id", "block"])
            .groupBy("user_id", "k", "product_id").agg(F.max("last_event").alias("last_event")))
    left = last.where("last_event.event_type = 'add_to_cart'").groupBy("user_id", "k").agg(
        F.sort_array(F.collect_list("product_id")).alias("products"))
    return left.join(ends, ["user_id", "k"]).select(
        session_id(F.col("user_id"), F.col("k")).alias("session_id"), "user_id", "session_end", "products")
