"""Canonical schemas and constants shared by every job."""

from pyspark.sql import types as T

# The four funnel steps, in funnel order.
STEPS = ("page_view", "product_view", "add_to_cart", "purchase")

# Event types the site is known to send (funnel steps plus three others).
KNOWN_EVENT_TYPES = STEPS + ("error", "search", "remove_from_cart")

# Interactions that put a product into a user's basket.
BASKET_EVENT_TYPES = STEPS[1:]

# Funnel segment columns.
SEGMENT = ("traffic_source", "device")

DEFAULT_TIMEOUT_MINUTES = 30

EVENT_FIELDS = [
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("revenue", T.DecimalType(10, 2)),
]

# Events as loaded: raw events plus the load time.
EVENT_SCHEMA = T.StructType(EVENT_FIELDS + [T.StructField("received_at", T.TimestampNTZType())])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(8, 2)),
])

FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

SESSION_COLUMNS = [
    "session_id", "user_id", "session_start", "session_end", "duration_seconds",
    "total_events", "page_views", "product_views", "add_to_carts", "purchases",
    "session_revenue", "converted", "device", "traffic_source",
]

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
