"""Clickstream analytics on Spark.

Composable DataFrame operators that turn raw e-commerce events into
inactivity sessions with first-touch attribution, conversion funnels,
product co-occurrence with lift, a ridge model of purchase amounts, data
quality reports, feed ingestion (batch and streaming) and generators of
stand-in event tables of any size.
"""

__version__ = "0.1.0"
