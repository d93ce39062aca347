"""Time arithmetic on zoneless timestamps, independent of the session time zone.

A "tick" is the number of whole units since 0001-01-01 00:00:00. The difference
of two ticks counts the unit boundaries crossed between two instants, so
10:30:59 -> 11:01:00 is 31 minute boundaries although only 30 minutes and one
second elapse. Working from 0001-01-01 keeps every tick non-negative, so the
truncating interval cast acts as a floor.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F



def _origin() -> Column:
    return F.expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_tick(ts) -> Column:
    """Whole minutes since 0001-01-01 of a timestamp_ntz column."""
    return (_col(ts) - _origin()).cast("interval minute").cast("bigint")


def second_tick(ts) -> Column:
    """Whole seconds since 0001-01-01 of a timestamp_ntz column."""
    return (_col(ts) - _origin()).cast("interval second").cast("decimal(20,6)").cast("bigint")


def boundary_seconds(start, end) -> Column:
    """Second boundaries crossed going from ``start`` to ``end``."""
    return second_tick(end) - second_tick(start)


def micros_between(start, end) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    secs = (_col(end) - _col(start)).cast("interval second").cast("decimal(24,6)")
    return (secs * F.lit(1000000)).cast("bigint")
