"""Column expressions used across the operators (all JVM-side built-ins)."""
from clicktrail.functions.time import (
    boundary_seconds,
    micros_between,
    minute_tick,
    second_tick,
)

__all__ = [
    "boundary_seconds", "micros_between", "minute_tick",
    "second_tick",
]
