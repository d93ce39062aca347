"""Credit for conversions, by how many of them would be lost without a traffic source.

A user's sessions in time order form journeys, which end with a converted
session or with the user's last one. A journey is a walk over the traffic
sources of its sessions, from a start to "converted" or "lost". The observed
steps give a Markov chain, and the removal effect of a source is the share of
conversions that the chain loses when every walk that reaches it is lost.

Spark counts the steps; only one row per pair of sources reaches the driver,
where the chain is solved. Its size follows from the number of traffic
sources, not from the number of events.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTION_SCHEMA = "traffic_source string, removal_effect double, conversions double, revenue double"


def journey_steps(sessions: DataFrame) -> DataFrame:
    """How often journeys go from one place to the next: ``origin``, ``target``, ``outcome``, ``steps``, ``revenue``.

    A traffic source is an array of one element, so that a null source is a
    place of its own. The start is an empty array; a last step has no target but
    an ``outcome``, ``converted`` or ``lost``. ``revenue`` sums that of the
    sessions that the steps to ``converted`` leave.
    """
    order = Window.partitionBy("user_id").orderBy("session_start")
    here, start = F.array("traffic_source"), F.array().cast("array<string>")
    placed = sessions.select(
        "converted", F.coalesce("session_revenue", F.lit(0)).alias("session_revenue"), here.alias("here"),
        F.when(F.lag("converted").over(order), start).otherwise(F.coalesce(F.lag(here).over(order), start)).alias("before"),
        F.lead("converted").over(order).isNull().alias("is_last"))
    outcome = F.when(F.col("converted"), "converted").when(F.col("is_last"), "lost")
    return placed.select("session_revenue", F.inline(F.array(
        F.struct(F.col("before").alias("origin"), F.col("here").alias("target"), F.lit(None).cast("string").alias("outcome")),
        F.struct(F.col("here").alias("origin"), F.lit(None).cast("array<string>").alias("target"), outcome.alias("outcome")),
    ))).where("target is not null or outcome is not null").groupBy("origin", "target", "outcome").agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum(F.when(F.col("outcome") == "converted", F.col("session_revenue"))).alias("revenue"))


def removal_effects(onward: np.ndarray, first: np.ndarray, converting: np.ndarray) -> np.ndarray:
    """Share of conversions lost without each source.

    ``onward`` holds the chances of a step between sources, ``first`` of
    starting at each, ``converting`` of converting from each. With N the
    expected visits, a walk from the start reaches source c with the chance
    ``(first N)_c / N_cc``; from there it converts with ``(N converting)_c``.
    """
    visits = np.linalg.inv(np.eye(len(first)) - onward)
    converts = visits @ converting
    total = first @ converts
    return first @ visits / np.diag(visits) * converts / total if total > 0 else np.zeros(len(first))


def attribute_conversions(sessions: DataFrame) -> DataFrame:
    """One row per traffic source: its removal effect, and its part of all conversions and of their revenue.

    Both are split in proportion to the removal effects. Without a conversion
    all three are 0; without sessions there is no row.
    """
    spark = sessions.sparkSession
    steps = journey_steps(sessions).collect()
    sources = sorted({r.origin[0] for r in steps if r.origin}, key=lambda s: (s is None, s or ""))
    if not sources:
        return spark.createDataFrame([], ATTRIBUTION_SCHEMA)
    place = {source: i for i, source in enumerate(sources)}
    start, end = len(sources), len(sources)
    counts = np.zeros((len(sources) + 1, len(sources) + 2))
    for r in steps:
        origin = place[r.origin[0]] if r.origin else start
        counts[origin, place[r.target[0]] if r.target else end + (r.outcome == "lost")] += r.steps
    chances = counts / counts.sum(axis=1, keepdims=True)
    effects = removal_effects(chances[:start, :end], chances[start, :end], chances[:start, end])
    shares = effects / effects.sum() if effects.any() else effects
    revenue = float(sum(r.revenue for r in steps if r.outcome == "converted"))
    rows = [(source, float(effect), float(share * counts[:, end].sum()), float(share * revenue))
            for source, effect, share in zip(sources, effects, shares)]
    return spark.createDataFrame(rows, ATTRIBUTION_SCHEMA)
