"""Which users will buy soon: a logistic model of purchases within a horizon.

At a time t, every user with an event before t has five features: days since
its latest event before t, and ln(1 + count) of its page views, product views,
cart adds and purchases before t. The model learns from the features at
``as_of`` minus the horizon, with purchases until ``as_of`` as labels, and
scores the features at ``as_of``. So nothing that it learns from lies after
the moment it predicts from.

The optimum is found by Newton steps. Each sums the loss, its gradient and its
second derivatives over all users in one Spark aggregate of 28 numbers; the
driver solves a system of six equations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import micros_between
from clicktrail.operators.affinity import materialize
from clicktrail.schema import STEPS

FEATURES = ("days_since_last_event",) + tuple(f"log_{step}s" for step in STEPS)
TERMS = ("intercept",) + FEATURES


def _moment(at: dt.datetime) -> Column:
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def features_at(events: DataFrame, at: dt.datetime) -> DataFrame:
    """``user_id`` and the five features of every user with an event before ``at``."""
    past = events.where(F.col("user_id").isNotNull() & (F.col("event_timestamp") < _moment(at)))
    latest = micros_between(F.max("event_timestamp"), _moment(at)) / F.lit(86_400e6)
    counts = [F.log1p(F.count_if(F.col("event_type") == step)).alias(f"log_{step}s") for step in STEPS]
    return past.groupBy("user_id").agg(latest.alias("days_since_last_event"), *counts)


def propensity_training_set(events: DataFrame, as_of: dt.datetime, horizon_days: int = 7) -> DataFrame:
    """Features ``horizon_days`` before ``as_of``, and ``label`` 1.0 for users who bought since."""
    start = as_of - dt.timedelta(days=horizon_days)
    time = F.col("event_timestamp")
    buyers = (events.where((F.col("event_type") == "purchase") & (time >= _moment(start)) & (time < _moment(as_of)))
              .select("user_id", F.lit(1.0).alias("bought")).distinct())
    return features_at(events, start).join(buyers, "user_id", "left").withColumn(
        "label", F.coalesce("bought", F.lit(0.0))).drop("bought")


def _margin(weights: Sequence[float]) -> Column:
    return sum((F.lit(float(w)) * F.col(x) for w, x in zip(weights[1:], FEATURES)), F.lit(float(weights[0])))


def _probability(weights: Sequence[float]) -> Column:
    return 1 / (1 + F.exp(-_margin(weights)))


def fit_propensity(train: DataFrame, alpha: float = 1.0, tolerance: float = 1e-10, max_steps: int = 100) -> np.ndarray:
    """Intercept and weights that minimise the summed log-loss plus ``alpha`` / 2 times the squared weights.

    The intercept is not penalised and features are not scaled. Fails unless
    both labels occur. A step that would raise the objective is halved.
    """
    train = materialize(train)
    labels = train.agg(F.count("*").alias("n"), F.sum("label").alias("ones")).first()
    if not labels.n or labels.ones in (0, labels.n):
        raise ValueError("the training users must include both buyers and others")
    size = len(TERMS)
    inputs = [F.lit(1.0), *map(F.col, FEATURES)]
    penalty = np.diag([0.0] + [float(alpha)] * len(FEATURES))

    def derivatives(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        margin = _margin(weights)
        loss = F.greatest(margin, F.lit(0.0)) - F.col("label") * margin + F.log1p(F.exp(-F.abs(margin)))
        rows = train.withColumn("loss", loss).withColumn("p", _probability(weights))
        spread = F.col("p") * (1 - F.col("p"))
        sums = rows.agg(F.sum("loss"), *[F.sum((F.col("p") - F.col("label")) * x) for x in inputs],
                        *[F.sum(spread * inputs[i] * inputs[j]) for i in range(size) for j in range(i, size)]).first()
        second = np.zeros((size, size))
        second[np.triu_indices(size)] = sums[1 + size:]
        second = np.triu(second) + np.triu(second, 1).T
        return (sums[0] + weights @ penalty @ weights / 2, np.array(sums[1:1 + size]) + penalty @ weights, second + penalty)

    weights = np.zeros(size)
    weights[0] = np.log(labels.ones / (labels.n - labels.ones))
    value, gradient, second = derivatives(weights)
    for _ in range(max_steps):
        step = np.linalg.solve(second, gradient)
        gain = gradient @ step  # about twice what the objective is above its minimum
        if gain <= tolerance:
            return weights
        while True:
            tried = derivatives(weights - step)
            if tried[0] <= value + 1e-12 * abs(value) or np.abs(step).max() < 1e-14:
                break
            step = step / 2
        weights = weights - step
        value, gradient, second = tried
    raise ArithmeticError(f"no optimum after {max_steps} steps")


def score_propensity(weights: Sequence[float], events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``purchase_probability`` of every user with an event before ``as_of``."""
    return features_at(events, as_of).select("user_id", _probability(weights).alias("purchase_probability"))
