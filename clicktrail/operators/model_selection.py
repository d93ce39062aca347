"""Comparison of purchase-amount models on purchases they haven't seen.

Candidates differ in the number beside the category, the product id or its list
price, and in the penalty. Each is fitted five times, without one of five folds
of days, and judged on the fold it lacks. Fits and squared errors both follow
from the means, variances and covariances of each fold and category, so Spark
reads the purchases once, however many candidates there are.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.model import Moments, RidgeModel, purchase_training_set, ridge_from_moments

FOLDS = 5
FEATURES = ("product_id", "price")
ALPHAS = (1.0, 10.0, 100.0, 1000.0)
USUAL_PRICE = 50  # for products without a list price


def selection_set(events: DataFrame, products: DataFrame) -> DataFrame:
    """The training set with ``price``, the lowest list price, and ``fold``, the day modulo 5 (0 without a time)."""
    prices = products.where("price is not null").groupBy("product_id").agg(F.min("price").alias("price"))
    day = F.date_diff(F.to_date("event_timestamp"), F.lit("1970-01-01").cast("date"))
    return purchase_training_set(events, "event_timestamp").join(prices, "product_id", "left").select(
        "product_id", "category", "revenue", F.coalesce(F.col("price").cast("double"), F.lit(float(USUAL_PRICE))).alias("price"),
        F.coalesce(F.pmod(day, F.lit(FOLDS)), F.lit(0)).alias("fold"))


def fold_moments(rows: DataFrame) -> dict[str, dict[int, dict[str | None, Moments]]]:
    """Moments by feature, fold and category."""
    y = F.col("revenue")
    measures = [F.struct(F.count(F.lit(1)).alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"), F.var_pop(x).alias("xx"),
                         F.covar_pop(x, y).alias("xy"), F.var_pop(y).alias("yy")).alias(name)
                for name in FEATURES for x in [F.col(name).cast("double")]]
    found: dict = {name: defaultdict(dict) for name in FEATURES}
    for r in rows.groupBy("fold", "category").agg(*measures).collect():
        for name in FEATURES:
            found[name][r.fold][r.category] = Moments(*r[name])
    return found


def merged(folds: list[dict[str | None, Moments]]) -> dict[str | None, Moments]:
    """Moments by category of several folds together."""
    parts = defaultdict(list)
    for fold in folds:
        for category, m in fold.items():
            parts[category].append(m)
    return {category: Moments.together(ms) for category, ms in parts.items()}


def squared_error(model: RidgeModel, fold: dict[str | None, Moments]) -> float:
    """Sum of squared errors over a fold; a category that the model lacks adds 0 to its predictions."""
    weights = dict(zip(model.levels, model.level_weights))
    slope = model.product_weight
    return math.fsum(
        m.n * ((m.y - model.intercept - weights.get(category, 0.0) - slope * m.x) ** 2 + m.yy - 2 * slope * m.xy + slope ** 2 * m.xx)
        for category, m in fold.items())


def compare_models(moments: dict[str, dict[int, dict[str | None, Moments]]]) -> list[tuple[str, float, float, float | None, bool]]:
    """``(features, alpha, rmse, r2, chosen)`` of every candidate; r2 is None if all revenues are equal.

    The lowest error to four decimals is chosen, among equals one by price, then
    the largest penalty. Purchases of fewer than two folds raise ``ValueError``.
    """
    folds = moments[FEATURES[0]]
    if len(folds) < 2:
        raise ValueError("purchases of at least two folds of days are needed to compare models")
    everything = Moments.together([m for fold in folds.values() for m in fold.values()])
    varied = everything.yy > 1e-28 * everything.y ** 2  # more than rounding of the means leaves
    scores = []
    for name in FEATURES:
        others = {f: merged([fold for g, fold in moments[name].items() if g != f]) for f in folds}
        for alpha in ALPHAS:
            error = math.fsum(squared_error(ridge_from_moments(others[f], alpha), moments[name][f]) for f in folds)
            r2 = 1 - error / (everything.n * everything.yy) if varied else None
            scores.append((name, alpha, math.sqrt(error / everything.n), r2))
    best = min(scores, key=lambda s: (round(s[2], 4), s[0] != "price", -s[1]))
    return [(*score, score is best) for score in scores]
